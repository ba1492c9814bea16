"""Column expressions that extract and clean the fields of a film document.

The collection represents missing values as null, the empty string or zero. These functions normalise
missing and malformed values to null, so a bad record cannot fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    floor,
    lit,
    replace,
    when,
    zip_with,
)

YEAR_PATTERN = r"\A *[0-9]{4} *\z"
PERCENT_PATTERN = r"\A[0-9]+(\.[0-9]+)?%?\z"

# Data for later years is incomplete and would show a false decline at the end of every yearly series.
LAST_COMPLETE_YEAR = 2019


def release_year() -> Column:
    """Parse ``data.year`` as an integer; null unless it is four digits, optionally padded with spaces."""
    year = col("data.year")
    return when(year.rlike(YEAR_PATTERN), year.try_cast("int"))


def decade_of(year: Column) -> Column:
    return (floor(year / 10) * 10).cast("int")


def valid_rating(column: str) -> Column:
    """Return the rating, or null if it is non-finite or the placeholder zero."""
    rating = col(column)
    return when((rating != 0) & (F.abs(rating) < float("inf")), rating)


def parse_percentage(column: str) -> Column:
    """Parse a string such as ``81%``, ``66.67%`` or ``85`` as a double. Zero is a valid value."""
    text = col(column)
    return when(text.rlike(PERCENT_PATTERN), replace(text, lit("%")).try_cast("double"))


def site_rating() -> Column:
    return valid_rating("rating.rating")


def external_rating() -> Column:
    return valid_rating("rating.ratingImdb")


def critics_percent() -> Column:
    return parse_percentage("rating.ratingFilmCritics")


def audience_percent() -> Column:
    return parse_percentage("review.reviewAllPositiveRatio")


def distinct_names(column: str, *, keep_blank: bool = False) -> Column:
    """Deduplicate an array of names, dropping nulls and, unless ``keep_blank`` is set, empty strings."""
    excluded_values = [lit(None).cast("string")] if keep_blank else [lit(None), lit("")]
    return array_except(column, array(*excluded_values))


def distinct_countries() -> Column:
    return distinct_names("data.countries.country")


def distinct_genres(*, keep_blank: bool = False) -> Column:
    return distinct_names("data.genres.genre", keep_blank=keep_blank)


def distinct_person_ids(*professions: str, others: bool = False) -> Column:
    """Return the distinct person ids in the credits, filtered by ``professions`` if any are given.

    Set ``others`` to invert the filter.
    """

    def id_if_selected(person_id: Column, profession: Column) -> Column:
        return when(profession.isin(*professions).eqNullSafe(True) != others, person_id)

    ids = (
        zip_with("persons.personId", "persons.professionKey", id_if_selected)
        if professions
        else "persons.personId"
    )
    return array_except(ids, array(lit(None).cast("bigint")))


def film_label() -> Column:
    """Build a ``name (id)`` label to disambiguate films with the same name. Null parts render as ``None``."""
    parts = [
        coalesce(col(part).cast("string"), lit("None"))
        for part in ("data.nameRu", "data.filmId")
    ]
    return concat(parts[0], lit(" ("), parts[1], lit(")"))
