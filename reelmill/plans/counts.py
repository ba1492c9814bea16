"""Film counts by country, year, genre and age limit.

Unless noted otherwise, counts are over exploded rows: a co-production counts once per listed country,
and documents are not deduplicated. Names are matched exactly and sorted by code point. Counts are
aggregated map-side, so window functions only process one row per country, genre or year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    col,
    collect_list,
    desc,
    explode,
    least,
    lit,
    min_by,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from reelmill.functions.evaluation import posexplode_no_inline
from reelmill.functions.fields import (
    LAST_COMPLETE_YEAR,
    decade_of,
    distinct_countries,
    release_year,
)
from reelmill.operators.ranking import top
from reelmill.sources.results import Output, resolve_result_folder
from reelmill.sources.tables import read_films
from reelmill.sources.wide_csv import read_wide_csv, write_wide_csv
from reelmill.sources.workspace import materialize

# The last year of the yearly country reports, and the label of the row that sums countries outside the top N.
LAST_REPORTED_YEAR = 2020
OTHER_COUNTRIES = "Другие страны"

AGE_LIMITS = (0, 6, 12, 16, 18)


def order_by_film_count() -> list[Column]:
    return [desc("films"), asc("country")]


def explode_countries(films: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode each document into one row per non-null ``country``, keeping ``columns``."""
    exploded = films.select(
        *columns, explode("data.countries.country").alias("country")
    )
    return exploded.filter(col("country").isNotNull())


def filter_by_year(films: DataFrame, last_year: int | None = None) -> DataFrame:
    """Add a ``year`` column and keep documents with a valid year, up to and including ``last_year`` if given."""
    year = col("year")
    return films.withColumn("year", release_year()).filter(
        year.isNotNull() if last_year is None else year <= last_year
    )


def count_by_country(films: DataFrame) -> DataFrame:
    """Return ``(country, films)`` counts. An empty country name forms its own group."""
    return explode_countries(films).groupBy("country").agg(F.count("*").alias("films"))


def rank_countries(films: DataFrame) -> DataFrame:
    """Return ``count_by_country`` with a 1-based ``rank`` column, sorted by rank."""
    rank = row_number().over(Window.orderBy(*order_by_film_count()))
    return count_by_country(films).withColumn("rank", rank).orderBy("rank")


def count_by_year_and_country(
    films: DataFrame, last_year: int | None = None
) -> DataFrame:
    """Return ``(year, country, films)`` counts, excluding empty country names. Supports streaming DataFrames."""
    exploded = explode_countries(filter_by_year(films, last_year), "year").filter(
        col("country") != ""
    )
    return exploded.groupBy("year", "country").agg(F.count("*").alias("films"))


def get_top_countries_by_year(
    films: DataFrame, count: int = 10, last_year: int = LAST_REPORTED_YEAR
) -> DataFrame:
    """Return the top ``count`` countries per year, plus one row summing any remaining countries."""
    rank_in_year = row_number().over(
        Window.partitionBy("year").orderBy(*order_by_film_count())
    )
    label = when(col("rank") <= count, col("country")).otherwise(OTHER_COUNTRIES)
    return (
        count_by_year_and_country(films, last_year)
        .withColumn("rank", least(rank_in_year, lit(count + 1)))
        .groupBy("year", "rank", label.alias("country"))
        .agg(F.sum("films").alias("films"))
    )


def count_by_age_limit_and_year(
    films: DataFrame, last_year: int = LAST_COMPLETE_YEAR
) -> DataFrame:
    """Return ``(age_limit, year, films)`` counts. An age limit of 0 is valid and is not treated as missing."""
    age_limit = col("data.ratingAgeLimits")
    films_with_age_limit = filter_by_year(films, last_year).filter(
        age_limit.isNotNull()
    )
    return films_with_age_limit.groupBy(age_limit.alias("age_limit"), "year").agg(
        F.count("*").alias("films")
    )


def count_by_genre_and_year(
    films: DataFrame, last_year: int = LAST_COMPLETE_YEAR
) -> DataFrame:
    """Return ``(genre, year, films)`` counts. An empty genre name forms its own group."""
    exploded = filter_by_year(films, last_year).select(
        "year", explode("data.genres.genre").alias("genre")
    )
    return (
        exploded.filter(col("genre").isNotNull())
        .groupBy("genre", "year")
        .agg(F.count("*").alias("films"))
    )


def films_by_country(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Count films per producing country, in descending order of count."""
    return resolve_result_folder(spark, output).write(
        "films_by_country", rank_countries(read_films(spark, data_dir))
    )


def top_countries(spark: SparkSession, data_dir: str, count: int = 15) -> DataFrame:
    """Return the top ``count`` countries by film count, with their shares of the total over all countries."""
    counts = count_by_country(read_films(spark, data_dir))
    share = col("films") / counts.agg(F.sum("films")).scalar()
    return top(counts, order_by_film_count(), count).select(
        "rank", "country", "films", share.alias("share")
    )


def export_country_counts(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Export the country counts as a wide CSV with three rows (positions, names, counts) and return its cells."""
    ranked = rank_countries(read_films(spark, data_dir))
    path = resolve_result_folder(spark, output).location("country_counts_csv")
    num_columns = write_wide_csv(
        materialize(
            ranked.select((col("rank") - 1).alias("position"), "country", "films")
        ),
        path,
    )
    return read_wide_csv(spark, path, num_columns)


def top_countries_by_year(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Write the top ten countries by film count for each year, with the rest summed into one row."""
    report = get_top_countries_by_year(read_films(spark, data_dir))
    return resolve_result_folder(spark, output).write(
        "top_countries_by_year", report.orderBy("year", "rank")
    )


def films_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films per year and country, over all years."""
    return count_by_year_and_country(read_films(spark, data_dir))


def country_lists_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each year's producing countries into an array sorted by descending film count."""
    sorted_entries = sort_array(collect_list(struct(-col("films"), "country", "films")))
    countries = transform(
        sorted_entries,
        lambda entry: struct(
            entry.country.alias("country"), entry.films.alias("films")
        ),
    )
    counts = count_by_year_and_country(read_films(spark, data_dir))
    return counts.groupBy("year").agg(
        countries.alias("countries"), F.sum("films").alias("total")
    )


def leading_country_spells(
    spark: SparkSession, data_dir: str, last_year: int = LAST_REPORTED_YEAR
) -> DataFrame:
    """Return the streaks of consecutive years in which the same country produced the most films."""
    top_country_by_year = (
        count_by_year_and_country(read_films(spark, data_dir), last_year)
        .groupBy("year")
        .agg(
            min_by("country", struct(-col("films"), "country")).alias("country"),
            F.max("films").alias("films"),
            F.sum("films").alias("total"),
        )
    )
    # Gaps and islands: year minus the per-country row number is constant across consecutive years.
    streak_id = col("year") - row_number().over(
        Window.partitionBy("country").orderBy("year")
    )
    return (
        top_country_by_year.withColumn("spell", streak_id)
        .groupBy("country", "spell")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.sum("films").alias("films"),
            (F.sum("films") / F.sum("total")).alias("share"),
        )
        .select("first_year", "last_year", "country", "films", "share")
    )


def coproduction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-production count and Jaccard similarity (``overlap``) for each pair of countries.

    Documents are pre-aggregated by country set, so each distinct set is exploded only once. Self-pairs
    provide the per-country totals.
    """
    country_set_counts = (
        read_films(spark, data_dir)
        .groupBy(sort_array(distinct_countries()).alias("line_up"))
        .count()
    )
    countries_from_index = F.slice("line_up", col("index") + 1, array_size("line_up"))
    pair_counts = materialize(
        country_set_counts.select(
            "line_up",
            "count",
            posexplode_no_inline("line_up").alias("index", "country_a"),
        )
        .select("country_a", explode(countries_from_index).alias("country_b"), "count")
        .groupBy("country_a", "country_b")
        .agg(F.sum("count").alias("films"))
    )
    is_self_pair = col("country_a") == col("country_b")
    country_totals = pair_counts.filter(is_self_pair).select("country_a", "films")
    jaccard = col("films") / (col("films_a") + col("films_b") - col("films"))
    return (
        pair_counts.filter(~is_self_pair)
        .join(country_totals.toDF("country_a", "films_a"), "country_a")
        .join(country_totals.toDF("country_b", "films_b"), "country_b")
        .select("country_a", "country_b", "films", jaccard.alias("overlap"))
    )


def films_by_age_limit_year(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Count films per age limit and year."""
    counts = count_by_age_limit_and_year(read_films(spark, data_dir))
    return resolve_result_folder(spark, output).write(
        "films_by_age_limit_year", counts.orderBy("age_limit", "year")
    )


def age_limit_mix_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of films with each standard age limit, and the most frequent limit, per decade."""
    age_limit = col("age_limit")
    film_count = col("films")
    bucket_conditions = {str(limit): age_limit == limit for limit in AGE_LIMITS} | {
        "other": ~age_limit.isin(*AGE_LIMITS)
    }
    shares = [
        (F.sum(when(condition, film_count).otherwise(0)) / F.sum(film_count)).alias(
            f"share_{name}"
        )
        for name, condition in bucket_conditions.items()
    ]
    return (
        count_by_age_limit_and_year(read_films(spark, data_dir))
        .groupBy(decade_of(col("year")).alias("decade"), age_limit)
        .agg(F.sum(film_count).alias("films"))
        .groupBy("decade")
        .agg(
            F.sum(film_count).alias("films"),
            *shares,
            min_by(age_limit, struct(-film_count, age_limit)).alias("commonest"),
        )
    )


def films_by_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films per genre and year. These time series are the input to the forecasts."""
    return count_by_genre_and_year(read_films(spark, data_dir))


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the genres and age limits that have a yearly time series, with the year range and missing-year count."""
    films = read_films(spark, data_dir)
    counts_by_dimension = {
        "genre": count_by_genre_and_year(films),
        "age_limit": count_by_age_limit_and_year(films),
    }
    genres, age_limits = (
        yearly_counts.select(
            lit(name).alias("dimension"),
            col(name).cast("string").alias("value"),
            "year",
        )
        for name, yearly_counts in counts_by_dimension.items()
    )
    return (
        genres.union(age_limits)
        .groupBy("dimension", "value")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").cast("int").alias("years"),
        )
        .withColumn(
            "missing_years", col("last_year") - col("first_year") + 1 - col("years")
        )
    )
