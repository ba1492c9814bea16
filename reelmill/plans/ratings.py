"""Mean site ratings by country, genre and time. A rating of zero means unknown and is excluded from averages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    array_size,
    avg,
    col,
    count,
    explode,
    lit,
    try_divide,
    when,
)

from reelmill.functions.fields import (
    decade_of,
    distinct_countries,
    distinct_genres,
    external_rating,
    site_rating,
)
from reelmill.operators.regression import fit_linear_regression, predict_linear
from reelmill.plans.counts import explode_countries, filter_by_year
from reelmill.sources.results import Output, resolve_result_folder
from reelmill.sources.tables import read_films


@dataclass(frozen=True)
class CountrySuccession:
    """A country and its predecessor states. ``modern`` entries before ``modern_since`` are mapped to ``earlier``."""

    labels: tuple[str, ...]
    modern: str
    modern_since: int
    earlier: str


# Russia and its predecessor states as named in the catalogue, oldest first.
RUSSIA_SUCCESSION = CountrySuccession(
    labels=("Российская империя", "РСФСР / Российское государство", "СССР", "Россия"),
    modern="Россия",
    modern_since=1991,
    earlier="РСФСР / Российское государство",
)


def explode_rated_countries(films: DataFrame) -> DataFrame:
    """Return ``(year, site_rating, country)`` for each country entry of the documents with a year and a rating."""
    rated_films = (
        filter_by_year(films)
        .withColumn("site_rating", site_rating())
        .filter(col("site_rating").isNotNull())
    )
    return explode_countries(rated_films, "year", "site_rating")


def aggregate_succession_ratings(
    films: DataFrame, succession: CountrySuccession = RUSSIA_SUCCESSION
) -> DataFrame:
    """Compute the mean rating and entry count per year for each state in ``succession``."""
    country = col("country")
    is_predecessor = (country == succession.modern) & (
        col("year") < succession.modern_since
    )
    label_order = array_position(lit(list(succession.labels)), col("label")).cast("int")
    return (
        explode_rated_countries(films)
        .filter(country.isin(*succession.labels))
        .groupBy(
            when(is_predecessor, succession.earlier).otherwise(country).alias("label"),
            "year",
        )
        .agg(avg("site_rating").alias("mean_rating"), count("*").alias("films"))
        .select(
            "label", label_order.alias("label_order"), "year", "mean_rating", "films"
        )
    )


def lineage_rating_by_year(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Write the mean rating and film count per year for Russia and its predecessor states."""
    trend = aggregate_succession_ratings(read_films(spark, data_dir))
    return resolve_result_folder(spark, output).write(
        "lineage_rating_by_year", trend.orderBy("label_order", "year")
    )


def country_rating_trend(
    spark: SparkSession, data_dir: str, trailing_years: int = 5
) -> DataFrame:
    """Compute the mean rating per country and year, plus a rolling mean over ``trailing_years`` calendar years."""
    trailing_window = (
        Window.partitionBy("country")
        .orderBy("year")
        .rangeBetween(1 - trailing_years, 0)
    )
    return (
        explode_rated_countries(read_films(spark, data_dir))
        .filter(col("country") != "")
        .groupBy("country", "year")
        .agg(count("*").alias("films"), F.sum("site_rating").alias("total"))
        .select(
            "country",
            "year",
            "films",
            (col("total") / col("films")).alias("mean_rating"),
            F.sum("films").over(trailing_window).alias("trailing_films"),
            (
                F.sum("total").over(trailing_window)
                / F.sum("films").over(trailing_window)
            ).alias("trailing_mean"),
        )
    )


def catalogue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute film counts and mean ratings for every combination of country, genre and decade; null means all.

    A plain cube would double-count a co-production under "all countries". Instead, one null is appended
    to each document's countries and genres before they are exploded. Only the decade, which is
    single-valued, is rolled up afterwards.
    """

    def explode_with_total(array_column: str) -> Column:
        return explode(array_append(array_column, lit(None).cast("string")))

    documents = filter_by_year(read_films(spark, data_dir)).select(
        distinct_countries().alias("countries"),
        distinct_genres().alias("genres"),
        decade_of(col("year")).alias("decade"),
        site_rating().alias("rating"),
    )
    by_decade = (
        documents.filter((array_size("countries") > 0) & (array_size("genres") > 0))
        .withColumn("country", explode_with_total("countries"))
        .withColumn("genre", explode_with_total("genres"))
        .groupBy("country", "genre", "decade")
        .agg(
            count("*").alias("films"),
            count("rating").alias("rated"),
            F.sum("rating").alias("total"),
        )
    )
    grouping_sets = [("country", "genre", "decade"), ("country", "genre")]
    return by_decade.groupingSets(grouping_sets, "country", "genre", "decade").agg(
        F.sum("films").alias("films"),
        F.sum("rated").alias("rated"),
        try_divide(F.sum("total"), F.sum("rated")).alias("mean_rating"),
    )


def fill_missing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing site ratings from external ratings, using a linear regression fitted on films with both."""
    ratings = (
        read_films(spark, data_dir)
        .select(
            col("_id").alias("doc_id"),
            external_rating().alias("rating_imdb"),
            site_rating().alias("site"),
        )
        .filter(col("rating_imdb").isNotNull())
    )
    model = fit_linear_regression(
        ratings.filter(col("site").isNotNull()), "rating_imdb", "site"
    )
    estimate = predict_linear(model, "rating_imdb")
    return ratings.filter(col("site").isNull()).select(
        "doc_id", "rating_imdb", estimate.alias("estimate")
    )
