"""Reports on credited people: career summaries, director-actor pairs and approximate counts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from reelmill.functions.evaluation import explode_no_inline, posexplode_no_inline
from reelmill.functions.fields import (
    decade_of,
    distinct_countries,
    distinct_person_ids,
    release_year,
    site_rating,
)
from reelmill.operators.dedupe import first_per_key
from reelmill.operators.joins import HotKeys
from reelmill.plans.counts import filter_by_year
from reelmill.sources.tables import read_films
from reelmill.sources.workspace import materialize

ALL_DECADES = -1

# A film is skewed if its director and actor counts both exceed this: it yields far more pairs than credits.
FEW_PEOPLE = 8

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# Per-partition frequency sketches are first merged into this many groups, so no single task reads them all.
SKETCH_MERGE_GROUPS = 256


def person_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each person's credit count, film count, main profession, active years and mean rating.

    Each document's credits are sorted, and only a person's first occurrence counts toward their films. This
    counts distinct films without shuffling a row per person and film.
    """
    credit = arrays_zip(
        col("persons.personId").alias("person_id"),
        col("persons.professionKey").alias("key"),
    )
    is_first_occurrence = ~col("credit.person_id").eqNullSafe(
        get("crew", col("place") - 1)["person_id"]
    )
    rating = when(col("is_first"), col("rating"))
    profession_sort_key = when(col("key").isNotNull(), struct(-col("credits"), "key"))
    return (
        read_films(spark, data_dir)
        .select(
            release_year().alias("year"),
            site_rating().alias("rating"),
            sort_array(credit).alias("crew"),
        )
        .select("*", posexplode_no_inline("crew").alias("place", "credit"))
        .select("credit.*", "year", "rating", is_first_occurrence.alias("is_first"))
        .filter(col("person_id").isNotNull())
        .groupBy("person_id", "key")
        .agg(
            count("*").alias("credits"),
            count_if("is_first").alias("films"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.sum(rating).alias("rating_total"),
            count(rating).alias("rated"),
        )
        .groupBy("person_id")
        .agg(
            F.sum("credits").alias("credits"),
            F.sum("films").alias("films"),
            F.min(profession_sort_key)["key"].alias("profession"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
            try_divide(F.sum("rating_total"), F.sum("rated")).alias("mean_rating"),
        )
    )


def director_actor_pairs(
    spark: SparkSession, data_dir: str, min_films: int = 2
) -> DataFrame:
    """Find director-actor pairs with at least ``min_films`` shared films, and the mean rating of those films.

    Films are deduplicated by id, keeping the first stored document. A film with few directors or few actors
    has about as many pairs as credits, so it is exploded map-side. The rest go through ``_join_skewed_casts``.
    """
    documents = (
        read_films(spark, data_dir)
        .filter(col("data.filmId").isNotNull())
        .select(
            "_id",
            col("data.filmId").alias("film_id"),
            site_rating().alias("rating"),
            distinct_person_ids("DIRECTOR").alias("directors"),
            distinct_person_ids("ACTOR").alias("actors"),
        )
    )
    films = materialize(first_per_key(documents, ["film_id"], ["_id"]))
    is_skewed = (array_size("directors") > FEW_PEOPLE) & (
        array_size("actors") > FEW_PEOPLE
    )
    casts = films.filter(~is_skewed).select(
        explode_no_inline("directors").alias("director_id"), "actors", "rating"
    )
    if films.filter(is_skewed).count():
        casts = casts.unionByName(_join_skewed_casts(films, is_skewed, min_films))
    return (
        casts.withColumn("actor_id", explode("actors"))
        .filter(col("director_id") != col("actor_id"))
        .groupBy("director_id", "actor_id")
        .agg(count("*").alias("films"), avg("rating").alias("mean_rating"))
        .filter(col("films") >= min_films)
    )


def approx_people_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people credited on each country's films, per decade and overall (-1).

    Only fixed-size HyperLogLog sketches are shuffled. The overall estimate is the union of the per-decade sketches.
    """
    sketches = (
        filter_by_year(read_films(spark, data_dir))
        .select(
            decade_of(col("year")).alias("decade"),
            distinct_person_ids().alias("people"),
            distinct_countries().alias("countries"),
        )
        .withColumn("country", explode_no_inline("countries"))
        .select(
            "country",
            "decade",
            posexplode_no_inline("people").alias("place", "person_id"),
        )
        .groupBy("country", "decade")
        .agg(
            count_if(col("place") == 0).alias("films"),
            hll_sketch_agg("person_id", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        sketches.withColumn("decade", explode(array("decade", lit(ALL_DECADES))))
        .groupBy("country", "decade")
        .agg(
            F.sum("films").alias("films"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("people"),
        )
    )


def approx_busiest_people(
    spark: SparkSession, data_dir: str, tolerance: float = 0.0001
) -> DataFrame:
    """Find the most credited people using a frequent-items sketch instead of an exact count per person.

    Everyone whose share of all credits is at least twice ``tolerance`` is included, and anyone below
    ``tolerance`` is excluded. The error in each count is less than ``tolerance`` times the total.
    """
    # The sketch's error is at most 3.5 / max_items_tracked of the total; this size keeps it under half the tolerance.
    max_items_tracked = math.ceil(8 / tolerance)
    top_k = math.ceil(1 / tolerance)
    frequent_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    )
    return (
        read_films(spark, data_dir)
        .select(explode("persons.personId").alias("person_id"))
        .filter(col("person_id").isNotNull())
        .groupBy(spark_partition_id() % SKETCH_MERGE_GROUPS)
        .agg(
            count("*").alias("total"),
            expr(f"approx_top_k_accumulate(person_id, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        # Group by a constant so that empty input yields no rows; the merge fails if it receives no sketches.
        .groupBy(lit("all"))
        .agg(F.sum("total").alias("total"), frequent_items.alias("frequent"))
        .select(inline("frequent").alias("person_id", "credits"), "total")
        .filter(col("credits") >= 1.5 * tolerance * col("total"))
    )


def _join_skewed_casts(
    films: DataFrame, is_skewed: Column, min_films: int
) -> DataFrame:
    """Join each director of a skewed film to its actors, repartitioning to spread the film across tasks.

    People with fewer than ``min_films`` films in a role cannot be in a qualifying pair, so they are filtered out first.
    """

    def get_eligible_credits(array_column: str, id_column: str) -> DataFrame:
        credit = explode(array_column).alias(id_column)
        counts = materialize(
            films.select(credit)
            .groupBy(id_column)
            .count()
            .filter(col("count") >= min_films)
        )
        credits = films.filter(is_skewed).select("film_id", "rating", credit)
        return HotKeys.among(counts, id_column, "count").join(
            credits, counts, spread_by="film_id", how="left_semi"
        )

    actors = (
        get_eligible_credits("actors", "actor_id")
        .groupBy("film_id")
        .agg(collect_list("actor_id").alias("actors"))
    )
    casts = get_eligible_credits("directors", "director_id").join(actors, "film_id")
    return casts.repartition("film_id", "director_id").drop("film_id")
