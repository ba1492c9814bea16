"""Deduplicate the film collection and incrementally update the tables derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from reelmill.functions.json_text import with_json_object
from reelmill.operators.dedupe import first_per_key, last_per_key
from reelmill.operators.joins import HotKeys, broadcast_if_small
from reelmill.operators.sequences import build_scd2_history
from reelmill.plans.backup import get_new_documents
from reelmill.plans.counts import explode_countries
from reelmill.plans.crawl import filter_usable_responses
from reelmill.plans.snapshots import SnapshotIndex
from reelmill.sources import schemas
from reelmill.sources.film_table import (
    resolve_collection_name,
    get_distinct_film_ids,
    read_films_with_raw_json,
)
from reelmill.sources.results import Output, resolve_result_folder
from reelmill.sources.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_struct
from reelmill.sources.tables import read_films, read_responses, read_snapshot_lines
from reelmill.sources.versioned import VersionedTable
from reelmill.sources.workspace import materialize

# Maps each ratings table column to its source field in the rating struct.
RATING_FIELDS = {
    "rating": "rating.rating",
    "rating_imdb": "rating.ratingImdb",
    "critics": "rating.ratingFilmCritics",
}

# ``fetched_at`` and ``response_id`` version a row's values; ``action`` is the net effect of upserts on the row.
RATINGS_SCHEMA = build_struct(
    film_id=LONG,
    rating=DOUBLE,
    rating_imdb=DOUBLE,
    critics=STRING,
    fetched_at=TIMESTAMP,
    response_id=LONG,
    action=STRING,
)

COUNTRY_COUNTS_SCHEMA = build_struct(country=STRING, films=LONG)


def dedupe_collection(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Keep the first stored document per film id, write duplicates to ``dropped_copies``, and flag conflicts.

    Duplicates are detected using only the two id columns. Full documents are then joined only on the unique
    ``_id``, and compared only for duplicated film ids.
    """
    films = read_films_with_raw_json(spark, data_dir)
    results = resolve_result_folder(spark, output)
    collection_name = resolve_collection_name(spark, data_dir, results)
    film_id = col("data.filmId").alias("film_id")
    content = struct(*schemas.DOCUMENT_FIELDS)
    ids = films.select("_id", film_id).filter(col("film_id").isNotNull())
    groups = ids.groupBy("film_id").agg(
        F.min("_id").alias("kept_id"), count("*").alias("copies")
    )
    duplicate_groups = materialize(groups.filter(col("copies") > 1))
    duplicates = HotKeys.among(duplicate_groups, "film_id", "copies").join(
        ids, duplicate_groups, spread_by="_id"
    )
    ids_to_drop = broadcast_if_small(
        materialize(
            duplicates.filter(col("_id") != col("kept_id")).select("_id", "kept_id")
        )
    )

    tables = {
        collection_name: films.join(ids_to_drop, "_id", "left_anti"),
        "dropped_copies": films.join(ids_to_drop, "_id"),
    }
    deduplicated, dropped = results.write_all(tables).values()

    canonical_ids = broadcast_if_small(
        duplicate_groups.select(col("kept_id").alias("_id"), "copies")
    )
    duplicate_stats = (
        deduplicated.join(canonical_ids, "_id", "left_semi")
        .select("_id", content.alias("content"))
        .union(dropped.select("kept_id", content))
        .groupBy("_id")
        .agg(
            count("*").alias("copies"),
            (F.min("content") != F.max("content")).alias("conflicting"),
        )
    )
    report = (
        deduplicated.select("_id", film_id)
        .join(duplicate_stats, "_id", "left")
        .fillna({"copies": 1, "conflicting": False})
    )
    return report.withColumnRenamed("_id", "doc_id")


def extract_rating_observations(responses: DataFrame) -> DataFrame:
    """Extract the rating fields of every fetched film payload, with ``film_id``, ``fetched_at`` and ``response_id``."""
    schema = build_struct(schemas.DOCUMENT_KEY_SCHEMA, rating=schemas.RATING_SCHEMA)
    payloads = with_json_object(
        filter_usable_responses(responses, "film"), "payload", col("body"), schema
    )
    return _select_rating_fields(
        payloads.select("payload.*", "fetched_at", "response_id"),
        "fetched_at",
        "response_id",
    )


def get_initial_ratings(films: DataFrame) -> DataFrame:
    """Return the initial rows of the ratings table, taken from the first stored document per film id."""
    initial_ratings = first_per_key(
        _select_rating_fields(films, "_id"), ["film_id"], ["_id"]
    )
    return initial_ratings.drop("_id").withColumn("action", lit("unchanged"))


def merge_ratings(table: VersionedTable, responses: DataFrame) -> DataFrame:
    """Upsert each film's latest payload into the ratings table and commit a new version.

    A payload is applied only if it was fetched after the row's current values, so the merge is idempotent
    and handles late or out-of-order responses. A row's ``action`` is relative to the table's first version.
    """
    candidates = (
        table.latest()
        .drop("action")
        .unionByName(extract_rating_observations(responses))
    )
    # Initial rows have a null ``fetched_at`` and sort first, so any payload supersedes them.
    latest_ratings = last_per_key(
        candidates, ["film_id"], ["fetched_at", "response_id"]
    )
    values = struct(*RATING_FIELDS)
    initial_values = col("start")
    action = (
        when(initial_values.isNull(), "inserted")
        .when(values != initial_values, "updated")
        .otherwise("unchanged")
    )
    baseline = (
        table.read(*table.versions()[:1])
        .filter("action != 'inserted'")
        .select("film_id", values.alias("start"))
    )
    return table.commit(
        latest_ratings.join(baseline, "film_id", "left").withColumn("action", action)
    )


def upsert_latest_ratings(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Upsert each film's latest fetched ratings into the ratings table, seeding it from the collection if needed."""
    table = VersionedTable(
        spark, resolve_result_folder(spark, output).location("ratings"), RATINGS_SCHEMA
    )
    if not table.versions():
        table.commit(get_initial_ratings(read_films(spark, data_dir)))
    return merge_ratings(table, read_responses(spark, data_dir)).drop("response_id")


def rating_history(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Build an SCD Type 2 history of each film's site rating from repeated fetches."""
    observations = extract_rating_observations(read_responses(spark, data_dir))
    observations = observations.select(
        "film_id", "fetched_at", "response_id", "rating"
    ).distinct()
    history = build_scd2_history(
        observations,
        "film_id",
        time="fetched_at",
        tiebreak="response_id",
        value="rating",
    )
    return resolve_result_folder(spark, output).write("rating_history", history)


def update_country_counts(
    table: VersionedTable, counted_ids_table: VersionedTable, documents: DataFrame
) -> DataFrame:
    """Add ``documents`` to the country counts and commit a new version.

    The first version counts every input document. Each version records its film ids in ``counted_ids_table``,
    and later versions count only new ids, so replaying a load's documents is idempotent.
    """
    version = max(table.versions(), default=-1) + 1
    if version:
        counted_ids = counted_ids_table.accumulated(before=version)
        film_id = col("data.filmId")
        documents = documents.select("data").filter(film_id.isNotNull())
        documents = materialize(
            documents.join(counted_ids, film_id == counted_ids["film_id"], "left_anti")
        )
    counted_ids_table.commit(get_distinct_film_ids(documents), version)
    by_country = (
        table.latest()
        .unionByName(explode_countries(documents, lit(1).alias("films")))
        .groupBy("country")
    )
    return table.commit(by_country.agg(F.sum("films").alias("films")), version)


def update_counts_after_restore(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Incrementally update the stored country counts with the films added by restoring the snapshots."""
    films = read_films(spark, data_dir)
    results = resolve_result_folder(spark, output)
    table = VersionedTable(
        spark, results.location("country_counts"), COUNTRY_COUNTS_SCHEMA
    )
    counted_ids_table = VersionedTable(
        spark, results.location("counted_films"), build_struct(film_id=LONG)
    )
    counts_before = (
        table.read(0)
        if table.has(0)
        else update_country_counts(table, counted_ids_table, films)
    )
    index = SnapshotIndex.build(read_snapshot_lines(spark, data_dir))
    counts_after = update_country_counts(
        table, counted_ids_table, get_new_documents(index.lines, index.winners(), films)
    )
    return (
        counts_after.select("country", col("films").alias("films_after"))
        .join(
            counts_before.select("country", col("films").alias("films_before")),
            "country",
            "left",
        )
        .fillna(0)
        .withColumn("films_added", col("films_after") - col("films_before"))
        .select("country", "films_before", "films_added", "films_after")
    )


def _select_rating_fields(documents: DataFrame, *columns: str) -> DataFrame:
    rating_columns = [col(path).alias(name) for name, path in RATING_FIELDS.items()]
    ratings = documents.select(
        col("data.filmId").alias("film_id"), *rating_columns, *columns
    )
    return ratings.filter(col("film_id").isNotNull())
