"""The Parquet film collection that the load jobs write to."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from reelmill.operators.joins import fits_broadcast
from reelmill.operators.ranking import with_global_row_number
from reelmill.sources import schemas
from reelmill.sources.results import ResultFolder
from reelmill.sources.storage import is_complete, is_same_path
from reelmill.sources.tables import (
    align_to_schema,
    create_empty_table,
    read_or_empty,
    get_table_path,
    write_parquet,
)
from reelmill.sources.workspace import materialize, stage_as_parquet

# ``raw_json`` is the original document, including fields that are not in the declared schema.
# ``file_name`` and ``line_no`` record the lineage of a restored document.
STORED_FILMS_SCHEMA = schemas.build_struct(
    schemas.FILMS_SCHEMA,
    raw_json=schemas.STRING,
    file_name=schemas.STRING,
    line_no=schemas.LONG,
)


class EmptyOverwriteError(ValueError):
    """Raised when an overwrite has no documents to load. The existing documents are left unchanged."""


@dataclass(frozen=True)
class FilmTable:
    """A plain Parquet folder of documents that supports one writer at a time.

    Loads append only film ids that are not already in the table, which makes them idempotent: a retry
    skips whatever an interrupted load committed and adds the rest.
    """

    spark: SparkSession
    path: str

    @classmethod
    def working_copy(
        cls, spark: SparkSession, data_dir: str, results: ResultFolder
    ) -> FilmTable:
        """Return a table under ``results``, copying the collection into it unless an earlier run already did."""
        table = cls(
            spark, results.location(resolve_collection_name(spark, data_dir, results))
        )
        if not is_complete(spark, table.path):
            table.write(
                read_films_with_raw_json(spark, data_dir).join(
                    table.read(), "_id", "left_anti"
                )
            )
        return table

    @classmethod
    def preview_of_copy(
        cls, spark: SparkSession, data_dir: str, results: ResultFolder
    ) -> DataFrame:
        """Return the documents that ``working_copy`` will contain, without waiting for the copy."""
        table = cls(
            spark, results.location(resolve_collection_name(spark, data_dir, results))
        )
        return (
            table.read()
            if is_complete(spark, table.path)
            else read_films_with_raw_json(spark, data_dir)
        )

    def read(self) -> DataFrame:
        """Read the current documents, or return an empty DataFrame if the table does not exist yet."""
        return read_or_empty(self.spark, self.path, STORED_FILMS_SCHEMA)

    def kept_documents(self, clear: bool) -> DataFrame:
        """Return the existing documents that a load retains, or an empty DataFrame if ``clear`` is set."""
        return (
            create_empty_table(self.spark, STORED_FILMS_SCHEMA)
            if clear
            else self.read()
        )

    def added_since(self, previous_df: DataFrame) -> DataFrame:
        """Return the documents added since ``previous_df``, an earlier state of this table."""
        max_id = get_max_id(previous_df)
        return (
            self.read() if max_id is None else self.read().filter(col("_id") > max_id)
        )

    def write(
        self, documents_df: DataFrame, *, clear: bool = False, force: bool = False
    ) -> None:
        """Append the documents, or with ``clear`` overwrite via ``stage_replacement``. Creates the table if needed."""
        documents_df = align_to_schema(documents_df, STORED_FILMS_SCHEMA)
        if clear:
            write_parquet(
                stage_replacement(documents_df, self.read(), force),
                self.path,
                "overwrite",
            )
        else:
            write_parquet(documents_df, self.path, "append")


def stage_replacement(
    documents_df: DataFrame, existing_df: DataFrame, force: bool
) -> DataFrame:
    """Stage ``documents_df`` before an overwrite. Replacing existing data with empty input requires ``force``."""
    staged_df = stage_as_parquet(documents_df, "replacement")
    if not force and staged_df.isEmpty() and not existing_df.isEmpty():
        raise EmptyOverwriteError(
            "the input holds no loadable document, and clearing would leave an empty collection"
        )
    return staged_df


def read_films_with_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the collection with the raw JSON retained by loads, for jobs that copy or export documents."""
    return spark.read.schema(STORED_FILMS_SCHEMA).parquet(
        get_table_path(data_dir, "films")
    )


def resolve_collection_name(
    spark: SparkSession, data_dir: str, results: ResultFolder
) -> str:
    """Return the output collection's name, chosen so that ``results`` can itself be used as a data folder."""
    if is_same_path(spark, data_dir, results.path):
        raise ValueError(
            f"this job writes a collection, which would replace its own input in {data_dir}"
        )
    return "films.parquet"


def get_distinct_film_ids(films_df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``film_id`` values of a collection."""
    return (
        films_df.select(col("data.filmId").alias("film_id"))
        .filter(col("film_id").isNotNull())
        .distinct()
    )


def get_max_id(films_df: DataFrame) -> int | None:
    return films_df.agg(F.max("_id")).first()[0]


def assign_ids_to_new_films(
    incoming_df: DataFrame, existing_df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose ``film_id`` is not in ``existing_df``, materialized and with a new ``_id``.

    ``incoming_df`` should be narrow and unique on ``film_id``. New ids continue from the highest existing
    ``_id`` in ``order_by`` order. ``existing_df`` is scanned once.
    """
    incoming_df = materialize(incoming_df)
    film_id = col("data.filmId")
    if fits_broadcast(incoming_df.count()):
        # For a small load, broadcast its ids. Unmatched existing rows aggregate into a single null-key row.
        joined_df = existing_df.join(
            broadcast(incoming_df.select("film_id")), film_id == col("film_id"), "left"
        )
        existing_ids_df = broadcast(
            materialize(joined_df.groupBy("film_id").agg(F.max("_id").alias("_id")))
        )
    else:
        existing_ids_df = materialize(
            existing_df.groupBy(film_id.alias("film_id")).agg(F.max("_id").alias("_id"))
        )
    numbered_df = with_global_row_number(
        incoming_df.join(existing_ids_df, "film_id", "left_anti"), "_id", order_by
    )
    return numbered_df.withColumn(
        "_id", col("_id") + (get_max_id(existing_ids_df) or 0)
    )
