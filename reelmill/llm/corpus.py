"""Corpus table readers, and the text, word and row key definitions shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, to_json, xxhash64

from reelmill.operators.joins import broadcast_if_small
from reelmill.operators.ranking import top_n_per_group
from reelmill.sources.tables import get_table_path, write_parquet
from reelmill.sources.workspace import new_folder, stage_as_parquet

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table: ``quality`` and ``toxic`` (each 0, 1 or null) for a subset of ``doc_id`` values."""
    return spark.read.parquet(get_table_path(data_dir, "labels"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table: ``page_id``, ``url`` and raw ``html``."""
    return spark.read.parquet(get_table_path(data_dir, "pages"))


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def document_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_hash() -> Column:
    """Hash the text to distinguish rows that share an id, so a narrow result can be joined back to its documents."""
    return xxhash64(text_or_empty()).alias("text_hash")


def add_row_key(documents: DataFrame, *extra_keys: Column) -> DataFrame:
    """Nest each row in a ``document`` struct and add a ``row`` join key. Struct keys match even with null fields."""
    row_key = struct(document_id(), text_hash(), *extra_keys)
    return documents.select(row_key.alias("row"), struct("*").alias("document"))


def kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``documents`` to the rows that ``decisions`` flags as ``kept``, preserving all columns.

    ``decisions`` must have ``doc_id`` and ``text_hash`` for every row. At most one row is kept per such pair.
    """
    grouped = decisions.groupBy(struct("doc_id", "text_hash").alias("row"))
    key_stats = grouped.agg(F.max("kept").alias("kept"), count("*").alias("rows"))
    affected = stage_as_parquet(key_stats.filter("not kept or rows > 1"), "affected")
    keyed = add_row_key(documents)
    unaffected = keyed.join(
        broadcast_if_small(affected.select("row")), "row", "left_anti"
    ).select("document.*")
    if affected.filter("kept").isEmpty():
        return unaffected
    duplicates = keyed.join(
        broadcast_if_small(affected.filter("kept").select("row")), "row", "left_semi"
    )
    return unaffected.union(
        top_n_per_group(duplicates, ["row"], [to_json("document")], 1).select(
            "document.*"
        )
    )


def stage_texts(df: DataFrame, label: str) -> DataFrame:
    """Like ``stage_as_parquet``, but with zstd, since wide rows benefit from stronger compression."""
    return write_parquet(
        df, new_folder(df.sparkSession, label), "errorifexists", compression="zstd"
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    Spark's default suits narrow rows. With full document text, the JVM and every Python worker would each allocate
    and retain several 64 MB off-heap buffers.
    """
    if spark.conf.get(ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
