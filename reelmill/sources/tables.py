"""Readers for the input tables. Each is stored at ``<data_dir>/<name>.parquet``, as a file or a folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline, lit
from pyspark.sql.types import StructType

from reelmill.sources import schemas
from reelmill.sources.storage import SUCCESS_MARKER_OPTIONS, join_path, exists


def get_table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the film collection, one row per document. ``_id`` is unique, but ``data.filmId`` may repeat."""
    return read_table(spark, data_dir, "films")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw crawler responses. Rows that share a ``response_id`` are exact duplicates."""
    return read_table(spark, data_dir, "responses")


def read_crawl_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, unparsed arguments of each crawler run."""
    return read_table(spark, data_dir, "crawl_runs")


def read_snapshot_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ingested snapshot files, one row per line."""
    return read_table(spark, data_dir, "snapshot_lines")


def read_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exchange rates in US dollars per unit, one row per currency."""
    return read_table(spark, data_dir, "rates")


def write_parquet(
    df: DataFrame, path: str, mode: str = "overwrite", **options: object
) -> DataFrame:
    """Write ``df`` with the success marker that ``is_complete`` checks, and return the table read back."""
    df.write.options(**options, **SUCCESS_MARKER_OPTIONS).parquet(path, mode)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order, filling any that are missing from ``df`` with nulls."""
    missing_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in df.columns
    }
    return df.withColumns(missing_columns).select(*schema.names)


def create_label_table(
    spark: SparkSession, **columns: Sequence[str | int]
) -> DataFrame:
    """Create a table of a report's fixed row labels, to join with metrics that may not cover every label."""
    return spark.range(1).select(
        inline(arrays_zip(*[lit(list(columns[name])).alias(name) for name in columns]))
    )


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a table that the optimiser knows is empty, so joins against it are optimised away."""
    return align_to_schema(spark.range(1).drop("id"), schema).limit(0)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else create_empty_table(spark, schema)
    )
