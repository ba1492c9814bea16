"""Read and write snapshot files: UTF-8 JSON arrays with a count header and one document per line.

[
{"count": 2},
{"data": {"filmId": 1}},
{"data": {"filmId": 2}}
]
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    format_string,
    lit,
    lpad,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from reelmill.functions.json_text import strip_trailing_comma
from reelmill.operators.ranking import row_index_in_partition
from reelmill.sources.workspace import stage_as_parquet

OPENING_BRACKET = "["
CLOSING_BRACKET = "]"

_HEADER_TEMPLATE = '{"count": %d}'
_FRAMING_LINE_PATTERN = r'\A(?:\[|\]|\{"count": [0-9]+\},?)\z'


def read_snapshot_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the text files at ``path`` as ``(file_name, line_no, line)``."""
    return add_line_numbers(scan_lines(spark.read, path))


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read each ``line`` with its ``file_name`` and the start offset of its file split (``block``)."""
    return reader.text(path, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    )


def add_line_numbers(scanned_df: DataFrame) -> DataFrame:
    """Add ``line_no`` to the output of ``scan_lines``, which must not have been shuffled.

    A large file is read in parallel splits. Monotonically increasing ids number the lines within a split,
    and a running sum of the splits' line counts converts them to line numbers. The lines are staged first
    because a second scan could split the file differently.
    """
    lines_df = stage_as_parquet(
        scanned_df.withColumn("row_id", monotonically_increasing_id()), "snapshot-lines"
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets_df = (
        lines_df.groupBy("file_name", "block")
        .agg(count("*").alias("lines"), F.max("row_id").alias("last_id"))
        .select(
            "file_name", "block", (cumulative_lines - col("last_id")).alias("shift")
        )
    )
    line_no = (col("row_id") + col("shift")).alias("line_no")
    return lines_df.join(offsets_df, ["file_name", "block"]).select(
        "file_name", line_no, "line"
    )


def write_snapshot_files(
    df: DataFrame,
    record_col: Column,
    order_by: Sequence[str],
    path: str,
    num_files: int | None = None,
    overwrite: bool = False,
) -> None:
    """Write the ``record_col`` text of every row to ``path/shard=N/``. Each file is a self-contained snapshot.

    By default each partition becomes one file, with no shuffle. With ``num_files`` the rows are range
    partitioned into at most that many files, so the ``order_by`` ordering also holds across files.
    """
    if df.isEmpty():
        empty_snapshot = "\n".join(
            [OPENING_BRACKET, _HEADER_TEMPLATE % 0, CLOSING_BRACKET]
        )
        lines_df = df.sparkSession.range(1).select(
            _format_shard_name(lit(0)).alias("shard"), lit(empty_snapshot).alias("text")
        )
    else:
        lines_df = _framed(
            df.repartitionByRange(num_files, *order_by) if num_files else df,
            record_col,
            order_by,
        )
    writer = lines_df.write.mode("overwrite" if overwrite else "errorifexists")
    writer.options(maxRecordsPerFile=0, partitionOverwriteMode="static").partitionBy(
        "shard"
    ).text(path, lineSep="\n")


def read_written_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``record`` text from the output of ``write_snapshot_files``, relying on its exact framing format."""
    line = col("value")
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines_df.filter(~line.rlike(_FRAMING_LINE_PATTERN)).select(
        strip_trailing_comma(line).alias("record")
    )


def _framed(df: DataFrame, record_col: Column, order_by: Sequence[str]) -> DataFrame:
    """Add brackets and a count header to each partition. Indexing rows in reverse gives the first row the count."""
    numbered_df = (
        df.sortWithinPartitions(*[desc(name) for name in order_by])
        .withColumns(
            {
                "_following": row_index_in_partition(),
                "shard": _format_shard_name(spark_partition_id()),
            }
        )
        .sortWithinPartitions("shard", desc("_following"))
        .withColumn("_place", row_index_in_partition())
    )
    remaining_rows = col("_following")
    prefix = when(
        col("_place") == 0,
        format_string(f"{OPENING_BRACKET}\n{_HEADER_TEMPLATE},\n", remaining_rows + 1),
    ).otherwise("")
    suffix = when(remaining_rows == 0, f"\n{CLOSING_BRACKET}").otherwise(",")
    return numbered_df.select("shard", concat(prefix, record_col, suffix).alias("text"))


def _format_shard_name(shard_id: Column) -> Column:
    """Zero-pad the shard id so that file names sort in row order."""
    return lpad(shard_id.cast("string"), 8, "0")
