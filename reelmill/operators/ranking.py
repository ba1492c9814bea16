"""Global ranking and top-N queries that avoid shuffling all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from reelmill.sources.workspace import materialize

PARTITION_ID_COLUMN = "_slice"
ROW_INDEX_COLUMN = "_place"

# Tied rows are processed in blocks of this size, so a very frequent value does not become a hot key.
TIE_BLOCK_ROWS = 1_000_000

SortOrder = Sequence[Column | str]


def row_index_in_partition() -> Column:
    """Return the 0-based row index within the partition: the lower 33 bits of ``monotonically_increasing_id``."""
    return monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def range_partition_and_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort ``df`` into range partitions of similar size, adding ``PARTITION_ID_COLUMN`` and ``ROW_INDEX_COLUMN``.

    ``order_by`` must uniquely identify each row, which lets a frequent value span several partitions.
    The result is materialized because the range boundaries are sampled and would change on recomputation.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {
                PARTITION_ID_COLUMN: spark_partition_id(),
                ROW_INDEX_COLUMN: row_index_in_partition(),
            }
        )
    )


def with_global_row_number(df: DataFrame, name: str, order_by: SortOrder) -> DataFrame:
    """Add a 1-based global row number, ordered by ``order_by``. The result is globally sorted by it.

    The row number is the row's index within its partition plus an offset derived from the sizes of the
    preceding partitions. Only the partition sizes are collected to the driver.
    """
    partitioned = range_partition_and_sort(df, order_by)
    partition_sizes = dict(partitioned.groupBy(PARTITION_ID_COLUMN).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    partition_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{PARTITION_ID_COLUMN}]"
    )
    return partitioned.withColumn(name, partition_offset + col(ROW_INDEX_COLUMN)).drop(
        PARTITION_ID_COLUMN, ROW_INDEX_COLUMN
    )


def with_average_ranks(
    ranked: DataFrame, rank_specs: dict[str, tuple[str, str]]
) -> DataFrame:
    """For each ``name: (value_col, ordinal_col)`` entry, add the average ordinal rank of rows with the same value."""
    result = ranked
    for name, (value_col, ordinal_col) in rank_specs.items():
        block_id = floor(col(ordinal_col) / TIE_BLOCK_ROWS)
        value_window = Window.partitionBy(value_col)
        average_rank = (
            F.min("first").over(value_window) + F.max("last").over(value_window)
        ) / 2
        tie_ranks = (
            ranked.groupBy(value_col, block_id.alias("_block"))
            .agg(F.min(ordinal_col).alias("first"), F.max(ordinal_col).alias("last"))
            .select(value_col, "_block", average_rank.alias(name))
        )
        result = result.withColumn("_block", block_id).join(
            tie_ranks, [value_col, "_block"]
        )
    return result.select(*ranked.columns, *rank_specs)


def top(df: DataFrame, order_by: SortOrder, count: int) -> DataFrame:
    """Return the top ``count`` rows with their ``rank``. Each task emits only its local top ``count`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(count)
        .withColumn("rank", row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame, by: SortOrder, order_by: SortOrder, count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group with their ``rank``.

    Spark also applies the row-number limit before the shuffle, so large groups are truncated map-side.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= count)
