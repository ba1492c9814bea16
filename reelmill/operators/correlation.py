"""Spearman's rank correlation, computed globally or per group."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sqrt, try_divide

from reelmill.operators.ranking import PARTITION_ID_COLUMN, range_partition_and_sort
from reelmill.sources.workspace import materialize

# Maximum number of distinct (x, y) pairs ranked with plain window functions; larger inputs use a distributed sort.
WINDOW_CELLS = 250_000


def count_value_pairs(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences (``n``) of each ``(x, y)`` pair. Heavily tied data reduces to a few thousand rows."""
    return pairs.groupBy(*by, "x", "y").agg(count("*").alias("n"))


def spearman(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the number of ``pairs`` and the exact ``rho`` of the non-null columns ``x`` and ``y``, per group.

    Ties get their average rank. ``rho`` is null if there are fewer than two pairs or either column is constant.
    """
    return spearman_from_counts(materialize(count_value_pairs(pairs, by)), by)


def spearman_from_counts(pair_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``spearman`` from the stored or materialized output of ``count_value_pairs``."""
    if pair_counts.count() <= WINDOW_CELLS:
        ranked = pair_counts.withColumns(
            {f"{axis}_rank": _centred_rank(by, axis) for axis in "xy"}
        )
    else:
        ranked = _rank_by_partition(pair_counts, by)
    x = col("x_rank")
    y = col("y_rank")
    n = col("n")
    return ranked.groupBy(*by).agg(
        coalesce(F.sum(n), lit(0)).alias("pairs"),
        try_divide(F.sum(n * x * y), sqrt(F.sum(n * x * x) * F.sum(n * y * y))).alias(
            "rho"
        ),
    )


def bin_by_quantile(
    df: DataFrame, columns: Sequence[str], num_bins: int = 200
) -> DataFrame:
    """Replace each of the double ``columns`` with the index of its approximate quantile bin.

    Each quantile value gets its own bin, separate from the intervals between quantiles, so a frequent value
    is not tied with other values. Ranks shift by less than ``1 / num_bins`` of the row count.
    """
    quantiles = df.approxQuantile(
        list(columns), [i / num_bins for i in range(num_bins + 1)], 0.1 / num_bins
    )
    splits = []
    for values in quantiles:
        edges = {
            edge
            for value in values or [0.0]
            for edge in (value, math.nextafter(value, math.inf))
        }
        splits.append(sorted({-math.inf, *edges, math.inf}))
    bin_cols = [f"_{name}_code" for name in columns]
    binned = Bucketizer(
        splitsArray=splits, inputCols=list(columns), outputCols=bin_cols
    ).transform(df)
    return binned.select(
        *[
            col(bin_col).cast("int").alias(name)
            for bin_col, name in zip(bin_cols, columns)
        ]
    )


def _centred_rank(by: Sequence[str], value: str) -> Column:
    """Return a value's average rank minus the group's mean rank: (weight below - weight above) / 2."""
    window = Window.partitionBy(*by).orderBy(value)
    cumulative_count = F.sum("n").over(
        window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    tie_count = F.sum("n").over(
        window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    total_count = F.sum("n").over(
        window.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return cumulative_count - (tie_count + total_count) / 2


def _rank_by_partition(pair_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add centred ranks, computed as a value's centred rank within its partition plus the partition's centred rank."""
    group_cols = [*by, "axis"]
    value_counts = (
        pair_counts.unpivot([*by, "n"], ["x", "y"], "axis", "value")
        .groupBy(*group_cols, "value")
        .agg(F.sum("n").alias("n"))
    )
    partitioned = range_partition_and_sort(value_counts, [*group_cols, "value"])
    partition_ranks = (
        partitioned.groupBy(*group_cols, PARTITION_ID_COLUMN)
        .agg(F.sum("n").alias("n"))
        .select(
            *group_cols,
            PARTITION_ID_COLUMN,
            _centred_rank(group_cols, PARTITION_ID_COLUMN).alias("slice_rank"),
        )
    )
    rank = col("slice_rank") + _centred_rank(
        [*group_cols, PARTITION_ID_COLUMN], "value"
    )
    ranks = partitioned.join(
        partition_ranks, [*group_cols, PARTITION_ID_COLUMN]
    ).withColumn("rank", rank)
    for axis in "xy":
        axis_ranks = (
            ranks.filter(col("axis") == axis)
            .select(*by, "value", "rank")
            .toDF(*by, axis, f"{axis}_rank")
        )
        # Both sides are shuffled for this join, so adaptive query execution can split skewed partitions.
        pair_counts = pair_counts.join(axis_ranks, [*by, axis])
    return pair_counts
