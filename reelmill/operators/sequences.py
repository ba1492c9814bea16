"""Group consecutive events into runs of equal values (SCD Type 2 history) or merged time intervals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
)

from reelmill.operators.ranking import (
    ROW_INDEX_COLUMN,
    PARTITION_ID_COLUMN,
    range_partition_and_sort,
)
from reelmill.sources.workspace import materialize


def build_scd2_history(
    events: DataFrame, key: str, time: str, tiebreak: str, value: str
) -> DataFrame:
    """Return one row per run of a key's consecutive events with the same ``value``, using null-safe equality.

    Output columns: the key, version (1-based), the value, valid_from, valid_to (the next run's start) and
    observations. Runs are detected within evenly sized range partitions and then merged across partition
    boundaries, so a hot key is still distributed over many tasks.
    """
    partitioned = range_partition_and_sort(
        events.select(key, time, tiebreak, value), [key, time, tiebreak]
    )
    partition_window = Window.partitionBy(key, PARTITION_ID_COLUMN).orderBy(
        ROW_INDEX_COLUMN
    )
    is_run_start = (row_number().over(partition_window) == 1) | ~col(value).eqNullSafe(
        lag(value).over(partition_window)
    )
    partial_runs = materialize(
        partitioned.withColumn("changes", is_run_start)
        .withColumn("piece", count_if("changes").over(partition_window))
        .groupBy(key, PARTITION_ID_COLUMN, "piece")
        .agg(
            F.min(value).alias(value),
            F.min(time).alias("valid_from"),
            count("*").alias("observations"),
        )
        .withColumn(
            "valid_to",
            lead("valid_from").over(
                Window.partitionBy(key, PARTITION_ID_COLUMN).orderBy("piece")
            ),
        )
    )
    return (
        partial_runs.join(
            _compute_partition_boundaries(partial_runs, key, value),
            [key, PARTITION_ID_COLUMN],
        )
        .groupBy(key, (col("earlier_runs") + col("piece")).cast("int").alias("version"))
        .agg(
            F.min(value).alias(value),
            F.min("valid_from").alias("valid_from"),
            max_by(coalesce("valid_to", "next_slice_from"), PARTITION_ID_COLUMN).alias(
                "valid_to"
            ),
            F.sum("observations").alias("observations"),
        )
    )


def _compute_partition_boundaries(
    partial_runs: DataFrame, key: str, value: str
) -> DataFrame:
    """Per key and partition, compute the number of runs that end before it and the next partition's start time."""
    key_window = Window.partitionBy(key).orderBy(PARTITION_ID_COLUMN)
    continues_previous_run = (row_number().over(key_window) > 1) & col(
        "opens"
    ).eqNullSafe(lag("closes").over(key_window))
    return (
        partial_runs.groupBy(key, PARTITION_ID_COLUMN)
        .agg(
            count("*").alias("pieces"),
            min_by(value, "piece").alias("opens"),
            max_by(value, "piece").alias("closes"),
            F.min("valid_from").alias("slice_from"),
        )
        .withColumn("new_runs", col("pieces") - continues_previous_run.cast("int"))
        .select(
            key,
            PARTITION_ID_COLUMN,
            (F.sum("new_runs").over(key_window) - col("pieces")).alias("earlier_runs"),
            lead("slice_from").over(key_window).alias("next_slice_from"),
        )
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: timedelta, weight_col: str
) -> DataFrame:
    """Merge each key's ``(started_at, ended_at)`` intervals that are at most ``max_gap`` apart, summing ``weight_col``.

    All intervals for a key are processed by one task, so pre-aggregate events to one interval per clock minute.
    """
    key_window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    merge_cutoff = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + lit(max_gap)
    return (
        intervals.withColumn("after_gap", col("started_at") > merge_cutoff)
        .withColumn("burst", count_if("after_gap").over(key_window))
        .groupBy(*keys, "burst")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum(weight_col).alias(weight_col),
        )
        .drop("burst")
    )
