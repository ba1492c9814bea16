"""Deterministically salt duplicate rows so that heavily skewed data can be spread across tasks.

Hashing cannot separate identical rows, and a random salt would change on task retry. Instead, duplicates are
counted (mostly map-side, before the shuffle) and regenerated with a sequence number each. Since the rows are
identical, the order of numbering is irrelevant and the result is independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence, struct, xxhash64

from reelmill.llm.corpus import get_shuffle_partitions
from reelmill.operators.joins import HotKeys

# Maximum number of duplicate rows represented by one shuffled record.
DUPLICATE_BLOCK_SIZE = 4_096


def number_duplicates(df: DataFrame) -> DataFrame:
    """Add a ``twin`` column with each row's zero-based index among its exact duplicates. Nulls compare equal."""
    counts_df = df.select(struct("*").alias("row")).groupBy("row").count()
    blocks_df = counts_df.withColumn(
        "first", explode(sequence(lit(0), col("count") - 1, lit(DUPLICATE_BLOCK_SIZE)))
    )
    duplicate_indices = sequence(
        "first", least(col("first") + DUPLICATE_BLOCK_SIZE, "count") - 1
    )
    return blocks_df.repartition(get_shuffle_partitions(df), "row", "first").select(
        "row.*", explode(duplicate_indices).alias("twin")
    )


def number_hot_key_duplicates(df: DataFrame) -> DataFrame:
    """Apply ``number_duplicates`` only to rows whose ``doc_id`` is a hot key, to avoid shuffling other wide rows.

    All other rows get ``twin`` 0. Hot key detection reads only the ``doc_id`` column.
    """
    key = xxhash64("doc_id")
    hot_keys = HotKeys.among(
        df.groupBy(key.alias("key")).count(), "key", "count"
    ).values
    unnumbered_df = df.withColumn("twin", lit(0).cast("bigint"))
    if not hot_keys:
        return unnumbered_df
    return unnumbered_df.filter(~key.isin(*hot_keys)).union(
        number_duplicates(df.filter(key.isin(*hot_keys)))
    )
