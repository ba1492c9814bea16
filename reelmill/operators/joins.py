"""Broadcast and salted joins for data with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    zeroifnull,
)

# Broadcast threshold for a table with a few numeric columns, equivalent to tens of megabytes.
# Every ``ROW_BYTES`` bytes of string data count as one additional row.
BROADCAST_ROWS = 2_500_000
ROW_BYTES = 24

# Keys with more rows than this are salted, using enough buckets to keep a large cluster busy.
HOT_KEY_ROWS = 50_000
HOT_KEY_SALT_BUCKETS = 2_048

# Any key outside the top 1,000 holds less than 0.1% of the rows, so it is joined without salting.
MAX_HOT_KEYS = 1_000


def fits_broadcast(row_count: int) -> bool:
    return row_count <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, at_most: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow table if it is small enough; otherwise its joins shuffle.

    ``at_most`` is a known upper bound on the row count of a numeric table. If it is omitted, a job counts
    the rows and string bytes, so materialize ``df`` first.
    """
    if at_most is None:
        string_bytes = [
            zeroifnull(F.sum(octet_length(name)))
            for name, dtype in df.dtypes
            if dtype == "string"
        ]
        at_most = df.select(
            F.count("*") + sum(string_bytes, lit(0)) / ROW_BYTES
        ).first()[0]
    return broadcast(df) if fits_broadcast(at_most) else df


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of the join key ``key``, each with too many rows for a single task."""

    key: str
    values: tuple = ()

    @classmethod
    def among(cls, key_counts: DataFrame, key: str, count: str) -> HotKeys:
        """Detect the hot keys from a table of row counts with one row per key."""
        top_keys = (
            key_counts.filter(col(count) > HOT_KEY_ROWS)
            .orderBy(desc(count))
            .limit(MAX_HOT_KEYS)
        )
        return cls(key, tuple(row[key] for row in top_keys.select(key).collect()))

    def join(
        self,
        skewed_df: DataFrame,
        lookup_df: DataFrame,
        spread_by: str,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``skewed_df`` with ``lookup_df``, salting the hot keys. Supports inner, left, semi and anti joins.

        Rows with a hot key are salted by the hash of ``spread_by``, and only the lookup rows for hot keys
        are replicated across the salt buckets.
        """
        join_keys = [self.key, *also_on]
        if not self.values:
            return skewed_df.join(lookup_df, join_keys, how)
        num_buckets = when(
            col(self.key).isin(*self.values), HOT_KEY_SALT_BUCKETS
        ).otherwise(1)
        salted_df = skewed_df.withColumn("_part", pmod(F.hash(spread_by), num_buckets))
        replicated_df = lookup_df.withColumn(
            "_part", explode(sequence(lit(0), num_buckets - 1))
        )
        return salted_df.join(replicated_df, [*join_keys, "_part"], how).drop("_part")
