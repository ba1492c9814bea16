"""Exact deduplication using an extendible hash index on shared storage.

The directory maps the leading bits of a text's hash key to a bucket, and doubles until no bucket is over capacity.
Each partition (``owner``) covers a range of buckets, resolves hash collisions by comparing bytes and chaining the
distinct texts, and writes its own file. More hash bits cannot separate identical texts, so a bucket skewed by
duplicates is salted across several partitions, whose entries are merged in a second pass.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    octet_length,
    pmod,
    posexplode,
    replace,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelmill.llm.corpus import (
    ASCII_WHITESPACE,
    document_id,
    get_shuffle_partitions,
    text_hash,
    text_or_empty,
)
from reelmill.llm.twins import number_hot_key_duplicates
from reelmill.sources.storage import join_path
from reelmill.sources.tables import write_parquet
from reelmill.sources.workspace import new_folder, stage_as_parquet

KEY_BITS = 63
BUCKET_BYTES = 1 << 20

# The directory is broadcast, so it is capped at 2 ** MAX_DEPTH slots. Beyond that, buckets grow instead.
MAX_DEPTH = 21

# Estimated per-row overhead in a bucket, excluding the text.
_ROW_BYTES = 48


@dataclass(frozen=True)
class HashIndex:
    """``directory`` has one row per slot. ``entries`` has one per partition and distinct text, with its ``members``."""

    directory: DataFrame
    entries: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        index_dir: str,
        bucket_bytes: int = BUCKET_BYTES,
        hash_fn: Callable[[Column], Column] = xxhash64,
    ) -> HashIndex:
        """Build the index in a new ``index_dir``. ``hash_fn`` returns 64 bits; collisions only affect performance."""
        text = text_or_empty()
        num_partitions = get_shuffle_partitions(documents)
        content = reduce(
            lambda acc, char: replace(acc, lit(char), lit("")), ASCII_WHITESPACE, text
        ).cast("binary")
        # Sort members so that the row to keep comes first: longest text, then smallest id, nulls last.
        sort_keys = [
            (-length(text)).alias("shortness"),
            col("doc_id").isNull().alias("has_no_id"),
            document_id(),
        ]
        rows = documents.select(
            document_id(),
            content.alias("content"),
            struct(*sort_keys, text_hash()).alias("member"),
        )
        rows = rows.withColumn(
            "key", shiftrightunsigned(hash_fn(col("content")), 64 - KEY_BITS)
        )

        directory, depth = _grow_directory(rows, bucket_bytes, num_partitions)
        directory = write_parquet(
            directory, join_path(index_dir, "directory"), "errorifexists"
        )
        with_slot = number_hot_key_duplicates(rows).withColumn(
            "slot", _directory_slot(depth)
        )
        with_bucket = with_slot.join(broadcast(directory), "slot", "left")
        partition_id = (
            col("first_owner") + pmod(F.hash("member", "twin"), col("owners"))
        ) % num_partitions
        partitioned = with_bucket.select(
            partition_id.cast("int").alias("owner"),
            "key",
            (col("owners") > 1).alias("overflows"),
            "content",
            "member",
        ).repartitionById(num_partitions, "owner")

        collision_window = Window.partitionBy("owner", "key").orderBy("content")
        entries = (
            partitioned.groupBy("owner", "key", "overflows", "content")
            .agg(sort_array(collect_list("member")).alias("members"))
            .withColumns(
                {
                    "link": row_number().over(collision_window),
                    "text_sha256": sha2("content", 256),
                }
            )
        )
        return cls(
            directory,
            write_parquet(
                entries,
                join_path(index_dir, "entries"),
                "errorifexists",
                compression="zstd",
            ),
        )

    @classmethod
    def open(cls, spark: SparkSession, index_dir: str) -> HashIndex:
        """Load an index built by an earlier job."""
        return cls(
            spark.read.parquet(join_path(index_dir, "directory")),
            spark.read.parquet(join_path(index_dir, "entries")),
        )

    def verdicts(self) -> DataFrame:
        """Return one deduplication decision per indexed document; see ``find_exact_duplicates``."""
        group_columns = {
            "keeper": col("members")[0],
            "group_size": size("members").cast("bigint"),
            "leads": lit(True),
        }
        unsalted = self.entries.filter("not overflows")
        salted = self.entries.filter("overflows")

        # Each text has at most one entry per partition. Merge the entries without their member arrays.
        content_window = Window.partitionBy("key", "content")
        merged = salted.withColumns(group_columns).select(
            "owner",
            "key",
            "link",
            F.min("keeper").over(content_window).alias("keeper"),
            F.sum("group_size").over(content_window).alias("group_size"),
            (row_number().over(content_window.orderBy("keeper", "owner")) == 1).alias(
                "leads"
            ),
        )
        groups = unsalted.withColumns(group_columns).unionByName(
            salted.join(merged, ["owner", "key", "link"])
        )
        return groups.select(
            "*", posexplode("members").alias("place", "member")
        ).select(
            "member.doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (col("leads") & (col("place") == 0)).alias("kept"),
            "text_sha256",
            "member.text_hash",
        )


def find_exact_duplicates(
    documents: DataFrame, index_dir: str | None = None
) -> DataFrame:
    """Group rows whose texts are identical after removing all ASCII whitespace.

    Returns one row per input row: ``doc_id``, the ``keep_id`` of the retained row, ``group_size``, ``kept``, the
    ``text_sha256`` of the text without whitespace, and ``text_hash``. The row with the most code points is
    retained, with ties broken by smallest id, nulls last. Null, empty and blank texts form one group. Fully
    duplicated rows are all counted, and exactly one row per group is ``kept``. Other columns are ignored, and empty
    input produces empty output. The index is written to ``index_dir``, or to the shared workspace by default.
    """
    output_dir = index_dir or new_folder(documents.sparkSession, "hash-index")
    return HashIndex.build(documents, output_dir).verdicts()


def _directory_slot(depth: int) -> Column:
    return shiftright("key", KEY_BITS - depth)


def _grow_directory(
    rows: DataFrame, bucket_bytes: int, num_partitions: int
) -> tuple[DataFrame, int]:
    """Return the directory and its depth. A ``bucket`` is identified by its first slot and spans ``owners`` partitions."""
    row_bytes = octet_length("content").cast("bigint") + _ROW_BYTES
    size_aggs = [
        F.sum("stored").alias("stored"),
        F.sum("arriving").alias("arriving"),
        F.max("largest").alias("largest"),
    ]
    key_sizes = rows.groupBy("key").agg(
        F.max(row_bytes).alias("stored"), F.sum(row_bytes).alias("arriving")
    )
    histogram = key_sizes.withColumn("largest", col("stored")).groupBy(
        _directory_slot(MAX_DEPTH).alias("cell")
    )
    histogram = stage_as_parquet(
        histogram.agg(F.min("key").alias("key"), *size_aggs), "loads"
    )

    total_bytes = histogram.agg(F.sum("stored")).first()[0] or 0
    capacity = max(bucket_bytes, 1 + (total_bytes >> (MAX_DEPTH - 1)))
    # Exclude the largest text so that a single oversized document does not trigger a split.
    needs_split = coalesce(col("stored") - col("largest") > capacity, lit(False))

    # Start at the smallest depth where the average bucket is below capacity.
    depth = (total_bytes // capacity).bit_length()
    slots = rows.sparkSession.range(1 << depth).selectExpr(
        "id AS slot", "id AS bucket", f"{depth} AS depth"
    )
    while True:
        bucket_sizes = (
            histogram.withColumn("slot", _directory_slot(depth))
            .join(broadcast(slots), "slot")
            .groupBy("bucket")
            .agg(*size_aggs)
        )
        slots = stage_as_parquet(
            slots.join(broadcast(bucket_sizes), "bucket", "left"), "directory"
        )
        if depth == MAX_DEPTH or slots.filter(needs_split).isEmpty():
            break
        doubled = slots.withColumn(
            "slot", explode(array(col("slot") * 2, col("slot") * 2 + 1))
        )
        bucket = (
            when(needs_split, col("slot")).otherwise(col("bucket") * 2).alias("bucket")
        )
        slots = doubled.select(
            "slot", bucket, (col("depth") + needs_split.cast("int")).alias("depth")
        )
        depth += 1

    first_partition = shiftright(col("bucket") * num_partitions, depth)
    num_salts = least(
        greatest(floor(col("arriving") / capacity), lit(1)), lit(num_partitions)
    )
    return (
        slots.select(
            "slot",
            "bucket",
            "depth",
            first_partition.alias("first_owner"),
            num_salts.alias("owners"),
        ),
        depth,
    )
