"""Streaming job runner and file source readers."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from reelmill.session import settings
from reelmill.sources import schemas
from reelmill.sources.results import ResultFolder
from reelmill.sources.storage import (
    join_path,
    list_complete_subfolders,
    get_file_signature,
    is_complete,
    get_total_bytes,
)
from reelmill.sources.tables import read_table, get_table_path, write_parquet

BATCH_BYTES_CONFIG_KEY = "spark.reelmill.stream.batchBytes"
BATCH_BYTES_PER_CORE = 128 << 20

BACKFILL_BATCHES = 3
BACKFILL_ROWS_PER_FILE = 25_000

# Serialise query starts so that one query does not inherit another's temporary config overrides.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame (``rows``), its ``foreachBatch`` handler and a reader for the result table.

    After a restart Spark may replay the last batch with the same id, so ``commit`` must be idempotent.
    The checkpoint is stored in the ``home`` folder, alongside the job's tables. Every state partition
    writes files in every batch, so jobs with small state should set ``state_partitions``.
    """

    rows: DataFrame
    commit: Callable[[DataFrame, int], object]
    result: Callable[[], DataFrame]
    home: ResultFolder
    output_mode: str = "append"
    state_partitions: int | None = None

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``5 minutes``. If omitted, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .foreachBatch(self.commit)
            .trigger(**trigger)
        )
        conf_overrides = (
            {"spark.sql.shuffle.partitions": self.state_partitions}
            if self.state_partitions
            else {}
        )
        # A query copies the session config when it starts, so the overrides can be reverted afterwards.
        with _QUERY_START_LOCK, settings(self.rows.sparkSession, conf_overrides):
            return writer.option(
                "checkpointLocation", self.home.location("state/progress")
            ).start()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the result table."""
        self.start().awaitTermination()
        return self.result()


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input size of a micro-batch in bytes. A single larger file can exceed it."""
    default_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) or default_bytes)


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader that limits batches to ``files_per_batch`` if given, otherwise to ``get_max_batch_bytes``."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": get_max_batch_bytes(spark)}
    )
    # By default, Spark ignores files more than a week older than the newest file.
    return spark.readStream.options(**rate_limit, maxFileAge="36500d")


def read_landing_folder(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``path``, using the declared schema of ``table_name``."""
    return (
        create_stream_reader(spark, files_per_batch)
        .schema(schemas.TABLE_SCHEMAS[table_name])
        .parquet(path)
    )


def read_backfill_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    home: ResultFolder,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Stream a stored table in batches limited to both ``get_max_batch_bytes`` and a third of the table.

    A folder is streamed in place regardless of its file count, so files added later are always picked up. A
    single-file table cannot gain files, and a batch cannot read part of a file, so its ``columns`` are first
    split into smaller files in a staging folder. The split happens only once.
    """
    source_df = read_table(spark, data_dir, table_name)
    path = get_table_path(data_dir, table_name)
    signature = get_file_signature(spark, path)
    staging_dir = home.location("state/backfill")
    if set(list_complete_subfolders(spark, staging_dir)) - {signature}:
        raise ValueError(
            f"{path} has been replaced since {home.path} began to follow it; start in a new folder"
        )
    if signature:
        path = join_path(staging_dir, signature)
        if not is_complete(spark, path):
            rows_per_file = min(
                math.ceil(source_df.count() / BACKFILL_BATCHES), BACKFILL_ROWS_PER_FILE
            )
            write_parquet(
                source_df.select(*columns), path, maxRecordsPerFile=rows_per_file
            )
    max_bytes = min(
        get_max_batch_bytes(spark), get_total_bytes(spark, path) // BACKFILL_BATCHES + 1
    )
    return (
        create_stream_reader(spark)
        .option("maxBytesPerTrigger", max_bytes)
        .schema(source_df.schema)
        .parquet(path)
    )
