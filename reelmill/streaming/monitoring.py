"""Monitor the crawl as responses arrive.

A response may be duplicated or arrive days late, and must be counted exactly once. A watermark would drop
late data, and a state store without one would grow without bound. Seen ids are therefore stored in a Parquet
log partitioned by fetch date, and each batch reads only its own date partitions and id range.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    floor,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    unix_date,
    when,
    year,
)

from reelmill.functions import responses as R
from reelmill.operators.sequences import merge_intervals
from reelmill.sources.ledger import BatchLog
from reelmill.sources.results import Output, ResultFolder, resolve_result_folder
from reelmill.sources.schemas import INT, LONG, STRING, TIMESTAMP, build_struct
from reelmill.sources.storage import join_path
from reelmill.sources.tables import read_or_empty, write_parquet
from reelmill.sources.versioned import VersionedTable
from reelmill.sources.workspace import materialize
from reelmill.streaming.job import StreamJob, read_backfill_stream

HEALTH_STATES = ("absent", "throttled", "failed", "captchas", "site_errors", "ok")
HEALTH_SCHEMA = build_struct(
    hour_start=TIMESTAMP,
    kind=STRING,
    responses=LONG,
    **dict.fromkeys(HEALTH_STATES, LONG),
)

REQUEST_KEY = ["run_id", "url"]
BURSTS_SCHEMA = build_struct(
    run_id=LONG, url=STRING, started_at=TIMESTAMP, ended_at=TIMESTAMP, attempts=LONG
)

_EPOCH = datetime(1970, 1, 1)


def deduplicate_and_record_batch(
    seen_log: BatchLog, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Deduplicate responses within and across batches, record the new ones in ``seen_log`` and return them."""
    batch_df = materialize(batch_df.distinct())
    min_id, max_id, days = batch_df.agg(
        F.min("response_id"), F.max("response_id"), collect_set(seen_log.part)
    ).first()
    seen_df = seen_log.read(days, before=batch_id).filter(
        col("response_id").between(min_id, max_id)
    )
    new_df = materialize(batch_df.join(seen_df, "response_id", "left_anti"))
    seen_log.add(new_df, batch_id)
    return new_df


def crawl_health_job(responses: DataFrame, home: ResultFolder) -> StreamJob:
    """Build a job that counts responses per clock hour and kind, broken down by ``HEALTH_STATES``."""
    health_state = (
        when(R.has_status(404), "absent")
        .when(R.has_status(429), "throttled")
        .when(~R.has_content(), "failed")
        .when(R.is_captcha(), "captchas")
        .when(R.is_site_error(), "site_errors")
        .otherwise("ok")
    )
    hour_start = _truncate_to_hour("fetched_at").alias("hour_start")
    classified_df = responses.select(
        "response_id", hour_start, "kind", health_state.alias("state")
    )
    seen_log = BatchLog(
        responses.sparkSession,
        home.location("state/responses_seen"),
        classified_df.schema,
        _epoch_day("hour_start"),
    )
    table = VersionedTable(
        responses.sparkSession, home.location("crawl_health"), HEALTH_SCHEMA
    )
    indicators = {"responses": lit(1)} | {
        name: (col("state") == name).cast("int") for name in HEALTH_STATES
    }
    totals = [F.sum(name).alias(name) for name in indicators]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments = (
            deduplicate_and_record_batch(seen_log, batch_df, batch_id)
            .withColumns(indicators)
            .select(*HEALTH_SCHEMA.fieldNames())
        )
        table.commit(
            table.latest(before=batch_id)
            .union(increments)
            .groupBy("hour_start", "kind")
            .agg(*totals),
            batch_id,
        )

    return StreamJob(classified_df, process_batch, table.latest, home)


def crawl_stalls_job(
    responses: DataFrame,
    home: ResultFolder,
    max_gap: timedelta = timedelta(seconds=60),
    min_attempts: int = 3,
) -> StreamJob:
    """Build a job that detects stalls: bursts of retries for one URL within a crawl run.

    A stall has at least ``min_attempts`` requests, with gaps of at most ``max_gap``. Each batch is aggregated
    to one interval per request key and ``max_gap``-sized time bucket, so a run that retries all day adds only
    one row per bucket. Bursts that the batch could affect are then merged again. The table is partitioned by
    burst end date, and only changed partitions are overwritten.
    """
    spark = responses.sparkSession
    attempts = responses.select("response_id", *REQUEST_KEY, "fetched_at")
    seen_log = BatchLog(
        spark,
        home.location("state/responses_seen"),
        attempts.schema,
        _epoch_day("fetched_at"),
    )
    bucket_log = BatchLog(
        spark,
        home.location("state/attempts_by_slot"),
        BURSTS_SCHEMA,
        _epoch_day("ended_at"),
    )
    # A stall is inserted with sign 1, and retracted with sign -1 when a larger stall supersedes it.
    changelog = BatchLog(
        spark,
        home.location("state/stall_changes"),
        build_struct(BURSTS_SCHEMA, sign=INT),
        _epoch_day("ended_at"),
    )
    table_path = home.location("crawl_stalls")

    def compute_net_changes(changes: DataFrame) -> DataFrame:
        return (
            changes.groupBy(*BURSTS_SCHEMA.names)
            .agg(F.sum("sign").cast("int").alias("sign"))
            .filter("sign != 0")
        )

    def read_ended_since(
        log: BatchLog, min_end_time: datetime, before: int
    ) -> DataFrame:
        days = [
            day for day in log.stored_parts() if day >= (min_end_time - _EPOCH).days
        ]
        return log.read(days, before).filter(
            col("ended_at") >= _timestamp_literal(min_end_time)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_buckets = materialize(
            _aggregate_by_time_bucket(
                deduplicate_and_record_batch(seen_log, batch_df, batch_id), max_gap
            )
        )
        if (earliest_start := _get_earliest_start(new_buckets)) is None:
            return
        bucket_log.add(new_buckets, batch_id)

        # This batch cannot affect a burst that ended before ``cutoff``. One that ended later is either a
        # known stall with a stored start time, or has too few attempts to have started much earlier.
        cutoff = earliest_start - max_gap
        affected_stalls = materialize(
            compute_net_changes(
                read_ended_since(changelog, cutoff, batch_id).join(
                    new_buckets, REQUEST_KEY, "left_semi"
                )
            )
        )
        lookback_start = min(
            cutoff - max_gap * min_attempts,
            _get_earliest_start(affected_stalls) or cutoff,
        )

        recent_buckets = read_ended_since(
            bucket_log, lookback_start, batch_id + 1
        ).join(new_buckets, REQUEST_KEY, "left_semi")
        bursts = merge_intervals(
            recent_buckets, REQUEST_KEY, max_gap, "attempts"
        ).withColumn("sign", lit(1))
        recomputed_stalls = bursts.filter(
            (col("ended_at") >= _timestamp_literal(cutoff))
            & (col("attempts") >= min_attempts)
        )
        changes = materialize(
            compute_net_changes(
                recomputed_stalls.unionByName(
                    affected_stalls.withColumn("sign", lit(-1))
                )
            )
        )
        changelog.add(changes, batch_id)
        days = changelog.parts_of(changes)
        _overwrite_day_partitions(
            table_path,
            materialize(
                compute_net_changes(changelog.read(days, batch_id + 1)).drop("sign")
            ),
            days,
        )

    return StreamJob(
        attempts,
        process_batch,
        lambda: read_or_empty(spark, table_path, BURSTS_SCHEMA).select(
            *BURSTS_SCHEMA.names
        ),
        home,
    )


def stream_crawl_health(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Stream the responses into a live table of hourly counts by health state."""
    home = resolve_result_folder(spark, output)
    return crawl_health_job(
        read_backfill_stream(spark, data_dir, "responses", home), home
    ).catch_up()


def stream_crawl_stalls(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Stream the responses into a live table of retry loops."""
    home = resolve_result_folder(spark, output)
    responses = read_backfill_stream(
        spark, data_dir, "responses", home, ["response_id", *REQUEST_KEY, "fetched_at"]
    )
    return crawl_stalls_job(responses, home).catch_up()


def _truncate_to_hour(time_col: str) -> Column:
    """Truncate to the hour without ``date_trunc``, which would convert a TIMESTAMP_NTZ via the session time zone."""
    return make_timestamp_ntz(
        year(time_col), month(time_col), F.day(time_col), hour(time_col), lit(0), lit(0)
    )


def _aggregate_by_time_bucket(attempts: DataFrame, bucket_size: timedelta) -> DataFrame:
    epoch_seconds = (col("fetched_at") - _timestamp_literal(_EPOCH)).cast(
        "decimal(20,6)"
    )
    return attempts.groupBy(
        *REQUEST_KEY, floor(epoch_seconds / bucket_size.total_seconds()).alias("slot")
    ).agg(
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        count("*").alias("attempts"),
    )


def _epoch_day(time_col: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to days since the Unix epoch."""
    return unix_date(col(time_col).cast("date"))


def _timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal from an ISO string so the session time zone cannot shift it."""
    return lit(timestamp.isoformat()).cast(TIMESTAMP)


def _get_earliest_start(bursts: DataFrame) -> datetime | None:
    return bursts.agg(F.min("started_at")).first()[0]


def _overwrite_day_partitions(
    table_path: str, stalls: DataFrame, days: list[int]
) -> None:
    """Overwrite the partitions for ``days`` with ``stalls``, clearing any that no longer have rows."""
    stalls_with_day = stalls.withColumn("day", col("ended_at").cast("date"))
    stalls_with_day.hint("rebalance", "day").write.option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(table_path, "overwrite", "day")
    written_days = {
        day for (day,) in stalls_with_day.select("day").distinct().collect()
    }
    for day in {
        _EPOCH.date() + timedelta(days=epoch_day) for epoch_day in days
    } - written_days:
        write_parquet(stalls.limit(0), join_path(table_path, f"day={day}"))
