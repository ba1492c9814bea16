"""Validate snapshot files and classify their lines as accepted or rejected for a restore.

Empty lines are ignored and one trailing comma is allowed. A header is a JSON object with an integer
``count``; a record is one with an integer ``data.filmId``. If a file starts with ``[`` and a header, the
records that follow are accepted up to the first non-record line. No records are accepted from other files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    get,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from reelmill.functions.json_text import with_json_object, strip_trailing_comma
from reelmill.operators.dedupe import first_per_key
from reelmill.operators.joins import HotKeys, broadcast_if_small
from reelmill.operators.ranking import top_n_per_group
from reelmill.sources import schemas
from reelmill.sources.results import Output, resolve_result_folder
from reelmill.sources.snapshot_files import CLOSING_BRACKET, OPENING_BRACKET
from reelmill.sources.tables import read_snapshot_lines
from reelmill.sources.workspace import materialize

# Unique key of a line. Also the sort order for deduplication, which keeps the first record per film id.
LINE_KEY = ["file_name", "line_no"]

_HEADER_OR_RECORD_SCHEMA = schemas.build_struct(
    schemas.DOCUMENT_KEY_SCHEMA, count=schemas.LONG
)


def parse_records(
    lines_df: DataFrame, schema: StructType = schemas.DOCUMENT_KEY_SCHEMA
) -> DataFrame:
    """Return the record lines with their ``record`` text and parsed ``document``, ignoring file framing."""
    records_df = lines_df.withColumn("record", strip_trailing_comma(col("line")))
    parsed_df = with_json_object(records_df, "document", col("record"), schema)
    return parsed_df.filter(col("document.data.filmId").isNotNull())


def lines_at(lines_df: DataFrame, line_keys_df: DataFrame) -> DataFrame:
    """Join the ``line`` text to the materialized ``line_keys_df``, which is broadcast if small to avoid a shuffle."""
    return lines_df.join(broadcast_if_small(line_keys_df), LINE_KEY)


@dataclass(frozen=True)
class SnapshotIndex:
    """Snapshot ``lines`` with per-line metadata (``entries``) and per-file metadata (``frames``).

    Each line is parsed once to build the index. Validation then runs on those narrow rows, using
    aggregations that a single large file cannot skew, and text is joined back only for selected lines.
    """

    lines: DataFrame
    entries: DataFrame
    frames: DataFrame
    large_files: HotKeys

    @classmethod
    def build(cls, lines_df: DataFrame) -> SnapshotIndex:
        entries_df = materialize(_build_line_index(lines_df))
        frames_df = materialize(_summarize_file_framing(entries_df))
        return cls(
            lines_df,
            entries_df,
            frames_df,
            HotKeys.among(frames_df, "file_name", "lines"),
        )

    def verdicts(self) -> DataFrame:
        """Return each file's first validation error (or ``ok``) and its declared, record and distinct id counts."""
        verdict = (
            when(~col("has_opening"), "no_opening")
            .when(col("declared").isNull(), "bad_header")
            .when(~col("has_closing"), "no_closing")
            .when(col("stop_no") < col("last_no"), "bad_record")
            .when(col("declared") != col("records"), "count_mismatch")
            .otherwise("ok")
        )
        id_counts_df = self.entries.groupBy("file_name").agg(
            count_distinct("film_id").alias("distinct_ids")
        )
        file_stats_df = self.frames.join(id_counts_df, "file_name")
        return file_stats_df.select(
            "file_name", verdict.alias("verdict"), "declared", "records", "distinct_ids"
        )

    def yielded(self) -> DataFrame:
        """Return the ``film_id`` and line key of every accepted record."""
        line_no = col("line_no")
        is_before_stop = col("stop_no").isNull() | (line_no < col("stop_no"))
        is_accepted = col("opens") & (line_no > col("header_no")) & is_before_stop
        return self._framed().filter(is_accepted).select("film_id", *LINE_KEY)

    def winners(self) -> DataFrame:
        """Deduplicate the accepted records, keeping the first for each film id."""
        return first_per_key(self.yielded(), ["film_id"], LINE_KEY)

    def refused(self) -> DataFrame:
        """Return the lines that are neither accepted records nor valid framing, with their text and ``reason``."""
        is_stop_line = col("line_no") == col("stop_no")
        reason = (
            when(~col("opens"), "bad_opening")
            .when(col("line_no") > col("stop_no"), "after_stop")
            .when(is_stop_line & (col("shape") == "object"), "no_id")
            .when(is_stop_line & (col("shape") != "closing"), "malformed")
        )
        rejected_keys_df = materialize(
            self._framed().select(*LINE_KEY, reason.alias("reason")).dropna()
        )
        return lines_at(self.lines, rejected_keys_df).select(
            *LINE_KEY, "line", "reason"
        )

    def _framed(self) -> DataFrame:
        return self.large_files.join(
            self.entries.filter(col("shape") != "empty"),
            self.frames,
            spread_by="line_no",
        )


def validate_snapshots(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Check every snapshot file's framing, records and count header."""
    index = SnapshotIndex.build(read_snapshot_lines(spark, data_dir))
    return resolve_result_folder(spark, output).write(
        "snapshot_verdicts", index.verdicts()
    )


def snapshot_quarantine(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Quarantine each snapshot line that a restore rejects, with the rejection reason."""
    index = SnapshotIndex.build(read_snapshot_lines(spark, data_dir))
    return resolve_result_folder(spark, output).write("refused_lines", index.refused())


def _build_line_index(lines_df: DataFrame) -> DataFrame:
    line = col("line")
    line_type = (
        when(line == "", "empty")
        .when(line == OPENING_BRACKET, "opening")
        .when(line == CLOSING_BRACKET, "closing")
        .when(col("value").isNotNull(), "object")
        .otherwise("other")
    )
    return with_json_object(
        lines_df, "value", strip_trailing_comma(line), _HEADER_OR_RECORD_SCHEMA
    ).select(
        *LINE_KEY,
        line_type.alias("shape"),
        col("value.data.filmId").alias("film_id"),
        col("value.count").alias("declared"),
    )


def _summarize_file_framing(entries_df: DataFrame) -> DataFrame:
    """Summarize each file's opening, header, closing and stop line (``stop_no``), which ends its records.

    The first two lines and the stop line are always among a file's first three records and first three
    non-record lines, so at most six lines per file are collected into one row.
    """
    line_no = col("line_no")
    is_non_empty = col("shape") != "empty"
    non_empty_df = entries_df.filter(is_non_empty).withColumn(
        "is_record", col("film_id").isNotNull()
    )
    first_lines_df = (
        top_n_per_group(non_empty_df, ["file_name", "is_record"], ["line_no"], 3)
        .groupBy("file_name")
        .agg(
            sort_array(
                collect_list(struct("line_no", "shape", "declared", "is_record"))
            ).alias("head")
        )
    )
    totals_df = entries_df.groupBy("file_name").agg(
        count("*").alias("lines"),
        count("film_id").alias("records"),
        F.max(when(is_non_empty, line_no)).alias("last_no"),
        F.max(when(col("shape") == "closing", line_no)).alias("closing_no"),
    )
    has_opening = get("head", 0)["shape"].eqNullSafe("opening")
    second_line = get("head", 1)
    stop_line = get(
        F.filter("head", lambda entry, index: (index >= 2) & ~entry["is_record"]), 0
    )
    return totals_df.join(first_lines_df, "file_name", "left").select(
        "file_name",
        "lines",
        "records",
        "last_no",
        has_opening.alias("has_opening"),
        second_line["declared"].alias("declared"),
        (has_opening & second_line["declared"].isNotNull()).alias("opens"),
        second_line["line_no"].alias("header_no"),
        stop_line["line_no"].alias("stop_no"),
        col("closing_no").eqNullSafe(col("last_no")).alias("has_closing"),
    )
