"""Ingest films in micro-batches as their source data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, floor

from reelmill.functions.responses import MAX_FILM_ID
from reelmill.operators.dedupe import first_per_key
from reelmill.operators.joins import broadcast_if_small
from reelmill.plans import assemble
from reelmill.plans.backup import get_new_documents
from reelmill.plans.snapshots import LINE_KEY, parse_records
from reelmill.sources.film_table import FilmTable
from reelmill.sources.ledger import BatchLog
from reelmill.sources.results import Output, ResultFolder, resolve_result_folder
from reelmill.sources.schemas import (
    DOCUMENT_FIELDS,
    FILMS_SCHEMA,
    LONG,
    STRING,
    build_struct,
)
from reelmill.sources.snapshot_files import add_line_numbers, scan_lines
from reelmill.sources.tables import read_films
from reelmill.sources.upsert_table import UpsertTable
from reelmill.sources.workspace import materialize
from reelmill.streaming.job import StreamJob, read_backfill_stream, create_stream_reader

# Columns holding the ids of an assembled document's source responses.
RESPONSE_ID_COLUMNS = tuple(
    f"{kind}_response" for kind in assemble.REQUIRED_RESPONSE_KINDS
)

ASSEMBLED_SCHEMA = build_struct(
    FILMS_SCHEMA, raw_json=STRING, **dict.fromkeys(RESPONSE_ID_COLUMNS, LONG)
)

# Size of the film id range covered by each partition of the response log.
FILM_IDS_PER_PARTITION = 250_000


def append_new_records(lines: DataFrame, table: FilmTable) -> None:
    """Append snapshot records with new film ids. Each line is parsed independently, ignoring its file's framing.

    Ids never expire, so the table itself is the deduplication state and replaying a batch is idempotent.
    """
    records = parse_records(lines).select(
        col("document.data.filmId").alias("film_id"), *LINE_KEY
    )
    table.write(
        get_new_documents(
            lines, first_per_key(records, ["film_id"], LINE_KEY), table.read()
        )
    )


def create_restore_job(
    lines: DataFrame, table: FilmTable, home: ResultFolder
) -> StreamJob:
    """Build a job that restores films from a stream of numbered snapshot lines."""
    return StreamJob(
        lines, lambda batch_df, _: append_new_records(batch_df, table), table.read, home
    )


def create_restore_files_job(
    path: str, table: FilmTable, home: ResultFolder, files_per_batch: int | None = None
) -> StreamJob:
    """Build a job that restores films from snapshot text files arriving in ``path`` or its subfolders."""
    raw_lines = scan_lines(create_stream_reader(table.spark, files_per_batch), path)
    return StreamJob(
        raw_lines,
        lambda batch_df, _: append_new_records(add_line_numbers(batch_df), table),
        table.read,
        home,
    )


def assemble_job(
    responses: DataFrame,
    stored: DataFrame,
    home: ResultFolder,
    max_film_id: int = MAX_FILM_ID,
) -> StreamJob:
    """Build a job that upserts a document for each film not in ``stored`` once its three required responses arrive.

    The stream keeps no in-memory state. Each film's best responses so far are stored in a Parquet log partitioned by
    film id range. They never expire, so a response with a lower id updates the document however late it arrives.
    """
    spark = responses.sparkSession
    requests = assemble.select_film_requests(responses, max_film_id).select(
        "film_id", "kind", "response_id", "status", "body"
    )
    response_log = BatchLog(
        spark,
        home.location("state/answers"),
        requests.schema,
        floor(col("film_id") / FILM_IDS_PER_PARTITION),
    )

    def build_documents(film_responses: DataFrame) -> DataFrame:
        response_ids = [
            col(f"{kind}.response_id").alias(name)
            for kind, name in zip(assemble.REQUIRED_RESPONSE_KINDS, RESPONSE_ID_COLUMNS)
        ]
        assembled = assemble.build_film_documents(
            assemble.pivot_response_parts(film_responses)
        )
        return assembled.select(
            col("film_id").alias("_id"), *DOCUMENT_FIELDS, "raw_json", *response_ids
        )

    path = home.location("assembled_films")
    journal_path = home.location("state/journal")
    table = UpsertTable(
        spark,
        path,
        journal_path,
        ASSEMBLED_SCHEMA,
        key="_id",
        revision=RESPONSE_ID_COLUMNS,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates = materialize(
            assemble.find_first_definitive_responses(
                batch_df, readable_reviews_only=False
            )
        )
        partitions = response_log.parts_of(candidates)
        current_min_ids = (
            response_log.read(partitions, batch_id)
            .groupBy("film_id", "kind")
            .agg(F.min("response_id").alias("held"))
        )
        updates = materialize(
            candidates.join(current_min_ids, ["film_id", "kind"], "left").filter(
                "held IS NULL OR response_id < held"
            )
        )
        response_log.add(assemble.fetch_selected_responses(batch_df, updates), batch_id)
        changed_film_ids = broadcast_if_small(
            updates.select("film_id").distinct(), at_most=max_film_id + 1
        )
        table.upsert(
            build_documents(
                response_log.read(partitions, batch_id + 1).join(
                    changed_film_ids, "film_id", "left_semi"
                )
            ),
            batch_id,
        )

    return StreamJob(
        assemble.exclude_stored_films(requests, stored, max_film_id),
        process_batch,
        table.read,
        home,
    )


def get_source_responses(documents: DataFrame) -> DataFrame:
    """Return the source response ids, name and credit count of each document written by ``assemble_job``."""
    return documents.select(
        col("data.filmId").alias("film_id"),
        *RESPONSE_ID_COLUMNS,
        col("data.nameRu").alias("name"),
        array_size("persons.number").alias("persons"),
    )


def stream_restore_films(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Stream the snapshot lines into a copy of the collection and return the newly added films."""
    films = read_films(spark, data_dir)
    home = resolve_result_folder(spark, output)
    table = FilmTable.working_copy(spark, data_dir, home)
    restored_films = create_restore_job(
        read_backfill_stream(spark, data_dir, "snapshot_lines", home), table, home
    ).catch_up()
    film_id = col("data.filmId").alias("film_id")
    added_films = table.added_since(films).select(
        film_id, *LINE_KEY, col("data.nameRu").alias("name")
    )
    return added_films.join(
        restored_films.groupBy(film_id).agg(count("*").alias("copies")), "film_id"
    )


def stream_assemble_films(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Stream the responses into a table of newly assembled films and return each film's source response ids."""
    home = resolve_result_folder(spark, output)
    job = assemble_job(
        read_backfill_stream(spark, data_dir, "responses", home),
        read_films(spark, data_dir),
        home,
    )
    return get_source_responses(job.catch_up())
