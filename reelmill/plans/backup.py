"""Dump the collection to snapshot files, and restore it from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    from_json,
    lit,
    struct,
    to_json,
    when,
)

from reelmill.functions.json_text import (
    KEEP_NULLS_OPTIONS,
    with_json_object,
    drop_json_member,
)
from reelmill.plans.snapshots import LINE_KEY, SnapshotIndex, parse_records, lines_at
from reelmill.session import run_concurrently
from reelmill.sources import schemas
from reelmill.sources.film_table import (
    FilmTable,
    get_distinct_film_ids,
    assign_ids_to_new_films,
    read_films_with_raw_json,
)
from reelmill.sources.results import Output, ResultFolder, resolve_result_folder
from reelmill.sources.snapshot_files import read_written_records, write_snapshot_files
from reelmill.sources.tables import read_films, read_snapshot_lines


class InvalidSnapshotError(ValueError):
    """Raised when a strict restore finds an invalid snapshot file or no files. The table is left unchanged."""


def get_new_documents(
    lines: DataFrame, deduplicated_keys: DataFrame, existing_films: DataFrame
) -> DataFrame:
    """Return the parsed snapshot documents whose film id is not in ``existing_films``.

    ``deduplicated_keys`` identifies the row of ``lines`` selected for each film id.
    """
    new_keys = assign_ids_to_new_films(
        deduplicated_keys, existing_films, LINE_KEY
    ).select("_id", *LINE_KEY)
    records = parse_records(lines_at(lines, new_keys), schemas.DOCUMENT_SCHEMA)
    return records.select(
        "_id", "document.*", col("record").alias("raw_json"), *LINE_KEY
    )


def validate_snapshots(
    index: SnapshotIndex, reports: ResultFolder, strict: bool
) -> None:
    """Write the ``snapshot_verdicts`` and ``refused_lines`` validation reports.

    If ``strict``, raise ``InvalidSnapshotError`` when any file is invalid or there are no files.
    """
    written_reports = reports.write_all(
        {"snapshot_verdicts": index.verdicts(), "refused_lines": index.refused()}
    )
    if strict:
        file_count, invalid_count = (
            written_reports["snapshot_verdicts"]
            .agg(count("*"), count_if(col("verdict") != "ok"))
            .first()
        )
        if invalid_count or not file_count:
            raise InvalidSnapshotError(
                f"{invalid_count} faulty of {file_count} snapshot files read; see {reports.path}"
            )


def restore(
    index: SnapshotIndex,
    table: FilmTable,
    reports: ResultFolder,
    *,
    clear: bool = False,
    strict: bool = False,
    force: bool = False,
) -> None:
    """Append new films from the snapshots to ``table``, or overwrite it if ``clear`` is set.

    The table is not modified until ``validate_snapshots`` completes. Unless ``strict`` is set, an invalid
    file is loaded up to its first error. Overwriting the table with an empty result requires ``force``.
    """
    _, documents = run_concurrently(
        table.spark,
        lambda: validate_snapshots(index, reports, strict),
        lambda: get_new_documents(
            index.lines, index.winners(), table.kept_documents(clear)
        ),
    )
    table.write(documents, clear=clear, force=force)


def serialize_document(films: DataFrame) -> Column:
    """Serialize each document to JSON without ``_id``.

    Uses ``raw_json`` when available, to preserve fields that are not in the schema.
    """
    schema_fields_json = to_json(struct(*schemas.DOCUMENT_FIELDS), KEEP_NULLS_OPTIONS)
    if "raw_json" not in films.columns:
        return schema_fields_json
    return when(col("raw_json").isNull(), schema_fields_json).otherwise(
        drop_json_member(col("raw_json"), "_id")
    )


def dump(
    films: DataFrame, path: str, *, files: int | None = None, overwrite: bool = False
) -> None:
    """Write every document to snapshot files using ``serialize_document``; ``files=1`` writes a single file.

    Documents without a film id are sorted last, because a restore stops reading at the first one.
    """
    documents = films.withColumn("lacks_id", col("data.filmId").isNull())
    write_snapshot_files(
        documents,
        serialize_document(films),
        ["lacks_id", "_id"],
        path,
        files,
        overwrite,
    )


def restore_films(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Restore the snapshots into a copy of the collection and return the newly inserted films."""
    films = read_films(spark, data_dir)
    results = resolve_result_folder(spark, output)
    index, table = _build_index_and_working_copy(spark, data_dir, results)
    restore(index, table, results)
    return table.added_since(films).select(
        col("data.filmId").alias("film_id"),
        *LINE_KEY,
        col("data.nameRu").alias("name"),
        "rating.rating",
        array_size("persons.number").alias("persons"),
    )


def rebuild_from_snapshots(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Overwrite a copy of the collection from the snapshots and write a load log with per-file counts."""
    films = read_films(spark, data_dir)
    results = resolve_result_folder(spark, output)
    index, table = _build_index_and_working_copy(spark, data_dir, results)
    restore(index, table, results, clear=True, force=True)

    record_counts = (
        index.yielded().groupBy("file_name").agg(count("*").alias("records"))
    )
    loaded_counts = (
        table.read()
        .select("file_name", col("data.filmId").alias("film_id"))
        .join(
            get_distinct_film_ids(films).withColumn("was_stored", lit(True)),
            "film_id",
            "left",
        )
        .groupBy("file_name")
        .agg(count("*").alias("loaded"), count("was_stored").alias("replaced"))
    )
    load_log = (
        index.frames.select("file_name")
        .join(record_counts, "file_name", "left")
        .join(loaded_counts, "file_name", "left")
        .fillna(0)
        .select(
            "file_name",
            "records",
            "loaded",
            (col("records") - col("loaded")).alias("repeated"),
            "replaced",
        )
    )
    return results.write("load_log", load_log)


def dump_films(
    spark: SparkSession, data_dir: str, output: Output = None, files: int | None = None
) -> DataFrame:
    """Dump the collection to snapshot files and return the records read back from them."""
    path = resolve_result_folder(spark, output).location("snapshot")
    dump(read_films_with_raw_json(spark, data_dir), path, files=files, overwrite=True)
    records = with_json_object(
        read_written_records(spark, path),
        "document",
        col("record"),
        schemas.DOCUMENT_SCHEMA,
    )
    return records.select("record", "document.*").select(
        col("data.filmId").alias("film_id"),
        col("data.nameRu").alias("name"),
        "data.year",
        "rating.rating",
        "budget.budget",
        col("budget.grossWorld").alias("gross_world"),
        array_size("persons").alias("persons"),
        "record",
    )


def merge_snapshots(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Merge snapshots by restoring them into an empty table and dumping it.

    Records are deduplicated by film id, and their raw JSON is preserved verbatim.
    """
    results = resolve_result_folder(spark, output)
    table = FilmTable(spark, results.location("merged_films"))
    path = results.location("snapshot")
    index = SnapshotIndex.build(read_snapshot_lines(spark, data_dir))
    table.write(
        get_new_documents(
            index.lines, index.winners(), table.kept_documents(clear=True)
        ),
        clear=True,
        force=True,
    )
    write_snapshot_files(table.read(), col("raw_json"), ["_id"], path, overwrite=True)
    film_id = from_json("record", schemas.DOCUMENT_KEY_SCHEMA)["data"]["filmId"]
    return read_written_records(spark, path).select(film_id.alias("film_id"), "record")


def _build_index_and_working_copy(
    spark: SparkSession, data_dir: str, results: ResultFolder
) -> list:
    return run_concurrently(
        spark,
        lambda: SnapshotIndex.build(read_snapshot_lines(spark, data_dir)),
        lambda: FilmTable.working_copy(spark, data_dir, results),
    )
