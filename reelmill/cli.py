"""Build, maintain and analyse a catalogue of film documents with Spark."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from dataclasses import fields

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from reelmill.catalog import LIVE_JOBS, QUERIES, create_live_job
from reelmill.functions.responses import MAX_FILM_ID
from reelmill.plans.assemble import ListingRange, load_crawl
from reelmill.plans.backup import InvalidSnapshotError, dump, restore
from reelmill.plans.snapshots import SnapshotIndex
from reelmill.plans.transfer import (
    back_up_store,
    read_films_from_store,
    write_films_to_store,
    restore_to_store,
)
from reelmill.session import create_session_builder
from reelmill.sources import schemas
from reelmill.sources.document_store import CONFIG_PREFIX, DocumentStore
from reelmill.sources.film_table import (
    STORED_FILMS_SCHEMA,
    FilmTable,
    EmptyOverwriteError,
)
from reelmill.sources.results import FORMAT_OPTIONS, ResultFolder
from reelmill.sources.snapshot_files import read_snapshot_files
from reelmill.streaming.ingest import create_restore_files_job

PATH_ERROR_MESSAGES = {
    "PATH_NOT_FOUND": "does not exist",
    "PATH_ALREADY_EXISTS": "exists already",
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except InvalidSnapshotError as error:
        raise SystemExit(f"nothing was restored: {error}") from None
    except EmptyOverwriteError as error:
        raise SystemExit(
            f"nothing was changed: {error}; pass --force if that is meant"
        ) from None
    except AnalysisException as error:
        if error.getCondition() not in PATH_ERROR_MESSAGES:
            raise
        (path,) = error.getMessageParameters().values()
        raise SystemExit(
            f"{path} {PATH_ERROR_MESSAGES[error.getCondition()]}"
        ) from None


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or create_session_builder().getOrCreate()


def _get_query_parameters(name: str) -> dict[str, object]:
    """Return the query-specific parameters and their default values."""
    parameters = inspect.signature(QUERIES[name]).parameters
    return {
        key: value.default
        for key, value in parameters.items()
        if key not in ("spark", "data_dir", "output")
    }


def _cmd_list(_arguments: argparse.Namespace) -> None:
    for name in sorted(QUERIES):
        print(
            name,
            *[f"[{key}={value}]" for key, value in _get_query_parameters(name).items()],
        )
        print("   ", inspect.getdoc(QUERIES[name]).splitlines()[0])


def _cmd_run(arguments: argparse.Namespace) -> None:
    query = QUERIES[arguments.name]
    defaults = _get_query_parameters(arguments.name)
    options = {}
    for key, _, raw_value in (setting.partition("=") for setting in arguments.set):
        if key not in defaults:
            raise SystemExit(
                f"{arguments.name} has no parameter {key!r}; it takes: {', '.join(defaults) or 'none'}"
            )
        try:
            options[key] = (
                raw_value if isinstance(defaults[key], str) else json.loads(raw_value)
            )
        except json.JSONDecodeError:
            raise SystemExit(
                f"{key} takes a number or a JSON list, not {raw_value!r}"
            ) from None
    output_folder = (
        ResultFolder(arguments.output, arguments.format) if arguments.output else None
    )
    if "output" in inspect.signature(query).parameters:
        result_df = query(
            _get_spark_session(), arguments.data, output=output_folder, **options
        )
    else:
        result_df = query(_get_spark_session(), arguments.data, **options)
        result_df = (
            output_folder.write(arguments.name, result_df)
            if output_folder
            else result_df
        )
    result_df.show(arguments.show, truncate=40)


def _cmd_assemble(arguments: argparse.Namespace) -> None:
    spark = _get_spark_session()
    bounds = {
        field.name: getattr(arguments, field.name) for field in fields(ListingRange)
    }
    bounds = {name: bound for name, bound in bounds.items() if bound is not None}
    load_crawl(
        spark.read.schema(schemas.RESPONSES_SCHEMA).parquet(arguments.responses),
        FilmTable(spark, arguments.table),
        ResultFolder(arguments.reports),
        listing_range=ListingRange(**bounds) if bounds else None,
        max_film_id=arguments.max_film_id,
        clear=arguments.clear,
        force=arguments.force,
    )
    _print_document_count(spark, arguments.table)


def _cmd_restore(arguments: argparse.Namespace) -> None:
    spark = _get_spark_session()
    index = SnapshotIndex.build(read_snapshot_files(spark, arguments.input))
    table = FilmTable(spark, arguments.table)
    reports = ResultFolder(arguments.reports)
    restore(
        index,
        table,
        reports,
        clear=arguments.clear,
        strict=arguments.strict,
        force=arguments.force,
    )
    _print_document_count(spark, arguments.table)


def _cmd_dump(arguments: argparse.Namespace) -> None:
    films_df = (
        _get_spark_session().read.schema(STORED_FILMS_SCHEMA).parquet(arguments.table)
    )
    dump(films_df, arguments.output, files=arguments.files)


def _cmd_pull(arguments: argparse.Namespace) -> None:
    spark = _get_spark_session()
    read_films_from_store(spark, _get_document_store(spark)).write.parquet(
        arguments.table
    )
    _print_document_count(spark, arguments.table)


def _cmd_push(arguments: argparse.Namespace) -> None:
    spark = _get_spark_session()
    films_df = spark.read.schema(STORED_FILMS_SCHEMA).parquet(arguments.table)
    write_films_to_store(
        films_df,
        _get_document_store(spark),
        clear=arguments.clear,
        force=arguments.force,
    )


def _cmd_back_up_store(arguments: argparse.Namespace) -> None:
    spark = _get_spark_session()
    back_up_store(
        spark,
        _get_document_store(spark),
        ResultFolder(arguments.output),
        arguments.files,
    )


def _cmd_restore_store(arguments: argparse.Namespace) -> None:
    spark = _get_spark_session()
    store = _get_document_store(spark)
    reports = ResultFolder(arguments.reports)
    index = SnapshotIndex.build(read_snapshot_files(spark, arguments.input))
    restore_to_store(
        index,
        store,
        reports,
        clear=arguments.clear,
        strict=arguments.strict,
        force=arguments.force,
    )


def _cmd_follow(arguments: argparse.Namespace) -> None:
    job = create_live_job(
        _get_spark_session(),
        arguments.job,
        arguments.data,
        ResultFolder(arguments.home),
        arguments.files_per_batch,
    )
    job.start(arguments.every).awaitTermination()


def _cmd_follow_snapshots(arguments: argparse.Namespace) -> None:
    table = FilmTable(_get_spark_session(), arguments.table)
    job_folder = ResultFolder(arguments.home)
    create_restore_files_job(
        arguments.input, table, job_folder, arguments.files_per_batch
    ).start(arguments.every).awaitTermination()


def _get_document_store(spark: SparkSession) -> DocumentStore:
    store = DocumentStore.from_settings(spark)
    if store is None:
        raise SystemExit(
            f"name the store in the Spark settings {CONFIG_PREFIX}format and {CONFIG_PREFIX}<option>"
        )
    return store


def _print_document_count(spark: SparkSession, path: str) -> None:
    print(f"{path} holds {FilmTable(spark, path).read().count()} documents")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    data_opts, table_opts, report_opts, mode_opts, snapshot_opts, stream_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    data_opts.add_argument(
        "--data",
        required=True,
        help="folder that holds films.parquet and the other tables",
    )
    table_opts.add_argument(
        "--table", required=True, help="Parquet folder of the film collection"
    )
    report_opts.add_argument(
        "--reports", required=True, help="folder for what the load refused, and why"
    )
    mode_opts.add_argument(
        "--clear",
        action="store_true",
        help="replace the stored documents instead of adding to them",
    )
    mode_opts.add_argument(
        "--force",
        action="store_true",
        help="with --clear: replace them even by no documents",
    )
    snapshot_opts.add_argument(
        "--input", required=True, help="a snapshot file, a folder of them, or a glob"
    )
    snapshot_opts.add_argument(
        "--strict", action="store_true", help="load nothing if any file is faulty"
    )
    stream_opts.add_argument(
        "--home", required=True, help="folder for the job's progress and tables"
    )
    stream_opts.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; by default stop once caught up",
    )
    stream_opts.add_argument(
        "--files-per-batch", type=int, help="by default a batch is bounded in bytes"
    )

    add_command("list", _cmd_list, "show every report and job with its parameters")

    run_parser = add_command("run", _cmd_run, "run a report or job by name", data_opts)
    run_parser.add_argument("name", choices=sorted(QUERIES), metavar="name")
    run_parser.add_argument("--output", help="folder for the result tables")
    run_parser.add_argument(
        "--format", choices=sorted(FORMAT_OPTIONS), default="parquet"
    )
    run_parser.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )

    assemble_parser = add_command(
        "assemble",
        _cmd_assemble,
        "load the films of a landed crawl",
        table_opts,
        report_opts,
        mode_opts,
    )
    assemble_parser.add_argument(
        "--responses", required=True, help="Parquet table of landed responses"
    )
    assemble_parser.add_argument("--max-film-id", type=int, default=MAX_FILM_ID)
    for bound in fields(ListingRange):
        assemble_parser.add_argument(f"--{bound.name.replace('_', '-')}", type=int)

    add_command(
        "restore",
        _cmd_restore,
        "load snapshot files",
        table_opts,
        report_opts,
        mode_opts,
        snapshot_opts,
    )

    dump_parser = add_command(
        "dump", _cmd_dump, "write the collection as snapshot files", table_opts
    )
    dump_parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    dump_parser.add_argument(
        "--files",
        type=int,
        help="number of files, in insertion order; 1 for a single file",
    )

    add_command(
        "pull",
        _cmd_pull,
        "copy the document store into a new Parquet collection",
        table_opts,
    )
    add_command(
        "push",
        _cmd_push,
        "load the collection into the document store",
        table_opts,
        mode_opts,
    )
    add_command(
        "restore-store",
        _cmd_restore_store,
        "load snapshot files into the document store",
        report_opts,
        mode_opts,
        snapshot_opts,
    )

    backup_parser = add_command(
        "backup-store",
        _cmd_back_up_store,
        "save the document store as a table and as snapshot files",
    )
    backup_parser.add_argument(
        "--output", required=True, help="folder for the table and the snapshot"
    )
    backup_parser.add_argument("--files", type=int, help="number of snapshot files")

    follow_parser = add_command(
        "follow",
        _cmd_follow,
        "keep a table current while its input lands",
        data_opts,
        stream_opts,
    )
    follow_parser.add_argument("job", choices=sorted(LIVE_JOBS))

    follow_snapshots_parser = add_command(
        "follow-snapshots",
        _cmd_follow_snapshots,
        "load snapshot files as they land",
        table_opts,
        stream_opts,
    )
    follow_snapshots_parser.add_argument(
        "--input", required=True, help="folder in which the files land"
    )
    return parser
