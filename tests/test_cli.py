"""End-to-end CLI tests covering crawl ingestion, reports, backup and restore."""

import json
from pathlib import Path

import pytest

from reelmill.catalog import QUERIES
from reelmill.cli import main
from reelmill.session import settings
from tests.support.build import (
    make_film,
    make_snapshot_file,
    make_listing_page,
    record,
    make_response,
    make_film_responses,
)
from tests.support.compare import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("spark")


def run_cli(command):
    main(command.split())


def test_list_prints_every_query_with_description(capsys):
    run_cli("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines[::2]] == sorted(QUERIES)
    assert all(line.endswith(".") for line in lines[1::2])


def test_run_accepts_parameters_and_output_format(data_dir_of, tmp_path):
    data_dir = data_dir_of(films=[make_film(1, countries=["А", "Б", "Б", "Б"])])
    run_cli(
        f"run top_countries --data {data_dir} --output {tmp_path} --format csv --set count=1"
    )
    run_cli(f"run films_by_country --data {data_dir} --output {tmp_path} --format csv")
    outputs = [
        path.read_text(encoding="utf-8") for path in sorted(tmp_path.glob("*/part-*"))
    ]
    assert outputs == [
        "country,films,rank\nБ,3,1\nА,1,2\n",
        "rank,country,films,share\n1,Б,3,0.75\n",
    ]


@pytest.mark.parametrize(
    ("setting", "complaint"),
    [("size=1", "it takes: count"), ("count=many", "takes a number")],
)
def test_invalid_parameter_exits_with_error_message(empty_dir, setting, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run_cli(f"run top_countries --data {empty_dir} --set {setting}")


def test_invalid_path_exits_with_error_message(empty_dir, tmp_path):
    with pytest.raises(SystemExit, match="films.parquet does not exist"):
        run_cli(f"run top_countries --data {tmp_path}")
    with pytest.raises(SystemExit, match="exists already"):
        run_cli(f"dump --table {empty_dir}/films.parquet --output {tmp_path}")


def test_assemble_dump_restore_push_pull_round_trip(
    spark, data_dir_of, tmp_path, capsys
):
    responses = [make_response(1, "listing", make_listing_page(1, 2, 3), page=1)]
    responses += [
        *make_film_responses(1),
        *make_film_responses(2, "Бета"),
        *make_film_responses(3),
    ]
    responses_path = f"{data_dir_of(responses=responses)}/responses.parquet"
    reports_option = f"--reports {tmp_path}/reports"
    run_cli(
        f"assemble --responses {responses_path} --table {tmp_path}/films {reports_option} --start-film 2 --max-film-id 2"
    )
    run_cli(f"dump --table {tmp_path}/films --output {tmp_path}/dump --files 1")
    run_cli(
        f"restore --input {tmp_path}/dump --table {tmp_path}/restored {reports_option} --strict --clear"
    )
    with settings(
        spark,
        {
            "spark.reelmill.store.format": "json",
            "spark.reelmill.store.path": f"{tmp_path}/store",
        },
    ):
        run_cli(f"push --table {tmp_path}/restored")
        run_cli(f"pull --table {tmp_path}/pulled")
    assert capsys.readouterr().out.count("holds 1 documents") == 3
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/pulled").select("data.filmId", "data.nameRu")
    ) == [(2, "Бета")]


def test_strict_restore_of_malformed_file_exits_with_error_message(tmp_path):
    (tmp_path / "films.json").write_text("[")
    with pytest.raises(SystemExit, match="nothing was restored: 1 faulty"):
        run_cli(
            f"restore --input {tmp_path}/films.json --table {tmp_path}/films --reports {tmp_path}/reports --strict"
        )


def test_follow_snapshots_streams_files_into_table(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "films.json").write_text(
        "\n".join(make_snapshot_file(record(7)))
    )
    run_cli(
        f"follow-snapshots --input {tmp_path}/landing --table {tmp_path}/films --home {tmp_path}/home"
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/films").select("data.filmId")
    ) == [(7,)]


def test_follow_runs_streaming_job_on_landing_directory(spark, data_dir_of, tmp_path):
    data_dir = data_dir_of(films=[make_film(1, year="1999", countries=["А"])])
    run_cli(f"follow country-year-counts --data {data_dir} --home {tmp_path}")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/country_year_counts/version=0")
    ) == [(1999, "А", 1)]


@pytest.mark.parametrize(
    "command",
    ["restore --input {}/junk.txt", "assemble --responses {}/responses.parquet"],
)
def test_clear_requires_force_when_input_has_no_valid_records(
    spark, data_dir_of, tmp_path, command
):
    # The captcha page and the junk file are synthetic test data.
    data_dir = data_dir_of(
        films=[make_film(1)], responses=[make_response(1, "listing", "captcha", page=1)]
    )
    Path(data_dir, "junk.txt").write_text("junk")
    clear_command = f"{command.format(data_dir)} --table {data_dir}/films.parquet --reports {tmp_path} --clear"
    with pytest.raises(SystemExit, match="nothing was changed"):
        run_cli(clear_command)
    assert spark.read.parquet(f"{data_dir}/films.parquet").count() == 1
    run_cli(f"{clear_command} --force")
    assert spark.read.parquet(f"{data_dir}/films.parquet").count() == 0


def test_restore_store_and_backup_store_round_trip(spark, tmp_path):
    (tmp_path / "films.json").write_text(
        "\n".join(make_snapshot_file(record(7, extra={"a": None})))
    )
    with settings(
        spark,
        {
            "spark.reelmill.store.format": "json",
            "spark.reelmill.store.path": f"{tmp_path}/store",
        },
    ):
        run_cli(
            f"restore-store --input {tmp_path}/films.json --reports {tmp_path}/reports --strict"
        )
        run_cli(f"backup-store --output {tmp_path}/backup --files 1")
    [backup_file] = (tmp_path / "backup" / "snapshot").glob("*/part-*")
    assert json.loads(backup_file.read_text()) == json.loads(
        (tmp_path / "films.json").read_text()
    )
