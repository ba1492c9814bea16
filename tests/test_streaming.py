"""Streaming jobs end at the batch answer, however they are batched, stopped and resumed."""

import os
import random
import time
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from reelmill.catalog import LIVE_JOBS, create_live_job
from reelmill.plans import counts_sql, quality_sql
from reelmill.session import settings, run_concurrently
from reelmill.sources.film_table import FilmTable
from reelmill.sources.results import ResultFolder
from reelmill.sources.schemas import FILMS_SCHEMA
from reelmill.sources.tables import read_films, get_table_path
from reelmill.sources.upsert_table import UpsertTable
from reelmill.streaming import (
    analytics,
    analytics_sql,
    ingest,
    ingest_sql,
    monitoring,
    monitoring_sql,
)
from reelmill.streaming.job import (
    BATCH_BYTES_CONFIG_KEY,
    StreamJob,
    read_landing_folder,
)
from tests.support.build import (
    create_arrow_table,
    make_film,
    make_snapshot_file,
    create_df_from_columns,
    append_parquet_file,
    record,
    make_response,
    read_stored_rows,
    make_film_responses,
    write_tables,
)
from tests.support.compare import assert_matches_sql, run_sql, collect_sorted_tuples

EXPECTED_SQL_BY_JOB = {
    "country-year-counts": counts_sql.FILMS_BY_COUNTRY_YEAR,
    "rating-correlation": analytics_sql.RATING_CORRELATIONS,
    "profit-leaders": analytics_sql.PROFIT_LEADERS,
    "crawl-health": monitoring_sql.CRAWL_HEALTH,
    "crawl-stalls": monitoring_sql.CRAWL_STALLS,
    "assemble": ingest_sql.ASSEMBLED_ANSWERS,
}


@pytest.fixture
def home(tmp_path):
    return ResultFolder(str(tmp_path / "home"))


def run_with_two_failures(job):
    """Fail once after a batch was written but not yet acknowledged, and once before the next is written."""
    for failing_batch, writes_first in ((1, True), (2, False)):

        def commit(
            batch, batch_id, failing_batch=failing_batch, writes_first=writes_first
        ):
            if batch_id != failing_batch or writes_first:
                job.commit(batch, batch_id)
            if batch_id == failing_batch:
                raise RuntimeError("power cut")

        with pytest.raises(StreamingQueryException, match="power cut"):
            replace(job, commit=commit).catch_up()
    return job.catch_up()


def assert_new_record_ids_added_once(added, data_dir):
    stored = {
        document["data"]["filmId"] for document in read_stored_rows(data_dir, "films")
    }
    columns = ["film_id", "file_name", "line_no", "name"]
    records = run_sql(quality_sql.RECORDS_WITH_LONG_GROSSES, data_dir).select(columns)
    assert sorted(row[0] for row in added) == sorted(
        set(records["film_id"].to_pylist()) - stored
    )
    assert set(added) <= {tuple(row.values()) for row in records.to_pylist()}


@pytest.mark.parametrize("name", LIVE_JOBS)
def test_a_job_resumes_without_losing_or_repeating_rows(spark, awkward_dir, home, name):
    job = create_live_job(spark, name, awkward_dir, home, files_per_batch=1)
    if name == "assemble":
        job = replace(
            job, result=lambda read=job.result: ingest.get_source_responses(read())
        )
    assert_matches_sql(
        run_with_two_failures(job), EXPECTED_SQL_BY_JOB[name], awkward_dir
    )


def test_the_restore_stream_resumes_and_a_replayed_batch_adds_nothing(
    spark, awkward_dir, home
):
    films = read_films(spark, awkward_dir)
    table = FilmTable.working_copy(spark, awkward_dir, home)
    lines = read_landing_folder(
        spark,
        get_table_path(awkward_dir, "snapshot_lines"),
        "snapshot_lines",
        files_per_batch=1,
    )
    final = run_with_two_failures(ingest.create_restore_job(lines, table, home))
    assert final.count() == final.select("_id").distinct().count()
    added = table.added_since(films).select(
        "data.filmId", "file_name", "line_no", "data.nameRu"
    )
    assert_new_record_ids_added_once(collect_sorted_tuples(added), awkward_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "empty_dir"])
def test_the_restore_stream_stores_each_film_once(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    added = ingest.stream_restore_films(spark, data_dir)
    assert added.filter("copies <> 1").isEmpty()
    assert_new_record_ids_added_once(
        collect_sorted_tuples(added.drop("copies")), data_dir
    )


def test_snapshot_text_files_are_restored_as_they_land(spark, tmp_path):
    def after_landing(name, *records):
        (tmp_path / "landing" / name).write_text(
            "\n".join(make_snapshot_file(*records)), encoding="utf-8"
        )
        table = FilmTable(spark, str(tmp_path / "films"))
        job = ingest.create_restore_files_job(
            str(tmp_path / "landing"), table, ResultFolder(str(tmp_path))
        )
        return collect_sorted_tuples(
            job.catch_up().select("data.filmId", "data.nameRu", "line_no")
        )

    (tmp_path / "landing").mkdir()
    assert after_landing("b.json", record(1, "Альфа"), record(1, "Повтор")) == [
        (1, "Альфа", 3)
    ]
    assert after_landing("a.json", record(1, "Позже"), record(2, "Бета")) == [
        (1, "Альфа", 3),
        (2, "Бета", 4),
    ]


def test_a_single_file_is_streamed_in_several_batches_and_only_once(
    spark, sample_dir, tmp_path
):
    for _ in range(2):
        counts = analytics.stream_country_year_counts(spark, sample_dir, tmp_path)
        assert_matches_sql(counts, counts_sql.FILMS_BY_COUNTRY_YEAR, sample_dir)
        assert (
            len(list((tmp_path / "state" / "progress" / "commits").glob("[0-9]*"))) == 3
        )


def test_a_film_waits_for_its_parts_and_a_late_earlier_answer_corrects_it(
    spark, tmp_path, home
):
    def after_landing(*responses):
        append_parquet_file(tmp_path, "responses", responses)
        create_live_job(spark, "assemble", data_dir, home).catch_up()
        stored = spark.read.schema(FILMS_SCHEMA).parquet(
            home.location("assembled_films")
        )
        return collect_sorted_tuples(stored.select("data.filmId", "data.nameRu"))

    data_dir = write_tables(tmp_path)
    payload, reviews, staff = make_film_responses(1, "later")
    assert after_landing(payload, staff) == []
    assert after_landing(reviews, *make_film_responses(2, "other")) == [
        (1, "later"),
        (2, "other"),
    ]
    assert after_landing(make_response(999, "film", record(2, "refetched"), 2)) == [
        (1, "later"),
        (2, "other"),
    ]
    corrected = after_landing(
        make_response(1, "film", record(1, "earlier"), 1), *make_film_responses(3)
    )
    assert corrected == [(1, "earlier"), (2, "other"), (3, None)]


def test_a_partition_lost_while_it_was_being_replaced_comes_back_on_replay(
    spark, tmp_path
):
    first = create_df_from_columns(spark, key=[1, 2], version=[1, 1])
    second = create_df_from_columns(spark, key=[2, 3], version=[2, 1])
    table = UpsertTable(
        spark,
        str(tmp_path / "rows"),
        str(tmp_path / "journal"),
        first.schema,
        "key",
        ("version",),
    )
    table.upsert(first, 0)
    table.upsert(second, 1)
    for part in (tmp_path / "rows" / "batch=0").glob("part-*"):
        part.unlink()
    table.upsert(second, 1)
    assert collect_sorted_tuples(table.read()) == [(1, 1), (2, 2), (3, 1)]


def test_a_late_response_joins_two_bursts(spark, tmp_path, home):
    def after_landing(*seconds):
        append_parquet_file(
            tmp_path,
            "responses",
            [make_response(second, "film", None, 1) for second in seconds],
        )
        job = create_live_job(spark, "crawl-stalls", tmp_path, home)
        return sorted(
            (row.ended_at - row.started_at).seconds for row in job.catch_up().collect()
        )

    assert after_landing(*range(0, 601, 60), 720, 780, 900, 960) == [600]
    assert after_landing(840, 600) == [240, 600]
    assert after_landing(660, 1021) == [960]


def test_bursts_are_right_when_batches_move_forward_in_time(spark, tmp_path, home):
    rng = random.Random(9)
    responses = [
        make_response(
            n, "film", None, rng.randrange(4), second=10 * rng.randrange(1500)
        )
        for n in range(1200)
    ]
    responses.sort(key=lambda row: row["fetched_at"].timestamp() + rng.uniform(0, 400))
    data_dir = write_tables(tmp_path)
    for start in range(0, len(responses), 200):
        append_parquet_file(tmp_path, "responses", responses[start : start + 205])
        stalls = create_live_job(spark, "crawl-stalls", data_dir, home).catch_up()
        assert_matches_sql(stalls, monitoring_sql.CRAWL_STALLS, data_dir)


def test_the_session_time_zone_does_not_move_responses(spark, data_dir_of):
    # Zoneless times inside the hour that Berlin's clocks skipped on 28 March 2021.
    skipped_hour = (83 * 24 + 2) * 3600
    data_dir = data_dir_of(
        responses=[
            make_response(n, "film", "", 1, second=skipped_hour + 50 * n)
            for n in range(-5, 80)
        ]
    )
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        assert_matches_sql(
            monitoring.stream_crawl_health(spark, data_dir),
            monitoring_sql.CRAWL_HEALTH,
            data_dir,
        )
        assert_matches_sql(
            monitoring.stream_crawl_stalls(spark, data_dir),
            monitoring_sql.CRAWL_STALLS,
            data_dir,
        )


STREAM_CASES = {
    analytics.stream_country_year_counts: ("films", counts_sql.FILMS_BY_COUNTRY_YEAR),
    analytics.stream_rating_correlation: ("films", analytics_sql.RATING_CORRELATIONS),
    analytics.stream_profit_leaders: ("films", analytics_sql.PROFIT_LEADERS),
    monitoring.stream_crawl_health: ("responses", monitoring_sql.CRAWL_HEALTH),
    monitoring.stream_crawl_stalls: ("responses", monitoring_sql.CRAWL_STALLS),
    ingest.stream_assemble_films: ("responses", ingest_sql.ASSEMBLED_ANSWERS),
    ingest.stream_restore_films: ("snapshot_lines", None),
}


@pytest.mark.parametrize("query", STREAM_CASES, ids=lambda query: query.__name__)
def test_a_stream_begun_on_one_two_or_three_files_takes_in_a_later_one(
    spark, awkward_tables, tmp_path, query
):
    table, sql = STREAM_CASES[query]
    early = awkward_tables[table][::2]
    late = awkward_tables[table][1::2]

    def check(files):
        data_dir = write_tables(
            tmp_path / f"data-{files}", files, **awkward_tables | {table: early}
        )
        query(spark, data_dir, tmp_path / f"home-{files}")
        append_parquet_file(data_dir, table, late)
        result = query(spark, data_dir, tmp_path / f"home-{files}")
        if sql:
            assert_matches_sql(result, sql, data_dir)
        else:
            assert_new_record_ids_added_once(
                collect_sorted_tuples(result.drop("copies")), data_dir
            )

    run_concurrently(spark, *[partial(check, files) for files in (1, 2, 3)])


def test_a_bare_file_that_was_replaced_is_not_silently_ignored(spark, tmp_path):
    pq.write_table(
        create_arrow_table("films", [make_film(1)]), tmp_path / "films.parquet"
    )
    analytics.stream_country_year_counts(spark, str(tmp_path), tmp_path / "home")
    pq.write_table(
        create_arrow_table("films", [make_film(1), make_film(2)]),
        tmp_path / "films.parquet",
    )
    with pytest.raises(ValueError, match="has been replaced"):
        analytics.stream_country_year_counts(spark, str(tmp_path), tmp_path / "home")


def test_batches_are_bounded_in_bytes_and_no_file_is_too_old(
    spark, data_dir_of, tmp_path
):
    films = [make_film(number, year="1999", countries=["А"]) for number in range(6)]
    data_dir = data_dir_of(files=5, films=films[:5])
    with settings(spark, {BATCH_BYTES_CONFIG_KEY: 1}):
        analytics.stream_country_year_counts(spark, data_dir, tmp_path)
    assert len(list((tmp_path / "state" / "progress" / "commits").glob("[0-9]*"))) == 5
    os.utime(
        os.path.join(
            append_parquet_file(data_dir, "films", films[5:]), "part-005.parquet"
        ),
        (1e9, 1e9),
    )
    assert collect_sorted_tuples(
        analytics.stream_country_year_counts(spark, data_dir, tmp_path)
    ) == [(1999, "А", 6)]


def test_a_late_batch_opens_only_its_own_days_of_the_ledger(spark, tmp_path, home):
    responses = [
        make_response(number, "film", "", 1, second=number % 3 * 86_400)
        for number in range(9)
    ]
    append_parquet_file(tmp_path, "responses", responses[:6])
    create_live_job(spark, "crawl-health", tmp_path, home).catch_up()
    first, _, third = sorted(Path(home.location("state/responses_seen")).glob("part=*"))
    # The other days' files are spoilt for the test, so that opening one would fail the batch.
    for file in [*first.glob("*/part-*"), *third.glob("*/part-*")]:
        file.write_text("spoilt")
    append_parquet_file(tmp_path, "responses", [responses[1], responses[7]])
    health = create_live_job(spark, "crawl-health", tmp_path, home).catch_up()
    assert [row.responses for row in health.orderBy("hour_start").collect()] == [
        2,
        3,
        2,
    ]


def test_a_stall_that_grows_past_midnight_leaves_its_former_day(spark, tmp_path, home):
    for seconds, attempts in (((86_330, 86_360, 86_390), 3), ((86_420,), 4)):
        append_parquet_file(
            tmp_path,
            "responses",
            [make_response(second, "film", None, 1) for second in seconds],
        )
        assert collect_sorted_tuples(
            create_live_job(spark, "crawl-stalls", tmp_path, home)
            .catch_up()
            .select("attempts")
        ) == [(attempts,)]


def test_streams_started_at_once_keep_their_own_partitions_and_the_session_its(
    spark, tmp_path, monkeypatch
):
    partitions = "spark.sql.shuffle.partitions"

    def slow_start(_writer):
        time.sleep(0.5)
        return spark.conf.get(partitions)

    monkeypatch.setattr(DataStreamWriter, "start", slow_start)
    rows = read_landing_folder(spark, str(tmp_path), "films")
    home = ResultFolder(str(tmp_path))
    jobs = [
        StreamJob(rows, lambda *_: None, lambda: rows, home, state_partitions=count)
        for count in (2, 3, None)
    ]
    with settings(spark, {partitions: 8}):
        assert run_concurrently(spark, *[job.start for job in jobs]) == ["2", "3", "8"]
        assert spark.conf.get(partitions) == "8"
