"""Tests for dump and restore: round trips, idempotency, overwrites and invalid snapshot files."""

import json
import math

import pytest

from reelmill.plans import backup, snapshots
from reelmill.plans.maintenance import dedupe_collection
from reelmill.plans.snapshots import SnapshotIndex
from reelmill.session import settings
from reelmill.sources.film_table import FilmTable
from reelmill.sources.results import ResultFolder
from reelmill.sources.schemas import DOCUMENT_FIELDS
from reelmill.sources.snapshot_files import read_snapshot_files
from reelmill.sources.tables import read_films
from tests.support.build import (
    make_film,
    create_df,
    make_snapshot_file,
    record,
    snapshot_lines,
    read_stored_rows,
)
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_tuples


@pytest.fixture
def table(spark, tmp_path):
    film_table = FilmTable(spark, str(tmp_path / "films"))
    film_table.write(
        create_df(
            spark,
            "films",
            [make_film(10, film_id=2, name="stored"), make_film(11, film_id=None)],
        )
    )
    return film_table


@pytest.fixture
def reports(tmp_path):
    return ResultFolder(str(tmp_path / "reports"))


def build_snapshot_index(spark, **files):
    return SnapshotIndex.build(
        create_df(spark, "snapshot_lines", snapshot_lines(**files))
    )


def collect_film_rows(table):
    return sorted(
        tuple(row)
        for row in table.read().select("_id", "data.filmId", "data.nameRu").collect()
    )


def snapshot_texts(directory):
    return [
        path.read_text(encoding="utf-8") for path in sorted(directory.rglob("part-*"))
    ]


def decode_record(text):
    """Parse a dumped record, converting string-encoded NaN and infinite ratings back to floats."""
    non_finite_values = {"NaN": math.nan, "Infinity": math.inf, "-Infinity": -math.inf}
    document = json.loads(text)
    if document["rating"]:
        document["rating"] = {
            name: non_finite_values.get(value, value)
            for name, value in document["rating"].items()
        }
    return document


def test_restore_inserts_first_record_per_new_film_and_is_idempotent(
    spark, table, reports
):
    earlier = make_snapshot_file(record(1, "first"), record(2, "old"))
    later = make_snapshot_file(record(1, "late"), record(3, "third"))
    index = build_snapshot_index(spark, b=later, a=earlier)
    for _ in range(2):
        backup.restore(index, table, reports)
        assert collect_film_rows(table) == [
            (10, 2, "stored"),
            (11, None, None),
            (12, 1, "first"),
            (13, 3, "third"),
        ]


def test_rerun_completes_partially_committed_restore(spark, table, reports):
    index = build_snapshot_index(
        spark,
        a=make_snapshot_file(*[record(film_id, "new") for film_id in range(1, 7)]),
    )
    table.write(
        backup.get_new_documents(index.lines, index.winners(), table.read()).filter(
            "data.filmId IN (3, 6)"
        )
    )
    backup.restore(index, table, reports)
    doc_ids, film_ids, _ = zip(*collect_film_rows(table))
    assert len(set(doc_ids)) == 7
    assert sorted(filter(None, film_ids)) == [1, 2, 3, 4, 5, 6]


def test_restore_with_clear_overwrites_table_and_is_idempotent(spark, table, reports):
    for _ in range(2):
        backup.restore(
            build_snapshot_index(spark, a=make_snapshot_file(record(2, "fresh"))),
            table,
            reports,
            clear=True,
        )
        assert collect_film_rows(table) == [(1, 2, "fresh")]


def test_strict_restore_reports_errors_and_leaves_table_unchanged(
    spark, table, reports
):
    # The truncated record is synthetic test data.
    truncated_lines = ["[", '{"count": 2},', record(5) + ",", '{"data": {"fi']
    index = build_snapshot_index(
        spark, cut=truncated_lines, short=["[", '{"count": 1}', "]"]
    )
    rows_before = collect_film_rows(table)
    with pytest.raises(backup.InvalidSnapshotError, match="2 faulty"):
        backup.restore(index, table, reports, clear=True, strict=True)
    assert collect_film_rows(table) == rows_before
    validation_df = spark.read.parquet(reports.location("snapshot_verdicts"))
    assert collect_sorted_tuples(validation_df) == [
        ("cut", "no_closing", 2, 1, 1),
        ("short", "count_mismatch", 1, 0, 0),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(reports.location("refused_lines"))
    ) == [("cut", 4, truncated_lines[3], "malformed")]


def test_strict_restore_does_not_clear_table_on_empty_input(
    spark, table, reports, tmp_path
):
    (tmp_path / "films.json").touch()
    index = SnapshotIndex.build(
        read_snapshot_files(spark, str(tmp_path / "films.json"))
    )
    with pytest.raises(backup.InvalidSnapshotError, match="of 0 snapshot files"):
        backup.restore(index, table, reports, clear=True, strict=True)
    assert len(collect_film_rows(table)) == 2


@pytest.mark.parametrize(
    "job", [backup.restore_films, backup.rebuild_from_snapshots, backup.merge_snapshots]
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_result = collect_sorted_tuples(job(spark, awkward_dir, tmp_path))
    assert collect_sorted_tuples(job(spark, awkward_dir, tmp_path)) == first_result


@pytest.mark.parametrize(
    "job", [backup.restore_films, backup.rebuild_from_snapshots, dedupe_collection]
)
def test_job_rejects_overwriting_its_input(spark, data_dir_of, job):
    data_dir = data_dir_of(films=[make_film(1)])
    with pytest.raises(ValueError, match="its own input"):
        job(spark, data_dir, f"file://{data_dir}/")
    assert len(read_stored_rows(data_dir, "films")) == 1


def test_restore_dedupe_and_dump_preserve_undeclared_fields(
    spark, data_dir_of, tmp_path
):
    text = record(1, extra={"reels": [1, 2]})
    backup.restore_films(
        spark,
        data_dir_of(snapshot_lines=snapshot_lines(a=make_snapshot_file(text))),
        tmp_path / "restored",
    )
    dedupe_collection(spark, tmp_path / "restored", tmp_path / "repaired")
    assert backup.dump_films(spark, tmp_path / "repaired").first().record == text


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "large": [f"строка {number}" * (number % 7) for number in range(3000)],
        "small": ["[", "", "]"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "8k",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        rows = read_snapshot_files(spark, str(tmp_path)).collect()
    actual = [
        {**row.asDict(), "file_name": row.file_name.rpartition("/")[2]} for row in rows
    ]
    assert_same_rows(actual, snapshot_lines(**files))


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_dump_writes_all_documents_to_valid_files(spark, tables, request, tmp_path):
    data_dir = request.getfixturevalue(tables)
    rows = collect_rows(backup.dump_films(spark, data_dir, tmp_path))
    documents = [
        {field: document[field] for field in DOCUMENT_FIELDS}
        for document in read_stored_rows(data_dir, "films")
    ]
    assert_same_rows([decode_record(row["record"]) for row in rows], documents)

    for row in rows:
        data, rating, _, budget, persons = decode_record(row.pop("record")).values()
        expected = {
            "film_id": data["filmId"],
            "name": data["nameRu"],
            "year": data["year"],
            "rating": rating and rating["rating"],
            "budget": budget and budget["budget"],
            "gross_world": budget and budget["grossWorld"],
            "persons": None if persons is None else len(persons),
        }
        assert_same_rows([row], [expected])

    texts = snapshot_texts(tmp_path)
    assert texts
    for text in texts:
        header, *records = json.loads(text)
        assert header == {"count": len(records)}
        assert text.count("\n") == len(records) + 3
        assert "\\u04" not in text


def test_empty_partitions_do_not_produce_invalid_files(spark, sample_dir, tmp_path):
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "16k",
            "spark.sql.files.maxRecordsPerFile": "100",
        },
    ):
        backup.dump(read_films(spark, sample_dir), str(tmp_path / "dump"))
    headers = [json.loads(text)[0] for text in snapshot_texts(tmp_path)]
    assert headers == [{"count": read_films(spark, sample_dir).count()}]


@pytest.mark.parametrize("files", [1, 5])
def test_ordered_dump_restores_earliest_document_per_film(
    spark, awkward_dir, tmp_path, reports, files
):
    backup.dump(read_films(spark, awkward_dir), str(tmp_path / "dump"), files=files)
    assert len(snapshot_texts(tmp_path / "dump")) == files

    table = FilmTable(spark, str(tmp_path / "restored"))
    backup.restore(
        SnapshotIndex.build(read_snapshot_files(spark, str(tmp_path / "dump"))),
        table,
        reports,
    )
    newest_first = sorted(
        read_stored_rows(awkward_dir, "films"),
        key=lambda document: -document.pop("_id"),
    )
    earliest_by_film_id = {
        document["data"]["filmId"]: document for document in newest_first
    }
    del earliest_by_film_id[None]
    assert_same_rows(
        collect_rows(table.read().select(*DOCUMENT_FIELDS)),
        list(earliest_by_film_id.values()),
    )


def test_repeated_round_trips_preserve_undeclared_fields(spark, tmp_path, reports):
    records = [
        '{"extra": [1.0, null],"data":{"slogan": "\\u044f  ", "filmId": 1}}',
        record(2, "Бета"),
    ]
    index = build_snapshot_index(spark, a=make_snapshot_file(*records))
    for round_trip in ("first", "second"):
        table = FilmTable(spark, str(tmp_path / f"{round_trip}-table"))
        backup.restore(index, table, reports, strict=True)
        backup.dump(table.read(), str(tmp_path / round_trip), files=1)
        assert snapshot_texts(tmp_path / round_trip) == [
            "\n".join(make_snapshot_file(*records)) + "\n"
        ]
        index = SnapshotIndex.build(
            read_snapshot_files(spark, str(tmp_path / round_trip))
        )


def test_top_level_id_is_dropped_by_dump_and_preserved_by_merge(
    spark, data_dir_of, tmp_path
):
    records = [
        '{"_id": {"$oid": "a1"}, "data": {"filmId": 1, "_id": 5}}',
        '{"data": {"filmId": 2}, "\\u005fid": 9}',
    ]
    data_dir = data_dir_of(
        snapshot_lines=snapshot_lines(a=make_snapshot_file(*records))
    )
    assert collect_sorted_tuples(backup.merge_snapshots(spark, data_dir)) == list(
        enumerate(records, 1)
    )
    backup.restore_films(spark, data_dir, tmp_path)
    dumped = [
        json.loads(row.record)
        for row in backup.dump_films(spark, str(tmp_path)).orderBy("film_id").collect()
    ]
    assert dumped == [{"data": {"filmId": 1, "_id": 5}}, {"data": {"filmId": 2}}]


@pytest.mark.parametrize("number", ["+INF", "-INF", "+Infinity"])
def test_rejects_record_with_invalid_json_number(spark, data_dir_of, number):
    # The malformed record is synthetic test data.
    valid_record = record(1, f'"{number}', x=-1e100)
    malformed_record = '{"data": {"filmId": 2}, "x": %s}' % number
    data_dir = data_dir_of(
        snapshot_lines=snapshot_lines(
            a=make_snapshot_file(valid_record, malformed_record)
        )
    )
    assert backup.merge_snapshots(spark, data_dir).collect() == [(1, valid_record)]
    assert collect_sorted_tuples(
        snapshots.validate_snapshots(spark, data_dir).select("verdict")
    ) == [("bad_record",)]
    assert ("a", 4, malformed_record, "malformed") in collect_sorted_tuples(
        snapshots.snapshot_quarantine(spark, data_dir)
    )
