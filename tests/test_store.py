"""Tests for reading and writing full documents in a store that assigns its own keys. All data is synthetic."""

import gzip
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, raise_error, when

from reelmill.plans import backup, transfer
from reelmill.plans.snapshots import SnapshotIndex, lines_at
from reelmill.sources import document_store, workspace
from reelmill.sources.document_store import DocumentStore
from reelmill.sources.film_table import EmptyOverwriteError
from reelmill.sources.results import ResultFolder
from reelmill.sources.snapshot_files import read_written_records
from tests.support.build import (
    make_film,
    create_df,
    make_snapshot_file,
    record,
    snapshot_lines,
)
from tests.support.compare import collect_sorted_tuples

DOCUMENTS = [
    {
        "_id": {"$oid": "5fa500000000000000000001"},
        "data": {"filmId": 1, "slogan": None, "_id": 4},
        "Data": [1, "1"],
    },
    {
        "data": {"filmId": 2, "nameRu": 'Бета "_id"', "tags": {}},
        "_id": 7,
        "rating": {"votes": 2**70, "rating": 7},
    },
    {
        "_id": "5fa500000000000000000003",
        "data": {"filmId": None, "nameRu": "Без номера"},
    },
]


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "store").mkdir()
    (tmp_path / "store" / "export.json").write_text(
        "\n".join(map(json.dumps, DOCUMENTS))
    )
    return tmp_path / "store"


@pytest.fixture
def store(folder):
    return DocumentStore.json_folder(str(folder))


def read_documents(folder):
    return [
        json.loads(line)
        for file in sorted(folder.glob("[!._]*"))
        for line in file.read_text().splitlines()
    ]


def normalize_without_ids(documents):
    return sorted(
        json.dumps({**document, "_id": None}, sort_keys=True) for document in documents
    )


def restore_snapshot(spark, store, folder, lines, **options):
    index = SnapshotIndex.build(
        create_df(spark, "snapshot_lines", snapshot_lines(a=lines))
    )
    transfer.restore_to_store(
        index, store, ResultFolder(str(folder.parent / "reports")), **options
    )


def test_round_trip_is_noop_for_source_store_and_lossless_for_new_store(
    spark, store, folder, tmp_path
):
    films_df = transfer.read_films_from_store(spark, store)
    transfer.write_films_to_store(films_df, store)
    assert read_documents(folder) == DOCUMENTS
    transfer.write_films_to_store(
        films_df, DocumentStore.json_folder(str(tmp_path / "other"))
    )
    assert normalize_without_ids(
        read_documents(tmp_path / "other")
    ) == normalize_without_ids(DOCUMENTS)


def test_append_matches_on_film_id_not_document_id(spark, store, folder):
    transfer.write_films_to_store(
        create_df(spark, "films", [make_film(7, film_id=3), make_film(8, film_id=2)]),
        store,
    )
    assert [document["data"]["filmId"] for document in read_documents(folder)] == [
        1,
        2,
        None,
        3,
    ]


def test_backup_preserves_all_documents_and_fields(spark, store, folder, tmp_path):
    transfer.back_up_store(
        spark, store, ResultFolder(str(tmp_path / "backup")), files=1
    )
    [file] = (tmp_path / "backup" / "snapshot").glob("*/part-*")
    header, *records = json.loads(file.read_text())
    assert header == {"count": 3} and not any("_id" in document for document in records)
    assert normalize_without_ids(records) == normalize_without_ids(DOCUMENTS)
    assert read_documents(folder) == DOCUMENTS
    votes_df = spark.read.schema("rating struct<votes: decimal(22)>").parquet(
        f"{tmp_path}/backup/documents_by_field"
    )
    assert collect_sorted_tuples(votes_df.select("rating.votes").dropna()) == [(2**70,)]


def test_backup_handles_duplicate_json_keys_and_line_breaks(spark, tmp_path):
    store = DocumentStore.json_folder(str(tmp_path / "untidy"))
    restore_snapshot(
        spark,
        store,
        tmp_path / "untidy",
        make_snapshot_file('{"data":\r{"filmId": 1}, "_id": 2, "a": 1, "a": 2}'),
    )
    restore_snapshot(
        spark,
        store,
        tmp_path / "untidy",
        make_snapshot_file('{"data": {"filmId": 2, "b": 1, "b": 2}}'),
    )
    backup_df = read_written_records(
        spark,
        transfer.back_up_store(spark, store, ResultFolder(str(tmp_path / "backup"))),
    )
    expected = [{"data": {"filmId": 1}, "a": 2}, {"data": {"filmId": 2, "b": 2}}]
    assert normalize_without_ids(
        json.loads(row.record) for row in backup_df.collect()
    ) == normalize_without_ids(expected)


def test_restore_appends_idempotently_or_overwrites_with_clear(spark, store, folder):
    lines = make_snapshot_file(
        record(2, "Снимок"),
        record(5, "Первый", _id=7, extra=[None]),
        record(5, "Повтор"),
    )
    for _ in range(2):
        restore_snapshot(spark, store, folder, lines)
        *existing, added = read_documents(folder)
        assert existing == DOCUMENTS
        assert (
            normalize_without_ids([added])
            == normalize_without_ids([json.loads(lines[3].rstrip(","))])
            and added["_id"] != 7
        )
    restore_snapshot(spark, store, folder, lines, clear=True)
    assert sorted(
        document["data"]["nameRu"] for document in read_documents(folder)
    ) == ["Первый", "Снимок"]


def test_empty_overwrite_requires_force(spark, store, folder):
    with pytest.raises(EmptyOverwriteError):
        restore_snapshot(spark, store, folder, ["not a snapshot"], clear=True)
    assert read_documents(folder) == DOCUMENTS
    restore_snapshot(spark, store, folder, ["not a snapshot"], clear=True, force=True)
    assert read_documents(folder) == []


def test_typed_connector_preserves_fields_not_in_schema(spark, tmp_path):
    store = DocumentStore("parquet", {"path": str(tmp_path / "typed")})
    full_record = record(
        1,
        "Альфа",
        {"slogan": "Вперёд"},
        persons=[{"personId": 2, "photo": "a.png"}],
        awards=[3],
    )
    restore_snapshot(spark, store, tmp_path / "typed", make_snapshot_file(full_record))
    assert [
        json.loads(row.raw_json)
        for row in transfer.read_films_from_store(spark, store).collect()
    ] == [json.loads(full_record)]


def test_compressed_store_appends_full_documents_within_per_file_limit(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(document_store, "DOCUMENTS_PER_GZIP_FILE", 3)
    store = DocumentStore.json_folder(str(folder), compressed=True)
    records = [record(film_id, "Снимок", extra=[None]) for film_id in range(3, 43)]
    for _ in range(2):
        restore_snapshot(
            spark, store, folder, make_snapshot_file(record(2, "Повтор"), *records)
        )
    line_counts = [
        len(gzip.decompress(file.read_bytes()).splitlines())
        for file in folder.glob("part-*")
    ]
    assert (sum(line_counts), max(line_counts)) == (40, 3)
    stored_documents = [
        json.loads(row.text) for row in store.read_texts(spark).collect()
    ]
    assert normalize_without_ids(stored_documents) == normalize_without_ids(
        [*DOCUMENTS, *map(json.loads, records)]
    )


def test_default_store_compresses_below_quarter_of_raw_size(
    spark, data_dir_of, tmp_path
):
    data_dir = data_dir_of(
        films=[make_film(number, film_id=number) for number in range(500)]
    )
    state_counts_df = (
        transfer.copy_document_store(spark, data_dir, str(tmp_path))
        .groupBy("state")
        .count()
    )
    assert collect_sorted_tuples(state_counts_df) == [("intact", 500)]
    text_bytes = (
        spark.read.text(str(tmp_path / "documents"))
        .agg(F.sum(octet_length("value")))
        .first()[0]
    )
    assert (
        sum(file.stat().st_size for file in (tmp_path / "documents").iterdir())
        < text_bytes / 4
    )


@pytest.mark.parametrize("clear", [False, True])
def test_write_to_empty_store_skips_staging(spark, tmp_path, monkeypatch, clear):
    monkeypatch.setattr(
        workspace, "new_folder", lambda _, label: str(tmp_path / "workspace" / label)
    )
    films_df = create_df(
        spark,
        "films",
        [make_film(7, film_id=3), make_film(8, film_id=2), make_film(9, film_id=2)],
    )
    transfer.write_films_to_store(
        films_df, DocumentStore.json_folder(str(tmp_path / "new")), clear=clear
    )
    assert sorted(
        document["data"]["filmId"] for document in read_documents(tmp_path / "new")
    ) == [2, 2, 3]
    assert not (tmp_path / "workspace").exists()


def test_failed_overwrite_preserves_existing_documents(spark, store, folder):
    films_df = create_df(spark, "films", [make_film(7, film_id=3)]).repartition(2)
    failing_df = films_df.withColumn(
        "raw_json", when(col("_id") == 7, raise_error("unreadable")).cast("string")
    )
    with pytest.raises(Exception, match="unreadable"):
        transfer.write_films_to_store(failing_df, store, clear=True, force=True)
    assert read_documents(folder) == DOCUMENTS


def test_append_fetches_snapshot_lines_only_for_new_films(
    spark, store, folder, monkeypatch
):
    fetched_ids = []

    def spy_lines_at(lines_df, positions_df):
        matched_df = lines_at(lines_df, positions_df)
        fetched_ids.extend(
            json.loads(row.line.rstrip(","))["data"]["filmId"]
            for row in matched_df.collect()
        )
        return matched_df

    monkeypatch.setattr(backup, "lines_at", spy_lines_at)
    restore_snapshot(
        spark, store, folder, make_snapshot_file(record(1), record(5), record(2))
    )
    assert fetched_ids == [5]
    assert [document["data"]["filmId"] for document in read_documents(folder)] == [
        1,
        2,
        None,
        5,
    ]
