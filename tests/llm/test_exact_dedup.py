import hashlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import shiftleft, shiftrightunsigned, size, xxhash64

from reelmill.llm import queries, queries_sql
from reelmill.llm.corpus import kept_documents
from reelmill.llm.exact_dedup import HashIndex, find_exact_duplicates
from tests.llm.support import (
    make_document,
    create_df,
    make_edge_case_documents,
    prose,
    split_words,
)
from tests.support.compare import (
    assert_matches_sql,
    collect_rows,
    collect_sorted_tuples,
)


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for row in rows:
        groups["".join(split_words(row["text"]))].append(
            (-len(row["text"] or ""), row["doc_id"] is None, row["doc_id"])
        )
    return Counter(
        (
            sort_key[2],
            min(sort_keys)[2],
            len(sort_keys),
            rank == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, sort_keys in groups.items()
        for rank, sort_key in enumerate(sorted(sort_keys))
    )


def answers(dedup_df):
    return Counter(collect_sorted_tuples(dedup_df.drop("text_hash")))


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_duplicate_groups(spark, sample_dir),
        queries_sql.EXACT_DUPLICATE_GROUPS_SQL,
        sample_dir,
    )


def test_keeps_longest_text_then_smallest_id_and_ignores_only_ascii_whitespace(spark):
    texts = {1: "ab c", 2: "a\tb\x0bc", 3: "a b\nc", 4: "ab c", 5: "Abc"}
    dedup_df = find_exact_duplicates(
        create_df(spark, [make_document(*item) for item in texts.items()])
    )
    assert collect_sorted_tuples(
        dedup_df.select("doc_id", "keep_id", "group_size", "kept")
    ) == [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
    ]


def test_hash_collisions_are_resolved_by_chaining_and_byte_comparison(
    spark, tmp_path, as_if_large
):
    rows = [make_document(i, prose(i % 40, 5)) for i in range(100)]
    index = HashIndex.build(
        create_df(spark, rows),
        str(tmp_path),
        500,
        lambda text: shiftleft(xxhash64(text), 62),
    )
    assert index.entries.select("key").distinct().count() <= 4
    assert index.entries.agg(F.max("link")).first()[0] > 1
    assert answers(index.verdicts()) == brute_force_dedup(rows)


def test_only_overflowing_buckets_split_when_directory_doubles(spark, tmp_path):
    rows = [make_document(i, prose(i, 10)) for i in range(200)]
    # Every key begins with two zero bits, so three quarters of the directory stay empty.
    HashIndex.build(
        create_df(spark, rows),
        str(tmp_path),
        4_000,
        lambda text: shiftrightunsigned(xxhash64(text), 2),
    )
    index = HashIndex.open(spark, str(tmp_path))
    slots = collect_rows(index.directory.orderBy("slot"))
    assert [slot["slot"] for slot in slots] == list(
        range(2 ** max(slot["depth"] for slot in slots))
    )
    assert slots[0]["depth"] > slots[-1]["depth"]
    for (_, depth), count in Counter(
        (slot["bucket"], slot["depth"]) for slot in slots
    ).items():
        assert count == len(slots) >> depth
    bytes_per_bucket = Counter()
    for entry in collect_rows(index.entries):
        bytes_per_bucket[slots[entry["key"] * len(slots) >> 63]["bucket"]] += len(
            entry["content"]
        )
    assert max(bytes_per_bucket.values()) <= 4_000
    assert answers(index.verdicts()) == brute_force_dedup(rows)


def test_skewed_duplicate_group_is_split_across_index_entries(
    spark, tmp_path, as_if_large
):
    rows = [
        make_document(i, prose(i if i % 2 else 0, 10) + " " * (i % 7))
        for i in range(800)
    ]
    index = HashIndex.build(create_df(spark, rows), str(tmp_path), bucket_bytes=4_000)
    assert index.entries.agg(F.max(size("members"))).first()[0] < 100
    assert answers(index.verdicts()) == brute_force_dedup(rows)


def test_many_identical_rows_are_split_across_index_entries(
    spark, tmp_path, as_if_large
):
    rows = [make_document(7, prose(0, 10))] * 400 + [
        make_document(i, prose(i, 10)) for i in range(50)
    ]
    index = HashIndex.build(create_df(spark, rows), str(tmp_path), bucket_bytes=4_000)
    assert index.entries.agg(F.max(size("members"))).first()[0] < 100
    assert answers(index.verdicts()) == brute_force_dedup(rows)


def test_edge_case_rows_are_deduplicated_to_one_per_group(odd):
    dedup_df = find_exact_duplicates(odd)
    assert answers(dedup_df) == brute_force_dedup(make_edge_case_documents())
    kept_df = kept_documents(odd, dedup_df)
    assert kept_df.columns == odd.columns
    assert Counter(row["doc_id"] for row in collect_rows(kept_df)) == Counter(
        [3, 4, None, 6, 7, 7, -(2**63), 2**63 - 1, 11]
    )


def test_empty_input_returns_no_rows(no_documents):
    assert find_exact_duplicates(no_documents).count() == 0
