from collections import Counter

import pytest
from pyspark.sql.functions import col, xxhash64

from reelmill.llm.sketches import BottomKSketcher, sketch_to_hex
from tests.llm.support import (
    make_document,
    create_df,
    make_edge_case_documents,
    prose,
    split_words,
)
from tests.support.compare import collect_rows


def get_shingles(text):
    words = split_words(text)
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def compute_similarity(spark, sketcher, text_a, text_b):
    pair_df = spark.createDataFrame([(text_a, text_b)], "a string, b string")
    a, b = col("a"), col("b")
    pair_df = pair_df.select(
        sketcher.of_text(a).alias("a"), sketcher.of_text(b).alias("b")
    )
    return tuple(
        pair_df.select(sketcher.resemblance(a, b), sketcher.containment(a, b)).first()
    )


def test_chunked_sketch_equals_bottom_k_of_all_shingle_hashes(spark):
    text = prose(1, 3_000) * 2
    hashes_df = spark.createDataFrame(list(get_shingles(text))).select(xxhash64("*"))
    expected = sorted(value for (value,) in hashes_df.collect())[:128]
    sketches_df = BottomKSketcher().of_documents(
        create_df(spark, [make_document(1, text)])
    )
    assert sketches_df.select("sketch", sketch_to_hex(col("sketch"))).first() == (
        expected,
        "".join(f"{value % 2**64:016x}" for value in expected),
    )


@pytest.mark.parametrize(
    "first, second, expected",
    [
        ("a b c d e f g", "b c d e\nf  g h i", (2 / 5, 2 / 3)),
        ("a b", "a b", (1, 1)),
        ("a b", "b a", (0, 0)),
        ("", "a", (0, 1)),
        ("a", "", (0, 0)),
        ("", " ", (1, 1)),
    ],
)
def test_similarity_is_exact_for_short_texts(spark, first, second, expected):
    assert compute_similarity(spark, BottomKSketcher(), first, second) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    "shared, own, other", [(3_000, 0, 3_000), (1_000, 3_000, 2_000), (4_000, 400, 400)]
)
def test_similarity_estimates_are_within_tolerance_for_long_texts(
    spark, shared, own, other
):
    text_a = f"{prose(1, shared)} {prose(2, own)}"
    text_b = f"{prose(3, other)} {prose(1, shared)}"
    a, b = get_shingles(text_a), get_shingles(text_b)
    expected = len(a & b) / len(a | b), len(a & b) / len(a)
    assert compute_similarity(
        spark, BottomKSketcher(k=512), text_a, text_b
    ) == pytest.approx(expected, abs=0.07)


def test_containment_in_much_larger_text_is_null(spark):
    assert (
        compute_similarity(spark, BottomKSketcher(k=4), "a b", prose(1, 5_000))[1]
        is None
    )


def test_merged_sketches_equal_sketch_of_union(spark, as_if_large):
    rows = [
        make_document(n, prose(n % 50), [None, "web"][n % 2]) for n in range(200)
    ] + [make_document(200, "", "blank")]
    sketcher = BottomKSketcher(k=256)
    doc_sketches = create_df(spark, rows).select(
        "source", sketcher.of_text(col("text")).alias("sketch")
    )
    merged = sketcher.merge_by(doc_sketches, ["source"]).withColumn(
        "count", sketcher.distinct_shingles(col("sketch"))
    )
    merged, doc_sketches = collect_rows(merged), collect_rows(doc_sketches)
    assert len(merged) == 3
    for group in merged:
        hashes = {
            value
            for doc in doc_sketches
            if doc["source"] == group["source"]
            for value in doc["sketch"]
        }
        exact_shingles = set().union(
            *(
                get_shingles(row["text"])
                for row in rows
                if row["source"] == group["source"]
            )
        )
        assert group["sketch"] == sorted(hashes)[:256]
        assert group["count"] == pytest.approx(len(exact_shingles), rel=0.2)


def test_sketches_every_edge_case_row_without_truncation(odd):
    sketch_rows = collect_rows(BottomKSketcher().of_documents(odd))
    assert Counter(row["doc_id"] for row in sketch_rows) == Counter(
        row["doc_id"] for row in make_edge_case_documents()
    )
    *small_counts, largest_count = sorted(
        len(get_shingles(row["text"])) for row in make_edge_case_documents()
    )
    assert sorted(row["distinct_shingles"] for row in sketch_rows) == [
        *small_counts,
        pytest.approx(largest_count, rel=0.25),
    ]


def test_empty_input_returns_no_sketches(no_documents):
    assert (
        BottomKSketcher()
        .merge_by(BottomKSketcher().of_documents(no_documents), ["doc_id"])
        .count()
        == 0
    )
