"""All addresses, numbers and names in these tests are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest

from reelmill.llm import queries
from reelmill.llm.personal_data import detect_pii
from tests.llm.support import (
    make_document,
    create_df,
    make_edge_case_documents,
    read_stored_rows,
    write_corpus,
)
from tests.support.compare import collect_rows, collect_sorted_tuples


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force(row):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, row["text"] or "")
        if is_valid(match[0])
    ]
    serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
    counts = Counter(kind for kind, _, _ in spans)
    return (
        row["doc_id"],
        *(counts[kind] for kind in REFERENCE_RULES),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def get_model_detections(spark, texts, **options):
    result = detect_pii(
        create_df(spark, [make_document(*item) for item in enumerate(texts)]), **options
    )
    spans = [
        (row["doc_id"], span)
        for row in collect_rows(result.documents)
        for span in row["spans"]
    ]
    return sorted(
        (span["kind"], texts[doc_id][span["start"] : span["end"]])
        for doc_id, span in spans
        if not span["by_rule"]
    )


def test_query_matches_reference_regexes(spark, sample_dir):
    expected = sorted(map(brute_force, read_stored_rows(sample_dir)), key=repr)
    assert (
        collect_sorted_tuples(queries.personal_data_spans(spark, sample_dir))
        == expected
    )


def test_rules_match_reference_regexes_on_fuzzed_input(spark, tmp_path):
    rng = random.Random(0)
    fragments = [*" \n.@+-_(😀é0a", "a@b.c", "10.0.0.255", "0256", "+1 (555) 0100"]
    fragments += ["4111 1111 1111 1111", "4111111111111112"]
    rows = [
        make_document(i, "".join(rng.choices(fragments, k=rng.randint(0, 14))))
        for i in range(1_500)
    ]
    result_df = queries.personal_data_spans(spark, write_corpus(tmp_path, rows)).drop(
        "spans"
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (brute_force(row)[:-1] for row in rows), key=repr
    )


def test_fully_scans_texts_with_long_runs_or_thousands_of_matches(spark):
    texts = [
        fragment * 100_000 + " ; to a@b.c" for fragment in ("1", "1 ", "a", "a.", "1.x")
    ] + ["😀 a@b.c" * 5_000]
    result_df = detect_pii(
        create_df(spark, [make_document(*item) for item in enumerate(texts)])
    ).documents
    spans = {
        row["doc_id"]: [(span["start"], span["end"]) for span in row["spans"]]
        for row in collect_rows(result_df)
    }
    assert spans == {
        doc_id: [match.span() for match in re.finditer(r"a@b\.c", text)]
        for doc_id, text in enumerate(texts)
    }


def test_patterns_are_bootstrapped_iteratively_from_seeds(spark, as_if_large):
    local_numbers = [f"555-01{i:02}" for i in range(24)]
    texts = [f"Please call me on +1 202 555 0{i:03} soon" for i in range(100)]
    texts += [
        f"Just CALL me on: {number}, or try my pager {number}"
        for number in local_numbers
    ]
    texts += [
        "😀 her pager 555-0999",
        "without context\n555-0999",
        "call me on 2nd_floor",
        "order 555-0777",
    ]
    # No seed ever follows "pager", so that pattern must be learned from numbers detected in an earlier iteration.
    assert get_model_detections(spark, texts) == [
        ("phone", number) for number in sorted([*local_numbers, "555-0999"] * 2)
    ]


def test_rejects_low_precision_context_pattern(spark):
    texts = [
        f"the number +1 202 555 01{n:02} here and the number 1234{n:04} here"
        for n in range(30)
    ]
    assert get_model_detections(spark, texts) == []


def test_learns_new_pii_type_from_custom_seeds_and_detects_obfuscated_emails(spark):
    texts = [f"Patient no. PX-{i:04} wrote to user{i}@example.org" for i in range(12)]
    seeds = spark.createDataFrame(
        [(f"PX-{i:04}", "patient") for i in range(11)], "value string, kind string"
    )
    assert get_model_detections(
        spark, [*texts, "I wrote to sam [at] example [dot] org."], seeds=seeds
    ) == [
        ("email", "sam [at] example [dot] org"),
        *[("patient", f"PX-{i:04}") for i in range(12)],
    ]


def test_duplicate_texts_do_not_increase_pattern_support(spark):
    assert (
        get_model_detections(spark, ["ring +1 202 555 0100"] * 50 + ["ring 555-0199"])
        == []
    )


@pytest.mark.parametrize(
    "table, expected", [("odd", make_edge_case_documents()), ("no_documents", [])]
)
def test_returns_one_row_per_document_for_edge_case_and_empty_input(
    request, table, expected
):
    result_rows = collect_rows(detect_pii(request.getfixturevalue(table)).documents)
    assert Counter(
        row["doc_id"] for row in result_rows if row["spans"] == []
    ) == Counter(row["doc_id"] for row in expected)
