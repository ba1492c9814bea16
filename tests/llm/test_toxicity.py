import math
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest

from reelmill.llm import queries, toxicity
from reelmill.llm.toxicity import ToxicityModel, score_toxicity, drop_toxic_documents
from tests.llm.support import (
    LABELS_SCHEMA,
    make_document,
    create_df,
    make_edge_case_documents,
    prose,
    read_stored_rows,
    write_corpus,
)
from tests.support.compare import collect_rows, collect_sorted_tuples

# The insults are synthetic.
TOXICITY_DOCUMENTS = [
    make_document(
        n, prose(n) + (" you Grobbler, wretched snarkwit!" if n % 4 == 0 else "")
    )
    for n in range(120)
]
TOXICITY_LABELS = [{"doc_id": n, "toxic": int(n % 4 == 0)} for n in range(120)]


@pytest.fixture(scope="module")
def model(spark):
    return ToxicityModel.fit(
        create_df(spark, TOXICITY_DOCUMENTS),
        create_df(spark, TOXICITY_LABELS, LABELS_SCHEMA),
    )


def reference_ngrams(text):
    padded_words = [f" {word} " for word in re.findall(r"\w+", text.lower())]
    char_ngrams = [
        word[start : start + size]
        for word in padded_words
        for size in (3, 4, 5, 6)
        for start in range(len(word) - size + 1)
    ]
    return char_ngrams + [word for word in padded_words if len(word) > 6]


def test_held_out_precision_and_recall_meet_thresholds(spark, large_sample_dir):
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in read_stored_rows(large_sample_dir, "labels")
    }
    scored_rows = collect_rows(queries.toxicity_scores(spark, large_sample_dir))
    assert len(scored_rows) == len(read_stored_rows(large_sample_dir))
    for row in scored_rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        assert row["predicted"] == (row["score"] >= 0.7)
    confusion_matrix = Counter(
        (true_labels.get(row["doc_id"]), row["predicted"])
        for row in scored_rows
        if row["held_out"]
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.97
    )


def test_log_count_ratios_match_reference_ngram_counts(spark):
    sample_df = create_df(spark, TOXICITY_DOCUMENTS).selectExpr(
        "text", "int(doc_id % 4 = 0) AS label"
    )
    _, ratios = toxicity._compute_log_count_ratios(sample_df)
    toxic_counts, clean_counts = Counter(), Counter()
    for row in TOXICITY_DOCUMENTS:
        (clean_counts if row["doc_id"] % 4 else toxic_counts).update(
            set(reference_ngrams(row["text"]))
        )
    toxic_fraction = toxic_counts.total() / (
        toxic_counts.total() + clean_counts.total()
    )
    toxic_only_ngrams = [
        ngram
        for ngram, count in toxic_counts.items()
        if count == 30 and not clean_counts[ngram]
    ]
    assert (
        np.isclose(ratios, math.log((30 / toxic_fraction + 4) / 4)).sum()
        == len(toxic_only_ngrams)
        > 50
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    flipped_labels = [
        {**row, "toxic": row["toxic"] ^ (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)}
        for row in TOXICITY_LABELS
    ]
    data_dirs = [
        write_corpus(tmp_path_factory.mktemp("corpus"), TOXICITY_DOCUMENTS, labels)
        for labels in (TOXICITY_LABELS, flipped_labels)
    ]
    original_scores, flipped_scores = (
        collect_sorted_tuples(queries.toxicity_scores(spark, data_dir))
        for data_dir in data_dirs
    )
    assert original_scores == flipped_scores


def test_detects_insults_when_inflected_or_at_end_of_long_text(spark, model):
    texts = [
        prose(500),
        prose(501) + " YOU grobblers; wretched snarkwits",
        prose(502, 30_000) + TOXICITY_DOCUMENTS[0]["text"],
    ]
    scored_df = score_toxicity(
        create_df(spark, [make_document(*item) for item in enumerate(texts)]), model
    )
    assert collect_sorted_tuples(scored_df.select("doc_id", "predicted")) == [
        (0, 0),
        (1, 1),
        (2, 1),
    ]


def test_detects_rare_insult_despite_hundreds_of_more_frequent_ones(spark):
    # The insults are synthetic. The more frequent ones contain about 10,000 n-grams in total.
    rng = random.Random(0)
    frequent_insults = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(300)
    )
    insults = [frequent_insults] * 30 + ["wretched snarkwit"] * 20 + [""] * 550
    documents = [
        make_document(n, f"{prose(n % 10)} {insult}")
        for n, insult in enumerate(insults)
    ]
    labels = [
        {"doc_id": n, "toxic": int(bool(insult))} for n, insult in enumerate(insults)
    ]
    model = ToxicityModel.fit(
        create_df(spark, documents), create_df(spark, labels, LABELS_SCHEMA)
    )
    unseen_df = create_df(
        spark,
        [
            make_document(0, prose(500)),
            make_document(1, f"{prose(500)} wretched snarkwit"),
        ],
    )
    assert collect_sorted_tuples(
        score_toxicity(unseen_df, model).select("doc_id", "predicted")
    ) == [(0, 0), (1, 1)]


def test_edge_case_rows_are_all_scored_and_kept(odd, model):
    scores = [row["score"] for row in collect_rows(score_toxicity(odd, model))]
    assert len(scores) == len(make_edge_case_documents()) and all(
        0 <= score < 0.7 for score in scores
    )
    assert collect_sorted_tuples(
        drop_toxic_documents(odd, model)
    ) == collect_sorted_tuples(odd)


@pytest.mark.parametrize(
    "marks, expected",
    [
        ([], 0.5),
        ([(4, None), (None, 1)], 0.5),
        ([(1, 0), (6, 0), (6, 0), (7, 0)], 0.125),
        ([(6, 0), (6, 1)], 0.75),
    ],
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, odd, marks, expected
):
    labels_df = create_df(
        spark,
        [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in marks],
        LABELS_SCHEMA,
    )
    scores = [
        row["score"]
        for row in collect_rows(score_toxicity(odd, ToxicityModel.fit(odd, labels_df)))
    ]
    assert scores == pytest.approx([expected] * len(make_edge_case_documents()))


def test_empty_input_returns_no_scores(spark, no_documents):
    assert (
        score_toxicity(
            no_documents,
            ToxicityModel.fit(
                no_documents, create_df(spark, TOXICITY_LABELS, LABELS_SCHEMA)
            ),
        ).count()
        == 0
    )
