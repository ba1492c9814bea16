"""Score document quality by co-training (Blum and Mitchell, 1998).

One classifier uses content features: hashed words and byte bigrams. The other uses only metadata: language,
source, and statistics of the text's size, layout and character classes. In each round, both score all unlabelled
documents, and a sample of each one's confident predictions becomes pseudo-labelled training data for the other.
The two are calibrated on labels that neither was fitted on, and then combined.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    exp,
    greatest,
    inline,
    length,
    lit,
    nullif,
    struct,
    when,
)

from reelmill.llm.batches import split_batches
from reelmill.llm.corpus import (
    document_id,
    limit_arrow_batches,
    stage_texts,
    text_or_empty,
)
from reelmill.llm.training import (
    fit_ridge_logistic,
    resolve_labels,
    sample_labelled_rows,
    hash_to_unit_interval,
)
from reelmill.operators.ranking import top_n_per_group
from reelmill.sources.workspace import stage_as_parquet

WORD_SLOTS = 128
PAIR_SLOTS = 251
LANGUAGE_SLOTS = 16
SOURCE_SLOTS = 32
SHAPE_MEASURES = 14
VIEW_DIMENSIONS = {
    "content": WORD_SLOTS + PAIR_SLOTS,
    "metadata": LANGUAGE_SLOTS + SOURCE_SLOTS + SHAPE_MEASURES,
}

# Fraction of the labelled sample reserved for calibration.
CALIBRATION_FRACTION = 0.25

_BATCH_BYTES = 4 << 20
_CHARACTER_CLASSES = [
    chars.encode()
    for chars in (
        string.ascii_uppercase,
        string.digits,
        string.punctuation,
        string.whitespace,
    )
]


@dataclass(frozen=True)
class LinearClassifier:
    """A linear model that maps feature vectors to logits."""

    weights: np.ndarray
    intercept: float

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors * self.weights).sum(1) + self.intercept

    def of_column(self, view: str) -> Column:
        def predict_logits(vectors: pa.Array) -> pa.Array:
            return pa.array(self(_to_feature_matrix(vectors, view)))

        return arrow_udf(predict_logits, "double")(view)


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier per view, the model that combines their logits, and each view's pseudo-label count."""

    classifiers: dict[str, LinearClassifier]
    combination: LinearClassifier
    pseudo_labels: dict[str, int]

    @classmethod
    def co_train(
        cls,
        views: DataFrame,
        labels: DataFrame,
        sample_rows: int = 8_000,
        rounds: int = 3,
        rows_per_round: int = 500,
        confidence: float = 0.95,
    ) -> QualityModel:
        """Train a model to predict ``labels.quality`` from the output of ``build_feature_views``.

        Each classifier is fitted on at most ``sample_rows`` labelled documents. Every round adds about
        ``rows_per_round`` rows (at most twice that) that the other view pseudo-labels with at least ``confidence``.
        Null labels are ignored. With no labels every score is 0.5; with a single class, all scores lean towards it.
        """
        sample = stage_as_parquet(
            sample_labelled_rows(views, resolve_labels(labels, "quality"), sample_rows),
            "labelled",
        )
        unlabelled = views.join(
            broadcast(sample.select("doc_id")), "doc_id", "left_anti"
        )
        is_calibration = (
            hash_to_unit_interval(lit("calibration"), "doc_id") < CALIBRATION_FRACTION
        )
        seed_set, calibration_set = (
            sample.filter(condition).toArrow().sort_by("doc_id")
            for condition in (~is_calibration, is_calibration)
        )
        positive_rate = (seed_set["label"].to_numpy().sum() + 0.5) / (len(seed_set) + 1)
        quotas = [rows_per_round * (1 - positive_rate), rows_per_round * positive_rate]

        training_sets = {view: [seed_set] for view in VIEW_DIMENSIONS}
        classifiers = {
            view: _fit_calibrated(view, training_sets[view], calibration_set)
            for view in VIEW_DIMENSIONS
        }
        for round_index in range(rounds):
            pseudo_labelled = _sample_pseudo_labels(
                unlabelled.withColumn(
                    "lot", hash_to_unit_interval(lit(round_index), "doc_id")
                ),
                classifiers,
                confidence,
                quotas,
            )
            for view in VIEW_DIMENSIONS:
                training_sets[view].append(
                    pseudo_labelled.filter(pc.field("pupil") == view)
                )
            classifiers = {
                view: _fit_calibrated(view, training_sets[view], calibration_set)
                for view in VIEW_DIMENSIONS
            }

        logits = np.column_stack(
            [
                classifiers[view](_to_feature_matrix(calibration_set[view], view))
                for view in VIEW_DIMENSIONS
            ]
        )
        weight_deltas, intercept = fit_ridge_logistic(
            logits, calibration_set["label"].to_numpy(), l2=10, offset=logits.mean(1)
        )
        pseudo_label_counts = {
            view: sum(map(len, training_sets[view][1:])) for view in VIEW_DIMENSIONS
        }
        return cls(
            classifiers,
            LinearClassifier(1 / len(VIEW_DIMENSIONS) + weight_deltas, intercept),
            pseudo_label_counts,
        )

    def score(self, views: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return each row's ``doc_id``, combined ``score``, ``kept`` flag and per-view probability of good quality."""
        logits = views.select(
            "doc_id",
            *[
                self.classifiers[view].of_column(view).alias(view)
                for view in VIEW_DIMENSIONS
            ],
        )
        weighted_logits = [
            col(view) * float(weight)
            for view, weight in zip(VIEW_DIMENSIONS, self.combination.weights)
        ]
        score = _sigmoid_column(sum(weighted_logits) + self.combination.intercept)
        view_scores = [
            _sigmoid_column(col(view)).alias(f"{view}_score")
            for view in VIEW_DIMENSIONS
        ]
        return logits.select(
            "doc_id",
            score.alias("score"),
            (score >= threshold).alias("kept"),
            *view_scores,
        )


def build_feature_views(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and its content and metadata feature vectors, staged for reuse.

    Features cover the full text. A null text is treated as empty, a null language or source is a category of its
    own, and a null ``n_chars`` defaults to the text's length. Duplicate rows get identical features, and therefore
    identical scores. Other columns are ignored, and empty input produces empty output.
    """
    limit_arrow_batches(documents.sparkSession)
    text = text_or_empty()
    binary_cols = [
        text_or_empty(name).cast("binary").alias(name)
        for name in ("text", "lang", "source")
    ]
    n_chars = greatest(coalesce(col("n_chars").cast("bigint"), length(text)), lit(0))
    inputs = documents.select(document_id(), *binary_cols, n_chars.alias("n_chars"))
    return stage_texts(
        inputs.mapInArrow(
            _featurise_batches, "doc_id bigint, content binary, metadata binary"
        ),
        "views",
    )


def _featurise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        content, metadata = [], []
        for text, lang, source, n_chars in zip(
            *batch.drop_columns("doc_id").to_pydict().values()
        ):
            words = text.split()
            content.append(
                _extract_content_features(text, words).astype(np.float16).tobytes()
            )
            metadata.append(
                _extract_metadata_features(text, len(words), lang, source, n_chars)
                .astype(np.float16)
                .tobytes()
            )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "content": content, "metadata": metadata}
        )


def _extract_content_features(text: bytes, words: list[bytes]) -> np.ndarray:
    """Return the square roots of the relative frequencies of hashed words and hashed byte bigrams."""
    byte_values = np.frombuffer(text, np.uint8).astype(np.uint16)
    word_buckets = np.fromiter(map(zlib.crc32, words), np.int64) % WORD_SLOTS
    bigram_buckets = (byte_values[:-1] * 97 + byte_values[1:]) % PAIR_SLOTS
    histograms = np.bincount(word_buckets, minlength=WORD_SLOTS), np.bincount(
        bigram_buckets, minlength=PAIR_SLOTS
    )
    return np.sqrt(
        np.concatenate([counts / max(counts.sum(), 1) for counts in histograms])
    )


def _extract_metadata_features(
    text: bytes, n_words: int, lang: bytes, source: bytes, n_chars: int
) -> np.ndarray:
    """Return hashed one-hot encodings of the language and source, followed by log-scaled text sizes and ratios."""
    lines = text.split(b"\n")
    size = len(text) + 1
    compressed_size = len(zlib.compress(text, 1))
    sizes = [
        n_chars + 1,
        n_words + 1,
        len(lines),
        max(map(len, lines)) + 1,
        compressed_size,
    ]
    ratios = [
        size / (n_words + 1),
        size / len(lines),
        size / (n_chars + 1),
        size / compressed_size,
        len(lines) / len(set(lines)),
    ]
    ratios += [
        size / (len(text.translate(None, chars)) + 1) for chars in _CHARACTER_CLASSES
    ]
    one_hot = np.zeros(LANGUAGE_SLOTS + SOURCE_SLOTS)
    one_hot[
        [
            zlib.crc32(lang) % LANGUAGE_SLOTS,
            LANGUAGE_SLOTS + zlib.crc32(source) % SOURCE_SLOTS,
        ]
    ] = 1
    return np.append(one_hot, np.log(sizes + ratios))


def _to_feature_matrix(vectors: pa.Array | pa.ChunkedArray, view: str) -> np.ndarray:
    return (
        np.frombuffer(b"".join(vectors.to_pylist()), np.float16)
        .reshape(-1, VIEW_DIMENSIONS[view])
        .astype(np.float64)
    )


def _sigmoid_column(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def _assign_pseudo_labels(
    views: DataFrame, classifiers: dict[str, LinearClassifier], confidence: float
) -> DataFrame:
    """Return each row of ``views`` once per student view (``pupil``) for which the other view has a confident ``label``."""
    probabilities = {
        view: _sigmoid_column(classifiers[view].of_column(view))
        for view in VIEW_DIMENSIONS
    }
    confident_labels = {
        view: when(prob >= confidence, 1).when(prob <= 1 - confidence, 0)
        for view, prob in probabilities.items()
    }
    # Drop the pseudo-label if the student view confidently predicts the opposite class.
    pseudo_labels = [
        struct(
            lit(student).alias("pupil"),
            nullif(confident_labels[teacher], 1 - confident_labels[student]).alias(
                "label"
            ),
        )
        for teacher, student in zip(VIEW_DIMENSIONS, reversed(VIEW_DIMENSIONS))
    ]
    return views.select("*", inline(array(*pseudo_labels))).filter(
        col("label").isNotNull()
    )


def _sample_pseudo_labels(
    unlabelled: DataFrame,
    classifiers: dict[str, LinearClassifier],
    confidence: float,
    quotas: list[float],
) -> pa.Table:
    """Sample about ``quotas[label]`` rows per label for each student view (``pupil``), preserving the class balance.

    The first pass scores all of ``unlabelled`` to count the candidates. The second rescores only the rows whose
    sampling hash (``lot``) is below the highest sampling rate.
    """
    counts = (
        _assign_pseudo_labels(unlabelled, classifiers, confidence)
        .groupBy("pupil", "label")
        .count()
        .collect()
    )
    rates = {
        (student, label): float(quotas[label] / count)
        for student, label, count in counts
    }
    cases = [
        when((col("pupil") == view) & (col("label") == label), rate)
        for (view, label), rate in rates.items()
    ]
    candidates = _assign_pseudo_labels(
        unlabelled.filter(col("lot") < max(rates.values(), default=0)),
        classifiers,
        confidence,
    )
    sampled = candidates.filter(col("lot") < coalesce(*cases, lit(0)))
    capped = top_n_per_group(
        sampled, ["pupil"], ["lot", "label", *VIEW_DIMENSIONS], round(2 * sum(quotas))
    )
    return capped.toArrow().sort_by("rank")


def _fit_calibrated(
    view: str, training_sets: list[pa.Table], calibration_set: pa.Table
) -> LinearClassifier:
    """Fit a logistic regression on standardised features, then apply regularised Platt scaling on ``calibration_set``."""
    vectors = np.concatenate(
        [_to_feature_matrix(table[view], view) for table in training_sets]
    )
    labels = np.concatenate([table["label"].to_numpy() for table in training_sets])
    mean, scale = (
        (vectors.mean(0), vectors.std(0) + 0.02) if len(labels) else (0.0, 1.0)
    )
    weights, intercept = fit_ridge_logistic(
        (vectors - mean) / scale, labels, l2=VIEW_DIMENSIONS[view] / 20
    )
    uncalibrated = LinearClassifier(
        weights / scale, intercept - float((weights * mean / scale).sum())
    )

    logits = uncalibrated(_to_feature_matrix(calibration_set[view], view))
    [slope_delta], shift = fit_ridge_logistic(
        logits[:, None], calibration_set["label"].to_numpy(), l2=10, offset=logits
    )
    return LinearClassifier(
        uncalibrated.weights * (1 + slope_delta),
        float(uncalibrated.intercept * (1 + slope_delta) + shift),
    )
