"""Linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

The scaling (Wang and Manning, 2012) lowers the effective penalty on discriminative n-grams, so the regularised
fit prefers them even with few labels. Spark counts the n-grams and selects the vocabulary, the weights are
fitted on the sample's sparse vectors, and every text is then scored on the executors without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, log, zeroifnull

from reelmill.llm.batches import split_by_size, concat_ranges, split_batches
from reelmill.llm.corpus import document_id, limit_arrow_batches, text_or_empty
from reelmill.llm.training import (
    fit_sparse_logistic,
    resolve_labels,
    sample_labelled_rows,
    sigmoid,
)
from reelmill.sources.workspace import materialize, stage_as_parquet

THRESHOLD = 0.7

# N-grams are extracted from each word padded with a space on both sides. Longer words are also included whole.
MAX_NGRAM_LENGTH = 6

# Feature selection threshold on the log-likelihood ratio of an n-gram's class rates, equivalent to p = 0.001.
MIN_EVIDENCE = 5.4

# Additive smoothing: a document pseudo-count for every n-gram, split between the classes in proportion to size.
SMOOTHING = 4.0

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COUNT_BATCH_BYTES = 1 << 19
_SCORE_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the selected n-grams, their weights scaled by the log-count ratios, and the intercept."""

    ngrams: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample_rows: int = 20_000,
        penalty: float = 0.3,
    ) -> ToxicityModel:
        """Train a model to predict ``labels.toxic`` from the full text of at most ``sample_rows`` labelled documents.

        Every n-gram above ``MIN_EVIDENCE`` is a feature, and ``penalty`` shrinks uninformative weights to zero.
        Null labels are ignored, and ids are deduplicated. With no labels or only one class, the model scores
        every text as the smoothed fraction of toxic labels, which is 0.5 when there are no labels.
        """
        limit_arrow_batches(documents.sparkSession)
        texts_df = documents.select(document_id(), text_or_empty().alias("text"))
        sample_df = materialize(
            sample_labelled_rows(texts_df, resolve_labels(labels, "toxic"), sample_rows)
        )
        ngrams, ratios = _compute_log_count_ratios(sample_df)

        rows, columns, values, targets = _augment_with_diluted_copies(
            *_build_training_matrix(sample_df, ngrams)
        )
        pa.default_memory_pool().release_unused()
        values *= ratios[columns]
        weights, intercept = fit_sparse_logistic(
            rows, columns, values, targets, len(ngrams), penalty
        )
        return cls(ngrams[weights != 0], (weights * ratios)[weights != 0], intercept)

    def score(self, text: Column) -> Column:
        """Return the probability that a non-null text is toxic. An empty text is scored by the intercept alone."""
        # Keep self out of the UDF closure: the class references modules that may not be installed on executors.
        ngrams = self.ngrams
        weights = self.weights
        intercept = self.intercept

        def score_batch(texts: pa.Array) -> pa.Array:
            logits = np.full(len(texts), intercept)
            for start, end in split_by_size(
                pc.binary_length(texts).to_numpy(), _SCORE_BATCH_BYTES
            ):
                rows, columns, values = _extract_features(texts[start:end], ngrams)
                logits[start:end] += np.bincount(
                    rows, values * weights[columns], end - start
                )
            return pa.array(sigmoid(logits))

        return arrow_udf(score_batch, "double")(text)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, the full-text ``score``, and ``predicted`` (1 at or above ``threshold``) for every row.

    The score depends only on the text, so duplicate rows score the same. A null text is treated as empty. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    limit_arrow_batches(documents.sparkSession)
    scored_df = documents.select(
        document_id(), model.score(text_or_empty()).alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows for which ``score_toxicity`` predicts 0, preserving all columns."""
    limit_arrow_batches(documents.sparkSession)
    return documents.filter(model.score(text_or_empty()) < threshold)


def _compute_log_count_ratios(sample_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of all discriminative n-grams and the log of each one's toxic-to-clean rate ratio."""
    counts_df = sample_df.mapInArrow(
        _count_ngrams, "ngram bigint, toxic bigint, clean bigint"
    ).groupBy("ngram")
    counts_df = stage_as_parquet(
        counts_df.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
        "ngram-counts",
    )
    total_toxic, total_clean = counts_df.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total_toxic or not total_clean:
        return np.empty(0, np.int64), np.empty(0)
    priors = {
        "toxic": total_toxic / (total_toxic + total_clean),
        "clean": total_clean / (total_toxic + total_clean),
    }
    doc_freq = col("toxic") + col("clean")
    log_likelihood_ratio = sum(
        zeroifnull(col(name) * log(col(name) / (doc_freq * prior)))
        for name, prior in priors.items()
    )
    toxic_rate, clean_rate = (
        col(name) / prior + SMOOTHING for name, prior in priors.items()
    )
    selected = counts_df.filter(log_likelihood_ratio > MIN_EVIDENCE)
    selected = (
        selected.select("ngram", log(toxic_rate / clean_rate).alias("ratio"))
        .toArrow()
        .sort_by("ngram")
    )
    return selected["ngram"].to_numpy(), selected["ratio"].to_numpy()


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each n-gram's toxic and clean document frequencies, one sub-batch at a time."""
    for batch in split_batches(batches, "text", _COUNT_BATCH_BYTES):
        rows, word_ids, unique_words = _tokenize_words(batch["text"])
        ngram_word_ids, hashes = _hash_ngrams(unique_words)
        ngrams, ngram_ids = np.unique(hashes, return_inverse=True)
        rows, ngram_ids, _ = _count_occurrences(
            rows, word_ids, ngram_word_ids, ngram_ids
        )
        is_toxic = batch["label"].to_numpy()[rows] == 1
        toxic_counts, clean_counts = (
            np.bincount(ngram_ids[mask], minlength=len(ngrams))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.RecordBatch.from_pydict(
            {"ngram": ngrams, "toxic": toxic_counts, "clean": clean_counts}
        )


def _build_training_matrix(
    sample_df: DataFrame, vocabulary: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Collect the sample, ordered by id, as a sparse COO matrix (rows, columns, values) and a label per row."""
    schema = "doc_id bigint, label int, columns array<int>, values array<float>"
    vectors = (
        sample_df.mapInArrow(partial(_vectorise, vocabulary=vocabulary), schema)
        .toArrow()
        .sort_by("doc_id")
    )
    rows = pc.list_parent_indices(vectors["columns"]).to_numpy().astype(np.int32)
    columns, values = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("columns", "values")
    )
    return rows, columns, values, vectors["label"].to_numpy()


def _vectorise(
    batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _COUNT_BATCH_BYTES):
        rows, columns, values = _extract_features(batch["text"], vocabulary)
        row_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        list_arrays = [
            pa.ListArray.from_arrays(row_offsets, array)
            for array in (columns.astype("int32"), values.astype("float32"))
        ]
        yield pa.record_batch(
            [batch["doc_id"], batch["label"], *list_arrays],
            ["doc_id", "label", "columns", "values"],
        )


def _extract_features(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse text-by-n-gram matrix in COO format (rows, columns, values).

    Each value is the mean of a presence indicator and the square root of the smoothed frequency per hundred words.
    """
    rows, word_ids, unique_words = _tokenize_words(texts)
    ngram_word_ids, hashes = _hash_ngrams(unique_words)
    columns = pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
    word_counts = np.bincount(rows, minlength=len(texts))
    rows, columns, counts = _count_occurrences(
        rows, word_ids, ngram_word_ids[columns >= 0], columns[columns >= 0]
    )
    return rows, columns, (1 + np.sqrt(100 * counts / (word_counts[rows] + 20))) / 2


def _augment_with_diluted_copies(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, targets: np.ndarray
) -> list[np.ndarray]:
    """Append a presence-only copy of each non-empty toxic row, so long clean text cannot mask toxic content."""
    is_toxic = targets[rows] == 1
    toxic_rows, copy_indices = np.unique(rows[is_toxic], return_inverse=True)
    copies = (
        len(targets) + copy_indices.astype(rows.dtype),
        columns[is_toxic],
        np.full(len(copy_indices), 0.5),
        targets[toxic_rows],
    )
    return [
        np.append(*arrays) for arrays in zip((rows, columns, values, targets), copies)
    ]


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Return the row index and dictionary id of every word, and the dictionary of distinct lowercased words."""
    word_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    words = word_lists.flatten().dictionary_encode()
    return (
        pc.list_parent_indices(word_lists).to_numpy(),
        words.indices.to_numpy(),
        words.dictionary.to_numpy(False).tolist(),
    )


def _hash_ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the source word id and 64-bit hash of every n-gram. Punctuation is treated as a space."""
    joined = re.sub(r"[^\w ]", " ", f" {' '.join(words)} ")
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64)
    is_word_char = code_points != ord(" ")
    char_word_ids = np.repeat(
        np.arange(len(words), dtype=np.int32), [len(word) + 1 for word in words]
    )

    starts, ends = np.flatnonzero(np.diff(is_word_char)).reshape(-1, 2).T
    starts, lengths = (
        starts[ends - starts + 2 > MAX_NGRAM_LENGTH],
        (ends - starts)[ends - starts + 2 > MAX_NGRAM_LENGTH],
    )
    powers = np.cumprod(np.full(lengths.max(initial=0), _HASH_MULTIPLIER))
    terms = (
        code_points[concat_ranges(starts + 1, lengths)]
        * powers[concat_ranges(np.zeros_like(starts), lengths)]
    )
    ngram_word_ids = [char_word_ids[starts]]
    hashes = [np.add.reduceat(terms, np.cumsum(lengths) - lengths)]

    rolling_hashes = code_points[:-1] * _HASH_MULTIPLIER + code_points[1:]
    is_within_word = np.ones(len(code_points) - 1, bool)
    for length in range(3, MAX_NGRAM_LENGTH + 1):
        rolling_hashes = (
            rolling_hashes[:-1] * _HASH_MULTIPLIER + code_points[length - 1 :]
        )
        is_within_word = is_within_word[:-1] & is_word_char[length - 2 : -1]
        ngram_word_ids.append(char_word_ids[np.flatnonzero(is_within_word)])
        hashes.append(rolling_hashes[is_within_word])
    return np.concatenate(ngram_word_ids), np.concatenate(hashes).view(np.int64)


def _count_occurrences(
    rows: np.ndarray,
    word_ids: np.ndarray,
    ngram_word_ids: np.ndarray,
    columns: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join (row, word id) to (word id, column) and return the sorted distinct (row, column) pairs with counts."""
    ngrams_per_word = np.bincount(ngram_word_ids, minlength=word_ids.max(initial=0) + 1)
    joined_columns = columns[np.argsort(ngram_word_ids, kind="stable")][
        concat_ranges(
            (np.cumsum(ngrams_per_word) - ngrams_per_word)[word_ids],
            ngrams_per_word[word_ids],
        )
    ]
    packed_keys, counts = np.unique(
        np.repeat(rows.astype(np.int64) << 32, ngrams_per_word[word_ids])
        | joined_columns,
        return_counts=True,
    )
    return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts
