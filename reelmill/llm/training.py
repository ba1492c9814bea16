"""Bounded, deterministic sampling of training data, and logistic regression solvers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, shiftrightunsigned, xxhash64

from reelmill.llm.corpus import document_id
from reelmill.operators.ranking import top_n_per_group

_TOLERANCE = 1e-3


def assign_fold(num_folds: int = 3) -> Column:
    """Assign a document to a fold by the CRC-32 of its id as a string. Returns null for a null id."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def is_held_out() -> Column:
    """Return whether a document belongs to the holdout fold used for model evaluation."""
    return assign_fold().eqNullSafe(1)


def hash_to_unit_interval(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Sample the ``size`` rows with the lowest key hashes. A prefilter limits the sort to a few times that many."""
    is_candidate = hash_to_unit_interval(*keys) < (2 * size + 100) / max(df.count(), 1)
    return df.filter(is_candidate).orderBy(hash_to_unit_interval(*keys)).limit(size)


def resolve_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one binary ``label`` per ``doc_id``. Null ids and labels are dropped, and conflicts resolve to 1."""
    binary_labels_df = labels.select(
        document_id(), (col(label_col).cast("int") > 0).cast("int").alias("label")
    ).dropna()
    return binary_labels_df.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_labelled_rows(df: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` rows, joined to their ``label`` from ``resolve_labels`` and deduplicated by ``doc_id``."""
    labelled_df = df.join(broadcast(bounded_sample(labels, ["doc_id"], size)), "doc_id")
    return top_n_per_group(labelled_df, ["doc_id"], [xxhash64(*df.columns)], 1).drop(
        "rank"
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_ridge_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    l2: float,
    offset: np.ndarray | float = 0.0,
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised weights and an intercept on top of the logit ``offset``, by Newton's method with step halving."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    penalty = np.append(np.full(features.shape[1], l2), 0.01)

    def compute_loss(coefficients: np.ndarray) -> float:
        logits = offset + design_matrix @ coefficients
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + penalty @ coefficients**2 / 2

    weights = np.zeros(len(penalty))
    improvement = np.inf
    while improvement > _TOLERANCE:
        probs = sigmoid(offset + design_matrix @ weights)
        weighted_design = design_matrix * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalty),
            design_matrix.T @ (probs - labels) + penalty * weights,
        )
        while (improvement := compute_loss(weights) - compute_loss(weights - step)) < 0:
            step /= 2
        weights -= step
    return weights[:-1], float(weights[-1])


def fit_sparse_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    num_features: int,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit elastic net weights (equal L1 and L2 penalties) and an intercept to a COO matrix by coordinate descent.

    The intercept uses a pseudo-count of 0.5 per class, which keeps it finite when a class is absent.
    """
    column_order = np.argsort(columns, kind="stable")
    column_offsets = np.searchsorted(columns[column_order], np.arange(num_features + 1))
    weights = np.zeros(num_features)
    margins = np.zeros(len(labels))
    loss = np.inf
    intercept = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    while True:
        probs = sigmoid(np.append(margins, 0) + intercept)
        intercept += np.clip(
            (labels.sum() + 0.5 - probs.sum()) / (probs @ (1 - probs)), -1, 1
        )
        gradient = np.bincount(
            columns,
            values * (sigmoid(margins + intercept) - labels)[rows],
            num_features,
        )
        for column in np.flatnonzero((abs(gradient) > penalty) | (weights != 0)):
            entry_idx = column_order[
                column_offsets[column] : column_offsets[column + 1]
            ]
            row_idx, x = rows[entry_idx], values[entry_idx]
            probs = sigmoid(margins[row_idx] + intercept)
            curvature = (x * x) @ (probs * (1 - probs))
            linear_term = curvature * weights[column] - x @ (probs - labels[row_idx])
            proposed_weight = (
                np.sign(linear_term)
                * max(abs(linear_term) - penalty, 0)
                / (curvature + penalty)
            )
            # Clip the step, because the quadratic approximation only holds for small changes in the logits.
            step = (proposed_weight - weights[column]) / max(
                1, abs(proposed_weight - weights[column]) * abs(x).max()
            )
            weights[column] += step
            margins[row_idx] += step * x
        logits, prev_loss = margins + intercept, loss
        loss = (np.logaddexp(0, logits) - labels * logits).sum() + penalty * (
            abs(weights) + weights**2 / 2
        ).sum()
        if prev_loss - loss <= _TOLERANCE * loss:
            return weights, float(intercept)
