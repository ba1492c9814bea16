import numpy as np
import pytest
from pyspark.sql.functions import col

from reelmill.llm.training import (
    bounded_sample,
    fit_ridge_logistic,
    fit_sparse_logistic,
    hash_to_unit_interval,
    sigmoid,
)
from tests.support.compare import collect_sorted_tuples


@pytest.fixture
def problem():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(2_000, 6)) * (rng.random((2_000, 6)) < 0.4)
    return features, (
        rng.random(2_000) < sigmoid(features @ [2, -1, 0, 0, 0, 0] - 0.5)
    ).astype(int)


def test_ridge_logistic_recovers_true_weights(problem):
    weights, intercept = fit_ridge_logistic(*problem, l2=0.1)
    assert [*weights, intercept] == pytest.approx([2, -1, 0, 0, 0, 0, -0.5], abs=0.25)


def test_sparse_logistic_zeroes_uninformative_features(problem):
    features, labels = problem
    rows, columns = np.nonzero(features)
    weights, intercept = fit_sparse_logistic(
        rows, columns, features[rows, columns], labels, 6, penalty=30
    )
    assert np.sign(weights).tolist() == [1, -1, 0, 0, 0, 0]
    assert intercept == pytest.approx(-0.5, abs=0.2)


def test_bounded_sample_selects_rows_with_lowest_hashes(spark):
    df = spark.range(5_000, numPartitions=7)
    assert collect_sorted_tuples(
        bounded_sample(df, ["id"], 50)
    ) == collect_sorted_tuples(df.orderBy(hash_to_unit_interval(col("id"))).limit(50))
    assert bounded_sample(df, ["id"], 6_000).count() == 5_000
