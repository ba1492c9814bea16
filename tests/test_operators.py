"""Test ranking, correlation, SCD2 history and skew joins against reference results on multi-partition inputs."""

import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, spark_partition_id

from reelmill.operators import joins, regression
from reelmill.operators.correlation import count_value_pairs, bin_by_quantile, spearman
from reelmill.operators.joins import HotKeys
from reelmill.operators.ranking import (
    PARTITION_ID_COLUMN,
    range_partition_and_sort,
    with_average_ranks,
    with_global_row_number,
)
from reelmill.operators.sequences import build_scd2_history
from tests.support.build import create_df_from_columns
from tests.support.compare import collect_sorted_tuples


@pytest.fixture
def points(spark):
    """Return a skewed DataFrame where about a third of the ``x`` values are equal and the rest are distinct."""
    rng = random.Random(3)
    x = [5.0 if rng.random() < 1 / 3 else rng.uniform(-10, 10) for _ in range(3000)]
    y = [(value + rng.gauss(0, 4)) // 1 for value in x]
    return create_df_from_columns(spark, id=rng.sample(range(10**12), len(x)), x=x, y=y)


@pytest.mark.usefixtures("as_if_large")
def test_skewed_value_is_spread_across_partitions(points):
    partition_sizes = [
        count
        for _, count in range_partition_and_sort(points, ["x", "id"])
        .groupBy(PARTITION_ID_COLUMN)
        .count()
        .collect()
    ]
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


@pytest.mark.usefixtures("as_if_large")
def test_ordinal_and_average_ranks(points):
    ranked_df = with_average_ranks(
        with_global_row_number(points, "ordinal", ["x", "id"]),
        {"average": ("x", "ordinal")},
    )
    ranked_pdf = ranked_df.toPandas().sort_values(["x", "id"])
    assert ranked_pdf.ordinal.tolist() == list(range(1, len(ranked_pdf) + 1))
    assert ranked_pdf.average.tolist() == ranked_pdf.x.rank().tolist()


@pytest.mark.parametrize("large", [False, True])
def test_spearman_matches_mllib_and_is_invariant_to_increasing_transforms(
    points, large, request
):
    if large:
        request.getfixturevalue("as_if_large")
    vectors_df = VectorAssembler(inputCols=["x", "y"], outputCol="both").transform(
        points
    )
    expected = (
        3000,
        pytest.approx(
            Correlation.corr(vectors_df, "both", "spearman").first()[0][0, 1], abs=1e-12
        ),
    )
    assert spearman(points).first() == expected
    assert spearman(points.withColumn("x", exp("x"))).first() == expected


@pytest.mark.parametrize("tied_share", [0, 0.5, 0.999])
def test_quantile_binning_preserves_rank_correlation(spark, tied_share):
    rng = np.random.default_rng(5)
    x = np.where(rng.random(20_000) < tied_share, 0, rng.lognormal(15, 3, 20_000))
    df = create_df_from_columns(spark, x=x, y=x * rng.lognormal(0, 2, len(x)))
    approximate = spearman(bin_by_quantile(df, ["x", "y"])).first()
    assert approximate.rho == pytest.approx(spearman(df).first().rho, abs=0.002)


@pytest.mark.parametrize(
    ("x", "y"), [([1.0], [2.0]), ([0.1] * 50, list(map(float, range(50))))]
)
def test_undefined_statistics_are_null(spark, x, y):
    df = create_df_from_columns(spark, x=x, y=y)
    fit_df = regression.fit_linear_regression(df, "x", "y")
    assert spearman(df).first() == (len(x), None)
    assert (
        fit_df.select("r", "slope", "intercept", "slope_stderr").first() == (None,) * 4
    )
    assert regression.build_covariance_ellipse(fit_df).isEmpty()
    assert regression.pearson_from_counts(count_value_pairs(df)).first().pearson is None


def test_ellipse_points_lie_at_requested_mahalanobis_distance(points):
    values = points.select("x", "y").toPandas().to_numpy()
    ellipse_df = regression.build_covariance_ellipse(
        regression.fit_linear_regression(points, "x", "y"), deviations=2.5, points=30
    )
    offsets = ellipse_df.select("x", "y").toPandas().to_numpy() - values.mean(axis=0)
    squared_distances = np.einsum(
        "ij,jk,ik->i", offsets, np.linalg.inv(np.cov(values.T)), offsets
    )
    assert squared_distances == pytest.approx([2.5**2] * 30)


@pytest.mark.parametrize("y", [range(1, 100), range(99, 0, -1)])
def test_rank_distance_is_null_for_collinear_ranks(spark, y):
    ranks_df = create_df_from_columns(spark, x=list(range(1, 100)), y=list(y))
    assert (
        regression.with_rank_distance(ranks_df, "x", "y")
        .where("distance IS NOT NULL")
        .isEmpty()
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("chance_of_change", [0, 0.002, 0.9])
def test_scd2_intervals_are_merged_across_partitions(spark, chance_of_change):
    rng, value, events = random.Random(2), None, []
    for event_id in range(2000):
        value = (
            rng.choice([None, 0.0, 7.5]) if rng.random() < chance_of_change else value
        )
        events.append(
            (
                1 if rng.random() < 0.9 else rng.randrange(5),
                event_id // 3,
                event_id,
                value,
            )
        )

    expected = []
    for key, key_events in groupby(sorted(events), key=lambda event: event[0]):
        runs = [list(run) for _, run in groupby(key_events, key=lambda event: event[3])]
        start_times = [run[0][1] for run in runs] + [None]
        expected += [
            (key, i + 1, run[0][3], start_times[i], start_times[i + 1], len(run))
            for i, run in enumerate(runs)
        ]

    events_df = spark.createDataFrame(
        events, "key int, time int, number int, value double"
    )
    assert collect_sorted_tuples(
        build_scd2_history(events_df, "key", "time", "number", "value")
    ) == sorted(expected, key=repr)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    skewed_df = create_df_from_columns(
        spark,
        id=range(600),
        key=[1] * 300 + [2] * 100 + [None] * 50 + list(range(10, 160)),
    )
    lookup_df = create_df_from_columns(spark, key=[1, 10, 11, 999], label=list("abcd"))
    hot_keys = HotKeys.among(skewed_df.groupBy("key").count(), "key", "count")
    assert collect_sorted_tuples(
        hot_keys.join(skewed_df, lookup_df, "id", how)
    ) == collect_sorted_tuples(skewed_df.join(lookup_df, "key", how))


@pytest.mark.usefixtures("as_if_large")
def test_skew_join_balances_partitions(spark):
    skewed_df = create_df_from_columns(
        spark, id=range(3000), key=[1] * 2000 + list(range(2, 1002))
    )
    counts_df = skewed_df.groupBy("key").count()
    joined_df = HotKeys.among(counts_df, "key", "count").join(
        skewed_df, counts_df, "id"
    )
    assert (
        joined_df.groupBy(spark_partition_id())
        .agg(F.count("id").alias("n"))
        .agg(F.max("n"))
        .first()[0]
        < 600
    )


def test_broadcast_threshold_accounts_for_string_length(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    short_text_df, long_text_df = (
        create_df_from_columns(spark, key=[1, 2], name=["x" * length] * 2)
        for length in (5, 500)
    )
    assert joins.broadcast_if_small(short_text_df) is not short_text_df
    assert joins.broadcast_if_small(long_text_df) is long_text_df
