"""Least-squares linear regression and covariance ellipses, computed in a single pass over the data."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    covar_samp,
    explode,
    lit,
    sequence,
    signum,
    sin,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

# Ellipse radius in standard deviations. This covers about 85% of a bivariate normal distribution, not 95%.
ELLIPSE_DEVIATIONS = 1.96
ELLIPSE_POINTS = 100


def fit_linear_regression(
    points: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fit a least-squares regression of ``y`` on ``x`` per group. Both columns must be non-null.

    Output columns: pairs, mean_x, mean_y, the sample moments var_x, var_y and cov_xy, Pearson's r, slope,
    intercept and slope_stderr. Statistics that are undefined for the input are null.
    """
    moments = points.groupBy(*by).agg(
        count("*").alias("pairs"),
        avg(x).alias("mean_x"),
        avg(y).alias("mean_y"),
        _variance(x).alias("var_x"),
        _variance(y).alias("var_y"),
        covar_samp(x, y).alias("cov_xy"),
    )
    var_x, var_y = col("var_x"), col("var_y")
    unclamped_r = try_divide("cov_xy", sqrt(var_x * var_y))
    r = when(F.abs(unclamped_r) > 1, signum(unclamped_r)).otherwise(unclamped_r)
    slope = try_divide("cov_xy", var_x)
    return moments.withColumns(
        {
            "r": r,
            "slope": slope,
            "intercept": col("mean_y") - slope * col("mean_x"),
            "slope_stderr": sqrt(
                try_divide((1 - r * r) * var_y, var_x * (col("pairs") - 2))
            ),
        }
    )


def predict_linear(model: DataFrame, x: str) -> Column:
    """Return the prediction at ``x`` from an ungrouped ``fit_linear_regression`` result, using a scalar subquery."""
    coefficients = model.select(struct("slope", "intercept")).scalar()
    return coefficients["slope"] * col(x) + coefficients["intercept"]


def build_covariance_ellipse(
    model: DataFrame,
    by: Sequence[str] = (),
    deviations: float = ELLIPSE_DEVIATIONS,
    points: int = ELLIPSE_POINTS,
) -> DataFrame:
    """Return the closed outline ``(point, x, y)`` of the covariance ellipse for each ``fit_linear_regression`` row."""
    angle = col("point") * (2 * math.pi / (points - 1))
    diagonal_offset = sqrt((1 + col("r")) / 2) * cos(angle)
    antidiagonal_offset = sqrt((1 - col("r")) / 2) * sin(angle)
    return (
        model.filter(col("r").isNotNull())
        .withColumn("point", explode(sequence(lit(0), lit(points - 1))))
        .select(
            *by,
            "point",
            (
                col("mean_x")
                + deviations * sqrt("var_x") * (diagonal_offset - antidiagonal_offset)
            ).alias("x"),
            (
                col("mean_y")
                + deviations * sqrt("var_y") * (diagonal_offset + antidiagonal_offset)
            ).alias("y"),
        )
    )


def with_rank_distance(ranks: DataFrame, x: str, y: str) -> DataFrame:
    """Add the Mahalanobis ``distance`` of two ordinal ranks from their means, or null if the ranks are collinear.

    Ordinal ranks have equal variances, so their sum and difference are uncorrelated. Using these as the
    axes avoids inverting a covariance matrix that is nearly singular when the ranks are highly correlated.
    """
    rank_sum = col(x) + col(y)
    rank_diff = col(x) - col(y)
    stats_struct = struct(
        avg(rank_sum).alias("centre"),
        _variance(rank_sum).alias("along"),
        _variance(rank_diff).alias("across"),
    )
    stats = ranks.agg(stats_struct).scalar()
    squared_distance = try_divide(
        (rank_sum - stats["centre"]) ** 2, stats["along"]
    ) + try_divide(rank_diff**2, stats["across"])
    return ranks.withColumn("distance", sqrt(squared_distance))


def pearson_from_counts(pair_counts: DataFrame) -> DataFrame:
    """Return one row with ``mean_x``, ``mean_y`` and ``pearson`` for ``(x, y)`` pairs weighted by their count ``n``."""
    n = col("n")
    mean_exprs = [
        try_divide(F.sum(n * col(axis)), F.sum(n)).alias(f"mean_{axis}")
        for axis in "xy"
    ]
    means = pair_counts.agg(struct(*mean_exprs)).scalar()
    centred = pair_counts.withColumns(
        {f"d{axis}": col(axis) - means[f"mean_{axis}"] for axis in "xy"}
    )
    dx, dy = col("dx"), col("dy")
    pearson = try_divide(
        F.sum(n * dx * dy), sqrt(F.sum(n * dx * dx) * F.sum(n * dy * dy))
    )
    return centred.agg(
        *mean_exprs,
        when(_is_non_constant("x") & _is_non_constant("y"), pearson).alias("pearson"),
    )


def _is_non_constant(column: Column | str) -> Column:
    return F.min(column) < F.max(column)


def _variance(column: Column | str) -> Column:
    """Return the sample variance, forced to exactly zero for a constant column.

    Merging partial aggregates can otherwise leave a floating-point rounding error.
    """
    return var_samp(column) * _is_non_constant(column).cast("int")
