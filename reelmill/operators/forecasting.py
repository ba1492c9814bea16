"""Forecast many yearly time series in parallel, fitting one model per series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lag,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    transform,
    when,
)

from reelmill.operators.arima import fit_arima

HORIZON = 10
MAX_ORDER = 5
# Half-width of a 95% prediction interval, in standard errors.
Z_95 = 1.959964

_SUMMARY_COLUMNS = (
    "points",
    "last_year",
    "last_count",
    "mean_change",
    "change_deviation",
)


def build_yearly_series(
    history: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Aggregate one row per key and ``year`` into one row per key. Missing years are skipped, not zero-filled.

    ``counts`` holds the values in year order, so its length is bounded by the number of years.
    """
    change = col(count_col) - lag(count_col).over(
        Window.partitionBy(*keys).orderBy("year")
    )
    return (
        history.withColumn("change", change)
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(struct("year", count_col)))[count_col].alias(
                "counts"
            ),
            count("*").cast("int").alias("points"),
            F.max("year").alias("last_year"),
            max_by(count_col, "year").alias("last_count"),
            coalesce(avg("change"), lit(0.0)).alias("mean_change"),
            coalesce(stddev_samp("change"), lit(0.0)).alias("change_deviation"),
        )
    )


def fit_drift_model(horizon: int = HORIZON) -> Column:
    """Return the ``model`` struct of a random walk with drift, ARIMA(0, 1, 0), for a ``build_yearly_series`` row."""
    steps = sequence(lit(1), lit(horizon))
    drift = col("mean_change")
    stddev = col("change_deviation")
    empty_coefficients = array().cast("array<double>")
    return struct(
        lit("drift").alias("status"),
        lit(1).alias("d"),
        lit(None).cast("double").alias("aicc"),
        drift.alias("constant"),
        (stddev * stddev).alias("variance"),
        empty_coefficients.alias("ar"),
        empty_coefficients.alias("ma"),
        transform(steps, lambda step: col("last_count") + step * drift).alias(
            "forecast"
        ),
        transform(steps, lambda step: stddev * sqrt(step)).alias("standard_error"),
        lit(0).alias("p"),
        lit(0).alias("q"),
    )


def fit_candidate_models(
    series: DataFrame,
    keys: Sequence[str],
    horizon: int = HORIZON,
    max_order: int = MAX_ORDER,
) -> DataFrame:
    """Fit one ``model`` per series and order ``(p, q)``; its status indicates whether the fit succeeded.

    The parameter grid is exploded into rows, so the search is parallelized even with few series. The rows are
    small but expensive to process, so the partition count is set explicitly rather than derived from data size.
    """
    orders = explode(sequence(lit(0), lit(max_order)))
    p, q = col("p"), col("q")
    return (
        series.withColumn("p", orders)
        .withColumn("q", orders)
        .repartition(
            series.sparkSession.sparkContext.defaultParallelism, *keys, "p", "q"
        )
        .withColumn("fit", fit_arima(col("counts"), p, q, horizon))
        .select(
            *keys,
            *_SUMMARY_COLUMNS,
            col("fit").withField("p", p).withField("q", q).alias("model"),
        )
    )


def select_best_models(
    candidates: DataFrame, keys: Sequence[str], horizon: int = HORIZON
) -> DataFrame:
    """Select the successfully fitted candidate with the lowest AICc per series, falling back to the drift model."""
    score = when(
        col("model.status") == "ok", struct("model.aicc", "model.p", "model.q")
    )
    best_models = candidates.groupBy(*keys, *_SUMMARY_COLUMNS).agg(
        min_by("model", score).alias("model")
    )
    return best_models.withColumn("model", coalesce("model", fit_drift_model(horizon)))


def grid_search_models(
    series: DataFrame,
    keys: Sequence[str],
    horizon: int = HORIZON,
    max_order: int = MAX_ORDER,
) -> DataFrame:
    """Select one ``model`` per ``build_yearly_series`` row by grid search."""
    return select_best_models(
        fit_candidate_models(series, keys, horizon, max_order), keys, horizon
    )


def describe_models(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flatten each ``model`` struct into columns for its order, status, AICc and coefficients."""
    fields = ("p", "d", "q", "status", "aicc", "constant", "variance", "ar", "ma")
    return models.select(*keys, "points", *[f"model.{field}" for field in fields])


def explode_forecasts(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per series and forecast step, with a 95% prediction interval.

    Step 0 repeats the last observed count so that the forecast is continuous with the history.
    """
    forecast_steps = arrays_zip(
        array_prepend("model.forecast", col("last_count").cast("double")).alias(
            "forecast"
        ),
        array_prepend("model.standard_error", lit(0.0)).alias("standard_error"),
    )
    forecast = col("at.forecast")
    margin = Z_95 * col("at.standard_error")
    return models.select(
        *keys, *_SUMMARY_COLUMNS, posexplode(forecast_steps).alias("step", "at")
    ).select(
        *keys,
        "step",
        (col("last_year") + col("step")).alias("year"),
        "points",
        "last_count",
        forecast.alias("forecast"),
        (forecast - margin).alias("lower_bound"),
        (forecast + margin).alias("upper_bound"),
    )
