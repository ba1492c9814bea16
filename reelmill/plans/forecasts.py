"""Ten-year forecasts of yearly film counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, explode, lit, row_number

from reelmill.functions.evaluation import explode_no_inline
from reelmill.functions.fields import (
    LAST_COMPLETE_YEAR,
    distinct_countries,
    distinct_genres,
)
from reelmill.operators import forecasting
from reelmill.plans.counts import count_by_genre_and_year, filter_by_year
from reelmill.sources.results import Output, ResultFolder, resolve_result_folder
from reelmill.sources.tables import read_films
from reelmill.sources.workspace import materialize

GENRE_KEYS = ["genre"]
COUNTRY_GENRE_KEYS = ["country", "genre"]
INTERVAL = ["forecast", "lower_bound", "upper_bound"]


def build_genre_series(films: DataFrame) -> DataFrame:
    return forecasting.build_yearly_series(
        count_by_genre_and_year(films), GENRE_KEYS, "films"
    )


def genre_forecast(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Forecast yearly film counts with one ARIMA model per genre. Also writes the history and model tables."""
    results = resolve_result_folder(spark, output)
    history = count_by_genre_and_year(read_films(spark, data_dir)).orderBy(
        "genre", "year"
    )
    series = forecasting.build_yearly_series(
        results.write("genre_history", history), GENRE_KEYS, "films"
    )
    return _write_forecast(
        forecasting.grid_search_models(series, GENRE_KEYS), GENRE_KEYS, results
    )


def genre_forecast_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each genre's mean yearly change, giving a drift baseline that is easy to verify by hand."""
    models = build_genre_series(read_films(spark, data_dir)).withColumn(
        "model", forecasting.fit_drift_model()
    )
    return forecasting.explode_forecasts(models, GENRE_KEYS).select(
        "genre", "step", "year", *INTERVAL
    )


def genre_model_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ARIMA grid search candidate with its score and coefficients, flagging one per genre as ``chosen``.

    A genre without a usable candidate gets an extra row for the fallback drift model.
    """
    candidates = materialize(
        forecasting.fit_candidate_models(
            build_genre_series(read_films(spark, data_dir)), GENRE_KEYS
        )
    )
    best_models = forecasting.describe_models(
        forecasting.select_best_models(candidates, GENRE_KEYS), GENRE_KEYS
    )
    other_models = forecasting.describe_models(candidates, GENRE_KEYS).join(
        best_models, ["genre", "p", "q", "status"], "left_anti"
    )
    return best_models.withColumn("chosen", lit(True)).unionByName(
        other_models.withColumn("chosen", lit(False))
    )


def genre_forecast_backtest(
    spark: SparkSession, data_dir: str, min_points: int = 20
) -> DataFrame:
    """Backtest on a holdout of the last ten complete years, returning forecasts, actuals and a last-value baseline."""
    history = materialize(count_by_genre_and_year(read_films(spark, data_dir)))
    is_held_out = col("year") > LAST_COMPLETE_YEAR - forecasting.HORIZON
    series = forecasting.build_yearly_series(
        history.filter(~is_held_out), GENRE_KEYS, "films"
    ).filter(col("points") >= min_points)
    forecasts = forecasting.explode_forecasts(
        forecasting.grid_search_models(series, GENRE_KEYS), GENRE_KEYS
    ).drop("year")
    step = row_number().over(Window.partitionBy(GENRE_KEYS).orderBy("year"))
    actuals = history.filter(is_held_out).withColumn("step", step)
    return actuals.join(forecasts, ["genre", "step"]).select(
        "genre",
        "year",
        "step",
        col("films").alias("actual"),
        col("last_count").alias("naive"),
        *INTERVAL,
    )


def country_genre_forecast(
    spark: SparkSession, data_dir: str, output: Output = None, min_points: int = 10
) -> DataFrame:
    """Forecast yearly film counts per country and genre. Also writes the model for each series."""
    history = (
        filter_by_year(read_films(spark, data_dir), LAST_COMPLETE_YEAR)
        .select(
            "year",
            distinct_genres().alias("genres"),
            explode(distinct_countries()).alias("country"),
        )
        .withColumn("genre", explode_no_inline("genres"))
        .groupBy(*COUNTRY_GENRE_KEYS, "year")
        .agg(count("*").alias("films"))
    )
    series = forecasting.build_yearly_series(
        history, COUNTRY_GENRE_KEYS, "films"
    ).filter(col("points") >= min_points)
    models = forecasting.grid_search_models(series, COUNTRY_GENRE_KEYS)
    return _write_forecast(
        models, COUNTRY_GENRE_KEYS, resolve_result_folder(spark, output)
    )


def _write_forecast(
    models: DataFrame, keys: list[str], results: ResultFolder
) -> DataFrame:
    """Write the ``<keys>_forecast`` and ``<keys>_models`` tables, and return the forecast table."""
    models = materialize(models)
    prefix = "_".join(keys)
    tables = {
        f"{prefix}_forecast": forecasting.explode_forecasts(models, keys),
        f"{prefix}_models": forecasting.describe_models(models, keys),
    }
    return results.write_all(tables)[f"{prefix}_forecast"]
