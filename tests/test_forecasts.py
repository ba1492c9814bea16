"""Test forecasts on series with known parameters and check their invariants on the sample data."""

from itertools import product

import numpy as np
import pytest

from reelmill.operators import arima, forecasting
from reelmill.plans import forecasts
from reelmill.plans.common_sql import DOCS_CTE
from reelmill.plans.counts_sql import FILMS_BY_GENRE_YEAR
from tests.support.build import make_film, read_stored_rows
from tests.support.compare import run_sql, collect_sorted_tuples


def simulate_arma(ar=(), ma=(), size=2000, seed=0):
    shocks = np.random.default_rng(seed).normal(0, 2, size)
    values = np.zeros(size)
    for t in range(2, size):
        values[t] = shocks[t] + sum(
            coef * values[t - lag] for lag, coef in enumerate(ar, 1)
        )
        values[t] += sum(coef * shocks[t - lag] for lag, coef in enumerate(ma, 1))
    return values


def fit_stationary_simulations(ar, ma, horizon):
    """Fit 20 simulations of a stationary ARMA process and return the (values, fit) pairs with d = 0.

    The stationarity test runs at the 5% level, so a few series are differenced by chance.
    """
    simulations = [50 + simulate_arma(ar, ma, seed=seed) for seed in range(20)]
    fits = [
        (values, arima.fit_candidate(values, len(ar), len(ma), horizon))
        for values in simulations
    ]
    stationary_fits = [(values, fit) for values, fit in fits if fit["d"] == 0]
    assert len(stationary_fits) >= 15
    return stationary_fits


def sum_squared_errors(values, ar, ma):
    """Compute the sum of squared one-step errors by direct recursion, for an ARMA model with p, q <= 2."""
    (a1, a2), (m1, m2) = ([*map(float, coefs), 0, 0][:2] for coefs in (ar, ma))
    history, errors = [0, 0], [0, 0]
    for value in (values - values.mean()).tolist():
        errors.append(
            value
            - a1 * history[-1]
            - a2 * history[-2]
            - m1 * errors[-1]
            - m2 * errors[-2]
        )
        history.append(value)
    return np.dot(errors, errors)


def forecast_by_key(spark, **series):
    history = [
        (key, 1900 + 2 * i, float(value))
        for key, values in series.items()
        for i, value in enumerate(values)
    ]
    history_df = spark.createDataFrame(history, "key string, year int, films double")
    models_df = forecasting.grid_search_models(
        forecasting.build_yearly_series(history_df, ["key"], "films"), ["key"]
    )
    return dict(
        iter(
            forecasting.explode_forecasts(models_df, ["key"])
            .toPandas()
            .sort_values("step")
            .groupby("key")
        )
    )


def assert_plausible_forecast(forecast_pdf, history_pdf):
    forecast_pdf = forecast_pdf.sort_values("step")
    history_pdf = history_pdf.sort_values("year")
    last_row = history_pdf.iloc[-1]
    interval_widths = forecast_pdf.upper_bound - forecast_pdf.lower_bound
    assert forecast_pdf.step.tolist() == list(range(11))
    assert (forecast_pdf.year == last_row.year + forecast_pdf.step).all()
    assert (forecast_pdf.points == len(history_pdf)).all()
    assert (forecast_pdf.last_count == last_row.films).all()
    assert forecast_pdf[forecasts.INTERVAL].iloc[0].tolist() == [last_row.films] * 3
    assert np.isfinite(forecast_pdf[forecasts.INTERVAL].to_numpy()).all()
    assert np.allclose(
        forecast_pdf.lower_bound + forecast_pdf.upper_bound, 2 * forecast_pdf.forecast
    )
    assert (np.diff(interval_widths) >= -1e-9).all()
    assert abs(forecast_pdf.forecast.iloc[1] - last_row.films) <= 3 * np.abs(
        np.diff(history_pdf.films)
    ).max(initial=0)


@pytest.mark.parametrize(
    ("ar", "ma"), [((0.7,), ()), ((), (0.5,)), ((0.5, -0.3), (0.4,)), ((), (-0.4, 0.3))]
)
def test_coefficients_are_recovered(ar, ma):
    estimates = []
    for values, fit in fit_stationary_simulations(ar, ma, horizon=1):
        estimates.append(np.r_[fit["ar"], fit["ma"]])
        candidates = [
            np.r_[ar, ma],
            *(
                estimates[-1] + delta
                for delta in product((-0.01, 0, 0.01), repeat=len(ar + ma))
            ),
        ]
        errors = [
            sum_squared_errors(values, *np.split(coefs, [len(ar)]))
            for coefs in candidates
        ]
        assert sum_squared_errors(values, fit["ar"], fit["ma"]) == min(errors)
        assert fit["status"] == "ok"
        assert (fit["constant"], fit["variance"]) == pytest.approx((50, 4), rel=0.1)
    assert np.mean(estimates, axis=0) == pytest.approx([*ar, *ma], abs=0.02)


def test_ar1_forecast_matches_closed_form():
    steps = np.arange(1, 6)
    for values, fit in fit_stationary_simulations((0.7,), (), horizon=5):
        phi = fit["ar"][0]
        mean = fit["constant"]
        variance = fit["variance"]
        assert fit["forecast"] == pytest.approx(mean + phi**steps * (values[-1] - mean))
        assert fit["standard_error"] ** 2 == pytest.approx(
            variance * (1 - phi ** (2 * steps)) / (1 - phi**2)
        )


@pytest.mark.parametrize("d", [0, 1, 2])
def test_differencing_order_matches_integration_order(d):
    values = simulate_arma(size=300, seed=2)
    for _ in range(d):
        values = values.cumsum()
    assert arima.fit_candidate(values, 0, 0, horizon=1)["d"] == d


def test_intervals_cover_about_95_percent_of_held_out_values(spark):
    walks = {
        f"walk{seed}": (1 + simulate_arma(ma=(0.4,), size=103, seed=seed)).cumsum()
        for seed in range(60)
    }
    covered = []
    for key, forecast_pdf in forecast_by_key(
        spark, **{key: values[:100] for key, values in walks.items()}
    ).items():
        actual = walks[key][100:]
        covered += list(
            (forecast_pdf.lower_bound[1:4] <= actual)
            & (actual <= forecast_pdf.upper_bound[1:4])
        )
    assert 0.85 <= np.mean(covered) < 1


def test_trivial_series_are_extrapolated_and_overflow_does_not_fail_job(spark):
    result = forecast_by_key(
        spark,
        single=[4],
        flat=[3] * 30,
        line=range(10, 110, 10),
        overflowing=[1e200, -1e200, 0] * 10,
        short=[1, 5, 3],
    )
    assert result["single"].forecast.tolist() == [4] * 11
    assert result["flat"].upper_bound.tolist() == [3] * 11
    assert result["line"].forecast.tolist() == list(range(100, 210, 10))
    assert result["short"].forecast.tolist() == list(range(3, 14))
    assert len(result["overflowing"]) == 11


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_every_genre_has_plausible_forecast_and_saved_model(
    spark, tables, request, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    forecast_pdf = forecasts.genre_forecast(spark, data_dir, tmp_path).toPandas()
    history_pdf = run_sql(FILMS_BY_GENRE_YEAR, data_dir).to_pandas()
    for genre, genre_history_pdf in history_pdf.groupby("genre"):
        assert_plausible_forecast(
            forecast_pdf[forecast_pdf.genre == genre], genre_history_pdf
        )
    assert len(forecast_pdf) == 11 * history_pdf.genre.nunique()
    assert spark.read.parquet(str(tmp_path / "genre_history")).count() == len(
        history_pdf
    )
    models_df = spark.read.parquet(str(tmp_path / "genre_models")).dropna(
        subset=["p", "d", "q"]
    )
    assert models_df.count() == history_pdf.genre.nunique()


def test_country_genre_series_with_enough_history_have_plausible_forecasts(
    spark, sample_dir
):
    sql = f"""WITH {DOCS_CTE},
    listed AS (SELECT year, genres, unnest(list_distinct(countries)) AS country FROM docs WHERE year < 2020)
    SELECT country, genre, year, count(*) AS films FROM (SELECT *, unnest(list_distinct(genres)) AS genre FROM listed)
    WHERE country <> '' AND genre <> '' GROUP BY 1, 2, 3 QUALIFY count(*) OVER (PARTITION BY country, genre) >= 10"""
    history_by_key = dict(
        iter(run_sql(sql, sample_dir).to_pandas().groupby(["country", "genre"]))
    )
    forecasts_by_key = dict(
        iter(
            forecasts.country_genre_forecast(spark, sample_dir)
            .toPandas()
            .groupby(["country", "genre"])
        )
    )
    assert forecasts_by_key.keys() == history_by_key.keys()
    for key, history_pdf in history_by_key.items():
        assert_plausible_forecast(forecasts_by_key[key], history_pdf)


def test_selects_valid_candidate_with_lowest_aicc(spark, sample_dir):
    for _, candidates_pdf in (
        forecasts.genre_model_orders(spark, sample_dir).toPandas().groupby("genre")
    ):
        valid_pdf = candidates_pdf[candidates_pdf.status == "ok"]
        (chosen,) = candidates_pdf[candidates_pdf.chosen].itertuples()
        assert (
            chosen.status == "drift"
            if valid_pdf.empty
            else chosen.aicc == valid_pdf.aicc.min()
        )
        assert (len(chosen.ar), len(chosen.ma)) == (chosen.p, chosen.q)


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_backtest_error_does_not_exceed_naive_baseline(spark, tables, request):
    pdf = forecasts.genre_forecast_backtest(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    assert len(pdf) >= 100
    assert (pdf.step == pdf.groupby("genre").year.rank()).all()
    assert (pdf.forecast - pdf.actual).abs().sum() <= (
        pdf.naive - pdf.actual
    ).abs().sum()


def test_held_out_years_do_not_leak_into_backtest_forecasts(
    spark, sample_dir, data_dir_of
):
    spike_films = [make_film(-i, year="2015", genres=["драма"]) for i in range(1, 500)]
    data_dirs = [
        sample_dir,
        data_dir_of(films=read_stored_rows(sample_dir, "films") + spike_films),
    ]
    baseline, with_spike = (
        collect_sorted_tuples(
            forecasts.genre_forecast_backtest(spark, data_dir).drop("actual")
        )
        for data_dir in data_dirs
    )
    assert baseline == with_spike


def test_grid_search_covers_all_orders_for_every_genre(spark, sample_dir):
    candidates_pdf = (
        forecasts.genre_model_orders(spark, sample_dir)
        .where("status != 'drift'")
        .toPandas()
    )
    assert set(candidates_pdf.groupby("genre").size()) == {36}
    assert "not_converged" not in set(candidates_pdf.status)


def test_order_is_fitted_whenever_aicc_is_defined():
    values = np.random.default_rng(0).normal(size=10)
    assert "aicc" in arima.fit_candidate(values, 3, 3, horizon=1)
    assert arima.fit_candidate(values, 4, 3, horizon=1)["status"] == "too_short"


def test_fit_hitting_iteration_limit_is_marked_not_converged(monkeypatch):
    monkeypatch.setattr(arima, "SAFETY_STOP", 1)
    values = np.sin(np.arange(60)) + np.random.default_rng(0).normal(size=60) / 4
    assert arima.fit_candidate(values, 2, 2, horizon=1)["status"] == "not_converged"
