"""Fit one ARIMA(p, d, q) candidate to one short series. Spark distributes the search over series and orders.

The method follows Hyndman and Khandakar (2008): KPSS tests choose ``d``, and the corrected Akaike information
criterion (AICc) scores ``(p, q)``. Coefficients are conditional least-squares estimates. Pre-sample values are
set to the mean, so every candidate is scored on the same observations.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIT_FIELDS = {
    "status": "string",
    "d": "int",
    "aicc": "double",
    "constant": "double",
    "variance": "double",
    "ar": "array<double>",
    "ma": "array<double>",
    "forecast": "array<double>",
    "standard_error": "array<double>",
}

MIN_POINTS = 10
MAX_DIFFERENCES = 2
KPSS_CRITICAL_VALUE = 0.463
# Models with an inverse root of this modulus or more are too close to the unit circle to forecast reliably.
MAX_INVERSE_ROOT = 0.99
# Reject a one-step forecast that differs from the last value by more than this multiple of the largest observed change.
MAX_FIRST_JUMP = 3
# A fit has converged when a step reduces the squared error by no more than this fraction.
TOLERANCE = 1e-4
# Iteration limit to prevent infinite loops. A fit that reaches it is reported as not converged and is never used.
SAFETY_STOP = 10_000


def fit_arima(values: Column, p: Column, q: Column, horizon: int) -> Column:
    """Fit one model per row and return a struct of ``FIT_FIELDS``. Only status ``ok`` is usable for forecasting."""

    @pandas_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in FIT_FIELDS.items())
    )
    def fit_batch(
        series: pd.Series, ar_orders: pd.Series, ma_orders: pd.Series
    ) -> pd.DataFrame:
        fits = [
            dict.fromkeys(FIT_FIELDS) | fit_candidate(*candidate, horizon)
            for candidate in zip(series, ar_orders, ma_orders)
        ]
        return pd.DataFrame(fits, columns=list(FIT_FIELDS), dtype=object)

    return fit_batch(values, p, q)


def fit_candidate(values: np.ndarray, p: int, q: int, horizon: int) -> dict:
    """Fit one candidate. Numerical errors are never raised; ``status`` reports why a candidate is unusable."""
    values = np.asarray(values, dtype=float)
    if len(values) < MIN_POINTS:
        return {"status": "too_short"}
    try:
        with np.errstate(over="raise", divide="raise", invalid="raise"):
            return (
                _fit_model(values, p, q, horizon)
                if np.ptp(np.diff(values))
                else {"status": "straight_line"}
            )
    except (np.linalg.LinAlgError, FloatingPointError):
        return {"status": "failed"}


def _fit_model(values: np.ndarray, p: int, q: int, horizon: int) -> dict:
    d = next(
        (d for d in range(MAX_DIFFERENCES) if _is_level_stationary(np.diff(values, d))),
        MAX_DIFFERENCES,
    )
    differenced = np.diff(values, d)
    # With d = 2, a constant would imply a quadratic trend.
    constant = differenced.mean() if d < 2 else 0.0
    num_obs = len(differenced)
    num_params = p + q + (d < 2)
    if num_obs <= num_params + 2:
        # AICc is undefined with so few observations.
        return {"status": "too_short", "d": d}
    if (fitted := _fit_least_squares(differenced - constant, p, q)) is None:
        return {"status": "not_converged", "d": d}

    ar, ma, residuals = fitted
    sse = max(residuals @ residuals, 1e-12)
    variance = sse / (num_obs - num_params)
    aicc = num_obs * (np.log(2 * np.pi * sse / num_obs) + 1) + 2 * (
        num_params + 1
    ) * num_obs / (num_obs - num_params - 2)

    # MA(infinity) form: each differenced value is a weighted sum of past shocks, and future shocks have mean zero.
    psi_weights = _apply_lag_polynomial(
        np.r_[1, ma], _invert_lag_polynomial(np.r_[1, -ar], num_obs + horizon)
    )
    forecast = (
        constant + np.convolve(psi_weights, residuals)[num_obs : num_obs + horizon]
    )
    for diff_order in reversed(range(d)):
        forecast = np.diff(values, diff_order)[-1] + forecast.cumsum()
        psi_weights = psi_weights.cumsum()

    if not _is_stable(-ar):
        status = "not_stationary"
    elif (
        not abs(forecast[0] - values[-1])
        <= MAX_FIRST_JUMP * np.abs(np.diff(values)).max()
    ):
        status = "implausible"
    else:
        status = "ok" if _is_stable(ma) else "not_invertible"
    return {
        "status": status,
        "d": d,
        "aicc": aicc,
        "constant": constant,
        "variance": variance,
        "ar": ar,
        "ma": ma,
        "forecast": forecast,
        "standard_error": np.sqrt(variance * np.cumsum(psi_weights[:horizon] ** 2)),
    }


def _is_level_stationary(series: np.ndarray) -> bool:
    """Return whether the series passes the KPSS test for stationarity around a constant mean."""
    num_obs = len(series)
    centred = series - series.mean()
    lags = int(4 * (num_obs / 100) ** 0.25)
    autocovariances = (
        np.correlate(centred, centred, "full")[num_obs - 1 - lags : num_obs + lags]
        / num_obs
    )
    long_run_variance = autocovariances @ np.bartlett(2 * lags + 3)[1:-1]
    return (
        np.sum(centred.cumsum() ** 2)
        <= KPSS_CRITICAL_VALUE * num_obs**2 * long_run_variance
    )


def _fit_least_squares(
    series: np.ndarray, p: int, q: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Return AR and MA coefficients and residuals by Levenberg-Marquardt from zero, or None if not converged."""
    coefficients = np.zeros(p + q)
    residuals = series
    ma_inverse = np.ones(1)
    damping = 1e-3
    for _ in range(SAFETY_STOP):
        sse = residuals @ residuals
        jacobian = np.hstack(
            [
                _build_lag_matrix(_apply_lag_polynomial(ma_inverse, series), p),
                _build_lag_matrix(_apply_lag_polynomial(ma_inverse, residuals), q),
            ]
        )
        damped_hessian = jacobian.T @ jacobian + damping * (sse + 1e-12) * np.eye(p + q)
        trial_coefficients = coefficients + np.linalg.solve(
            damped_hessian, jacobian.T @ residuals
        )
        # An oversized step can overflow the residuals; it is then rejected and retried with more damping.
        with np.errstate(over="ignore", invalid="ignore"):
            trial_ma_inverse = _invert_lag_polynomial(
                np.r_[1, trial_coefficients[p:]], len(series)
            )
            trial_residuals = _apply_lag_polynomial(
                trial_ma_inverse,
                _apply_lag_polynomial(np.r_[1, -trial_coefficients[:p]], series),
            )
            improvement = sse - trial_residuals @ trial_residuals
        if not improvement >= 0:
            damping *= 10
            continue
        coefficients = trial_coefficients
        residuals = trial_residuals
        ma_inverse = trial_ma_inverse
        damping = damping / 3
        if improvement <= TOLERANCE * sse:
            return coefficients[:p], coefficients[p:], residuals
    return None


def _build_lag_matrix(series: np.ndarray, count: int) -> np.ndarray:
    padded = np.concatenate([np.zeros(count), series])
    return padded[np.arange(len(series))[:, None] + np.arange(count - 1, -1, -1)]


def _apply_lag_polynomial(polynomial: np.ndarray, series: np.ndarray) -> np.ndarray:
    return np.convolve(polynomial, series)[: len(series)]


def _invert_lag_polynomial(polynomial: np.ndarray, num_terms: int) -> np.ndarray:
    """Invert a lag polynomial as a power series. Each Newton iteration doubles the number of known terms."""
    inverse = np.ones(1)
    while (num_known := len(inverse)) < num_terms:
        error_terms = _apply_lag_polynomial(
            polynomial, np.concatenate([inverse, np.zeros(num_known)])
        )[num_known:]
        inverse = np.concatenate(
            [inverse, -_apply_lag_polynomial(error_terms[: len(polynomial)], inverse)]
        )
    return inverse[:num_terms]


def _is_stable(coefficients: np.ndarray) -> bool:
    return bool(np.all(np.abs(np.roots(np.r_[1, coefficients])) < MAX_INVERSE_ROOT))
