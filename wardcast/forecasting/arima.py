"""Forecast each hospital's ER waits with its selected seasonal ARIMA model.

Spark builds the series and joins each to its stored orders. A series has at most one point per
hour, so its recursions run within a single task, and hospitals are processed in parallel.
"""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, nanvl, when

from wardcast.forecasting.model import Z_90
from wardcast.forecasting.selection import (
    ARIMA_ORDERS,
    PLAIN_LAGS,
    SEASONAL_PERIOD,
    SEASONAL_LAGS,
)
from wardcast.forecasting.waits import get_eligible_series
from wardcast.functions.measures import accuracy_metrics
from wardcast.session import cached
from wardcast.sources.warehouse import Transaction, Table

ARIMA_MODELS = Table("models", "er_wait_arima", ("hospital_id",))
ARIMA_HOLDOUT = Table("models", "er_wait_arima_holdout", ("hospital_id", "ts"))

# Maximum per-step decay factor of a shock, and the steps until it falls below rounding error.
_SLOWEST_DECAY, _FADED_AFTER = 0.99, 4_000
_MAX_ITERATIONS = 30
_ROWS_PER_TERM = 10


class Orders(NamedTuple):
    seasonal_diff: int
    diff_order: int
    ar_order: int
    ma_order: int
    seasonal_ar_order: int
    seasonal_ma_order: int


class Arima(NamedTuple):
    """The model ``ar(B) y = constant + ma(B) shock``, where ``ar`` includes the differencing."""

    ar: np.ndarray
    ma: np.ndarray
    constant: float
    residual_sd: float

    def shocks(self, y: np.ndarray) -> np.ndarray:
        """Return the one-step-ahead residuals, with zeros where there is too little history."""
        ar_residuals = _apply_filter(self.ar, y) - self.constant
        return _inverse_filter_fft(self.ma, np.nan_to_num(ar_residuals))

    def forecast(self, y: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
        """Return forecasts for the next ``steps`` points and their standard deviations."""
        ma_component = _apply_filter(
            self.ma, np.append(self.shocks(y), np.zeros(steps))
        )[len(y) :]
        impulse_response = _inverse_filter(
            self.ar, np.append(self.ma, np.zeros(steps))[:steps]
        )
        forecast_sd = self.residual_sd * np.sqrt(np.cumsum(impulse_response**2))
        return _inverse_filter(self.ar, self.constant + ma_component, y), forecast_sd


def fit(y: np.ndarray, is_observed: np.ndarray, orders: Orders) -> Arima:
    """Fit a stable model by Gauss-Newton, minimising one-step error from zero initial weights.

    The loss uses only ``is_observed`` points when there are enough, because interpolated points
    would make the series look far more predictable than it is. Waits are skewed, so the loss is
    mean absolute error, minimised by iteratively reweighted least squares.
    """
    differencing = np.ones(1)
    for lag in [1] * orders.diff_order + [SEASONAL_PERIOD] * orders.seasonal_diff:
        differencing = np.convolve(differencing, _build_lag_polynomial({lag: -1.0}))
    has_intercept = len(differencing) == 1
    centre = has_intercept * y.mean()
    z = np.nan_to_num(_apply_filter(differencing, y) - centre)
    ar_lags = PLAIN_LAGS[: orders.ar_order] + SEASONAL_LAGS[: orders.seasonal_ar_order]
    ma_lags = PLAIN_LAGS[: orders.ma_order] + SEASONAL_LAGS[: orders.seasonal_ma_order]
    weights = np.zeros(len(ar_lags) + len(ma_lags) + 1)
    loss_mask = np.arange(len(y)) >= len(differencing) + max(
        ar_lags + ma_lags, default=0
    )
    if np.count_nonzero(loss_mask & is_observed) >= _ROWS_PER_TERM * len(weights):
        loss_mask &= is_observed

    def evaluate_weights(weights: np.ndarray) -> tuple[float, Arima]:
        ar = _build_lag_polynomial(dict(zip(ar_lags, -weights)))
        ma = _build_lag_polynomial(dict(zip(ma_lags, weights[len(ar_lags) :])))
        model = Arima(
            np.convolve(ar, differencing),
            ma,
            float(ar.sum() * centre + weights[-1]),
            0.0,
        )
        is_stable = all(np.abs(np.append(np.roots(ar), np.roots(ma))) <= _SLOWEST_DECAY)
        return (
            np.abs(model.shocks(y)[loss_mask]).mean() if is_stable else math.inf
        ), model

    loss, model = evaluate_weights(weights)
    for _ in range(_MAX_ITERATIONS):
        shocks = model.shocks(y)
        terms = [_lag_series(z, lag) for lag in ar_lags] + [
            _lag_series(shocks, lag) for lag in ma_lags
        ]
        jacobian = _inverse_filter_fft(
            model.ma, np.array([*terms, np.full(len(y), has_intercept)])
        )[:, loss_mask]
        scale = 1 / np.sqrt(np.maximum(np.abs(shocks[loss_mask]), 0.2 * loss + 1e-9))
        step = np.linalg.lstsq((jacobian * scale).T, shocks[loss_mask] * scale)[0]
        trials = (
            (*evaluate_weights(weights + step_size * step), step_size)
            for step_size in 0.5 ** np.arange(8)
        )
        if not (
            accepted := next(
                (trial for trial in trials if trial[0] < loss * (1 - 1e-5)), None
            )
        ):
            break
        loss, model, step_size = accepted
        weights = weights + step_size * step
    return model._replace(residual_sd=float(model.shocks(y)[loss_mask].std()))


def train(txn: Transaction, er_waits: DataFrame) -> DataFrame:
    """Fit and evaluate each hospital's stored ARIMA orders, and return the holdout predictions.

    ``yhat`` is the multi-step forecast over the whole holdout, and ``yhat_next`` is the
    one-step-ahead forecast. The model stored with the metrics is refitted on the full series.
    """

    def fit_and_forecast(key: tuple, points: pd.DataFrame) -> pd.DataFrame:
        orders = Orders(*key[1:])
        points = points.sort_values("ts")
        y = points["actual"].to_numpy()
        n_train = int((~points["is_holdout"]).sum())
        is_observed = ~(
            points["is_filled"] | points["is_filled"].shift(fill_value=False)
        ).to_numpy()
        eval_model = fit(y[:n_train], is_observed[:n_train], orders)
        final_model = fit(y, is_observed, orders)
        one_step = np.where(is_observed, y - eval_model.shocks(y), np.nan)[n_train:]
        state = y[-len(final_model.ar) :], final_model.shocks(y)[-len(final_model.ma) :]
        forecasts = eval_model.forecast(y[:n_train], len(y) - n_train)
        return pd.DataFrame([(*key, *final_model, *state, *forecasts, one_step)])

    renames = {"seasonal_differences": "seasonal_diff", "differences": "diff_order"}
    group_keys = ["hospital_id", *Orders._fields]
    selected_orders = (
        txn.read(ARIMA_ORDERS).withColumnsRenamed(renames).select(group_keys)
    )
    schema = f"""hospital_id string, {", ".join(f"{name} int" for name in Orders._fields)},
        ar array<double>, ma array<double>, constant double, residual_sd double,
        last_points array<double>, last_shocks array<double>,
        ahead array<double>, deviations array<double>, one_step array<double>"""
    points = get_eligible_series(er_waits).withColumnRenamed(
        "avg_wait_minutes", "actual"
    )
    series = points.join(selected_orders, "hospital_id").groupBy(group_keys)
    with cached(points), cached(series.applyInPandas(fit_and_forecast, schema)) as fits:
        holdout = txn.replace(ARIMA_HOLDOUT, _scored(points.where("is_holdout"), fits))
        metrics = holdout.groupBy("hospital_id").agg(
            F.max("ts").alias("last_ts"), *accuracy_metrics()
        )
        models = fits.drop("ahead", "deviations", "one_step").join(
            metrics, "hospital_id"
        )
        txn.replace(ARIMA_MODELS, models)
    return holdout


def _scored(holdout: DataFrame, fits: DataFrame) -> DataFrame:
    forecasts = fits.selectExpr(
        "hospital_id",
        *Orders._fields,
        "posexplode(arrays_zip(ahead, deviations, one_step)) AS (step, forecast)",
    )
    step_expr = "row_number() OVER (PARTITION BY hospital_id ORDER BY ts) - 1 AS step"
    yhat = col("forecast.ahead")
    margin = Z_90 * col("forecast.deviations")
    forecast_cols = {
        "yhat": yhat,
        "yhat_lower": yhat - margin,
        "yhat_upper": yhat + margin,
    }
    one_step = nanvl("forecast.one_step", lit(None).cast("double"))
    return (
        holdout.selectExpr("*", step_expr)
        .join(forecasts, ["hospital_id", "step"])
        .select(
            "hospital_id",
            "ts",
            "actual",
            *Orders._fields,
            *[
                greatest(value, lit(0.0)).alias(name)
                for name, value in forecast_cols.items()
            ],
            when(one_step < 0, 0.0).otherwise(one_step).alias("yhat_next"),
        )
    )


def _build_lag_polynomial(coefficients: dict[int, float]) -> np.ndarray:
    """Build a lag polynomial with constant term 1 from a lag-to-coefficient mapping."""
    polynomial = np.zeros(max(coefficients, default=0) + 1)
    polynomial[[0, *coefficients]] = [1.0, *coefficients.values()]
    return polynomial


def _lag_series(values: np.ndarray, lag: int) -> np.ndarray:
    return np.append(np.zeros(lag), values[:-lag])


def _apply_filter(polynomial: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Apply a lag polynomial to a series, returning NaN where a lag precedes the first point."""
    return np.append(
        np.full(len(polynomial) - 1, np.nan), np.convolve(values, polynomial, "valid")
    )


def _inverse_filter(
    polynomial: np.ndarray, filtered: np.ndarray, history: np.ndarray = ()
) -> np.ndarray:
    """Recursively invert a lag polynomial filter, using ``history`` as the initial conditions."""
    terms = [
        (lag, weight)
        for lag, weight in enumerate(polynomial.tolist())
        if lag and weight
    ]
    series = [0.0] * len(polynomial) + list(history)
    for value in filtered.tolist():
        series.append(value - sum(weight * series[-lag] for lag, weight in terms))
    return np.array(series[len(series) - len(filtered) :])


def _inverse_filter_fft(polynomial: np.ndarray, filtered: np.ndarray) -> np.ndarray:
    """Invert a stable lag polynomial filter on each row of ``filtered`` by FFT deconvolution."""
    fft_size = 1 << (filtered.shape[-1] + _FADED_AFTER).bit_length()
    spectrum = np.fft.rfft(filtered, fft_size) / np.fft.rfft(polynomial, fft_size)
    return np.fft.irfft(spectrum, fft_size)[..., : filtered.shape[-1]]
