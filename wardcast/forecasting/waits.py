"""ER wait time model: an autoregression with daily seasonality and a winter indicator.

Wait times are skewed, so the model uses a square-root transform. This limits the influence of
outliers on the fit and makes prediction intervals wider above the forecast than below it.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    lit,
    row_number,
    sequence,
    sort_array,
    sqrt,
)

from wardcast.domain import WAIT_MODEL
from wardcast.forecasting.model import (
    PARAMETER_FIELDS,
    Z_90,
    HorizonForecaster,
    as_parameters,
    fourier_terms,
)
from wardcast.forecasting.series import (
    HOLDOUT_POINTS,
    HOURS_PER_WEEK,
    interpolate_waits,
)
from wardcast.functions.calendar import WINTER_MONTHS
from wardcast.functions.clock import timestamp_lit, timestamp_sql
from wardcast.functions.predicates import one_of
from wardcast.operators.least_squares import (
    Factor,
    as_array,
    linear_combination,
    solve_per_key,
)
from wardcast.operators.series import in_last_points, ordered_window, unbounded_window
from wardcast.plans.marts import HourlyMarts

MIN_POINTS = 2 * HOURS_PER_WEEK
LAGS = (1, 2, 3, 24, 48)

_MAX_LAG = max(LAGS)
# Deterministic features, which depend only on the timestamp.
_PROFILE_FEATURES = {
    "1": 0.0,
    **dict.fromkeys(fourier_terms("hour(ts)", 24, harmonics=3), 1.0),
    one_of("month(ts)", WINTER_MONTHS): 100.0,
}
_FEATURES = _PROFILE_FEATURES | {f"lag_{lag}": 1.0 for lag in LAGS}

# Upper bound on the modulus of the AR roots, so that a week-long forecast does not diverge.
_MAX_DECAY_FACTOR = 0.99


def get_eligible_series(er_waits: DataFrame) -> DataFrame:
    """Return interpolated wait series long enough to model, flagging the last week as holdout."""
    window = ordered_window(["hospital_id"])
    return (
        interpolate_waits(er_waits)
        .withColumns(
            {
                "is_holdout": in_last_points(HOLDOUT_POINTS, window),
                "_points": count("*").over(unbounded_window(window)),
            }
        )
        .filter(col("_points") >= MIN_POINTS)
        .drop("_points")
    )


class WaitForecaster(HorizonForecaster):
    """Per-hospital AR model. The refit includes the holdout, as the state is the latest points."""

    name = WAIT_MODEL
    target = "avg_wait_minutes"
    features = _FEATURES
    root = 2
    feedback_lags = LAGS
    refits_on_holdout = True

    def examples(
        self, marts: HourlyMarts, weather: DataFrame | None = None
    ) -> DataFrame:
        return _with_lags(get_eligible_series(marts.er_waits())).drop("is_filled")

    def history(
        self, marts: HourlyMarts, weather: DataFrame | None = None
    ) -> DataFrame:
        return _with_lags(interpolate_waits(marts.er_waits())).selectExpr(
            "*",
            "NOT is_filled AS is_observed",
            f"{as_array(self.features)} AS terms",
            f"{as_array(_PROFILE_FEATURES)} AS expected_terms",
        )

    def fit(self, examples: DataFrame) -> DataFrame:
        terms = [*self.features, "level"]
        parameters_df = solve_per_key(
            examples, ["entity"], terms, _fit_stable_ridge, PARAMETER_FIELDS
        )
        newest_first = Window.partitionBy("entity").orderBy(desc("ts"))
        state_df = (
            examples.withColumn("_back", row_number().over(newest_first))
            .filter(col("_back") <= _MAX_LAG)
            .groupBy("entity")
            .agg(
                F.max("ts").alias("last_ts"),
                expr(
                    "sort_array(collect_list(struct(ts, level))).level AS last_levels"
                ),
            )
        )
        return parameters_df.join(state_df, "entity")

    def score(self, models: DataFrame, holdout: DataFrame) -> DataFrame:
        hours_df = holdout.groupBy("entity").agg(
            sort_array(collect_list("ts")).alias("hours")
        )
        forecasts_df = _forecast_recursively(
            _init_impulse_response(models).join(hours_df, "entity")
        )
        return holdout.select("entity", "ts", "actual").join(
            forecasts_df, ["entity", "ts"]
        )

    def predict(self, models: DataFrame, start: datetime, hours: int) -> DataFrame:
        end = start + timedelta(hours=hours - 1)
        forecast_hours = sequence(
            timestamp_lit(start), timestamp_lit(end), expr("INTERVAL 1 HOUR")
        )
        return _forecast_recursively(
            _advance_state(_init_impulse_response(models), start).withColumn(
                "hours", forecast_hours
            )
        )


def _with_lags(df: DataFrame) -> DataFrame:
    sqrt_wait = sqrt(greatest("actual", lit(0.0)))
    window = ordered_window(["entity"])
    lags = {f"lag_{lag}": F.lag(sqrt_wait, lag).over(window) for lag in LAGS}
    return (
        df.withColumnsRenamed({"hospital_id": "entity", "avg_wait_minutes": "actual"})
        .withColumns({"level": sqrt_wait, **lags})
        .filter(f"lag_{_MAX_LAG} IS NOT NULL")
    )


def _fit_stable_ridge(factor: Factor) -> dict:
    """Fit a ridge regression, increasing the lag penalties until the AR process is stable."""
    penalties = np.array(list(_FEATURES.values()))
    lag_slice = slice(len(_PROFILE_FEATURES), None)
    while True:
        fit = factor.fit(range(len(penalties)), penalties)
        polynomial = np.zeros(_MAX_LAG + 1)
        polynomial[[0, *LAGS]] = [1.0, *-fit.coefficients[lag_slice]]
        if np.abs(np.roots(polynomial)).max() <= _MAX_DECAY_FACTOR:
            return as_parameters(factor, fit)
        penalties[lag_slice] *= 4


def _autoregressive_sql(history_sql: str) -> str:
    """Build SQL for the AR component of the next step, given an array of previous values."""
    indexed_lags = enumerate(LAGS, len(_PROFILE_FEATURES))
    return " + ".join(
        f"coefficients[{n}] * element_at({history_sql}, -{lag})"
        for n, lag in indexed_lags
    )


def _init_impulse_response(models: DataFrame) -> DataFrame:
    """Add ``shock``: a unit impulse at the next hour, with zero accumulated variance.

    Its ``path`` tracks the impulse response at each step. The forecast variance is proportional to
    the cumulative sum of the squared responses.
    """
    unit_impulse = f"array_append(array_repeat(0D, {_MAX_LAG - 1}), 1D)"
    return models.selectExpr(
        "*", f"struct({unit_impulse} AS path, 0D AS variance) AS shock"
    )


def _advance_state(models: DataFrame, start: datetime) -> DataFrame:
    """Advance each model's state through the hours between its last observation and ``start``."""

    def build_step_sql(history_sql: str, deterministic_sql: str) -> str:
        return f"array_append(slice({history_sql}, 2, {_MAX_LAG}), {deterministic_sql} + {_autoregressive_sql(history_sql)})"

    gap_start = "last_ts + INTERVAL 1 HOUR"
    gap_end = timestamp_sql(start - timedelta(hours=1))
    gap_hours = f"IF(last_ts < {gap_end}, sequence({gap_start}, {gap_end}, INTERVAL 1 HOUR), array())"
    level_step = (
        f"(path, ts) -> {build_step_sql('path', linear_combination(_PROFILE_FEATURES))}"
    )
    shock_step = f"""(so_far, ts) -> struct({build_step_sql("so_far.path", "0D")} AS path,
        so_far.variance + pow(element_at(so_far.path, -1), 2) AS variance)"""
    return models.withColumns(
        {
            "last_levels": expr(f"aggregate({gap_hours}, last_levels, {level_step})"),
            "shock": expr(f"aggregate({gap_hours}, shock, {shock_step})"),
        }
    )


def _forecast_recursively(models: DataFrame) -> DataFrame:
    """Forecast each model's ``hours`` array, feeding predictions back in as lagged values."""

    def build_recursion_sql(
        initial_state: str, deterministic_sql: str, start_index: int
    ) -> str:
        step = f"(path, ts) -> array_append(path, {deterministic_sql} + {_autoregressive_sql('path')})"
        return f"slice(aggregate(hours, {initial_state}, {step}), {start_index}, size(hours))"

    levels = build_recursion_sql(
        "last_levels", linear_combination(_PROFILE_FEATURES), _MAX_LAG + 1
    )
    impulse_response = build_recursion_sql("shock.path", "0D", _MAX_LAG)
    add_square = "(total, part) -> total + part * part"
    variance = f"aggregate(slice(response, 1, step + 1), shock.variance, {add_square})"
    margin = f"{Z_90}D * residual_sd * sqrt({variance})"
    return (
        models.selectExpr("*", f"{levels} AS levels", f"{impulse_response} AS response")
        .selectExpr("*", "posexplode(hours) AS (step, ts)")
        .selectExpr("entity", "ts", "levels[step] AS level", f"{margin} AS margin")
        .selectExpr(
            "entity",
            "ts",
            "pow(greatest(level, 0), 2) AS yhat",
            "pow(greatest(level - margin, 0), 2) AS yhat_lower",
            "pow(greatest(level + margin, 0), 2) AS yhat_upper",
        )
    )
