"""Evaluate the retraining policy with a daily walk-forward backtest over the full history.

At the start of each day, a model's percentage error over the last seven days is pooled across its
entities. If it exceeds the policy's threshold, a challenger is trained for every entity, with those
seven days as its holdout. It is promoted only if its holdout error is lower than the error the
champion had on its own holdout.

As in the production job, a champion forecasts from its state at training time and assumes the
typical temperature. Only observed hours are scored, and an interpolated hour becomes available only
on the day of the observation that closes its gap. Each series has at most one row per hour.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    try_divide,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardcast.domain import DRIFT_MAPE_THRESHOLD
from wardcast.forecasting.model import Forecaster
from wardcast.forecasting.monitoring import DRIFT_WINDOW
from wardcast.forecasting.series import HOURS_PER_WEEK
from wardcast.functions.measures import ACTUAL_EPSILON
from wardcast.operators.series import ordered_window
from wardcast.plans.marts import HourlyMarts
from wardcast.session import cached, create_literal_df, union_all
from wardcast.sources.warehouse import Transaction, Table

# MAPE thresholds for the production policy and the two extreme baselines it should balance.
RETRAIN_POLICIES = {
    "never_retrain": math.inf,
    "retrain_on_drift": DRIFT_MAPE_THRESHOLD,
    "always_retrain": -1.0,
}

BACKTEST_DAYS = Table("ops", "backtest_days", ("model_name", "entity", "policy", "day"))

_DAY_SCHEMA = """entity string, policy string, day int, trained boolean, promoted boolean,
    pair_count bigint, error_sum double"""


class SeriesBacktest:
    """Backtest of one time-ordered series, with a challenger precomputed for each day."""

    def __init__(self, history: pa.Table, forecaster: Forecaster):
        self._forecaster = forecaster
        inputs, self._expected = (
            pc.list_flatten(history[name]).to_numpy().reshape(len(history), -1)
            for name in ("terms", "expected_terms")
        )
        is_observed = history["is_observed"]
        actual = history["actual"].to_numpy().astype(float)
        is_scored = is_observed.to_numpy() & (actual > ACTUAL_EPSILON)
        self._scored = np.where(is_scored, actual, np.nan)
        self._levels = np.maximum(actual, 0) ** (1 / forecaster.root)
        # Production shrinks the fit until it is stable. Here, levels are capped at the running max.
        self._highest = np.fmax.accumulate(self._levels)

        available_on = pc.fill_null_backward(
            pc.if_else(is_observed, history["day"], None)
        ).to_numpy()
        days = np.unique(available_on)
        bounds = np.searchsorted(
            available_on, [days - DRIFT_WINDOW.days, days, days + 1]
        )
        eligible_days = np.vstack([days, bounds])[:, bounds[0] >= HOURS_PER_WEEK]
        self._days, self._weeks, self._starts, self._ends = eligible_days
        self._fits = dict(self._fit_day_by_day(inputs, available_on))
        self._challengers = self._test_errors() if len(self._days) else []

    def under(
        self, retraining_days: np.ndarray
    ) -> Iterator[tuple[int, bool, bool, int, float]]:
        """Replay a retraining schedule, yielding (day, trained, promoted, pair_count, error_sum)."""
        breaches = np.diff(
            np.searchsorted(retraining_days, self._days, "right"), prepend=0
        )
        is_trained = []
        promotions = []
        champion_error = math.inf
        for i, challenger_error in enumerate(self._challengers):
            is_trained.append(bool(champion_error == math.inf or breaches[i]))
            if is_trained[i] and challenger_error < champion_error:
                champion_error = challenger_error
                promotions.append(i)

        train_ends = self._starts if self._forecaster.refits_on_holdout else self._weeks
        errors = np.full(len(self._scored), np.nan)
        for promoted_idx, replaced_idx in pairwise([*promotions, len(self._days)]):
            start = self._starts[promoted_idx]
            end = self._ends[replaced_idx - 1]
            weights = self._fits[train_ends[promoted_idx]]
            errors[start:end] = self._champion_errors(weights, start, end)
        is_promoted = np.isin(np.arange(len(self._days)), promotions).tolist()
        for i, day in enumerate(self._days.tolist()):
            day_errors = errors[self._starts[i] : self._ends[i]]
            valid_errors = day_errors[np.isfinite(day_errors)]
            yield day, is_trained[i], is_promoted[i], len(
                valid_errors
            ), valid_errors.sum()

    def _fit_day_by_day(
        self, inputs: np.ndarray, available_on: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each day's first row index and weights fitted incrementally on all earlier rows."""
        features = self._forecaster.features
        yearly_features = self._forecaster.yearly_features
        penalties = np.diag(list(features.values()))
        is_non_yearly = np.array([name not in yearly_features for name in features])
        xtx = np.zeros(penalties.shape)
        xty = np.zeros(len(features))
        for start, end in pairwise(
            [0, *np.union1d(self._weeks, self._starts).tolist()]
        ):
            xtx += inputs[start:end].T @ inputs[start:end]
            xty += inputs[start:end].T @ self._levels[start:end]
            feature_mask = is_non_yearly | (
                available_on[end - 1] - available_on[0] >= 365
            )
            penalised_xtx = xtx * np.outer(feature_mask, feature_mask) + penalties
            yield end, np.linalg.solve(penalised_xtx, xty * feature_mask)

    def _test_errors(self) -> list[float]:
        """Return each day's challenger MAPE, using the preceding week as the holdout.

        The forecast advances one hour at a time, vectorised across all holdout weeks.
        """
        n_exog = self._expected.shape[1]
        lags = self._forecaster.feedback_lags
        spans = list(zip(self._weeks.tolist(), self._starts.tolist()))
        weights = np.array([self._fits[start] for start, _ in spans])
        max_lag = max(lags, default=0)
        paths = np.zeros((max_lag + (self._starts - self._weeks).max(), len(spans)))
        paths[:max_lag] = self._levels[self._weeks + np.arange(-max_lag, 0)[:, None]]
        forecasts = [
            paths[max_lag:][: end - start, i] for i, (start, end) in enumerate(spans)
        ]
        for levels, model_weights, (start, end) in zip(forecasts, weights, spans):
            levels[:] = self._expected[start:end] @ model_weights[:n_exog]
        if lags:
            lag_weights = list(zip(lags, weights.T[n_exog:]))
            upper_bound = self._highest[self._weeks - 1]
            for step in range(max_lag, len(paths)):
                ar_component = sum(
                    weight * paths[step - lag] for lag, weight in lag_weights
                )
                paths[step] = np.clip(paths[step] + ar_component, 0.0, upper_bound)
        errors = map(self._errors, forecasts, self._weeks)
        valid_errors = (week[~np.isnan(week)] for week in errors)
        return [
            week.sum() / len(week) if len(week) else math.inf for week in valid_errors
        ]

    def _champion_errors(self, weights: np.ndarray, start: int, end: int) -> np.ndarray:
        """Return each scored row's error for a forecast that uses no actuals from ``start`` on."""
        n_exog = self._expected.shape[1]
        lags = self._forecaster.feedback_lags
        levels = self._expected[start:end] @ weights[:n_exog]
        if lags:
            path = self._levels[start - max(lags) : start].tolist()
            lag_weights = list(zip(lags, weights[n_exog:].tolist()))
            upper_bound = float(self._highest[start - 1])
            for level in levels.tolist():
                for lag, weight in lag_weights:
                    level += weight * path[-lag]
                path.append(min(max(level, 0.0), upper_bound))
            levels = np.array(path[max(lags) :])
        return self._errors(levels, start)

    def _errors(self, levels: np.ndarray, start: int) -> np.ndarray:
        actual = self._scored[start : start + len(levels)]
        return np.abs(np.maximum(levels, 0) ** self._forecaster.root - actual) / actual


def replay_policies(
    change: Transaction,
    forecaster: Forecaster,
    marts: HourlyMarts,
    weather: DataFrame,
    policies: Mapping[str, float] = RETRAIN_POLICIES,
) -> DataFrame:
    """Store and return training activity and forecast error per entity, policy and day.

    Entities are replayed in parallel, but their pooled error determines when they all retrain, so
    the schedule is found by fixed-point iteration. Each pass replays a candidate schedule and
    derives the next one from the pooled errors, until the two match. A day depends only on earlier
    days, so each pass finalises at least one more, and a few passes usually suffice. Converged
    policies are excluded from later passes.
    """
    columns = ["entity", "ts", "actual", "is_observed", "terms", "expected_terms"]
    history = forecaster.history(marts, weather).selectExpr(
        *columns, "unix_date(date(ts)) AS day"
    )
    schedules, results = {policy: [] for policy in policies}, []
    with cached(
        history.repartition("entity").sortWithinPartitions("entity", "ts")
    ) as series:
        while schedules:
            with cached(_run_backtest(series, forecaster, schedules)) as daily_results:
                breach_days = _find_breach_days(daily_results, policies)
                if converged := [
                    name for name in schedules if breach_days[name] == schedules[name]
                ]:
                    model_results = daily_results.withColumn(
                        "model_name", lit(forecaster.name)
                    )
                    converged_results = model_results.where(
                        col("policy").isin(converged)
                    )
                    results.append(change.append(BACKTEST_DAYS, converged_results))
            schedules = {
                name: breach_days[name] for name in schedules if name not in converged
            }
    return union_all(results)


def _run_backtest(
    history: DataFrame, forecaster: Forecaster, schedules: Mapping[str, list]
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_DAY_SCHEMA))

    def backtest_entity(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        entity = key[0].as_py()
        backtest = SeriesBacktest(rows.sort_by("ts"), forecaster)
        results = [
            (entity, policy, *result)
            for policy, days in schedules.items()
            for result in backtest.under(np.array(days))
        ]
        records = pa.array(results, pa.struct(list(schema)))
        return pa.Table.from_arrays(records.flatten(), schema=schema)

    return history.groupBy("entity").applyInArrow(backtest_entity, _DAY_SCHEMA)


def _find_breach_days(
    daily_results: DataFrame, policies: Mapping[str, float]
) -> dict[str, list[int]]:
    """Return, per policy, the days when the prior week's pooled MAPE exceeds its threshold."""
    prior_week = ordered_window(["policy"], "day").rangeBetween(-DRIFT_WINDOW.days, -1)
    rolling_sums = [
        F.sum(F.sum(name)).over(prior_week) for name in ("error_sum", "pair_count")
    ]
    checks = (
        daily_results.groupBy("policy", "day")
        .agg(try_divide(*rolling_sums))
        .dropna()
        .collect()
    )
    return {
        name: sorted(
            day for policy, day, mape in checks if policy == name and mape > threshold
        )
        for name, threshold in policies.items()
    }


def compare_policies(
    daily_results: DataFrame,
    forecasters: Iterable[Forecaster],
    policies: Iterable[str] = RETRAIN_POLICIES,
) -> DataFrame:
    """Aggregate daily results per model and policy. Counts are zero if the history is too short."""
    pairs = product([forecaster.name for forecaster in forecasters], policies)
    grid = create_literal_df(
        daily_results.sparkSession, pairs, "model_name string, policy string"
    )
    return (
        daily_results.unionByName(grid, allowMissingColumns=True)
        .groupBy(grid.columns)
        .agg(
            count_distinct("entity").alias("entity_count"),
            count("day").alias("check_count"),
            count_if("trained").alias("training_count"),
            count_if("promoted").alias("promotion_count"),
            zeroifnull(F.sum("pair_count")).alias("pair_count"),
            expr("try_divide(sum(error_sum), sum(pair_count)) AS mape"),
        )
    )
