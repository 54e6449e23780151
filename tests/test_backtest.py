"""Compare the single-series backtest with refitting and forecasting from scratch each day."""

import math
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from wardcast.forecasting.backtest import SeriesBacktest


@pytest.mark.parametrize("lags", [(), (1, 3)])
def test_incremental_backtest_matches_full_refit(lags):
    rng = np.random.default_rng(1)
    days = np.sort(rng.integers(420, size=2500))
    exogenous_features = np.column_stack([np.ones(len(days)), np.sin(days / 58)])
    targets = 5 + exogenous_features[:, 1] + rng.random(len(days)) * (1 - days / 450)
    features = np.column_stack(
        [exogenous_features, *(np.roll(targets, lag) for lag in lags)]
    )
    penalties = {"1": 0.0, "yearly": 2.0, **{f"lag_{lag}": 1.0 for lag in lags}}

    def compute_errors(train_end, start, end):
        train_features = features[:train_end].copy()
        train_features[:, 1] *= days[train_end - 1] - days[0] >= 365
        regularized_gram = train_features.T @ train_features + np.diag(
            list(penalties.values())
        )
        weights = np.linalg.solve(
            regularized_gram, train_features.T @ targets[:train_end]
        )
        series = targets[:start].tolist()
        upper_bound = targets[:start].max()
        for row in exogenous_features[start:end]:
            series.append(
                min(
                    max(weights @ [*row, *(series[-lag] for lag in lags)], 0),
                    upper_bound,
                )
            )
        return np.abs((series[start:] / targets[start:end]) ** 2 - 1)

    retrain_days = np.unique(days)[::3]
    expected = []
    best_mape = math.inf
    for day in np.unique(days).tolist():
        holdout_start, start, end = np.searchsorted(days, [day - 7, day, day + 1])
        if holdout_start >= 168:
            should_train = best_mape == math.inf or day in retrain_days
            if should_promote := bool(
                should_train
                and compute_errors(holdout_start, holdout_start, start).mean()
                < best_mape
            ):
                best_mape = compute_errors(holdout_start, holdout_start, start).mean()
                champion_errors = np.append(
                    np.zeros(start), compute_errors(start, start, len(days))
                )
            expected.append(
                (
                    day,
                    should_train,
                    should_promote,
                    end - start,
                    champion_errors[start:end].sum(),
                )
            )

    forecaster = SimpleNamespace(
        features=penalties,
        yearly_features={"yearly"},
        feedback_lags=lags,
        root=2,
        refits_on_holdout=True,
    )
    history = pa.table(
        [days, targets**2, days >= 0, features.tolist(), exogenous_features.tolist()],
        ["day", "actual", "is_observed", "terms", "expected_terms"],
    )
    assert_same_rows(SeriesBacktest(history, forecaster).under(retrain_days), expected)


def test_backtest_includes_days_before_first_champion():
    days = np.arange(24 * 30) // 24
    ones = [[1.0]] * len(days)
    forecaster = SimpleNamespace(
        features={"1": 0.0},
        yearly_features=(),
        feedback_lags=(),
        root=1,
        refits_on_holdout=False,
    )
    history = pa.table(
        [days, 1.0 * (days >= 20), days >= 0, ones, ones],
        ["day", "actual", "is_observed", "terms", "expected_terms"],
    )
    outcomes = [
        outcome[:3]
        for outcome in SeriesBacktest(history, forecaster).under(np.array([]))
    ]
    assert outcomes == [(day, day <= 21, day == 21) for day in range(14, 30)]
