"""Base classes and shared helpers for the demand models.

A fitted model is one row of coefficients per entity. It is stored like any other table, so
forecasting needs only a join and column arithmetic in the JVM.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from wardcast.operators.least_squares import Factor, Fit, solve_per_key
from wardcast.plans.marts import HourlyMarts
from wardcast.sources.warehouse import Table

# Z-score for a two-sided 90% interval of a normal distribution.
Z_90 = 1.645

PARAMETER_FIELDS = "coefficients array<double>, residual_sd double"


class Forecaster(ABC):
    """Base class for models that are fitted separately for each entity.

    ``features`` maps SQL expressions over the examples to their ridge penalties. The label is the
    ``root``-th root of the target. The last features are that label lagged by ``feedback_lags``
    points, and ``yearly_features`` require at least a year of history.
    """

    name: str
    target: str
    features: Mapping[str, float]
    root: int = 1
    feedback_lags: tuple[int, ...] = ()
    yearly_features: frozenset[str] = frozenset()
    refits_on_holdout: bool = False

    @property
    def model_table(self) -> Table:
        return Table("models", self.name, ("entity", "model_version"))

    @property
    def holdout_table(self) -> Table:
        return Table(
            "models", f"{self.name}_holdout", ("entity", "model_version", "ts")
        )

    @abstractmethod
    def examples(self, marts: HourlyMarts, weather: DataFrame | None) -> DataFrame:
        """Return entity, ts, actual, is_holdout and inputs for entities with enough history."""

    @abstractmethod
    def history(self, marts: HourlyMarts, weather: DataFrame | None) -> DataFrame:
        """Return all backtest series: entity, ts, actual, is_observed, terms and expected_terms.

        ``terms`` holds the feature values seen in training. ``expected_terms`` holds the values
        assumed at forecast time, excluding the autoregressive lags. A row uses no data later than
        the first observed point at or after it.
        """

    @abstractmethod
    def fit(self, examples: DataFrame) -> DataFrame:
        """Fit the model and return one row of parameters per entity."""

    @abstractmethod
    def score(self, models: DataFrame, holdout: DataFrame) -> DataFrame:
        """Return entity, ts, actual, yhat and its 90% prediction interval per holdout example."""


class HorizonForecaster(Forecaster):
    """A model that can forecast multiple hours ahead using only its stored parameters."""

    @abstractmethod
    def predict(self, models: DataFrame, start: datetime, hours: int) -> DataFrame:
        """Return entity, ts, yhat and its 90% prediction interval for each hour from ``start``."""


def harmonic_terms(hour_expr: str, period: float, harmonic: int) -> list[str]:
    """Return SQL expressions for the sine and cosine of one harmonic of a ``period``-hour cycle."""
    angle = f"{2 * math.pi * harmonic / period!r}D * {hour_expr}"
    return [f"sin({angle})", f"cos({angle})"]


def fourier_terms(hour_expr: str, period: float, harmonics: int) -> list[str]:
    """Return the Fourier terms of a cycle. More harmonics capture finer seasonal patterns."""
    return [
        term
        for n in range(1, harmonics + 1)
        for term in harmonic_terms(hour_expr, period, n)
    ]


def as_parameters(factor: Factor, fit: Fit) -> dict:
    """Convert a fit to a record matching the ``PARAMETER_FIELDS`` schema."""
    degrees_of_freedom = max(factor.row_count - len(fit.coefficients), 1)
    return {
        "coefficients": fit.coefficients.tolist(),
        "residual_sd": math.sqrt(fit.residual_squares / degrees_of_freedom),
    }


def fit_ridge(
    examples: DataFrame, keys: Sequence[str], features: Mapping[str, float], label: str
) -> DataFrame:
    """Fit a ridge regression of the label on the features for each key."""
    penalties = list(features.values())

    def solve(factor: Factor) -> dict:
        return as_parameters(factor, factor.fit(range(len(penalties)), penalties))

    return solve_per_key(examples, keys, [*features, label], solve, PARAMETER_FIELDS)
