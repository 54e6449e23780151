"""Multiplicative occupancy model: hospital level * (1 + network-wide effects).

Pooling lets rare effects, such as an annual holiday, be estimated from all hospitals at once.
The effects depend only on time, so hospitals are aggregated to one row per hour before fitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    expr,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from wardcast.forecasting.model import Z_90, harmonic_terms, fit_ridge
from wardcast.forecasting.occupancy import (
    VALID_TEMP_RANGE_C,
    DEFAULT_TEMP_C,
    HOURS_PER_YEAR,
    OccupancyForecaster,
)
from wardcast.forecasting.series import HOURS_PER_WEEK
from wardcast.functions.calendar import holiday_rules
from wardcast.functions.measures import accuracy_metrics
from wardcast.plans.marts import HourlyMarts
from wardcast.session import cached
from wardcast.sources.warehouse import Transaction, Table

EFFECTS = Table("models", "occupancy_effects", ("effect", "term"))
LEVELS = Table("models", "occupancy_levels", ("hospital_id",))
DECOMPOSITION = Table("models", "occupancy_explained", ("hospital_id", "ts"))

_RIDGE_PENALTY = 3.0


def _build_harmonic_features(
    period: float, harmonics: int, penalty: float, growth: int = 0
) -> dict:
    return {
        f"{func_name}_{harmonic}": (term, penalty * harmonic**growth)
        for harmonic in range(1, harmonics + 1)
        for func_name, term in zip(
            ("sin", "cos"), harmonic_terms("hour_number", period, harmonic)
        )
    }


# Maps effect -> term -> (SQL, ridge penalty). Higher yearly harmonics are penalised most.
_EFFECT_TERMS = {
    "daily": _build_harmonic_features(24, 8, _RIDGE_PENALTY),
    "weekly": _build_harmonic_features(HOURS_PER_WEEK, 6, _RIDGE_PENALTY),
    "yearly": _build_harmonic_features(HOURS_PER_YEAR, 10, 200.0, growth=2),
    "holiday": {
        name: (rule, _RIDGE_PENALTY) for name, rule in holiday_rules("ts").items()
    },
    "winter": {"winter": ("is_winter", _RIDGE_PENALTY)},
    "temperature": {
        "ten_degrees": (f"(temp_c - {DEFAULT_TEMP_C}D) / 10", _RIDGE_PENALTY)
    },
}
_TERM_KEYS = [
    (effect, term) for effect, terms in _EFFECT_TERMS.items() for term in terms
]


def train(txn: Transaction, marts: HourlyMarts, weather: DataFrame) -> DataFrame:
    """Store effects and levels fitted on the training split, and return the full decomposition."""
    examples_df = (
        OccupancyForecaster()
        .examples(marts, weather)
        .withColumnRenamed("entity", "hospital_id")
    )
    with cached(examples_df):
        train_df = examples_df.filter("NOT is_holdout")
        effects_df = txn.replace(EFFECTS, _fit_effects(train_df))
        levels_df = _fit_levels(_with_effects(train_df, effects_df))
        yhat = expr("level * factor")
        margin = Z_90 * col("residual_sd")
        forecast_cols = {
            "yhat": yhat,
            "yhat_lower": yhat - margin,
            "yhat_upper": yhat + margin,
        }
        decomposition_df = (
            _with_effects(examples_df, effects_df)
            .join(levels_df, "hospital_id")
            .select(
                *DECOMPOSITION.key,
                "is_holdout",
                "actual",
                "level",
                *_EFFECT_TERMS,
                *[
                    greatest(value, lit(0.0)).alias(name)
                    for name, value in forecast_cols.items()
                ],
            )
        )
        decomposition_df = txn.replace(DECOMPOSITION, decomposition_df)
        metrics_df = (
            decomposition_df.filter("is_holdout")
            .groupBy("hospital_id")
            .agg(*accuracy_metrics())
        )
        txn.replace(LEVELS, levels_df.join(metrics_df, "hospital_id"))
    return decomposition_df


def _has_valid_temperature() -> Column:
    """True if the temperature is in range. Other hours are scored but not used to fit effects."""
    return col("temp_c").between(*VALID_TEMP_RANGE_C)


def _fit_effects(train_df: DataFrame) -> DataFrame:
    """Fit (effect, term, coefficient) rows, approximating each hospital's level by its mean."""
    means_df = train_df.groupBy("hospital_id").agg(avg("actual").alias("level"))
    hourly_df = (
        train_df.join(means_df, "hospital_id")
        .filter(_has_valid_temperature() & (col("level") > 0))
        .groupBy("ts", "hour_number", "is_winter", "temp_c")
        .agg(
            expr("sqrt(sum(level * level)) AS weight"),
            expr("sum(level * actual) AS pull"),
        )
        .withColumns(
            {"has_year": train_df.agg(bool_or("has_year")).scalar(), "network": lit("")}
        )
    )
    features = {"weight": 0.0}
    for effect, term in _TERM_KEYS:
        sql, penalty = _EFFECT_TERMS[effect][term]
        condition = "has_year" if effect == "yearly" else "true"
        features[f"IF({condition}, weight * double({sql}), 0)"] = penalty
    fitted_df = fit_ridge(hourly_df, ["network"], features, "pull / weight")
    # The intercept is absorbed into the levels, so divide the effect coefficients by it.
    stack_args = ", ".join(
        f"'{effect}', '{term}', zeroifnull(try_divide(coefficients[{n}], coefficients[0]))"
        for n, (effect, term) in enumerate(_TERM_KEYS, 1)
    )
    return fitted_df.selectExpr(
        f"stack({len(_TERM_KEYS)}, {stack_args}) AS (effect, term, coefficient)"
    )


def _with_effects(df: DataFrame, effects_df: DataFrame) -> DataFrame:
    """Add one column per effect and the combined multiplier ``factor`` (one plus their sum)."""
    coefficients = {
        (effect, term): coefficient
        for effect, term, coefficient in effects_df.collect()
    }

    def build_effect_column(effect: str) -> Column:
        terms = _EFFECT_TERMS[effect].items()
        parts = [
            f"{coefficients.get((effect, term), 0.0)!r}D * double({sql})"
            for term, (sql, _) in terms
        ]
        return expr(" + ".join(parts))

    enriched_df = df.withColumns(
        {effect: build_effect_column(effect) for effect in _EFFECT_TERMS}
    )
    return enriched_df.withColumn("factor", expr(" + ".join(["1", *_EFFECT_TERMS])))


def _fit_levels(train_df: DataFrame) -> DataFrame:
    """Fit each hospital's least-squares level and residual standard deviation given the effects."""
    actual = col("actual")
    factor = when(_has_valid_temperature(), col("factor")).otherwise(1.0)
    level = zeroifnull(try_divide(avg(actual * factor), avg(factor * factor)))
    variance = greatest(avg(actual * actual) - level * avg(actual * factor), lit(0.0))
    return train_df.groupBy("hospital_id").agg(
        level.alias("level"), sqrt(variance).alias("residual_sd")
    )
