"""Forecast each zone's next dispatch count from the past week's demand, weather and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lit,
    row_number,
    stddev,
    stddev_pop,
    when,
    zeroifnull,
)

from wardcast.domain import AMBULANCE_MODEL
from wardcast.forecasting.features import (
    ROLLING_WINDOW_SIZES,
    SCALED_MEASURES,
    standardise,
    safe_stddev,
)
from wardcast.forecasting.model import Z_90, Forecaster, fourier_terms, fit_ridge
from wardcast.forecasting.series import HOLDOUT_PERCENT, HOURS_PER_WEEK, get_zone_demand
from wardcast.functions.calendar import is_weekend
from wardcast.operators.least_squares import as_array, linear_combination
from wardcast.operators.series import (
    in_last_percent,
    ordered_window,
    trailing_mean,
    unbounded_window,
)
from wardcast.plans.marts import HourlyMarts
from wardcast.plans.weather import WEATHER_MEASURES

MIN_EXAMPLES = 20
SCALING_COLUMNS = tuple(
    f"{measure}_{stat}" for measure in SCALED_MEASURES for stat in ("mean", "sd")
)

# Lag features from the week before an example, as (standardised column, lag in rows).
_INPUTS = {
    **{f"lag_{lag}": ("y", lag) for lag in (1, 2, 24, HOURS_PER_WEEK)},
    **{name: (name, 1) for name in ROLLING_WINDOW_SIZES},
    "last_temp": ("temp_c", 1),
    "last_rain": ("precip_mm", 1),
}
_DAILY_TERMS = fourier_terms("hour(ts)", 24, harmonics=2)
# Daily seasonality differs on weekends and scales with the weekly demand level.
_INTERACTIONS = [
    f"{factor} * {term}"
    for factor in ("weekend", "roll_7d")
    for term in _DAILY_TERMS[:2]
]


class AmbulanceForecaster(Forecaster):
    """Per-zone ridge regression on measures standardised using only that zone's training data.

    Weather data reaches the marts unvalidated, so readings are clipped to ``weather_limit``
    standard deviations.
    """

    name = AMBULANCE_MODEL
    target = "dispatch_count"

    def __init__(self, weather_limit: float = 5.0):
        clip_template = f"least(greatest({{}}, {-weather_limit}D), {weather_limit}D)"
        lag_terms = [
            clip_template.format(name) if source in WEATHER_MEASURES else name
            for name, (source, _) in _INPUTS.items()
        ]
        penalised_terms = [*lag_terms, "weekend", *_DAILY_TERMS, *_INTERACTIONS]
        self.features = {"1": 0.0, **dict.fromkeys(penalised_terms, 30.0)}

    def examples(
        self, marts: HourlyMarts, weather: DataFrame | None = None
    ) -> DataFrame:
        return self._examples(
            marts,
            in_last_percent(
                HOLDOUT_PERCENT, ordered_window(["entity"]), HOURS_PER_WEEK
            ),
        )

    def history(
        self, marts: HourlyMarts, weather: DataFrame | None = None
    ) -> DataFrame:
        # Scaling statistics come from the first two weeks, which precede any forecast. The horizon
        # is one hour, so all earlier hours are known at prediction time.
        after_two_weeks = (
            row_number().over(ordered_window(["entity"])) > 2 * HOURS_PER_WEEK
        )
        terms = expr(as_array(self.features))
        history_cols = {
            "is_observed": lit(True),
            "terms": terms,
            "expected_terms": terms,
        }
        return self._examples(marts, after_two_weeks).withColumns(history_cols)

    def _examples(self, marts: HourlyMarts, is_holdout: Column) -> DataFrame:
        window = ordered_window(["entity"])
        point_count = count("*").over(unbounded_window(window))
        split_cols = {
            "actual": col("y"),
            "is_holdout": is_holdout,
            "_points": point_count,
        }
        scaling_cols = {}
        for measure in SCALED_MEASURES:
            train_value = when(~col("is_holdout"), col(measure))
            scaling_cols[f"{measure}_mean"] = zeroifnull(
                avg(train_value).over(unbounded_window(window))
            )
            scaling_cols[f"{measure}_sd"] = safe_stddev(
                stddev(train_value).over(unbounded_window(window))
            )
        rolling_means = {
            name: trailing_mean("y", size, window)
            for name, size in ROLLING_WINDOW_SIZES.items()
        }
        lag_cols = [
            F.lag(*lag_spec).over(window).alias(name)
            for name, lag_spec in _INPUTS.items()
        ]
        return (
            get_zone_demand(marts.zone_hours())
            .withColumnRenamed("zone", "entity")
            .withColumns(split_cols)
            .filter(col("_points") >= HOURS_PER_WEEK + MIN_EXAMPLES)
            .withColumns(scaling_cols)
            .withColumns({measure: standardise(measure) for measure in SCALED_MEASURES})
            .withColumns(rolling_means)
            .select(
                "entity", "ts", "actual", "is_holdout", "y", *SCALING_COLUMNS, *lag_cols
            )
            .filter(f"lag_{HOURS_PER_WEEK} IS NOT NULL")
            .withColumn("weekend", is_weekend("ts").cast("double"))
        )

    def fit(self, training_df: DataFrame) -> DataFrame:
        return fit_ridge(training_df, ["entity", *SCALING_COLUMNS], self.features, "y")

    def score(self, models_df: DataFrame, holdout_df: DataFrame) -> DataFrame:
        forecasts_df = holdout_df.join(
            models_df.select("entity", "coefficients"), "entity"
        ).selectExpr(
            "entity",
            "ts",
            "actual",
            f"greatest(y_mean + y_sd * ({linear_combination(self.features)}), 0) AS yhat",
        )
        yhat = col("yhat")
        margin = Z_90 * stddev_pop(col("actual") - yhat).over(
            Window.partitionBy("entity")
        )
        return forecasts_df.withColumns(
            {"yhat_lower": yhat - margin, "yhat_upper": yhat + margin}
        )
