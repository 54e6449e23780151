"""Bed occupancy model: a constant level plus seasonality, holiday and temperature effects."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    greatest,
    lit,
    when,
)

from wardcast.domain import CALENDAR_END, CALENDAR_START, OCCUPANCY_MODEL
from wardcast.forecasting.model import (
    Z_90,
    HorizonForecaster,
    fourier_terms,
    harmonic_terms,
    fit_ridge,
)
from wardcast.forecasting.series import HOLDOUT_DAYS, HOURS_PER_WEEK
from wardcast.functions.calendar import calendar_fields
from wardcast.functions.clock import (
    explode_hours,
    epoch_hour,
    hour_floor,
    timestamp_lit,
)
from wardcast.operators.least_squares import as_array, linear_combination
from wardcast.operators.series import in_last_days, ordered_window, unbounded_window
from wardcast.plans import dimensions
from wardcast.plans.marts import HourlyMarts
from wardcast.plans.weather import get_hourly_weather

HOURS_PER_YEAR = 365.25 * 24
MIN_TRAINING_POINTS = HOURS_PER_WEEK
MIN_WARD_SNAPSHOTS = 2 * HOURS_PER_WEEK

# The temperature assumed for future hours, and for hours before the first reading.
DEFAULT_TEMP_C = 10.0
# Readings outside this range are treated as invalid.
VALID_TEMP_RANGE_C = (-40.0, 50.0)

_SEASONAL_FEATURES = dict.fromkeys(
    [
        *fourier_terms("hour_number", 24, 8),
        *fourier_terms("hour_number", HOURS_PER_WEEK, 6),
    ],
    3.0,
)
# Penalise higher yearly harmonics more: with only about a year of history they would overfit.
_YEARLY_FEATURES = {
    f"IF(has_year, {term}, 0)": 200.0 * harmonic**2
    for harmonic in range(1, 11)
    for term in harmonic_terms("hour_number", HOURS_PER_YEAR, harmonic)
}


class OccupancyForecaster(HorizonForecaster):
    """Per-hospital ridge regression, evaluated on a holdout of the last two weeks.

    Temperatures are clipped to ``temp_range``.
    """

    name = OCCUPANCY_MODEL
    target = "occupancy_rate"
    yearly_features = frozenset(_YEARLY_FEATURES)

    def __init__(self, temp_range: tuple[float, float] = VALID_TEMP_RANGE_C):
        low, high = temp_range
        scaled_temp = (
            f"(least(greatest(temp_c, {low}D), {high}D) - {DEFAULT_TEMP_C}D) / 10"
        )
        covariates = dict.fromkeys([scaled_temp, "is_holiday", "is_winter"], 3.0)
        self.features = {
            "1": 0.0,
            **_SEASONAL_FEATURES,
            **_YEARLY_FEATURES,
            **covariates,
        }

    def examples(self, marts: HourlyMarts, weather: DataFrame) -> DataFrame:
        window = ordered_window(["entity"])
        rates_df = _compute_hourly_rates(marts.occupancy(), col("hospital_id"), weather)
        split_df = rates_df.withColumn("is_holdout", in_last_days(HOLDOUT_DAYS, window))
        training_count = count_if(~col("is_holdout")).over(unbounded_window(window))
        return _build_examples(split_df, training_count >= MIN_TRAINING_POINTS)

    def history(self, marts: HourlyMarts, weather: DataFrame) -> DataFrame:
        terms = expr(as_array(self.features))
        return (
            _with_features(
                _compute_hourly_rates(marts.occupancy(), col("hospital_id"), weather)
            )
            .withColumns({"has_year": lit(True), "is_observed": lit(True)})
            .withColumns({"terms": terms, "temp_c": lit(DEFAULT_TEMP_C)})
            .withColumn("expected_terms", terms)
        )

    def fit(self, examples: DataFrame) -> DataFrame:
        return fit_ridge(examples, ["entity", "has_year"], self.features, "actual")

    def score(self, models: DataFrame, holdout: DataFrame) -> DataFrame:
        joined_df = holdout.drop("has_year").join(models, "entity")
        return joined_df.select("entity", "ts", "actual", *self._forecast())

    def predict(
        self,
        models: DataFrame,
        start: datetime,
        hours: int,
        temp_c: float = DEFAULT_TEMP_C,
    ) -> DataFrame:
        forecast_ts = explode_hours(
            timestamp_lit(start), timestamp_lit(start + timedelta(hours=hours - 1))
        )
        future_df = models.select(
            "*", forecast_ts.alias("ts"), lit(temp_c).alias("temp_c")
        )
        return _with_features(future_df).select("entity", "ts", *self._forecast())

    def ward_models(
        self, occupancy: DataFrame, weather: DataFrame, before: datetime
    ) -> DataFrame:
        """Fit one model per ``<hospital>/<department>`` on snapshots earlier than ``before``."""
        history_df = occupancy.filter(col("snapshot_ts") < timestamp_lit(before))
        rates_df = _compute_hourly_rates(
            history_df, concat_ws("/", "hospital_id", "department_id"), weather
        )
        snapshot_count = F.sum("snapshots").over(
            unbounded_window(ordered_window(["entity"]))
        )
        train_df = rates_df.withColumn("is_holdout", lit(False))
        return self.fit(_build_examples(train_df, snapshot_count >= MIN_WARD_SNAPSHOTS))

    def _forecast(self) -> list[Column]:
        yhat = expr(linear_combination(self.features))
        margin = Z_90 * col("residual_sd")
        forecast_cols = {
            "yhat": yhat,
            "yhat_lower": yhat - margin,
            "yhat_upper": yhat + margin,
        }
        return [
            greatest(value, lit(0.0)).alias(name)
            for name, value in forecast_cols.items()
        ]


def _compute_hourly_rates(
    occupancy: DataFrame, entity: Column, weather: DataFrame
) -> DataFrame:
    rates_df = occupancy.groupBy(
        entity.alias("entity"), hour_floor("snapshot_ts").alias("ts")
    ).agg(avg("occupancy_rate").alias("actual"), count("*").alias("snapshots"))
    # Safe to broadcast: one row per hour of the four-year calendar, regardless of input size.
    calendar_df = dimensions.hours(occupancy.sparkSession, CALENDAR_START, CALENDAR_END)
    temperature_df = broadcast(
        get_hourly_weather(calendar_df, weather).select("ts", "temp_c")
    )
    return rates_df.join(temperature_df, "ts", "left").fillna(
        {"temp_c": DEFAULT_TEMP_C}
    )


def _build_examples(df: DataFrame, has_enough_history: Column) -> DataFrame:
    """Drop short series, add features, and flag series whose training data spans a full year."""
    train_hour = when(~col("is_holdout"), epoch_hour("ts"))
    window = unbounded_window(ordered_window(["entity"]))
    has_year = (
        F.max(train_hour).over(window) - F.min(train_hour).over(window) >= 365 * 24
    )
    flagged_df = df.withColumns({"has_year": has_year, "_is_kept": has_enough_history})
    return _with_features(flagged_df.filter("_is_kept").drop("_is_kept"))


def _with_features(df: DataFrame) -> DataFrame:
    calendar_cols = calendar_fields("ts", "is_holiday", "is_winter")
    return df.select("*", epoch_hour("ts").alias("hour_number"), *calendar_cols)
