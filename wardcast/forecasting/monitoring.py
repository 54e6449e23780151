"""Accuracy monitoring and drift detection for published forecasts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, floor, lit, when

from wardcast.domain import (
    AMBULANCE_MODEL,
    DRIFT_MAPE_THRESHOLD,
    OCCUPANCY_MODEL,
    ROUNDING_TOLERANCE,
    WAIT_MODEL,
)
from wardcast.functions.clock import hours_between, timestamp_lit, since
from wardcast.functions.measures import accuracy_metrics, percentage_error
from wardcast.operators.joins import salted_join
from wardcast.plans.marts import (
    Marts,
    in_forecast_period,
    get_latest_predictions,
    occupancy_actuals,
)
from wardcast.session import union_all

DRIFT_WINDOW = timedelta(days=7)


def join_forecasts_to_actuals(
    marts: Marts, predictions: DataFrame, as_of: datetime
) -> DataFrame:
    """Join the latest forecast for each past hour to its ``actual``.

    A missing mart row means zero calls for a zone. For a hospital, the actual is unknown, so the
    forecast is dropped.
    """
    past_forecasts = predictions.filter(col("forecast_ts") < timestamp_lit(as_of))

    def get_hourly_actuals(
        mart: DataFrame, entity_col: str, actual_col: str
    ) -> DataFrame:
        return mart.filter(
            in_forecast_period("hour_bucket", past_forecasts)
        ).selectExpr(
            f"{entity_col} AS entity",
            "hour_bucket AS forecast_ts",
            f"double({actual_col}) AS actual",
        )

    actuals_by_model = {
        OCCUPANCY_MODEL: occupancy_actuals(marts.occupancy(), past_forecasts),
        WAIT_MODEL: get_hourly_actuals(
            marts.wait_hours(), "hospital_id", "avg_wait_minutes"
        ),
        AMBULANCE_MODEL: get_hourly_actuals(
            marts.zone_hours(), "zone", "dispatch_count"
        ),
    }
    actuals = union_all(
        df.withColumn("model_name", lit(name)) for name, df in actuals_by_model.items()
    )
    default_actual = when(col("model_name") == AMBULANCE_MODEL, 0.0)
    return (
        get_latest_predictions(past_forecasts)
        .join(actuals, ["model_name", "entity", "forecast_ts"], "left")
        .withColumn("actual", coalesce("actual", default_actual))
        .filter("actual IS NOT NULL")
    )


def compute_accuracy(
    marts: Marts, predictions: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute error metrics and prediction interval coverage per model and entity."""
    return (
        join_forecasts_to_actuals(marts, predictions, as_of)
        .groupBy("model_name", "entity")
        .agg(count("*").alias("pair_count"), *accuracy_metrics(ROUNDING_TOLERANCE))
    )


def compute_accuracy_by_lead_time(
    occupancy: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Compute the accuracy of all published occupancy forecasts by lead time in whole hours."""
    forecasts = predictions.filter(col("model_name") == OCCUPANCY_MODEL)
    actuals = occupancy_actuals(occupancy, forecasts)
    pairs = salted_join(
        forecasts, actuals, ["entity", "forecast_ts"], "inner", spread_by="predicted_at"
    )
    lead_hours = floor(hours_between(col("predicted_at"), col("forecast_ts"))).cast(
        "int"
    )
    return pairs.groupBy(lead_hours.alias("lead_hours")).agg(
        count("*").alias("pair_count"), *accuracy_metrics(ROUNDING_TOLERANCE)
    )


def detect_drift(
    marts: Marts,
    predictions: DataFrame,
    as_of: datetime,
    window: timedelta = DRIFT_WINDOW,
) -> DataFrame:
    """Return each model's rolling MAPE across all entities, with a ``needs_retrain`` flag."""
    recent_predictions = predictions.filter(since("forecast_ts", as_of - window))
    return (
        join_forecasts_to_actuals(
            marts.since(as_of - window), recent_predictions, as_of
        )
        .filter("actual != 0")
        .groupBy("model_name")
        .agg(
            count("*").alias("pair_count"),
            avg(percentage_error()).alias("rolling_mape"),
        )
        .withColumn("needs_retrain", col("rolling_mape") > DRIFT_MAPE_THRESHOLD)
    )
