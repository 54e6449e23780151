"""The five marts that dashboards, alerts and forecasts read."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_or,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    percentile,
)

from wardcast.domain import CAPACITY_BREACH_THRESHOLD, DEPARTMENTS, OCCUPANCY_MODEL
from wardcast.functions.calendar import calendar_fields, shift
from wardcast.functions.clock import hour_floor, month_start, since, time_key
from wardcast.functions.measures import percentage_error
from wardcast.operators.dedupe import last_per_key
from wardcast.operators.quantiles import narrow_to_percentile
from wardcast.operators.series import ordered_window, trailing_mean
from wardcast.plans.staging import FeedStaging
from wardcast.sources.warehouse import Table, TableReader

OCCUPANCY = Table(
    "marts",
    "mart_occupancy_hourly",
    ("snapshot_ts", "hospital_id", "department_id"),
    "snapshot_ts",
)
ER_WAITS = Table(
    "marts", "mart_er_wait_rolling", ("hospital_id", "hour_bucket"), "hour_bucket"
)
ZONE_HOURS = Table(
    "marts", "mart_ambulance_zone_hour", ("zone", "hour_bucket"), "hour_bucket"
)
ADMISSIONS_BY_DIAGNOSIS = Table(
    "marts", "mart_admissions_by_diagnosis", ("month_start", "icd10_code")
)
FORECAST_VS_ACTUAL = Table(
    "marts", "mart_forecast_vs_actual", ("entity", "forecast_ts")
)
MARTS = (OCCUPANCY, ER_WAITS, ZONE_HOURS, ADMISSIONS_BY_DIAGNOSIS, FORECAST_VS_ACTUAL)

# Rolling window size: one week of hourly rows. Hours without visits have no row and don't count.
ROLLING_HOURS = 168
# Time needed to fill the rolling window for a hospital with visits in only two hours of each day.
TYPICAL_ROLLING_SPAN = timedelta(weeks=12)
# Quantile reported for the upper tail of wait and response times.
TAIL_QUANTILE = 0.9
# Entity ID for network-wide forecasts.
NETWORK = "ALL"


def is_capacity_alert() -> Column:
    """Flag rows whose ``occupancy_rate`` is at or above the capacity threshold."""
    return (col("occupancy_rate") >= CAPACITY_BREACH_THRESHOLD).alias(
        "is_capacity_alert"
    )


def occupancy_hourly(snapshots_df: DataFrame) -> DataFrame:
    """Return each ward's snapshots with their ratios, calendar fields and capacity flag."""
    department_map_args = [
        lit(value) for dept in DEPARTMENTS for value in (dept.department_id, dept.name)
    ]
    return snapshots_df.select(
        *OCCUPANCY.key,
        time_key("snapshot_ts").cast("int").alias("time_key"),
        "region",
        create_map(*department_map_args)[col("department_id")].alias("department_name"),
        "beds_total",
        "beds_occupied",
        "staff_on_shift",
        "occupancy_rate",
        "patients_per_staff",
        *calendar_fields(
            "snapshot_ts",
            "hour_of_day",
            "day_of_week",
            "season",
            "is_weekend",
            "is_holiday",
        ),
        is_capacity_alert(),
    )


def hourly_waits(visits_df: DataFrame) -> DataFrame:
    """Compute the visit count, mean wait and exact 90th-percentile wait per hospital and hour."""
    agg_exprs = [
        count("*").alias("visit_count"),
        avg("wait_minutes").alias("avg_wait_minutes"),
        percentile("narrowed", TAIL_QUANTILE).alias("p90_wait_minutes"),
    ]
    return _aggregate_hourly(
        visits_df, ER_WAITS, "arrival_ts", "wait_minutes", agg_exprs
    )


def _aggregate_hourly(
    events_df: DataFrame,
    mart: Table,
    ts_col: str,
    measure_col: str,
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Aggregate events by an hourly mart's key.

    ``agg_exprs`` can use the ``narrowed`` column to compute the tail quantile of ``measure_col``.
    """
    with_hour_df = events_df.withColumn("hour_bucket", hour_floor(ts_col))
    narrowed_df = narrow_to_percentile(
        with_hour_df, mart.key, measure_col, TAIL_QUANTILE
    )
    # Events arrive in time order, so grouping by hour first reduces sorting in the aggregation.
    aggregated_df = narrowed_df.groupBy(*reversed(mart.key)).agg(*agg_exprs)
    return aggregated_df.select(*mart.key, *aggregated_df.columns[len(mart.key) :])


def with_rolling_wait(hourly_df: DataFrame) -> DataFrame:
    """Add the rolling average of hourly mean waits over each hospital's last week of rows."""
    window = ordered_window(["hospital_id"], "hour_bucket")
    rolling_avg = trailing_mean("avg_wait_minutes", ROLLING_HOURS, window)
    return hourly_df.withColumn("wait_7d_rolling_avg", rolling_avg)


def er_wait_rolling(visits_df: DataFrame) -> DataFrame:
    """Compute hourly visit and wait metrics per hospital, with the rolling average wait."""
    return with_rolling_wait(hourly_waits(visits_df))


def ambulance_zone_hour(calls: DataFrame) -> DataFrame:
    """Aggregate call counts, response times and weather per zone and hour.

    Precipitation is summed over calls, so it is counted once per call.
    """
    agg_exprs = [
        count("*").alias("dispatch_count"),
        avg("response_minutes").alias("avg_response_minutes"),
        percentile("narrowed", TAIL_QUANTILE).alias("p90_response_minutes"),
        avg(col("temp_c").cast("double")).alias("avg_temp_c"),
        F.sum(col("precip_mm").cast("double")).alias("total_precip_mm"),
    ]
    return _aggregate_hourly(
        calls, ZONE_HOURS, "dispatch_ts", "response_minutes", agg_exprs
    )


def admissions_by_diagnosis(stays_df: DataFrame, diagnoses_df: DataFrame) -> DataFrame:
    """Compute the monthly admission count and mean length of stay per known diagnosis."""
    # Aggregate before joining to avoid skew: even the most common code has one row per month.
    monthly_df = stays_df.groupBy(
        month_start("admit_ts").alias("month_start"), "icd10_code"
    ).agg(count("*").alias("admission_count"), avg("los_hours").alias("avg_los_hours"))
    return monthly_df.join(diagnoses_df, "icd10_code").select(
        "month_start",
        "icd10_code",
        "description",
        "chapter",
        "admission_count",
        "avg_los_hours",
    )


def get_latest_predictions(predictions_df: DataFrame) -> DataFrame:
    """Return the latest prediction for each model, entity and hour."""
    dedupe_keys = ["model_name", "entity", "forecast_ts"]
    return last_per_key(predictions_df, dedupe_keys, "predicted_at", "prediction_id")


def in_forecast_period(ts_col: str, predictions_df: DataFrame) -> Column:
    """Return a predicate that excludes rows before the first forecast hour, to save processing."""
    return col(ts_col) >= predictions_df.agg(F.min("forecast_ts")).scalar()


def occupancy_actuals(occupancy_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    """Compute mean occupancy per timestamp and forecast entity: network, department or hospital."""
    entities = array_distinct(array(lit(NETWORK), "department_id", "hospital_id"))
    return (
        occupancy_df.filter(in_forecast_period("snapshot_ts", predictions_df))
        .select(explode(entities).alias("entity"), "snapshot_ts", "occupancy_rate")
        .groupBy("entity", col("snapshot_ts").alias("forecast_ts"))
        .agg(avg("occupancy_rate").alias("actual"))
    )


def forecast_vs_actual(occupancy_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    """Join the latest occupancy forecast per entity and hour to the actual occupancy rate."""
    forecasts_df = predictions_df.filter(col("model_name") == OCCUPANCY_MODEL)
    return (
        get_latest_predictions(forecasts_df)
        .join(
            occupancy_actuals(occupancy_df, forecasts_df),
            list(FORECAST_VS_ACTUAL.key),
            "left",
        )
        .select(
            *FORECAST_VS_ACTUAL.key,
            "model_name",
            "yhat",
            "yhat_lower",
            "yhat_upper",
            "actual",
        )
        .withColumn("ape", percentage_error())
    )


def staff_ratio_by_shift(occupancy_df: DataFrame) -> DataFrame:
    """Compute mean patients per staff member by date, shift and department, over all hospitals."""
    return occupancy_df.groupBy(
        col("snapshot_ts").cast("date").alias("shift_date"),
        shift("snapshot_ts").alias("shift"),
        "department_id",
    ).agg(avg("patients_per_staff").alias("avg_patients_per_staff"))


class HourlyMarts(Protocol):
    """Interface to the hourly marts used for model training."""

    def occupancy(self) -> DataFrame: ...

    def er_waits(self) -> DataFrame: ...

    def zone_hours(self) -> DataFrame: ...


class Marts(HourlyMarts, Protocol):
    """Interface to all marts, whether materialized or computed on demand."""

    def since(self, start: datetime) -> Marts:
        """Return the same marts, with the hourly ones filtered to rows from ``start`` onward."""

    def wait_hours(self) -> DataFrame:
        """Return the wait mart without its rolling average, which would need earlier hours."""

    def admissions_by_diagnosis(self) -> DataFrame: ...

    def forecast_vs_actual(self) -> DataFrame: ...


@dataclass(frozen=True)
class LiveMarts:
    """Marts defined as lazy queries over the raw feeds. Spark computes only what a caller uses."""

    staging: FeedStaging
    start: datetime | None = None

    def since(self, start: datetime) -> LiveMarts:
        return replace(self, start=start)

    def occupancy(self) -> DataFrame:
        return occupancy_hourly(self.staging.snapshots(self.start))

    def wait_hours(self) -> DataFrame:
        return self._whole_hours(hourly_waits(self.staging.visits(self.start)))

    def er_waits(self) -> DataFrame:
        return self._whole_hours(
            er_wait_rolling(self.staging.visits(self._rolling_start()))
        )

    def zone_hours(self) -> DataFrame:
        return self._whole_hours(ambulance_zone_hour(self.staging.calls(self.start)))

    def admissions_by_diagnosis(self) -> DataFrame:
        return admissions_by_diagnosis(self.staging.stays(), self.staging.diagnoses())

    def forecast_vs_actual(self) -> DataFrame:
        predictions_df = self.staging.feeds.read("forecast_predictions")
        return forecast_vs_actual(self.staging.snapshots(), predictions_df)

    def _whole_hours(self, mart_df: DataFrame) -> DataFrame:
        return (
            mart_df
            if self.start is None
            else mart_df.filter(since("hour_bucket", self.start))
        )

    def _rolling_start(self) -> datetime | None:
        """Return the time to read visits from to fill the rolling window, or None for a full scan.

        With ``start`` set, a full scan is needed only if a hospital has very few visits.
        """
        if self.start is None:
            return None
        scan_start = self.start - TYPICAL_ROLLING_SPAN
        is_in_range = since("hour_bucket", self.start)
        by_hospital = self.since(scan_start).wait_hours().groupBy("hospital_id")
        lacks_history = bool_or(is_in_range) & (
            count_if(~is_in_range) < ROLLING_HOURS - 1
        )
        return (
            scan_start
            if by_hospital.agg(lacks_history.alias("is_short"))
            .filter("is_short")
            .isEmpty()
            else None
        )


@dataclass(frozen=True)
class StoredMarts:
    """Marts materialized by the last build. ``start`` filters the hourly ones to recent rows."""

    tables: TableReader
    start: datetime | None = None

    def since(self, start: datetime) -> StoredMarts:
        return replace(self, start=start)

    def occupancy(self) -> DataFrame:
        return self.tables.read_since(OCCUPANCY, self.start)

    def wait_hours(self) -> DataFrame:
        return self.er_waits().drop("wait_7d_rolling_avg")

    def er_waits(self) -> DataFrame:
        return self.tables.read_since(ER_WAITS, self.start)

    def zone_hours(self) -> DataFrame:
        return self.tables.read_since(ZONE_HOURS, self.start)

    def admissions_by_diagnosis(self) -> DataFrame:
        return self.tables.read(ADMISSIONS_BY_DIAGNOSIS)

    def forecast_vs_actual(self) -> DataFrame:
        return self.tables.read(FORECAST_VS_ACTUAL)
