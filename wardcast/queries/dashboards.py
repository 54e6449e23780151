"""Dashboard charts and alerts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardcast.plans import alerts, dashboards, marts
from wardcast.queries.context import REPORTING_TIME, create_live_marts
from wardcast.sources.feeds import Feeds


def chart_occupancy_by_department(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return mean occupancy per department over the last 24 hours."""
    return dashboards.occupancy_by_department(
        create_live_marts(spark, data_dir).occupancy(), as_of
    )


def chart_forecast_overlay(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return hourly actual and forecast occupancy, starting a week before ``as_of``."""
    return dashboards.forecast_overlay(
        create_live_marts(spark, data_dir).forecast_vs_actual(), as_of
    )


def chart_staff_shortage_heatmap(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return patients per staff member by weekday and hour over the last four weeks."""
    return dashboards.staff_shortage_heatmap(
        create_live_marts(spark, data_dir).occupancy(), as_of
    )


def chart_capacity_alert_panel(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the top 50 snapshots by occupancy with a capacity alert in the last 24 hours."""
    return dashboards.capacity_alert_panel(
        create_live_marts(spark, data_dir).occupancy(), as_of
    )


def chart_er_arrivals(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Count emergency arrivals across the network in the last 24 hours."""
    visits = create_live_marts(spark, data_dir).staging.visits(as_of - dashboards.DAY)
    return dashboards.er_arrivals(marts.hourly_waits(visits), as_of, dashboards.DAY)


def chart_wait_vs_rolling_average(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the network-wide hourly wait and its 7-day rolling average for the last 30 days."""
    return dashboards.wait_vs_rolling_average(
        create_live_marts(spark, data_dir).er_waits(), as_of
    )


def chart_ambulance_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Count ambulance calls per zone and hour over the last week."""
    calls = create_live_marts(spark, data_dir).staging.calls(as_of - dashboards.WEEK)
    return dashboards.ambulance_activity(
        marts.ambulance_zone_hour(calls), as_of, dashboards.WEEK
    )


def chart_predicted_surge(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the maximum upper bound of the occupancy forecasts for the next 24 hours."""
    predictions = Feeds(spark, data_dir).read("forecast_predictions")
    return dashboards.predicted_surge(predictions, as_of)


def chart_demand_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return forecast demand per entity for every future hour."""
    predictions = Feeds(spark, data_dir).read("forecast_predictions")
    return dashboards.demand_forecast(predictions, as_of)


def chart_seasonal_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean occupancy by month and department."""
    return dashboards.seasonal_capacity(create_live_marts(spark, data_dir).occupancy())


def chart_efficiency_score(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return mean occupancy over the last 12 months, penalised for overloaded hours."""
    return dashboards.efficiency_score(
        create_live_marts(spark, data_dir).occupancy(), as_of
    )


def chart_admissions_by_chapter(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Count monthly admissions per diagnosis chapter."""
    monthly_admissions = create_live_marts(
        spark, data_dir, as_of
    ).admissions_by_diagnosis()
    return dashboards.admissions_by_chapter(monthly_admissions)


def alert_sweep(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Evaluate the six operational alerts and report which of them fire."""
    predictions = Feeds(spark, data_dir).read("forecast_predictions")
    return alerts.evaluate_alerts(
        create_live_marts(spark, data_dir), predictions, as_of
    )


def capacity_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the times at which each hospital would have triggered the capacity alerts."""
    return alerts.capacity_history(create_live_marts(spark, data_dir).occupancy())


def er_spike_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which each hospital's wait time spiked above its rolling average."""
    return alerts.wait_spike_alert_history(
        create_live_marts(spark, data_dir).er_waits()
    )


def response_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones and times for which the ambulance response alert would have fired."""
    return alerts.response_history(create_live_marts(spark, data_dir).zone_hours())
