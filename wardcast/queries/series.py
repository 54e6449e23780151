"""Queries for training time series and their derived features."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wardcast.forecasting import features, series
from wardcast.plans import dimensions, staging, weather
from wardcast.queries.context import (
    FEEDS_START,
    REPORTING_TIME,
    create_live_marts,
    create_warehouse,
)
from wardcast.sources.feeds import Feeds


def occupancy_training_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network-wide hourly occupancy with temperature."""
    marts = create_live_marts(spark, data_dir)
    return series.network_occupancy(marts.occupancy(), marts.zone_hours())


def emergency_training_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network-wide hourly ER wait times, ambulance demand and weather."""
    marts = create_live_marts(spark, data_dir)
    return series.network_emergencies(marts.er_waits(), marts.zone_hours())


def features_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build rolling mean, lag and calendar features for each ward's occupancy."""
    return features.build_occupancy_features(
        create_live_marts(spark, data_dir).occupancy()
    )


def features_er_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build rolling mean, lag and calendar features for each hospital's hourly ER wait time."""
    return features.build_wait_features(create_live_marts(spark, data_dir).er_waits())


def features_ambulance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build rolling mean, lag, calendar and weather features for each zone's hourly demand."""
    return features.build_ambulance_features(
        create_live_marts(spark, data_dir).zone_hours()
    )


def fill_er_wait_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly ER wait times per hospital, interpolating up to three hours of each gap."""
    return series.interpolate_waits(create_live_marts(spark, data_dir).er_waits())


def fill_weather_hours(
    spark: SparkSession,
    data_dir: str,
    start: datetime = FEEDS_START,
    end: datetime = REPORTING_TIME,
) -> DataFrame:
    """Return hourly weather from ``start`` to ``end`` inclusive, forward-filling missing values."""
    hours_df = dimensions.hours(spark, start, end + timedelta(hours=1))
    return weather.get_hourly_weather(hours_df, Feeds(spark, data_dir).read("weather"))


def dispatch_weather_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each ambulance dispatch with the network-wide weather for its hour."""
    feeds = Feeds(spark, data_dir)
    dispatches_df = staging.calls(feeds.read("dispatches")).select(
        "source_record_id", "dispatch_ts", "zone", "response_minutes"
    )
    return weather.with_weather(
        dispatches_df, "dispatch_ts", feeds.read("weather"), "source_record_id"
    )


def ambulance_sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one-week input windows per zone and return each window's target and checksum."""
    with create_warehouse(spark).change() as txn:
        windows_df = features.store_sequence_windows(
            txn, create_live_marts(spark, data_dir).zone_hours()
        )
    return windows_df.drop(*features.STEP_FEATURES)


def holdout_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the train/holdout split of each zone's demand series under all three schemes."""
    return series.summarise_holdouts(
        series.get_zone_demand(create_live_marts(spark, data_dir).zone_hours())
    )
