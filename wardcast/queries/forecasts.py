"""Queries for model training and selection, and for publishing and monitoring forecasts."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardcast.forecasting import (
    arima,
    backtest,
    early_stopping,
    features,
    jobs,
    monitoring,
    registry,
    seasonal_effects,
    selection,
    window_model,
)
from wardcast.forecasting.model import Forecaster
from wardcast.forecasting.series import NetworkMarts, compute_recent_means
from wardcast.plans.mart_build import store_hourly_marts
from wardcast.plans.marts import HourlyMarts, StoredMarts
from wardcast.queries.context import REPORTING_TIME, create_live_marts, create_warehouse
from wardcast.session import cached, run_in_parallel, union_all
from wardcast.sources.feeds import Feeds
from wardcast.sources.warehouse import Warehouse

_FORECAST_COLUMNS = ("yhat", "yhat_lower", "yhat_upper")


def _holdout(
    spark: SparkSession,
    data_dir: str,
    forecaster: Forecaster,
    entity_column: str,
    weather: DataFrame | None = None,
) -> DataFrame:
    warehouse = create_warehouse(spark)
    with warehouse.change() as txn:
        jobs.train(
            txn, forecaster, create_live_marts(spark, data_dir), weather, REPORTING_TIME
        )
    holdout = warehouse.read(forecaster.holdout_table)
    return holdout.select(
        col("entity").alias(entity_column), "ts", "actual", *_FORECAST_COLUMNS
    )


def forecast_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an occupancy model per hospital and return holdout forecasts for the last two weeks."""
    weather = Feeds(spark, data_dir).read("weather")
    return _holdout(spark, data_dir, jobs.OCCUPANCY, "hospital_id", weather)


def forecast_er_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a wait model per hospital and return holdout forecasts for the last 168 points."""
    return _holdout(spark, data_dir, jobs.WAITS, "hospital_id")


def forecast_ambulance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a demand model per zone and return next-hour forecasts on the validation set."""
    return _holdout(spark, data_dir, jobs.AMBULANCE, "zone")


def ambulance_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one demand model across all zones and return the validation loss per epoch."""
    with create_warehouse(spark).change() as txn:
        return early_stopping.train_shared_model(
            txn, create_live_marts(spark, data_dir)
        )


def ambulance_window_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees on full one-week windows and return their validation forecasts."""
    with create_warehouse(spark).change() as txn:
        features.store_sequence_windows(
            txn, create_live_marts(spark, data_dir).zone_hours()
        )
        return window_model.train(txn)


def er_wait_seasonal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a 24-hour lag baseline for each hospital's ER wait times."""
    return selection.fit_seasonal_baseline(
        create_live_marts(spark, data_dir).er_waits()
    )


def er_wait_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best autoregressive orders for each hospital's ER wait times."""
    with create_warehouse(spark).change() as txn:
        selected_orders = selection.select_ar_orders(
            txn, create_live_marts(spark, data_dir).er_waits()
        )
    return selected_orders.drop("coefficients")


def er_wait_differencing_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unit root tests and the resulting seasonal ARIMA orders for each hospital's waits."""
    with create_warehouse(spark).change() as txn:
        selected_orders = selection.select_arima_orders(
            txn, create_live_marts(spark, data_dir).er_waits()
        )
    return selected_orders.drop("coefficients")


def forecast_er_wait_chosen_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each hospital's last 168 hourly waits with its selected seasonal ARIMA orders."""
    hourly_waits = (
        create_live_marts(spark, data_dir).wait_hours().drop("p90_wait_minutes")
    )
    with create_warehouse(spark).change() as txn, cached(hourly_waits):
        selection.select_arima_orders(txn, hourly_waits)
        return arima.train(txn, hourly_waits)


def occupancy_seasonal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose hourly occupancy into a hospital level and multiplicative network-wide effects."""
    weather = Feeds(spark, data_dir).read("weather")
    with create_warehouse(spark).change() as txn:
        return seasonal_effects.train(txn, create_live_marts(spark, data_dir), weather)


def occupancy_30_day_outlook(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Forecast hourly occupancy per ward for the next 30 days."""
    marts = create_live_marts(spark, data_dir)
    weather = Feeds(spark, data_dir).read("weather")
    outlook = jobs.publish_outlook(marts, weather, create_warehouse(spark), as_of)
    return outlook.select(
        "hospital_id", "department_id", "forecast_ts", *_FORECAST_COLUMNS
    )


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register model versions in training order and return their promoted and active flags."""
    warehouse = create_warehouse(spark)
    with warehouse.change() as txn:
        registry.register(txn, Feeds(spark, data_dir).read("model_versions"))
    return registry.get_model_versions(warehouse).select(
        "model_id",
        *registry.REGISTRY.key,
        "mape",
        "champion_mape",
        "promoted",
        "is_active",
    )


def retrain_all_models(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Retrain all models against the current champions and return metrics and promotion flags."""
    feeds = Feeds(spark, data_dir)
    return _retrain_models(feeds, create_live_marts(spark, data_dir), as_of).drop(
        "train_rows"
    )


def retrain_network_models(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Retrain the three models on the network-wide series, under the entity ALL."""
    return _retrain_models(
        Feeds(spark, data_dir), NetworkMarts(create_live_marts(spark, data_dir)), as_of
    )


def _create_warehouse_with_registry(feeds: Feeds) -> Warehouse:
    warehouse = create_warehouse(feeds.spark)
    with warehouse.change() as txn:
        registry.register(txn, feeds.read("model_versions"))
    return warehouse


def _retrain_models(feeds: Feeds, marts: HourlyMarts, as_of: datetime) -> DataFrame:
    results = jobs.retrain(
        marts, feeds.read("weather"), _create_warehouse_with_registry(feeds), as_of
    )
    metric_columns = (
        "holdout_rows",
        "mean_actual",
        "champion_mape",
        "rmse",
        "mape",
        "pi_coverage",
    )
    return results.select(
        *registry.REGISTRY.key, "train_rows", *metric_columns, "promoted"
    )


def publish_network_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORTING_TIME,
    horizon_hours: int = jobs.HORIZON_HOURS,
) -> DataFrame:
    """Retrain and promote network models, then return published forecasts with recent means."""
    feeds = Feeds(spark, data_dir)
    marts = create_live_marts(spark, data_dir)
    warehouse = _create_warehouse_with_registry(feeds)
    with warehouse.change() as txn:
        txn.append(jobs.PREDICTIONS, feeds.read("forecast_predictions"))
    jobs.retrain(
        NetworkMarts(marts),
        feeds.read("weather"),
        warehouse,
        as_of,
        promote_always=True,
    )
    forecasts = jobs.publish_forecasts(warehouse, as_of, horizon_hours)
    return forecasts.join(compute_recent_means(marts), "model_name").select(
        "model_name",
        "entity",
        "forecast_ts",
        "target",
        "predicted_at",
        "recent_mean",
        *_FORECAST_COLUMNS,
    )


def hourly_forecast_cycle(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Retrain and promote models, run one hourly forecast cycle, and return its predictions."""
    feeds = Feeds(spark, data_dir)
    warehouse = create_warehouse(spark)
    marts = StoredMarts(warehouse)
    weather = feeds.read("weather")
    with warehouse.change() as txn:
        store_hourly_marts(txn, create_live_marts(spark, data_dir).staging)
        txn.append(jobs.PREDICTIONS, feeds.read("forecast_predictions"))
    # Backdate by one minute so that a retrain during the cycle gets a distinct model version.
    jobs.retrain(
        marts,
        weather,
        warehouse,
        as_of - timedelta(minutes=1),
        forecasters=(jobs.OCCUPANCY, jobs.WAITS),
        promote_always=True,
    )
    cycle = jobs.run_forecast_cycle(marts, weather, warehouse, as_of)
    retrain_triggered = lit(bool(cycle.drifting)).alias("retrain_triggered")
    return cycle.predictions.select(
        "model_name",
        "entity",
        "forecast_ts",
        "target",
        "predicted_at",
        retrain_triggered,
        *_FORECAST_COLUMNS,
    )


def forecast_accuracy(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Compute the error and interval coverage of published forecasts per model and entity."""
    predictions = Feeds(spark, data_dir).read("forecast_predictions")
    return monitoring.compute_accuracy(
        create_live_marts(spark, data_dir), predictions, as_of
    )


def forecast_accuracy_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute occupancy forecast error by lead time."""
    predictions = Feeds(spark, data_dir).read("forecast_predictions")
    return monitoring.compute_accuracy_by_lead_time(
        create_live_marts(spark, data_dir).occupancy(), predictions
    )


def forecast_drift_check(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Flag models whose error over the last seven days exceeds the drift threshold."""
    predictions = Feeds(spark, data_dir).read("forecast_predictions")
    return monitoring.detect_drift(
        create_live_marts(spark, data_dir), predictions, as_of
    )


def drift_policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the retraining policies and compare their training cost and forecast error."""
    marts = create_live_marts(spark, data_dir)
    weather = Feeds(spark, data_dir).read("weather")
    with create_warehouse(spark).change() as txn:
        replay = partial(backtest.replay_policies, txn, marts=marts, weather=weather)
        daily_results = run_in_parallel(
            spark, [partial(replay, forecaster) for forecaster in jobs.FORECASTERS]
        )
    return backtest.compare_policies(union_all(daily_results), jobs.FORECASTERS)
