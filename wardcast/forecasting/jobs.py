"""Forecasting jobs: train and register models, publish predictions and retrain on drift."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit, xxhash64

from wardcast.forecasting import monitoring, registry
from wardcast.forecasting.ambulance import AmbulanceForecaster
from wardcast.forecasting.model import Forecaster, HorizonForecaster
from wardcast.forecasting.occupancy import OccupancyForecaster
from wardcast.forecasting.waits import WaitForecaster
from wardcast.functions.clock import timestamp_lit
from wardcast.functions.measures import accuracy_metrics
from wardcast.functions.payloads import to_payload
from wardcast.operators.merge import insert_new
from wardcast.plans.marts import NETWORK, HourlyMarts, Marts
from wardcast.session import cached, run_in_parallel, union_all
from wardcast.sources.warehouse import Transaction, Table, Warehouse

log = logging.getLogger(__name__)

PREDICTIONS = Table(
    "ops",
    "forecast_predictions",
    ("model_name", "entity", "forecast_ts", "predicted_at"),
    "forecast_ts",
)

OCCUPANCY = OccupancyForecaster()
WAITS = WaitForecaster()
AMBULANCE = AmbulanceForecaster()
FORECASTERS = (OCCUPANCY, WAITS, AMBULANCE)

# Entity names for network-wide forecasts. Network waits cover all emergency departments.
NETWORK_ENTITIES = {OCCUPANCY.name: NETWORK, WAITS.name: "ED"}

HORIZON_HOURS = 24
OUTLOOK_HOURS = 30 * 24
OUTLOOK_MODEL = "ward_occupancy_outlook"


class ForecastCycleResult(NamedTuple):
    """An hourly cycle's predictions and the names of the models retrained due to drift."""

    predictions: DataFrame
    drifting: list[str]


def train(
    txn: Transaction,
    forecaster: Forecaster,
    marts: HourlyMarts,
    weather: DataFrame | None,
    run_time: datetime,
) -> DataFrame:
    """Train and store a new version of every entity's model, along with its holdout predictions.

    Returns the inserted models with their holdout metrics.
    """
    version = lit(f"{run_time:%Y%m%d%H%M}")
    with (
        cached(forecaster.examples(marts, weather)) as examples,
        cached(forecaster.fit(examples.filter("NOT is_holdout"))) as eval_models,
    ):
        scored = forecaster.score(eval_models, examples.filter("is_holdout"))
        holdout = insert_new(
            txn, forecaster.holdout_table, scored.withColumn("model_version", version)
        )
        metrics = holdout.groupBy("entity", "model_version").agg(
            lit(forecaster.name).alias("model_name"),
            count("*").alias("holdout_rows"),
            avg("actual").alias("mean_actual"),
            *accuracy_metrics(),
        )
        final_models = (
            forecaster.fit(examples) if forecaster.refits_on_holdout else eval_models
        )
        train_counts = examples.groupBy("entity").agg(
            expr("count_if(NOT is_holdout) AS train_rows")
        )
        models_with_metrics = final_models.join(metrics, "entity").join(
            train_counts, "entity"
        )
        return insert_new(txn, forecaster.model_table, models_with_metrics)


def retrain(
    marts: HourlyMarts,
    weather: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    *,
    forecasters: Sequence[Forecaster] = FORECASTERS,
    promote_always: bool = False,
) -> DataFrame:
    """Train and register every entity's model, promoting those that beat their champion.

    Returns the new versions with their metrics and promotion status.
    """
    version_keys = list(registry.REGISTRY.key)

    def train_challengers(txn: Transaction, forecaster: Forecaster) -> DataFrame:
        return train(txn, forecaster, marts, weather, run_time).select(
            *version_keys,
            "train_rows",
            "holdout_rows",
            "mean_actual",
            "rmse",
            "pi_coverage",
            xxhash64(*version_keys).alias("model_id"),
            timestamp_lit(run_time).alias("trained_at"),
            to_payload("rmse", "mape", "pi_coverage").alias("metrics"),
            lit(forecaster.model_table.path).alias("artifact_path"),
        )

    with warehouse.change() as txn:
        training_jobs = [
            partial(train_challengers, txn, forecaster) for forecaster in forecasters
        ]
        challengers = union_all(run_in_parallel(txn.spark, training_jobs))
        registered = registry.register(txn, challengers, promote_always)
    return challengers.join(
        registered.select(*version_keys, "mape", "champion_mape", "promoted"),
        version_keys,
    )


def publish_forecasts(
    warehouse: Warehouse, run_time: datetime, horizon_hours: int = HORIZON_HOURS
) -> DataFrame:
    """Store and return the forecasts of all active models, including network-wide forecasts.

    The ambulance model is excluded because it needs each hour's calls to forecast the next.
    """

    def predict(forecaster: HorizonForecaster) -> DataFrame:
        models = registry.get_active_parameters(warehouse, forecaster.model_table)
        forecasts = forecaster.predict(
            models, _truncate_to_hour(run_time), horizon_hours
        )
        relabelled = forecasts.replace(
            NETWORK, NETWORK_ENTITIES[forecaster.name], "entity"
        )
        return _as_predictions(relabelled, forecaster.name, forecaster.target, run_time)

    trained = [
        forecaster
        for forecaster in (OCCUPANCY, WAITS)
        if warehouse.has(forecaster.model_table)
    ]
    if not trained:
        raise LookupError(f"{warehouse.folder.location} has no models; retrain first")
    predictions = union_all(map(predict, trained))
    with warehouse.change() as txn:
        insert_new(txn, PREDICTIONS, predictions)
    return predictions


def run_forecast_cycle(
    marts: Marts,
    weather: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    horizon_hours: int = HORIZON_HOURS,
) -> ForecastCycleResult:
    """Run the hourly job: publish the active models' forecasts, then retrain drifting models."""
    predictions = publish_forecasts(warehouse, run_time, horizon_hours)
    flagged = monitoring.detect_drift(
        marts, warehouse.read(PREDICTIONS), run_time
    ).filter("needs_retrain")
    drifting = sorted(row.model_name for row in flagged.collect())
    if drifting:
        log.info("retraining drifting models: %s", ", ".join(drifting))
        to_retrain = [
            forecaster for forecaster in FORECASTERS if forecaster.name in drifting
        ]
        retrain(marts, weather, warehouse, run_time, forecasters=to_retrain)
    return ForecastCycleResult(predictions, drifting)


def publish_outlook(
    marts: HourlyMarts,
    weather: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    horizon_hours: int = OUTLOOK_HOURS,
) -> DataFrame:
    """Write a long-range occupancy forecast per ward to the predictions table and read it back."""
    start = _truncate_to_hour(run_time)
    models = OCCUPANCY.ward_models(marts.occupancy(), weather, before=start)
    forecasts = OCCUPANCY.predict(models, start, horizon_hours)
    with warehouse.change() as txn:
        outlook = _as_predictions(forecasts, OUTLOOK_MODEL, OCCUPANCY.target, run_time)
        insert_new(txn, PREDICTIONS, outlook)
    is_current_run = (col("model_name") == OUTLOOK_MODEL) & (
        col("predicted_at") == timestamp_lit(run_time)
    )
    return (
        warehouse.read(PREDICTIONS)
        .filter(is_current_run)
        .selectExpr("*", "substring_index(entity, '/', -1) AS department_id")
        .selectExpr(
            "*",
            "left(entity, length(entity) - length(department_id) - 1) AS hospital_id",
        )
    )


def _truncate_to_hour(timestamp: datetime) -> datetime:
    return timestamp.replace(minute=0, second=0, microsecond=0)


def _as_predictions(
    forecasts: DataFrame, model_name: str, target: str, run_time: datetime
) -> DataFrame:
    """Convert forecasts to the predictions table schema."""
    predictions = forecasts.select(
        lit(model_name).alias("model_name"),
        lit(target).alias("target"),
        "entity",
        col("ts").alias("forecast_ts"),
        timestamp_lit(run_time).alias("predicted_at"),
        "yhat",
        "yhat_lower",
        "yhat_upper",
    )
    return predictions.select(xxhash64(*PREDICTIONS.key).alias("prediction_id"), "*")
