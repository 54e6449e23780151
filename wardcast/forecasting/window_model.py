"""Gradient-boosted trees that predict next-hour ambulance demand from week-long sliding windows.

Every feature at every time step is an input, so the trees can capture interactions. Windows are
standardised per zone, so all zones share one model.
"""

from __future__ import annotations

import uuid

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    expr,
    lit,
    stddev_pop,
    when,
)

from wardcast.forecasting.ambulance import MIN_EXAMPLES
from wardcast.forecasting.features import (
    SEQUENCE_SCALING,
    SEQUENCE_WINDOWS,
    STEP_FEATURES,
)
from wardcast.forecasting.model import Z_90
from wardcast.forecasting.series import HOLDOUT_PERCENT
from wardcast.functions.measures import accuracy_metrics
from wardcast.operators.series import in_last_percent, ordered_window
from wardcast.session import cached
from wardcast.sources.warehouse import Transaction, Table, TableReader

WINDOW_MODEL = Table("models", "ambulance_window_model", ("zone",))
WINDOW_VALIDATION = Table("models", "ambulance_window_validation", SEQUENCE_WINDOWS.key)

GBT_PARAMS = {
    "maxIter": 15,
    "stepSize": 0.2,
    "maxDepth": 3,
    "maxBins": 16,
    "minInstancesPerNode": 100,
    "seed": 0,
}


def train(txn: Transaction) -> DataFrame:
    """Train on the first 85% of each zone's stored windows and return forecasts for the rest.

    Writes each zone's scaling, validation metrics and model artifact path to ``WINDOW_MODEL``.
    """
    windows_df = txn.read(SEQUENCE_WINDOWS)
    # Compute the split from the key columns only, to avoid sorting the wide window rows.
    is_validation = in_last_percent(
        HOLDOUT_PERCENT, ordered_window(["zone"], "target_ts")
    )
    zones_df = (
        windows_df.select("zone", when(is_validation, col("target_ts")).alias("ts"))
        .groupBy("zone")
        .agg(F.min("ts").alias("validation_start"), count("*").alias("examples"))
        .filter(col("examples") >= MIN_EXAMPLES)
        .join(txn.read(SEQUENCE_SCALING), "zone")
    )
    with cached(zones_df):
        return _fit_and_validate(txn, windows_df, zones_df)


def _fit_and_validate(
    txn: Transaction, windows_df: DataFrame, zones_df: DataFrame
) -> DataFrame:
    examples_df = _join_zones(windows_df, zones_df)
    train_df = examples_df.filter("target_ts < validation_start")
    validation_df = examples_df.filter("target_ts >= validation_start")
    artifact_path = None
    if zones_df.isEmpty():
        predictions_df = validation_df.withColumn("yhat", col("y_mean"))
    else:
        model = GBTRegressor(labelCol="target", **GBT_PARAMS).fit(
            _with_features(train_df)
        )
        artifact_path = f"artifacts/{WINDOW_MODEL.name}/{uuid.uuid4().hex}"
        model.save(txn.folder.path(artifact_path))
        predictions_df = _predict(model, validation_df)

    actual = expr("bigint(round(y_mean + y_sd * target)) AS actual")
    margin = Z_90 * stddev_pop(expr("actual - yhat")).over(Window.partitionBy("zone"))
    bounds = {"yhat_lower": col("yhat") - margin, "yhat_upper": col("yhat") + margin}
    scored_df = predictions_df.select(
        *SEQUENCE_WINDOWS.key, actual, "yhat"
    ).withColumns(bounds)
    scored_df = txn.replace(WINDOW_VALIDATION, scored_df)
    metrics_df = scored_df.groupBy("zone").agg(
        expr("stddev_pop(actual - yhat) AS residual_sd"),
        *accuracy_metrics(),
        lit(artifact_path).cast("string").alias("artifact_path"),
    )
    txn.replace(WINDOW_MODEL, zones_df.join(metrics_df, "zone"))
    return scored_df


def predict(reader: TableReader, windows_df: DataFrame) -> DataFrame:
    """Predict call counts (``yhat``) with the stored model. Windows must use the stored scaling."""
    zones_df = reader.read(WINDOW_MODEL)
    if (first_row := zones_df.first()) is None:
        raise LookupError(f"no zone had enough windows to train {WINDOW_MODEL.name} on")
    model = GBTRegressionModel.load(reader.folder.path(first_row.artifact_path))
    return _predict(model, _join_zones(windows_df, zones_df)).select(
        *SEQUENCE_WINDOWS.key, "yhat"
    )


def _join_zones(windows_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Broadcast-join zone metadata onto the windows, preserving their partitioning.

    Overlapping windows compress so well that Spark would otherwise broadcast them, or shuffle them
    into so few partitions that training leaves most cores idle.
    """
    return windows_df.join(broadcast(zones_df), "zone")


def _with_features(windows_df: DataFrame) -> DataFrame:
    return windows_df.withColumn("features", array_to_vector(concat(*STEP_FEATURES)))


def _predict(model: GBTRegressionModel, windows_df: DataFrame) -> DataFrame:
    predicted_calls = expr("greatest(y_mean + y_sd * prediction, 0D)")
    return model.transform(_with_features(windows_df)).withColumn(
        "yhat", predicted_calls
    )
