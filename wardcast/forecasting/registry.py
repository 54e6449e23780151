"""Model registry: tracks all trained versions and the active version per model and entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, least
from pyspark.sql.types import DoubleType

from wardcast.functions.payloads import parse_object, get_typed_field
from wardcast.operators.dedupe import last_per_key
from wardcast.operators.joins import salted_join
from wardcast.operators.merge import filter_new_rows, upsert
from wardcast.operators.running import running_max
from wardcast.sources.warehouse import Transaction, Table, TableReader

REGISTRY = Table("ops", "model_registry", ("model_name", "entity", "model_version"))
ACTIVE_MODELS = Table("ops", "active_models", ("model_name", "entity"))


def register(
    txn: Transaction, candidates: DataFrame, promote_always: bool = False
) -> DataFrame:
    """Register new model versions in training order and return the inserted rows.

    A version is promoted if its MAPE is strictly below the champion's, or if there is no champion.
    The champion is therefore the best version so far, so a running minimum evaluates all
    candidates at once. ``promote_always`` promotes regardless of MAPE.
    """
    keys = list(ACTIVE_MODELS.key)
    mape = col("mape")
    new_df = filter_new_rows(txn, REGISTRY, candidates).withColumn(
        "mape", get_typed_field(parse_object("metrics", ["mape"]), "mape", DoubleType())
    )
    running_best_df = running_max(
        new_df, {"_best": -mape}, "trained_at", keys=keys, ties=["model_id"]
    )
    champion_mape = -col("_best")
    if txn.has(ACTIVE_MODELS):
        active_df = txn.read(ACTIVE_MODELS).selectExpr(*keys, "mape AS _held")
        running_best_df = salted_join(
            running_best_df, active_df, keys, "left", spread_by="model_id"
        )
        champion_mape = least(champion_mape, "_held")
    evaluated_df = running_best_df.select(
        "model_id",
        *REGISTRY.key,
        "trained_at",
        "metrics",
        "artifact_path",
        "mape",
        champion_mape.alias("champion_mape"),
        (coalesce(mape < champion_mape, mape.isNotNull()) | promote_always).alias(
            "promoted"
        ),
    )
    registered_df = txn.append(REGISTRY, evaluated_df)
    champions_df = last_per_key(
        registered_df.filter("promoted"), keys, "trained_at", "model_id"
    )
    upsert(txn, ACTIVE_MODELS, champions_df.select(*REGISTRY.key, "model_id", "mape"))
    return registered_df


def get_model_versions(reader: TableReader) -> DataFrame:
    """Return the registry, with ``is_active`` marking the active version per model and entity."""
    active_df = reader.read(ACTIVE_MODELS).selectExpr(
        *REGISTRY.key, "model_id", "true AS is_active"
    )
    joined_df = reader.read(REGISTRY).join(
        active_df, [*REGISTRY.key, "model_id"], "left"
    )
    return joined_df.fillna({"is_active": False})


def get_active_parameters(reader: TableReader, model_table: Table) -> DataFrame:
    """Return the rows of ``model_table`` that belong to active versions."""
    return reader.read(model_table).join(
        reader.read(ACTIVE_MODELS), list(REGISTRY.key), "left_semi"
    )
