"""Train one ambulance model for all zones, with early stopping on validation loss.

An epoch is one full-batch gradient step. With a squared error loss, both the gradient and the
validation loss can be computed exactly from the examples' Gram matrices. Spark aggregates those in
a single pass, so the data is read once rather than once per epoch.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from wardcast.forecasting.ambulance import SCALING_COLUMNS, AmbulanceForecaster
from wardcast.operators.least_squares import Factor, solve_per_key
from wardcast.plans.marts import HourlyMarts
from wardcast.session import cached, create_literal_df
from wardcast.sources.warehouse import Transaction, Table

SHARED_MODEL = Table("models", "ambulance_shared", ("entity",))

# Stop at MAX_EPOCHS, or after PATIENCE consecutive epochs that improve by less than MIN_GAIN.
MAX_EPOCHS, PATIENCE, MIN_GAIN = 40, 5, 1e-5

_HISTORY_SCHEMA = """epoch int, train_examples bigint, validation_examples bigint,
    validation_mse double, is_best boolean"""


class Moments(NamedTuple):
    """The Gram matrix and row count of a set of examples, with the target as the last term."""

    products: np.ndarray
    examples: int

    def mean_squared_error(self, weights: np.ndarray) -> float:
        residual_weights = np.append(-weights, 1.0)
        return (
            max(float(residual_weights @ self.products @ residual_weights), 0.0)
            / self.examples
        )


def train_shared_model(txn: Transaction, marts: HourlyMarts) -> DataFrame:
    """Train, store the best epoch's weights with per-zone scaling, and return the loss history."""
    with cached(_compute_zone_moments(marts)) as zone_moments:
        moments = _total(zone_moments)
        if not moments:
            return create_literal_df(txn.spark, [], _HISTORY_SCHEMA)
        training = moments[False]
        validation = moments[True]
        checkpoint_path = f"{SHARED_MODEL.path}/epochs-{uuid.uuid4().hex}/{{}}.json"
        losses, best_epoch = {}, None
        for epoch, weights in enumerate(
            islice(iter_gradient_descent(training), MAX_EPOCHS), start=1
        ):
            losses[epoch] = validation.mean_squared_error(weights)
            if best_epoch is None or losses[epoch] < losses[best_epoch] - MIN_GAIN:
                best_epoch = epoch
                txn.folder.create_text(
                    checkpoint_path.format(epoch), json.dumps(weights.tolist())
                )
            elif epoch - best_epoch == PATIENCE:
                break
        coefficients = lit(
            json.loads(txn.folder.read_text(checkpoint_path.format(best_epoch)))
        )
        model = zone_moments.filter("is_holdout").select(
            "entity",
            *SCALING_COLUMNS,
            coefficients.alias("coefficients"),
            lit(best_epoch).alias("epoch"),
        )
        txn.replace(SHARED_MODEL, model)
    history = [
        (epoch, training.examples, validation.examples, loss, epoch == best_epoch)
        for epoch, loss in losses.items()
    ]
    return create_literal_df(txn.spark, history, _HISTORY_SCHEMA)


def iter_gradient_descent(training: Moments) -> Iterator[np.ndarray]:
    """Yield the weights after each gradient descent step, using exact line search."""
    xtx = training.products[:-1, :-1]
    xty = training.products[:-1, -1]
    weights = np.zeros(len(xty))
    while True:
        direction = xty - xtx @ weights
        curvature = direction @ xtx @ direction
        if curvature > 0:
            weights = weights + direction * (direction @ direction) / curvature
        yield weights


def _compute_zone_moments(marts: HourlyMarts) -> DataFrame:
    """Compute each zone's training and validation Gram matrices, in units of calls."""
    forecaster = AmbulanceForecaster()
    terms = [f"y_sd * ({term})" for term in (*forecaster.features, "y")]

    def compute_moments(factor: Factor) -> dict:
        gram_matrix = factor.matrix.T @ factor.matrix
        return {"products": gram_matrix.ravel().tolist(), "examples": factor.row_count}

    return solve_per_key(
        forecaster.examples(marts),
        ["entity", "is_holdout", *SCALING_COLUMNS],
        terms,
        compute_moments,
        "products array<double>, examples bigint",
    )


def _total(zone_moments: DataFrame) -> dict[bool, Moments]:
    """Sum moments across zones by ``is_holdout``. Only two fixed-size matrices are collected."""
    n_terms = len(AmbulanceForecaster().features) + 1
    totals = (
        zone_moments.selectExpr(
            "is_holdout", "examples", "posexplode(products) AS (cell, product)"
        )
        .groupBy("is_holdout", "cell")
        .agg(F.sum("product").alias("product"), F.sum("examples").alias("examples"))
        .groupBy("is_holdout", "examples")
        .agg(
            expr("sort_array(collect_list(struct(cell, product))).product AS products")
        )
    )
    return {
        row.is_holdout: Moments(
            np.reshape(row.products, (n_terms, n_terms)), row.examples
        )
        for row in totals.collect()
    }
