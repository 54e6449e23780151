"""Ratios, threshold checks and forecast error metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, lit, sqrt, when

from wardcast.domain import ROUNDING_TOLERANCE

# Actuals this close to zero have no meaningful percentage error.
ACTUAL_EPSILON = 1e-6


def rounded_ratio(numerator: str, denominator: str, decimals: int) -> Column:
    """Return the ratio of two counts rounded half up, or null if the denominator is zero.

    Rounding uses integer arithmetic, so floating-point error cannot affect exact halfway
    values.
    """
    scale = 10**decimals
    scaled_numerator = f"{2 * scale}L * {numerator} + {denominator}"
    return expr(
        f"IF({denominator} = 0, NULL, ({scaled_numerator}) DIV (2L * {denominator}) / {scale}D)"
    )


def exceeds(value: Column, threshold: Column | float) -> Column:
    """Check whether a value exceeds a threshold beyond the rounding tolerance; false for null."""
    return coalesce(value - threshold > ROUNDING_TOLERANCE, lit(False))


def percentage_error(actual_col: str = "actual", forecast_col: str = "yhat") -> Column:
    """Return the absolute error as a fraction of the actual; null if the actual is null or zero."""
    return expr(f"try_divide(abs({forecast_col} - {actual_col}), abs({actual_col}))")


def accuracy_metrics(tolerance: float = 0.0) -> list[Column]:
    """Return rmse, mape and pi_coverage aggregates over actual, yhat, yhat_lower and yhat_upper.

    Coverage only considers rows with both interval bounds, each widened by ``tolerance``.
    """
    actual = col("actual")
    lower = col("yhat_lower")
    upper = col("yhat_upper")
    error = actual - col("yhat")
    covered = actual.between(lower - tolerance, upper + tolerance).cast("double")
    return [
        sqrt(avg(error * error)).alias("rmse"),
        avg(when(F.abs(actual) > ACTUAL_EPSILON, percentage_error())).alias("mape"),
        avg(when(lower.isNotNull() & upper.isNotNull(), covered)).alias("pi_coverage"),
    ]
