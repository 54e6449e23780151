"""Per-hospital model selection for wait times: seasonal baseline, differencing and ARMA orders."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    expr,
    lead,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from wardcast.forecasting.series import get_observed_waits
from wardcast.forecasting.waits import get_eligible_series
from wardcast.functions.clock import epoch_hour
from wardcast.functions.measures import exceeds
from wardcast.operators.least_squares import Factor, linear_combination, solve_per_key
from wardcast.operators.series import ordered_window, unbounded_window
from wardcast.session import cached
from wardcast.sources.warehouse import Transaction, Table

AR_ORDERS = Table("models", "er_wait_ar_orders", ("hospital_id",))
ARIMA_ORDERS = Table("models", "er_wait_arima_orders", ("hospital_id",))

SEASONAL_PERIOD = 24
MIN_BASELINE_PAIRS = 24

# Candidate non-seasonal and seasonal lags. An order of n uses the first n.
PLAIN_LAGS = (1, 2, 3)
SEASONAL_LAGS = (SEASONAL_PERIOD, 2 * SEASONAL_PERIOD)

# 5% critical values of the level-stationarity test of Kwiatkowski, Phillips, Schmidt and Shin
# (1992), and of the seasonal unit root test of Osborn, Chui, Smith and Birchenhall (1988).
KPSS_CRITICAL, OCSB_CRITICAL = 0.463, -1.76

# Lags of the long autoregression whose residuals estimate the unobserved innovations.
_LONG_AR_LAGS = (
    *range(1, 9),
    SEASONAL_PERIOD,
    SEASONAL_PERIOD + 1,
    2 * SEASONAL_PERIOD,
)
_MIN_VARIANCE = 1e-12
_HOSPITAL_KEY = ["hospital_id"]


class SearchResult(NamedTuple):
    """The model selected by a stepwise search and the number of steps taken."""

    orders: tuple[int, ...]
    coefficients: list[float]
    aic: float
    moves: int


def stepwise_search(
    factor: Factor, max_orders: Sequence[int], start: Sequence[int]
) -> SearchResult:
    """Greedily minimise the AIC from ``start``, changing a single order by one at each step.

    The factor's terms are an intercept, ``max_orders[i]`` terms for each order, then the target.
    Ties between neighbours are broken in favour of the lowest orders.
    """

    @cache
    def evaluate(orders: tuple[int, ...]) -> tuple[float, tuple[int, ...], list[float]]:
        term_indices = [0]
        for axis, order in enumerate(orders):
            term_indices += [1 + sum(max_orders[:axis]) + n for n in range(order)]
        fit = factor.fit(term_indices)
        n_obs = factor.row_count
        variance = max(fit.residual_squares / n_obs, _MIN_VARIANCE)
        return (
            n_obs * math.log(variance) + 2 * len(term_indices),
            orders,
            fit.coefficients.tolist(),
        )

    (aic, orders, coefficients), moves = evaluate(tuple(start)), 0
    while True:
        best = min(
            evaluate((*orders[:axis], order + step, *orders[axis + 1 :]))
            for axis, order in enumerate(orders)
            for step in (-1, 1)
            if 0 <= order + step <= max_orders[axis]
        )
        if best[0] >= aic:
            return SearchResult(orders, coefficients, aic, moves)
        (aic, orders, coefficients), moves = best, moves + 1


def fit_seasonal_baseline(er_waits: DataFrame) -> DataFrame:
    """Regress each hospital's wait time on its value 24 clock hours earlier, by least squares."""
    prev_day_window = ordered_window(_HOSPITAL_KEY, "hour").rangeBetween(
        -SEASONAL_PERIOD, -SEASONAL_PERIOD
    )
    pairs_df = (
        get_observed_waits(er_waits)
        .select(
            "hospital_id",
            epoch_hour("ts").alias("hour"),
            col("avg_wait_minutes").alias("y"),
        )
        .withColumn("x", F.max("y").over(prev_day_window))
        .filter("x IS NOT NULL")
    )
    hospital_window = Window.partitionBy("hospital_id")
    has_variance = exceeds(
        F.max("x").over(hospital_window), F.min("x").over(hospital_window)
    )
    slope = try_divide(
        covar_pop("x", "y").over(hospital_window), var_pop("x").over(hospital_window)
    )
    return (
        pairs_df.withColumns(
            {
                "slope": when(has_variance, slope).otherwise(0.0),
                "mean_x": avg("x").over(hospital_window),
                "mean_y": avg("y").over(hospital_window),
            }
        )
        .withColumn("intercept", expr("mean_y - slope * mean_x"))
        .groupBy("hospital_id")
        .agg(
            count("*").alias("pair_count"),
            F.max("slope").alias("slope"),
            F.max("intercept").alias("intercept"),
            expr("sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse"),
            expr("sqrt(avg(pow(y - x, 2))) AS naive_rmse"),
        )
        .filter(col("pair_count") >= MIN_BASELINE_PAIRS)
    )


def select_ar_orders(txn: Transaction, er_waits: DataFrame) -> DataFrame:
    """Store and return each hospital's non-seasonal and seasonal autoregressive orders."""
    lags_by_order = {
        "ar_order": _lag_columns("y", PLAIN_LAGS),
        "seasonal_order": _lag_columns("y", SEASONAL_LAGS),
    }
    selected_df = _search_orders(
        _get_training_points(er_waits), _HOSPITAL_KEY, lags_by_order, start=(2, 1)
    )
    return txn.replace(AR_ORDERS, selected_df)


def select_arima_orders(txn: Transaction, er_waits: DataFrame) -> DataFrame:
    """Store and return each hospital's differencing, autoregressive and moving-average orders.

    Seasonal differencing is selected first, then non-seasonal differencing of the result. MA terms
    are estimated with the Hannan-Rissanen (1982) method, which turns every candidate into a
    regression on the same few terms, so the whole search costs two passes. The search starts from
    the null model, since a larger initial model tends to retain AR and MA terms that cancel out.
    """
    lags_by_order = {
        "ar_order": _lag_columns("y", PLAIN_LAGS),
        "seasonal_ar_order": _lag_columns("y", SEASONAL_LAGS),
        "ma_order": _lag_columns("shock", PLAIN_LAGS),
        "seasonal_ma_order": _lag_columns("shock", SEASONAL_LAGS),
    }
    diagnostic_cols = [
        "ocsb_statistic",
        "seasonal_differences",
        "kpss_statistic",
        "differences",
    ]
    with (
        cached(_get_training_points(er_waits)) as train_df,
        cached(
            _apply_nonseasonal_differencing(_apply_seasonal_differencing(train_df))
        ) as stationary_df,
    ):
        selected_df = _search_orders(
            _with_innovations(stationary_df),
            _HOSPITAL_KEY + diagnostic_cols,
            lags_by_order,
            (0, 0, 0, 0),
        )
        return txn.replace(ARIMA_ORDERS, selected_df)


def _get_training_points(er_waits: DataFrame) -> DataFrame:
    train_df = get_eligible_series(er_waits).filter("NOT is_holdout")
    return train_df.selectExpr("hospital_id", "ts", "avg_wait_minutes AS y")


def _lag_columns(column: str, lags: Sequence[int]) -> dict[str, Column]:
    return {
        f"{column}_{lag}": F.lag(column, lag).over(ordered_window(_HOSPITAL_KEY))
        for lag in lags
    }


def _search_orders(
    df: DataFrame,
    keys: list[str],
    lags_by_order: dict[str, dict[str, Column]],
    start: Sequence[int],
) -> DataFrame:
    """Run a stepwise order search per series, given the candidate lag columns for each order."""
    order_names = list(lags_by_order)
    max_orders = [len(lags) for lags in lags_by_order.values()]
    lags = {
        name: lag for group in lags_by_order.values() for name, lag in group.items()
    }

    def solve(factor: Factor) -> dict:
        result = stepwise_search(factor, max_orders, start)
        selected_orders = dict(zip(order_names, result.orders, strict=True))
        return {"fit_points": factor.row_count, **selected_orders, **result._asdict()}

    result_schema = f"""fit_points bigint, {", ".join(f"{name} int" for name in order_names)}, aic double,
        moves int, coefficients array<double>"""
    lagged_df = df.withColumns(lags).dropna(subset=list(lags))
    return solve_per_key(lagged_df, keys, ["1", *lags, "y"], solve, result_schema)


def _apply_seasonal_differencing(df: DataFrame) -> DataFrame:
    """Apply lag-24 differencing to series where the OCSB test finds a seasonal unit root."""

    def compute_t_statistic(factor: Factor) -> dict:
        n_features = len(factor.matrix) - 1
        full_fit = factor.fit(range(n_features))
        restricted_fit = factor.fit(range(1, n_features))
        variance = full_fit.residual_squares / (factor.row_count - n_features)
        if variance <= _MIN_VARIANCE:
            return {"ocsb_statistic": None}
        rss_reduction = max(
            restricted_fit.residual_squares - full_fit.residual_squares, 0.0
        )
        return {
            "ocsb_statistic": math.copysign(
                math.sqrt(rss_reduction / variance), full_fit.coefficients[0]
            )
        }

    lagged_df = df.withColumns(
        _lag_columns("y", (1, SEASONAL_PERIOD, SEASONAL_PERIOD + 1))
    )
    prev_day_diff = f"(y_{SEASONAL_PERIOD} - y_{SEASONAL_PERIOD + 1})"
    augmentation_lags = _lag_columns("twice", PLAIN_LAGS)
    regression_df = (
        lagged_df.withColumn("twice", expr(f"y - y_1 - {prev_day_diff}"))
        .withColumns(augmentation_lags)
        .dropna()
    )
    terms = [
        prev_day_diff,
        f"y_1 - y_{SEASONAL_PERIOD + 1}",
        *augmentation_lags,
        "twice",
    ]
    ocsb_df = solve_per_key(
        regression_df,
        _HOSPITAL_KEY,
        terms,
        compute_t_statistic,
        "ocsb_statistic double",
    )
    has_unit_root = f"ocsb_statistic > {OCSB_CRITICAL}"
    return (
        lagged_df.join(ocsb_df, "hospital_id")
        .selectExpr(
            "hospital_id",
            "ts",
            f"IF({has_unit_root}, y - y_{SEASONAL_PERIOD}, y) AS y",
            "ocsb_statistic",
            f"IF({has_unit_root}, 1, 0) AS seasonal_differences",
        )
        .filter("y IS NOT NULL")
    )


def _apply_nonseasonal_differencing(df: DataFrame) -> DataFrame:
    """Take first differences, up to twice, while the KPSS test rejects level stationarity."""
    window = ordered_window(_HOSPITAL_KEY)
    diff_df = df.withColumn("step", col("y") - F.lag("y").over(window))
    kpss_df = with_kpss(
        with_kpss(diff_df, "y", "kpss_statistic"), "step", "kpss_of_steps"
    )
    diff_order = expr(
        f"IF(kpss_statistic > {KPSS_CRITICAL}, IF(kpss_of_steps > {KPSS_CRITICAL}, 2, 1), 0)"
    )
    candidates = array("y", "step", col("step") - F.lag("step").over(window))
    return (
        kpss_df.withColumns({"y": candidates[diff_order], "differences": diff_order})
        .select(*df.columns, "kpss_statistic", "differences")
        .filter("y IS NOT NULL")
    )


def with_kpss(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add each hospital's KPSS statistic for a column; null if the column is constant.

    The long-run variance uses a Bartlett kernel with a one-day bandwidth. It is computed from the
    squared 24-point rolling sums of deviations, which are differences of their cumulative sum.
    """
    window = ordered_window(_HOSPITAL_KEY)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = unbounded_window(window)
    deviation = zeroifnull(col(input_col) - avg(input_col).over(full_window))
    cumsum = col("_total")
    n_obs = count(input_col).over(full_window)
    rolling_sum = cumsum - F.lag(cumsum, SEASONAL_PERIOD, 0.0).over(window)
    tail_sum = when(
        lead("ts", SEASONAL_PERIOD).over(window).isNull(), cumsum
    ).otherwise(0.0)
    variance = F.sum("_squares").over(full_window) / (SEASONAL_PERIOD * n_obs)
    numerator = F.sum(cumsum**2).over(full_window) / (n_obs * n_obs)
    return (
        df.withColumn("_deviation", deviation)
        .withColumn("_total", F.sum("_deviation").over(cumulative_window))
        .withColumn("_squares", rolling_sum**2 + tail_sum**2)
        .withColumn(
            output_col, when(variance > _MIN_VARIANCE, try_divide(numerator, variance))
        )
        .drop("_deviation", "_total", "_squares")
    )


def _with_innovations(df: DataFrame) -> DataFrame:
    """Add ``shock``, the innovation estimated as the residual of a long autoregression."""
    lags = _lag_columns("y", _LONG_AR_LAGS)
    lagged_df = df.withColumns(lags)
    terms = ["1", *lags]

    def solve(factor: Factor) -> dict:
        return {"coefficients": factor.fit(range(len(terms))).coefficients.tolist()}

    complete_df = lagged_df.dropna(subset=list(lags))
    fitted_df = solve_per_key(
        complete_df, _HOSPITAL_KEY, [*terms, "y"], solve, "coefficients array<double>"
    )
    residual = expr(f"y - ({linear_combination(terms)})")
    return lagged_df.join(fitted_df, "hospital_id").select(
        *df.columns, residual.alias("shock")
    )
