"""Approximate percentiles for groups too large to sort, using bounded-size quantile sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
)

from wardcast.functions.clock import month_start
from wardcast.sources.warehouse import Table

RESPONSE_SKETCHES = Table("marts", "response_time_sketches", ("zone", "day"))

# Both settings keep the rank error well below one percent.
_RANK_ACCURACY = 2000
_SKETCH_SIZE = 1200


def monthly_wait_percentiles(visits_df: DataFrame) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentile wait per hospital and month."""
    percentiles = percentile_approx("wait_minutes", [0.5, 0.9, 0.99], _RANK_ACCURACY)
    return visits_df.groupBy(
        "hospital_id", month_start("arrival_ts").alias("month_start")
    ).agg(
        count("*").alias("visit_count"),
        percentiles[0].alias("p50_wait"),
        percentiles[1].alias("p90_wait"),
        percentiles[2].alias("p99_wait"),
    )


def daily_response_sketches(calls_df: DataFrame) -> DataFrame:
    """Build a mergeable KLL sketch of response times per zone and day."""
    return calls_df.groupBy("zone", col("dispatch_ts").cast("date").alias("day")).agg(
        count("*").alias("dispatch_count"),
        kll_sketch_agg_double("response_minutes", _SKETCH_SIZE).alias("sketch"),
    )


def response_p90_rollup(sketches_df: DataFrame) -> DataFrame:
    """Estimate the 90th-percentile response time per zone and month, per zone and network-wide.

    Percentiles can't be averaged, but sketches can be merged. Filter the sketches by day to query
    any other period.
    """
    merged_sketch = kll_merge_agg_double("sketch", _SKETCH_SIZE)
    grain = "CASE grouping_id() WHEN 0 THEN 'zone_month' WHEN 1 THEN 'zone' ELSE 'network' END"
    return (
        sketches_df.withColumn("month_start", month_start("day"))
        .rollup("zone", "month_start")
        .agg(
            expr(grain).alias("grain"),
            F.sum("dispatch_count").alias("dispatch_count"),
            kll_sketch_get_quantile_double(merged_sketch, lit(0.9)).alias(
                "p90_response"
            ),
        )
        .select("grain", "zone", "month_start", "dispatch_count", "p90_response")
    )
