"""Network-wide hourly weather, with missing values forward-filled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardcast.functions.clock import hour_floor
from wardcast.operators.dedupe import last_per_key
from wardcast.operators.joins import salted_join
from wardcast.operators.running import forward_fill

WEATHER_MEASURES = ("temp_c", "precip_mm")


def get_hourly_weather(hours: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the weather and a ``has_reading`` flag for each of the given distinct hours (``ts``).

    Uses the last ingested reading per hour. Each measure is forward-filled independently, with no
    limit on gap length.
    """
    bucketed = weather.filter("ts IS NOT NULL").withColumn("ts", hour_floor("ts"))
    readings = last_per_key(bucketed, ["ts"], "ingest_seq").selectExpr(
        "ts", *WEATHER_MEASURES, "true AS has_reading"
    )
    timeline = hours.selectExpr("ts", "true AS is_wanted").join(readings, "ts", "full")
    return (
        forward_fill(timeline, WEATHER_MEASURES, "ts")
        .filter("is_wanted")
        .select(
            "ts", *WEATHER_MEASURES, col("has_reading").isNotNull().alias("has_reading")
        )
    )


def with_weather(
    rows: DataFrame, time_col: str, weather: DataFrame, spread_by: str
) -> DataFrame:
    """Join each row to the network-wide weather for its hour, replacing any weather columns."""
    hour = hour_floor(time_col)
    filled = get_hourly_weather(rows.select(hour.alias("ts")).distinct(), weather)
    hourly_weather = filled.selectExpr("ts AS _hour", *WEATHER_MEASURES)
    keyed_rows = rows.drop(*WEATHER_MEASURES).withColumn("_hour", hour)
    return salted_join(
        keyed_rows, hourly_weather, ["_hour"], "left", spread_by=spread_by
    ).drop("_hour")
