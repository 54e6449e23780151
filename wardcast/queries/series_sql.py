"""DuckDB reference SQL for the time series and feature queries."""

from wardcast.queries.common_sql import NOW, is_holiday, select

OCCUPANCY_TRAINING_SERIES = select("""
SELECT ts, occupancy_rate, coalesce(seen, avg(seen) OVER ()) AS temp_c, seen IS NULL AS temp_imputed
FROM (
    SELECT date_trunc('hour', snapshot_ts) AS ts, avg(rate) AS occupancy_rate
    FROM snapshots GROUP BY ALL)
LEFT JOIN (SELECT hour_bucket AS ts, avg(avg_temp_c) AS seen FROM zone_hours GROUP BY ALL)
USING (ts)""")

EMERGENCY_TRAINING_SERIES = select("""
SELECT hour_bucket AS ts, avg(avg_wait_minutes) AS avg_wait_minutes,
    coalesce(sum(dispatch_count), 0)::BIGINT AS dispatch_count, avg(avg_temp_c) AS temp_c,
    sum(total_precip_mm) AS precip_mm
FROM (FROM wait_hours UNION ALL BY NAME FROM zone_hours) GROUP BY hour_bucket""")

_DEMAND_SERIES = """(
    SELECT zone, hour_bucket AS ts, dispatch_count AS y, avg_temp_c AS temp_c,
        total_precip_mm AS precip_mm
    FROM zone_hours)"""


def _features_sql(
    series_sql: str,
    partition_keys: str,
    lags: tuple[int, ...],
    row_filter: str = "true",
) -> str:
    return select(f"""
        SELECT *, avg(y) OVER (series ROWS 5 PRECEDING) AS roll_6h,
            avg(y) OVER (series ROWS 23 PRECEDING) AS roll_24h,
            avg(y) OVER (series ROWS 167 PRECEDING) AS roll_7d,
            {", ".join(f"lag(y, {lag}) OVER series AS lag_{lag}" for lag in lags)},
            hour(ts) AS hour_of_day, isodow(ts) - 1 AS day_of_week, month(ts) AS month_number,
            isodow(ts) >= 6 AS is_weekend, month(ts) IN (12, 1, 2) AS is_winter,
            {is_holiday("ts")} AS is_holiday
        FROM {series_sql} WINDOW series AS (PARTITION BY {partition_keys} ORDER BY ts)
        QUALIFY row_number() OVER series > {max(lags)} AND {row_filter}""")


FEATURES_OCCUPANCY = _features_sql(
    "(SELECT hospital_id, department_id, snapshot_ts AS ts, rate AS y FROM snapshots)",
    "hospital_id, department_id",
    (1, 24, 168),
)
FEATURES_ER_WAIT = _features_sql(
    "(SELECT hospital_id, hour_bucket AS ts, avg_wait_minutes AS y FROM wait_hours)",
    "hospital_id",
    (1, 2, 24),
)
FEATURES_AMBULANCE = _features_sql(
    _DEMAND_SERIES, "zone", (1, 24, 168), "temp_c IS NOT NULL AND precip_mm IS NOT NULL"
)

FILL_ER_WAIT_GAPS = select("""
SELECT hospital_id, hour_bucket + to_hours(step) AS ts,
    IF(step = 0, y, (y * (gap - step) + next_y * step) / gap) AS avg_wait_minutes,
    step > 0 AS is_filled
FROM (
    SELECT hospital_id, hour_bucket, avg_wait_minutes AS y,
        lead(avg_wait_minutes) OVER series AS next_y,
        date_diff('hour', hour_bucket, lead(hour_bucket) OVER series) AS gap,
        unnest([0, 1, 2, 3]) AS step
    FROM wait_hours WINDOW series AS (PARTITION BY hospital_id ORDER BY hour_bucket))
WHERE step = 0 OR step < gap""")


def _with_weather_sql(columns: str, relation: str, time_col: str) -> str:
    return select(
        f"""
        WITH readings AS (
            SELECT date_trunc('hour', ts) AS read_at, temp_c, precip_mm FROM weather
            WHERE ts IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY read_at ORDER BY ingest_seq DESC) = 1)
        SELECT {columns} FROM {relation}
        ASOF LEFT JOIN (FROM readings WHERE temp_c IS NOT NULL) t ON {time_col} >= t.read_at
        ASOF LEFT JOIN (FROM readings WHERE precip_mm IS NOT NULL) p ON {time_col} >= p.read_at"""
    )


FILL_WEATHER_HOURS = _with_weather_sql(
    "ts, t.temp_c, p.precip_mm, ts IN (SELECT read_at FROM readings) AS has_reading",
    f"generate_series(TIMESTAMP '2025-01-01', {NOW}, INTERVAL 1 HOUR) AS hours(ts)",
    "ts",
)
DISPATCH_WEATHER_LOOKUP = _with_weather_sql(
    "source_record_id, dispatch_ts, zone, response_minutes, t.temp_c, p.precip_mm",
    "calls",
    "dispatch_ts",
)


def _z_score_sql(column: str) -> str:
    stddev_sql = f"stddev_samp({column}) OVER (PARTITION BY zone)"
    return f"""coalesce(({column} - avg({column}) OVER (PARTITION BY zone))
        / IF({stddev_sql} > 1e-9, {stddev_sql}, 1), 0)"""


AMBULANCE_SEQUENCE_WINDOWS = select(f"""
SELECT zone, target_ts, window_start, target, list_dot_product(steps, range(1, 169)) AS weighted_sum
FROM (
    SELECT zone, ts AS target_ts, min(ts) OVER week AS window_start, target,
        list(total) OVER week AS steps
    FROM (
        SELECT zone, ts, {_z_score_sql("y")} AS target,
            target + {_z_score_sql("temp_c")} + {_z_score_sql("precip_mm")} + sin(2 * pi() * hour(ts) / 24)
                + cos(2 * pi() * hour(ts) / 24) + (isodow(ts) >= 6)::INT AS total
        FROM {_DEMAND_SERIES})
    WINDOW week AS (PARTITION BY zone ORDER BY ts ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING))
WHERE len(steps) = 168""")

_ZONE_WINDOW = "OVER (PARTITION BY zone)"
_HOLDOUT_SCHEMES = {
    "last_14_days": f"ts > max(ts) {_ZONE_WINDOW} - INTERVAL 14 DAY",
    "last_168_points": "row_number() OVER (PARTITION BY zone ORDER BY ts DESC) <= 168",
    "last_15_percent": f"""row_number() OVER (PARTITION BY zone ORDER BY ts)
        > (85 * count(*) {_ZONE_WINDOW}) // 100""",
}
HOLDOUT_SPLITS = select(
    *(
        f"""SELECT zone, '{scheme}' AS scheme, count(*) FILTER (NOT held) AS train_points,
            count(*) FILTER (held) AS holdout_points, max(ts) FILTER (NOT held) AS train_end,
            min(ts) FILTER (held) AS holdout_start, avg(y) FILTER (NOT held) AS train_mean,
            avg(y) FILTER (held) AS holdout_mean
        FROM (SELECT *, {holdout_condition} AS held FROM {_DEMAND_SERIES}) GROUP BY zone"""
        for scheme, holdout_condition in _HOLDOUT_SCHEMES.items()
    )
)
