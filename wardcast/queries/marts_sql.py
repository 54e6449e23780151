"""DuckDB reference SQL for the staging, mart and serving queries."""

from wardcast.queries import common_sql as common
from wardcast.queries.common_sql import is_holiday, season, select, time_key

STAGE_ADMISSIONS = select("""
SELECT source_record_id, admit_ts, hospital_id, department_id, icd10_code,
    coalesce(s.discharge_ts, planned) AS discharge_ts, hours AS los_hours,
    CASE WHEN s.los_hours IS NULL AND hours IS NOT NULL THEN 'los_hours'
        WHEN s.discharge_ts IS NULL AND planned IS NOT NULL THEN 'discharge_ts'
        ELSE 'none' END AS derived
FROM (
    SELECT *, admit_ts + to_seconds(round(IF(los_hours <= 999999.99, los_hours, NULL) * 3600))
        AS planned
    FROM stays) s""")

STAGE_ER_VISITS = select(
    """
SELECT source_record_id, arrival_ts, hospital_id, triage_level, wait_minutes FROM visits"""
)

STAGE_UTILIZATION = select("""
SELECT hospital_id, department_id, snapshot_ts, beds_total, beds_used AS beds_occupied,
    staff_on_shift, rate AS occupancy_rate, per_staff AS patients_per_staff
FROM snapshots""")

STAGE_DISPATCHES = select(
    "SELECT * EXCLUDE (ingest_seq, landed_at, batch_id) FROM calls"
)

MART_OCCUPANCY_HOURLY = select(f"""
SELECT snapshot_ts, hospital_id, department_id, {time_key("snapshot_ts")} AS time_key,
    (SELECT arg_max(h.region, h.ingest_seq) FROM hospitals h
        WHERE h.hospital_id = s.hospital_id AND h.region IS NOT NULL) AS region,
    CASE department_id WHEN 'ED' THEN 'Emergency' WHEN 'ICU' THEN 'Intensive Care'
        WHEN 'MED' THEN 'Internal Medicine' WHEN 'SUR' THEN 'Surgery' ELSE 'Pediatrics' END
        AS department_name,
    beds_total, beds_used AS beds_occupied, staff_on_shift, rate AS occupancy_rate,
    per_staff AS patients_per_staff, hour(snapshot_ts) AS hour_of_day,
    isodow(snapshot_ts) - 1 AS day_of_week, {season("snapshot_ts")} AS season,
    isodow(snapshot_ts) >= 6 AS is_weekend, {is_holiday("snapshot_ts")} AS is_holiday,
    rate >= 0.85 AS is_capacity_alert
FROM snapshots s""")

MART_ER_WAIT_ROLLING = select("FROM rolling_waits")
MART_AMBULANCE_ZONE_HOUR = select("FROM zone_hours")
MART_FORECAST_VS_ACTUAL = select("FROM compared")

_BY_DIAGNOSIS = """
SELECT date_trunc('month', admit_ts)::DATE AS month_start, icd10_code, description, chapter,
    count(*) AS admission_count, avg(hours) AS avg_los_hours
FROM stays JOIN codes USING (icd10_code) GROUP BY ALL"""
MART_ADMISSIONS_BY_DIAGNOSIS = select(_BY_DIAGNOSIS)

_BY_SHIFT = """
SELECT snapshot_ts::DATE AS shift_date,
    CASE WHEN hour(snapshot_ts) BETWEEN 7 AND 14 THEN 'day'
        WHEN hour(snapshot_ts) BETWEEN 15 AND 22 THEN 'evening' ELSE 'night' END AS shift,
    department_id, avg(per_staff) AS avg_patients_per_staff
FROM snapshots GROUP BY ALL"""
STAFF_RATIO_BY_SHIFT = select(_BY_SHIFT)


def _initial_load_rows_sql(feed: str) -> str:
    return f"(SELECT * FROM {feed} WHERE landed_at < DATE '2026-01-25')"


def _lookback_cutoff_sql(time_col: str, lookback: str) -> str:
    return f"(SELECT coalesce(max({time_col}), DATE '2024-01-01') - INTERVAL {lookback} FROM built)"


def _incremental_refresh_sql(
    initial_sql: str, recomputed_sql: str, merge_key: str, columns: str = "*"
) -> str:
    return select(
        f"""
        WITH built AS {initial_sql}, recomputed AS ({recomputed_sql})
        SELECT {columns}
        FROM (FROM recomputed UNION ALL BY NAME FROM built ANTI JOIN recomputed USING ({merge_key}))"""
    )


REFRESH_OCCUPANCY_MART = _incremental_refresh_sql(
    common.snapshots_of(_initial_load_rows_sql("utilization")),
    f"FROM snapshots WHERE snapshot_ts > {_lookback_cutoff_sql('snapshot_ts', '48 HOUR')}",
    "snapshot_ts, hospital_id, department_id",
    """snapshot_ts, hospital_id, department_id, beds_total, rate AS occupancy_rate,
        rate >= 0.85 AS is_capacity_alert""",
)

REFRESH_AMBULANCE_MART = _incremental_refresh_sql(
    common.zone_hours_sql(
        common.staged_calls_sql(_initial_load_rows_sql("dispatches"))
    ),
    f"FROM zone_hours WHERE hour_bucket >= {_lookback_cutoff_sql('hour_bucket', '48 HOUR')}",
    "zone, hour_bucket",
)

_IS_RECENT = f"hour_bucket >= {_lookback_cutoff_sql('hour_bucket', '8 DAY')}"
_OLD_AND_NEW_HOURS = f"""(
    SELECT * EXCLUDE (wait_7d_rolling_avg) FROM built WHERE NOT {_IS_RECENT}
    UNION ALL FROM wait_hours WHERE {_IS_RECENT})"""
REFRESH_ER_WAIT_MART = _incremental_refresh_sql(
    common.rolling_waits_sql(
        common.hourly_waits_sql(
            common.staged_visits_sql(_initial_load_rows_sql("er_visits"))
        )
    ),
    f"FROM {common.rolling_waits_sql(_OLD_AND_NEW_HOURS)} WHERE {_IS_RECENT}",
    "hospital_id, hour_bucket",
)

DAILY_MART_BUILD = select(
    *(
        f"""SELECT 'mart_{mart}' AS mart, date_trunc('month', {time_col})::DATE AS month_start,
            count(*) AS row_count, sum({measure_col})::DOUBLE AS measure_sum FROM {relation} GROUP BY 2"""
        for mart, relation, time_col, measure_col in (
            ("occupancy_hourly", "snapshots", "snapshot_ts", "rate"),
            ("er_wait_rolling", "rolling_waits", "hour_bucket", "wait_7d_rolling_avg"),
            (
                "ambulance_zone_hour",
                "zone_hours",
                "hour_bucket",
                "p90_response_minutes",
            ),
            (
                "admissions_by_diagnosis",
                f"({_BY_DIAGNOSIS})",
                "month_start",
                "admission_count",
            ),
            ("forecast_vs_actual", "compared", "forecast_ts", "ape"),
        )
    )
)

SERVING_LAYER_BUILD = select(
    *(
        f"""SELECT 'v_{table}' AS table_name, count(*) AS row_count,
            min({time_col})::TIMESTAMP AS first_ts, max({time_col})::TIMESTAMP AS last_ts,
            sum({measure_col}) AS measure_sum FROM {relation}"""
        for table, relation, time_col, measure_col in (
            ("occupancy_hourly", "snapshots", "snapshot_ts", "per_staff"),
            ("er_wait_rolling", "wait_hours", "hour_bucket", "p90_wait_minutes"),
            (
                "ambulance_zone_hour",
                "zone_hours",
                "hour_bucket",
                "avg_response_minutes",
            ),
            (
                "staff_ratio_by_shift",
                f"({_BY_SHIFT})",
                "shift_date",
                "avg_patients_per_staff",
            ),
        )
    )
)
