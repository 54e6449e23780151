"""Shared SQL fragments and CTEs for the DuckDB reference queries.

The SQL favours readability over speed and shares no code with the Spark jobs that it tests.
"""

NOW = "TIMESTAMP '2026-02-01'"
DEPARTMENTS = "('ED', 'ICU', 'MED', 'SUR', 'PED')"
EVENT_TIMES = {
    "admissions": "admit_ts",
    "er_visits": "arrival_ts",
    "dispatches": "dispatch_ts",
}
FACT_TIMES = {**EVENT_TIMES, "utilization": "snapshot_ts"}


def time_key(ts: str) -> str:
    return f"strftime({ts}, '%Y%m%d%H')::BIGINT"


def season(ts: str) -> str:
    return f"""CASE WHEN month({ts}) IN (12, 1, 2) THEN 'winter' WHEN month({ts}) <= 5 THEN 'spring'
        WHEN month({ts}) <= 8 THEN 'summer' ELSE 'autumn' END"""


def is_holiday(ts: str) -> str:
    return f"""(
        strftime({ts}, '%m%d') IN ('0101', '0619', '0704', '1111', '1225')
        OR isodow({ts}) = 5 AND strftime({ts}, '%m%d') IN ('1231', '0618', '0703', '1110', '1224')
        OR isodow({ts}) = 1 AND strftime({ts}, '%m%d') IN ('0102', '0620', '0705', '1112', '1226')
        OR isodow({ts}) = 1 AND month({ts}) = 5 AND month({ts} + INTERVAL 7 DAY) = 6
        OR strftime({ts}, '%b %a ') || (day({ts}) + 6) // 7
            IN ('Jan Mon 3', 'Feb Mon 3', 'Sep Mon 1', 'Oct Mon 2', 'Nov Thu 4'))"""


def staged_visits_sql(source: str) -> str:
    return f"""(
        SELECT * REPLACE (least(wait_minutes, 1440) AS wait_minutes) FROM {source}
        WHERE source_record_id IS NOT NULL AND arrival_ts IS NOT NULL AND hospital_id IS NOT NULL
            AND wait_minutes >= 0
        QUALIFY row_number() OVER (
            PARTITION BY source_record_id, arrival_ts ORDER BY ingest_seq) = 1)"""


def staged_calls_sql(source: str) -> str:
    return f"""(
        SELECT * FROM {source}
        WHERE source_record_id IS NOT NULL AND dispatch_ts IS NOT NULL AND zone IS NOT NULL
            AND response_minutes >= 0
        QUALIFY row_number() OVER (
            PARTITION BY source_record_id, dispatch_ts ORDER BY ingest_seq) = 1)"""


def staged_stays_sql(source: str) -> str:
    return f"""(
        SELECT *,
            coalesce(los_hours, (epoch_us(discharge_ts) - epoch_us(admit_ts)) / 3.6e9) AS hours
        FROM {source}
        WHERE source_record_id IS NOT NULL AND admit_ts <= {NOW} AND coalesce(los_hours, 0) >= 0
        QUALIFY row_number() OVER (
            PARTITION BY source_record_id, admit_ts ORDER BY ingest_seq) = 1)"""


def snapshots_of(source: str) -> str:
    return f"""(
        SELECT *, least(beds_occupied, beds_total) AS beds_used,
            floor(beds_used * 1e4 / beds_total + 0.5) / 1e4 AS rate,
            floor(beds_used * 1e2 / nullif(staff_on_shift, 0) + 0.5) / 1e2 AS per_staff
        FROM (
            SELECT * FROM {source}
            WHERE hospital_id IN (SELECT hospital_id FROM hospitals)
                AND department_id IN {DEPARTMENTS} AND year(snapshot_ts) BETWEEN 2024 AND 2027
                AND beds_total >= 0 AND beds_occupied >= 0 AND staff_on_shift >= 0
            QUALIFY row_number() OVER (
                PARTITION BY hospital_id, department_id, snapshot_ts ORDER BY ingest_seq DESC) = 1)
        WHERE beds_total > 0)"""


def hourly_waits_sql(visits: str) -> str:
    return f"""(
        SELECT hospital_id, date_trunc('hour', arrival_ts) AS hour_bucket, count(*) AS visit_count,
            avg(wait_minutes) AS avg_wait_minutes,
            quantile_cont(wait_minutes::DOUBLE, 0.9) AS p90_wait_minutes
        FROM {visits} GROUP BY ALL)"""


def rolling_waits_sql(hourly_waits: str) -> str:
    return f"""(
        SELECT *, avg(avg_wait_minutes) OVER (
            PARTITION BY hospital_id ORDER BY hour_bucket ROWS 167 PRECEDING) AS wait_7d_rolling_avg
        FROM {hourly_waits})"""


def zone_hours_sql(calls: str) -> str:
    return f"""(
        SELECT zone, date_trunc('hour', dispatch_ts) AS hour_bucket, count(*) AS dispatch_count,
            avg(response_minutes) AS avg_response_minutes,
            quantile_cont(response_minutes::DOUBLE, 0.9) AS p90_response_minutes,
            avg(temp_c) AS avg_temp_c, sum(precip_mm) AS total_precip_mm
        FROM {calls} GROUP BY ALL)"""


_SHARED_CTES = f"""
visits AS {staged_visits_sql("er_visits")},
calls AS {staged_calls_sql("dispatches")},
stays AS {staged_stays_sql("admissions")},
snapshots AS {snapshots_of("utilization")},
wait_hours AS {hourly_waits_sql("visits")},
rolling_waits AS {rolling_waits_sql("wait_hours")},
zone_hours AS {zone_hours_sql("calls")},
codes AS (
    SELECT icd10_code, description, chapter FROM diagnoses
    WHERE description IS NOT NULL AND chapter IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY icd10_code ORDER BY ingest_seq DESC) = 1),
latest_forecasts AS (
    SELECT * FROM forecast_predictions
    QUALIFY row_number() OVER (
        PARTITION BY model_name, entity, forecast_ts ORDER BY predicted_at DESC) = 1),
actual_rates AS (
    SELECT entity, snapshot_ts AS forecast_ts, avg(rate) AS actual
    FROM (SELECT 'ALL' AS entity, * FROM snapshots
        UNION SELECT department_id, * FROM snapshots UNION SELECT hospital_id, * FROM snapshots)
    GROUP BY ALL),
compared AS (
    SELECT entity, forecast_ts, model_name, yhat, yhat_lower, yhat_upper, actual,
        abs(yhat - actual) / nullif(actual, 0) AS ape
    FROM latest_forecasts LEFT JOIN actual_rates USING (entity, forecast_ts)
    WHERE model_name = 'bed_occupancy')"""


def select(*queries: str) -> str:
    """Combine the queries with UNION ALL and prepend the shared CTEs."""
    return f"WITH {_SHARED_CTES}\nSELECT * FROM ({union(*queries)})"


def union(*queries: str) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)
