"""DuckDB reference SQL for the final output of the streaming jobs, computed over the full feeds."""

from wardcast.queries.common_sql import EVENT_TIMES, FACT_TIMES, NOW, select
from wardcast.queries.loads_sql import (
    QUALITY_GATES,
    event_facts_sql,
    in_failed_batch_sql,
    mark_before,
    mart_metrics_sql,
    snapshot_facts_sql,
)
from wardcast.queries.quality_sql import GATE_ER_VISITS

_BACKFILL_CUTOFF = "TIMESTAMP '2026-01-24 23:59:59.999999'"


def _daily_totals_sql(mart: str, feed: str) -> str:
    source_sql = f"""(
        SELECT * REPLACE (greatest(landed_at, {_BACKFILL_CUTOFF}) AS landed_at) FROM {feed}
        WHERE landed_at > {_BACKFILL_CUTOFF}
            OR {FACT_TIMES[feed]} >= {NOW} - INTERVAL 10000 HOUR)"""
    blocked_condition = (
        f"landed_at > {_BACKFILL_CUTOFF} AND {in_failed_batch_sql(*QUALITY_GATES)}"
    )
    is_event_feed = feed in EVENT_TIMES
    facts_sql = (
        event_facts_sql(feed, source_sql, blocked_condition)
        if is_event_feed
        else snapshot_facts_sql(source_sql, blocked_condition)
    )
    return f"""
        SELECT '{mart}' AS mart, period::DATE AS mart_date, count(*) AS row_count,
            sum(total)::BIGINT AS count_sum, sum(measure) AS measure_sum
        FROM {mart_metrics_sql(feed, facts_sql)} GROUP BY ALL"""


BACKFILL_THEN_STREAM = select(
    _daily_totals_sql("mart_occupancy_hourly", "utilization"),
    _daily_totals_sql("mart_er_wait_rolling", "er_visits"),
    _daily_totals_sql("mart_ambulance_zone_hour", "dispatches"),
    _daily_totals_sql("mart_admissions_by_diagnosis", "admissions"),
)

STREAM_GATED_LOAD = f"""
SELECT source_record_id, arrival_ts, batch_id, time_key, hospital_id, patient_pseudo_id,
    triage_level, wait_minutes
FROM {event_facts_sql("er_visits", blocked=in_failed_batch_sql(GATE_ER_VISITS))}"""

STREAM_ADMISSIONS_DEDUPE = """
SELECT source_record_id, admit_ts, ingest_seq, batch_id, hospital_id, department_id, icd10_code,
    los_hours
FROM admissions WHERE source_record_id IS NOT NULL AND admit_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_record_id, admit_ts ORDER BY ingest_seq) = 1"""

STREAM_LATE_ROUTING = f"""
SELECT DISTINCT ingest_seq, source_record_id, dispatch_ts,
    {mark_before("dispatch_ts")} - INTERVAL 48 HOUR AS cutoff,
    CASE WHEN dispatch_ts IS NULL THEN 'undated' WHEN dispatch_ts < cutoff THEN 'late'
        ELSE 'accepted' END AS route
FROM dispatches"""

STREAM_LATEST_FORECAST = """
SELECT model_name, entity, forecast_ts, predicted_at, yhat, yhat_lower, yhat_upper,
    count(*) OVER versions AS version_count
FROM forecast_predictions WINDOW versions AS (PARTITION BY model_name, entity, forecast_ts)
QUALIFY row_number() OVER (versions ORDER BY predicted_at DESC) = 1"""

STREAM_OCCUPANCY_UPSERT = select("""
SELECT hospital_id, department_id, snapshot_ts, batch_id, beds_total, rate AS occupancy_rate,
    rate >= 0.85 AS is_capacity_alert
FROM snapshots""")

STREAM_CAPACITY_ALERTS = """
SELECT hospital_id, department_id, snapshot_ts, alert_level, occupancy_rate, landed_at AS raised_at
FROM (
    SELECT *, unnest(['breach', 'critical']) AS alert_level,
        floor(least(beds_occupied, beds_total) * 1e4 / beds_total + 0.5) / 1e4 AS occupancy_rate
    FROM utilization
    WHERE hospital_id IS NOT NULL AND department_id IS NOT NULL AND snapshot_ts IS NOT NULL
        AND beds_total > 0 AND beds_occupied >= 0)
WHERE occupancy_rate >= IF(alert_level = 'breach', 0.85, 0.95)
QUALIFY row_number() OVER (
    PARTITION BY hospital_id, department_id, snapshot_ts, alert_level ORDER BY ingest_seq) = 1"""

STREAM_AMBULANCE_ZONE_HOUR = select("FROM zone_hours")
STREAM_ER_WAIT_ROLLING = select("FROM rolling_waits")

STREAM_ER_CLOSED_HOURS = select(
    """
FROM wait_hours WHERE hour_bucket + INTERVAL 49 HOUR <= (SELECT max(arrival_ts) FROM visits)"""
)
