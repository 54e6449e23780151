"""DuckDB reference SQL for the chart and alert queries."""

from wardcast.queries.common_sql import NOW, select

CHART_OCCUPANCY_BY_DEPARTMENT = select(f"""
SELECT department_id, count(*) AS snapshot_count, avg(rate) AS avg_occupancy
FROM snapshots WHERE snapshot_ts >= {NOW} - INTERVAL 24 HOUR GROUP BY ALL""")

CHART_FORECAST_OVERLAY = select(f"""
SELECT date_trunc('hour', forecast_ts) AS hour_bucket, avg(actual) AS avg_actual,
    avg(yhat) AS avg_yhat, avg(yhat_upper) AS avg_yhat_upper
FROM compared WHERE forecast_ts >= {NOW} - INTERVAL 7 DAY GROUP BY ALL""")

CHART_STAFF_SHORTAGE_HEATMAP = select(f"""
SELECT isodow(snapshot_ts) - 1 AS day_of_week, hour(snapshot_ts) AS hour_of_day,
    avg(per_staff) AS avg_patients_per_staff
FROM snapshots WHERE snapshot_ts >= {NOW} - INTERVAL 28 DAY GROUP BY ALL""")

CHART_CAPACITY_ALERT_PANEL = select(f"""
SELECT snapshot_ts, hospital_id, department_id, rate AS occupancy_rate,
    per_staff AS patients_per_staff, rate >= 0.95 AS is_critical
FROM snapshots WHERE snapshot_ts >= {NOW} - INTERVAL 24 HOUR AND rate >= 0.85
ORDER BY rate DESC, snapshot_ts DESC, hospital_id, department_id LIMIT 50""")

CHART_ER_ARRIVALS = select(f"""
SELECT count(*) AS arrivals FROM visits WHERE arrival_ts >= {NOW} - INTERVAL 24 HOUR""")

CHART_WAIT_VS_ROLLING_AVERAGE = select(f"""
SELECT hour_bucket, count(*) AS hospital_count, avg(avg_wait_minutes) AS avg_wait_minutes,
    avg(wait_7d_rolling_avg) AS avg_rolling_wait
FROM rolling_waits WHERE hour_bucket >= {NOW} - INTERVAL 30 DAY GROUP BY hour_bucket""")

CHART_AMBULANCE_ACTIVITY = select(f"""
SELECT zone, date_trunc('hour', dispatch_ts) AS hour_bucket, count(*) AS dispatch_count
FROM calls WHERE dispatch_ts >= {NOW} - INTERVAL 7 DAY GROUP BY ALL""")

CHART_PREDICTED_SURGE = f"""
SELECT count(*) AS prediction_count, max(yhat_upper) AS max_yhat_upper,
    coalesce(max_yhat_upper > 0.9, false) AS is_surge
FROM forecast_predictions
WHERE model_name = 'bed_occupancy' AND forecast_ts BETWEEN {NOW} AND {NOW} + INTERVAL 24 HOUR"""

CHART_DEMAND_FORECAST = f"""
SELECT target, entity, date_trunc('hour', forecast_ts) AS hour_bucket,
    count(*) AS prediction_count, avg(yhat) AS avg_yhat
FROM forecast_predictions WHERE forecast_ts >= {NOW} GROUP BY ALL"""

CHART_SEASONAL_CAPACITY = select("""
SELECT date_trunc('month', snapshot_ts)::DATE AS month_start, department_id,
    count(*) AS snapshot_count, avg(rate) AS avg_occupancy
FROM snapshots GROUP BY ALL""")

CHART_EFFICIENCY_SCORE = select(f"""
SELECT count(*) AS snapshot_count, avg(rate) AS avg_occupancy,
    avg((rate >= 0.95)::INT) AS overload_share,
    avg_occupancy * (1 - overload_share) AS efficiency_score
FROM snapshots WHERE snapshot_ts >= {NOW} - INTERVAL 12 MONTH""")

CHART_ADMISSIONS_BY_CHAPTER = select("""
SELECT date_trunc('month', admit_ts)::DATE AS month_start, chapter, count(*) AS admission_count
FROM stays JOIN codes USING (icd10_code) GROUP BY ALL""")

_LAST_HOUR_SNAPSHOT_COUNT = (
    f"SELECT count(*) FROM snapshots WHERE snapshot_ts >= {NOW} - INTERVAL 1 HOUR"
)
_ALERT_RULES = {
    ("capacity_breach", 0): f"{_LAST_HOUR_SNAPSHOT_COUNT} AND rate >= 0.85",
    ("critical_capacity", 0): f"{_LAST_HOUR_SNAPSHOT_COUNT} AND rate >= 0.95",
    (
        "er_wait_spike",
        1.5,
    ): f"""SELECT max(avg_wait_minutes / nullif(wait_7d_rolling_avg, 0))
        FROM rolling_waits WHERE hour_bucket >= {NOW} - INTERVAL 2 HOUR""",
    ("predicted_surge", 0.9): f"""SELECT max(yhat_upper) FROM forecast_predictions
        WHERE model_name = 'bed_occupancy'
            AND forecast_ts BETWEEN {NOW} AND {NOW} + INTERVAL 4 HOUR""",
    ("forecast_drift", 0.15): f"""SELECT avg(ape) FROM compared
        WHERE forecast_ts >= {NOW} - INTERVAL 7 DAY""",
    ("response_degradation", 20): f"""SELECT max(p90_response_minutes) FROM zone_hours
        WHERE hour_bucket >= {NOW} - INTERVAL 3 HOUR""",
}
ALERT_SWEEP = select(
    *(
        f"""SELECT '{alert}' AS alert, figure::DOUBLE AS observed, {threshold}::DOUBLE AS threshold,
            coalesce(figure > {threshold} + 1e-9, false) AS fired
        FROM ({metric_sql}) AS measured(figure)"""
        for (alert, threshold), metric_sql in _ALERT_RULES.items()
    )
)

CAPACITY_ALERT_HISTORY = select("""
SELECT hospital_id, checked_at, count(*) FILTER (rate >= 0.85) AS breach_count,
    count(*) FILTER (rate >= 0.95) AS critical_count, max(rate) AS max_occupancy
FROM (
    SELECT *, date_trunc('hour', snapshot_ts) + to_hours(unnest([0, 1, 2])) AS checked_at
    FROM snapshots)
WHERE snapshot_ts BETWEEN checked_at - INTERVAL 1 HOUR AND checked_at
GROUP BY ALL HAVING breach_count > 0""")

ER_SPIKE_HISTORY = select("""
SELECT * EXCLUDE (p90_wait_minutes),
    avg_wait_minutes / nullif(wait_7d_rolling_avg, 0) AS spike_ratio
FROM rolling_waits WHERE spike_ratio > 1.5 + 1e-9""")

RESPONSE_ALERT_HISTORY = select("""
SELECT zone, checked_at, count(*) FILTER (p90_response_minutes > 20 + 1e-9) AS slow_hours,
    max(p90_response_minutes) AS max_p90_response
FROM (SELECT *, hour_bucket + to_hours(unnest([1, 2, 3])) AS checked_at FROM zone_hours)
GROUP BY ALL HAVING slow_hours > 0""")
