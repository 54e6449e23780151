"""DuckDB SQL for the expected results of the forecast queries that need no iterative fitting."""

from wardcast.queries.common_sql import NOW, select

_FORECAST_ACTUAL_PAIRS = f"""(
    SELECT f.*, CASE model_name WHEN 'bed_occupancy' THEN r.actual
        WHEN 'er_wait' THEN w.avg_wait_minutes
        WHEN 'ambulance_demand' THEN coalesce(z.dispatch_count, 0) END AS actual
    FROM latest_forecasts f LEFT JOIN actual_rates r USING (entity, forecast_ts)
    LEFT JOIN wait_hours w ON w.hospital_id = entity AND w.hour_bucket = forecast_ts
    LEFT JOIN zone_hours z ON z.zone = entity AND z.hour_bucket = forecast_ts
    WHERE forecast_ts < {NOW})"""

_METRICS = """count(*) AS pair_count, sqrt(avg((actual - yhat) ** 2)) AS rmse,
    avg(abs(actual - yhat) / actual) FILTER (actual > 1e-6) AS mape,
    avg((actual BETWEEN yhat_lower - 1e-9 AND yhat_upper + 1e-9)::INT)
        FILTER (yhat_lower + yhat_upper IS NOT NULL) AS pi_coverage"""

FORECAST_ACCURACY = select(
    f"""
SELECT model_name, entity, {_METRICS} FROM {_FORECAST_ACTUAL_PAIRS} WHERE actual IS NOT NULL GROUP BY ALL"""
)

FORECAST_ACCURACY_BY_LEAD = select(f"""
SELECT floor((epoch_us(forecast_ts) - epoch_us(predicted_at)) / 3.6e9)::INT AS lead_hours,
    {_METRICS}
FROM forecast_predictions JOIN actual_rates USING (entity, forecast_ts)
WHERE model_name = 'bed_occupancy' GROUP BY ALL""")

FORECAST_DRIFT_CHECK = select(
    f"""
SELECT model_name, count(*) AS pair_count, avg(abs(yhat - actual) / actual) AS rolling_mape,
    rolling_mape > 0.15 AS needs_retrain
FROM {_FORECAST_ACTUAL_PAIRS} WHERE actual != 0 AND forecast_ts >= {NOW} - INTERVAL 7 DAY GROUP BY model_name"""
)

CHAMPION_CHALLENGER = """
SELECT model_id, model_name, entity, model_version, mape, min(mape) OVER earlier AS champion_mape,
    mape IS NOT NULL AND (champion_mape IS NULL OR mape < champion_mape) AS promoted,
    promoted AND mape = min(mape) OVER (PARTITION BY model_name, entity) AS is_active
FROM (
    SELECT *, IF(json_valid(metrics), metrics, '{}') AS document,
        IF(json_type(document, 'mape') IN ('UBIGINT', 'BIGINT', 'DOUBLE'),
            TRY_CAST(document ->> 'mape' AS DOUBLE), NULL) AS mape
    FROM model_versions)
WINDOW earlier AS (
    PARTITION BY model_name, entity ORDER BY trained_at, model_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

ER_WAIT_SEASONAL_BASELINE = select("""
WITH pairs AS (
    SELECT today.hospital_id, today.avg_wait_minutes AS y, before.avg_wait_minutes AS x
    FROM wait_hours today JOIN wait_hours before ON today.hospital_id = before.hospital_id
        AND today.hour_bucket = before.hour_bucket + INTERVAL 24 HOUR),
lines AS (
    SELECT hospital_id, count(*) AS pair_count,
        IF(max(x) - min(x) > 1e-9, regr_slope(y, x), 0) AS slope,
        avg(y) - slope * avg(x) AS intercept
    FROM pairs GROUP BY hospital_id HAVING count(*) >= 24)
SELECT lines.*, sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse,
    sqrt(avg((y - x) ** 2)) AS naive_rmse
FROM lines JOIN pairs USING (hospital_id) GROUP BY ALL""")
