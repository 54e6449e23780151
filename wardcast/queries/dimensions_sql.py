"""DuckDB SQL for the expected results of the dimension queries.

Surrogate key values and the format of audit row images are implementation-defined, so the
statements that end in ``_CONTENT`` omit those columns.
"""

from wardcast.queries.common_sql import is_holiday, season, time_key, union
from wardcast.queries.quality_sql import is_valid_sql

_HOSPITAL_SCD_SPEC = (
    "hospitals",
    "hospital_id",
    ["name", "region", "bed_capacity", "trauma_level"],
)
_STAFF_SCD_SPEC = ("staff", "staff_id", ["role", "seniority", "fte", "department_id"])


def _versions(
    feed: str, natural_key: str, tracked_columns: list[str], row_filter: str = "true"
) -> str:
    hash_input = " || '|' || ".join(
        f"coalesce({column}::VARCHAR, '')" for column in tracked_columns
    )
    window = f"OVER (PARTITION BY {natural_key} ORDER BY valid_from)"
    return f"""
        SELECT *, lead(valid_from) {window} AS valid_to, valid_to IS NULL AS is_current
        FROM (
            SELECT * FROM (
                SELECT {natural_key}, landed_at AS valid_from, {", ".join(tracked_columns)},
                    md5({hash_input}) AS row_hash
                FROM {feed} WHERE {is_valid_sql(feed)} AND {row_filter}
                QUALIFY row_number() OVER (
                    PARTITION BY {natural_key}, landed_at ORDER BY ingest_seq DESC) = 1)
            QUALIFY row_hash IS DISTINCT FROM lag(row_hash) {window})"""


def _diagnoses_sql(row_filter: str = "true") -> str:
    return f"""
        SELECT icd10_code, description, chapter, coalesce(is_chronic, false) AS is_chronic,
            min(landed_at) OVER (PARTITION BY icd10_code) AS first_landed_at
        FROM diagnoses
        WHERE icd10_code IS NOT NULL AND description IS NOT NULL AND chapter IS NOT NULL AND {row_filter}
        QUALIFY row_number() OVER (
            PARTITION BY icd10_code ORDER BY landed_at DESC, ingest_seq DESC) = 1"""


def _patients_sql(row_filter: str = "true") -> str:
    return f"""
        SELECT patient_pseudo_id, sex, age_band, landed_at AS first_landed_at
        FROM patients WHERE {is_valid_sql("patients")} AND {row_filter}
        QUALIFY row_number() OVER (
            PARTITION BY patient_pseudo_id ORDER BY landed_at, ingest_seq) = 1"""


REFERENCE_LISTS_UPSERT_CONTENT = _diagnoses_sql()
PATIENT_DIMENSION_CONTENT = _patients_sql()
HOSPITAL_HISTORY_CONTENT = _versions(*_HOSPITAL_SCD_SPEC)
STAFF_HISTORY_CONTENT = _versions(*_STAFF_SCD_SPEC)

PATIENT_AUDIT_LOG_CONTENT = f"""
SELECT patient_pseudo_id AS row_pk, first_landed_at AS occurred_at, 'INSERT' AS operation,
    first_landed_at AS version_from, 'dim_patient' AS table_name, 'dimension_job' AS app_user,
    NULL AS old_row
FROM ({PATIENT_DIMENSION_CONTENT})"""

STAFF_AUDIT_LOG_CONTENT = union(
    *(
        f"""SELECT staff_id AS row_pk, {time_column} AS occurred_at, '{operation}' AS operation,
            valid_from AS version_from, 'dim_staff' AS table_name, 'dimension_job' AS app_user
        FROM ({STAFF_HISTORY_CONTENT}) WHERE {time_column} IS NOT NULL"""
        for operation, time_column in (("INSERT", "valid_from"), ("UPDATE", "valid_to"))
    )
)

_CURRENT_ROW_COUNT = "count(*) FILTER (is_current)"
DAILY_DIMENSION_REFRESH = union(
    *(
        f"""SELECT {run_number} AS run_number, '{name}' AS dimension_name, count(*) AS row_count,
            {current_count} AS current_count, ({audit_count})::BIGINT AS audit_count FROM ({query})"""
        for run_number, row_filter in enumerate(
            ("landed_at < DATE '2026-01-01'", "true", "true"), start=1
        )
        for name, query, current_count, audit_count in (
            ("dim_department", "FROM range(5)", "count(*)", "0"),
            ("dim_diagnosis", _diagnoses_sql(row_filter), "count(*)", "0"),
            ("dim_patient", _patients_sql(row_filter), "count(*)", "count(*)"),
            (
                "dim_hospital",
                _versions(*_HOSPITAL_SCD_SPEC, row_filter),
                _CURRENT_ROW_COUNT,
                "0",
            ),
            (
                "dim_staff",
                _versions(*_STAFF_SCD_SPEC, row_filter),
                _CURRENT_ROW_COUNT,
                "count(*) + count(valid_to)",
            ),
        )
    )
)

HOUR_CALENDAR = f"""
SELECT {time_key("ts")} AS time_key, ts, hour(ts) AS hour_of_day, day(ts) AS day_of_month,
    isodow(ts) - 1 AS day_of_week, week(ts) AS iso_week, month(ts) AS month_number,
    {season("ts")} AS season, isodow(ts) >= 6 AS is_weekend, {is_holiday("ts")} AS is_holiday,
    coalesce(arrivals, 0) AS arrival_count
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2028-01-01', INTERVAL 1 HOUR) AS hours(ts)
LEFT JOIN (
    SELECT date_trunc('hour', arrival_ts) AS ts,
        count(DISTINCT (source_record_id, arrival_ts)) AS arrivals
    FROM er_visits WHERE source_record_id IS NOT NULL GROUP BY ALL) USING (ts)"""

ROSTER_CHANGE_LOG = """
WITH rosters AS (
    SELECT *, dense_rank() OVER (ORDER BY landed_at) AS roster FROM staff WHERE staff_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY landed_at, staff_id ORDER BY ingest_seq DESC) = 1)
SELECT dates.landed_at, coalesce(n.staff_id, o.staff_id) AS staff_id,
    CASE WHEN o.staff_id IS NULL THEN 'INSERT' WHEN n.staff_id IS NULL THEN 'DELETE'
        ELSE 'UPDATE' END AS operation,
    o.role AS old_role, n.role AS new_role, o.seniority AS old_seniority,
    n.seniority AS new_seniority, o.fte AS old_fte, n.fte AS new_fte,
    o.department_id AS old_department_id, n.department_id AS new_department_id
FROM rosters n FULL JOIN rosters o ON n.staff_id = o.staff_id AND n.roster = o.roster + 1
JOIN (SELECT DISTINCT roster, landed_at FROM rosters) dates
    ON dates.roster = coalesce(n.roster, o.roster + 1)
WHERE (o.staff_id, o.role, o.seniority, o.fte, o.department_id)
    IS DISTINCT FROM (n.staff_id, n.role, n.seniority, n.fte, n.department_id)"""
