"""DuckDB reference SQL for the data quality queries."""

from wardcast.queries.common_sql import (
    DEPARTMENTS,
    EVENT_TIMES,
    FACT_TIMES,
    NOW,
    select,
    union,
)

_IS_VALID_PSEUDONYM = "regexp_full_match(patient_pseudo_id, '[0-9a-f]{64}')"
_IS_UNIQUE_IN_BATCH = """CASE WHEN source_record_id IS NOT NULL
    THEN count(*) OVER (PARTITION BY landed_at, source_record_id) = 1 END"""


def _quality_gate_sql(
    feed: str, required_columns: list[str], *rules: tuple[str, str, str, int]
) -> str:
    """Build SQL that evaluates each quality rule for each batch of a feed.

    Each rule is a tuple of (column, rule name, condition, failures allowed per 1,000 checked rows).
    """
    not_null_rules = [
        (column, "not_null", f"{column} IS NOT NULL", 0) for column in required_columns
    ]
    return union(
        *(
            f"""SELECT landed_at, '{column}' AS column_name, '{rule_name}' AS rule_name,
                count(holds) AS checked, count(*) FILTER (NOT holds) AS unexpected,
                unexpected * 1000 <= checked * {max_failures_per_1000} AS success
            FROM (SELECT landed_at, {condition} AS holds FROM {feed}) GROUP BY landed_at"""
            for column, rule_name, condition, max_failures_per_1000 in [
                *not_null_rules,
                *rules,
            ]
        )
    )


GATE_ADMISSIONS = _quality_gate_sql(
    "admissions",
    ["source_record_id", "admit_ts", "hospital_id"],
    ("source_record_id", "unique", _IS_UNIQUE_IN_BATCH, 0),
    ("department_id", "in_set", f"department_id IN {DEPARTMENTS}", 0),
    ("icd10_code", "pattern", "regexp_matches(icd10_code, '^[A-Z][0-9][0-9]')", 0),
    ("patient_pseudo_id", "pattern", _IS_VALID_PSEUDONYM, 0),
    ("los_hours", "range", "los_hours BETWEEN 0 AND 8760", 1),
)
GATE_ER_VISITS = _quality_gate_sql(
    "er_visits",
    ["source_record_id", "arrival_ts"],
    ("source_record_id", "unique", _IS_UNIQUE_IN_BATCH, 0),
    ("triage_level", "in_set", "triage_level BETWEEN 1 AND 5", 0),
    ("wait_minutes", "range", "wait_minutes BETWEEN 0 AND 2880", 1),
    ("patient_pseudo_id", "pattern", _IS_VALID_PSEUDONYM, 0),
)
GATE_UTILIZATION = _quality_gate_sql(
    "utilization",
    ["snapshot_ts", "hospital_id"],
    ("department_id", "in_set", f"department_id IN {DEPARTMENTS}", 0),
    ("beds_total", "range", "beds_total BETWEEN 1 AND 500", 0),
    ("beds_occupied", "range", "beds_occupied BETWEEN 0 AND 500", 0),
    ("staff_on_shift", "range", "staff_on_shift BETWEEN 0 AND 200", 0),
    ("beds_total", "pair", "beds_total >= beds_occupied", 10),
)
GATE_DISPATCHES = _quality_gate_sql(
    "dispatches",
    ["source_record_id", "dispatch_ts"],
    ("source_record_id", "unique", _IS_UNIQUE_IN_BATCH, 0),
    ("zone", "pattern", "regexp_full_match(zone, 'Z[0-9]+')", 0),
    ("priority", "in_set", "priority BETWEEN 1 AND 3", 0),
    ("response_minutes", "range", "response_minutes BETWEEN 0 AND 360", 1),
    ("temp_c", "range", "temp_c BETWEEN -40 AND 50", 0),
    ("precip_mm", "range", "precip_mm BETWEEN 0 AND 200", 0),
)

# Each constraint must start with its column name, which is used as the error reason.
CONSTRAINTS = {
    "admissions": [
        "admit_ts >= DATE '2024-01-01' AND admit_ts < DATE '2028-01-01'",
        "los_hours IS NULL OR los_hours BETWEEN 0 AND 999999.99",
        "source_record_id IS NOT NULL",
    ],
    "er_visits": [
        "arrival_ts >= DATE '2024-01-01' AND arrival_ts < DATE '2028-01-01'",
        "source_record_id IS NOT NULL",
        "triage_level BETWEEN 1 AND 5",
        "wait_minutes BETWEEN 0 AND 999999.9",
    ],
    "utilization": [
        "beds_occupied >= 0",
        "beds_total >= 0",
        "snapshot_ts >= DATE '2024-01-01' AND snapshot_ts < DATE '2028-01-01'",
        "staff_on_shift >= 0",
    ],
    "dispatches": [
        "dispatch_ts >= DATE '2024-01-01' AND dispatch_ts < DATE '2028-01-01'",
        "precip_mm IS NULL OR precip_mm BETWEEN -9999.9 AND 9999.9",
        "priority BETWEEN 1 AND 3",
        "response_minutes BETWEEN 0 AND 99999.9",
        "source_record_id IS NOT NULL",
        "temp_c IS NULL OR temp_c BETWEEN -999.9 AND 999.9",
        "zone IS NOT NULL",
    ],
    "hospitals": [
        "bed_capacity > 0",
        "hospital_id IS NOT NULL",
        "name IS NOT NULL",
        "region IS NOT NULL",
        "trauma_level IS NULL OR trauma_level BETWEEN 1 AND 5",
    ],
    "staff": [
        "department_id IS NOT NULL",
        "fte > 0 AND fte <= 1",
        "role IN ('physician', 'nurse', 'paramedic', 'technician', 'admin')",
        "seniority IN ('junior', 'mid', 'senior')",
        "staff_id IS NOT NULL",
    ],
    "patients": [
        "age_band IN ('0-17', '18-39', '40-64', '65-79', '80+')",
        "patient_pseudo_id IS NOT NULL",
        "sex IS NULL OR sex IN ('F', 'M', 'O')",
    ],
}


def is_valid_sql(feed: str) -> str:
    return f"coalesce({' AND '.join(f'({rule})' for rule in CONSTRAINTS[feed])}, false)"


def _constraint_violations_sql(
    feed: str, batch_id_sql: str, status_sql: str, *payload_columns: str
) -> str:
    violation_exprs = [
        f"IF({rule}, NULL, '{rule.split()[0]}')" for rule in CONSTRAINTS[feed]
    ]
    json_fields = [
        (
            f"'{column}', strftime({column}, '%Y-%m-%dT%H:%M:%S.%f')"
            if column.endswith(("_at", "_ts"))
            else f"'{column}', {column}"
        )
        for column in ("ingest_seq", "landed_at", *payload_columns)
    ]
    return f"""
        SELECT DISTINCT '{feed}' AS feed, ingest_seq, {batch_id_sql} AS batch_id,
            concat_ws(',', {", ".join(violation_exprs)}) AS error_reason, {status_sql}
            json_object({", ".join(json_fields)})::VARCHAR AS payload
        FROM {feed} WHERE NOT {is_valid_sql(feed)}"""


_FACT_PAYLOAD_COLUMNS = {
    "admissions": """source_record_id admit_ts hospital_id department_id patient_pseudo_id
        icd10_code los_hours discharge_ts""",
    "er_visits": """source_record_id arrival_ts hospital_id patient_pseudo_id triage_level
        wait_minutes""",
    "utilization": "snapshot_ts hospital_id department_id beds_total beds_occupied staff_on_shift",
    "dispatches": """source_record_id dispatch_ts zone priority response_minutes temp_c precip_mm
        hospital_id""",
}
_DIMENSION_PAYLOAD_COLUMNS = {
    "hospitals": "hospital_id name region bed_capacity trauma_level",
    "staff": "staff_id role seniority fte department_id",
    "patients": "patient_pseudo_id sex age_band",
}
QUARANTINE_FACT_ROWS = union(
    *(
        _constraint_violations_sql(
            feed,
            "batch_id",
            "'pending' AS replay_status,",
            "batch_id",
            *columns.split(),
        )
        for feed, columns in _FACT_PAYLOAD_COLUMNS.items()
    )
)
QUARANTINE_DIMENSION_ROWS = union(
    *(
        _constraint_violations_sql(
            feed, "'00000000-0000-0000-0000-000000000000'", "", *columns.split()
        )
        for feed, columns in _DIMENSION_PAYLOAD_COLUMNS.items()
    )
)

DEAD_LETTERS = "(SELECT *, IF(json_valid(payload), payload, '{}') AS document FROM dead_letter_queue)"

DEAD_LETTER_NEXT_PAGE = f"""
SELECT dlq_id, source_table,
    row_number() OVER (PARTITION BY source_table ORDER BY failed_at, dlq_id) AS queue_position,
    failed_at, document ->> 'source_record_id' AS source_record_id,
    document ->> 'hospital_id' AS hospital_id,
    coalesce(document ->> 'admit_ts', document ->> 'arrival_ts', document ->> 'dispatch_ts')
        AS event_time_text
FROM {DEAD_LETTERS} WHERE replay_status = 'pending' QUALIFY queue_position <= 1000"""

DEAD_LETTER_TRIAGE = f"""
SELECT IF(starts_with(source_table, 'warehouse.'), source_table[11:], source_table) AS fact_table,
    replay_status, split_part(error_reason, ':', 1) AS error_kind,
    document ->> 'hospital_id' AS hospital_id, count(*) AS entry_count,
    count(DISTINCT batch_id) AS batch_count, min(failed_at) AS oldest_failed_at,
    max(failed_at) AS newest_failed_at
FROM {DEAD_LETTERS} WHERE replay_status IS DISTINCT FROM 'succeeded' GROUP BY ALL"""

DUPLICATE_RECORD_REPORT = union(
    *(
        f"""SELECT '{feed}' AS feed, source_record_id, count(*) AS row_count,
            count(DISTINCT ingest_seq) AS delivery_count, count(DISTINCT batch_id) AS batch_count,
            count(DISTINCT {time_col}) AS event_time_count, min(landed_at) AS first_landed_at,
            max(landed_at) AS last_landed_at
        FROM {feed} WHERE source_record_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""
        for feed, time_col in EVENT_TIMES.items()
    )
)

KNOWN_IDS = {
    "hospital_id": "(SELECT hospital_id FROM hospitals)",
    "patient_pseudo_id": "(SELECT patient_pseudo_id FROM patients)",
    "icd10_code": "(SELECT icd10_code FROM diagnoses)",
    "department_id": DEPARTMENTS,
}
FOREIGN_KEYS = {
    "admissions": ["hospital_id", "patient_pseudo_id", "icd10_code", "department_id"],
    "er_visits": ["hospital_id", "patient_pseudo_id"],
    "utilization": ["hospital_id", "department_id"],
    "dispatches": ["hospital_id"],
}
ORPHAN_REFERENCES = union(
    *(
        f"""SELECT '{feed}' AS feed, '{column}' AS column_name, count(*) AS row_count,
            count(*) - count(id) AS null_rows, count(orphan) AS orphan_rows,
            count(DISTINCT orphan) AS orphan_values
        FROM (SELECT {column} AS id, IF({column} IN {KNOWN_IDS[column]}, NULL, {column}) AS orphan
            FROM {feed})"""
        for feed, columns in FOREIGN_KEYS.items()
        for column in columns
    )
)

SOURCE_FRESHNESS = union(
    *(f"""SELECT '{feed}' AS feed, count(*) AS row_count, max({time_col}) AS newest_ts,
            (epoch_us({NOW}) - epoch_us(newest_ts)) / 3.6e9 AS age_hours,
            CASE WHEN age_hours IS NULL OR age_hours > 6 THEN 'error'
                WHEN age_hours > 2 THEN 'warn' ELSE 'pass' END AS status
        FROM {feed}""" for feed, time_col in FACT_TIMES.items())
)

_DUPLICATE_KEY_COUNT = """(SELECT count(*) FROM (
    SELECT 1 FROM snapshots GROUP BY snapshot_ts, hospital_id, department_id
    HAVING count(*) > 1))"""
_DATA_TESTS = {
    ("stage_admissions", "stays"): {
        "source_record_id_not_null": "count(*) - count(source_record_id)",
        "los_hours_range": "count(*) FILTER (hours NOT BETWEEN 0 AND 8760)",
    },
    ("visits", "visits"): {
        "triage_level_not_null": "count(*) - count(triage_level)",
        "triage_level_range": "count(*) FILTER (triage_level NOT BETWEEN 1 AND 5)",
        "wait_minutes_not_null": "count(*) - count(wait_minutes)",
    },
    ("mart_occupancy_hourly", "snapshots"): {
        "beds_occupied_not_null": "count(*) - count(beds_used)",
        "occupancy_rate_not_null": "count(*) - count(rate)",
        "occupancy_rate_range": "count(*) FILTER (rate NOT BETWEEN 0 AND 1)",
        "key_unique": _DUPLICATE_KEY_COUNT,
    },
    ("mart_er_wait_rolling", "wait_hours"): {
        "avg_wait_minutes_not_null": "count(*) - count(avg_wait_minutes)"
    },
    ("mart_ambulance_zone_hour", "zone_hours"): {
        "dispatch_count_not_null": "count(*) - count(dispatch_count)"
    },
}
MART_DATA_TESTS = select(
    *(
        f"""SELECT '{model}' AS model, '{test_name}' AS test_name, count(*) AS row_count,
            {failure_count_sql} AS failures, {failure_count_sql} = 0 AS passed FROM {relation}"""
        for (model, relation), tests in _DATA_TESTS.items()
        for test_name, failure_count_sql in tests.items()
    )
)
