"""DuckDB SQL for the expected results of the load and repair queries."""

from wardcast.queries import common_sql as common
from wardcast.queries import quality_sql as quality
from wardcast.queries.common_sql import (
    EVENT_TIMES,
    FACT_TIMES,
    NOW,
    select,
    time_key,
    union,
)

_PRIOR_BATCHES_WINDOW = (
    "ORDER BY landed_at GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)
QUALITY_GATES = (
    quality.GATE_ADMISSIONS,
    quality.GATE_ER_VISITS,
    quality.GATE_UTILIZATION,
    quality.GATE_DISPATCHES,
)
_SNAPSHOT_KEY = "hospital_id, department_id, snapshot_ts"


def mark_before(time_expr: str) -> str:
    return f"greatest(TIMESTAMP '2024-01-01', max({time_expr}) OVER ({_PRIOR_BATCHES_WINDOW}))"


def in_failed_batch_sql(*gates: str) -> str:
    return f"landed_at IN (SELECT landed_at FROM ({union(*gates)}) WHERE NOT success)"


def _foreign_keys_match_sql(feed: str) -> str:
    if feed == "dispatches":
        return "true"
    conditions = [
        f"{column} IN {quality.KNOWN_IDS[column]}"
        for column in quality.FOREIGN_KEYS[feed]
    ]
    return f"coalesce({' AND '.join(conditions)}, false)"


def classified_rows_sql(feed: str, source: str, blocked: str) -> str:
    time_column = FACT_TIMES[feed]
    dedup_key = (
        f"source_record_id, {time_column}" if feed in EVENT_TIMES else _SNAPSHOT_KEY
    )
    watermark = mark_before(f"IF(is_matched AND NOT is_blocked, {time_column}, NULL)")
    is_late = (
        f"{time_column} < {watermark} - INTERVAL 48 HOUR"
        if feed in EVENT_TIMES
        else "false"
    )
    return f"""(
        SELECT *, row_number() OVER (
            PARTITION BY verdict, {dedup_key} ORDER BY landed_at, ingest_seq) AS delivery
        FROM (
            SELECT *, CASE WHEN is_blocked THEN 'blocked' WHEN NOT is_matched THEN 'unmatched'
                WHEN {is_late} THEN 'late' WHEN NOT {quality.is_valid_sql(feed)} THEN 'invalid'
                ELSE 'accepted' END AS verdict
            FROM (SELECT *, {blocked} AS is_blocked, {_foreign_keys_match_sql(feed)} AS is_matched
                FROM {source})))"""


def _round_half_up_sql(column: str, precision: int, scale: int) -> str:
    return f"{column}::VARCHAR::DECIMAL({precision}, {scale}) AS {column}"


_STORAGE_CASTS = {
    "admissions": _round_half_up_sql("los_hours", 8, 2),
    "er_visits": _round_half_up_sql("wait_minutes", 7, 1),
    "dispatches": f"""{_round_half_up_sql("response_minutes", 6, 1)}, {_round_half_up_sql("temp_c", 4, 1)},
        {_round_half_up_sql("precip_mm", 5, 1)},
        IF(hospital_id IN {quality.KNOWN_IDS["hospital_id"]}, hospital_id, NULL) AS hospital_id""",
}


def event_facts_sql(
    feed: str, source: str | None = None, blocked: str = "false"
) -> str:
    return f"""(
        SELECT * REPLACE ({_STORAGE_CASTS[feed]}), {time_key(FACT_TIMES[feed])} AS time_key
        FROM {classified_rows_sql(feed, source or feed, blocked)}
        WHERE verdict = 'accepted' AND delivery = 1)"""


def snapshot_facts_sql(source: str, blocked: str = "false") -> str:
    return f"""(
        SELECT * FROM {classified_rows_sql("utilization", source, blocked)} WHERE verdict = 'accepted'
        QUALIFY row_number() OVER (PARTITION BY {_SNAPSHOT_KEY} ORDER BY ingest_seq DESC) = 1)"""


LOAD_ADMISSIONS = f"""
SELECT source_record_id, admit_ts, batch_id, time_key, hospital_id, department_id,
    patient_pseudo_id, icd10_code, discharge_ts, los_hours, false AS is_readmission
FROM {event_facts_sql("admissions")}"""

LOAD_ER_VISITS = f"""
SELECT source_record_id, arrival_ts, batch_id, time_key, hospital_id, patient_pseudo_id,
    triage_level, wait_minutes, false AS left_without_seen
FROM {event_facts_sql("er_visits")}"""

LOAD_DISPATCHES = f"""
SELECT source_record_id, dispatch_ts, batch_id, time_key, hospital_id, zone, priority,
    response_minutes, temp_c, precip_mm
FROM {event_facts_sql("dispatches")}"""

LOAD_UTILIZATION = f"""
SELECT {_SNAPSHOT_KEY}, batch_id, {time_key("snapshot_ts")} AS time_key, beds_total, beds_occupied,
    staff_on_shift, 0 AS ventilators_in_use
FROM {snapshot_facts_sql("utilization")}"""

HOURLY_WAREHOUSE_LOAD = union(
    *(
        f"""SELECT '{feed}' AS feed, landed_at, count(*) AS received,
            count(*) FILTER (verdict = 'blocked') AS blocked,
            count(*) FILTER (verdict = 'unmatched') AS unmatched,
            count(*) FILTER (verdict = 'late') AS late,
            count(*) FILTER (verdict = 'invalid') AS invalid,
            count(*) FILTER (verdict = 'accepted' AND delivery = 1) AS inserted,
            count(*) FILTER (verdict = 'accepted' AND delivery > 1) AS repeated
        FROM {classified_rows_sql(feed, feed, in_failed_batch_sql(*QUALITY_GATES))} GROUP BY landed_at"""
        for feed in FACT_TIMES
    )
)


def _freshness_status_sql(latest_ts: str) -> str:
    age_hours = f"(epoch_us(checked_at) - epoch_us({latest_ts})) / 3.6e9"
    return f"CASE WHEN {age_hours} <= 2 THEN 'pass' WHEN {age_hours} <= 6 THEN 'warn' ELSE 'error' END"


def _running_totals_sql(source: str, time_column: str) -> str:
    return f"""(
        SELECT landed_at, sum(count(*)) OVER so_far AS n, max(max({time_column})) OVER so_far AS newest
        FROM {source} GROUP BY landed_at WINDOW so_far AS (ORDER BY landed_at))"""


def _fact_freshness_sql(feed: str, time_column: str) -> str:
    inserted_rows = f"""(
        FROM {classified_rows_sql(feed, feed, in_failed_batch_sql(*QUALITY_GATES))}
        WHERE verdict = 'accepted' AND delivery = 1)"""
    return f"""
        SELECT '{feed}' AS feed, checked_at, coalesce(facts.n, 0)::BIGINT AS fact_count,
            facts.newest AS newest_ts,
            (epoch_us(checked_at) - epoch_us(facts.newest)) / 3.6e9 AS age_hours,
            {_freshness_status_sql("facts.newest")} AS status, {_freshness_status_sql("raw.newest")} AS raw_status,
            status != raw_status AND (status = 'error' OR raw_status = 'pass') AS load_behind
        FROM generate_series(TIMESTAMP '2025-01-01', {NOW}, INTERVAL 1 HOUR) AS hours(checked_at)
        ASOF LEFT JOIN {_running_totals_sql(inserted_rows, time_column)} AS facts ON checked_at >= facts.landed_at
        ASOF LEFT JOIN {_running_totals_sql(feed, time_column)} AS raw ON checked_at >= raw.landed_at"""


STORED_FACT_FRESHNESS = union(
    *(_fact_freshness_sql(*feed_spec) for feed_spec in FACT_TIMES.items())
)

HIGH_WATER_HISTORY = union(
    *(f"""SELECT '{feed}' AS feed, landed_at, mark AS mark_before,
            greatest(mark, max(ts)) AS mark_after, count(*) FILTER (ts >= mark) AS fresh_rows,
            count(*) FILTER (ts < mark AND ts >= mark - INTERVAL 48 HOUR) AS grace_rows,
            count(*) FILTER (ts < mark - INTERVAL 48 HOUR) AS late_rows,
            count(*) - count(ts) AS undated_rows
        FROM (SELECT landed_at, {time_column} AS ts, {mark_before(time_column)} AS mark FROM {feed})
        GROUP BY landed_at, mark""" for feed, time_column in EVENT_TIMES.items())
)


def _backfilled_facts_sql(feed: str) -> str:
    source = f"""(SELECT * REPLACE ({NOW} AS landed_at) FROM {feed}
        WHERE {FACT_TIMES[feed]} >= {NOW} - INTERVAL 10000 HOUR)"""
    return (
        event_facts_sql(feed, source)
        if feed in EVENT_TIMES
        else snapshot_facts_sql(source)
    )


_BACKFILLED_TABLES = {
    "load_admissions": (_backfilled_facts_sql("admissions"), "los_hours"),
    "load_er_visits": (_backfilled_facts_sql("er_visits"), "wait_minutes"),
    "load_dispatches": (_backfilled_facts_sql("dispatches"), "response_minutes"),
    "load_utilization": (_backfilled_facts_sql("utilization"), "beds_occupied"),
    "mart_occupancy_hourly": (
        common.snapshots_of(_backfilled_facts_sql("utilization")),
        "rate",
    ),
    "mart_er_wait_rolling": (
        common.rolling_waits_sql(
            common.hourly_waits_sql(
                common.staged_visits_sql(_backfilled_facts_sql("er_visits"))
            )
        ),
        "wait_7d_rolling_avg",
    ),
    "mart_ambulance_zone_hour": (
        common.zone_hours_sql(_backfilled_facts_sql("dispatches")),
        "p90_response_minutes",
    ),
    "mart_admissions_by_diagnosis": (
        f"""(SELECT count(*) AS stay_count
            FROM {common.staged_stays_sql(_backfilled_facts_sql("admissions"))} JOIN codes USING (icd10_code)
            GROUP BY date_trunc('month', admit_ts), icd10_code)""",
        "stay_count",
    ),
}
BACKFILL_FROM_RAW = select(
    *(
        f"""SELECT '{name}' AS table_name, count(*) AS row_count,
            sum({measure})::DOUBLE AS measure_sum FROM {source}"""
        for name, (source, measure) in _BACKFILLED_TABLES.items()
    )
)

_TEXT = "VARCHAR"
_TIME = "TIMESTAMP"
_WHOLE = "INTEGER"
_NUMBER = "DOUBLE"

# Fact table and payload schema per event feed, excluding the fields common to all three feeds.
_PAYLOAD_SCHEMAS = {
    "admissions": (
        "fact_admissions",
        dict.fromkeys(("department_id", "patient_pseudo_id", "icd10_code"), _TEXT)
        | {"los_hours": _NUMBER, "discharge_ts": _TIME},
    ),
    "er_visits": (
        "fact_emergency_visits",
        {"patient_pseudo_id": _TEXT, "triage_level": _WHOLE, "wait_minutes": _NUMBER},
    ),
    "dispatches": (
        "fact_ambulance_dispatch",
        {"zone": _TEXT, "priority": _WHOLE}
        | dict.fromkeys(("response_minutes", "temp_c", "precip_mm"), _NUMBER),
    ),
}
_REPLAY_OUTCOME_COLUMNS = """dlq_id, source_table, IF(ok, 'succeeded', 'failed_again') AS replay_status, inserted,
    TIMESTAMP '2026-02-01 04:00:00' AS replayed_at"""


def _replayed_dead_letters_sql(feed: str, table_prefix: str) -> str:
    time_column, (table, schema) = EVENT_TIMES[feed], _PAYLOAD_SCHEMAS[feed]
    schema = schema | {
        "source_record_id": _TEXT,
        "hospital_id": _TEXT,
        time_column: _TIME,
    }
    field_exprs = []
    for name, data_type in schema.items():
        raw_value = f"(document ->> '{name}')"
        json_type = f"json_type(document, '{name}')"
        type_check = f"{json_type} NOT IN ('OBJECT', 'ARRAY')"
        if data_type in (_WHOLE, _NUMBER):
            type_check = f"{json_type} IN ('UBIGINT', 'BIGINT', 'DOUBLE')"
        if data_type == _WHOLE:
            type_check += f" AND TRY_CAST({raw_value} AS DOUBLE) % 1 = 0"
        field_exprs.append(
            f"IF({type_check}, TRY_CAST({raw_value} AS {data_type}), NULL) AS {name}"
        )
    is_parseable = " AND ".join(
        f"({name} IS NULL) = ((document ->> '{name}') IS NULL)" for name in schema
    )
    return f"""(
        SELECT letters.*, ok AND facts.time_key IS NULL
            AND dlq_id = min(dlq_id) OVER (PARTITION BY ok, source_record_id, {time_column}) AS inserted
        FROM (
            SELECT *, {is_parseable} AND {_foreign_keys_match_sql(feed)} AND {quality.is_valid_sql(feed)} AS ok
            FROM (SELECT dlq_id, source_table, document, {", ".join(field_exprs)} FROM {quality.DEAD_LETTERS}
                WHERE replay_status = 'pending' AND source_table = '{table_prefix}{table}')) AS letters
        LEFT JOIN {event_facts_sql(feed)} AS facts USING (source_record_id, {time_column}))"""


DEAD_LETTER_REPLAY = union(
    *(
        f"SELECT {_REPLAY_OUTCOME_COLUMNS} FROM {_replayed_dead_letters_sql(feed, 'warehouse.')}"
        for feed in _PAYLOAD_SCHEMAS
    )
)


def mart_metrics_sql(feed: str, facts: str) -> str:
    """Build the SQL for a feed's mart, projected to entity, period, total and measure columns."""
    return {
        "admissions": f"""(
            SELECT icd10_code AS entity, date_trunc('month', admit_ts) AS period,
                count(*) AS total, avg(hours) AS measure
            FROM {common.staged_stays_sql(facts)} JOIN codes USING (icd10_code) GROUP BY ALL)""",
        "er_visits": f"""(
            SELECT hospital_id AS entity, hour_bucket AS period, visit_count AS total,
                wait_7d_rolling_avg AS measure
            FROM {common.rolling_waits_sql(common.hourly_waits_sql(common.staged_visits_sql(facts)))})""",
        "dispatches": f"""(
            SELECT zone AS entity, hour_bucket AS period, dispatch_count AS total,
                p90_response_minutes AS measure
            FROM {common.zone_hours_sql(facts)})""",
        "utilization": f"""(
            SELECT hospital_id AS entity, snapshot_ts AS period, beds_used AS total, rate AS measure
            FROM {common.snapshots_of(facts)})""",
    }[feed]


def _late_replay_sql(feed: str, entity_column: str, time_grain: str) -> str:
    join_template = f"{{0}}.entity = {entity_column} AND {{0}}.period = date_trunc('{time_grain}', {EVENT_TIMES[feed]})"
    return f"""
        WITH replayed AS {_replayed_dead_letters_sql(feed, "")}, loaded AS {event_facts_sql(feed)}, merged AS (
            FROM loaded UNION ALL BY NAME
            SELECT * REPLACE ({_STORAGE_CASTS[feed]}) FROM replayed WHERE inserted)
        SELECT {_REPLAY_OUTCOME_COLUMNS}, IF(inserted, coalesce(earlier.total, 0), NULL) AS count_before,
            IF(inserted, coalesce(final.total, 0), NULL) AS count_after,
            IF(inserted, final.measure, NULL) AS measure_after
        FROM replayed
        LEFT JOIN {mart_metrics_sql(feed, "loaded")} AS earlier ON {join_template.format("earlier")}
        LEFT JOIN {mart_metrics_sql(feed, "merged")} AS final ON {join_template.format("final")}"""


LATE_LETTERS_REPLAY = select(
    _late_replay_sql("admissions", "icd10_code", "month"),
    _late_replay_sql("er_visits", "hospital_id", "hour"),
    _late_replay_sql("dispatches", "zone", "hour"),
)

LATE_ROWS_BACKFILL = f"""
SELECT zone, date_trunc('hour', dispatch_ts) AS hour_bucket,
    count(*) FILTER (NOT is_late) AS count_before, count(*) AS count_after,
    quantile_cont(response_minutes, 0.9) FILTER (NOT is_late) AS p90_before,
    quantile_cont(response_minutes, 0.9) AS p90_after
FROM (
    WITH marked AS (
        SELECT *, dispatch_ts < {mark_before("dispatch_ts")} - INTERVAL 48 HOUR AS is_late
        FROM dispatches)
    FROM {common.staged_calls_sql("marked")})
GROUP BY ALL HAVING bool_or(is_late)"""

BATCH_ROLLBACK = select("""
SELECT date_trunc('month', arrival_ts)::DATE AS month_start, count(*) AS facts_before,
    count(*) FILTER (is_bad) AS facts_removed, count(*) FILTER (NOT is_bad) AS facts_after,
    count(DISTINCT batch_id) FILTER (is_bad) AS batches_removed,
    coalesce(sum(wait_minutes) FILTER (NOT is_bad), 0) AS wait_sum_after
FROM (
    SELECT *, batch_id IN (
        SELECT batch_id FROM er_visits
        WHERE NOT regexp_full_match(patient_pseudo_id, '[0-9a-f]{64}')) AS is_bad
    FROM visits)
GROUP BY ALL""")

LAND_RAW_FEEDS = union(
    *(
        f"""SELECT '{feed}' AS table_name, column_name, (SELECT count(*) FROM {feed}) AS row_count,
            (SELECT count(*) FROM {feed}) - count(text) AS null_count,
            IF(column_type = 'VARCHAR', coalesce(sum(length(text)), 0), NULL)::BIGINT AS char_count
        FROM (DESCRIBE {feed})
        LEFT JOIN (
            UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {feed}) ON COLUMNS(*)
            INTO NAME column_name VALUE text) USING (column_name)
        WHERE column_name != 'mrn' GROUP BY column_name, column_type"""
        for feed in ("hospitals", "patients", "weather", *FACT_TIMES)
    )
)

# Surrogate key values are implementation-defined, so those columns are omitted.
CONFORM_RECENT_ROWS_CONTENT = union(
    *(
        f"""SELECT DISTINCT '{feed}' AS feed, ingest_seq, {time_column} AS event_ts,
            {time_key(time_column)} AS time_key,
            IF(hospital_id IN {quality.KNOWN_IDS["hospital_id"]}, hospital_id, NULL) AS hospital_id
        FROM {feed} WHERE {time_column} >= {NOW} - INTERVAL 2 HOUR AND {_foreign_keys_match_sql(feed)}"""
        for feed, time_column in FACT_TIMES.items()
    )
)
