"""DuckDB SQL for the expected results of the privacy and access control queries."""

from wardcast.queries.common_sql import FACT_TIMES, select, union


def _hmac_key_pad_sql(pad_byte: int) -> str:
    padded_key = bytes(key_byte ^ pad_byte for key_byte in b"test-key".ljust(64, b"\0"))
    return f"unhex('{padded_key.hex()}')"


def _with_region_sql(source: str) -> str:
    return f"""(
        SELECT *, (
            SELECT arg_max(h.region, h.ingest_seq) FROM hospitals h
            WHERE h.hospital_id = r.hospital_id AND h.region IS NOT NULL
                AND h.landed_at <= r.landed_at) AS region
        FROM {source} r)"""


def _first_registrations_sql(columns: str) -> str:
    return f"""
        SELECT patient_pseudo_id, {columns} FROM patients WHERE patient_pseudo_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY patient_pseudo_id ORDER BY ingest_seq) = 1"""


PSEUDONYMISE_PATIENTS = f"""
SELECT DISTINCT ingest_seq,
    sha256({_hmac_key_pad_sql(0x5C)} || unhex(sha256({_hmac_key_pad_sql(0x36)} || encode(mrn)))) AS pseudonym, sex, age_band
FROM patients"""

ENCRYPT_PATIENT_FIELDS = _first_registrations_sql(
    "zip3, birth_year, (zip3 IS NOT NULL)::INT + (birth_year IS NOT NULL)::INT AS encrypted_fields"
)

ANALYST_REGION_VIEW = select(f"""
SELECT source_record_id, dispatch_ts, zone, priority, response_minutes, hospital_id, region
FROM {_with_region_sql("calls")} WHERE region = 'north' OR region IS NULL""")

ANALYST_PATIENT_MIX = select(f"""
SELECT region, age_band, sex, count(*) AS stay_count,
    count(DISTINCT patient_pseudo_id) AS patient_count, avg(hours) AS avg_los_hours
FROM {_with_region_sql("stays")} JOIN ({_first_registrations_sql("sex, age_band")}) USING (patient_pseudo_id)
WHERE region IS NOT NULL GROUP BY ALL""")

ROLE_ACCESS_COUNTS = union(
    *(
        f"""WITH counted AS (
            SELECT region, count(*) AS n FROM {_with_region_sql(f"(SELECT DISTINCT * FROM {feed})")}
            GROUP BY region)
        SELECT principal, '{feed}' AS feed, (
            SELECT coalesce(sum(n), 0)::BIGINT FROM counted
            WHERE principal = 'admin' OR principal = 'analyst:' || region
                OR principal LIKE 'analyst%' AND region IS NULL AND {feed == "dispatches"})
            AS visible_rows
        FROM (SELECT unnest(['admin', 'viewer', 'analyst']) AS principal
            UNION SELECT 'analyst:' || region FROM hospitals WHERE region IS NOT NULL)"""
        for feed in FACT_TIMES
    )
)
