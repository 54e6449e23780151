"""Builders for feed rows with realistic defaults, so tests specify only the relevant fields.

All ids, record numbers and patient details here are synthetic.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardcast.sources.feeds import SCHEMAS

START = datetime(2026, 1, 10)
PATIENT_ID = "ab" * 32

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "decimal(3,2)": pa.decimal128(3, 2),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

_DEFAULTS = {
    "landed_at": START,
    "batch_id": "batch",
    "hospital_id": "H1",
    "department_id": "ED",
    "patient_pseudo_id": PATIENT_ID,
    "icd10_code": "A10",
    "admit_ts": START,
    "arrival_ts": START,
    "dispatch_ts": START,
    "snapshot_ts": START,
    "los_hours": 24.0,
    "triage_level": 3,
    "wait_minutes": 30.0,
    "beds_total": 20,
    "beds_occupied": 10,
    "staff_on_shift": 4,
    "zone": "Z1",
    "priority": 2,
    "response_minutes": 9.0,
    "name": "General",
    "region": "north",
    "bed_capacity": 200,
    "staff_id": "S1",
    "role": "nurse",
    "seniority": "mid",
    "fte": Decimal("0.80"),
    "mrn": "R-1",
    "sex": "F",
    "age_band": "40-64",
    "description": "Fever",
    "chapter": "I",
    "model_name": "er_wait",
    "entity": "H1",
    "trained_at": START,
    "failed_at": START,
    "error_reason": "write_timeout",
    "replay_status": "pending",
}


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after ``START``."""
    return START + timedelta(hours=hours)


def make_long_id(seed: int) -> str:
    """Return a random 1,000-digit hex id, long enough to dominate the row size."""
    return random.Random(seed).randbytes(500).hex()


def build_feed_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table for a feed, deriving unspecified ids from each row's position."""
    columns = [column.split() for column in " ".join(SCHEMAS[name].split()).split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )

    def fill_defaults(row_number: int, row: Mapping) -> dict:
        ids = {schema.names[0]: row_number, "source_record_id": f"R{row_number}"}
        return {**_DEFAULTS, **ids, "model_version": f"v{row_number}", **row}

    return pa.Table.from_pylist(
        [fill_defaults(*entry) for entry in enumerate(rows, start=1)], schema
    )


def write_feeds(
    output_dir: Path, rows_by_feed: Mapping[str, Sequence[Mapping]]
) -> None:
    """Write all feeds to Parquet.

    Unless overridden, hospitals, patients and diagnoses get one default row; the rest are empty.
    """
    rows_by_feed = {
        "hospitals": [{}],
        "patients": [{}],
        "diagnoses": [{}],
        **rows_by_feed,
    }
    for name in SCHEMAS:
        pq.write_table(
            build_feed_table(name, rows_by_feed.get(name, [])),
            output_dir / f"{name}.parquet",
        )
