"""Sample feeds extended with edge-case rows.

The added rows are synthetic and deliberately corrupted: nulls, padded and colliding IDs,
timestamps on and around every boundary, measures at and beyond their limits, malformed JSON,
duplicates, and an ingest sequence that is inconsistent with the landing times.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import PATIENT_ID, build_feed_table
from wardcast.queries.context import REPORTING_TIME as NOW
from wardcast.sources.feeds import EVENT_TIME, SCHEMAS

TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
TEXTS = ["", " ", 'a,"b"\\|', "line\r\nbreak\n", "007", "é😀", "\\N", "x" * 3000]

_LANDING_TIMES = [
    datetime(2025, 3, 9, 2),
    datetime(2026, 1, 1),
    datetime(2026, 1, 25),
    NOW - HOUR / 2,
]
_BOUNDARY_TIMES = [
    NOW - hours * HOUR
    for hours in (0, 1, 2, 3, 24, 48, 168, 216, 360, 672, 720, 10_000)
]
_TIMES = [
    *_BOUNDARY_TIMES,
    *(boundary - TICK for boundary in _BOUNDARY_TIMES),
    datetime(1900, 1, 1, 0, 30),
    datetime(2024, 1, 1) - TICK,
    datetime(2024, 1, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 11, 2, 1, 30),
]

# Maps each column to (typical values, edge-case values).
_VALUES = {
    "batch_id": (["odd-1", "odd-2", "odd-3"], [""]),
    "source_record_id": ([f"odd-{n}" for n in range(6)], [None, "", "odd-1 "]),
    "hospital_id": (
        ["H00001", "H00002", "ED", "H/9"],
        [None, "", "ALL", " H00001", "nowhere"],
    ),
    "department_id": (["ED", "ICU"], [None, "", "icu"]),
    "patient_pseudo_id": (
        [PATIENT_ID, "cd" * 32],
        [None, "", PATIENT_ID + "\n", PATIENT_ID.upper()],
    ),
    "icd10_code": (["A10", "B20"], [None, "a10", "A1"]),
    "zone": (["Z1", "Z2"], [None, "", "Z1\n", "z1"]),
    "los_hours": ([1.005, 30.0, None], [-0.1, 0.0, 8760.0, 999999.99, 1e6, 1e300]),
    "wait_minutes": (
        [0.25, 12.35, 80.0],
        [None, -1.0, 0.0, 1440.5, 2880.0, 999999.9, 1e6],
    ),
    "response_minutes": ([7.45, 20.0, 31.0], [None, -1.0, 0.0, 360.0, 99999.9, 1e5]),
    "temp_c": ([-3.25, 11.0], [None, -40.0, 999.9, -1000.0]),
    "precip_mm": ([0.0, 1.55], [None, -1.0, 200.0, 1e4]),
    "triage_level": ([1, 5], [None, 0, 6]),
    "priority": ([1, 3], [None, 0, 4]),
    "beds_total": ([20, 32], [None, -1, 0, 500, 2**31 - 1]),
    "beds_occupied": ([1, 17, 19, 31], [None, -1, 0, 2**31 - 1]),
    "staff_on_shift": ([3, 8], [None, -1, 0, 201]),
    "name": (["General", "A|b"], [None, *TEXTS]),
    "region": (["north", "south"], [None, "", "North", "a:b"]),
    "bed_capacity": ([100], [None, 0]),
    "trauma_level": ([2], [None, 9]),
    "staff_id": (["S1", "S2", "S3"], [None, ""]),
    "role": (["nurse", "admin"], [None, "", "Nurse"]),
    "seniority": (["mid"], [None, ""]),
    "fte": (
        [Decimal("0.80"), Decimal("1.00")],
        [None, Decimal("0.00"), Decimal("1.01")],
    ),
    "mrn": (["R-1", "R-2"], [None, *TEXTS]),
    "sex": (["F", None], ["f", ""]),
    "age_band": (["0-17", "80+"], [None, "unknown"]),
    "zip3": (["007"], [None, ""]),
    "birth_year": ([1950], [None, -1]),
    "description": (["Fever", "Cough"], [None, ""]),
    "chapter": (["I", "II"], [None]),
    "is_chronic": ([True, False], [None]),
}

_INVALID_PAYLOADS = [
    "",
    "null",
    "[1]",
    '"text"',
    "{broken",
    "{}",
    '{"hospital_id": {"id": 1}}',
]
_METRICS = [
    '{"mape": 0.1}',
    '{"mape": 1}',
    '{"mape": "0.01"}',
    '{"a": {"mape": 0}}',
    *_INVALID_PAYLOADS,
]
_VISIT_OVERRIDES = [
    {},
    {"extra": [1]},
    {"triage_level": 2.0, "wait_minutes": 5},
    {"triage_level": 2.5},
    {"triage_level": "2"},
    {"triage_level": 2**40},
    {"wait_minutes": True},
    {"wait_minutes": None},
    {"arrival_ts": "2026-01-05 10:11:12.5+00:00"},
    {"arrival_ts": "2026-02-30 10:11:12+00:00"},
    {"arrival_ts": 2026},
    {"hospital_id": 7},
]


def write_edge_case_feeds(sample_dir: Path, output_dir: Path, seed: int = 7) -> None:
    """Write each sample feed to the output directory with edge-case rows appended."""
    rng = random.Random(seed)
    operational_rows = {
        "forecast_predictions": _predictions(rng),
        "model_versions": _generate_model_versions(rng),
        "dead_letter_queue": _generate_dead_letters(rng),
    }
    for name in SCHEMAS:
        edge_cases = build_feed_table(
            name, operational_rows.get(name) or _generate_landed_rows(rng, name)
        )
        sample = pq.read_table(sample_dir / f"{name}.parquet").cast(edge_cases.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{name}.parquet"
        )


def _generate_landed_rows(rng: random.Random, feed: str) -> list[dict]:
    rows = []
    for row_number in range(1, 400 if feed in EVENT_TIME else 60):
        row = {
            column: rng.choice(edge_values if rng.random() < 0.12 else typical_values)
            for column, (typical_values, edge_values) in _VALUES.items()
        }
        landed_at = rng.choice([*_LANDING_TIMES, NOW + row_number * TICK])
        # Only the last batches get far-future event times; otherwise every later row would be late.
        event_times = [time for time in _TIMES if time <= landed_at + HOUR] + [None]
        if landed_at > NOW and row_number > 380:
            event_times = [
                NOW + 5 * HOUR,
                datetime(2028, 1, 1) - TICK,
                datetime(2028, 1, 1),
            ]
        row[EVENT_TIME.get(feed, "ts")] = rng.choice(event_times)
        row["discharge_ts"] = rng.choice([None, NOW, NOW - 100 * HOUR + TICK])
        row |= {
            "landed_at": landed_at,
            "ingest_seq": rng.choice([-row_number, 2**62 + row_number]),
        }
        rows += [row] * rng.choice([1] * 9 + [3])
    return rows


def _predictions(rng: random.Random) -> list[dict]:
    return [
        {
            "prediction_id": -row_number,
            "model_name": rng.choice(
                ["bed_occupancy", "er_wait", "ambulance_demand", "other"]
            ),
            "target": "odd",
            "entity": rng.choice(["ALL", "ED", "H00001", "H/9", "Z1", ""]),
            "forecast_ts": rng.choice(
                [*_TIMES, NOW + 4 * HOUR, NOW + 24 * HOUR + TICK]
            ),
            "predicted_at": NOW - row_number * HOUR + TICK,
            "yhat": rng.choice([0.0, 0.5, -1.0, 40.0]),
            "yhat_lower": rng.choice([None, 0.0, 0.85]),
            "yhat_upper": rng.choice([None, 0.85, 60.0]),
        }
        for row_number in range(1, 400)
    ]


def _generate_model_versions(rng: random.Random) -> list[dict]:
    return [
        {
            "model_id": -row_number,
            "entity": rng.choice(["", "odd"]),
            "trained_at": rng.choice(_LANDING_TIMES),
            "metrics": rng.choice(_METRICS),
            "artifact_path": "none",
        }
        for row_number in range(1, 60)
    ]


def _generate_dead_letters(rng: random.Random) -> list[dict]:
    visit = {
        "source_record_id": "odd-letter",
        "arrival_ts": "2026-01-05 10:11:12+00:00",
        "hospital_id": "H00001",
        "patient_pseudo_id": PATIENT_ID,
        "triage_level": 2,
        "wait_minutes": 5.5,
    }
    payloads = [
        json.dumps(visit | overrides) for overrides in _VISIT_OVERRIDES
    ] + _INVALID_PAYLOADS
    return [
        {
            "dlq_id": -row_number,
            "source_table": "warehouse.fact_emergency_visits",
            "payload": payload,
            "error_reason": rng.choice(["", ":", "kind: a: b", "no colon"]),
            "replay_status": (
                "pending" if row_number <= len(payloads) else rng.choice([None, "odd"])
            ),
        }
        for row_number, payload in enumerate(payloads * 2, start=1)
    ]
