"""Fact table definitions: required dimension references, constraints and column transformations."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardcast.functions.clock import time_key
from wardcast.functions.predicates import in_calendar, in_range
from wardcast.operators.constraints import Constraints
from wardcast.sources.feeds import EVENT_FEEDS, EVENT_TIME
from wardcast.sources.warehouse import Table

# Maps each natural key column to its surrogate key column in the fact tables.
SURROGATE_KEY_BY_ID = {
    "hospital_id": "hospital_key",
    "department_id": "department_key",
    "patient_pseudo_id": "patient_key",
    "icd10_code": "diagnosis_key",
}


@dataclass(frozen=True, eq=False)
class Fact:
    """A fact table and its feed. ``stored_as`` maps columns to SQL expressions applied on write."""

    feed: str
    table: Table
    required_ids: tuple[str, ...]
    constraints: Constraints
    stored_as: Mapping[str, str]

    @property
    def event_time(self) -> str:
        return EVENT_TIME[self.feed]

    @property
    def is_event(self) -> bool:
        """Whether rows are events (first write wins, may be late) or snapshots (last write wins)."""
        return self.feed in EVENT_FEEDS

    @property
    def references(self) -> Constraints:
        """Referential integrity constraints that a row must satisfy after surrogate key lookup."""
        return {
            column: f"{SURROGATE_KEY_BY_ID[column]} IS NOT NULL"
            for column in self.required_ids
        }

    def to_stored(self, valid_df: DataFrame) -> DataFrame:
        """Convert matched, valid rows to the fact table's schema."""
        columns = {name: expr(sql) for name, sql in self.stored_as.items()}
        return valid_df.withColumns(
            {**columns, "time_key": time_key(self.event_time).cast("int")}
        )


ADMISSIONS = Fact(
    feed="admissions",
    table=Table(
        "warehouse", "fact_admissions", ("source_record_id", "admit_ts"), "admit_ts"
    ),
    required_ids=("hospital_id", "department_id", "patient_pseudo_id", "icd10_code"),
    constraints={
        "source_record_id": "source_record_id IS NOT NULL",
        "admit_ts": in_calendar("admit_ts"),
        "los_hours": f"los_hours IS NULL OR {in_range('los_hours', 0, 999999.99)}",
    },
    stored_as={
        "los_hours": "CAST(los_hours AS DECIMAL(8, 2))",
        "is_readmission": "false",
    },
)
ER_VISITS = Fact(
    feed="er_visits",
    table=Table(
        "warehouse",
        "fact_emergency_visits",
        ("source_record_id", "arrival_ts"),
        "arrival_ts",
    ),
    required_ids=("hospital_id", "patient_pseudo_id"),
    constraints={
        "source_record_id": "source_record_id IS NOT NULL",
        "arrival_ts": in_calendar("arrival_ts"),
        "triage_level": in_range("triage_level", 1, 5),
        "wait_minutes": in_range("wait_minutes", 0, 999999.9),
    },
    stored_as={
        "wait_minutes": "CAST(wait_minutes AS DECIMAL(7, 1))",
        "left_without_seen": "false",
    },
)
UTILIZATION = Fact(
    feed="utilization",
    table=Table(
        "warehouse",
        "fact_resource_utilization",
        ("hospital_id", "department_id", "snapshot_ts"),
        "snapshot_ts",
    ),
    required_ids=("hospital_id", "department_id"),
    constraints={
        "snapshot_ts": in_calendar("snapshot_ts"),
        "beds_total": "beds_total >= 0",
        "beds_occupied": "beds_occupied >= 0",
        "staff_on_shift": "staff_on_shift >= 0",
    },
    stored_as={"ventilators_in_use": "0"},
)
DISPATCHES = Fact(
    feed="dispatches",
    table=Table(
        "warehouse",
        "fact_ambulance_dispatch",
        ("source_record_id", "dispatch_ts"),
        "dispatch_ts",
    ),
    required_ids=(),
    constraints={
        "source_record_id": "source_record_id IS NOT NULL",
        "dispatch_ts": in_calendar("dispatch_ts"),
        "zone": "zone IS NOT NULL",
        "priority": in_range("priority", 1, 3),
        "response_minutes": in_range("response_minutes", 0, 99999.9),
        "temp_c": "temp_c IS NULL OR abs(temp_c) <= 999.9",
        "precip_mm": "precip_mm IS NULL OR abs(precip_mm) <= 9999.9",
    },
    stored_as={
        "hospital_id": "IF(hospital_key IS NULL, NULL, hospital_id)",
        "response_minutes": "CAST(response_minutes AS DECIMAL(6, 1))",
        "temp_c": "CAST(temp_c AS DECIMAL(4, 1))",
        "precip_mm": "CAST(precip_mm AS DECIMAL(5, 1))",
    },
)

FACTS = (ADMISSIONS, ER_VISITS, UTILIZATION, DISPATCHES)
EVENT_FACTS = tuple(fact for fact in FACTS if fact.is_event)
