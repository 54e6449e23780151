import json
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.builders import at
from tests.compare import collect_sorted_rows
from wardcast.plans import audit, dimensions
from wardcast.plans.audit import AUDIT_LOG
from wardcast.plans.dimensions import (
    FED_DIMENSIONS,
    HOSPITALS,
    STAFF,
    refresh_dimensions,
)


@pytest.fixture
def feeds(make_feeds):
    next_day = {"landed_at": at(24)}
    return make_feeds(
        hospitals=[{}, next_day | {"region": "south"}],
        staff=[{}, next_day | {"seniority": "senior"}],
        patients=[{}, next_day | {"sex": "M"}],
        diagnoses=[{}, next_day | {"chapter": "II"}],
    )


def keys(warehouse):
    return {
        (dimension.feed, *row)
        for dimension in FED_DIMENSIONS
        for row in collect_sorted_rows(
            warehouse.read(dimension.table), *dimension.table.key, dimension.surrogate
        )
    }


def test_surrogate_keys_are_stable_and_restart_is_idempotent(
    feeds, warehouse, monkeypatch
):
    refresh_dimensions(feeds, warehouse, at(0))
    initial_keys = keys(warehouse)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(audit, "record", raise_interrupted)
        refresh_dimensions(feeds, warehouse)
    for _ in range(2):
        refresh_dimensions(feeds, warehouse, actor="night_run")

    assert {key[0] for key in keys(warehouse) ^ initial_keys} == {"hospitals", "staff"}
    assert initial_keys < keys(warehouse)
    assert collect_sorted_rows(
        warehouse.read(AUDIT_LOG), "table_name", "operation", "app_user"
    ) == [
        ("dim_patient", "INSERT", "dimension_job"),
        ("dim_staff", "INSERT", "dimension_job"),
        ("dim_staff", "INSERT", "night_run"),
        ("dim_staff", "UPDATE", "night_run"),
    ]


def test_audit_row_images_capture_state_at_time_of_change(feeds, warehouse):
    with warehouse.change() as txn:
        dimensions.refresh_staff(txn, feeds)

    def parse_state(row_image):
        return row_image and (
            json.loads(row_image)["seniority"],
            json.loads(row_image)["is_current"],
        )

    entries = warehouse.read(AUDIT_LOG).orderBy("occurred_at", "operation").collect()
    assert [
        (parse_state(entry.old_row), parse_state(entry.new_row)) for entry in entries
    ] == [
        (None, ("mid", True)),
        (None, ("senior", True)),
        (("mid", True), ("mid", False)),
    ]


def test_missing_staff_feed_is_skipped(feeds, warehouse):
    Path(feeds.path("staff")).unlink()
    refresh_dimensions(feeds, warehouse)
    assert warehouse.has(HOSPITALS.table)
    assert not warehouse.has(STAFF.table)


def test_surrogate_key_collision_aborts_commit(feeds, warehouse, monkeypatch):
    monkeypatch.setattr(dimensions, "surrogate_key", lambda *_: lit(1))
    with pytest.raises(dimensions.KeyCollisionError), warehouse.change() as txn:
        dimensions.refresh_hospitals(txn, feeds)
    assert warehouse.tables() == []
