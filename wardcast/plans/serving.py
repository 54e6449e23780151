"""Serving layer: narrow copies of the marts for dashboards, stored outside the warehouse."""

from __future__ import annotations

from wardcast.plans.marts import (
    ER_WAITS,
    OCCUPANCY,
    ZONE_HOURS,
    Marts,
    staff_ratio_by_shift,
)
from wardcast.session import run_in_parallel
from wardcast.sources.warehouse import Table, Warehouse

V_OCCUPANCY = Table("serving", "v_occupancy_hourly", OCCUPANCY.key, "snapshot_ts")
V_ER_WAITS = Table("serving", "v_er_wait_rolling", ER_WAITS.key, "hour_bucket")
V_ZONE_HOURS = Table("serving", "v_ambulance_zone_hour", ZONE_HOURS.key, "hour_bucket")
V_STAFF_RATIO = Table(
    "serving", "v_staff_ratio_by_shift", ("shift_date", "shift", "department_id")
)
SERVING_TABLES = (V_OCCUPANCY, V_ER_WAITS, V_ZONE_HOURS, V_STAFF_RATIO)


def publish(marts: Marts, serving: Warehouse) -> None:
    """Atomically overwrite the four serving tables and register each as a temp view."""
    with serving.change() as txn:

        def write_occupancy_and_staff_ratio() -> None:
            occupancy = marts.occupancy().select(
                *OCCUPANCY.key,
                "occupancy_rate",
                "patients_per_staff",
                "is_capacity_alert",
            )
            txn.replace(
                V_STAFF_RATIO, staff_ratio_by_shift(txn.replace(V_OCCUPANCY, occupancy))
            )

        zone_hours = marts.zone_hours().drop("avg_temp_c", "total_precip_mm")
        run_in_parallel(
            serving.spark,
            [
                write_occupancy_and_staff_ratio,
                lambda: txn.replace(V_ER_WAITS, marts.er_waits()),
                lambda: txn.replace(V_ZONE_HOURS, zone_hours),
            ],
        )
    for table in SERVING_TABLES:
        serving.read(table).createOrReplaceTempView(table.name)
