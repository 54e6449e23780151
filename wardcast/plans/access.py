"""Role-based access control, with row- and column-level security.

Admins read everything. Analysts read the marts, the dimensions without sensitive patient columns,
and the facts of their own region. Viewers read only the marts. These rules only filter what a
service returns to its users; the underlying directories need file system permissions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    explode,
    lit,
    struct,
    substring_index,
    try_divide,
    when,
    zeroifnull,
)

from wardcast.operators.dedupe import first_per_key
from wardcast.operators.joins import as_of_join
from wardcast.operators.series import ordered_window
from wardcast.plans.facts import DISPATCHES, FACTS, Fact
from wardcast.plans.privacy import SENSITIVE_COLUMNS
from wardcast.session import create_literal_df, union_all
from wardcast.sources.feeds import FACT_FEEDS, Feeds
from wardcast.sources.warehouse import Table, TableReader

ADMIN = "admin"
ANALYST = "analyst"
VIEWER = "viewer"

# The layers that each non-admin role may read.
_READABLE_LAYERS = {
    ANALYST: ("warehouse", "marts", "serving"),
    VIEWER: ("marts", "serving"),
}


@dataclass(frozen=True)
class Principal:
    """A user's role and, for analysts, an optional assigned region."""

    role: str
    region: str | None = None

    def require(self, layer: str) -> None:
        if self.role != ADMIN and layer not in _READABLE_LAYERS.get(self.role, ()):
            raise PermissionError(
                f"the role {self.role} may not read the {layer} layer"
            )


def with_region(df: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Add the hospital's ``region`` as of each row's ``landed_at``."""
    region_updates = (
        hospitals.filter("hospital_id IS NOT NULL AND region IS NOT NULL")
        .groupBy("hospital_id", "landed_at")
        .agg(F.max(struct("ingest_seq", "region")).alias("report"))
    )
    latest = F.max("report").over(ordered_window(["hospital_id"], "landed_at"))
    regions = region_updates.select(
        "hospital_id", "landed_at", latest["region"].alias("region")
    )
    return as_of_join(
        df, regions, "hospital_id", "landed_at", "region", spread_by="ingest_seq"
    )


def filter_visible_facts(
    principal: Principal, fact: Fact, df: DataFrame, hospitals: DataFrame
) -> DataFrame:
    """Return the fact rows that the principal may read, with their region.

    A later change of a hospital's region doesn't affect access to its earlier rows. Ambulance
    dispatches with no region are visible to all analysts.
    """
    principal.require(fact.table.layer)
    enriched = with_region(df, hospitals)
    if principal.role == ADMIN:
        return enriched
    is_visible = col("region") == lit(principal.region)
    if fact is DISPATCHES:
        is_visible |= col("region").isNull()
    return enriched.filter(is_visible)


def select_visible_columns(principal: Principal, df: DataFrame) -> DataFrame:
    """Drop sensitive patient columns, plaintext or encrypted, unless the principal is an admin."""
    return df if principal.role == ADMIN else df.drop(*SENSITIVE_COLUMNS)


def read_as(
    principal: Principal, reader: TableReader, table: Table, hospitals: DataFrame
) -> DataFrame:
    """Read a table with the principal's access rules applied. Raises PermissionError if denied."""
    principal.require(table.layer)
    df = select_visible_columns(principal, reader.read(table))
    for fact in FACTS:
        if fact.table == table:
            return filter_visible_facts(principal, fact, df, hospitals)
    return df


def patient_mix(
    stays: DataFrame, hospitals: DataFrame, patients: DataFrame
) -> DataFrame:
    """Aggregate stays by region, age band and sex, using only analyst-visible patient columns."""
    redacted_patients = select_visible_columns(Principal(ANALYST), patients)
    unique_patients = first_per_key(
        redacted_patients, ["patient_pseudo_id"], "ingest_seq"
    )
    # Pre-aggregate by region and patient to avoid a distinct count and skew from frequent patients.
    per_patient = (
        with_region(stays, hospitals)
        .filter("region IS NOT NULL")
        .groupBy("region", "patient_pseudo_id")
        .agg(
            count("*").alias("stays"),
            F.sum("los_hours").alias("hours"),
            count("los_hours").alias("measured_stays"),
        )
    )
    return (
        per_patient.join(unique_patients, "patient_pseudo_id")
        .groupBy("region", "age_band", "sex")
        .agg(
            F.sum("stays").alias("stay_count"),
            count("*").alias("patient_count"),
            try_divide(F.sum("hours"), F.sum("measured_stays")).alias("avg_los_hours"),
        )
    )


def access_review(feeds: Feeds) -> DataFrame:
    """Count the rows each principal can read per fact feed, following ``filter_visible_facts``.

    The feeds are counted once by region, regardless of the number of principals.
    """
    hospitals = feeds.read("hospitals")
    fact_rows = feeds.stacked(
        FACT_FEEDS, "ingest_seq", "landed_at", "hospital_id"
    ).drop("event_ts")
    counts = (
        with_region(fact_rows.distinct(), hospitals).groupBy("feed", "region").count()
    )

    regional_analysts = hospitals.filter("region IS NOT NULL").select(
        concat(lit(f"{ANALYST}:"), "region").alias("principal")
    )
    roles = create_literal_df(
        feeds.spark, [(ADMIN,), (ANALYST,), (VIEWER,)], "principal string"
    )
    principals = union_all([roles, regional_analysts.distinct()])

    # Access is granted to audiences. Each principal belongs to its own audience and its role's.
    granted_audiences = array(
        lit(ADMIN),
        concat(lit(f"{ANALYST}:"), "region"),
        when(col("region").isNull() & (col("feed") == DISPATCHES.feed), ANALYST),
    )
    memberships = array_distinct(
        array("principal", substring_index("principal", ":", 1))
    )
    grants = counts.select(
        "feed", explode(granted_audiences).alias("audience"), "count"
    )
    return (
        principals.withColumn("feed", explode(lit(list(FACT_FEEDS))))
        .withColumn("audience", explode(memberships))
        .join(grants, ["feed", "audience"], "left")
        .groupBy("principal", "feed")
        .agg(zeroifnull(F.sum("count")).alias("visible_rows"))
    )
