"""Queries for data privacy and access control."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, size

from wardcast.plans import access, privacy, staging
from wardcast.plans.facts import DISPATCHES
from wardcast.queries.context import REPORTING_TIME, create_warehouse
from wardcast.sources.feeds import Feeds


def pseudonymise_patients(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Return registrations with HMAC pseudonyms. The key defaults to the one in the environment."""
    warehouse = create_warehouse(spark)
    with warehouse.change() as txn:
        privacy.store_registrations(txn, Feeds(spark, data_dir).read("patients"), key)
    registrations = warehouse.read(privacy.REGISTRATIONS)
    return registrations.select("ingest_seq", "pseudonym", "sex", "age_band")


def encrypt_patient_fields(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Encrypt, store and decrypt quasi-identifiers, using ``key`` or the environment's key."""
    warehouse = create_warehouse(spark)
    with warehouse.change() as txn:
        privacy.store_details(txn, Feeds(spark, data_dir).read("patients"), key)
    encrypted_count = size(array_compact(array(*privacy.ENCRYPTED_COLUMNS)))
    return privacy.decrypt_details(warehouse.read(privacy.PATIENT_DETAILS), key).select(
        "patient_pseudo_id",
        *privacy.QUASI_IDENTIFIERS,
        encrypted_count.alias("encrypted_fields"),
    )


def analyst_region_view(
    spark: SparkSession,
    data_dir: str,
    role: str = access.ANALYST,
    region: str | None = "north",
) -> DataFrame:
    """Return the ambulance calls visible to a principal with the given role and region."""
    feeds = Feeds(spark, data_dir)
    principal = access.Principal(role, region)
    calls = staging.calls(feeds.read("dispatches"))
    return access.filter_visible_facts(
        principal, DISPATCHES, calls, feeds.read("hospitals")
    ).select(
        *DISPATCHES.table.key,
        "zone",
        "priority",
        "response_minutes",
        "hospital_id",
        "region",
    )


def analyst_patient_mix(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Aggregate admissions by region, age band and sex."""
    feeds = Feeds(spark, data_dir)
    stays = staging.stays(feeds.read("admissions"), as_of)
    return access.patient_mix(stays, feeds.read("hospitals"), feeds.read("patients"))


def role_access_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows visible to each role and to each region's analysts."""
    return access.access_review(Feeds(spark, data_dir))
