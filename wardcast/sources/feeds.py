"""Schemas and readers for the raw feeds and ledgers.

Every feed row has ``ingest_seq``, its offset in the feed's ingestion log, and ``landed_at``. Rows
with the same ``landed_at`` form a batch, and rows with the same ``ingest_seq`` are duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wardcast.functions.clock import timestamp_lit, since
from wardcast.session import union_all
from wardcast.sources.files import Folder

_INGEST_METADATA_SCHEMA = "ingest_seq bigint, landed_at timestamp_ntz"

SCHEMAS = {
    "admissions": f"""{_INGEST_METADATA_SCHEMA}, batch_id string, source_record_id string, admit_ts timestamp_ntz,
        hospital_id string, department_id string, patient_pseudo_id string, icd10_code string,
        los_hours double, discharge_ts timestamp_ntz""",
    "er_visits": f"""{_INGEST_METADATA_SCHEMA}, batch_id string, source_record_id string, arrival_ts timestamp_ntz,
        hospital_id string, patient_pseudo_id string, triage_level int, wait_minutes double""",
    "utilization": f"""{_INGEST_METADATA_SCHEMA}, batch_id string, snapshot_ts timestamp_ntz, hospital_id string,
        department_id string, beds_total int, beds_occupied int, staff_on_shift int""",
    "dispatches": f"""{_INGEST_METADATA_SCHEMA}, batch_id string, source_record_id string,
        dispatch_ts timestamp_ntz, zone string, priority int, response_minutes double,
        temp_c double, precip_mm double, hospital_id string""",
    "hospitals": f"""{_INGEST_METADATA_SCHEMA}, hospital_id string, name string, region string, bed_capacity int,
        trauma_level smallint""",
    "staff": f"""{_INGEST_METADATA_SCHEMA}, staff_id string, role string, seniority string, fte decimal(3,2),
        department_id string""",
    "patients": f"""{_INGEST_METADATA_SCHEMA}, patient_pseudo_id string, mrn string, sex string, age_band string,
        zip3 string, birth_year int""",
    "diagnoses": f"""{_INGEST_METADATA_SCHEMA}, icd10_code string, description string, chapter string,
        is_chronic boolean""",
    "weather": f"{_INGEST_METADATA_SCHEMA}, ts timestamp_ntz, temp_c double, precip_mm double",
    "forecast_predictions": """prediction_id bigint, model_name string, target string,
        entity string, forecast_ts timestamp_ntz, predicted_at timestamp_ntz, yhat double,
        yhat_lower double, yhat_upper double""",
    "model_versions": """model_id bigint, model_name string, entity string, model_version string,
        trained_at timestamp_ntz, metrics string, artifact_path string""",
    "dead_letter_queue": """dlq_id bigint, source_table string, batch_id string, payload string,
        error_reason string, failed_at timestamp_ntz, replayed_at timestamp_ntz,
        replay_status string""",
}

# The event-time column of each fact feed.
EVENT_TIME = {
    "admissions": "admit_ts",
    "er_visits": "arrival_ts",
    "utilization": "snapshot_ts",
    "dispatches": "dispatch_ts",
}
FACT_FEEDS = tuple(EVENT_TIME)
# Fact feeds of immutable events, as opposed to snapshots that can be corrected.
EVENT_FEEDS = ("admissions", "er_visits", "dispatches")

ROW_INDEX = "row_index"

# All fact feeds combined into one file stream, so a batch arrives atomically across feeds.
COMBINED_FEED = "facts"


def build_combined_schema() -> StructType:
    """Return the merged schema of all fact feeds, with a leading ``feed`` name column."""
    ddls = ["feed string", *(SCHEMAS[name] for name in FACT_FEEDS)]
    fields = {field.name: field for ddl in ddls for field in StructType.fromDDL(ddl)}
    return StructType(list(fields.values()))


def with_row_index(rows: DataFrame) -> DataFrame:
    """Add each row's index within its file. The input must be read directly from Parquet.

    The index is the only value that differs between duplicates and is deterministic across task
    retries, which makes it a suitable join salt.
    """
    return rows.withColumn(ROW_INDEX, col("_metadata.row_index"))


def get_salt_column(rows: DataFrame) -> str:
    """Return the name of the column to salt by. ``ingest_seq`` suffices for deduplicated rows."""
    return ROW_INDEX if ROW_INDEX in rows.columns else "ingest_seq"


@dataclass(frozen=True)
class Feeds:
    """Reader for feeds stored as Parquet files or directories at ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str
    cutoffs: Mapping[str, datetime] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        return Folder(self.spark, self.folder).exists(f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        if name in self.cutoffs:
            df = df.filter(col("landed_at") <= timestamp_lit(self.cutoffs[name]))
        return df

    def read_since(self, name: str, start: datetime | None) -> DataFrame:
        """Read a fact feed, filtered to event times at or after ``start`` if given."""
        df = self.read(name)
        return df if start is None else df.filter(since(EVENT_TIME[name], start))

    def landed_by(self, cutoff: datetime | None, *names: str) -> Feeds:
        """Return a reader that limits the named feeds to ``landed_at <= cutoff``, if given."""
        if cutoff is None:
            return self
        return replace(self, cutoffs={**self.cutoffs, **dict.fromkeys(names, cutoff)})

    def stacked(self, names: tuple[str, ...], *columns: str) -> DataFrame:
        """Union the named fact feeds, selecting ``feed``, ``event_ts`` and shared ``columns``."""
        return union_all(
            with_row_index(self.read(name)).selectExpr(
                f"'{name}' AS feed", f"{EVENT_TIME[name]} AS event_ts", *columns
            )
            for name in names
        )

    def bundled(self) -> DataFrame:
        """Union all fact feeds into the schema returned by ``build_combined_schema``."""
        feed_dfs = [
            self.read(name).selectExpr(f"'{name}' AS feed", "*") for name in FACT_FEEDS
        ]
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), feed_dfs
        )
