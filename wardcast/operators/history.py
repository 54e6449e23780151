"""Slowly changing dimensions (SCD) and change logs built from successive extracts.

An extract is the set of rows with the same ``landed_at``. Multiple extracts are applied in one
pass. Each is first deduplicated by id, so a window partition has at most one row per extract.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lag,
    lead,
    lit,
    max_by,
    md5,
    struct,
)

from wardcast.operators.dedupe import last_per_key
from wardcast.operators.joins import salted_join
from wardcast.operators.running import running_max


def row_hash(columns: Sequence[str]) -> Column:
    """Return the MD5 of the pipe-delimited column values, treating nulls as empty strings."""
    string_cols = [coalesce(col(column).cast("string"), lit("")) for column in columns]
    return md5(concat_ws("|", *string_cols))


def apply_scd_type1(
    existing: DataFrame | None,
    extracts: DataFrame,
    natural_key: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Apply SCD Type 1: return one row per id with its latest attributes and ``first_landed_at``.

    The extracts must be newer than those already applied. Ids missing from them are retained.
    """
    states = extracts.select(
        natural_key,
        struct(*attributes).alias("state"),
        col("landed_at").alias("first_landed_at"),
        expr("struct(true AS is_new, landed_at, ingest_seq) AS recency"),
    )
    if existing is not None:
        states = states.unionByName(
            existing.select(
                natural_key,
                struct(*attributes).alias("state"),
                "first_landed_at",
                expr(
                    "struct(false AS is_new, first_landed_at AS landed_at, 0L AS ingest_seq)"
                ).alias("recency"),
            )
        )
    return (
        states.groupBy(natural_key)
        .agg(
            max_by("state", "recency").alias("state"),
            F.min("first_landed_at").alias("first_landed_at"),
        )
        .select(natural_key, "state.*", "first_landed_at")
    )


def apply_scd_type2(
    existing: DataFrame | None,
    extracts: DataFrame,
    natural_key: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Apply SCD Type 2: return all versions with row_hash, valid_from, valid_to and is_current.

    A new id or a changed hash opens a version and closes the previous one. Ids missing from an
    extract stay current. Extracts no newer than an id's current version are ignored, so reruns are
    idempotent.
    """
    version_cols = [natural_key, "valid_from", *tracked_cols, "row_hash"]
    states = (
        last_per_key(extracts, [natural_key, "landed_at"], "ingest_seq")
        .withColumns(
            {"valid_from": col("landed_at"), "row_hash": row_hash(tracked_cols)}
        )
        .select(*version_cols)
    )
    if existing is not None:
        states = _union_newer_states(
            existing.filter("is_current").select(*version_cols), states, natural_key
        )
    window = Window.partitionBy(natural_key).orderBy("valid_from")
    versions = (
        states.withColumn("_before", lag("row_hash").over(window))
        .filter("row_hash IS DISTINCT FROM _before")
        .select(*version_cols, lead("valid_from").over(window).alias("valid_to"))
        .withColumn("is_current", col("valid_to").isNull())
    )
    if existing is None:
        return versions
    return versions.unionByName(
        existing.filter("NOT is_current").select(*versions.columns)
    )


def _union_newer_states(
    current_versions: DataFrame, states: DataFrame, natural_key: str
) -> DataFrame:
    """Union the current versions with the states that are newer or belong to new ids."""
    combined = current_versions.withColumn("_opened", col("valid_from")).unionByName(
        states, allowMissingColumns=True
    )
    return (
        combined.withColumn(
            "_since", F.max("_opened").over(Window.partitionBy(natural_key))
        )
        .filter("_opened IS NOT NULL OR _since IS NULL OR valid_from > _since")
        .drop("_opened", "_since")
    )


def build_change_log(
    extracts: DataFrame, natural_key: str, attributes: Sequence[str]
) -> DataFrame:
    """Diff each full extract against the previous one, treating the first as all inserts.

    Returns one INSERT, UPDATE or DELETE per extract and changed id, with ``old_`` and
    ``new_`` columns for every attribute.
    """
    states = last_per_key(extracts, [natural_key, "landed_at"], "ingest_seq").select(
        "landed_at", natural_key, struct(*attributes).alias("new")
    )
    extract_pairs = running_max(
        extracts.select("landed_at").distinct(),
        {"previous": col("landed_at")},
        "landed_at",
    )
    old_states = states.selectExpr("landed_at AS previous", natural_key, "new AS old")
    lagged = salted_join(
        old_states, extract_pairs, ["previous"], "inner", spread_by=natural_key
    )
    return (
        states.join(lagged, ["landed_at", natural_key], "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "landed_at",
            natural_key,
            """CASE WHEN old IS NULL THEN 'INSERT' WHEN new IS NULL THEN 'DELETE'
                ELSE 'UPDATE' END AS operation""",
            *[
                f"{side}.{name} AS {side}_{name}"
                for name in attributes
                for side in ("old", "new")
            ],
        )
    )
