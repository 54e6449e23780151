"""Resolve the natural keys of fact rows to dimension surrogate keys."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from wardcast.domain import DEPARTMENT_IDS
from wardcast.functions.clock import time_key
from wardcast.operators.constraints import satisfies
from wardcast.operators.history import apply_scd_type2
from wardcast.operators.joins import broadcast_if_small, salted_join
from wardcast.operators.key_filter import split_by_keys
from wardcast.operators.merge import unread
from wardcast.plans.dimensions import DIAGNOSES, HOSPITALS, PATIENTS, surrogate_key
from wardcast.plans.facts import SURROGATE_KEY_BY_ID, Fact
from wardcast.session import cached, run_in_parallel, union_all
from wardcast.sources.feeds import Feeds, get_salt_column
from wardcast.sources.warehouse import Transaction, Table

DEFAULT_LOOKBACK = timedelta(hours=2)

HOSPITAL_KEYS = Table("ops", "known_hospitals", ("hospital_id",))
KNOWN_PATIENTS = Table("ops", "known_patients", (PATIENTS.natural_id,))

_HOSPITAL_AND_KEY = ("hospital_id", "hospital_key")


def build_hospital_keys(
    extracts: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return each hospital id with its current version and key, or a placeholder key if it has none.

    To update incrementally, pass a previous result as ``existing`` along with the new extracts.
    """
    ids = extracts.select("hospital_id")
    open_versions = None
    if existing is not None:
        ids = ids.union(existing.select("hospital_id"))
        open_versions = existing.filter("is_current")
    valid = HOSPITALS.valid(extracts)
    current = apply_scd_type2(
        open_versions, valid, "hospital_id", HOSPITALS.attributes
    ).filter("is_current")
    return HOSPITALS.with_key(ids.distinct().join(current, "hospital_id", "left"))


def _build_diagnosis_keys(feeds: Feeds) -> DataFrame:
    return DIAGNOSES.with_key(
        feeds.read(DIAGNOSES.feed).select(DIAGNOSES.natural_id).distinct()
    )


@dataclass(frozen=True)
class KeyLookup:
    """Surrogate key lookup for all ids in the dimension feeds.

    An id is included even if all its rows are invalid, so that a typo in a registration doesn't
    cause the patient's visits to be rejected. If ``patients`` or ``diagnoses`` is omitted, the
    corresponding feed is read instead.
    """

    feeds: Feeds
    hospitals: DataFrame
    patients: DataFrame | None = None
    diagnoses: DataFrame | None = None
    unknown_patients: DataFrame | None = None

    @classmethod
    def maintained(
        cls, txn: Transaction, feeds: Feeds, facts: Iterable[Fact]
    ) -> KeyLookup:
        """Build a lookup for the given facts from persisted ids, updating them incrementally."""
        required_ids = {
            natural_id for fact in facts for natural_id in fact.required_ids
        }

        def load_hospital_keys() -> DataFrame:
            extracts = unread(txn, HOSPITAL_KEYS.name, feeds.read(HOSPITALS.feed))
            if extracts is not None:
                existing = txn.read(HOSPITAL_KEYS) if txn.has(HOSPITAL_KEYS) else None
                txn.replace(HOSPITAL_KEYS, build_hospital_keys(extracts, existing))
            return broadcast_if_small(
                txn.read(HOSPITAL_KEYS).select(*_HOSPITAL_AND_KEY)
            )

        def load_patient_ids() -> DataFrame | None:
            if PATIENTS.natural_id not in required_ids:
                return None
            registrations = unread(txn, KNOWN_PATIENTS.name, feeds.read(PATIENTS.feed))
            if registrations is not None:
                txn.append(
                    KNOWN_PATIENTS, registrations.select(*KNOWN_PATIENTS.key).distinct()
                )
            return txn.read(KNOWN_PATIENTS)

        def load_diagnosis_keys() -> DataFrame | None:
            if DIAGNOSES.natural_id not in required_ids:
                return None
            return broadcast_if_small(_build_diagnosis_keys(feeds))

        return cls(
            feeds,
            *run_in_parallel(
                txn.spark, [load_hospital_keys, load_patient_ids, load_diagnosis_keys]
            ),
        )

    @contextmanager
    def prepared_for(self, batches: Iterable[DataFrame]) -> Iterator[KeyLookup]:
        """Yield a lookup valid only for these batches, with unknown patient ids computed once."""
        id_col = PATIENTS.natural_id
        id_dfs = [df.select(id_col) for df in batches if id_col in df.columns]
        if not id_dfs:
            yield self
            return
        with cached(union_all(id_dfs).distinct()) as ids, cached(
            self._unknown(ids)
        ) as unknown_ids:
            yield replace(self, unknown_patients=unknown_ids)

    def resolve(self, df: DataFrame) -> DataFrame:
        """Add a surrogate key for each natural key column in ``df``. Unknown ids get a null key."""
        left_join = partial(salted_join, how="left", spread_by=get_salt_column(df))
        keyed = self._with_patient_key(df) if PATIENTS.natural_id in df.columns else df
        keyed = left_join(
            keyed, self.hospitals.select(*_HOSPITAL_AND_KEY), ["hospital_id"]
        )
        if "department_id" in df.columns:
            is_known = col("department_id").isin(*DEPARTMENT_IDS)
            key = when(is_known, surrogate_key("department_id"))
            keyed = keyed.withColumn("department_key", key)
        if "icd10_code" in df.columns:
            codes = (
                _build_diagnosis_keys(self.feeds)
                if self.diagnoses is None
                else self.diagnoses
            )
            keyed = left_join(keyed, codes, ["icd10_code"])
        key_cols = [
            key
            for natural_id, key in SURROGATE_KEY_BY_ID.items()
            if natural_id in df.columns
        ]
        return keyed.select(*df.columns, *key_cols)

    def _with_patient_key(self, df: DataFrame) -> DataFrame:
        """Add ``patient_key``, leaving it null for unknown patients.

        The patient table is too large to broadcast or salt, so the join is against the unknown ids.
        That set also grows with the input, so only rows that may have an unknown id are joined.
        """
        id_col = PATIENTS.natural_id
        unknown_ids = self.unknown_patients
        if unknown_ids is None:
            unknown_ids = self._unknown(df.select(id_col).distinct())
        registered, candidates = split_by_keys(df, unknown_ids, [id_col])
        flags = unknown_ids.withColumn("_is_unknown", lit(True))
        joined = salted_join(
            candidates, flags, [id_col], "left", spread_by=get_salt_column(df)
        )
        flagged = registered.unionByName(joined, allowMissingColumns=True)
        is_known = col(id_col).isNotNull() & col("_is_unknown").isNull()
        return flagged.withColumn("patient_key", when(is_known, surrogate_key(id_col)))

    def _unknown(self, ids: DataFrame) -> DataFrame:
        """Return the unregistered subset of the given distinct patient ids.

        The patient table is semi-joined with the ids first. When Spark can broadcast the ids, as in
        an hourly run, the patient table is scanned without a shuffle.
        """
        all_patients = (
            self.feeds.read(PATIENTS.feed) if self.patients is None else self.patients
        )
        matched = all_patients.join(ids, PATIENTS.natural_id, "left_semi")
        return ids.join(matched, PATIENTS.natural_id, "left_anti")


def conform_recent(
    fact: Fact,
    lookup: KeyLookup,
    run_time: datetime,
    lookback: timedelta = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Deduplicate a feed's rows since the start of the lookback window and add surrogate keys.

    Rows with an unknown required id are dropped. If the hospital is optional, an unknown hospital
    id is set to null.
    """
    recent = lookup.feeds.read_since(fact.feed, run_time - lookback).distinct()
    matched = lookup.resolve(recent).filter(satisfies(fact.references))
    known_hospital_id = when(col("hospital_key").isNotNull(), col("hospital_id"))
    return matched.withColumns(
        {"hospital_id": known_hospital_id, "time_key": time_key(fact.event_time)}
    )
