"""Tests for privacy and access control. All keys and patient details are synthetic."""

import pytest

from tests.builders import at
from tests.compare import collect_sorted_rows
from wardcast.functions.secrets import MissingKeyError
from wardcast.plans import access, privacy
from wardcast.plans.access import ADMIN, ANALYST, VIEWER, Principal
from wardcast.plans.audit import AUDIT_LOG
from wardcast.plans.facts import DISPATCHES, ER_VISITS
from wardcast.plans.marts import ZONE_HOURS, ambulance_zone_hour
from wardcast.queries import governance


def test_pseudonyms_require_key_and_vary_by_key(make_feeds, monkeypatch):
    patients_df = make_feeds().read("patients")
    monkeypatch.delenv(privacy.PSEUDONYM_KEY_VARIABLE, raising=False)
    with pytest.raises(MissingKeyError):
        privacy.pseudonymise(patients_df)
    monkeypatch.setenv(privacy.PSEUDONYM_KEY_VARIABLE, "one")
    env_key_df, same_key_df, other_key_df = (
        privacy.pseudonymise(patients_df, key) for key in (None, "one", "two")
    )
    assert "mrn" not in env_key_df.columns
    assert (
        collect_sorted_rows(env_key_df)
        == collect_sorted_rows(same_key_df)
        != collect_sorted_rows(other_key_df)
    )


def test_query_plans_do_not_leak_key_material(make_feeds, capsys):
    patients_df = make_feeds().read("patients")
    key = "made-up-secret"
    protected_df = privacy.encrypt_details(privacy.pseudonymise(patients_df, key), key)
    protected_df.collect()
    protected_df.explain(extended=True)
    tokens = capsys.readouterr().out.replace("(", " ").split()
    assert not [
        token
        for token in tokens
        if key in token or token.startswith("0x") and len(token) > 16
    ]


def test_encryption_is_nondeterministic_and_decryption_requires_correct_key(
    make_feeds, warehouse
):
    patients = [
        {"patient_pseudo_id": patient_id, "zip3": "007", "birth_year": 1950}
        for patient_id in "ab"
    ]
    with warehouse.change() as txn:
        privacy.store_details(
            txn, make_feeds(patients=patients).read("patients"), "right"
        )
    stored_df = warehouse.read(privacy.PATIENT_DETAILS)
    assert stored_df.columns == ["patient_pseudo_id", "zip3_enc", "birth_year_enc"]
    assert stored_df.select("zip3_enc").distinct().count() == 2
    for key, expected in (("right", ("007", 1950)), ("wrong", (None, None))):
        assert (
            collect_sorted_rows(
                privacy.decrypt_details(stored_df, key), "zip3", "birth_year"
            )
            == [expected] * 2
        )


def test_roles_restrict_table_row_and_column_access(make_feeds, warehouse):
    events = [{}, {"landed_at": at(5)}, {"hospital_id": None}]
    feeds = make_feeds(
        hospitals=[{}, {"landed_at": at(5), "region": "south"}],
        dispatches=events,
        er_visits=events,
    )
    with warehouse.change() as txn:
        txn.append(DISPATCHES.table, feeds.read("dispatches"))
        txn.append(ER_VISITS.table, feeds.read("er_visits"))
        txn.append(ZONE_HOURS, ambulance_zone_hour(feeds.read("dispatches")))
        privacy.store_details(txn, feeds.read("patients"), "key")

    def read_as(table, *principal_args):
        return access.read_as(
            Principal(*principal_args), warehouse, table, feeds.read("hospitals")
        )

    def get_visible_seqs(fact, *principal_args):
        return [
            seq
            for (seq,) in collect_sorted_rows(
                read_as(fact.table, *principal_args), "ingest_seq"
            )
        ]

    assert get_visible_seqs(ER_VISITS, ADMIN) == [1, 2, 3]
    assert get_visible_seqs(ER_VISITS, ANALYST, "north") == [1]
    assert get_visible_seqs(DISPATCHES, ANALYST, "south") == [2, 3]
    assert get_visible_seqs(DISPATCHES, ANALYST) == [3]
    assert read_as(privacy.PATIENT_DETAILS, ANALYST, "north").columns == [
        "patient_pseudo_id"
    ]
    assert read_as(ZONE_HOURS, VIEWER).count() == 1
    for table, role in (
        (DISPATCHES.table, VIEWER),
        (AUDIT_LOG, ANALYST),
        (ZONE_HOURS, "guest"),
    ):
        with pytest.raises(PermissionError):
            read_as(table, role)


@pytest.mark.parametrize(
    "query", [governance.pseudonymise_patients, governance.encrypt_patient_fields]
)
def test_queries_have_no_default_key(spark, make_feeds, monkeypatch, query):
    for env_var in (privacy.PSEUDONYM_KEY_VARIABLE, privacy.ENCRYPTION_KEY_VARIABLE):
        monkeypatch.delenv(env_var, raising=False)
    with pytest.raises(MissingKeyError):
        query(spark, make_feeds().folder)
