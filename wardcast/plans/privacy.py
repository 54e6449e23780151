"""Pseudonymisation and encryption of patients' personally identifiable information (PII)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardcast.functions.secrets import Cipher, hmac_sha256, resolve_key
from wardcast.operators.dedupe import first_per_key
from wardcast.operators.merge import insert_new
from wardcast.sources.warehouse import Transaction, Table

PSEUDONYM_KEY_VARIABLE = "WARDCAST_PSEUDONYM_KEY"
ENCRYPTION_KEY_VARIABLE = "WARDCAST_ENCRYPTION_KEY"

# Columns that identify a patient in combination, with their types. They are stored encrypted.
QUASI_IDENTIFIERS = {"zip3": "string", "birth_year": "int"}
ENCRYPTED_COLUMNS = tuple(f"{name}_enc" for name in QUASI_IDENTIFIERS)
SENSITIVE_COLUMNS = ("mrn", *QUASI_IDENTIFIERS, *ENCRYPTED_COLUMNS)

REGISTRATIONS = Table("warehouse", "patient_registrations", ("ingest_seq",))
PATIENT_DETAILS = Table("warehouse", "patient_details", ("patient_pseudo_id",))


def pseudonymise(patients_df: DataFrame, key: str | bytes | None = None) -> DataFrame:
    """Replace ``mrn`` with a deterministic HMAC-SHA256 ``pseudonym``.

    Without the key, a pseudonym can't be reversed even by brute-forcing every record number.
    """
    secret = resolve_key(key, PSEUDONYM_KEY_VARIABLE)
    pseudonym = hmac_sha256(patients_df.sparkSession, col("mrn"), secret)
    return patients_df.withColumn("pseudonym", pseudonym).drop("mrn")


def encrypt_details(
    patients_df: DataFrame, key: str | bytes | None = None
) -> DataFrame:
    """Replace each quasi-identifier with its ciphertext, in the column ``<name>_enc``."""
    cipher = Cipher(patients_df.sparkSession, resolve_key(key, ENCRYPTION_KEY_VARIABLE))
    encrypted_columns = {
        f"{name}_enc": cipher.encrypt(col(name)) for name in QUASI_IDENTIFIERS
    }
    return patients_df.withColumns(encrypted_columns).drop(*QUASI_IDENTIFIERS)


def decrypt_details(details_df: DataFrame, key: str | bytes | None = None) -> DataFrame:
    """Add the quasi-identifiers as plaintext columns. They are all null if the key is wrong."""
    cipher = Cipher(details_df.sparkSession, resolve_key(key, ENCRYPTION_KEY_VARIABLE))
    return details_df.withColumns(
        {
            name: cipher.decrypt(col(f"{name}_enc")).cast(data_type)
            for name, data_type in QUASI_IDENTIFIERS.items()
        }
    )


def store_registrations(
    txn: Transaction, patients_df: DataFrame, key: str | None = None
) -> None:
    """Deduplicate and pseudonymise registrations, then insert the new ones."""
    registrations_df = patients_df.select(
        "ingest_seq", "mrn", "sex", "age_band"
    ).distinct()
    insert_new(txn, REGISTRATIONS, pseudonymise(registrations_df, key))


def store_details(
    txn: Transaction, patients_df: DataFrame, key: str | None = None
) -> None:
    """Encrypt and insert the quasi-identifiers from each patient's first registration."""
    identified_df = patients_df.filter("patient_pseudo_id IS NOT NULL")
    first_registrations_df = first_per_key(
        identified_df, PATIENT_DETAILS.key, "ingest_seq"
    )
    details_df = first_registrations_df.select(*PATIENT_DETAILS.key, *QUASI_IDENTIFIERS)
    insert_new(txn, PATIENT_DETAILS, encrypt_details(details_df, key))
