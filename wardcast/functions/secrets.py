"""HMAC pseudonymisation and column encryption, computed in the JVM.

Literals appear in query plans and therefore in logs. Key material is instead passed to executors
through a scalar subquery, whose value is never printed in a plan.
"""

from __future__ import annotations

import hashlib
import hmac
import os

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import aes_encrypt, concat, lit, sha2, try_aes_decrypt, unhex

from wardcast.session import create_literal_df

# Block size and pad bytes of HMAC-SHA256 (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


class MissingKeyError(RuntimeError):
    """Raised when neither the caller nor the environment supplies a key."""


def resolve_key(key: str | bytes | None, env_var: str) -> bytes:
    """Return ``key`` as bytes, falling back to the environment variable ``env_var``."""
    key = key or os.environ.get(env_var)
    if not key:
        raise MissingKeyError(f"pass a key or set {env_var}")
    return key.encode() if isinstance(key, str) else key


def hmac_sha256(spark: SparkSession, message: Column, key: bytes) -> Column:
    """Return the HMAC-SHA256 of a UTF-8 string as 64 lowercase hex digits; null for null input."""
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    padded_key = key.ljust(_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        _secret_as_subquery(spark, bytes(byte ^ pad for byte in padded_key))
        for pad in (_INNER_PAD, _OUTER_PAD)
    )
    inner_digest = unhex(sha2(concat(inner_key, message.cast("binary")), 256))
    return sha2(concat(outer_key, inner_digest), 256)


class Cipher:
    """AES-256-GCM with a random nonce per value, so equal values have different ciphertexts."""

    def __init__(self, spark: SparkSession, key: bytes):
        self._key = _secret_as_subquery(
            spark, hmac.digest(key, b"column encryption", "sha256")
        )

    def encrypt(self, value: Column) -> Column:
        return aes_encrypt(value.cast("string").cast("binary"), self._key, lit("GCM"))

    def decrypt(self, ciphertext: Column) -> Column:
        """Return the plaintext, or null if the value was encrypted with a different key."""
        return try_aes_decrypt(ciphertext, self._key, lit("GCM")).cast("string")


def _secret_as_subquery(spark: SparkSession, secret: bytes) -> Column:
    return create_literal_df(spark, [(secret,)], "secret binary").scalar()
