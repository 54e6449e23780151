"""Byte-level BPE encoding and decoding with tiktoken, using a local rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from wardcast.llm.frames import limit_arrow_batch_size, text_or_empty, expand_struct
from wardcast.llm.text import sizes_to_offsets

# The pre-tokenization pattern used to build the rank files.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions where a pre-token always ends, regardless of context: before whitespace that follows
# non-whitespace, and between a letter or digit and punctuation.
SAFE_BOUNDARY = re.compile(
    r"(?<=\S)(?=[ \t\r\n])|(?<=[A-Za-z0-9ぁ-ゖ一-龥])(?=[!-/:-@\[-`{-~、。，])"
)

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"


@dataclass(frozen=True)
class ByteBPE:
    """Byte-level BPE tokenizer. Holds the rank file's contents so executors need no file access."""

    rank_lines: bytes = field(repr=False)
    stretch_chars: int = 16_384

    @classmethod
    def from_file(cls, path: str | None = None) -> ByteBPE:
        """Load a rank file, defaulting to the multilingual one in ``TOKENIZER_DIR``."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
            ).read_bytes()
        )

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Tokenize the ``text`` column, adding or replacing ``token_ids``.

        Special-token strings are encoded as ordinary text. Null or empty text produces no ids.
        Long text is encoded in chunks, with the same result as encoding it whole. Rows are encoded
        independently, so duplicate rows and empty input need no special handling.
        """

        @arrow_udf("array<int>")
        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(_Codec(self).encode, batches)

        limit_arrow_batch_size(docs_df.sparkSession)
        return docs_df.withColumn("token_ids", encode_udf(text_or_empty("text")))

    def decode(self, tokens_df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` to raw bytes, adding or replacing the ``decoded`` column.

        The bytes may not be valid UTF-8, since a token can hold part of a character. The result is
        null if the array is null or contains a null or unknown id.
        """

        @arrow_udf("binary")
        def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(_Codec(self).decode, batches)

        limit_arrow_batch_size(tokens_df.sparkSession)
        return tokens_df.withColumn("decoded", decode_udf("token_ids"))

    def round_trip(self, docs_df: DataFrame) -> DataFrame:
        """Compute ``decode(encode(docs_df))`` with one Python worker per task instead of two."""

        @arrow_udf("token_ids array<int>, decoded binary")
        def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _Codec(self)
            for ids in map(codec.encode, batches):
                yield pa.StructArray.from_arrays(
                    [ids, codec.decode(ids)], ["token_ids", "decoded"]
                )

        limit_arrow_batch_size(docs_df.sparkSession)
        return expand_struct(docs_df, round_trip_udf(text_or_empty("text")))

    def stretches(self, text: str) -> Iterator[str]:
        """Yield chunks split at the first safe boundary after every ``stretch_chars`` characters."""
        start = 0
        while boundary := SAFE_BOUNDARY.search(text, start + self.stretch_chars):
            yield text[start : boundary.start()]
            start = boundary.start()
        yield text[start:]


class _Codec:
    """Per-task encoder and decoder for Arrow arrays."""

    def __init__(self, tokenizer: ByteBPE):
        self._tokenizer = tokenizer
        fields = tokenizer.rank_lines.split()
        self._ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))
        )
        self._splitting = self._encoding(PRETOKENIZE_PATTERN)

    def encode(self, texts: pa.Array) -> pa.Array:
        chunked_texts = map(self._tokenizer.stretches, texts.to_pylist())
        id_lists = [
            np.concatenate([self._ids(chunk) for chunk in chunks])
            for chunks in chunked_texts
        ]
        offsets = sizes_to_offsets([len(ids) for ids in id_lists]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(id_lists).view(np.int32)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        return pa.array([self._bytes(ids.values) for ids in id_lists], pa.binary())

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        ranks = self._ranks
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def _ids(self, chunk: str) -> np.ndarray:
        if len(chunk) <= 2 * self._tokenizer.stretch_chars:
            return self._splitting.encode_to_numpy(chunk, disallowed_special=())
        # tiktoken's regex engine overflows its stack on very long matches, so pre-tokenize here.
        encode = partial(self._unsplit.encode_to_numpy, disallowed_special=())
        return np.concatenate(
            [encode(match) for match in regex.findall(PRETOKENIZE_PATTERN, chunk)]
        )

    def _bytes(self, ids: pa.Array | None) -> bytes | None:
        if ids is None or ids.null_count:
            return None
        try:
            return self._splitting.decode_bytes(ids.to_numpy().tolist())
        except (KeyError, OverflowError):
            return None
