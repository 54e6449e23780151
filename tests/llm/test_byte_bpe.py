import base64
import random
from dataclasses import replace

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, generate_text, with_clashing_columns
from wardcast.llm.byte_bpe import PRETOKENIZE_PATTERN, ByteBPE
from wardcast.session import create_literal_df

EDGE_CASE_FRAGMENTS = [
    *"aZ09'stél漢の、。.,-_😀\0\x1c\x85\xa0\u2003 \t\r\n",
    "'ll",
    "  ",
    "e\u0301",
]


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBPE.from_file()


@pytest.fixture(scope="module")
def library(tokenizer):
    lines = map(bytes.split, tokenizer.rank_lines.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join))
def test_chunking_at_safe_boundaries_preserves_pretokenization(text):
    chunks = ByteBPE(b"", stretch_chars=1).stretches(text)
    matches = [
        match for chunk in chunks for match in regex.findall(PRETOKENIZE_PATTERN, chunk)
    ]
    assert matches == regex.findall(PRETOKENIZE_PATTERN, text)


@pytest.mark.parametrize("stretch_chars", [3, 16_384])
def test_token_ids_match_tiktoken_and_round_trip(
    spark, tokenizer, library, stretch_chars
):
    rng = random.Random(1)
    tokenizer = replace(tokenizer, stretch_chars=stretch_chars)
    texts = ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=80)) for _ in range(200)]
    texts += [
        None,
        "",
        "",
        "<|endoftext|>",
        generate_text(rng, 30_000),
        "é" * 40_000,
        "x" + " " * 40_000 + "y",
    ]
    rows = [(n % 3 or None, text) for n, text in enumerate(texts)]
    docs = with_clashing_columns(documents(spark, rows), "token_ids", "decoded")
    result = tokenizer.decode(tokenizer.encode(docs)).collect()
    assert len(result) == len(rows)
    assert tokenizer.round_trip(docs).collect() == result
    for row in result:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_very_long_pretoken_round_trips(spark, tokenizer):
    docs = documents(spark, [(1, " " * 2_000_000 + "end"), (2, "ab" * 1_000_000)])
    assert (
        tokenizer.decode(tokenizer.encode(docs))
        .filter("decoded = binary(text)")
        .count()
        == 2
    )


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark, tokenizer, library):
    lead_byte_id = library.encode_single_token(b"\xc3")
    id_lists = [[lead_byte_id], [], None, [lead_byte_id, None], [10**8], [-1]]
    df = create_literal_df(spark, enumerate(id_lists), "n int, token_ids array<int>")
    decoded = [row.decoded for row in tokenizer.decode(df).orderBy("n").collect()]
    assert decoded == [b"\xc3", b"", None, None, None, None]


def test_handles_empty_input(spark, tokenizer):
    assert tokenizer.decode(tokenizer.encode(documents(spark, []))).collect() == []
