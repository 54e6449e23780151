"""Helpers for generating synthetic test documents."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardcast.session import create_literal_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()
VOCABULARY = [a + b + c for a in SYLLABLES for b in SYLLABLES for c in SYLLABLES]
ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))


def words(rng: random.Random, num_words: int) -> list[str]:
    return rng.choices(VOCABULARY, cum_weights=ZIPF_CUM_WEIGHTS, k=num_words)


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate ``num_words`` random words, grouped into sentences of up to twelve words."""
    sampled = words(rng, num_words)
    return " ".join(
        " ".join(sampled[n : n + 12]).capitalize() + "."
        for n in range(0, num_words, 12)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace ``num_replacements`` random words with out-of-vocabulary tokens."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = f"x{rng.getrandbits(40):x}"
    return " ".join(tokens)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns set to "mine" whose names collide with internal columns or need quoting."""
    default_names = [
        "_key",
        "_salt",
        "_record",
        "_spans",
        "owner",
        "row",
        "count",
        "size",
        "a.b c",
    ]
    return df.withColumns(
        {name: lit("mine") for name in {*default_names, *extra_names}}
    )
