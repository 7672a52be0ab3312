"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.session import create_local_df

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba ker lo min sta ru fen di os wal".split()


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate random text of pseudo-words mixed with about 30% English stop words."""
    words = (
        (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(n_words)
    )
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two WORDS",
    "two\twords\n",
    "Émile ΣΊΣΥΦΟΣ İstanbul no break line separator \x1c \x85 é ́",
    "𠮷田 😀😀 中文没有空格 \x00 nul",
    "  leading and trailing  \r\n\r\n",
    "x" * 3000,
    "same same same same same same same",
    "it's <|endoftext|> <s> 12345 ###",
]
LONG_TEXT = "\n".join(generate_prose(random.Random(seed), 40) for seed in range(1500))


def make_docs_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns whose names collide with those an operator uses."""
    return df.withColumns({name: F.lit("extra") for name in names})


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^ \t\n\v\f\r]+", (text or "").translate(_LOWER if lower else {})
    )
