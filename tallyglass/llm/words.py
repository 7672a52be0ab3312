"""Text sanitization and word splitting shared by the operators, both in Spark expressions and within tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyglass.arrays import lengths_to_offsets

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


@dataclass(frozen=True)
class Fragments:
    """Dictionary-encoded text fragments, so each distinct fragment is stored and processed only once."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, fragments: pa.Array, bounds: np.ndarray) -> Fragments:
        encoded = fragments.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every fragment, in the original text order."""
        return hash_strings(self.distinct)[self.codes]


def split_words(texts: pa.Array) -> Fragments:
    """Split non-null texts into words on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return Fragments.of(
        tokens.filter(is_word),
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
    ).view(np.int64)
