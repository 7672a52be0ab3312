"""Exact unigram scores with add-one smoothing as a language model baseline, plus vocabulary coverage per text.

The vocabulary grows with the corpus, so only tokens whose relative frequency in the training text exceeds
``1 / n_common`` are broadcast. This caps the broadcast at ``n_common`` tokens. Rare tokens are looked up
with a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.arrays import lengths_to_offsets, sums, to_list_array
from tallyglass.llm.language_model import (
    BROADCAST_BYTES,
    BloomLanguageModel,
    TokenMeasures,
)
from tallyglass.llm.tables import materialize_parquet
from tallyglass.tasks import Columns

COMMON_TOKENS = 3_000_000


@dataclass(frozen=True)
class _CommonTokens:
    """Lookup table of sorted token hashes and their ``log10(count + 1)`` values."""

    hashes: np.ndarray
    logs: np.ndarray

    def measure(self, tokens: np.ndarray, offsets: np.ndarray) -> Columns:
        """For each text, return the summed log counts of its common tokens and a list of its remaining tokens."""
        encoded = pa.array(tokens).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        indices = np.searchsorted(self.hashes, distinct)
        log_counts = np.zeros(len(distinct))
        is_common = np.searchsorted(self.hashes, distinct, "right") > indices
        log_counts[is_common] = self.logs[indices[is_common]]
        codes = encoded.indices.to_numpy()
        is_rare = ~is_common[codes]
        return sums(log_counts[codes], offsets), to_list_array(
            tokens[is_rare], lengths_to_offsets(is_rare)[offsets]
        )


def scores_with_baseline(
    docs: DataFrame,
    model: BloomLanguageModel,
    n_common: int = COMMON_TOKENS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``model.score`` output with ``n_known`` (tokens seen in training) and ``base_score`` (log10 probability).

    Null text is treated as empty. Rows are scored independently and in full, regardless of id, so duplicate
    rows yield duplicate results. Other columns are ignored, and empty input produces empty output.
    """
    vocabulary = model.vocabulary()
    common_tokens = (
        vocabulary.filter(F.col("count") * float(n_common) > model.n_tokens)
        .toArrow()
        .sort_by("token")
    )
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        _CommonTokens(
            common_tokens["token"].to_numpy(),
            np.log10(common_tokens["count"].to_numpy() + 1),
        )
    )
    measures = TokenMeasures(
        ("common_logs double", "rare array<long>"),
        lambda *args: broadcast_lookup.value.measure(*args),
    )
    scored = model.score(docs, broadcast_bytes=broadcast_bytes, beside=measures)
    indexed = materialize_parquet(
        scored.withColumns(
            {"row": F.monotonically_increasing_id(), "n_rare": F.size("rare")}
        )
    )
    rare_token_stats = (
        indexed.select("row", F.explode("rare").alias("token"))
        .join(vocabulary.hint("shuffle_hash"), "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_known_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
        )
    )
    log_normalizer = F.col("n_tokens") * np.log10(model.unigram_total)
    return (
        indexed.join(rare_token_stats, "row", "left")
        .fillna(0, ["n_known_rare", "rare_logs"])
        .select(
            "doc_id",
            "n_tokens",
            "score",
            (F.col("n_tokens") - F.col("n_rare") + F.col("n_known_rare")).alias(
                "n_known"
            ),
            (F.col("common_logs") + F.col("rare_logs") - log_normalizer).alias(
                "base_score"
            ),
        )
    )
