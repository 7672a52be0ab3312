"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

All n-grams in the training texts are sharded by hash and counted, and each shard's task builds its part
of the filter. Scoring broadcasts the filter to avoid a shuffle. A filter too large to broadcast stays
sharded and the lookups are shuffled to it instead, with identical results.

A text is tokenized into its words, with A-Z lowercased, followed by one end token. Each n-gram is
identified by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.arrays import from_list_array, group_by, mix64, sums, to_list_array
from tallyglass.llm.count_filter import (
    LEVEL_COUNTS,
    CountFilter,
    build_shard,
    fingerprint_of,
    shard_of,
)
from tallyglass.llm.parcels import map_shard_messages
from tallyglass.llm.tables import (
    shard_count,
    materialize_parquet,
    materialize_and_release_shuffles,
)
from tallyglass.llm.words import split_words, sanitized_text
from tallyglass.tasks import Columns, map_groups, map_slices, map_sorted_partitions

BROADCAST_BYTES = 160 << 20

_SHARD_MESSAGE_SCHEMA = "shard int, tokens array<long>, token_counts array<int>, fingerprints array<int>, counts array<int>"
# Sentinel hashes for the end token and the start-of-text padding.
_END, _START = mix64(np.array([1, 2]))


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and the offsets that delimit each text."""
    words = split_words(pc.ascii_lower(texts))
    return np.insert(words.hashes(), words.bounds[1:], _END), words.bounds + np.arange(
        len(words.bounds)
    )


def hash_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram ending at each token, one row per n up to ``order``, and the text offsets."""
    tokens, offsets = hash_tokens(texts)
    ngrams = [tokens]
    for context_length in range(1, order):
        contexts = np.roll(ngrams[-1], 1)
        contexts[offsets[:-1]] = _START + context_length
        ngrams.append(mix64(contexts) + tokens)
    return np.stack(ngrams), offsets


@dataclass(frozen=True)
class Smoothing:
    """Interpolates each n-gram order with the next lower one, down to add-one smoothed unigrams.

    An order's weight increases with its context count, reaching half of ``largest_weight`` at
    ``half_weight_count``.
    """

    largest_weight: float = 0.4
    half_weight_count: float = 100.0

    def probabilities(
        self, counts: np.ndarray, offsets: np.ndarray, unigram_total: int
    ) -> np.ndarray:
        """Return each token's conditional probability, given the counts of the n-grams from ``hash_ngrams``."""
        probabilities = (counts[0] + 1) / unigram_total
        clipped_counts = counts[0]
        for ngram_counts in counts[1:]:
            context_counts = np.roll(clipped_counts, 1)
            # The start-of-text context has the same count as the end token.
            context_counts[offsets[:-1]] = counts[0][offsets[1:] - 1]
            # An n-gram cannot outnumber its prefix or suffix, so clipping corrects many false positives.
            clipped_counts = np.minimum(
                ngram_counts, np.minimum(context_counts, clipped_counts)
            )
            weight_per_count = self.largest_weight / (
                context_counts + self.half_weight_count
            )
            probabilities = (
                weight_per_count * clipped_counts
                + (1 - weight_per_count * context_counts) * probabilities
            )
        return np.minimum(probabilities, 1)


@dataclass(frozen=True)
class TokenMeasures:
    """Extra per-text columns, declared as DDL ``fields``. ``compute`` derives them from ``hash_tokens`` output."""

    fields: tuple[str, ...]
    compute: Callable[[np.ndarray, np.ndarray], Columns]


NO_MEASURES = TokenMeasures((), lambda tokens, offsets: ())


@dataclass(frozen=True)
class BloomLanguageModel:
    """A fitted model. ``shards`` holds each shard's filter ``bits``, its ``tokens`` and their exact ``counts``."""

    shards: DataFrame
    n_shards: int
    order: int
    n_tokens: int
    n_distinct: int
    filter_bytes: int

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 2) -> BloomLanguageModel:
        """Count the n-grams of all rows, including duplicates. Null text is treated as empty (end token only)."""
        texts = docs.select(sanitized_text())
        n_shards = shard_count(docs)
        messages = map_shard_messages(
            texts,
            lambda batch: _count_slice(batch["text"], order, n_shards),
            _SHARD_MESSAGE_SCHEMA,
            n_shards,
        )
        schema = "shard int, bits binary, tokens array<long>, counts array<long>"
        shards = materialize_and_release_shuffles(
            map_groups(messages, ["shard"], _build_model_shard, schema)
        )
        n_tokens = F.aggregate(
            "counts", F.lit(0).cast("long"), lambda acc, count: acc + count
        )
        totals = shards.agg(
            F.sum(n_tokens), F.sum(F.size("counts")), F.sum(F.length("bits"))
        ).first()
        return cls(shards, n_shards, order, *(total or 0 for total in totals))

    @property
    def unigram_total(self) -> int:
        """The add-one smoothing denominator, including one unknown token."""
        return self.n_tokens + self.n_distinct + 1

    def vocabulary(self) -> DataFrame:
        """Return each training ``token`` with its exact ``count``."""
        return self.shards.select(F.inline(F.arrays_zip("tokens", "counts"))).toDF(
            "token", "count"
        )

    def score(
        self,
        docs: DataFrame,
        smoothing: Smoothing = Smoothing(),
        broadcast_bytes: int = BROADCAST_BYTES,
        beside: TokenMeasures = NO_MEASURES,
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens`` and ``score`` (the log10 probability of the full text) for each row.

        Null text is treated as empty. Rows are scored independently, regardless of id, so duplicate rows give
        duplicate results. Other columns are ignored, and empty input gives empty output. A model fitted on no
        texts gives every text probability 1. The ``beside`` columns are computed from the same tokens and appended.
        """
        scorer = _Scorer(
            self.order, self.n_shards, self.unigram_total, smoothing, beside
        )
        texts = docs.select("doc_id", sanitized_text())
        if self.filter_bytes > broadcast_bytes:
            return self._score_by_shard(texts, scorer)
        count_filter = CountFilter.of_shards(
            dict(self.shards.select("shard", "bits").toLocalIterator(True)),
            self.n_shards,
        )
        filter_bc = docs.sparkSession.sparkContext.broadcast(count_filter)
        return map_slices(
            texts,
            "text",
            lambda batch: scorer.probe_and_score(batch, filter_bc.value),
            scorer.ddl,
        )

    def _score_by_shard(self, texts: DataFrame, scorer: _Scorer) -> DataFrame:
        """Score by shuffling lookups to the shards, deduplicating n-grams per slice to avoid hot keys.

        N-grams take several times the space of their texts, so they are computed twice rather than stored.
        """
        serialized = map_slices(
            texts, "text", lambda batch: [[[_serialize_batch(batch)]]], "rows binary"
        )
        slices = materialize_parquet(
            serialized.withColumn("slice", F.monotonically_increasing_id())
        )
        requests = map_slices(
            slices, "rows", scorer.ask, "slice long, shard int, fingerprints array<int>"
        )
        # A shard's filter row has a null slice, so it sorts just before the requests for that shard.
        combined = requests.unionByName(
            self.shards.select("shard", "bits"), allowMissingColumns=True
        )
        responses = map_sorted_partitions(
            combined,
            ["shard"],
            ["slice"],
            _lookup_count_levels,
            "slice long, shard int, levels array<byte>",
        )
        ordered_levels = F.flatten(
            F.sort_array(F.collect_list(F.struct("shard", "levels")))["levels"]
        )
        joined = slices.join(
            responses.groupBy("slice").agg(ordered_levels.alias("levels")), "slice"
        )
        return map_slices(joined, "rows", scorer.score_answered, scorer.ddl)


@dataclass(frozen=True)
class _Scorer:
    order: int
    n_shards: int
    unigram_total: int
    smoothing: Smoothing
    beside: TokenMeasures

    @property
    def ddl(self) -> str:
        return ", ".join(
            ["doc_id long", "n_tokens long", "score double", *self.beside.fields]
        )

    def probe_and_score(
        self, batch: pa.RecordBatch, count_filter: CountFilter
    ) -> Iterator[Columns]:
        """Score a quarter of a slice at a time to limit memory use, as the worker also holds the full filter."""
        chunk_size = len(batch) // 4 + 1
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            ngrams, offsets = hash_ngrams(chunk["text"], self.order)
            keys, codes = _dictionary_encode(ngrams)
            yield self._scores(
                chunk["doc_id"], ngrams[0], count_filter.levels(keys)[codes], offsets
            )

    def ask(self, slices: pa.RecordBatch) -> Iterator[Columns]:
        for row in slices.to_struct_array():
            keys, _ = _dictionary_encode(
                hash_ngrams(_deserialize_batch(row["rows"])["text"], self.order)[0]
            )
            shards, sort_indices, offsets = group_by(shard_of(keys, self.n_shards))
            yield pa.repeat(row["slice"], len(shards)), shards, to_list_array(
                fingerprint_of(keys)[sort_indices], offsets
            )

    def score_answered(self, slices: pa.RecordBatch) -> Iterator[Columns]:
        """Score each slice from its looked-up ``levels``, which are in request order."""
        for row in slices.to_struct_array():
            batch = _deserialize_batch(row["rows"])
            ngrams, offsets = hash_ngrams(batch["text"], self.order)
            keys, codes = _dictionary_encode(ngrams)
            levels = np.empty(len(keys), np.int8)
            levels[group_by(shard_of(keys, self.n_shards))[1]] = row[
                "levels"
            ].values.to_numpy()
            yield self._scores(batch["doc_id"], ngrams[0], levels[codes], offsets)

    def _scores(
        self,
        doc_ids: pa.Array,
        tokens: np.ndarray,
        levels: np.ndarray,
        offsets: np.ndarray,
    ) -> Columns:
        counts = LEVEL_COUNTS[levels].reshape(self.order, -1)
        probabilities = self.smoothing.probabilities(
            counts, offsets, self.unigram_total
        )
        return (
            doc_ids,
            np.diff(offsets),
            sums(np.log10(probabilities), offsets),
            *self.beside.compute(tokens, offsets),
        )


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(values.ravel()).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _serialize_batch(rows: pa.RecordBatch) -> bytes:
    """Serialize a batch to a compressed Arrow IPC stream, so it is stored and shuffled as a single value."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(serialized: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(serialized.as_buffer()).read_next_batch()


def _count_slice(texts: pa.Array, order: int, n_shards: int) -> Iterator[Columns]:
    """Pre-aggregate n-gram counts before the shuffle, so frequent n-grams do not cause skew.

    Tokens keep their full hashes for exact counts. Longer n-grams are only stored in the filter.
    """
    for n, ngrams in enumerate(hash_ngrams(texts, order)[0], start=1):
        keys, counts = np.unique(ngrams, return_counts=True)
        shards, sort_indices, offsets = group_by(shard_of(keys, n_shards))
        columns = keys if n == 1 else fingerprint_of(keys), counts.astype(np.int32)
        payload = [to_list_array(values[sort_indices], offsets) for values in columns]
        nulls = [[None] * len(shards)] * 2
        yield (shards, *payload, *nulls) if n == 1 else (shards, *nulls, *payload)


def _build_model_shard(parcels: pa.Table) -> Columns:
    tokens, token_counts = _totals(parcels["tokens"], parcels["token_counts"])
    fingerprints, counts = _totals(parcels["fingerprints"], parcels["counts"])
    bits = build_shard(
        np.append(fingerprint_of(tokens), fingerprints), np.append(token_counts, counts)
    )
    vocabulary = (
        to_list_array(values, np.array([0, len(tokens)]))
        for values in (tokens, token_counts)
    )
    return [parcels["shard"][0].as_py()], [bits], *vocabulary


def _totals(
    keys: pa.ChunkedArray, counts: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    distinct_keys, codes = _dictionary_encode(from_list_array(keys)[0])
    return distinct_keys, np.bincount(codes, from_list_array(counts)[0]).astype(
        np.int64
    )


def _lookup_count_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    filter_cache = {}
    empty_filter = CountFilter.of_shards({}, 1)
    for batch in batches:
        levels = []
        requests = batch.filter(batch["slice"].is_valid())
        for shard, bits, fingerprints in zip(
            batch["shard"].to_pylist(),
            batch["bits"],
            batch["fingerprints"],
            strict=True,
        ):
            if bits.is_valid:
                filter_cache = {shard: CountFilter.of_shards({0: bits.as_py()}, 1)}
            else:
                levels.append(
                    filter_cache.get(shard, empty_filter).probe(
                        np.zeros(len(fingerprints), np.uint8),
                        fingerprints.values.to_numpy(),
                    )
                )
        yield requests["slice"], requests["shard"], levels
