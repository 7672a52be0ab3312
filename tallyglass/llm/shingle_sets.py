"""Compute each document's word n-gram (shingle) set size and the shingles it shares with other documents.

Most shingles occur in only one document and cannot contribute to any intersection. To filter them out,
shingles are sharded by hash, and only the shared ones are shuffled back to their document's shard.
They are shuffled as arrays of 64-bit hashes rather than as individual rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.arrays import (
    lengths_to_offsets,
    differs_from_previous,
    from_list_array,
    group_by,
    concat_ranges,
    mix64,
    to_list_array,
)
from tallyglass.llm.parcels import map_shard_messages
from tallyglass.llm.tables import shard_count
from tallyglass.llm.words import split_words, sanitized_text
from tallyglass.tasks import Columns, map_groups

_SHARD_MESSAGE_SCHEMA = (
    "shard long, shingles array<long>, is_shared array<boolean>, owners array<long>, n_owned array<int>, "
    "sized array<long>, sizes array<long>"
)


class _Postings(NamedTuple):
    """Shingles with their document ids and known-shared flags, plus per-document set sizes."""

    shingles: np.ndarray
    is_shared: np.ndarray
    owners: np.ndarray
    sized: np.ndarray
    sizes: np.ndarray

    @classmethod
    def unpack(cls, parcels: pa.Table) -> _Postings:
        shingles, is_shared, doc_ids, run_lengths, size_doc_ids, sizes = (
            from_list_array(c)[0] for c in parcels.columns[1:]
        )
        return cls(
            shingles, is_shared, doc_ids.repeat(run_lengths), size_doc_ids, sizes
        )

    def take(self, selection: np.ndarray) -> _Postings:
        return _Postings(
            self.shingles[selection],
            self.is_shared[selection],
            self.owners[selection],
            self.sized,
            self.sizes,
        )

    def pack(self, target_shards: np.ndarray, n_shards: int) -> Columns:
        """Build one message per target shard, run-length encoding the document ids."""
        shard_dtype = np.min_scalar_type(n_shards)
        shards, order, offsets = group_by(
            np.append(target_shards, _document_shard(self.sized, n_shards)).astype(
                shard_dtype
            )
        )
        is_size = order >= len(target_shards)
        size_order = order[is_size] - len(target_shards)
        size_offsets = lengths_to_offsets(is_size)[offsets]
        postings, offsets = self.take(order[~is_size]), offsets - size_offsets
        is_run_start = np.append(differs_from_previous(postings.owners), True)
        is_run_start[offsets] = True
        runs = np.flatnonzero(is_run_start)
        return (
            shards,
            *(
                to_list_array(values, offsets)
                for values in (postings.shingles, postings.is_shared)
            ),
            *(
                to_list_array(values, np.searchsorted(runs, offsets))
                for values in (postings.owners[runs[:-1]], np.diff(runs))
            ),
            *(
                to_list_array(values[size_order], size_offsets)
                for values in (self.sized, self.sizes)
            ),
        )


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return one row per non-null id with ``doc_id``, ``n_shingles`` and ``shared`` (sorted shingle hashes).

    Only ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle, and a text
    with no words yields none. Rows with the same id are merged into one document by taking the set union.
    """
    n_shards = shard_count(docs)
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), sanitized_text()
    )
    messages = map_shard_messages(
        texts,
        lambda batch: _send(batch, width, n_shards),
        _SHARD_MESSAGE_SCHEMA,
        n_shards,
    )
    shared_messages = map_groups(
        messages,
        ["shard"],
        lambda parcels: _route_shared_shingles(parcels, n_shards),
        _SHARD_MESSAGE_SCHEMA,
    )
    return map_groups(
        shared_messages,
        ["shard"],
        _assemble_sets,
        "doc_id long, n_shingles long, shared array<long>",
    )


def _document_shard(doc_ids: np.ndarray, n_shards: int) -> np.ndarray:
    return mix64(doc_ids) % n_shards


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and source row index of every shingle."""
    words = split_words(pc.ascii_lower(texts))
    hashes = np.append(words.hashes(), np.zeros(width, np.int64))
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    rows = np.repeat(np.arange(len(texts)), n_shingles)
    shingles = np.zeros(len(starts), np.int64)
    row_word_counts = n_words[rows]
    for offset in range(width):
        shingles = mix64(
            shingles + hashes[starts + offset] * (offset < row_word_counts)
        )
    return shingles, rows


def _distinct_pairs(shingles: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return one index per distinct (shingle, row) pair, ordered by shingle. ``rows`` must be sorted ascending."""
    order = np.argsort(shingles, kind="stable")
    return order[
        differs_from_previous(shingles[order]) | differs_from_previous(rows[order])
    ]


def _is_duplicated(sorted_values: np.ndarray) -> np.ndarray:
    is_first = differs_from_previous(sorted_values)
    return ~(is_first & np.roll(is_first, -1))


def _send(batch: pa.RecordBatch, width: int, n_shards: int) -> Iterator[Columns]:
    """Route each shingle to its hash shard only once per slice to avoid hot keys.

    Later occurrences are already known to be shared, so they go directly to their document's shard.
    """
    shingles, rows = _hash_shingles(batch["text"], width)
    distinct = _distinct_pairs(shingles, rows)
    is_distinct, is_first, is_shared = np.zeros((3, len(shingles)), bool)
    is_distinct[distinct] = True
    is_first[distinct], is_shared[distinct] = differs_from_previous(
        shingles[distinct]
    ), _is_duplicated(shingles[distinct])

    doc_ids = batch["doc_id"].to_numpy()
    sizes = np.bincount(rows[is_distinct], minlength=len(batch))
    target_shards = np.where(
        is_first, shingles % n_shards, _document_shard(doc_ids, n_shards)[rows]
    )
    postings = _Postings(shingles, is_shared, doc_ids[rows], doc_ids, sizes)
    yield postings.take(is_distinct).pack(target_shards[is_distinct], n_shards)


def _route_shared_shingles(parcels: pa.Table, n_shards: int) -> Columns:
    postings = _Postings.unpack(parcels)
    order = np.argsort(postings.shingles)
    is_shared = postings.is_shared.copy()
    is_shared[order[_is_duplicated(postings.shingles[order])]] = True
    shared = postings._replace(is_shared=is_shared).take(is_shared)
    return shared.pack(_document_shard(shared.owners, n_shards), n_shards)


def _assemble_sets(parcels: pa.Table) -> Columns:
    postings = _Postings.unpack(parcels)
    postings = postings.take(np.argsort(postings.owners))
    doc_ids, size_rows = np.unique(postings.sized, return_inverse=True)
    rows = np.searchsorted(doc_ids, postings.owners)
    n_unshared = np.bincount(size_rows, postings.sizes).astype(np.int64) - np.bincount(
        rows, minlength=len(doc_ids)
    )
    distinct = _distinct_pairs(postings.shingles, rows)
    distinct = distinct[np.argsort(rows[distinct], kind="stable")]
    n_shared = np.bincount(rows[distinct], minlength=len(doc_ids))
    return (
        doc_ids,
        n_unshared + n_shared,
        to_list_array(postings.shingles[distinct], lengths_to_offsets(n_shared)),
    )
