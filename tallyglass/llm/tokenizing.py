"""Encode documents using a ``tokenizers`` file and split them into pieces that fit a training sequence."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyglass.arrays import (
    lengths_to_offsets,
    from_list_array,
    concat_ranges,
    to_list_array,
)
from tallyglass.llm.word_encoder import WordEncoder
from tallyglass.llm.words import Fragments, split_words, sanitized_text
from tallyglass.tasks import Columns, map_slices

# Token ids are stored as contiguous little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# About 700,000 words, or 30 MB including their token ids.
_CACHED_TEXT_BYTES = 8 << 20


class FragmentCache:
    """LRU cache of token ids by text fragment, which avoids re-encoding repeated words.

    Entries are stored most recent first in Arrow arrays, which use far less memory than a dictionary.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]):
        self._encode = encode
        self._fragments = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(self, fragments: Fragments) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets."""
        requested = fragments.distinct.cast(pa.string())
        indices = pc.index_in(self._fragments, requested)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(requested)), hits)
        encoded = pa.array(
            self._encode(
                requested.take(misses).to_numpy(zero_copy_only=False).tolist()
            ),
            pa.binary(),
        )
        ids = pa.concat_arrays([self._ids.filter(indices.is_valid()), encoded]).take(
            np.append(hits, misses).argsort()
        )
        self._remember(requested, ids, others=indices.is_null())

        packed = pc.binary_join(
            to_list_array(ids.take(fragments.codes), fragments.bounds), b""
        ).to_pylist()
        return (
            np.frombuffer(b"".join(packed), ID_TYPE),
            lengths_to_offsets(list(map(len, packed))) // ID_TYPE.itemsize,
        )

    def _remember(self, fragments: pa.Array, ids: pa.Array, others: pa.Array) -> None:
        fragments = pa.concat_arrays([fragments, self._fragments.filter(others)])
        n_retained = np.searchsorted(
            np.cumsum(pc.binary_length(fragments).to_numpy()),
            _CACHED_TEXT_BYTES,
            "right",
        )
        self._fragments, self._ids = (
            fragments[:n_retained],
            pa.concat_arrays([ids, self._ids.filter(others)])[:n_retained],
        )


class DocumentEncoder:
    """Tokenizes documents and appends ``end_id``. The tokenizer file is read on the driver and sent to tasks.

    Special token strings in the text are encoded as special tokens unless ``specials_are_text`` is set.
    """

    def __init__(self, path: str, end_id: int, specials_are_text: bool = False):
        self._definition = Path(path).read_bytes()
        self.end_id = end_id
        self.specials_are_text = specials_are_text

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
        ids, offsets = _load_encoder(self._definition, self.specials_are_text)(texts)
        return np.insert(ids, offsets[1:], self.end_id).astype(
            ID_TYPE
        ), offsets + np.arange(len(offsets))


def split_into_pieces(
    docs: DataFrame, encoder: DocumentEncoder, max_length: int
) -> DataFrame:
    """Split documents into ``max_length``-token pieces plus a remainder: doc_id, piece, start, length and packed ids.

    Null or empty text yields one piece containing only the end id. Each row is split independently and in full,
    regardless of ``doc_id``, so duplicate rows yield duplicate pieces. Other columns are ignored.
    """

    def split_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        ids, offsets = encoder.encode(batch["text"])
        n_pieces = -(-np.diff(offsets) // max_length)
        row_indices = np.repeat(np.arange(len(batch)), n_pieces)
        piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        piece_offsets = np.append(
            offsets[row_indices] + piece_indices * max_length, len(ids)
        )
        packed = [ids[start:end].tobytes() for start, end in pairwise(piece_offsets)]
        yield batch["doc_id"].take(
            row_indices
        ), piece_indices, piece_indices * max_length, np.diff(piece_offsets), packed

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(
        docs.select("doc_id", sanitized_text()), "text", split_batch, schema
    )


@lru_cache(maxsize=1)
def _load_encoder(
    definition: bytes, specials_are_text: bool
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = specials_are_text
    if WordEncoder.suits(tokenizer):
        cache = FragmentCache(WordEncoder(tokenizer).encode)
        return lambda texts: cache.encode(split_words(texts))
    return lambda texts: _encode_texts(tokenizer, texts)


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    )
    return from_list_array(pa.array(ids, pa.list_(pa.uint32())))
