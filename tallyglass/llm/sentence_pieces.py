"""Encode text to SentencePiece ids and decode it back, without a shuffle.

The ``sentencepiece`` package loads the model and normalizes text; ``piece_search`` does the segmentation.
"""

from __future__ import annotations

from array import array
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyglass.arrays import lengths_to_offsets, from_list_array, to_list_array
from tallyglass.llm.piece_search import PieceSegmenter
from tallyglass.llm.tokenizing import FragmentCache
from tallyglass.llm.words import Fragments, sanitized_text
from tallyglass.tasks import Columns, with_computed_columns

# SentencePiece's markers for a space and for an unknown piece.
SPACE_MARK = "▁"
UNKNOWN_MARK = " ⁇ "


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. The serialized model is broadcast, so executors don't need the model file."""

    content: bytes

    @classmethod
    def read(cls, path: str) -> PieceModel:
        return cls(Path(path).read_bytes())

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add ``ids``, identical to SentencePiece's encoding of the full ``text``, and ``round_trip``.

        ``round_trip`` is true if the ids decode back to the text, which normalization or unknown characters
        can prevent. A null or empty text has no ids. Each row is encoded independently, so duplicate rows get
        the same ids and other columns may be null. The added columns replace existing ones with the same names,
        and empty input gives empty output.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(self.content)

        def encode_and_verify(texts: pa.Array) -> Columns:
            codec = _load_codec(model_bc.value)
            ids = codec.encode(texts)
            return ids, pc.equal(codec.decode(ids), texts)

        return with_computed_columns(
            docs,
            sanitized_text(),
            encode_and_verify,
            "ids array<int>, round_trip boolean",
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Add or replace ``decoded``, the normalized text of ``ids`` with U+2581 replaced by a space.

        Null or empty lists decode to an empty string, and control ids are skipped. Null and out-of-vocabulary
        ids decode as the unknown piece, and invalid UTF-8 bytes as U+FFFD.
        """
        model_bc = df.sparkSession.sparkContext.broadcast(self.content)
        return with_computed_columns(
            df,
            F.col("ids"),
            lambda ids: [_load_codec(model_bc.value).decode(ids)],
            "decoded string",
        )


class _Codec:
    def __init__(self, content: bytes):
        self._model = model = SentencePieceProcessor(model_proto=content)
        self._search = PieceSegmenter(model)
        self._cache = FragmentCache(self._search_fragments)
        self._surfaces = pa.array(
            [_surface_form(model, i) for i in range(len(model))], pa.binary()
        )
        self._prefix = " " if model.normalize("a").startswith(SPACE_MARK) else ""
        self._inside_a_piece = np.zeros(1 << 16, bool)
        for piece in self._search.ids:
            self._inside_a_piece[_byte_pairs(piece.encode())] = True
        # Never split before a UTF-8 continuation byte.
        self._inside_a_piece.reshape(256, 256)[:, 0x80:0xC0] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = self._cache.encode(self._fragments(texts))
        # Collapse consecutive unknown characters into one unknown piece.
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self._model.unk_id()) | (
            ids[:-1] != self._model.unk_id()
        )
        keep_mask[offsets] = True
        return to_list_array(
            ids[keep_mask[:-1]].astype(np.int32), lengths_to_offsets(keep_mask)[offsets]
        )

    def decode(self, id_lists: pa.Array) -> pa.StringArray:
        ids, offsets = from_list_array(id_lists)
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unk_id()
        ).astype(np.int32)
        joined = pc.binary_join(
            to_list_array(self._surfaces.take(valid_ids), offsets), b""
        )
        texts = [
            text.decode(errors="replace").removeprefix(self._prefix)
            for text in joined.to_pylist()
        ]
        return pa.array(texts, pa.string())

    def _search_fragments(self, fragments: list[str]) -> list[bytes]:
        encoded = {
            fragment: array("I", ids).tobytes()
            for fragment, ids in self._search.encode_all(fragments)
        }
        return list(map(encoded.get, fragments))

    def _fragments(self, texts: pa.Array) -> Fragments:
        """Split at byte pairs that occur in no piece. All paths converge there, so fragments encode independently."""
        normalized = [
            self._model.normalize(text).encode() for text in texts.to_pylist()
        ]
        data = b"".join(normalized)
        text_offsets = lengths_to_offsets(list(map(len, normalized)))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._inside_a_piece[_byte_pairs(data)]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        fragments = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        return Fragments.of(fragments, np.searchsorted(offsets, text_offsets))


@lru_cache(maxsize=1)
def _load_codec(content: bytes) -> _Codec:
    return _Codec(content)


def _byte_pairs(data: bytes) -> np.ndarray:
    values = np.frombuffer(data, np.uint8).astype(np.uint16)
    return values[:-1] << 8 | values[1:]


def _surface_form(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(piece.strip("<>"), 16)])
    if model.is_control(piece_id):
        return b""
    return (
        UNKNOWN_MARK if model.is_unknown(piece_id) else piece.replace(SPACE_MARK, " ")
    ).encode()
