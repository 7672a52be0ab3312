"""Compression-based text quality classifier.

One Zstandard dictionary is trained on good text and one on bad. A text that resembles the good
examples compresses better with the first, and the bytes saved per byte of text are calibrated into
a probability. Highly compressible text leaves little room for savings, so the compression ratio is
also a calibration feature. Scoring is a single pass without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tallyglass.llm.training import Calibration, LabelledSample, SampleLimits
from tallyglass.llm.words import sanitized_text
from tallyglass.tasks import Columns, with_computed_columns

DICTIONARY_BYTES = 512 << 10
# Blocks are compressed independently, since back-references within a long text soon outweigh the dictionary.
BLOCK_BYTES = 2048
# Short texts are noisy, so every text's features are smoothed with extra bytes of average good text. These are
# the candidate byte counts.
SIZE_CREDITS = (6, 12, 24, 48, 96, 192, 384)

_COMPRESSION_LEVEL = 3
_N_FOLDS = 3


@dataclass(frozen=True)
class CompressionDictionaries:
    bad: bytes
    good: bytes

    @classmethod
    def of(
        cls, bad_texts: Sequence[str], good_texts: Sequence[str]
    ) -> CompressionDictionaries:
        return cls(_train_dictionary(bad_texts), _train_dictionary(good_texts))

    def measure(self, texts: Iterable[str]) -> np.ndarray:
        """Return a row of byte sizes per text: with the bad dictionary, with the good one, and uncompressed."""
        codecs = (
            _make_compressor(self.bad).compress,
            _make_compressor(self.good).compress,
            bytes,
        )
        sizes = [
            [sum(map(len, map(codec, blocks))) for codec in codecs]
            for blocks in map(_split_blocks, texts)
        ]
        return np.array(sizes, float).reshape(-1, len(codecs))


@dataclass(frozen=True)
class CompressionClassifier:
    dictionaries: CompressionDictionaries
    credited_sizes: np.ndarray
    calibration: Calibration

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
    ) -> CompressionClassifier:
        """Train on a sample, capped by ``limits``, of the documents whose ``label`` is 1 (good) or 0 (bad).

        The dictionaries are trained on the full sample and calibrated by cross-validation, which also selects the
        smoothing strength. If either class has fewer than two examples, every text gets the same score: the smoothed
        fraction of good labels, or 0.5 if there are no labels.
        """
        sample = LabelledSample.draw(docs, labels, limits)
        texts_by_class = [
            texts if len(texts) > 1 else []
            for texts in (sample.negative, sample.positive)
        ]
        bad, good = _out_of_fold_sizes(texts_by_class)
        ratios = (good.sum(axis=0) + 1) / (good[:, -1].sum() + 1)
        trials = []
        for n_bytes in SIZE_CREDITS:
            inputs = (
                _per_byte_features(bad, n_bytes * ratios),
                _per_byte_features(good, n_bytes * ratios),
                sample.prior,
            )
            calibration = Calibration.fit(*inputs)
            trials.append((calibration.log_loss(*inputs), n_bytes, calibration))
        _, n_bytes, calibration = min(trials)
        return cls(
            CompressionDictionaries.of(*texts_by_class), n_bytes * ratios, calibration
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``saving``, the normalised size difference, and ``score``, the probability of being good.

        Each row is scored independently on its full text, so duplicate rows get the same score and other columns
        may be null. A null or empty text provides no signal and scores like average good text. The added
        columns replace existing ones with the same names, and empty input gives empty output.
        """
        return with_computed_columns(
            docs, sanitized_text(), self._score_texts, "saving double, score double"
        )

    def _score_texts(self, texts: pa.Array) -> Columns:
        features = _per_byte_features(
            self.dictionaries.measure(texts.to_pylist()), self.credited_sizes
        )
        return features[:, 0], self.calibration(features)


def _out_of_fold_sizes(texts_by_class: Sequence[Sequence[str]]) -> list[np.ndarray]:
    """Return the sizes of each class's texts, measured with dictionaries trained on the other folds."""
    fold_sizes = []
    for fold in range(_N_FOLDS):
        train_texts = (
            [text for i, text in enumerate(texts) if i % _N_FOLDS != fold]
            for texts in texts_by_class
        )
        dictionaries = CompressionDictionaries.of(*train_texts)
        fold_sizes.append(
            [dictionaries.measure(texts[fold::_N_FOLDS]) for texts in texts_by_class]
        )
    return [np.concatenate(parts) for parts in zip(*fold_sizes, strict=True)]


def _per_byte_features(sizes: np.ndarray, smoothing_sizes: np.ndarray) -> np.ndarray:
    """Return the good dictionary's saving over the bad one and its compressed size, smoothed and per input byte."""
    bad, good, raw = (sizes + smoothing_sizes).T
    return np.column_stack([(bad - good) / raw, good / raw])


def _split_blocks(text: str) -> list[bytes]:
    """Split the UTF-8 encoded text into blocks of nearly equal size."""
    data = text.encode()
    n_blocks = math.ceil(len(data) / BLOCK_BYTES)
    return [
        data[len(data) * i // n_blocks : len(data) * (i + 1) // n_blocks]
        for i in range(n_blocks)
    ]


def _train_dictionary(texts: Sequence[str]) -> bytes:
    blocks = [block for text in texts for block in _split_blocks(text)]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, blocks, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        if sum(map(len, blocks)) > DICTIONARY_BYTES:
            raise
        # There is too little text to train on, so use all of it as a raw-content dictionary.
        return b"".join(blocks)


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, dict_data, write_content_size=False, write_dict_id=False
    )
