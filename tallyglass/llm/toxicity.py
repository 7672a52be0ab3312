"""Detect toxic spans with a conditional random field (CRF) and use them to score documents.

The CRF is trained on token labels. When only document labels are available, token labels are inferred:
a word is toxic if one of its features is far more frequent in toxic documents than in clean ones and the
difference is statistically significant. Scoring is a single pass without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyglass.arrays import parent_indices, mix64, sums
from tallyglass.llm.chain_crf import N_FEATURES, ChainCrf, TokenSequences
from tallyglass.llm.training import Calibration, LabelledSample, SampleLimits
from tallyglass.llm.words import (
    WORD_PATTERN,
    Fragments,
    hash_strings,
    split_words,
    sanitized_text,
)
from tallyglass.tasks import Columns, with_computed_columns

SCORE_SCHEMA = "score double, toxic_words double, spans array<struct<start: int, end: int, probability: double>>"

# Prefixes of these lengths are used as features alongside the full word, to generalize to unseen inflections.
STEM_LENGTHS = (4, 5, 6, 7)

_BATCH_CHARACTERS = 1 << 20
_TRAINING_CHAIN_WORDS = 128
_MAX_PROBABILITY = 0.999
# Minimum toxic-to-clean frequency ratio for a feature to indicate toxicity.
_MIN_INDICATIVE_RATIO = 8

# Maps a feature matrix (one row per word) to a boolean mask of toxic words.
WordLabeller = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ToxicityTagger:
    field: ChainCrf
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        toxic_words: Sequence[str] | None = None,
    ) -> ToxicityTagger:
        """Train on a sample, capped by ``limits``, of the documents whose ``label`` is 1 (toxic) or 0 (clean).

        In toxic documents, tokens matching ``toxic_words`` are labelled toxic. If the list is omitted, it is
        inferred from the sample. If either class has no examples, every text gets the same score: the
        smoothed fraction of toxic labels, or 0.5 if there are no labels.
        """
        sample = LabelledSample.draw(docs, labels, limits)
        batches = list(_training_batches(sample))
        is_toxic_word = (
            _fit_word_labeller(batches)
            if toxic_words is None
            else _word_list_labeller(toxic_words)
        )
        crf = ChainCrf.fit(
            [
                _labelled_tokens(sequences, is_toxic, is_toxic_word)
                for sequences, is_toxic in batches
            ]
        )
        raw_scores = np.concatenate(
            [
                _toxicity_evidence(crf.marginals(sequences), sequences.bounds)
                for sequences, _ in batches
            ]
        )
        is_toxic = np.concatenate([is_toxic for _, is_toxic in batches])
        return cls(
            crf,
            Calibration.fit(raw_scores[~is_toxic], raw_scores[is_toxic], sample.prior),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (toxicity probability), ``toxic_words`` (expected toxic word count) and ``spans``.

        A span is a run of words with marginal probability above 0.5, reported as zero-based code point offsets
        (end exclusive) and its maximum marginal. Rows are scored independently on their full text, so duplicates
        get the same score and other columns may be null. Null or empty text is scored as completely clean.
        Existing columns with the same names are replaced, and empty input produces empty output.
        """
        tagger = docs.sparkSession.sparkContext.broadcast(self)
        return with_computed_columns(
            docs,
            sanitized_text(),
            lambda texts: tagger.value.score_texts(texts),
            SCORE_SCHEMA,
        )

    def score_texts(self, texts: pa.Array) -> Columns:
        sequences = _build_sequences(split_words(texts))
        marginals = self.field.marginals(sequences)
        offsets = sequences.bounds
        spans = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(sums(marginals > 0.5, offsets)):
            spans[row] = _extract_spans(
                texts[row].as_py(), marginals[offsets[row] : offsets[row + 1]]
            )
        return (
            self.calibration(_toxicity_evidence(marginals, offsets)),
            sums(marginals, offsets),
            spans,
        )


def _build_sequences(words: Fragments) -> TokenSequences:
    return TokenSequences(_extract_features(words.distinct), words.codes, words.bounds)


def _extract_features(words: pa.Array) -> np.ndarray:
    """Hash each word and its prefixes after lowercasing and stripping punctuation."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pN]+", "")
    variants = [
        normalized,
        *(pc.utf8_slice_codeunits(normalized, 0, length) for length in STEM_LENGTHS),
    ]
    hashes = [
        mix64(hash_strings(variant) + salt) for salt, variant in enumerate(variants)
    ]
    return (np.column_stack(hashes) % N_FEATURES).astype(np.int32)


def _toxicity_evidence(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Score the evidence that any word is toxic. Squaring stops small marginals from accumulating in long texts."""
    return np.log1p(sums(-np.log1p(-_MAX_PROBABILITY * marginals**2), offsets))


def _extract_spans(text: str, marginals: np.ndarray) -> list[tuple[int, int, float]]:
    words = list(re.finditer(WORD_PATTERN, text))
    span_bounds = np.flatnonzero(
        np.diff(marginals > 0.5, prepend=False, append=False)
    ).reshape(-1, 2)
    return [
        (words[start].start(), words[end - 1].end(), marginals[start:end].max())
        for start, end in span_bounds
    ]


def _training_batches(
    sample: LabelledSample,
) -> Iterator[tuple[TokenSequences, np.ndarray]]:
    """Yield stratified batches of token sequences with their document labels."""
    texts = [*sample.negative, *sample.positive]
    is_toxic = np.arange(len(texts)) >= len(sample.negative)
    n_batches = 1 + sum(map(len, texts)) // _BATCH_CHARACTERS
    for start in range(n_batches):
        yield _build_sequences(
            split_words(pa.array(texts[start::n_batches], pa.string()))
        ), is_toxic[start::n_batches]


def _labelled_tokens(
    sequences: TokenSequences, is_toxic: np.ndarray, is_toxic_word: WordLabeller
) -> tuple[TokenSequences, np.ndarray]:
    """Label every token and split long sequences to keep training steps fast."""
    tags = (
        is_toxic_word(sequences.features)[sequences.codes]
        & is_toxic[parent_indices(sequences.bounds)]
    )
    offsets = np.union1d(
        sequences.bounds, np.arange(0, len(tags), _TRAINING_CHAIN_WORDS)
    )
    return TokenSequences(sequences.features, sequences.codes, offsets), tags.astype(
        np.int8
    )


def _word_list_labeller(toxic_words: Sequence[str]) -> WordLabeller:
    toxic_features = _extract_features(pa.array(toxic_words, pa.string()))
    return lambda features: np.isin(features, toxic_features).all(axis=1)


def _fit_word_labeller(
    batches: Sequence[tuple[TokenSequences, np.ndarray]],
) -> WordLabeller:
    """Select toxic features by a likelihood-ratio test, corrected for the number of features at least as frequent."""
    counts = np.zeros((2, N_FEATURES), np.int32)
    for features, is_toxic in _deduplicated_vocabularies(batches):
        np.add.at(counts[int(is_toxic)], features.ravel(), np.int32(1))
    is_indicative = np.zeros(N_FEATURES, bool)
    if counts.any(axis=1).all():
        observed = np.flatnonzero(counts.any(axis=0))
        counts = counts[:, observed]
        totals = counts.sum(axis=0)
        class_fractions = counts.sum(axis=1, keepdims=True) / counts.sum()
        clean_lift, toxic_lift = lift = counts / (totals * class_fractions)
        log_likelihood_ratio = (counts * np.log(lift.clip(min=1e-9))).sum(axis=0)
        n_comparisons = len(totals) - np.searchsorted(np.sort(totals), totals)
        is_indicative[observed] = (toxic_lift >= _MIN_INDICATIVE_RATIO * clean_lift) & (
            log_likelihood_ratio > np.log(n_comparisons)
        )
    return lambda features: is_indicative[features].any(axis=1)


def _deduplicated_vocabularies(
    batches: Sequence[tuple[TokenSequences, np.ndarray]],
) -> Iterator[tuple[np.ndarray, bool]]:
    """Yield the features of each document's distinct words, along with its label.

    Near-duplicates would make all their rare words look significant. Most share the same MinHash over
    word trigrams, so only one document is kept per signature.
    """
    signatures = set()
    for sequences, is_toxic in batches:
        for codes, label in zip(
            np.split(sequences.codes, sequences.bounds[1:-1]), is_toxic, strict=False
        ):
            word_hashes = sequences.features[codes, 0].astype(np.int64)
            trigram_hashes = mix64(
                mix64(mix64(word_hashes) + np.roll(word_hashes, 1))
                + np.roll(word_hashes, 2)
            )
            if (signature := trigram_hashes.min(initial=2**63 - 1)) not in signatures:
                signatures.add(signature)
                yield sequences.features[np.unique(codes)], label
