"""Streaming Viterbi segmentation for SentencePiece models.

The search consumes one character at a time. It tracks only the boundaries where an incomplete piece may
start, each with its best path, so the window is bounded by the length of the longest piece. Ids are
emitted as soon as they are a common prefix of all these paths.

For a unigram model, the best path maximizes the sum of scores. BPE scores are merge ranks, which can't
be summed. However, the BPE encoding is the only path on which every pair of adjacent pieces is also
the encoding of its own text (Berglund and van der Merwe, 2023), so the same search finds it when
all other transitions are disallowed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

from sentencepiece import SentencePieceProcessor

# Subtracted from the lowest piece score to score an unknown character in a unigram model.
_UNKNOWN_PENALTY = 10.0
_CACHED_PAIRS = 1 << 17
_RESUMABLE_CHARACTERS = 32

# One per active boundary, oldest first: the text after it, and its best path's score, last piece and uncommitted ids.
_Boundary = tuple[str, float, str, tuple[int, ...]]
_START: list[_Boundary] = [("", 0.0, "", ())]


class PieceSegmenter:
    def __init__(self, model: SentencePieceProcessor):
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = [
            i
            for i in range(len(model))
            if not any(is_special(i) for is_special in special_checks)
        ]
        self.ids = {model.id_to_piece(i): i for i in regular_ids}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.is_bpe = all(score.is_integer() for score in self.scores.values())
        self._beginnings = {
            piece[:end] for piece in self.ids for end in range(1, len(piece))
        }
        self._unknown_id = model.unk_id()
        self._unknown_score = min(self.scores.values()) - _UNKNOWN_PENALTY
        self._byte_ids = [i for i in range(len(model)) if model.is_byte(i)]
        self._step = (
            lru_cache(_CACHED_PAIRS)(self._merge_step)
            if self.is_bpe
            else self._unigram_step
        )

    def encode(
        self, characters: Iterable[str], window: list[_Boundary] = _START
    ) -> Iterator[int]:
        """Yield the ids of normalized text, each as soon as no later character can change it."""
        for character in characters:
            window, committed = self._advance(window, character)
            yield from committed
        yield from window[-1][3]

    def encode_all(self, texts: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield ``(text, ids)`` in sorted order, reusing search state for the prefix shared with the previous text."""
        prefix, states = "", [(_START, ())]
        for text in sorted(texts):
            while not text.startswith(prefix):
                prefix = prefix[:-1]
            del states[len(prefix) + 1 :]
            window, ids = states[-1]
            for character in text[len(prefix) : _RESUMABLE_CHARACTERS]:
                window, committed = self._advance(window, character)
                ids += committed
                states.append((window, ids))
            prefix = text[:_RESUMABLE_CHARACTERS]
            yield text, [*ids, *self.encode(text[_RESUMABLE_CHARACTERS:], window)]

    def _advance(
        self, window: list[_Boundary], character: str
    ) -> tuple[list[_Boundary], tuple[int, ...]]:
        """Consume one character and return the next window and the newly committed ids."""
        ids, prefixes = self.ids, self._beginnings
        survivors, best = [], (
            None if character in ids else self._past_unknown(window[-1], character)
        )
        for suffix, score, prev, path in window:
            suffix += character
            if suffix in prefixes:
                survivors.append((suffix, score, prev, path))
            # Transitions never increase a score, so skip paths that don't already beat the best one.
            if suffix in ids and (best is None or score > best[1]):
                total = score + self._step(prev, suffix)
                if best is None or total > best[1]:
                    best = ("", total, suffix, (*path, ids[suffix]))
        survivors.append(best)
        if committed := survivors[0][3] and _common_prefix_ids(survivors):
            survivors = [
                (suffix, score, prev, path[len(committed) :])
                for suffix, score, prev, path in survivors
            ]
        return survivors, committed

    def _past_unknown(self, last_boundary: _Boundary, character: str) -> _Boundary:
        _, score, _, path = last_boundary
        fallback_ids = (
            [self._byte_ids[byte] for byte in character.encode()]
            if self._byte_ids
            else [self._unknown_id]
        )
        return "", score + self._unknown_score, "", (*path, *fallback_ids)

    def _unigram_step(self, prev: str, piece: str) -> float:
        return self.scores[piece]

    def _merge_step(self, prev: str, piece: str) -> float:
        """Return 0 if BPE merges over the characters of both pieces reproduce those pieces, otherwise -inf."""
        parts = [*prev, *piece]
        while len(parts) > 1:
            ranks = [
                self.scores.get(left + right, -math.inf)
                for left, right in pairwise(parts)
            ]
            if (best_rank := max(ranks)) == -math.inf:
                break
            idx = ranks.index(best_rank)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return 0.0 if parts == ([prev, piece] if prev else [piece]) else -math.inf


def _common_prefix_ids(window: list[_Boundary]) -> tuple[int, ...]:
    """Return the longest common prefix of the uncommitted ids of all paths in the window."""
    prefix = window[0][3]
    for _, _, _, path in window:
        while prefix and path[: len(prefix)] != prefix:
            prefix = prefix[:-1]
    return prefix
