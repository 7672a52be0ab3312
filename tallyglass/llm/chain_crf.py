"""A linear-chain conditional random field with binary tags (Lafferty et al., 2001).

The unnormalized probability of a tag sequence is ``exp`` of the sum of its transition scores and the
emission scores of tokens tagged 1. With two tags, each forward or backward message is a scalar, the
odds of tag 1, and each step of the recursion is vectorized across all sequences.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np

from tallyglass.arrays import lengths_to_offsets, parent_indices

N_FEATURES = 1 << 20

_MAX_SCORE = 40.0
_LEARNING_RATE = 1.0
_EPOCHS = 3
_MIN_STEPS = 60


@dataclass(frozen=True)
class TokenSequences:
    """A batch of token sequences. ``codes[i]`` is the type of token ``i`` and indexes a row of ``features``."""

    features: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF. ``parameters`` holds the feature weights, the bias, and the transitions 0-0, 0-1, 1-0 and 1-1."""

    parameters: np.ndarray

    @classmethod
    def fit(cls, batches: Sequence[tuple[TokenSequences, np.ndarray]]) -> ChainCrf:
        """Fit the model by maximizing the likelihood of each batch's tags with AdaGrad."""
        model = cls(np.zeros(N_FEATURES + 5, np.float32))
        n_tagged = sum(tags.sum() for _, tags in batches)
        n_tokens = sum(len(tags) for _, tags in batches)
        model.parameters[N_FEATURES] = np.log(
            (n_tagged + 1) / (n_tokens - n_tagged + 2)
        )
        # Initialize the accumulator to 1 so the many features with negligible gradients don't take a full step.
        squared_grad_sum = np.ones(len(model.parameters))
        for sequences, tags in islice(
            cycle(batches), max(_MIN_STEPS, _EPOCHS * len(batches))
        ):
            gradient = model.gradient(sequences, tags)
            squared_grad_sum += gradient**2
            model.parameters[:] += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
        return model

    @property
    def transitions(self) -> np.ndarray:
        return self.parameters[-4:].reshape(2, 2).astype(float)

    def emissions(self, sequences: TokenSequences) -> np.ndarray:
        type_scores = (
            self.parameters[sequences.features].sum(axis=1, dtype=float)
            + self.parameters[N_FEATURES]
        )
        return type_scores.clip(-_MAX_SCORE, _MAX_SCORE)[sequences.codes]

    def marginals(self, sequences: TokenSequences) -> np.ndarray:
        """Return each token's marginal probability of tag 1, given its whole sequence."""
        emission_odds, forward, backward = self._messages(sequences)
        odds = forward * backward / emission_odds
        return odds / (1 + odds)

    def gradient(self, sequences: TokenSequences, tags: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient: observed minus expected feature and transition counts."""
        emission_odds, forward, backward = self._messages(sequences)
        odds = forward * backward / emission_odds
        type_grad = np.bincount(
            sequences.codes, tags - odds / (1 + odds), len(sequences.features)
        )
        feature_grad = np.bincount(
            sequences.features.ravel(),
            type_grad.repeat(sequences.features.shape[1]),
            N_FEATURES,
        )

        pair_starts = np.flatnonzero(np.diff(parent_indices(sequences.bounds)) == 0)
        left_odds = forward[pair_starts]
        right_odds = backward[pair_starts + 1]
        pair_weights = np.stack(
            [np.ones(len(pair_starts)), right_odds, left_odds, left_odds * right_odds]
        )
        pair_weights *= np.exp(self.transitions).reshape(4, 1)
        observed = np.bincount(
            2 * tags[pair_starts] + tags[pair_starts + 1], minlength=4
        )
        return np.concatenate(
            [
                feature_grad,
                [type_grad.sum()],
                observed - pair_weights @ (1 / pair_weights.sum(axis=0)),
            ]
        )

    def _messages(
        self, sequences: TokenSequences
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's emission, forward and backward odds of tag 1. Both messages include the emission."""
        emission_odds = np.exp(self.emissions(sequences))
        transitions = np.exp(self.transitions)
        lengths = np.diff(sequences.bounds)
        forward = _propagate_messages(emission_odds, lengths, transitions)
        backward = _propagate_messages(
            emission_odds[::-1], lengths[::-1], transitions.T
        )[::-1]
        return emission_odds, forward, backward


def _propagate_messages(
    emission_odds: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    (trans_00, trans_01), (trans_10, trans_11) = transitions
    longest_first = np.argsort(-lengths)
    starts = lengths_to_offsets(lengths)[longest_first]
    steps = np.arange(1, lengths.max(initial=0))
    odds = emission_odds.copy()
    for step, n_active in zip(
        steps, np.searchsorted(-lengths[longest_first], -steps), strict=True
    ):
        positions = starts[:n_active] + step
        prev_odds = odds[positions - 1]
        odds[positions] *= (trans_01 + trans_11 * prev_odds) / (
            trans_00 + trans_10 * prev_odds
        )
    return odds
