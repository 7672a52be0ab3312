"""Bin packing for a length histogram, using the configuration linear program (Gilmore and Gomory, 1961).

A pattern specifies how many chunks of each length go into one sequence. The LP chooses how often to use each
pattern to cover all chunks with the fewest sequences. Both its size and the rounding loss depend only on
the capacity, not on the number of chunks.
"""

from __future__ import annotations

import bisect
import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

# (length, copies) pairs, longest first.
Pattern = tuple[tuple[int, int], ...]

_PRICINGS_PER_ROUNDING = 8
_STEPS_PER_PRICING = 150
_FINAL_STEPS = 1500
# The search has converged when this many consecutive roundings together save less than this fraction of sequences.
_PATIENCE, _LEAST_SAVING = 2, 1e-5
_WEIGHT_RATE = 0.1
_TRIAL_SHARE = 1e-3
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PackingPlan:
    """The number of sequences per pattern, and a lower bound on the sequence count of any packing."""

    sequences: dict[Pattern, int]
    lower_bound: int

    @property
    def n_sequences(self) -> int:
        return sum(self.sequences.values())


def plan_packing(histogram: Mapping[int, int], capacity: int) -> PackingPlan:
    """Return a plan with exactly one slot of matching length for each chunk in ``histogram``."""
    if not histogram:
        return PackingPlan({}, 0)
    if not 1 <= min(histogram) <= max(histogram) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    lp = _PackingLinearProgram(histogram, capacity)
    plans = []
    while not _has_converged(plans):
        for _ in range(_PRICINGS_PER_ROUNDING):
            lp.reweigh(_STEPS_PER_PRICING)
            lp.add_best_patterns()
        lp.reweigh(_FINAL_STEPS)
        candidates = [
            _round_solution(lp.solution(), histogram, capacity),
            *(plan.sequences for plan in plans[-1:]),
        ]
        best = min(candidates, key=lambda sequences: sum(sequences.values()))
        plans.append(PackingPlan(best, math.ceil(lp.lower_bound - 1e-6)))
    return plans[-1]


def _has_converged(plans: Sequence[PackingPlan]) -> bool:
    """Return whether the latest (and best) plan meets the dual bound or improvement has stalled."""
    if plans and plans[-1].n_sequences <= plans[-1].lower_bound:
        return True
    return (
        len(plans) > _PATIENCE
        and plans[-1].n_sequences
        > (1 - _LEAST_SAVING) * plans[-1 - _PATIENCE].n_sequences
    )


class _PackingLinearProgram:
    """The LP restricted to the patterns generated so far, solved by multiplicative weights.

    Each length has a weight, which increases while the length is under-covered and decreases while it is
    over-covered. The weight per covered chunk is the length's dual price, and each pattern's usage is
    multiplied by its total price. At convergence all used patterns cost 1, which is optimal if no other costs more.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.lengths = np.array(sorted(histogram))
        self.demand = np.array([histogram[length] for length in self.lengths], float)
        self.prices = self.lengths / capacity
        self.weights = self.prices * self.demand
        self.lower_bound = self.weights.sum()
        # Column generation needs a feasible solution to start from.
        self._use(_best_fit_decreasing(histogram, {}, capacity))

    def solution(self) -> dict[Pattern, float]:
        return dict(zip(self.patterns, self.usage.tolist(), strict=True))

    def reweigh(self, n_steps: int) -> None:
        for _ in range(n_steps):
            coverage = np.bincount(
                self._rows, self._copies * self.usage[self._columns], len(self.lengths)
            )
            self.prices = self.weights / coverage
            costs = np.bincount(self._columns, self._copies * self.prices[self._rows])
            self.usage = np.maximum(self.usage * costs, _TOLERANCE)
            self.weights = np.maximum(
                self.weights * (self.demand / coverage) ** _WEIGHT_RATE, _TOLERANCE
            )

    def add_best_patterns(self) -> None:
        """For each length, try adding the highest-priced pattern containing it, if that price exceeds 1."""
        best_price, last_length = _solve_knapsack(
            self.lengths, self.prices, self.capacity
        )
        # The prices are dual feasible once scaled so that no pattern costs more than 1.
        self.lower_bound = max(
            self.lower_bound, self.prices @ self.demand / best_price[self.capacity]
        )
        available = dict(zip(self.lengths.tolist(), self.demand, strict=True))
        usage = {
            pattern: amount
            for pattern, amount in self.solution().items()
            if amount > _TOLERANCE
        }
        for length in self.lengths[
            self.prices + best_price[self.capacity - self.lengths] > 1 + _TOLERANCE
        ].tolist():
            length_counts, free_space = Counter([length]), self.capacity - length
            while last_length[free_space]:
                length_counts[last_length[free_space]] += 1
                free_space -= last_length[free_space]
            if max_usage := min(
                available[chunk_length] // copies
                for chunk_length, copies in length_counts.items()
            ):
                pattern = _make_pattern(length_counts.items())
                usage[pattern] = max(usage.get(pattern, 0), _TRIAL_SHARE * max_usage)
        self._use(usage)

    def _use(self, usage: Mapping[Pattern, float]) -> None:
        self.patterns, self.usage = list(usage), np.array(list(usage.values()), float)
        entries = [
            (column, *entry)
            for column, pattern in enumerate(usage)
            for entry in pattern
        ]
        self._columns, lengths, self._copies = np.array(entries).T.copy()
        self._rows = np.searchsorted(self.lengths, lengths)


def _solve_knapsack(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[np.ndarray, list[int]]:
    """Solve the unbounded knapsack problem for every size up to ``capacity``.

    Returns the best total price for each size, and the last length added to reach it (0 if nothing fits).
    """
    best_price = np.zeros(capacity + 1)
    last_length = [0] * (capacity + 1)
    for size in range(lengths[0], capacity + 1):
        n_fitting = np.searchsorted(lengths, size, "right")
        totals = prices[:n_fitting] + best_price[size - lengths[:n_fitting]]
        best_index = totals.argmax()
        best_price[size], last_length[size] = totals[best_index], int(
            lengths[best_index]
        )
    return best_price, last_length


def _round_solution(
    usage: Mapping[Pattern, float], histogram: Mapping[int, int], capacity: int
) -> dict[Pattern, int]:
    """Round each usage, fullest patterns first and capped by the remaining chunks. Pack the rest with best fit."""
    remaining, sequences = dict(histogram), {}
    for pattern in sorted(
        usage, key=lambda pattern: (-_pattern_length(pattern), -usage[pattern])
    ):
        if count := min(
            round(usage[pattern]),
            *(remaining[length] // copies for length, copies in pattern),
        ):
            sequences[pattern] = count
            for length, copies in pattern:
                remaining[length] -= count * copies
    return _best_fit_decreasing(remaining, sequences, capacity)


def _best_fit_decreasing(
    histogram: Mapping[int, int], open_sequences: Mapping[Pattern, int], capacity: int
) -> dict[Pattern, int]:
    """Place chunks, longest first, where they leave the least free space. Identical sequences are filled in bulk."""
    groups = sorted(
        (capacity - _pattern_length(pattern), pattern, count)
        for pattern, count in open_sequences.items()
    )
    groups.append((capacity, (), sum(histogram.values())))
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, pattern, count = groups.pop(
                bisect.bisect_left(groups, (length,))
            )
            copies = min(free_space // length, remaining)
            n_used = min(count, remaining // copies)
            remaining -= n_used * copies
            bisect.insort(
                groups,
                (
                    free_space - copies * length,
                    _make_pattern([*pattern, (length, copies)]),
                    n_used,
                ),
            )
            if n_used < count:
                bisect.insort(groups, (free_space, pattern, count - n_used))
    sequences = Counter()
    for _, pattern, count in groups:
        sequences[pattern] += count
    return {pattern: count for pattern, count in sequences.items() if pattern}


def _make_pattern(entries: Iterable[tuple[int, int]]) -> Pattern:
    merged = Counter()
    for length, copies in entries:
        merged[length] += copies
    return tuple(sorted(merged.items(), reverse=True))


def _pattern_length(pattern: Pattern) -> int:
    return sum(length * copies for length, copies in pattern)
