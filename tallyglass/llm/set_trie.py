"""Trie-based Jaccard similarity join over a bounded number of sorted sets.

Sets with a common prefix share a path in the trie. All probe sets traverse it together, so their
overlap with a path is computed once for the whole subtree. A probe is pruned from a subtree as soon as its
overlap plus the shorter of the two remaining lengths can't reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np

from tallyglass.arrays import lengths_to_offsets, parent_indices, concat_ranges


@dataclass
class _TrieNode:
    """A path-compressed trie node holding a non-branching run of elements."""

    stretch: np.ndarray
    below: list[int]
    ending_here: list[int]
    longest_rest: int
    smallest_size: int
    children: list[_TrieNode] = field(default_factory=list)


class OrderedSets:
    """Sets with elements in ascending order. A set's size may also count omitted elements unique to that set."""

    def __init__(self, elements: np.ndarray, offsets: np.ndarray, sizes: np.ndarray):
        distinct, self._ranks = np.unique(elements, return_inverse=True)
        self._bounds = offsets
        self.sizes = sizes
        self.n_elements = len(distinct)

    def __getitem__(self, set_id: int) -> np.ndarray:
        return self._ranks[self._bounds[set_id] : self._bounds[set_id + 1]]


class _ProbeIndex:
    """An inverted index from each element to the probe sets that contain it."""

    def __init__(self, sets: OrderedSets, numbers: np.ndarray):
        probe_sets = [sets[set_id] for set_id in numbers]
        elements = np.concatenate(probe_sets)
        self._bounds = lengths_to_offsets(list(map(len, probe_sets)))
        probe_indices = parent_indices(self._bounds)
        self._stride = sets.n_elements
        self._by_probe = probe_indices * self._stride + elements
        self._holders = probe_indices[np.argsort(elements)]
        self._n_holders = np.bincount(elements, minlength=sets.n_elements)
        self._first_holder = lengths_to_offsets(self._n_holders)

    def overlaps(self, elements: np.ndarray) -> np.ndarray:
        postings = self._holders[
            concat_ranges(self._first_holder[elements], self._n_holders[elements])
        ]
        return np.bincount(postings, minlength=len(self._bounds) - 1)

    def lengths_after(self, element: int, probes: np.ndarray) -> np.ndarray:
        return self._bounds[probes + 1] - np.searchsorted(
            self._by_probe, probes * self._stride + element, "right"
        )


def merge_similar(
    sets: OrderedSets,
    build_ids: np.ndarray,
    probe_ids: np.ndarray,
    labels: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return ``labels`` with similar sets merged under their smallest label. Merged sets aren't compared again."""
    labels = labels.copy()
    for set_id, similar_ids, _ in similar_sets(
        sets, build_ids, probe_ids, labels, threshold
    ):
        labels_to_merge = np.append(labels[similar_ids], labels[set_id])
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels


def similar_sets(
    sets: OrderedSets,
    build_ids: np.ndarray,
    probe_ids: np.ndarray,
    labels: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each matched build-side set id with the probe ids that meet the threshold and their overlaps.

    Sets that currently share a label aren't compared.
    """
    if not len(build_ids) or not len(probe_ids):
        return
    probe_index = _ProbeIndex(sets, probe_ids)

    def meets_threshold(
        overlaps: np.ndarray, active: np.ndarray, size: int
    ) -> np.ndarray:
        union_sizes = sets.sizes[probe_ids[active]] + size - overlaps
        return overlaps * threshold.denominator >= union_sizes * threshold.numerator

    stack = [
        (
            _build_trie(sets, build_ids),
            np.arange(len(probe_ids)),
            np.zeros(len(probe_ids), np.int64),
        )
    ]
    while stack:
        node, active, overlaps = stack.pop()
        if (labels[node.below] == labels[node.below[0]]).all():
            label_differs = labels[probe_ids[active]] != labels[node.below[0]]
            active, overlaps = active[label_differs], overlaps[label_differs]
        if not len(active):
            continue
        overlaps = overlaps + probe_index.overlaps(node.stretch)[active]
        for set_id in node.ending_here:
            is_similar = meets_threshold(overlaps, active, sets.sizes[set_id]) & (
                labels[probe_ids[active]] != labels[set_id]
            )
            if is_similar.any():
                yield set_id, probe_ids[active[is_similar]], overlaps[is_similar]
        remaining = probe_index.lengths_after(
            node.stretch.max(initial=-1), active
        ).clip(max=node.longest_rest)
        is_candidate = meets_threshold(overlaps + remaining, active, node.smallest_size)
        if is_candidate.any():
            stack.extend(
                (child, active[is_candidate], overlaps[is_candidate])
                for child in node.children
            )
    return labels


def _build_trie(sets: OrderedSets, build_ids: np.ndarray) -> _TrieNode:
    """Build a compressed trie. In lexicographic order, a range's common prefix is that of its first and last set."""
    roots: list[_TrieNode] = []
    stack = [
        (
            sorted(
                build_ids.tolist(),
                key=lambda set_id: sets[set_id].astype(">u4").tobytes(),
            ),
            0,
            roots,
        )
    ]
    while stack:
        set_ids, start, siblings = stack.pop()
        first, last = sets[set_ids[0]], sets[set_ids[-1]]
        min_length = min(len(first), len(last))
        end = np.flatnonzero(first[:min_length] != last[:min_length]).min(
            initial=min_length
        )
        lengths = [len(sets[set_id]) for set_id in set_ids]
        n_terminal = lengths.count(end)
        node = _TrieNode(
            first[start:end],
            set_ids,
            set_ids[:n_terminal],
            max(lengths) - end,
            sets.sizes[set_ids].min(),
        )
        siblings.append(node)
        next_elements = [(sets[set_id][end], set_id) for set_id in set_ids[n_terminal:]]
        for _, branch in groupby(next_elements, key=itemgetter(0)):
            stack.append(([set_id for _, set_id in branch], end, node.children))
    return roots[0]
