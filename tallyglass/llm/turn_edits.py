"""Find minimum-cost edits that make roles alternate: an optional system turn, then user/assistant pairs.

The dynamic program's state is the role of the previous turn. A backward pass computes a cost-to-go vector
(``outlook``): the cost of the remaining rows from each state. Subtracting the minimum keeps the number of
distinct vectors small. Each row stores one byte of backpointers, which a forward pass then follows. Breaking
ties between moves lexicographically yields the lexicographically smallest optimal edit script.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable
from functools import cache, lru_cache, reduce
from itertools import product
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
# Additional row kinds: a row with an unknown role, and a row that must be deleted.
STRANGER, VOID = 4, 5

EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATION_COST = 1

_CLOSING_INSERTS = {
    START: (),
    SYSTEM: (USER, ASSISTANT),
    USER: (ASSISTANT,),
    ASSISTANT: (),
}

CostToGo = tuple[int, ...]
# For each of ``COST_VECTORS`` at a segment's end: the cost vector at its start and the exit state per entry state.
SegmentTransition = tuple[tuple[CostToGo, tuple[int, ...]], ...]


class EditMove(NamedTuple):
    """The edits applied to one row. Each edit in ``script`` is an operation letter followed by the resulting state."""

    script: str
    cost: int
    state: int


@cache
def _candidate_moves(state: int, kind: int, is_truncated: bool) -> list[EditMove]:
    """Return up to four moves in lexicographic order.

    Consecutive inserts are never optimal, and an insert can be deferred until after a delete.
    """
    moves = [EditMove(f"D{state}", EDIT_COSTS["D"], state)]
    if kind != VOID:
        expected_role, following_role = (
            (ASSISTANT, USER) if state == USER else (USER, ASSISTANT)
        )
        options = [("", expected_role), (f"I{expected_role}", following_role)] + [
            ("", SYSTEM)
        ] * ((state, kind) == (START, SYSTEM))
        for insert, role in options:
            script = f"{insert}{'K' if kind == role else 'R'}{role}"
            moves.append(
                EditMove(
                    script,
                    sum(map(EDIT_COSTS.get, script[::2]))
                    + is_truncated * TRUNCATION_COST,
                    role,
                )
            )
    return sorted(moves)


@cache
def _backward_step(
    outlook: CostToGo, kind: int, is_truncated: bool
) -> tuple[CostToGo, int]:
    """Return the cost vector before a row and a packed two-bit pointer to each state's best move."""
    best = [
        min(
            (move.cost + outlook[move.state], move_index)
            for move_index, move in enumerate(
                _candidate_moves(state, kind, is_truncated)
            )
        )
        for state in STATES
    ]
    pointers = sum(
        move_index << 2 * state for state, (_, move_index) in enumerate(best)
    )
    return tuple(cost - min(best)[0] for cost, _ in best), pointers


def _best_move(state: int, kind: int, is_truncated: bool, pointers: int) -> EditMove:
    return _candidate_moves(state, kind, is_truncated)[pointers >> 2 * state & 3]


def _enumerate_cost_vectors() -> list[CostToGo]:
    cost_vectors = [
        tuple(len(_CLOSING_INSERTS[state]) * EDIT_COSTS["I"] for state in STATES)
    ]
    for costs in cost_vectors:
        predecessors = (
            _backward_step(costs, *row)[0]
            for row in product(range(SYSTEM, VOID + 1), (False, True))
        )
        cost_vectors += sorted(set(predecessors) - set(cost_vectors))
    return cost_vectors


# The first entry is the cost vector at the end of a conversation.
COST_VECTORS = _enumerate_cost_vectors()


def compute_segment_transition(
    reversed_rows: Iterable[tuple[int, bool]],
) -> SegmentTransition:
    """Compute a segment's transition for all boundary conditions, so segments can be solved independently."""
    return reduce(
        _extend_transition_backward,
        reversed_rows,
        tuple((costs, tuple(STATES)) for costs in COST_VECTORS),
    )


@lru_cache(maxsize=1 << 12)
def _extend_transition_backward(
    later: SegmentTransition, row: tuple[int, bool]
) -> SegmentTransition:
    extended = {}
    for costs, exit_states in set(later):
        costs_before, pointers = _backward_step(costs, *row)
        extended[costs, exit_states] = costs_before, tuple(
            exit_states[_best_move(state, *row, pointers).state] for state in STATES
        )
    return tuple(map(extended.get, later))


class EditPlanner:
    """Plans a segment's edits in a backward pass (``look_back``) followed by a forward pass (``decide``).

    Pointers beyond ``memory_bytes`` spill to an anonymous file in Spark's local directory, removed when the task ends.
    """

    def __init__(self, memory_bytes: int):
        self._memory_bytes = memory_bytes
        self._pointers = bytearray()
        self._spill = None
        self._n_spilled = 0
        self._outlook = COST_VECTORS[0]
        self._state = START

    def look_back(
        self, kind: int, is_truncated: bool, entry_state: int, exit_cost_index: int
    ) -> None:
        """Process one row of the backward pass, given the segment's entry state and exit index in ``COST_VECTORS``."""
        if not self._pointers:
            self._outlook, self._state = COST_VECTORS[exit_cost_index], entry_state
        elif len(self._pointers) == self._memory_bytes:
            self._put_aside()
        self._outlook, pointers = _backward_step(self._outlook, kind, is_truncated)
        self._pointers.append(pointers)

    def decide(self, kind: int, is_truncated: bool, ends_conversation: bool) -> str:
        """Return the row's edit script. If ``ends_conversation``, the segment's last row includes closing inserts."""
        script, _, self._state = _best_move(
            self._state, kind, is_truncated, self._pointers.pop()
        )
        if not self._pointers and self._n_spilled:
            self._take_back()
        if not self._pointers and ends_conversation:
            script += "".join(f"I{role}" for role in _CLOSING_INSERTS[self._state])
        return script

    def close(self) -> None:
        if self._spill:
            self._spill.close()

    def _put_aside(self) -> None:
        spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        self._spill = self._spill or tempfile.TemporaryFile(dir=spill_dir)
        self._spill.seek(self._n_spilled)
        self._n_spilled += self._spill.write(self._pointers)
        self._pointers.clear()

    def _take_back(self) -> None:
        self._n_spilled -= self._memory_bytes
        self._spill.seek(self._n_spilled)
        self._pointers += self._spill.read(self._memory_bytes)
