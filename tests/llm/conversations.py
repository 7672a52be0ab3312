"""Reference implementation of conversation repair, using uniform-cost search over edit scripts."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise

_WHITESPACE = " \t\n\v\f\r"


def expected_reports(rows: Iterable[tuple]) -> dict[int | None, tuple]:
    """Compute the expected report for each conversation from ``(conv_id, turn, role, text)`` rows."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    return {conv_id: expected_report(turns) for conv_id, turns in conversations.items()}


def expected_report(turns: list[tuple]) -> tuple:
    turns = sorted(turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    faults = [
        _classify_fault(row[1:], [previous[1:] for previous in turns[:n]])
        for n, row in enumerate(turns)
    ]
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    cost, edit_script, repaired = _find_min_cost_repair(
        [(*row[1:], fault) for row, fault in zip(turns, faults, strict=True)]
    )
    digest = hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text in repaired).encode()
    ).hexdigest()
    return (
        n_gaps,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        n_invalid_transitions,
        cost,
        edit_script,
        digest,
    )


def _classify_fault(
    message: tuple[str, str], previous_messages: list[tuple[str, str]]
) -> str | None:
    if not (stripped := message[1].strip(_WHITESPACE)):
        return "blank"
    return (
        "duplicate"
        if message in previous_messages
        else None if stripped[-1] in ".!?" else "truncated"
    )


def _find_min_cost_repair(rows: list[tuple]) -> tuple[int, str, tuple]:
    heap = [(0, "", 0, ())]
    while True:
        cost, edit_script, position, repaired = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, edit_script, repaired
        if not re.fullmatch("s?(ua)*u?", role_initials):
            continue
        edits = [(2, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(rows):
            original_role, text, fault = rows[position]
            edits.append((3, "D", 1, []))
            if fault in (None, "truncated"):
                edits.append((bool(fault), "K", 1, [(original_role, text)]))
                edits += [
                    (2 + bool(fault), "R", 1, [(role, text)])
                    for role in ("user", "assistant")
                ]
        for edit_cost, opcode, n_consumed, new_turns in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    edit_script + opcode,
                    position + n_consumed,
                    (*repaired, *new_turns),
                ),
            )
