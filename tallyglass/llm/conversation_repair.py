"""Repair conversation structure with minimum-cost edits.

Rows are partitioned by conversation and sorted so that ``turn_edits`` makes two streaming passes over each one:
a backward pass without the text, then a forward pass with it. A task holds only one batch plus one byte per row,
which spills to disk, so a conversation can span any number of batches. The text is shuffled once.

Oversized conversations are split by turn into segments that run in parallel. Each segment first computes its
transitions for every possible boundary condition. Composing these gives each segment its actual boundary
conditions, so the edits match those of the unsplit conversation.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyglass.llm import turn_edits
from tallyglass.llm.tables import with_group_aggregates, materialize_parquet
from tallyglass.llm.turn_edits import (
    ASSISTANT,
    EDIT_COSTS,
    COST_VECTORS,
    START,
    STRANGER,
    SYSTEM,
    USER,
    VOID,
    EditPlanner,
)
from tallyglass.llm.words import WORD_PATTERN, sanitized_text
from tallyglass.operators.joins import broadcast_if_small
from tallyglass.session import materialize
from tallyglass.tasks import Columns, map_groups, map_partitions, ship_library

FAULTS = ("blank", "duplicate", "truncated")
VALID_TRANSITIONS = ("su", "ua", "au")

_SENTENCE_END_PATTERN = r"[.!?][\x20\x09-\x0D]*+\z"
_ROLE_CODES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_SEGMENT_KEYS = ("conv_id", "segment")
_POSITIONS_PER_SEGMENT = 1 << 40
_MAX_EDITS_PER_ROW = 3
_REPORT_BATCH_SIZE = 4096


@dataclass(frozen=True)
class ConversationRepair:
    """Edits each conversation so that its role initials match ``(s?(ua)+)?``.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``, and ignores other columns. Each row gets the first fault
    that applies: blank if it has no words, duplicate if its role and text appeared earlier, or truncated if it
    does not end in ``.``, ``!`` or ``?``. Blank and duplicate rows are deleted. Keeping a row costs 0, relabelling
    it as user or assistant 2, deleting it 3 and inserting an empty turn 2; retaining a truncated row adds 1.
    Ties between edit scripts are broken by the lexicographic order of their initials.

    Rows are ordered by turn (nulls first), then role and text, so a repeated row is a duplicate. Null text is
    blank, and a null role is treated as empty and is never valid. Rows with a null ``conv_id`` form one
    conversation. Text is processed in full, and empty input produces empty results.

    Conversations with more than ``segment_rows`` rows are split, and each task buffers ``pointer_bytes`` of
    backpointers in memory. Neither setting affects the result.
    """

    segment_rows: int = 500_000
    pointer_bytes: int = 1 << 18

    def edits(self, df: DataFrame) -> DataFrame:
        """Return one row per edit, with ``position`` giving its order within the conversation.

        ``edit`` is K (keep), R (relabel), D (delete) or I (insert). ``turn``, ``given_role`` and ``fault`` describe
        the input row and are null for inserts. ``role``, ``text`` and ``cost`` describe the result.
        """
        return reduce(DataFrame.union, self._edit(df))

    def repair(self, df: DataFrame) -> DataFrame:
        """Return the repaired conversations as ``conv_id``, ``position``, ``role`` and ``text``."""
        return (
            self.edits(df)
            .where("edit != 'D'")
            .select("conv_id", "position", "role", "text")
        )

    def report(self, df: DataFrame) -> DataFrame:
        """Return one row per conversation summarizing missing turns, faults, invalid transitions and edits.

        ``audit`` holds the edit codes, and ``repaired_sha256`` hashes the repaired turns as ``role:text`` lines.
        The hash must be computed sequentially, so an oversized conversation's edits stream through one task.
        """
        unsplit_edits, *split_edits = self._edit(df)
        regrouped = [
            edits.repartition("conv_id").sortWithinPartitions("conv_id", "position")
            for edits in split_edits
        ]
        long_fields = ", ".join(
            f"{name} long" for name in ("conv_id", "gaps", *FAULTS, "illegal", "cost")
        )
        ddl = f"{long_fields}, audit string, repaired_sha256 string"
        return reduce(
            DataFrame.union,
            (
                map_partitions(edits, _summarize, ddl)
                for edits in (unsplit_edits, *regrouped)
            ),
        )

    def _edit(self, df: DataFrame) -> list[DataFrame]:
        """Return the edits of unsplit conversations, each contiguous and sorted, then those of any split ones."""
        turns = df.select(
            F.col("conv_id").cast("long"),
            F.col("turn").cast("long"),
            F.coalesce(
                F.make_valid_utf8(F.col("role").cast("string")), F.lit("")
            ).alias("role"),
            sanitized_text(),
        )
        oversized = materialize(
            turns.groupBy(_null_safe_key("conv_id"))
            .agg(
                F.ceil(F.count("*") / self.segment_rows).alias("n_segments"),
                F.min("turn").cast("double").alias("lowest"),
                F.max("turn").cast("double").alias("highest"),
            )
            .where("n_segments > 1")
        )
        default_context = {
            "segment": 0,
            "is_seen": False,
            "entry": START,
            "final_outlook": 0,
            "is_last": True,
        }
        unsplit = turns.withColumns(
            {name: F.lit(value) for name, value in default_context.items()}
        )
        if not (n_segments := oversized.agg(F.sum("n_segments")).first()[0]):
            return [self._edit_segments(unsplit, ["conv_id"])]

        oversized = broadcast_if_small(oversized, n_segments)
        within_limit = unsplit.select("*", _null_safe_key("conv_id")).join(
            oversized, "key", "left_anti"
        )
        segments = _split(
            turns.select("*", _null_safe_key("conv_id")).join(oversized, "key")
        )
        context = broadcast_if_small(_segment_context(segments), n_segments)
        with_context = segments.select("*", _null_safe_key(*_SEGMENT_KEYS)).join(
            context, "key"
        )
        return [
            self._edit_segments(within_limit, ["conv_id"]),
            self._edit_segments(with_context, _SEGMENT_KEYS),
        ]

    def _edit_segments(self, segments: DataFrame, keys: Sequence[str]) -> DataFrame:
        ship_library(segments.sparkSession)
        row_number = F.col("place")
        # Cast to string because pandas would convert nullable integers to doubles.
        payload_columns = [
            F.when(row_number > 0, F.col(name).cast("string")).alias(name)
            for name in ("turn", "role", "text")
        ]
        two_pass_df = (
            _annotate_rows(segments, keys)
            .withColumn("place", F.explode(F.array(-row_number, row_number)))
            .select(
                *_SEGMENT_KEYS,
                "place",
                *payload_columns,
                "fault",
                "kind",
                "is_truncated",
                "entry",
                "final_outlook",
                "is_last",
            )
            .sortWithinPartitions(*keys, "place")
            .withColumn("conv_id", F.col("conv_id").cast("string"))
        )
        with_scripts = two_pass_df.mapInPandas(
            partial(_plan, self.pointer_bytes),
            f"{two_pass_df.schema.toDDL()}, script string",
        )
        return _expand_edit_scripts(with_scripts)


def _null_safe_key(*columns: str) -> Column:
    """Build a join key in which nulls compare equal."""
    return F.struct(*columns).alias("key")


def _split(turns: DataFrame) -> DataFrame:
    """Assign a ``segment`` by turn range, and set ``is_seen`` on rows with a duplicate in an earlier segment."""
    turn_fraction = F.try_divide(
        F.col("turn") - F.col("lowest"), F.col("highest") - F.col("lowest")
    )
    segment = F.least(
        F.floor(F.coalesce(turn_fraction, F.lit(0)) * F.col("n_segments")),
        F.col("n_segments") - 1,
    )
    content_hash = F.unhex(F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256))
    segmented = turns.withColumns({"segment": segment, "content": content_hash})
    with_first_segment = with_group_aggregates(
        segmented, ["content"], F.min("segment").alias("first_segment")
    )
    return materialize_parquet(
        with_first_segment.selectExpr(
            *_SEGMENT_KEYS, "turn", "role", "text", "first_segment < segment AS is_seen"
        )
    )


def _annotate_rows(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``place`` (row number within the segment), ``fault`` and the planner's inputs, using one shuffle."""
    turn_window = (
        Window.partitionBy(*keys)
        .orderBy("turn", "role", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_duplicate = (
        F.lag("place")
        .over(Window.partitionBy(*keys, "role", "text").orderBy("place"))
        .isNotNull()
    )
    fault = (
        F.when(~F.col("text").rlike(WORD_PATTERN), "blank")
        .when(F.col("is_seen") | is_duplicate, "duplicate")
        .when(~F.col("text").rlike(_SENTENCE_END_PATTERN), "truncated")
    )
    role_code = F.coalesce(
        _map_lookup(F.left("role", F.lit(1)), _ROLE_CODES), F.lit(STRANGER)
    )
    return (
        segments.repartition(*keys)
        .withColumn("place", F.count("*").over(turn_window))
        .withColumn("fault", fault)
        .withColumn(
            "kind",
            F.when(F.col("fault").isin("blank", "duplicate"), VOID).otherwise(
                role_code
            ),
        )
        .withColumn("is_truncated", F.col("fault").eqNullSafe("truncated"))
    )


def _segment_context(segments: DataFrame) -> DataFrame:
    """Compute each segment's ``entry`` state, final cost vector index (``final_outlook``) and ``is_last`` flag."""
    reversed_rows = _annotate_rows(segments, _SEGMENT_KEYS).sortWithinPartitions(
        *_SEGMENT_KEYS, F.desc("place")
    )
    ddl = "conv_id long, segment long, outlooks array<int>, exits array<array<int>>"
    transitions = map_partitions(
        reversed_rows.select(*_SEGMENT_KEYS, "kind", "is_truncated"),
        _compute_segment_transitions,
        ddl,
    )
    ddl = "conv_id long, segment long, entry int, final_outlook int, is_last boolean"
    return materialize(
        map_groups(transitions, ["conv_id"], _propagate_segment_states, ddl)
        .select("*", _null_safe_key(*_SEGMENT_KEYS))
        .drop(*_SEGMENT_KEYS)
    )


def _compute_segment_transitions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for (conv_id, segment), rows in groupby(_rows_of(batches), itemgetter(0, 1)):
        cost_vectors, exit_states = zip(
            *turn_edits.compute_segment_transition(row[2:] for row in rows), strict=True
        )
        yield [conv_id], [segment], [list(map(COST_VECTORS.index, cost_vectors))], [
            exit_states
        ]


def _propagate_segment_states(crossings: pa.Table) -> Columns:
    """Propagate cost vectors backward through a conversation's segments, then entry states forward."""
    segments = crossings.sort_by("segment").to_pydict()
    final_cost_ids = [0]
    entry_states = [START]
    for cost_ids in segments["outlooks"][:0:-1]:
        final_cost_ids.append(cost_ids[final_cost_ids[-1]])
    final_cost_ids.reverse()
    for exit_states, final_cost_id in zip(
        segments["exits"][:-1], final_cost_ids[:-1], strict=True
    ):
        entry_states.append(exit_states[final_cost_id][entry_states[-1]])
    return (
        segments["conv_id"],
        segments["segment"],
        entry_states,
        final_cost_ids,
        [False] * (len(final_cost_ids) - 1) + [True],
    )


def _plan(
    pointer_bytes: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    with closing(EditPlanner(pointer_bytes)) as planner:
        for batch in batches:
            columns, scripts = (
                "place",
                "kind",
                "is_truncated",
                "entry",
                "final_outlook",
                "is_last",
            ), []
            for (
                row_number,
                kind,
                is_truncated,
                entry_state,
                final_cost_id,
                is_last,
            ) in zip(*(batch[c].tolist() for c in columns)):
                if row_number < 0:
                    planner.look_back(kind, is_truncated, entry_state, final_cost_id)
                else:
                    scripts.append(planner.decide(kind, is_truncated, is_last))
            if scripts:
                yield batch[batch["place"] > 0].assign(script=scripts)


def _expand_edit_scripts(with_scripts: DataFrame) -> DataFrame:
    edit = F.left("step", F.lit(1))
    is_input_row = ~F.col("step").startswith("I")
    new_role = F.when(F.col("step").endswith(str(USER)), "user").otherwise("assistant")
    truncation_penalty = F.when(
        F.col("is_truncated") & edit.isin("K", "R"), turn_edits.TRUNCATION_COST
    ).otherwise(0)
    first_position = (
        F.col("segment") * _POSITIONS_PER_SEGMENT + F.col("place") * _MAX_EDITS_PER_ROW
    )
    steps = F.posexplode(F.regexp_extract_all("script", F.lit(".."), 0)).alias(
        "number", "step"
    )
    return with_scripts.select("*", steps).select(
        F.col("conv_id").cast("long"),
        (first_position + F.col("number")).alias("position"),
        edit.alias("edit"),
        F.when(is_input_row, F.col("turn").cast("long")).alias("turn"),
        F.when(is_input_row, F.col("role")).alias("given_role"),
        F.when(is_input_row, F.col("fault")).alias("fault"),
        F.when(edit.isin("R", "I"), new_role).otherwise(F.col("role")).alias("role"),
        F.when(is_input_row, F.col("text")).otherwise("").alias("text"),
        (_map_lookup(edit, EDIT_COSTS) + truncation_penalty).alias("cost"),
    )


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    reports = (
        (conv_id, *_summarize_edits(edits))
        for conv_id, edits in groupby(_rows_of(batches), itemgetter(0))
    )
    for report_batch in batched(reports, _REPORT_BATCH_SIZE):
        yield list(map(list, zip(*report_batch, strict=True)))


def _summarize_edits(edits: Iterable[tuple]) -> tuple:
    counts = Counter()
    edit_codes = bytearray()
    repaired_hash = hashlib.sha256()
    last_turn = None
    last_initial = None
    separator = ""
    for _, _, edit, turn, original_role, fault, role, text, cost in edits:
        edit_codes.append(ord(edit))
        counts["cost"] += cost
        counts[fault] += 1
        if edit != "D":
            repaired_hash.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
        if edit != "I":
            counts["gaps"] += 0 if last_turn is None else max(0, turn - last_turn - 1)
            counts["illegal"] += (
                last_initial is not None
                and last_initial + original_role[:1] not in VALID_TRANSITIONS
            )
            last_turn, last_initial = turn, original_role[:1]
    return (
        *(counts[name] for name in ("gaps", *FAULTS, "illegal", "cost")),
        edit_codes.decode(),
        repaired_hash.hexdigest(),
    )


def _rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )


def _map_lookup(key: Column, mapping: dict[str, int]) -> Column:
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[key]
