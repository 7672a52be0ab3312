"""Tests for conversation repair. All chat turns are synthetic."""

import random
import re

import pytest

from tallyglass.llm.conversation_repair import ConversationRepair
from tallyglass.llm.tables import materialize_parquet
from tallyglass.session import create_local_df
from tests.comparing import assert_tables_equal, rows_of
from tests.llm.conversations import expected_reports
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, with_conflicting_columns

ROLES = (
    ["user"] * 5
    + ["assistant"] * 5
    + ["system"] * 3
    + ["tool", "User", "agent", "", None]
)


def make_turns_df(spark, rows):
    return create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def random_turns(rng, conv_id, n_rows):
    def random_text():
        line = (
            f"Line {rng.randrange(3 * n_rows)}{rng.choice(['.', '! ', '?', '', ','])}"
        )
        return rng.choice([line] * 8 + [" ", None])

    turn_numbers = (rng.choice([n] * 12 + [n + 2, -n, None]) for n in range(n_rows))
    return [(conv_id, turn, rng.choice(ROLES), random_text()) for turn in turn_numbers]


def collect_reports(repair, turns_df):
    return {row.conv_id: row[1:] for row in repair.report(turns_df).collect()}


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_repairs_and_reports_example_conversation(spark):
    turns = [
        ("system", "Be brief."),
        ("assistant", "Hello."),
        ("user", "Why?"),
        ("user", "Why?"),
        ("user", "Because"),
    ]
    turns_df = make_turns_df(spark, [(1, 2 * n, *turn) for n, turn in enumerate(turns)])
    repaired = [row[2:] for row in rows_of(ConversationRepair().repair(turns_df))]
    assert repaired == [turns[0], ("user", ""), *turns[1:3], ("assistant", "Because")]
    assert collect_reports(ConversationRepair(), turns_df)[1][:-1] == (
        4,
        0,
        1,
        1,
        3,
        8,
        "KIKKDR",
    )


@pytest.mark.parametrize(
    "repair", [ConversationRepair(pointer_bytes=2), ConversationRepair(segment_rows=2)]
)
def test_edits_match_min_cost_reference_across_batches_spills_and_segments(
    spark, tiny_batches, repair
):
    rng = random.Random(0)
    rows = [
        row
        for conv_id in [None, 2**63 - 1, *range(300)]
        for row in random_turns(rng, conv_id, rng.randint(1, 7))
    ]
    assert collect_reports(
        repair, make_turns_df(spark, rng.sample(rows, len(rows)))
    ) == expected_reports(rows)


def test_segmented_repair_of_large_conversation_matches_single_task(spark):
    rng = random.Random(1)
    turns_df = make_turns_df(
        spark, random_turns(rng, 1, 30_000) + random_turns(rng, 2, 5)
    )
    segmented_repair = ConversationRepair(segment_rows=1000)
    assert_tables_equal(
        segmented_repair.report(turns_df),
        ConversationRepair(pointer_bytes=4096).report(turns_df),
    )

    edits = (
        segmented_repair.edits(turns_df)
        .filter("conv_id = 1")
        .orderBy("position")
        .collect()
    )
    assert len({row.position >> 40 for row in edits}) == 30
    assert re.fullmatch(
        "s?(ua)+", "".join(row.role[0] for row in edits if row.edit != "D")
    )


def test_handles_edge_case_texts_duplicates_and_conflicting_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        LONG_TEXT + ".\n",
        "No break.\xa0",
        "Next line.\x85",
    ]
    rows = [
        (n, 2**62 + turn, "user", text)
        for n, text in enumerate(texts)
        for turn in (1, 1, 4)
    ]
    conflicting_df = with_conflicting_columns(
        make_turns_df(spark, rows), "segment", "place", "key", "fault", "cost"
    )
    assert collect_reports(ConversationRepair(), conflicting_df) == expected_reports(
        rows
    )
    assert ConversationRepair().report(conflicting_df.limit(0)).isEmpty()
    assert ConversationRepair().repair(conflicting_df.limit(0)).isEmpty()


def test_texts_are_shuffled_once(spark):
    report_df = ConversationRepair().report(
        materialize_parquet(make_turns_df(spark, random_turns(random.Random(2), 1, 5)))
    )
    assert (
        report_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
