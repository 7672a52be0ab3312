import random

import pytest

from tallyglass.llm import queries
from tallyglass.llm.line_dedup import RunThreshold, delete_repeated_runs
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_prose,
    with_conflicting_columns,
    split_words,
)


def brute_force_dedup(rows, threshold):
    """Remove duplicate line runs that meet the threshold by checking every run against all earlier ones."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        nonblank_indices, deleted_indices = [
            index for index, line in enumerate(lines) if split_words(line)
        ], set()
        for first in range(len(nonblank_indices)):
            for last in range(first, len(nonblank_indices)):
                run = tuple(
                    lines[index] for index in nonblank_indices[first : last + 1]
                )
                if run in seen and (
                    len(run) >= threshold.lines
                    or len(split_words(" ".join(run))) >= threshold.words
                ):
                    deleted_indices.update(
                        range(nonblank_indices[first], nonblank_indices[last] + 1)
                    )
                seen.add(run)
        result[doc_id] = "\n".join(
            line for index, line in enumerate(lines) if index not in deleted_indices
        )
    return result


def collect_texts(df):
    return dict(df.select("doc_id", "text").collect())


@pytest.mark.parametrize(
    "shortest", [RunThreshold(1, 50), RunThreshold(3, 5), RunThreshold(5, 9)]
)
def test_deletions_match_brute_force(spark, shortest):
    rng = random.Random(shortest.lines)
    lines = ["a", "b", "c d", "e f g", "h i j k l m", "", " ", "a\r"]
    rows = [
        (
            doc_id,
            "\n".join(
                rng.choice([*lines, f"own {rng.random()}"])
                for _ in range(rng.randrange(14))
            ),
        )
        for doc_id in rng.sample(range(-200, 200), 250)
    ]
    assert collect_texts(
        delete_repeated_runs(make_docs_df(spark, rows), shortest)
    ) == brute_force_dedup(rows, shortest)


def test_detects_duplicate_run_whose_lines_first_occur_elsewhere(spark):
    rows = [(1, "c\nb\na"), (2, "x\na\nb\nc"), (3, "y\na\n\nb\nc\nz")]
    result = delete_repeated_runs(make_docs_df(spark, rows)).orderBy("doc_id").collect()
    assert [(row.text, row.deleted_lines) for row in result[1:]] == [
        ("x\na\nb\nc", []),
        ("y\nz", [1, 2, 3, 4]),
    ]


def test_removes_single_duplicate_line_with_at_least_fifty_words(spark):
    long_line = generate_prose(random.Random(1), 50)
    short_line = generate_prose(random.Random(2), 49)
    docs = make_docs_df(
        spark,
        [
            (1, f"{long_line}\none\n{short_line}"),
            (2, f"{short_line}\ntwo\n{long_line}"),
        ],
    )
    assert collect_texts(delete_repeated_runs(docs))[2] == f"{short_line}\ntwo"


def test_handles_edge_case_rows(spark):
    run = "p\nq\nr"
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, run),
        (50, LONG_TEXT),
        (50, LONG_TEXT),
    ]
    rows = [
        *unchanged_rows,
        (40, run),
        (60, f"{LONG_TEXT}\nend"),
        (60, f"{LONG_TEXT}\nend"),
        (60, "other"),
    ]
    docs = with_conflicting_columns(
        make_docs_df(spark, rows), "deleted_lines", "document", "lines", "line", "n"
    )
    result = delete_repeated_runs(docs)
    assert result.columns == docs.columns
    expected = [*unchanged_rows, (40, ""), (60, "end"), (60, "end"), (60, "other")]
    assert sorted(repr(row[:2]) for row in result.collect()) == sorted(
        map(repr, expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert delete_repeated_runs(make_docs_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result = collect_texts(queries.deduplicated_lines(spark, sample_dir))
    assert result == brute_force_dedup(rows, RunThreshold(3, 50)) != dict(rows)
