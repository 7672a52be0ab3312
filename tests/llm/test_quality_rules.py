import random
from collections import Counter

import pytest

from tallyglass.llm import queries, queries_sql
from tallyglass.llm.quality_rules import Rule, apply_rules
from tests.comparing import assert_tables_equal, run_sql
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_prose,
    with_conflicting_columns,
    split_words,
)


def brute_force_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab#  \n", k=rng.randrange(80))) for _ in range(300)
    ]
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, *random_texts]
    result = apply_rules(make_docs_df(spark, enumerate(texts))).orderBy("doc_id")
    counts = result.select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert [tuple(row) for row in counts.collect()] == [
        brute_force_counts(text) for text in texts
    ]


def test_each_quality_defect_fails_only_its_matching_rule(spark):
    words = generate_prose(random.Random(1), 120).split()
    lines = [" ".join(words[start : start + 10]) for start in range(0, 120, 10)]
    expected = {
        "\n".join(lines): [],
        " ".join(words[:50]): [],
        " ".join(words[:49]): ["n_words"],
        " ".join(words[:40] * 3): ["repeat_word_share"],
        " ".join(word if len(word) < 4 else word * 4 for word in words): [
            "mean_word_length"
        ],
        " | ".join(words): ["symbols_per_word"],
        " ".join(word for word in words if len(word) > 3): ["stop_word_share"],
        " ".join(word if len(word) < 4 else word.upper() for word in words): [
            "capital_share"
        ],
        "\n".join([" ".join(words), *["menu"] * 4]): ["dup_line_share"],
        "\n".join(f" - {line}" for line in lines): ["bullet_line_share"],
        "\n".join(f"{line}..." for line in lines): ["ellipsis_line_share"],
    }
    result = apply_rules(make_docs_df(spark, enumerate(expected))).collect()
    assert {row.text: row.failed_rules for row in result} == expected
    assert all(row.kept == (not row.failed_rules) for row in result)


def test_rule_threshold_is_inclusive(spark):
    docs = make_docs_df(
        spark, enumerate(["a b c a b c 1 2 3 4 5 6", "a b c a b c 1 2 3 4 5"])
    )
    result = apply_rules(docs, [Rule("repeat_word_share", at_most=0.5)]).orderBy(
        "doc_id"
    )
    assert [row.kept for row in result.collect()] == [True, False]


def test_rule_rejects_unknown_metric():
    with pytest.raises(ValueError, match="n_emoji"):
        Rule("n_emoji", at_most=3)


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        make_docs_df(spark, [(None, None), (1, "a"), (1, "a")]),
        "kept",
        "n_words",
        "words",
        "lines",
    )
    result = apply_rules(docs).select("n_words", "kept", "words").collect()
    assert sorted(map(tuple, result)) == [
        (0, False, "extra"),
        (1, False, "extra"),
        (1, False, "extra"),
    ]
    assert apply_rules(docs.limit(0)).count() == 0


def test_rule_filter_runs_in_one_pass_without_shuffle_or_python_udfs(spark, sample_dir):
    valid_df = apply_rules(queries.read_table(spark, sample_dir, "documents")).filter(
        "kept"
    )
    plan = valid_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_query_matches_sql_and_labels(spark, larger_dir):
    result = queries.rule_verdicts(spark, larger_dir)
    expected = run_sql(queries_sql.BASE_RULE_COUNTS, larger_dir)
    assert_tables_equal(result.select(*expected.column_names), expected)
    labelled_df = result.filter("n_words >= 50").join(
        queries.read_table(spark, larger_dir, "labels"), "doc_id"
    )
    assert (
        labelled_df.filter("kept != (quality = 1)").count()
        <= 0.01 * labelled_df.count()
    )
