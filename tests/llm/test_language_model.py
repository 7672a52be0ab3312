import math
import random
import time
from collections import Counter

import numpy as np
import pytest

from tallyglass.llm import queries, queries_sql
from tallyglass.llm.count_filter import (
    LEVEL_COUNTS,
    LEVEL_LOWER_BOUNDS,
    CountFilter,
    build_shard,
    fingerprint_of,
)
from tallyglass.llm.language_model import BloomLanguageModel, Smoothing
from tallyglass.llm.tables import (
    SHUFFLE_CLEANUP_SETTING,
    materialize_and_release_shuffles,
)
from tallyglass.llm.unigram_baseline import scores_with_baseline
from tests.comparing import assert_tables_equal, rows_of, run_sql
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_docs_df,
    with_conflicting_columns,
    split_words,
)

START, END = 0, 1


def walk(seed):
    """Generate a synthetic text in which each word has only two possible successors."""
    rng = random.Random(seed)
    return " ".join(f"w{step % 30}" for step in np.cumsum(rng.choices([1, 7], k=60)))


TRAINING_TEXTS = [*map(walk, range(300)), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
TEXTS_TO_SCORE = [
    walk(1000),
    " ".join(sorted(walk(1000).split())),
    *EDGE_CASE_TEXTS,
    LONG_TEXT,
]


@pytest.fixture(scope="module")
def trigrams(spark):
    return BloomLanguageModel.fit(
        with_conflicting_columns(
            make_docs_df(spark, enumerate(TRAINING_TEXTS)), "shard", "keys"
        ),
        order=3,
    )


def tokenize(text):
    return [*split_words(text, lower=True), END]


def quantise_counts(counts):
    return LEVEL_COUNTS[np.searchsorted(LEVEL_LOWER_BOUNDS, counts, "right") - 1]


def brute_force_scores(texts, smoothing=Smoothing()):
    """Compute reference scores with the model's smoothing and quantisation, but no Bloom filter false positives."""
    counts = Counter(
        {(START,): len(TRAINING_TEXTS), (START, START): len(TRAINING_TEXTS)}
    )
    for padded in ([START, START, *tokenize(text)] for text in TRAINING_TEXTS):
        counts.update(
            tuple(padded[end - n : end])
            for end in range(3, len(padded) + 1)
            for n in (1, 2, 3)
        )
    training_tokens = [token for text in TRAINING_TEXTS for token in tokenize(text)]
    unigram_total = len(training_tokens) + len(set(training_tokens)) + 1

    def probability(ngram):
        if len(ngram) == 1:
            return (quantise_counts(counts[ngram]) + 1) / unigram_total
        context_count = quantise_counts(counts[ngram[:-1]])
        weight = smoothing.largest_weight / (
            context_count + smoothing.half_weight_count
        )
        return weight * quantise_counts(counts[ngram]) + (
            1 - weight * context_count
        ) * probability(ngram[1:])

    padded = ([START, START, *tokenize(text)] for text in texts)
    return [
        sum(
            math.log10(probability(ngram))
            for ngram in zip(p, p[1:], p[2:], strict=False)
        )
        for p in padded
    ]


def test_count_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(0)
    keys = rng.integers(-(2**63), 2**63, 40_000)
    counts = rng.zipf(1.7, 20_000)
    bits = build_shard(fingerprint_of(keys[:20_000]), counts)
    estimates = LEVEL_COUNTS[CountFilter.of_shards({0: bits}, 1).levels(keys)]
    expected = quantise_counts(np.append(counts, np.zeros(20_000)))
    assert (estimates >= expected).all() and (estimates > expected).mean() < 0.01
    assert (np.abs(expected[:20_000] / counts - 1) <= 0.25).all()


def test_scores_match_brute_force_and_favour_training_word_order(spark, trigrams):
    _, n_tokens, scores = zip(
        *rows_of(trigrams.score(make_docs_df(spark, enumerate(TEXTS_TO_SCORE)))),
        strict=True,
    )
    assert list(n_tokens) == [len(tokenize(text)) for text in TEXTS_TO_SCORE]
    assert scores == pytest.approx(brute_force_scores(TEXTS_TO_SCORE), rel=0.02)
    assert scores[0] > 0.6 * scores[1]


def test_scores_match_with_and_without_broadcast(spark, trigrams):
    rows = [*enumerate(TEXTS_TO_SCORE), (None, "w1 w2"), (0, TEXTS_TO_SCORE[0])]
    docs = with_conflicting_columns(
        make_docs_df(spark, rows), "score", "slice", "n_tokens"
    )
    broadcast_scores = scores_with_baseline(docs, trigrams).toArrow()
    assert broadcast_scores.num_rows == len(rows)
    assert_tables_equal(
        trigrams.score(docs), broadcast_scores.select(["doc_id", "n_tokens", "score"])
    )
    assert_tables_equal(
        scores_with_baseline(docs, trigrams, broadcast_bytes=0), broadcast_scores
    )


def test_materialize_preserves_rows_and_removes_shuffle_files(spark):
    def get_shuffle_blocks():
        blocks = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .getAllBlocks()
        )
        return {
            name for name in blocks.mkString(" ").split() if name.startswith("shuffle")
        }

    initial_blocks = get_shuffle_blocks()
    df = spark.range(100).repartition(2)
    materialized_df = materialize_and_release_shuffles(df)
    deadline = time.monotonic() + 10
    while get_shuffle_blocks() - initial_blocks and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not get_shuffle_blocks() - initial_blocks
    assert (
        materialized_df.count() == 100
        and spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
    )


@pytest.mark.parametrize("n_common", [0, 100, 10**6])
def test_baseline_is_exact_for_any_number_of_broadcast_tokens(
    spark, trigrams, n_common
):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize(text))
    rows = [(None, "w1 unseen"), (0, TEXTS_TO_SCORE[0]), *enumerate(TEXTS_TO_SCORE)]
    expected = [
        (
            doc_id,
            sum(token in counts for token in tokenize(text)),
            pytest.approx(
                sum(
                    math.log10((counts[t] + 1) / trigrams.unigram_total)
                    for t in tokenize(text)
                )
            ),
        )
        for doc_id, text in rows
    ]
    assert trigrams.unigram_total == counts.total() + len(counts) + 1
    scores = scores_with_baseline(
        with_conflicting_columns(make_docs_df(spark, rows), "row", "rare"),
        trigrams,
        n_common,
    )
    assert rows_of(scores.select("doc_id", "n_known", "base_score")) == expected


def test_fit_and_score_handle_empty_input(spark):
    empty_df = make_docs_df(spark, [])
    model = BloomLanguageModel.fit(empty_df)
    assert rows_of(model.score(make_docs_df(spark, [(1, "a b")]))) == [(1, 3, 0.0)]
    assert (
        model.score(empty_df).count()
        == scores_with_baseline(empty_df, model).count()
        == 0
    )


def test_query_trains_on_null_ids_and_aggregates_duplicate_ids(spark, tmp_path):
    make_docs_df(
        spark, [(None, "a b"), (None, None), (0, "a"), (0, "c c")]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    scores = queries.language_model_scores(spark, str(tmp_path)).drop(
        "base_score", "score"
    )
    assert rows_of(scores) == [(None, False, 4, 4, 9), (0, False, 5, 5, 9)]


def test_query_matches_sql_and_beats_baseline_on_held_out_texts(spark, larger_dir):
    scores = queries.language_model_scores(spark, larger_dir).toArrow()
    assert_tables_equal(
        scores.drop_columns("score"), run_sql(queries_sql.UNIGRAM_SCORES, larger_dir)
    )
    held_out = scores.to_pandas().query("held_out")
    assert (
        held_out.base_score.sum() < held_out.score.sum() and (held_out.score < 0).all()
    )
