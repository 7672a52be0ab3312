import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tallyglass.llm import queries
from tallyglass.llm.chain_crf import N_FEATURES, ChainCrf, TokenSequences
from tallyglass.llm.toxicity import ToxicityTagger, _build_sequences
from tallyglass.llm.training import Calibration
from tallyglass.llm.words import split_words
from tallyglass.session import create_local_df
from tests.comparing import assert_tables_equal
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_prose,
    with_conflicting_columns,
)

# These insults are made up for the tests.
INSULTS = ["grobnik", "snarfle", "zugwit"]

CHAINS = TokenSequences(
    np.array([[0, 1], [1, 2], [3, 3]]),
    np.array([0, 1, 2, 2, 1, 0, 0, 2, 1]),
    np.array([0, 3, 3, 4, 9]),
)


@pytest.fixture
def field():
    return ChainCrf(np.random.default_rng(0).normal(size=N_FEATURES + 5))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    texts = [
        f"{generate_prose(rng, 30)} {rng.choice(INSULTS) * (n % 4 == 0)} {generate_prose(rng, 30)}"
        for n in range(300)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(300)]
    return make_docs_df(spark, enumerate(texts)), create_local_df(
        spark, labels, "doc_id long, label int"
    )


def tagging_probabilities(crf, start, end, sequences=CHAINS):
    emissions = crf.emissions(sequences)[start:end]
    tag_sequences = list(product((0, 1), repeat=end - start))
    weights = np.exp(
        [
            emissions @ tags + sum(crf.transitions[pair] for pair in pairwise(tags))
            for tags in tag_sequences
        ]
    )
    return dict(zip(tag_sequences, weights / weights.sum(), strict=True))


def test_marginals_match_brute_force(field):
    expected = [
        sum(
            probability * np.array(tags)
            for tags, probability in tagging_probabilities(field, *bounds).items()
        )
        for bounds in pairwise(CHAINS.bounds)
    ]
    np.testing.assert_allclose(field.marginals(CHAINS), np.concatenate(expected))


def test_document_score_matches_brute_force(spark, field):
    tagger = ToxicityTagger(field, Calibration(np.array([2.0]), -1.0))
    for row in tagger.score(
        make_docs_df(spark, enumerate(["one", "the grobnik of a snarfle and more"]))
    ).collect():
        tag_probs = tagging_probabilities(
            field,
            0,
            len(row.text.split()),
            _build_sequences(split_words(pa.array([row.text]))),
        )
        marginals = sum(
            probability * np.array(tags) for tags, probability in tag_probs.items()
        )
        raw_score = np.log(1 - np.log(np.prod(1 - 0.999 * marginals**2)))
        assert (row.score, row.toxic_words) == pytest.approx(
            (1 / (1 + np.exp(1 - 2 * raw_score)), marginals.sum())
        )


@pytest.mark.parametrize(
    "threshold", [queries.TOXICITY_THRESHOLD, queries.QUALITY_THRESHOLD]
)
def test_prediction_threshold_is_inclusive(spark, threshold):
    scores = create_local_df(
        spark,
        [(1, np.nextafter(threshold, 0)), (2, threshold)],
        "doc_id long, score double",
    )
    assert {
        row.doc_id: row.predicted
        for row in scores.select(*queries._prediction_columns(threshold)).collect()
    } == {1: 0, 2: 1}


def test_gradient_matches_finite_differences(field):
    tags = np.array([1, 1, 0, 1, 0, 0, 1, 0, 0])

    def log_likelihood(index, delta):
        perturbed = ChainCrf(field.parameters.copy())
        perturbed.parameters[index] += delta
        return sum(
            np.log(tagging_probabilities(perturbed, a, b)[tuple(tags[a:b])])
            for a, b in pairwise(CHAINS.bounds)
        )

    indices = list(range(-5, 5))
    numerical_gradient = [
        (log_likelihood(index, 1e-5) - log_likelihood(index, -1e-5)) / 2e-5
        for index in indices
    ]
    np.testing.assert_allclose(
        field.gradient(CHAINS, tags)[indices], numerical_gradient, atol=1e-6
    )


def test_spans_match_toxic_words_on_edge_case_rows(spark, labelled):
    expected = {
        **dict.fromkeys([*EDGE_CASE_TEXTS, LONG_TEXT], []),
        "😀 the  Grobnik, of\tand zugwit!": ["Grobnik,", "zugwit!"],
        "the grobniks": ["grobniks"],
        f"{LONG_TEXT} snarfle": ["snarfle"],
    }
    docs = with_conflicting_columns(
        make_docs_df(spark, [(None, text) for text in expected] * 2), "score", "spans"
    )
    tagger = ToxicityTagger.fit(*labelled)
    scored = tagger.score(docs).collect()
    assert len(scored) == 2 * len(expected)
    for row in scored:
        assert [row.text[span.start : span.end] for span in row.spans] == expected[
            row.text
        ]
        assert 0 < row.score < 1 and (row.score >= 0.5) == bool(row.spans)
    assert tagger.score(docs.limit(0)).count() == 0


def test_fit_labels_tokens_from_word_list(spark, labelled):
    tagger = ToxicityTagger.fit(*labelled, toxic_words=["zugwit"])
    [span] = tagger.score(make_docs_df(spark, [(1, "grobnik of zugwit")])).first().spans
    assert (span.start, span.end) == (11, 17)


def test_score_falls_back_to_prior_without_toxic_examples(spark, labelled):
    docs, labels = labelled
    for train_labels, prior in (
        (labels.where("label = 0"), 1 / 227),
        (labels.limit(0), 0.5),
    ):
        scores = (
            ToxicityTagger.fit(docs, train_labels)
            .score(docs)
            .select("score")
            .distinct()
            .collect()
        )
        assert [row.score for row in scores] == [pytest.approx(prior)]


def test_query_is_accurate_on_held_out_labels(spark, larger_dir):
    scores = queries.toxicity_scores(spark, larger_dir).where("held_out")
    eval_pdf = scores.join(
        queries.read_table(spark, larger_dir, "labels"), "doc_id"
    ).toPandas()
    assert eval_pdf.predicted[eval_pdf.toxic == 1].mean() >= 0.7
    assert eval_pdf.predicted[eval_pdf.toxic == 0].mean() <= 0.02


def test_query_does_not_leak_held_out_labels(spark, sample_dir, tmp_path):
    flip_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels = queries.read_table(spark, sample_dir, "labels")
    labels.selectExpr("doc_id", flip_expr).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert_tables_equal(
        *(
            queries.toxicity_scores(spark, data_dir).drop("spans")
            for data_dir in (str(tmp_path), sample_dir)
        )
    )
