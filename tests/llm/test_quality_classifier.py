import random

import numpy as np
import pytest
import zstandard

from tallyglass.llm import queries
from tallyglass.llm.quality_classifier import (
    CompressionClassifier,
    CompressionDictionaries,
)
from tallyglass.llm.training import Calibration, LabelledSample, SampleLimits
from tallyglass.session import create_local_df
from tests.comparing import assert_tables_equal
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_prose,
    with_conflicting_columns,
)


def corrupt_text(text):
    """Uppercase the text and add punctuation to create a synthetic low-quality example."""
    return text.upper().replace(" ", "!! ")


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [generate_prose(random.Random(-n), 100) for n in range(2000, 2150)]
    rows = [(n, text if n % 3 else corrupt_text(text)) for n, text in enumerate(texts)]
    return make_docs_df(spark, rows), make_labels_df(
        spark, [(n, int(n % 3 > 0)) for n in range(150)]
    )


def test_scores_full_text_and_handles_edge_case_rows(spark, labelled):
    partly_corrupted_text = LONG_TEXT[:20_000] + corrupt_text(LONG_TEXT[20_000:])
    rows = [
        (None, text) for text in (*EDGE_CASE_TEXTS, LONG_TEXT, partly_corrupted_text)
    ] * 2
    docs = with_conflicting_columns(make_docs_df(spark, rows), "score", "saving")
    classifier = CompressionClassifier.fit(*labelled)
    scored_rows = classifier.score(docs).select("text", "score").collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score == scores[text] <= 1 for text, score in scored_rows
    )
    assert (
        scores[LONG_TEXT] > 0.9
        and scores[partly_corrupted_text] < 0.1
        and scores[None] == scores[""] > 0.5
    )
    assert classifier.score(docs.limit(0)).count() == 0


def test_scores_match_reference_block_compression(spark, labelled):
    classifier = CompressionClassifier.fit(*labelled)

    def get_compressed_size(block, dictionary):
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        return len(
            zstandard.ZstdCompressor(
                3, zstd_dict, write_content_size=False, write_dict_id=False
            ).compress(block)
        )

    texts = [LONG_TEXT[:100], LONG_TEXT[:2048] + corrupt_text(LONG_TEXT)[:4096]]
    for row in classifier.score(make_docs_df(spark, enumerate(texts))).collect():
        blocks = [
            row.text[start : start + 2048].encode()
            for start in range(0, len(row.text), 2048)
        ]
        sizes = [
            sum(get_compressed_size(block, dictionary) for block in blocks)
            for dictionary in vars(classifier.dictionaries).values()
        ]
        bad_size, good_size, raw_size = [
            *sizes,
            len(row.text),
        ] + classifier.credited_sizes
        log_odds = (
            classifier.calibration.slopes
            @ [(bad_size - good_size) / raw_size, good_size / raw_size]
            + classifier.calibration.intercept
        )
        assert (row.saving, row.score) == pytest.approx(
            ((bad_size - good_size) / raw_size, 1 / (1 + np.exp(-log_odds)))
        )


def test_classifies_short_texts_when_trained_on_short_examples(spark):
    texts = [
        generate_prose(random.Random(-n), 5 if n % 2 else 100)
        for n in range(3000, 3600)
    ]
    docs = make_docs_df(
        spark,
        [(n, text if n % 3 else corrupt_text(text)) for n, text in enumerate(texts)],
    )
    classifier = CompressionClassifier.fit(
        docs, make_labels_df(spark, [(n, int(n % 3 > 0)) for n in range(450)])
    )
    held_out = classifier.score(
        docs.where("doc_id >= 450 AND doc_id % 2 = 1")
    ).collect()
    assert (
        np.mean(
            [
                (row.score >= queries.QUALITY_THRESHOLD) == (row.doc_id % 3 > 0)
                for row in held_out
            ]
        )
        >= 0.9
    )


def test_failed_dictionary_training_falls_back_to_raw_text_only_if_it_fits(monkeypatch):
    def raise_zstd_error(*args, **kwargs):
        raise zstandard.ZstdError("stopped by the test")

    monkeypatch.setattr(zstandard, "train_dictionary", raise_zstd_error)
    assert CompressionDictionaries.of(
        ["bad"], ["good", " text"]
    ) == CompressionDictionaries(b"bad", b"good text")
    with pytest.raises(zstandard.ZstdError):
        CompressionDictionaries.of(["bad"], [LONG_TEXT] * 2)


@pytest.mark.parametrize(
    ("known", "prior"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(0, 0), (1, 1)], 0.5)]
)
def test_scores_fall_back_to_prior_with_too_few_examples(spark, labelled, known, prior):
    docs, _ = labelled
    scores = (
        CompressionClassifier.fit(docs, make_labels_df(spark, known))
        .score(docs)
        .select("score")
        .distinct()
    )
    assert [row.score for row in scores.collect()] == [pytest.approx(prior)]


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs = with_conflicting_columns(
        make_docs_df(
            spark, [(n, f"{n:03}" * (1 + 9 * (n % 2))) for n in range(200)] * 2
        ),
        "label",
        "turn",
    )
    labels = make_labels_df(
        spark, [(n, n % 2) for n in range(150)] + [(None, 1), (160, None), (170, 2)]
    )
    limits = SampleLimits(rows=20, text_bytes=100)
    sample = LabelledSample.draw(docs, labels, limits)
    assert (len(set(sample.negative)), len(set(sample.positive)), sample.prior) == (
        20,
        3,
        0.5,
    )
    assert sample == LabelledSample.draw(
        docs.repartition(7), labels.repartition(2), limits
    )


def test_calibration_recovers_true_odds_from_a_balanced_sample():
    rng = np.random.default_rng(0)
    calibration = Calibration.fit(
        rng.normal(-1, 1, 20_000), rng.normal(1, 1, 20_000), prior=0.1
    )
    assert (*calibration.slopes, calibration.intercept) == pytest.approx(
        (2, np.log(1 / 9)), abs=0.06
    )


def test_query_is_accurate_on_held_out_data_without_label_leakage(
    spark, larger_dir, tmp_path
):
    scores = queries.quality_scores(spark, larger_dir)
    labels = queries.read_table(spark, larger_dir, "labels")
    held_out = scores.where("held_out").join(labels, "doc_id").toPandas()
    assert held_out.predicted[held_out.quality == 1].mean() >= 0.98
    assert held_out.predicted[held_out.quality == 0].mean() <= 0.2

    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{larger_dir}/documents.parquet")
    assert_tables_equal(queries.quality_scores(spark, str(tmp_path)), scores)
