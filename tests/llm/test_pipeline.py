import random
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyglass.llm.queries import read_table, tokenizer_file
from tallyglass.llm.tables import materialize_parquet
from tallyglass.session import create_local_df
from tests.llm.corpus import LONG_TEXT, generate_prose, with_conflicting_columns

CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "n_words",
    "deleted_lines",
    "component_id",
    "row",
    "turn",
    "length",
)
PLAIN_TEXT = generate_prose(random.Random("plain"), 80)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, LONG_TEXT),
    (4, PLAIN_TEXT),
    (4, PLAIN_TEXT),
    (None, "no id"),
]


def make_pipeline_docs_df(spark, rows):
    full_rows = [
        (doc_id, text, None, None, len(text) if text else None) for doc_id, text in rows
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return with_conflicting_columns(
        create_local_df(spark, full_rows, schema), *CONFLICTING_COLUMNS
    )


def collect_doc_ids(docs):
    return sorted(
        (row.doc_id for row in docs.select("doc_id").collect()),
        key=lambda doc_id: doc_id or 0,
    )


def test_each_stage_drops_expected_documents(spark, larger_dir):
    labelled_df = read_table(spark, larger_dir, "documents").join(
        read_table(spark, larger_dir, "labels"), "doc_id"
    )
    sample_df = (
        labelled_df.filter("quality = 1 AND n_chars BETWEEN 2000 AND 4000")
        .groupBy("lang")
        .agg({"text": "min"})
    )
    first, second, third = (
        " ".join(text.split()) for _, text in sorted(sample_df.collect())[:3]
    )
    # The low-quality and duplicate documents are synthetic.
    rows = {
        1: first,
        2: second,
        3: third.upper().replace(" ", "!! "),
        4: " ".join(third.split()[:45]),
        5: first,
        6: f"{third}\n{first}",
        7: f"{second} indeed",
    }
    docs = make_pipeline_docs_df(spark, rows.items())
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize_parquet(stage(spark, docs, larger_dir))
        assert result.dtypes == docs.dtypes
        docs = result
        ids_by_stage.append(collect_doc_ids(docs))
    assert ids_by_stage == [
        [1, 2, 4, 5, 6, 7],
        [1, 2, 5, 6, 7],
        [1, 2, 6, 7],
        [1, 2, 6],
    ]
    assert (
        sorted(docs.collect())
        == make_pipeline_docs_df(spark, [(1, first), (2, second), (6, third)]).collect()
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [3, 4, 4]),
        ("line_dedup", [None, 1, 2, 3, 4, 4]),
        ("jaccard_join", [None, 1, 2, 3, 4]),
    ],
)
def test_edge_case_rows_are_unchanged_or_dropped(spark, sample_dir, name, kept):
    docs = make_pipeline_docs_df(spark, EDGE_CASE_ROWS)
    result = materialize_parquet(
        dict(corpus_pipeline.STAGES)[name](spark, docs, sample_dir)
    )
    assert collect_doc_ids(result) == kept
    assert set(result.collect()) <= set(docs.collect())


def test_drops_documents_too_short_after_line_dedup(spark, sample_dir):
    words = generate_prose(random.Random("own"), 99).split()
    rows = [
        (1, PLAIN_TEXT),
        (2, f"{PLAIN_TEXT}\n{' '.join(words[:49])}"),
        (3, f"{PLAIN_TEXT}\n{' '.join(words[49:])}"),
    ]
    assert collect_doc_ids(
        corpus_pipeline.cut_repeated_lines(
            spark, make_pipeline_docs_df(spark, rows), sample_dir
        )
    ) == [1, 3]


def test_classifier_keeps_empty_texts_and_treats_duplicates_consistently(
    spark, sample_dir
):
    retained_ids = collect_doc_ids(
        corpus_pipeline.keep_classified_good(
            spark, make_pipeline_docs_df(spark, EDGE_CASE_ROWS), sample_dir
        )
    )
    assert {1, 2} <= set(retained_ids) and retained_ids.count(4) in (0, 2)


def test_packing_includes_all_edge_case_rows(spark, sample_dir):
    pieces = corpus_pipeline.pack_into_sequences(
        spark, make_pipeline_docs_df(spark, EDGE_CASE_ROWS), sample_dir
    )
    assert collect_doc_ids(pieces.filter("piece = 0")) == [None, 1, 2, 3, 4, 4]


def test_empty_tables_pass_through_all_stages(spark, sample_dir, tmp_path):
    for table in ("documents", "labels"):
        read_table(spark, sample_dir, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_pipeline_packs_most_good_documents_and_no_bad_ones(spark, sample_dir):
    packed_ids = set(collect_doc_ids(corpus_pipeline.run(spark, sample_dir)))
    good_ids, bad_ids = (
        set(
            collect_doc_ids(
                read_table(spark, sample_dir, "labels").filter(f"quality = {n}")
            )
        )
        for n in (1, 0)
    )
    assert (
        len(good_ids & packed_ids) >= 0.75 * len(good_ids) and not bad_ids & packed_ids
    )


def test_output_sequences_match_tokenized_output_documents(spark, sample_dir, tmp_path):
    corpus_pipeline.write_training_data(spark, sample_dir, str(tmp_path))
    docs, layout, sequences = (
        pq.read_table(tmp_path / name) for name in ("documents", "layout", "sequences")
    )
    tokens_by_sequence = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4").tolist()
        for row in sequences.to_pylist()
    }
    tokens_by_doc = defaultdict(list)
    for piece in layout.sort_by("piece").to_pylist():
        tokens_by_doc[piece["doc_id"]] += tokens_by_sequence[piece["sequence_id"]][
            piece["offset"] :
        ][: piece["length"]]
    encode = partial(
        Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")).encode,
        add_special_tokens=False,
    )
    assert tokens_by_doc == {
        row["doc_id"]: [*encode(row["text"]).ids, 0] for row in docs.to_pylist()
    }
