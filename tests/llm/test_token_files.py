import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyglass.llm.queries import tokenizer_file
from tallyglass.llm.token_files import (
    TokenFormat,
    arrow_uri,
    count_tokens,
    write_token_files,
)
from tallyglass.llm.tokenizing import DocumentEncoder
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_docs_df,
    with_conflicting_columns,
)

END_OF_TEXT = 49407


def find_document_spans(ids):
    spans, start = [], 0
    for position, token in enumerate(ids):
        if token == 0:
            spans.append((len(spans), start, position - start, True))
            start = position + 1
    return spans + [(len(spans), start, len(ids) - start, False)] * (start < len(ids))


def with_file_name(counts):
    return counts.selectExpr(
        "substring_index(file, '/', -1) AS file_name", "* EXCEPT (file)"
    )


@pytest.mark.parametrize(
    ("block_tokens", "dtype"), [(1, "<u2"), (7, ">u4"), (1000, "<u2")]
)
def test_counts_match_sequential_scan_for_any_block_size(
    spark, tmp_path, block_tokens, dtype
):
    files = {
        "mixed": np.random.default_rng(0).choice([0, 1, 256, 65535], 300).tolist(),
        "one_long_document": [5] * 100 + [0],
        "copy": [5] * 100 + [0],
        "only_separators": [0] * 14,
        "no_separator": [1, 256] * 7,
        "empty": [],
    }
    input_dir = tmp_path / "100% odd name"
    input_dir.mkdir()
    for name, ids in files.items():
        (input_dir / name).write_bytes(
            np.array(ids, dtype).tobytes() + b"\0" * (name == "mixed")
        )
    counts = with_file_name(
        count_tokens(spark, str(input_dir), TokenFormat(0, dtype), block_tokens)
    )
    assert sorted(counts.collect()) == sorted(
        (name, *row) for name, ids in files.items() for row in find_document_spans(ids)
    )


def test_written_token_counts_match_reference_tokenizer(spark, tmp_path):
    tokenizer_path = tokenizer_file("word_bpe_49k.json")
    rows = [*enumerate([*EDGE_CASE_TEXTS, LONG_TEXT]), *[(None, "a b")] * 2]
    docs = with_conflicting_columns(make_docs_df(spark, rows), "document", "file_name")
    output_dir = str(tmp_path / "tokens")
    manifest = write_token_files(
        docs,
        DocumentEncoder(tokenizer_path, END_OF_TEXT, specials_are_text=True),
        output_dir,
    )
    counts = with_file_name(
        count_tokens(spark, output_dir, TokenFormat(END_OF_TEXT))
    ).join(manifest, manifest.columns[1:], "full")

    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    expected = [
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in rows
    ]
    assert sorted(
        repr((row.doc_id, row.n_tokens)) for row in counts.collect()
    ) == sorted(map(repr, expected))


def test_empty_input_writes_no_documents(spark, tmp_path):
    encoder = DocumentEncoder(tokenizer_file("word_bpe_49k.json"), END_OF_TEXT)
    output_dir = str(tmp_path / "tokens")
    assert write_token_files(make_docs_df(spark, []), encoder, output_dir).count() == 0
    assert count_tokens(spark, output_dir, TokenFormat(END_OF_TEXT)).count() == 0


def test_failed_write_exposes_no_partial_output(spark, tmp_path):
    encoder = DocumentEncoder(tokenizer_file("word_bpe_49k.json"), END_OF_TEXT)
    with pytest.raises(Exception, match="doesn't fit"):
        write_token_files(make_docs_df(spark, [(1, "a")]), encoder, str(tmp_path), "u1")
    assert count_tokens(spark, str(tmp_path), TokenFormat(0, "u1")).count() == 0


def test_converts_spark_uri_schemes_for_arrow():
    assert arrow_uri("s3a://corpus/s3a://x") == "s3://corpus/s3a://x"
    assert (
        arrow_uri("wasbs://corpus@a.blob.example.com/x.blob.y")
        == "abfss://corpus@a.dfs.example.com/x.blob.y"
    )
    assert arrow_uri("hdfs:///tokens") == "hdfs:///tokens"
