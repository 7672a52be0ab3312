import random
import struct
from itertools import count, islice

import pytest
from sentencepiece import SentencePieceProcessor

from tallyglass.llm import queries
from tallyglass.llm.piece_search import PieceSegmenter
from tallyglass.llm.sentence_pieces import PieceModel
from tallyglass.session import create_local_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_docs_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def bpe():
    return PieceModel.read(queries.tokenizer_file("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def unigram():
    """Build a unigram model with synthetic pieces and scores in the SentencePiece protobuf format."""

    def encode_field(tag, payload):
        return bytes([tag, len(payload)]) + payload

    rng = random.Random(0)
    pieces = sorted(
        {
            *"▁abc",
            *("".join(rng.choices("▁abc", k=rng.randrange(2, 6))) for _ in range(80)),
        }
    )
    scored_pieces = [
        encode_field(0x0A, piece.encode())
        + b"\x15"
        + struct.pack("<f", -rng.uniform(2, 9))
        for piece in pieces
    ]
    unknown_piece = encode_field(0x0A, b"<unk>") + b"\x18\x02"
    return PieceModel(
        b"".join(encode_field(0x0A, piece) for piece in [unknown_piece, *scored_pieces])
    )


def make_random_texts(alphabet, n_texts):
    rng = random.Random(1)
    return ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(n_texts)]


def test_bpe_ids_match_sentencepiece_and_round_trip(spark, bpe):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        *make_random_texts([*"  ttheer=-.\né😀𒀀", " " * 19], 400),
    ]
    docs = with_conflicting_columns(
        make_docs_df(spark, [(None, text) for text in texts] * 2), "ids", "decoded"
    )
    processor = SentencePieceProcessor(model_proto=bpe.content)
    rows = bpe.decode(bpe.encode(docs)).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert row.ids == processor.encode(row.text or "")
        assert row.decoded == (row.text or "") and row.round_trip
    assert bpe.decode(bpe.encode(docs.limit(0))).count() == 0


def test_unigram_segmentation_matches_sentencepiece_up_to_ties(spark, unigram):
    processor = SentencePieceProcessor(model_proto=unigram.content)
    for row in unigram.decode(
        unigram.encode(
            make_docs_df(spark, enumerate(make_random_texts("aaabbbccc  z", 400)))
        )
    ).collect():
        expected = processor.encode(row.text)
        # Ignore order: permutations of the same pieces score equally, and floating-point rounding breaks the tie.
        assert sorted(row.ids) == sorted(expected)
        assert row.decoded == processor.decode(expected)
        assert row.round_trip == (row.decoded == row.text)


@pytest.mark.parametrize("model", ["bpe", "unigram"])
def test_segmenter_streams_ids_from_unbounded_input(request, model):
    processor = SentencePieceProcessor(
        model_proto=request.getfixturevalue(model).content
    )
    rng, chars_read = random.Random(2), count()
    ids = list(
        islice(
            PieceSegmenter(processor).encode(rng.choice("abc") for _ in chars_read),
            2000,
        )
    )
    assert next(chars_read) - len(processor.decode(ids)) < 50


def test_decode_handles_null_special_and_invalid_ids(spark, bpe):
    id_lists = [None, [], [1, 2], [None], [-1, 32000], [3 + 0xFF]]
    decoded = (
        bpe.decode(create_local_df(spark, enumerate(id_lists), "n int, ids array<int>"))
        .orderBy("n")
        .collect()
    )
    assert [row.decoded.split() for row in decoded] == [
        [],
        [],
        [],
        ["⁇"],
        ["⁇", "⁇"],
        ["�"],
    ]


def test_query_round_trips_every_document(spark, sample_dir):
    round_trips = queries.piece_ids(spark, sample_dir).filter(
        "round_trip AND n_tokens = size(ids)"
    )
    assert (
        round_trips.count()
        == queries.read_table(spark, sample_dir, "documents").count()
    )
