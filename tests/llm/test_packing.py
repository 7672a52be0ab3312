import math
import string
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyglass.llm import queries, tokenizing
from tallyglass.llm.packing import assemble_sequences, pack
from tallyglass.llm.packing_plan import plan_packing
from tallyglass.llm.tokenizing import DocumentEncoder, FragmentCache, split_into_pieces
from tallyglass.llm.words import split_words
from tallyglass.session import create_local_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_docs_df,
    with_conflicting_columns,
)

WORD_BPE = "word_bpe_49k.json"


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous from offset 0."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text() | st.text("aΣ's.1 \t\ń "), min_size=30))
def test_token_ids_match_reference_tokenizer(name, texts):
    texts = [*texts, *EDGE_CASE_TEXTS[1:]]
    ids, offsets = DocumentEncoder(queries.tokenizer_file(name), 0).encode(
        pa.array(texts)
    )
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(name, texts)


def test_latin_letters_and_trailing_punctuation_match_reference_tokenizer():
    letters = [chr(code) for code in range(0x300)]
    texts = [
        f"{letter} {letter}x x{letter}{letter}, Ab{letter}!?" for letter in letters
    ]
    texts += [
        f"It{mark}{suffix}"
        for mark in string.punctuation
        for suffix in string.punctuation + "s"
    ]
    ids, offsets = DocumentEncoder(queries.tokenizer_file(WORD_BPE), 0).encode(
        pa.array(texts)
    )
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(WORD_BPE, texts)


def test_cache_evicts_only_entries_not_recently_used(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_TEXT_BYTES", 3)
    cache_misses = []
    cache = FragmentCache(
        lambda words: cache_misses.extend(words)
        or [np.uint32(word).tobytes() for word in words]
    )
    for text in ["1 2", "3 1", "", "1 4", "2 3 1"]:
        assert cache.encode(split_words(pa.array([text])))[0].tolist() == list(
            map(int, text.split())
        )
    assert cache_misses == ["1", "2", "3", "4", "2"]


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**11)))
def test_plan_assigns_every_piece_once_and_stays_near_lower_bound(histogram):
    plan = plan_packing(histogram, 40)
    assigned_counts = Counter()
    for pattern, count in plan.sequences.items():
        assert 0 < sum(length * copies for length, copies in pattern) <= 40
        assigned_counts.update({length: copies * count for length, copies in pattern})
    assert assigned_counts == histogram
    assert (
        plan.lower_bound * (1 - 1e-9) <= plan.n_sequences <= 1.02 * plan.lower_bound + 1
    )


def test_plan_is_optimal_where_best_fit_needs_a_fifth_more_sequences():
    plan = plan_packing({51: 6000, 27: 6000, 26: 6000, 23: 12000}, 100)
    assert plan.sequences == {
        ((51, 1), (26, 1), (23, 1)): 6000,
        ((27, 2), (23, 2)): 3000,
    }
    assert plan.lower_bound == 9000


def test_pricing_converges_near_volume_bound_on_hard_histogram():
    histogram = dict.fromkeys(range(400, 900), 1000)
    assert (
        plan_packing(histogram, 2048).n_sequences
        <= 1.002 * 1000 * sum(histogram) / 2048
    )


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(4, 24), min_size=1, max_size=7))
def test_small_plans_match_brute_force_optimum(lengths):
    def count_next_fit_sequences(ordered_lengths):
        count, remaining = 0, 0
        for length in ordered_lengths:
            count, remaining = (
                (count, remaining - length)
                if length <= remaining
                else (count + 1, 30 - length)
            )
        return count

    assert plan_packing(Counter(lengths), 30).n_sequences == min(
        map(count_next_fit_sequences, permutations(lengths))
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT, "a " * 63, "a " * 64]),
        (None, "no id"),
        *[(99, "twice")] * 2,
    ]
    docs = with_conflicting_columns(make_docs_df(spark, rows), "ids", "length", "piece")
    pieces = split_into_pieces(
        docs, DocumentEncoder(queries.tokenizer_file(WORD_BPE), 0), 64
    )
    packed = pack(
        with_conflicting_columns(pieces, "sequence_id", "offset", "position", "size"),
        64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }

    packed_rows = packed.orderBy("piece").collect()
    tokens_by_doc = defaultdict(list)
    for piece in packed_rows:
        assert piece.start == 64 * piece.piece and piece.position == "extra"
        tokens_by_doc[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
    expected = dict(
        zip(dict(rows), reference_token_ids(WORD_BPE, dict(rows).values()), strict=True)
    )
    assert tokens_by_doc == {**expected, 99: expected[99] * 2}
    assert max(sequence_lengths(packed_rows)) == 64


def test_pack_drops_null_and_zero_lengths_and_rejects_oversized_pieces(spark):
    assert pack(create_local_df(spark, [(None,), (0,)], "length long"), 8).count() == 0
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack(create_local_df(spark, [(9,)], "length long"), 8)


def test_empty_input_returns_no_rows(spark):
    assert queries.packing_layout(make_docs_df(spark, [])).count() == 0


def test_query_splits_checksums_and_tightly_packs_documents(spark, sample_dir):
    texts = dict(
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, start // 2048, start, len(piece), zlib.crc32(piece))
        for doc_id, ids in zip(
            texts, reference_token_ids(WORD_BPE, texts.values()), strict=True
        )
        for start in range(0, len(ids), 2048)
        for piece in [np.array(ids[start : start + 2048], "<u4")]
    ]
    pieces = queries.packed_sequences(spark, sample_dir).collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 2048 and len(lengths) <= math.ceil(sum(lengths) / 2048) + 1
