import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyglass.arrays import lengths_to_offsets
from tallyglass.llm import queries, queries_sql
from tallyglass.llm.components import connected_components
from tallyglass.llm.jaccard_join import JaccardJoin
from tallyglass.llm.set_trie import OrderedSets, merge_similar
from tallyglass.session import create_local_df
from tests.comparing import assert_tables_equal, rows_of, run_sql
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_prose,
    with_conflicting_columns,
    split_words,
)


def find_component_roots(sets, threshold):
    roots = {set_id: set_id for set_id in sets}
    for left, right in combinations(sets, 2):
        if sets[left] and len(sets[left] & sets[right]) >= threshold * len(
            sets[left] | sets[right]
        ):
            root_pair = roots[left], roots[right]
            roots = {
                set_id: min(root_pair) if root in root_pair else root
                for set_id, root in roots.items()
            }
    return roots


def shingle_sets(rows, join):
    sets = defaultdict(set)
    for doc_id, text in rows:
        words = split_words(text, lower=True)
        starts = range(max(len(words) - join.width + 1, bool(words)))
        sets[doc_id] |= {tuple(words[start : start + join.width]) for start in starts}
    sets.pop(None, None)
    return sets


def brute_force_components(rows, join):
    sets = shingle_sets(rows, join)
    return sorted(
        (doc_id, len(sets[doc_id]), root)
        for doc_id, root in find_component_roots(sets, join.threshold).items()
    )


def make_near_duplicates(seed):
    """Generate texts by slightly editing earlier ones, so that many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    texts = [
        f"{generate_prose(rng, length)} shared by all of these".split()
        for length in (5, 30, 60)
    ]
    for _ in range(200):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(words))
            words[index : index + rng.randrange(2)] = rng.choices(
                ["p", "q"], k=rng.randrange(2)
            )
        texts.append(words)
    return list(
        zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts), strict=True)
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 8), min_size=1), st.integers(0, 2)),
        min_size=1,
        max_size=14,
    ),
    st.fractions(Fraction(1, 5), 1, max_denominator=10),
)
def test_trie_pruning_has_no_false_negatives(set_specs, threshold):
    elements = [sorted(shared) for shared, _ in set_specs]
    full_sets = {
        n: shared | {(n, i) for i in range(n_unique)}
        for n, (shared, n_unique) in enumerate(set_specs)
    }
    sizes = np.array(list(map(len, full_sets.values())))
    sets = OrderedSets(
        np.concatenate(elements), lengths_to_offsets(list(map(len, elements))), sizes
    )
    all_ids = np.arange(len(full_sets))
    merged = merge_similar(sets, all_ids, all_ids, all_ids, threshold)
    assert dict(enumerate(merged)) == find_component_roots(full_sets, threshold)


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(4, Fraction("0.85"), tile_sets=3),
        JaccardJoin(2, Fraction("0.9"), tile_shingles=200),
    ],
    ids=["whole_blocks", "tiles_of_few_sets", "tiles_of_few_shingles"],
)
def test_components_match_brute_force(spark, join):
    rows = make_near_duplicates(join.width)
    expected = brute_force_components(rows, join)
    assert rows_of(join.components(make_docs_df(spark, rows))) == expected
    assert 10 < len({root for _, _, root in expected}) < 150


def make_near_duplicate_clusters(size):
    """Generate two near-duplicate clusters, similar enough to share a block but not to match each other."""
    common = [f"common{n}" for n in range(88)]
    texts = [
        [*common, *(f"{cluster}{n}" for n in range(12)), f"{cluster}-{i}"]
        for cluster in "ab"
        for i in range(size)
    ]
    return list(enumerate(map(" ".join, texts)))


def test_tiled_row_count_is_linear_for_clusters_in_one_block(spark, monkeypatch):
    original_merge = JaccardJoin._merge_in_tiles
    tiled_row_counts = []

    def merge_spy(join, tiles_df):
        tiled_row_counts.append(tiles_df.count())
        return original_merge(join, tiles_df)

    monkeypatch.setattr(JaccardJoin, "_merge_in_tiles", merge_spy)
    rows = make_near_duplicate_clusters(120)
    join = JaccardJoin(tile_sets=16)
    result = rows_of(join.components(make_docs_df(spark, rows)))
    assert result == brute_force_components(rows, join) and {
        root for _, _, root in result
    } == {0, 120}
    assert len(rows) < sum(tiled_row_counts) <= 2 * len(rows)


def test_finds_single_link_between_clusters_or_to_singleton(spark):
    """Each link is exactly at the similarity threshold and the cluster's bound, and only one endpoint is stored."""
    shared_shingles = list(range(7))
    members = [(n, 0, [*shared_shingles, 100 + n], n != 3) for n in range(6)]
    members += [
        (n, 10, [*shared_shingles, 103 if n == 12 else 100 + n], True)
        for n in range(10, 14)
    ]
    members += [
        (20, 20, [*shared_shingles, 111], False),
        (21, 21, [*shared_shingles, 200], True),
        (22, 22, [*shared_shingles, 200], False),
    ]
    members_df = create_local_df(
        spark,
        members,
        "doc_id long, label long, shingles array<long>, is_stored boolean",
    )
    join = JaccardJoin(tile_sets=2)
    tiles_df = join._remaining_tiles(
        members_df.selectExpr("*", "0L AS block", "8 AS weight", "9L AS n_shingles")
    )
    assert rows_of(join._merge_in_tiles(tiles_df)) == [(10, 0), (20, 0), (22, 21)]


def test_links_returns_all_similar_pairs_of_distinct_sets(spark):
    rows = make_near_duplicates(0)
    join = JaccardJoin(3, tile_sets=10)
    sets = shingle_sets(rows, join)
    canonical_ids = {
        doc_id: min(other_id for other_id in sets if sets[other_id] == shingles)
        for doc_id, shingles in sets.items()
    }
    similarities = {
        (left, right): Fraction(
            len(sets[left] & sets[right]), len(sets[left] | sets[right])
        )
        for left, right in combinations(sorted(set(canonical_ids.values())), 2)
    }
    pairs, duplicates = map(rows_of, join.links(make_docs_df(spark, rows)))
    assert pairs == [
        (*pair, float(value))
        for pair, value in similarities.items()
        if value >= join.threshold
    ]
    assert (
        duplicates
        == sorted(
            (doc_id, canonical_id)
            for doc_id, canonical_id in canonical_ids.items()
            if doc_id != canonical_id
        )
        != []
    )


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    letters = "a b c d e f g h i j k l m n o p q r s t u v w".split()
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (None, LONG_TEXT),
        (100, LONG_TEXT),
        (101, f"another beginning {LONG_TEXT[5000:]}"),
        (102, LONG_TEXT[:100_000]),
        *[(110, "a row that is there twice")] * 2,
        (111, "one id with"),
        (111, "two different texts"),
        (120, " ".join(letters)),
        (121, " ".join(letters[:-3])),
        (122, " ".join(letters[4:])),
    ]
    join = JaccardJoin(4, Fraction("0.85"))
    result = rows_of(
        join.components(
            with_conflicting_columns(
                make_docs_df(spark, rows), "component_id", "n_shingles", "shard"
            )
        )
    )
    assert result == brute_force_components(rows, join)
    assert result[-3:] == [(120, 20, 120), (121, 17, 120), (122, 16, 122)]


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().components(make_docs_df(spark, [])).count() == 0


def test_rejects_float_threshold():
    with pytest.raises(ValueError, match="Fraction"):
        JaccardJoin(threshold=0.8)


def test_long_chain_and_star_form_two_components(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((300, leaf) for leaf in range(200, 300)),
        (7, 7),
        (500, 500),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in range(201, 301)
    ]
    assert (
        rows_of(
            connected_components(
                create_local_df(spark, edges * 2, "one long, other long")
            )
        )
        == expected
    )


def test_query_matches_reference_sql(spark, larger_dir):
    expected = run_sql(queries_sql.NEAR_DUPLICATE_GROUPS, larger_dir)
    assert_tables_equal(queries.near_duplicate_groups(spark, larger_dir), expected)
