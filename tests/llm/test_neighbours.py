import math

import numpy as np
import pytest

from tallyglass.llm import queries
from tallyglass.llm.dimension_scan import filter_candidate_pairs
from tallyglass.llm.inverted_lists import distance_lower_bounds, nearest_rows
from tallyglass.llm.neighbours import IndexSettings, VectorIndex
from tallyglass.session import create_local_df
from tests.comparing import rows_of
from tests.llm.corpus import with_conflicting_columns


def make_embeddings_df(spark, rows):
    return create_local_df(spark, rows, "vec_id long, embedding array<float>")


def brute_force_neighbours(vectors, query_ids):
    arrays = {
        vec_id: np.array(vector, np.float32).astype(float)
        for vec_id, vector in vectors.items()
    }
    return [
        (query_id, rank, vec_id, distance)
        for query_id in sorted(query_ids)
        for rank, (distance, vec_id) in enumerate(
            sorted(
                (math.dist(arrays[query_id], arrays[other]), other)
                for other in arrays
                if other != query_id
            )[:10],
            1,
        )
    ]


def recall(actual, expected):
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in actual}
    hits = [
        (scores[query_id, vec_id], score)
        for query_id, _, vec_id, score in expected
        if (query_id, vec_id) in scores
    ]
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(math.isclose(*pair, rel_tol=1e-12) for pair in hits)
    return len(hits) / len(expected)


def test_partial_distances_prune_far_candidates_and_keep_near_ones():
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(2000, 64))
    candidates = (
        directions
        / np.linalg.norm(directions, axis=1, keepdims=True)
        * np.repeat([0.99, 3], 1000)[:, None]
    )
    query = np.split(np.zeros((1, 64)), 4, axis=1)
    blocks = np.split(candidates, 4, axis=1)
    _, matched_indices = filter_candidate_pairs(query, blocks, np.ones(1), margin=2.1)
    assert len(matched_indices) >= 985 and matched_indices.max() < 1000

    # This candidate is within the radius, so only the check on its first block can prune it.
    skewed_blocks = np.split(np.eye(1, 64) * 0.9, 4, axis=1)
    assert not len(
        filter_candidate_pairs(query, skewed_blocks, np.ones(1), margin=2.1)[1]
    )


def test_clustered_vectors_need_few_probes_and_skewed_lists_are_split(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(20, 40))[rng.integers(20, size=1500)] * 3 + rng.normal(
        size=(1500, 40)
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings = make_embeddings_df(spark, vectors.items())
    index = VectorIndex.build(
        embeddings, IndexSettings(tile_rows=20, sample_values=40 * 800)
    )
    actual = rows_of(index.search(embeddings.filter("vec_id % 20 = 0")))

    assert (
        index.list_sizes.sum() == 1500 and index.n_probes <= len(index.list_sizes) / 3
    )
    assert index.parts.selectExpr("max(size(ids))").first()[0] < 50
    assert recall(actual, brute_force_neighbours(vectors, range(0, 1500, 20))) >= 0.95
    assert actual[:10] == [(0, rank, 3 * rank, 0.0) for rank in range(1, 11)]


def test_list_count_scales_past_sample_limit_and_probe_fraction_decreases(spark):
    points = np.random.default_rng(2).normal(size=(14_400, 4))
    # Each sample has 400 rows, enough for 25 centroids.
    settings = IndexSettings(sample_values=4 * 400)
    vectors = dict(enumerate(points.tolist()))
    embeddings = make_embeddings_df(spark, vectors.items())
    small_index, large_index = (
        VectorIndex.build(df, settings)
        for df in (embeddings.filter("vec_id < 900"), embeddings)
    )

    assert (
        24 <= len(small_index.list_sizes) <= 36
        and 108 <= len(large_index.list_sizes) <= 132
    )
    assert (
        large_index.n_probes / len(large_index.list_sizes)
        < small_index.n_probes / len(small_index.list_sizes) / 2
    )
    actual = rows_of(large_index.search(embeddings.filter("vec_id % 400 = 0")))
    assert (
        recall(actual, brute_force_neighbours(vectors, range(0, len(points), 400)))
        >= 0.95
    )


def test_list_lower_bounds_never_exceed_true_distances():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(5000, 3))
    centroids = rng.normal(size=(30, 3))
    list_ids = nearest_rows(points, centroids, 1)[:, 0]
    for query, list_id in zip(points[:50], list_ids, strict=False):
        lower_bounds = distance_lower_bounds(query, centroids[list_id], centroids)
        distances = np.linalg.norm(points - query, axis=1)
        assert (lower_bounds[list_ids] <= distances).all() and lower_bounds[
            list_id
        ] == 0
        assert (lower_bounds > np.sort(distances)[10]).mean() > 0.5


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {
        1: [1, 0, 0],
        2: [0, 1, 0],
        3: [0, 0, 1],
        4: [3e38, -3e38, 1e-40],
        -5: [1, 0, 0],
    }
    invalid_vectors = [
        None,
        [],
        [0, 0, -0.0],
        [1, None, 0],
        [1, math.nan, 0],
        [1, -math.inf, 0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (None, [1, 1, 1]),
        (2, valid_vectors[2]),
        (3, [9, 9, 9]),
        (6, [1, 2]),
    ]
    valid_vectors[6] = [1, 2, 0]
    embeddings = with_conflicting_columns(
        make_embeddings_df(spark, rows), "score", "rank", "list", "query_id"
    )
    actual = rows_of(VectorIndex.build(embeddings).search(embeddings))
    expected = brute_force_neighbours(valid_vectors, valid_vectors)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert recall(actual, expected) == 1


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]], ids=["empty", "single"])
def test_search_returns_no_rows_without_other_vectors(spark, rows):
    embeddings = make_embeddings_df(spark, rows)
    assert VectorIndex.build(embeddings).search(embeddings).count() == 0


def test_query_meets_recall_target(spark, sample_dir):
    vectors = dict(
        queries.read_table(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    result = queries.nearest_neighbours(spark, sample_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        recall(
            rows_of(result),
            brute_force_neighbours(vectors, [n for n in vectors if n % 100 == 0]),
        )
        >= 0.9
    )
