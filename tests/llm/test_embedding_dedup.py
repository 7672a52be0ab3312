import math

import numpy as np
import pytest

from tallyglass.llm import embedding_dedup, queries, queries_sql
from tallyglass.llm.embedding_dedup import GridOrderJoin
from tallyglass.session import create_local_df
from tallyglass.tasks import map_groups
from tests.comparing import assert_tables_equal, rows_of, run_sql
from tests.llm.corpus import with_conflicting_columns


def make_embeddings_df(spark, rows):
    return create_local_df(spark, rows, "vec_id long, embedding array<double>")


def brute_force_dedup(vectors, threshold=0.9):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency, roots = unit_vectors @ unit_vectors.T >= threshold, np.arange(
        len(unit_vectors)
    )
    while (
        (min_roots := np.where(adjacency, roots, len(roots)).min(axis=1)) < roots
    ).any():
        roots = min_roots[min_roots]
    return [
        (n, int(adjacency[n].sum()) - 1, int(root), n == root)
        for n, root in enumerate(roots)
    ]


def make_clustered_vectors(rng, cluster_sizes, noise_std, dimension=12):
    centroids = np.repeat(
        rng.normal(size=(len(cluster_sizes), dimension)), cluster_sizes, axis=0
    )
    return centroids / np.linalg.norm(centroids, axis=1, keepdims=True) + rng.normal(
        0, noise_std, centroids.shape
    )


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the number of vectors in each tile (pair of blocks) sent to a task."""
    sizes = []

    def map_groups_spy(df, keys, *args):
        if keys == ["one", "other"]:
            sizes.extend(row["count"] for row in df.groupBy(*keys).count().collect())
        return map_groups(df, keys, *args)

    monkeypatch.setattr(embedding_dedup, "map_groups", map_groups_spy)
    return sizes


def test_query_matches_all_pairs_sql(spark, sample_dir, tmp_path):
    embeddings_df = queries.read_table(spark, sample_dir, "embeddings")
    perturb_expr = "transform(embedding, (entry, place) -> float(entry + if(place = 0, vec_id % 9 / 12, 0)))"
    embeddings_df.union(
        embeddings_df.selectExpr("-1 - vec_id", perturb_expr, "label")
    ).write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = run_sql(queries_sql.NEAR_DUPLICATE_EMBEDDINGS, str(tmp_path))
    assert set(expected["n_links"].to_pylist()) == {0, 1}
    assert_tables_equal(
        queries.near_duplicate_embeddings(spark, str(tmp_path)), expected
    )


@pytest.mark.parametrize(("leaf_rows", "block_rows"), [(2, 4), (8, 128)])
def test_loose_clusters_dense_clusters_and_chains_match_brute_force(
    spark, leaf_rows, block_rows
):
    rng = np.random.default_rng(leaf_rows)
    angles = np.arange(7) * 0.44
    chain = np.column_stack([np.cos(angles), np.sin(angles), np.zeros((7, 10))])
    parts = [
        make_clustered_vectors(rng, [12] * 15, 0.1),
        make_clustered_vectors(rng, [150], 0.01),
        make_clustered_vectors(rng, [160, 2], 0),
        chain * 1e3,
    ]
    vectors = rng.permutation(np.vstack(parts))
    join = GridOrderJoin(n_leading=4, leaf_rows=leaf_rows, block_rows=block_rows)
    assert rows_of(
        join.components(make_embeddings_df(spark, enumerate(vectors.tolist())))
    ) == brute_force_dedup(vectors)


def test_prunes_distant_blocks_and_counts_close_blocks_without_scanning(
    spark, tile_sizes
):
    vectors = make_clustered_vectors(
        np.random.default_rng(1), [1024] + [256] * 8, 0.002
    )
    result_df = GridOrderJoin(leaf_rows=8, block_rows=32).components(
        make_embeddings_df(spark, enumerate(vectors.tolist()))
    )
    assert rows_of(result_df) == brute_force_dedup(vectors)
    assert (
        len(tile_sizes) < math.comb(len(vectors) // 32, 2) / 10
        and max(tile_sizes, default=0) <= 64
    )


def test_handles_edge_case_vectors_and_ids(spark):
    cases = [
        ((1, [1.0, 0.0, 0.0, 0.0]), (1, 4, 1, True)),
        ((2, [9.0, 3.0, 3.0, 1.0]), (2, 4, 1, False)),
        ((3, [9.0, -3.0, -3.0, -1.000001]), (3, 0, 3, True)),
        ((4, [1e300]), (4, 4, 1, False)),
        ((4, [1e300]), (4, 4, 1, False)),
        ((None, [1e-320, 0.0]), (None, 4, 1, False)),
        *(
            ((n, vector), (n, 0, n, True))
            for n, vector in enumerate([None, None, [], [0.0], [0.0]], 5)
        ),
        *(
            ((n, [1.0, value]), (n, 0, n, True))
            for n, value in enumerate([None, math.nan, math.inf], 10)
        ),
    ]
    rows, expected = zip(*cases, strict=True)
    result_df = GridOrderJoin().components(
        with_conflicting_columns(
            make_embeddings_df(spark, rows), "cell", "position", "kept", "n_links"
        )
    )
    assert_tables_equal(
        result_df, create_local_df(spark, expected, result_df.schema.toDDL())
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_and_all_null_input(spark, rows):
    assert rows_of(GridOrderJoin().components(make_embeddings_df(spark, rows))) == [
        (1, 0, 1, True)
    ] * len(rows)
