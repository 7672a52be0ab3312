"""Approximate nearest neighbour search by Euclidean distance.

The index stores each vector in the inverted list of its nearest centroid, randomly rotated and split into
column blocks. A search first scans each query's nearest lists to get an upper bound on its k-th distance. Probed
lists entirely beyond that bound are skipped, and ``dimension_scan`` uses the bound to prune most candidates in
the others. Exact distances are computed for the few remaining candidates, using the original vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyglass.arrays import from_list_array
from tallyglass.llm.dimension_scan import (
    nearest_pairs,
    squared_distances,
    filter_candidate_pairs,
)
from tallyglass.llm.inverted_lists import (
    ShuffledVectors,
    distance_lower_bounds,
    nearest_rows,
    probes_for_recall,
)
from tallyglass.llm.tables import explode_range, materialize_parquet
from tallyglass.llm.vectors import to_matrix
from tallyglass.operators.joins import broadcast_if_small
from tallyglass.session import create_local_df, materialize
from tallyglass.tasks import Columns, map_groups, with_computed_columns

_QUERIES_PER_BATCH = 128
_ROUTES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class IndexSettings:
    """Training and layout settings for an index.

    An index of n vectors has about sqrt(n) inverted lists, capped so that the broadcast centroids
    hold at most about ``centroid_values`` values. Centroids are fitted on samples of about
    ``sample_values`` values each. The probe count is tuned to reach ``recall`` in a trial search against
    all vectors. ``margin`` sets the significance of the pruning tests: 2.1 is about three standard deviations.
    Each task compares about ``tile_rows`` vectors with as many queries, so a skewed list is split across tasks.
    """

    k: int = 10
    recall: float = 0.98
    sample_values: int = 2_000_000
    centroid_values: int = 16_000_000
    block_columns: int = 16
    margin: float = 2.1
    tile_rows: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class _IndexMetadata:
    """Index state broadcast to every task. Its size is bounded by ``centroid_values`` and the dimension."""

    settings: IndexSettings
    rotation: np.ndarray
    centroids: np.ndarray

    def matrix(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return to_matrix(embeddings, len(self.rotation))[0]

    def column_blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        width = self.settings.block_columns
        return [
            vectors @ self.rotation[:, start : start + width]
            for start in range(0, len(self.rotation), width)
        ]

    def assign(self, embeddings: pa.Array) -> Columns:
        return [nearest_rows(self.matrix(embeddings), self.centroids, 1)[:, 0]]

    def lay_out(self, rows: pa.Table) -> Columns:
        """Pack one part of an inverted list into a single row."""
        vectors = self.matrix(rows["embedding"])
        blocks = [block.ravel() for block in self.column_blocks(vectors)]
        keys = ([rows[name][0].as_py()] for name in ("list", "part"))
        return *keys, [rows["vec_id"].to_numpy()], [blocks], [vectors.ravel()]

    def route(
        self, embeddings: pa.Array, list_sizes: np.ndarray, n_probes: int
    ) -> Columns:
        """Select the inverted lists to probe for each query.

        Returns enough of the nearest lists to hold more than k vectors, the remaining lists to probe,
        and a distance lower bound for each remaining list.
        """
        nearest_lists = []
        remaining_lists = []
        lower_bounds = []
        queries = self.matrix(embeddings)
        for batch in np.array_split(
            queries, 1 + len(queries) * len(list_sizes) // _ROUTES_PER_BATCH
        ):
            for query, list_ids in zip(
                batch, nearest_rows(batch, self.centroids, len(list_sizes)), strict=True
            ):
                n_nearest = (
                    np.searchsorted(list_sizes[list_ids].cumsum(), self.settings.k + 1)
                    + 1
                )
                nearest_lists.append(list_ids[:n_nearest].astype(np.int32))
                remaining_lists.append(list_ids[n_nearest:n_probes].astype(np.int32))
                lower_bounds.append(
                    distance_lower_bounds(
                        query,
                        self.centroids[list_ids[0]],
                        self.centroids[remaining_lists[-1]],
                    )
                )
        return nearest_lists, remaining_lists, lower_bounds

    def scan(self, tile: pa.Table) -> Columns:
        """Find each query's nearest neighbours within its radius in a tile (one query block and one list part)."""
        part, query_rows = (
            tile.filter(tile[name].is_valid()) for name in ("ids", "query_id")
        )
        if not len(part) or not len(query_rows):
            return [], [], []
        ids = from_list_array(part["ids"])[0]
        vectors = from_list_array(part["vectors"])[0].reshape(len(ids), -1)
        blocks = [
            block.values.to_numpy().reshape(len(ids), -1) for block in part["blocks"][0]
        ]
        results = []
        for start in range(0, len(query_rows), _QUERIES_PER_BATCH):
            batch = query_rows.slice(start, _QUERIES_PER_BATCH)
            query_ids = batch["query_id"].to_numpy()
            queries = self.matrix(batch["embedding"])
            radii = batch["radius"].to_numpy()
            query_idx, candidate_idx = filter_candidate_pairs(
                self.column_blocks(queries), blocks, radii, self.settings.margin
            )
            is_not_self = query_ids[query_idx] != ids[candidate_idx]
            query_idx = query_idx[is_not_self]
            candidate_idx = candidate_idx[is_not_self]
            distances = np.sqrt(
                squared_distances(queries, vectors, query_idx, candidate_idx)
            )
            top_k = nearest_pairs(
                query_idx, distances, ids[candidate_idx], self.settings.k
            )
            results.append(
                (
                    query_ids[query_idx[top_k]],
                    ids[candidate_idx[top_k]],
                    distances[top_k],
                )
            )
        return [np.concatenate(column) for column in zip(*results, strict=True)]


@dataclass(frozen=True)
class VectorIndex:
    """An inverted file (IVF) index over rows with a ``vec_id`` and an ``embedding``; other columns are ignored.

    Rows with a null id, and vectors that are null, zero, or contain a null or non-finite component, are excluded
    from both candidates and queries. Short vectors are zero-padded, and a query longer than all indexed
    vectors raises an error. Rows are deduplicated by id, keeping the smallest vector. An index built on
    empty input returns no results.
    """

    space: Broadcast[_IndexMetadata]
    list_sizes: np.ndarray
    n_probes: int
    parts: DataFrame

    @classmethod
    def build(
        cls, df: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> VectorIndex:
        vectors = materialize(_clean_vectors(df))
        shuffled = ShuffledVectors.of(vectors, settings.sample_values, settings.seed)
        n_lists = min(
            math.isqrt(shuffled.n_rows), settings.centroid_values // shuffled.dimension
        )
        sample = shuffled.sample()
        centroids = shuffled.centroids(sample, n_lists)
        rotation, _ = np.linalg.qr(
            np.random.default_rng(settings.seed).normal(size=(shuffled.dimension,) * 2)
        )
        metadata_bc = df.sparkSession.sparkContext.broadcast(
            _IndexMetadata(settings, rotation, centroids)
        )

        assigned = materialize(
            with_computed_columns(
                vectors,
                F.col("embedding"),
                lambda v: metadata_bc.value.assign(v),
                "list int",
            )
        )
        n_probes = probes_for_recall(
            assigned, sample, centroids, settings.k, settings.recall
        )
        list_sizes = np.zeros(len(centroids), np.int64)
        for list_id, size in assigned.groupBy("list").count().collect():
            list_sizes[list_id] = size
        part = F.pmod(F.xxhash64("vec_id"), "n_parts")
        salted = _with_part_count(assigned, list_sizes, settings).withColumn(
            "part", part
        )
        schema = "list int, part long, ids array<long>, blocks array<array<double>>, vectors array<double>"
        parts = map_groups(
            salted,
            ["list", "part"],
            lambda group: metadata_bc.value.lay_out(group),
            schema,
        )
        return cls(metadata_bc, list_sizes, n_probes, materialize_parquet(parts))

    def search(self, queries: DataFrame) -> DataFrame:
        """Return each query's approximate k nearest neighbours: query_id, one-based rank, vec_id and score.

        The query's own id is excluded. The score is the exact distance, and ties go to the smaller ``vec_id``.
        If the index holds at most k other vectors, all are returned.
        """
        metadata_bc = self.space
        sizes = self.list_sizes
        n_probes = self.n_probes
        valid_queries = (
            _clean_vectors(queries)
            .filter(F.lit(bool(sizes.any())))
            .toDF("query_id", "embedding")
        )
        schema = "nearest array<int>, further array<int>, floors array<double>"
        routes = with_computed_columns(
            valid_queries,
            F.col("embedding"),
            lambda v: metadata_bc.value.route(v, sizes, n_probes),
            schema,
        )
        routed = materialize(routes)
        initial_top_k = materialize(
            self._best(
                self._probe(routed.withColumn("radius", F.lit(math.inf)), "nearest")
            )
        )
        radii = initial_top_k.groupBy("query_id").agg(F.max("score").alias("radius"))
        lists_in_radius = F.filter(
            "further", lambda _, index: F.get("floors", index) <= F.col("radius")
        )
        bounded_queries = routed.join(radii, "query_id").withColumn(
            "in_reach", lists_in_radius
        )
        return self._best(
            initial_top_k.drop("rank").union(self._probe(bounded_queries, "in_reach"))
        )

    def _probe(self, queries: DataFrame, lists_col: str) -> DataFrame:
        """Pair each part of a list with each block of queries probing it, and scan the resulting tiles."""
        metadata_bc = self.space
        settings = self.space.value.settings
        probes = queries.select(
            "query_id", "embedding", "radius", F.explode(lists_col).alias("list")
        )
        block_counts = probes.groupBy("list").agg(
            F.ceil(F.count("*") / settings.tile_rows).alias("n_blocks")
        )
        block_counts = broadcast_if_small(
            materialize(block_counts), len(self.list_sizes)
        )
        query_rows = _with_part_count(
            probes.join(block_counts, "list"), self.list_sizes, settings
        ).select(
            *probes.columns,
            F.pmod(F.xxhash64("query_id"), "n_blocks").alias("block"),
            explode_range("n_parts").alias("part"),
        )
        index_rows = self.parts.join(block_counts, "list").select(
            *self.parts.columns, explode_range("n_blocks").alias("block")
        )
        tiles = query_rows.unionByName(index_rows, allowMissingColumns=True)
        schema = "query_id long, vec_id long, score double"
        return map_groups(
            tiles,
            ["list", "part", "block"],
            lambda tile: metadata_bc.value.scan(tile),
            schema,
        )

    def _best(self, candidates: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(F.col("rank") <= self.space.value.settings.k)


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return (
        df.filter(is_valid).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )


def _with_part_count(
    df: DataFrame, list_sizes: np.ndarray, settings: IndexSettings
) -> DataFrame:
    part_counts = [
        (list_id, math.ceil(size / settings.tile_rows))
        for list_id, size in enumerate(list_sizes)
        if size
    ]
    part_counts_df = create_local_df(
        df.sparkSession, part_counts, "list int, n_parts long"
    )
    return df.join(broadcast_if_small(part_counts_df, len(part_counts)), "list")
