"""Centroid training and probe count tuning for an inverted file (IVF) index.

A single sample can train only a limited number of centroids, so they are fitted in two levels. An initial sample
partitions the space into coarse cells. One task per cell then fits that cell's share of the lists on its own sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyglass.arrays import from_list_array
from tallyglass.llm.vectors import to_matrix
from tallyglass.tasks import Columns, map_groups, map_partitions, with_computed_columns

_KMEANS_STEPS = 10
_MIN_ROWS_PER_CENTROID = 16
_TARGET_ROWS_PER_CENTROID = 128
_TRIAL_QUERIES = 500
_DISTANCES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class ShuffledVectors:
    """Embeddings with a random sort key (``turn``) from 0 to 1. Samples are capped at about ``sample_rows`` rows."""

    rows: DataFrame
    n_rows: int
    dimension: int
    sample_rows: int

    @classmethod
    def of(cls, vectors: DataFrame, sample_values: int, seed: int) -> ShuffledVectors:
        dimension, n_rows = vectors.agg(
            F.coalesce(F.max(F.size("embedding")), F.lit(1)), F.count("*")
        ).first()
        sort_key = F.xxhash64(F.lit(seed), "vec_id") / 2.0**64 + 0.5
        rows = vectors.select("embedding", sort_key.alias("turn"))
        return cls(rows, n_rows, dimension, max(1, sample_values // dimension))

    def sample(self) -> np.ndarray:
        """Return the first ``sample_rows`` vectors in shuffled order, or one zero vector if there are none."""
        if not self.n_rows:
            return np.zeros((1, self.dimension))
        # Prefilter so that each task doesn't have to send a full sample of its own.
        sampled = (
            self._about(2 * self.sample_rows + 100)
            .orderBy("turn")
            .limit(self.sample_rows)
        )
        return to_matrix(sampled.toArrow()["embedding"], self.dimension)[0]

    def centroids(self, sample: np.ndarray, n_lists: int) -> np.ndarray:
        """Fit about ``n_lists`` centroids, or fewer if there are duplicates or too few vectors."""
        dimension = self.dimension
        coarse_centroids = fit_centroids(sample, math.isqrt(n_lists))
        cell_fractions = np.bincount(
            nearest_rows(sample, coarse_centroids, 1)[:, 0],
            minlength=len(coarse_centroids),
        ) / len(sample)

        def assign_cells(embeddings: pa.Array) -> Columns:
            cell = nearest_rows(
                to_matrix(embeddings, dimension)[0], coarse_centroids, 1
            )[:, 0]
            return cell, cell_fractions[cell]

        def fit_cell(members: pa.Table) -> Columns:
            cell = members["cell"][0].as_py()
            shuffled = to_matrix(members.sort_by("turn")["embedding"], dimension)[0]
            return [cell], [
                fit_centroids(shuffled, round(cell_fractions[cell] * n_lists)).ravel()
            ]

        sampled = self._about(_TARGET_ROWS_PER_CENTROID * n_lists)
        assigned = with_computed_columns(
            sampled, F.col("embedding"), assign_cells, "cell int, share double"
        )
        downsampled = assigned.filter(
            F.col("turn") * F.col("share") * self.n_rows <= self.sample_rows
        )
        fitted = (
            map_groups(
                downsampled, ["cell"], fit_cell, "cell int, centroids array<double>"
            )
            .toArrow()
            .sort_by("cell")
        )
        return (
            from_list_array(fitted["centroids"])[0].reshape(-1, dimension)
            if len(fitted)
            else coarse_centroids
        )

    def _about(self, target_rows: int) -> DataFrame:
        return self.rows.filter(F.col("turn") * self.n_rows <= target_rows)


def nearest_rows(vectors: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the row indices of each vector's ``k`` nearest candidates, nearest first."""
    sq_norms = np.einsum("ij,ij->i", candidates, candidates)
    results = []
    for batch in np.array_split(
        vectors, 1 + len(vectors) * len(candidates) // _DISTANCES_PER_BATCH
    ):
        scores = sq_norms - 2 * batch @ candidates.T
        results.append(
            scores.argmin(axis=1, keepdims=True)
            if k == 1
            else scores.argsort(axis=1)[:, :k].copy()
        )
    return np.concatenate(results)


def fit_centroids(shuffled: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run Lloyd's k-means, initialized from the first rows. Empty clusters are dropped."""
    centroids = shuffled[
        : max(1, min(n_centroids, len(shuffled) // _MIN_ROWS_PER_CENTROID))
    ]
    for _ in range(_KMEANS_STEPS):
        assignments = nearest_rows(shuffled, centroids, 1)[:, 0]
        sizes = np.bincount(assignments)
        sums = np.column_stack(
            [np.bincount(assignments, column) for column in shuffled.T]
        )
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def distance_lower_bounds(
    query: np.ndarray, reference_centroid: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """For each centroid, return a lower bound on the distance from ``query`` to any vector in its list.

    All vectors in a list lie on its side of the bisecting hyperplane between its centroid and ``reference_centroid``.
    """
    deltas = centroids - reference_centroid
    norms = np.linalg.norm(deltas, axis=1)
    tolerance = 1e-12 * (
        query @ query + reference_centroid @ reference_centroid + norms**2
    )
    margins = (norms**2 / 2 - deltas @ (query - reference_centroid) - tolerance).clip(
        min=0
    )
    return np.divide(margins, norms, out=np.zeros_like(margins), where=norms > 0)


def probes_for_recall(
    indexed: DataFrame, sample: np.ndarray, centroids: np.ndarray, k: int, recall: float
) -> int:
    """Estimate how many lists to probe to reach the target ``recall`` at ``k``, using queries from the sample.

    Ground truth is computed against every ``embedding``. Neighbours within a sample are further apart than
    the true neighbours, so using them would increasingly overestimate the probe count as the corpus grows.
    """
    queries = sample[-_TRIAL_QUERIES:]
    schema = "trial int, list int, farness double"
    candidates = map_partitions(
        indexed.select("embedding", "list"),
        lambda batches: _nearest_lists(batches, queries, k),
        schema,
    )
    rank = F.row_number().over(Window.partitionBy("trial").orderBy("farness", "list"))
    # Skip rank 1, which is the query itself.
    neighbours = (
        candidates.withColumn("rank", rank)
        .filter(F.col("rank").between(2, k + 1))
        .toArrow()
    )
    query_ids = neighbours["trial"].to_numpy()
    list_ids = neighbours["list"].to_numpy()
    probe_ranks = np.empty(len(neighbours))
    for query_id, query in enumerate(queries):
        rank_by_list = nearest_rows(query[None], centroids, len(centroids))[0].argsort()
        probe_ranks[query_ids == query_id] = rank_by_list[
            list_ids[query_ids == query_id]
        ]
    return math.ceil(np.quantile(probe_ranks, recall)) + 1 if probe_ranks.size else 1


def _nearest_lists(
    batches: Iterator[pa.RecordBatch], queries: np.ndarray, k: int
) -> Iterator[Columns]:
    """Yield the list ids and distance scores of each query's k + 1 nearest neighbours in one partition."""
    scores, list_ids = np.empty((len(queries), 0)), np.empty(
        (len(queries), 0), np.int32
    )
    chunk_size = max(1, _DISTANCES_PER_BATCH // max(queries.shape))
    for chunk in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        vectors = to_matrix(chunk["embedding"], queries.shape[1])[0]
        scores = np.hstack([scores, (vectors**2).sum(axis=1) - 2 * queries @ vectors.T])
        list_ids = np.hstack(
            [list_ids, np.tile(chunk["list"].to_numpy(), (len(queries), 1))]
        )
        nearest = scores.argpartition(min(k, scores.shape[1] - 1), axis=1)[:, : k + 1]
        scores, list_ids = (
            np.take_along_axis(values, nearest, axis=1) for values in (scores, list_ids)
        )
    yield np.arange(len(queries)).repeat(
        list_ids.shape[1]
    ), list_ids.ravel(), scores.ravel()
