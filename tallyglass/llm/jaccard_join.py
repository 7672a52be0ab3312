"""Exact Jaccard self-join of word n-gram sets for clustering near-duplicate documents.

1. Identical sets are deduplicated, and each set's n-grams are sorted in one global order, rarest first.
2. Prefix filtering: two similar sets must share an n-gram in their prefixes (Xiao et al., 2008). Sets sharing one
   form a block keyed by their smallest id, so a set is shuffled once per block rather than once per n-gram.
3. Each block is split into tiles of bounded size, which ``set_trie`` joins using a prefix tree.
4. In multi-tile blocks, the components found so far are then compared with each other so that no link is missed.
   A large component (one that exceeds a tile) is never self-joined, and is compared with another set only if the
   union of its n-grams overlaps that set enough. The cost of huge near-duplicate clusters is thus linear in size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.arrays import from_list_array
from tallyglass.llm.components import connected_components, replace_with_root
from tallyglass.llm.set_trie import OrderedSets, merge_similar, similar_sets
from tallyglass.llm.shingle_sets import shingle_sets
from tallyglass.llm.tables import (
    explode_range,
    with_group_aggregates,
    materialize_parquet,
)
from tallyglass.operators.joins import broadcast_if_small
from tallyglass.session import materialize
from tallyglass.tasks import Columns, map_groups

# Number of low bits of a sort key taken from the n-gram's hash. The high bits hold its frequency bucket.
_HASH_BITS = 57


class SimilarityLinks(NamedTuple):
    """Similar ``pairs`` of distinct sets, identified by their smallest ids, and their exact duplicates (``copies``)."""

    pairs: DataFrame
    copies: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Self-join linking documents whose ``width``-word n-gram sets have Jaccard similarity of at least ``threshold``.

    ``tile_sets`` and ``tile_shingles`` control how much data a task joins at a time. They don't affect the result.
    """

    width: int = 5
    threshold: Fraction = Fraction("0.8")
    tile_sets: int = 512
    tile_shingles: int = 500_000

    def __post_init__(self) -> None:
        if (
            self.width < 1
            or not isinstance(self.threshold, Fraction)
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "width must be positive, and threshold a Fraction above 0 and up to 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component).

        The full text is used, with A-Z lowercased. A text with fewer than ``width`` words is a single n-gram;
        null, empty or blank text has no n-grams and no links. The threshold is inclusive. Rows with the same
        id are treated as one document with the union of their sets, and rows with a null id are excluded.
        Other columns are ignored, and empty input produces an empty result.
        """
        sets, canonical_ids, members = self._prepare(docs)
        initial_roots = self._merge_in_tiles(_assign_overlapping_tiles(members))
        multi_tile_members = replace_with_root(
            members.filter(F.col("n_tiles") > 1), "label", initial_roots
        )
        cross_tile_roots = self._merge_in_tiles(
            self._remaining_tiles(materialize(multi_tile_members))
        )

        labelled = sets.select(
            "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
        )
        for roots in (canonical_ids, initial_roots, cross_tile_roots):
            labelled = replace_with_root(labelled, "component_id", roots)
        return labelled

    def links(self, docs: DataFrame) -> SimilarityLinks:
        """Return all links between distinct sets, handling the input in the same way as ``components``.

        ``pairs`` has ``doc_id``, a greater ``other_id`` and their ``similarity``; ``copies`` has ``doc_id`` and
        its set's canonical id, ``first``. A cluster of n near-duplicates can produce n(n - 1)/2 pairs, so prefer
        ``components`` when only the clusters are needed.
        """
        _, canonical_ids, members = self._prepare(docs)
        tiles = self._grid(members, everyone=(F.col("is_stored"), F.lit(True)))
        pairs = _map_tiles(
            tiles, self._pair_in_tile, "doc_id long, other_id long, similarity double"
        )
        return SimilarityLinks(
            pairs.distinct(), canonical_ids.filter(F.col("doc_id") != F.col("first"))
        )

    def _prepare(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return all sets, the canonical id of each set that could have a link, and the block members."""
        can_link = F.size("shared") >= F.greatest(
            _ceil_size_fraction(self.threshold), F.lit(1)
        )
        sets = materialize_parquet(
            shingle_sets(docs, self.width).withColumn(
                "shared", F.when(can_link, F.col("shared"))
            )
        )
        distinct_sets, canonical_ids = _deduplicate_sets(
            sets.filter(F.col("shared").isNotNull())
        )
        return (
            sets,
            canonical_ids,
            self._block_members(_order_shingles_by_frequency(distinct_sets)),
        )

    def _block_members(self, ordered_sets: DataFrame) -> DataFrame:
        """Assign sets to blocks, returning one row per membership with the block's ``n_tiles``.

        The first common n-gram of two similar sets falls within an even shorter prefix of the smaller set. Only
        sets that match on this short prefix are indexed in a block's tries, and blocks with none are dropped.
        """
        n_shared = F.size("shingles")
        prefix_len = F.greatest(
            n_shared - _ceil_size_fraction(self.threshold) + 1, F.lit(0)
        )
        short_prefix_len = (
            n_shared
            - _ceil_size_fraction(2 * self.threshold / (1 + self.threshold))
            + 1
        )
        postings = ordered_sets.select(
            "doc_id",
            n_shared.alias("weight"),
            short_prefix_len.alias("short_prefix"),
            F.posexplode(F.slice("shingles", 1, prefix_len)).alias(
                "position", "shingle"
            ),
        ).select(
            "doc_id",
            "weight",
            "shingle",
            (F.col("position") < F.col("short_prefix")).alias("is_stored"),
        )
        has_candidates = (F.count("*") > 1) & F.bool_or("is_stored")
        block_id = F.when(has_candidates, F.min("doc_id")).alias("block")
        memberships = materialize(
            with_group_aggregates(
                postings, ["shingle"], block_id, having=F.col("block").isNotNull()
            )
            .groupBy("block", "doc_id", "weight")
            .agg(F.bool_or("is_stored").alias("is_stored"))
        )
        with_tile_counts = with_group_aggregates(
            memberships, ["block"], self._tile_count().alias("n_tiles")
        )
        return materialize(
            with_tile_counts.join(ordered_sets, "doc_id").withColumn(
                "label", F.col("doc_id")
            )
        )

    def _remaining_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles that join each large component (the host) with its candidate sets (the guests).

        Sets outside any large component are also joined with each other.
        """
        large_components = _prepare_lookup(
            members.groupBy("block", F.col("label").alias("host"))
            .agg(
                self._tile_count().alias("n_filled"),
                F.min("n_shingles").alias("smallest"),
            )
            .filter(F.col("n_filled") > 1)
            .select(
                "block", "host", "smallest", F.struct("n_filled", "host").alias("rank")
            )
        )
        ranks = large_components.selectExpr(
            "block", "host AS label", "rank AS own_rank"
        )
        ranked = members.join(ranks, ["block", "label"], "left")
        in_small_component = F.col("own_rank").isNull()
        hosts = ranked.withColumns(
            {
                "host": F.col("own_rank.host"),
                "is_host": F.lit(True),
                "is_guest": in_small_component,
            }
        )
        # When two large components are compared, the larger one is the host.
        candidates = ranked.join(large_components, "block").filter(
            in_small_component | (F.col("own_rank") < F.col("rank"))
        )
        guests = members.join(
            self._within_reach(candidates, hosts.filter(~in_small_component)),
            ["block", "doc_id"],
        )
        combined = (
            guests.withColumns({"is_host": F.lit(False), "is_guest": F.lit(True)})
            .unionByName(hosts.drop("own_rank"))
            .withColumn("block", F.struct("block", "host"))
        )
        is_stored = F.col("is_stored")
        is_host = F.col("is_host")
        is_guest = F.col("is_guest")
        return self._grid(
            combined,
            guests=(is_stored & is_host, is_guest),
            hosts=(is_stored & ~is_host, ~is_guest),
        )

    def _within_reach(self, candidates: DataFrame, hosts: DataFrame) -> DataFrame:
        """Filter candidates by an upper bound on their similarity to any set in the host component.

        The bound assumes that the component's smallest set contains every n-gram in the component.
        """
        join_keys = ["block", "host"]
        shingle = F.explode("shingles").alias("shingle")
        matched_hosts = hosts.join(
            _prepare_lookup(candidates.select(*join_keys).distinct()), join_keys
        )
        host_shingles = _prepare_lookup(
            matched_hosts.select(*join_keys, shingle).distinct()
        )
        min_overlap_ratio = self.threshold / (1 + self.threshold)
        return _prepare_lookup(
            candidates.select(
                *join_keys,
                "doc_id",
                (F.col("n_shingles") + F.col("smallest")).alias("both_sizes"),
                shingle,
            )
            .join(host_shingles, [*join_keys, "shingle"])
            .groupBy(*join_keys, "doc_id", "both_sizes")
            .count()
            .filter(
                F.col("count") * min_overlap_ratio.denominator
                >= F.col("both_sizes") * min_overlap_ratio.numerator
            )
            .select(*join_keys, "doc_id")
        )

    def _grid(
        self, members: DataFrame, **join_sides: tuple[Column, Column]
    ) -> DataFrame:
        """Replicate sets across tiles so that each probe-side set is compared with every build-side set in its block.

        Each keyword argument names a join and gives its (build side, probe side) filter conditions.
        """
        roles = [
            F.when(
                condition,
                F.struct(
                    F.lit(join_name).alias("probes"),
                    F.lit(is_build_side).alias("is_stored"),
                ),
            )
            for join_name, conditions in join_sides.items()
            for is_build_side, condition in zip((True, False), conditions, strict=True)
        ]
        columns = ["block", "doc_id", "label", "weight", "n_shingles", "shingles"]
        with_roles = members.select(
            *columns, F.inline(F.array_compact(F.array(*roles)))
        )
        is_stored = F.col("is_stored")
        shape_aggs = [
            self._tile_count(is_stored).alias("n_rows"),
            self._tile_count(~is_stored).alias("n_columns"),
        ]
        bucket = F.pmod(
            F.xxhash64("doc_id"),
            F.when(is_stored, F.col("n_rows")).otherwise(F.col("n_columns")),
        )
        cell = F.when(is_stored, F.array(bucket, "other")).otherwise(
            F.array("other", bucket)
        )
        shapes = (
            with_roles.groupBy("block", "probes")
            .agg(*shape_aggs)
            .filter(F.least("n_rows", "n_columns") > 0)
        )
        return (
            with_roles.join(_prepare_lookup(shapes), ["block", "probes"])
            .withColumn(
                "other",
                explode_range(
                    F.when(is_stored, F.col("n_columns")).otherwise(F.col("n_rows"))
                ),
            )
            .withColumns(
                {
                    "tile": F.struct("probes", cell.alias("cell")),
                    "is_probing": ~is_stored,
                }
            )
        )

    def _tile_count(self, condition: Column | None = None) -> Column:
        weight = (
            F.col("weight") if condition is None else F.when(condition, F.col("weight"))
        )
        return F.ceil(
            F.greatest(
                F.count(weight) / self.tile_sets, F.sum(weight) / self.tile_shingles
            )
        )

    def _merge_in_tiles(self, tiles: DataFrame) -> DataFrame:
        return connected_components(
            _map_tiles(tiles, self._merge_in_tile, "label long, merged_into long")
        )

    def _merge_in_tile(self, tile: pa.Table) -> Columns:
        sets, build_rows, probe_rows, labels = _unpack_tile(tile)
        merged = merge_similar(sets, build_rows, probe_rows, labels, self.threshold)
        return labels[merged != labels], merged[merged != labels]

    def _pair_in_tile(self, tile: pa.Table) -> Columns:
        sets, build_rows, probe_rows, ids = _unpack_tile(tile)
        min_ids, max_ids, similarities = [], [], []
        for row, matches, overlaps in similar_sets(
            sets, build_rows, probe_rows, ids, self.threshold
        ):
            min_ids.extend(np.minimum(ids[row], ids[matches]))
            max_ids.extend(np.maximum(ids[row], ids[matches]))
            similarities.extend(
                overlaps / (sets.sizes[row] + sets.sizes[matches] - overlaps)
            )
        return min_ids, max_ids, similarities


def _prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table and broadcast it if small; larger tables fall back to a shuffle join."""
    df = materialize(df)
    return broadcast_if_small(df, df.count())


def _map_tiles(
    tiles: DataFrame, join_fn: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    rows = tiles.select(
        "block", "tile", "label", "n_shingles", "shingles", "is_stored", "is_probing"
    )
    return map_groups(rows, ["block", "tile"], join_fn, schema)


def _unpack_tile(
    tile: pa.Table,
) -> tuple[OrderedSets, np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's sets, build-side row indices, probe-side row indices and labels."""
    build_rows, probe_rows = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("is_stored", "is_probing")
    )
    sets = OrderedSets(
        *from_list_array(tile["shingles"]), tile["n_shingles"].to_numpy()
    )
    return sets, build_rows, probe_rows, tile["label"].to_numpy()


def _ceil_size_fraction(fraction: Fraction) -> Column:
    """Compute ``ceil(n_shingles * fraction)`` using exact integer arithmetic."""
    return F.expr(
        f"(n_shingles * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator}"
    )


def _deduplicate_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct sets, keyed by their smallest id, and a mapping from each document to that canonical id."""
    # A set with unshared n-grams cannot have a duplicate. All other sets are compared by a 128-bit fingerprint.
    unique_id = F.when(F.size("shared") < F.col("n_shingles"), F.col("doc_id"))
    fingerprint = F.struct(
        F.xxhash64("shared").alias("a"),
        F.xxhash64(F.lit(1), "shared").alias("b"),
        unique_id.alias("c"),
    )
    hashed = materialize(sets.select("doc_id", fingerprint.alias("content")))
    canonical_ids = materialize(
        with_group_aggregates(
            hashed, ["content"], F.min("doc_id").alias("first")
        ).select("doc_id", "first")
    )
    representatives = canonical_ids.filter(F.col("doc_id") == F.col("first"))
    return (
        materialize(
            sets.join(representatives.hint("shuffle_hash"), "doc_id", "left_semi")
        ),
        canonical_ids,
    )


def _order_shingles_by_frequency(sets: DataFrame) -> DataFrame:
    """Encode each set's ``shingles`` as global sort keys, rarest first, dropping those found in only one set."""
    postings = sets.select("doc_id", "n_shingles", F.explode("shared").alias("shingle"))
    sort_key = F.shiftleft(F.floor(F.log2("n")), _HASH_BITS) + F.shiftrightunsigned(
        "shingle", 64 - _HASH_BITS
    )
    return materialize(
        with_group_aggregates(
            postings, ["shingle"], F.count("*").alias("n"), having=F.col("n") > 1
        )
        .groupBy("doc_id", "n_shingles")
        .agg(F.sort_array(F.collect_list(sort_key)).alias("shingles"))
    )


def _assign_overlapping_tiles(members: DataFrame) -> DataFrame:
    """Hash each set to up to two tiles of its block, so that near-duplicate clusters are connected across tiles."""
    tiles = [
        F.pmod(F.xxhash64(F.lit(seed), "block", "doc_id"), "n_tiles")
        for seed in range(2)
    ]
    return members.withColumns(
        {
            "tile": F.explode(F.array_distinct(F.array(*tiles))),
            "is_probing": F.lit(True),
        }
    )
