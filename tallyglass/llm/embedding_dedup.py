"""Near-duplicate embedding detection using an exact epsilon grid order join (Böhm et al., SIGMOD 2001).

For unit vectors, a cosine similarity threshold is equivalent to a maximum distance epsilon. Vectors are sorted by
their cell in a grid of that width over the leading principal components, so each interval of the sorted sequence
covers a small region. The sequence is then self-joined recursively: an interval pair is pruned if its distance
bounds rule out any match, counted in bulk if they guarantee that all vectors match, and split otherwise. Spark
recurses down to block pairs using only the intervals' hulls, and ``interval_join`` continues within each task.

Blocks are partitioned by position, so a skewed cell is spread over as many tasks as needed. Exact duplicates are
merged right after the sort and tight clusters of near-duplicates match in bulk, so neither has quadratic cost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.arrays import group_by, to_list_array
from tallyglass.llm.components import connected_components, replace_with_root
from tallyglass.llm.interval_join import (
    HULL_COLUMNS,
    BlockJoin,
    ScaledVectors,
    Hulls,
    cosine_to_distance,
)
from tallyglass.llm.tables import with_group_aggregates, materialize_parquet
from tallyglass.llm.vectors import scatter_with_nulls
from tallyglass.operators.joins import SHORT_TEXT_BYTES, broadcast_if_small
from tallyglass.session import create_local_df, materialize
from tallyglass.tasks import (
    Columns,
    map_groups,
    map_partitions,
    map_slices,
    sum_arrays,
    with_computed_columns,
)

# Number of subintervals per interval at each level of the Spark-side recursion.
_FAN_OUT = 16
# Subdivision levels (halves, quarters, eighths) used to order vectors within a cell.
_REFINEMENTS = 3
# Number of low bits of a monotonically increasing id that hold the row number within a partition.
_ROW_BITS = 33
_INTERVAL_COLUMNS = f"interval long, hull struct<{HULL_COLUMNS}>"


@dataclass(frozen=True)
class GridOrderJoin:
    """Self-join that links vectors whose double-precision cosine similarity is at least ``threshold``.

    No other setting affects the result. Each task joins two blocks of at most ``block_rows`` vectors and about
    ``block_values`` values each. Intervals of ``leaf_rows`` vectors are compared by brute force.
    """

    threshold: float = 0.9
    n_leading: int = 16
    leaf_rows: int = 256
    block_rows: int = 16_384
    block_values: int = 1 << 21

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError(
                f"the threshold must lie between 0 and 1, not {self.threshold}"
            )

    def components(self, rows: DataFrame) -> DataFrame:
        """Return each row's ``vec_id``, ``n_links`` to other rows, ``component_id`` and ``kept`` flag.

        A component is identified by its smallest id, and rows with that id are kept. Only ``vec_id`` and
        ``embedding`` are read. Vectors that are null, empty, zero or contain a null or non-finite value have
        no links, and short vectors are zero-padded. Ids are only labels: duplicate rows link to each other,
        and a row with a null id links normally but is kept only if every id in its component is null.
        Empty input produces an empty result.
        """
        vectors = rows.select(F.col("vec_id").cast("long"), "embedding")
        grid = _Grid.fit(vectors, self)
        sorted_vectors, n_vectors, invalid_ids = _sort_by_grid_order(vectors, grid)
        matches = materialize(
            reduce(DataFrame.union, self._findings(sorted_vectors, n_vectors, grid))
        )

        # Subtract one to exclude each vector's self-match.
        link_counts = matches.groupBy("position").agg(
            (F.sum("found") - 1).alias("n_links")
        )
        components = connected_components(matches.select("position", "first"))
        with_roots = replace_with_root(
            sorted_vectors.select("position", "ids").join(link_counts, "position"),
            "position",
            components,
        )
        labelled = with_group_aggregates(
            materialize(with_roots),
            ["position"],
            F.min(F.array_min("ids")).alias("component_id"),
        )
        return (
            labelled.select(F.explode("ids").alias("vec_id"), "n_links", "component_id")
            .union(invalid_ids.select("vec_id", F.lit(0), "vec_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
        )

    def _findings(
        self, sorted_vectors: DataFrame, n_vectors: int, grid: _Grid
    ) -> Iterator[DataFrame]:
        """Yield partial results: a ``position``, its match count (``found``) and a connected position (``first``)."""
        spark = sorted_vectors.sparkSession
        block_rows = self._rows_per_block(
            n_vectors, len(grid.axes), spark.sparkContext.defaultParallelism
        )
        blocks = sorted_vectors.selectExpr(
            "position",
            f"position DIV {block_rows} AS interval",
            "bigint(size(ids)) AS weight",
            "embedding",
        )
        spans = [block_rows]
        levels = [
            _merged(map_slices(blocks, "embedding", grid.enclose, _INTERVAL_COLUMNS))
        ]
        while spans[-1] * _FAN_OUT < n_vectors:
            spans.append(spans[-1] * _FAN_OUT)
            levels.append(
                _merged(
                    levels[-1].withColumn(
                        "interval", F.expr(f"`interval` DIV {_FAN_OUT}")
                    )
                )
            )

        pairs = create_local_df(spark, [(0, 0)], "one long, other long")
        for span, hulls in zip(spans[::-1], levels[::-1], strict=True):
            compared = materialize(
                grid.compare_parts(pairs, hulls, math.ceil(n_vectors / span))
            )
            yield _fully_linked_results(
                compared.filter("all_link"), span, block_rows, n_vectors
            )
            pairs = compared.filter("NOT all_link").select("one", "other")

        required_blocks = pairs.withColumn(
            "interval", F.explode(F.array_distinct(F.array("one", "other")))
        )
        tiles = blocks.join(
            broadcast_if_small(required_blocks, math.ceil(n_vectors / block_rows) ** 2),
            "interval",
        )
        schema = "position long, found long, first long"
        yield map_groups(
            tiles,
            ["one", "other"],
            lambda tile: grid.join_blocks(tile, block_rows),
            schema,
        )

    def _rows_per_block(self, n_vectors: int, dimension: int, n_cores: int) -> int:
        """Return the largest allowed block size that keeps all cores busy, as larger blocks need less replication."""
        max_rows = min(
            self.block_rows,
            self.block_values // dimension,
            n_vectors // math.isqrt(2 * n_cores),
        )
        return self.leaf_rows << max(0, (max_rows // self.leaf_rows).bit_length() - 1)


@dataclass(frozen=True)
class _Grid:
    """Grid parameters sent to each task. The columns of ``axes`` are the leading principal components."""

    settings: GridOrderJoin
    axes: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, settings: GridOrderJoin) -> _Grid:
        dimension = vectors.agg(F.max(F.array_size("embedding"))).first()[0] or 1

        def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
            unit_vectors = ScaledVectors.of(batch["embedding"], dimension).units()
            augmented = np.column_stack([unit_vectors, np.ones(len(unit_vectors))])
            return augmented.T @ augmented

        sums = sum_arrays(
            vectors.select("embedding"),
            "embedding",
            compute_moments,
            [dimension + 1] * 2,
        )
        scatter = sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) / max(
            sums[-1, -1], 1
        )
        return cls(
            settings,
            np.linalg.eigh(scatter)[1][:, ::-1][:, : settings.n_leading].copy(),
        )

    def cells(self, embeddings: pa.Array) -> Columns:
        """Encode each vector's cell with one byte per leading dimension, so that keys sort in grid order."""
        vectors = self._directions(embeddings)
        # Round so that near-zero coordinates fall in the same cell on every machine.
        coords = (
            np.round(vectors.units() @ self.axes, 9)
            / max(cosine_to_distance(self.settings.threshold), 1 / 127)
            + 128
        )
        subcell_bits = [
            np.packbits(coords * 2**depth % 2 >= 1, axis=1)
            for depth in range(1, _REFINEMENTS + 1)
        ]
        keys = np.column_stack([coords.astype(np.uint8), *subcell_bits])
        return [
            scatter_with_nulls(
                pa.array(map(bytes, keys), pa.binary()), vectors.is_usable
            )
        ]

    def merge_copies(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Collapse each run of duplicate vectors into one row, and all invalid vectors into one null-embedding row."""
        vectors = self._directions(batch["embedding"])
        valid = batch.filter(vectors.is_usable)
        invalid = batch.filter(~vectors.is_usable)
        if len(valid):
            starts = np.flatnonzero(
                np.append(True, np.diff(vectors.scaled, axis=0).any(axis=1))
            )
            yield to_list_array(valid["vec_id"], np.append(starts, len(valid))), valid[
                "embedding"
            ].take(starts)
        if len(invalid):
            yield to_list_array(invalid["vec_id"], [0, len(invalid)]), [None]

    def enclose(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        intervals, order, bounds = group_by(batch["interval"].to_numpy())
        points = Hulls.of_points(
            self._directions(batch["embedding"]).units(),
            batch["weight"].to_numpy(),
            self.axes,
        )
        yield intervals, points[order].merged(bounds[:-1]).to_arrow()

    def compare_parts(
        self, pairs: DataFrame, hulls: DataFrame, n_hulls: int
    ) -> DataFrame:
        """Split both intervals of each pair and prune the subinterval pairs that are too far apart to match."""

        def prune_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in filter(len, batches):
                left, right = (
                    Hulls.from_arrow(batch[f"{side}_hull"]) for side in ("one", "other")
                )
                all_link, is_undecided = left.compare(right, self.settings.threshold)
                columns = (
                    batch["one"].to_numpy(),
                    batch["other"].to_numpy(),
                    left.weight,
                    right.weight,
                    all_link,
                )
                yield [column[all_link | is_undecided] for column in columns]

        hull_bytes = 8 * (len(self.axes) + 2 * self.settings.n_leading)
        for side in ("one", "other"):
            pairs = pairs.withColumn(side, F.explode(_parts(F.col(side), _FAN_OUT)))
        pairs = pairs.filter("one <= other").repartition("one", "other")
        for side in ("one", "other"):
            side_hulls = broadcast_if_small(
                hulls.toDF(side, f"{side}_hull"),
                n_hulls * hull_bytes // SHORT_TEXT_BYTES,
            )
            pairs = pairs.join(side_hulls, side)
        return map_partitions(
            pairs,
            prune_pairs,
            "one long, other long, one_weight long, other_weight long, all_link boolean",
        )

    def join_blocks(self, tile: pa.Table, block_rows: int) -> Columns:
        tile = tile.sort_by("position")
        join = BlockJoin(
            self._directions(tile["embedding"]),
            tile["weight"].to_numpy(),
            self.settings.threshold,
        )
        match_counts, roots = join.run(self.axes, self.settings.leaf_rows, block_rows)
        positions = tile["position"].to_numpy()
        return (
            positions[match_counts > 0],
            match_counts[match_counts > 0],
            positions[roots[match_counts > 0]],
        )

    def _directions(self, embeddings: pa.Array | pa.ChunkedArray) -> ScaledVectors:
        return ScaledVectors.of(embeddings, len(self.axes))


def _sort_by_grid_order(
    vectors: DataFrame, grid: _Grid
) -> tuple[DataFrame, int, DataFrame]:
    """Return the sorted vectors (``position``, ``ids``, ``embedding``), their count and the ids of invalid rows."""
    sort_keys = F.asc_nulls_last("cell"), "digest", "vec_id"
    keyed = with_computed_columns(
        vectors, F.col("embedding"), grid.cells, "cell binary"
    )
    keyed = keyed.withColumn("digest", F.xxhash64("embedding"))
    ordered = keyed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = f"ids array<long>, embedding {vectors.schema['embedding'].dataType.simpleString()}"
    deduplicated = map_slices(
        ordered.select(*vectors.columns), "embedding", grid.merge_copies, schema
    )
    materialized = materialize_parquet(
        deduplicated.withColumn("turn", F.monotonically_increasing_id())
    )

    valid = materialized.filter("embedding IS NOT NULL").withColumn(
        "part", F.shiftright("turn", _ROW_BITS)
    )
    sizes = dict(sorted(valid.groupBy("part").count().collect()))
    offsets = [
        (partition, start - (partition << _ROW_BITS))
        for partition, start in zip(sizes, accumulate([0, *sizes.values()]))
    ]
    offsets_df = broadcast_if_small(
        create_local_df(vectors.sparkSession, offsets, "part long, shift long"),
        len(offsets),
    )
    sorted_vectors = valid.join(offsets_df, "part").selectExpr(
        "turn + shift AS position", "ids", "embedding"
    )
    return (
        sorted_vectors,
        sum(sizes.values()),
        materialized.filter("embedding IS NULL").select(
            F.explode("ids").alias("vec_id")
        ),
    )


def _merged(partial_hulls: DataFrame) -> DataFrame:
    """Merge partial hulls into one hull per interval."""

    def merge(group: pa.Table) -> Columns:
        hull = Hulls.from_arrow(group["hull"].combine_chunks()).merged(np.array([0]))
        return [group["interval"][0].as_py()], hull.to_arrow()

    return materialize(
        map_groups(partial_hulls, ["interval"], merge, _INTERVAL_COLUMNS)
    )


def _fully_linked_results(
    pairs: DataFrame, span: int, block_rows: int, n_vectors: int
) -> DataFrame:
    """Build the join results for interval pairs in which all vector pairs match, without reading the vectors."""
    counts_expr = "stack(2, one, other_weight, other, if(one = other, 0, one_weight)) AS (number, found)"
    members = (
        pairs.selectExpr(counts_expr)
        .groupBy("number")
        .agg(F.sum("found").alias("found"))
        .withColumn("block", F.explode(_parts(F.col("number"), span // block_rows)))
        .filter(F.col("block") * block_rows < n_vectors)
        .repartition("block")
        .select(
            F.explode(_parts(F.col("block"), block_rows)).alias("position"),
            "found",
            "number",
        )
        .filter(F.col("position") < n_vectors)
    )
    interval_edges = pairs.select(F.col("other") * span, F.lit(0), "one")
    return members.union(interval_edges).select(
        "position", "found", (F.col("number") * span).alias("first")
    )


def _parts(parent_idx: Column, n_parts: int) -> Column:
    return F.sequence(parent_idx * n_parts, (parent_idx + 1) * n_parts - 1)
