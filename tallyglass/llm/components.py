"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so a node's adjacency list is never collected in one place. The
edge count never grows, and the number of steps is logarithmic in the component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.llm.tables import with_group_aggregates
from tallyglass.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest id in its component."""
    src, dst = edge_list.columns
    edges = edge_list.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    while True:
        edges = materialize(edges.filter(F.col("node") != F.col("root")).distinct())
        nodes = materialize(_neighbourhood_stats(edges))
        if nodes.filter(
            (F.col("lowest") < F.col("id")) & (F.col("degree") > 1)
        ).isEmpty():
            return edges
        edges = _small_star(materialize(_large_star(edges, nodes)))


def replace_with_root(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each id in ``column`` with the root of its component."""
    roots = components.toDF(column, "root")
    return (
        df.join(roots, column, "left")
        .withColumn(column, F.coalesce("root", column))
        .select(*df.columns)
    )


def _neighbourhood_stats(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(F.explode(F.array("node", "root")).alias("id"), "root")
    return endpoints.groupBy("id").agg(
        F.min("root").alias("lowest"), F.count("*").alias("degree")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id in its neighbourhood, including its own."""
    return edges.join(nodes, F.col("root") == F.col("id")).select(
        "node", F.col("lowest").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    relinked_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    with_min_neighbour = with_group_aggregates(
        edges, ["node"], F.min("root").alias("lowest")
    )
    return with_min_neighbour.select(
        relinked_node.alias("node"), F.col("lowest").alias("root")
    )
