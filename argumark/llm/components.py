"""Distributed connected components for graphs that may not fit in a single task.

Alternating large-star and small-star steps (Kiveris et al., 2014, "Connected Components in MapReduce and Beyond")
turn every component into a star rooted at its smallest node, converging in a few steps even for long chains. Each
step computes a per-node minimum with map-side aggregation, then a join whose skew adaptive query execution handles.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from argumark.session import materialize_parquet

# The graph is much smaller than the corpus, so derive the partition count from the edge count, not the session config.
_EDGES_PER_TASK = 500_000

MaterializeFn = Callable[[DataFrame], DataFrame]


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each node that can reach a smaller one. ``input_edges`` has two non-null columns."""
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = materialize_parquet(
        edges.filter(col("node") != col("root")).distinct(), "links"
    )
    n_partitions = max(
        math.ceil(edges.count() / _EDGES_PER_TASK),
        input_edges.sparkSession.sparkContext.defaultParallelism,
    )

    def materialize(df: DataFrame) -> DataFrame:
        return materialize_parquet(df.coalesce(n_partitions), "links")

    while not _is_forest_of_stars(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges, materialize)), materialize)
        )
    return edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame, materialize: MaterializeFn) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = materialize(_get_min_neighbours(edges)).withColumnRenamed(
        "node", "root"
    )
    return edges.join(min_neighbours, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame, materialize: MaterializeFn) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = edges.join(materialize(_get_min_neighbours(edges)), "node")
    return joined.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select("node", lit(True).alias("is_leaf")).union(
        edges.select("root", lit(False))
    )
    violations = (
        endpoints.groupBy("node")
        .agg((bool_or("is_leaf") & (count("*") > 1)).alias("fault"))
        .filter("fault")
    )
    return violations.isEmpty()
