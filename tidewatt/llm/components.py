"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tidewatt.llm.rows import aggregate_for_skew_join
from tidewatt.sources.workspace import Scratch


def connected_components(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-root ``node`` of the undirected edges ``(a, b)`` to its smallest reachable node, as ``component``.

    Both steps preserve the components and never increase the edge count, converging to a star forest in a logarithmic
    number of iterations. Each step is a min aggregation and a join, so no task holds a node's adjacency list.
    Duplicate edges are allowed; self-loops and edges with a null endpoint are ignored.
    """
    oriented_edges = input_edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges = scratch.store(oriented_edges.filter("high > low"))
    while not _is_star_forest(edges):
        edges = scratch.store(_small_star(scratch.store(_large_star(edges))))
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's node. Root and isolated nodes use their own id."""
    joined_df = df.join(
        components.withColumnRenamed("node", node_col), node_col, "left"
    )
    return joined_df.withColumn("component", coalesce("component", node_col))


def union_edges(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge edges ``(a, b)`` into a copy of the task-local union-find ``roots``, using the smallest index as root."""
    roots = roots.copy()
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, "high", F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined_df = edges.join(_min_neighbours(edges), "high")
    return joined_df.select(
        new_high.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter("is_high = 1 AND degree > 1").count() == 0
