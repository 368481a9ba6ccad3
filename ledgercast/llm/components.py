"""Local (single-task) and distributed connected components of an undirected graph."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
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

from ledgercast.llm.corpus import lookup, stored


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given the edges from ``src`` to ``dst``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its connected component.

    Root nodes have no row of their own. In each iteration, a node takes its smallest neighbour as its parent and then
    shortcuts to its grandparent, and all other edges are rewired to their endpoints' parents (Liu and Tarjan, 2019).
    In practice this converges to a star forest in a logarithmic number of iterations. Joins are salted to avoid skew
    from high-degree nodes, and each iteration is checkpointed to shared storage.
    """
    edges = stored(_orient_edges(edges, *map(col, edges.columns)), "links")
    while not _is_star_forest(edges):
        parents = edges.groupBy("high").agg(F.min("low"))
        joined_df = lookup(
            edges, parents.toDF("high", "high_parent"), "high", spread_by="low"
        )
        joined_df = lookup(
            joined_df,
            parents.toDF("low", "low_parent"),
            "low",
            spread_by="high",
            how="left",
        )
        new_src = when(col("low") == col("high_parent"), col("high")).otherwise(
            col("high_parent")
        )
        edges = stored(
            _orient_edges(joined_df, new_src, coalesce("low_parent", "low")), "links"
        )
    return edges.toDF("node", "root")


def _orient_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return df.filter(src != dst).select(*endpoints).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), count("*").alias("degree")
    )
    return degrees.filter("end = 0 AND degree > 1").isEmpty()
