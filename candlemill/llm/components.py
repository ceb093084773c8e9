"""Connected components of a graph stored as an edge list.

Edges are rewired by alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014). Neither step adds edges, and the number of steps is
polylogarithmic in the size of the largest component, regardless of its diameter.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    when,
)

from candlemill.llm.lookups import join_lookup
from candlemill.sources.scratch import ScratchWorkspace


def connected_components(edges: DataFrame, work: ScratchWorkspace) -> DataFrame:
    """Return each ``node`` with the minimum node of its component as ``root``.

    ``edges`` has two node columns. Duplicate edges, nulls and self-loops are ignored. The result
    is backed by scratch tables in ``work``.
    """
    src, dst = (edges[name] for name in edges.columns)
    directed_edges = edges.where(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
    edges = work.table(directed_edges.distinct())
    n_edges = n_moved = edges.count()
    while n_moved:
        edges = work.table(
            _small_star(work.table(_large_star(edges, n_edges)), n_edges)
        )
        n_edges, n_moved = edges.agg(count("*"), count_if("moved")).first()
    members = edges.select("node", col("parent").alias("root"))
    return members.union(members.select("root", "root").distinct())


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    min_parents = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "least")
    return join_lookup(edges, min_parents, n_edges, "parent", spread="node").select(
        "node",
        coalesce("least", "parent").alias("parent"),
        isnotnull("least").alias("moved"),
    )


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    needs_rewiring = col("parent") != col("least")
    rewired_edges = join_lookup(
        edges, min_parents, n_edges, "node", spread="parent"
    ).select(
        when(needs_rewiring, col("parent")).otherwise(col("node")).alias("node"),
        col("least").alias("parent"),
        (col("moved") | needs_rewiring).alias("moved"),
    )
    return rewired_edges.groupBy("node", "parent").agg(F.max("moved").alias("moved"))


def compute_spanning_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to one per non-root node before the shuffle, preserving components."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (roots_differ := endpoints[0] != endpoints[1]).any():
        endpoints = endpoints[:, roots_differ]
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(compressed := root[root], root):
            root = compressed
        endpoints = root[endpoints]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]
