"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlens.sources.store import checkpointed

#: Edges that one task joins up at most, about.
TASK_EDGES = 2_000_000


def least_members(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the edges ``a``-``b``, and the least node of its component."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    parent = np.arange(len(nodes))
    while len(a):
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        apart = low != high
        if not apart.any():
            break
        a, b = a[apart], b[apart]
        np.minimum.at(parent, high[apart], low[apart])
        while True:
            above = parent[parent]
            if (above == parent).all():
                break
            parent = above
    return nodes, nodes[parent]


def _join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges of one task, replaced by an edge from every node to the least it is connected with."""
    parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
    if parts:
        node, least = least_members(*(np.concatenate(x) for x in zip(*parts)))
        moved = node != least
        yield pa.record_batch([node[moved], least[moved]], names=["a", "b"])


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of every node to the least of them, the node included.

    ``large`` does so for the neighbours above the node, otherwise for the others and the node.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if large else both.where("b < a")
    least = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    joined = near.join(least, "a")
    if large:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a <> b").distinct()


def components(edges: DataFrame, max_rounds: int = 50, task_edges: int = TASK_EDGES) -> DataFrame:
    """The least node of the component of every node: ``node``, ``component``.

    ``edges`` has long columns ``a`` and ``b``; loops, repeats and NULLs are ignored. In each round every task
    joins up the edges it holds, and the stars that this leaves are linked across tasks by two joins, in
    which no task holds the neighbours of a node together. Rounds end when nothing changes, or when one task
    has held all edges.
    """
    edges = checkpointed(edges.select("a", "b").where("a <> b"))
    before = None
    for _ in range(max_rounds):
        tasks = -(-edges.count() // task_edges)
        edges = checkpointed(edges.coalesce(max(tasks, 1)).mapInArrow(_join_up, "a long, b long"))
        if tasks > 1:
            edges = checkpointed(_star(_star(edges, large=True), large=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first() if tasks > 1 else before
        if now == before:
            members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return members.unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
