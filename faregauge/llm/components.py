"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregauge.llm.stages import stored

TASK_EDGES = 1 << 17  # edges that are worth a task of their own


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few edges as connect the same nodes: each node with the smallest node it can reach."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    root, (x, y) = np.arange(len(nodes)), ends.reshape(2, -1)
    while len(x):
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
        x, y = root[x], root[y]
        x, y = x[x != y], y[x != y]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The forest of one task's edges, kept small while they arrive."""
    a = b = np.zeros(0, dtype=np.int64)
    waiting, rows = [], 0
    for batch in batches:
        waiting.append((batch.column("a").to_numpy(), batch.column("b").to_numpy()))
        rows += len(batch)
        if rows > max(TASK_EDGES, len(a)):
            a, b = forest(*(np.concatenate(side) for side in zip((a, b), *waiting, strict=True)))
            waiting, rows = [], 0
    a, b = forest(*(np.concatenate(side) for side in zip((a, b), *waiting, strict=True)))
    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _tasks(edges: DataFrame) -> int:
    return max(1, -(-edges.count() // TASK_EDGES))


def _settled(edges: DataFrame) -> bool:
    """Whether every node hangs on one root, which itself hangs on nothing."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up = 1 and down = 1").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); root is the component's smallest node.

    Tasks, only as many as the edges need, reduce their edges to forests.  What no task sees alone is
    joined by large-star and small-star steps: each node's neighbours are tied to its smallest neighbour.
    This is repeated until nothing is left to join, which takes about log(nodes) rounds at most.  Every step
    sums up before it shuffles, and joins that meet a hub with very many edges can be split.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b"))
    edges = stored(edges.distinct(), "edges")
    while True:
        tasks, fewer = None, _tasks(edges)
        while tasks is None or fewer < tasks:  # fewer tasks see more of the graph at once
            tasks = fewer
            edges = stored(edges.coalesce(tasks).mapInArrow(_forests, "a long, b long"), "edges")
            fewer = _tasks(edges)
        if tasks == 1 or _settled(edges):
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m")).select("of", F.least("of", "m").alias("m"))
        large = both.where("b > a").join(least, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m"))
        small = large.join(least, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        edges = stored(small.where("a != b").distinct(), "edges")
