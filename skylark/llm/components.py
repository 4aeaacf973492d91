"""Connected components of a link table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylark.llm.storage import saved

# Links that a task joins up at once.
JOINED_LINKS = 1 << 20


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the smallest one it can reach; they connect what the links (a, b) do."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while (apart := root[x] != root[y]).any():
        x, y = x[apart], y[apart]
        np.minimum.at(root, np.maximum(root[x], root[y]), np.minimum(root[x], root[y]))
        while (root[root] != root).any():
            root = root[root]
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[moved], nodes[root[moved]]


def _joined_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of one task as stars, so that links within it need no further rounds."""
    def out(links: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b = (np.concatenate([x.column(c).to_numpy() for x in links]) for c in ("a", "b"))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in _stars(a, b)], ["a", "b"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(x.num_rows for x in waiting) >= JOINED_LINKS:
            waiting = [out(waiting)]
            if waiting[0].num_rows > JOINED_LINKS // 2:
                yield waiting.pop()
    if waiting:
        yield out(waiting)


def rooted(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each node of ``links`` (a, b) can reach, itself included.

    Tasks first join up the links they hold. Each round then hangs every node
    below the parent of its parent and links its other parents to the smallest
    one, so chains shorten by half or more. All steps are joins and
    aggregations that combine before they shuffle, so one node may have any
    number of links.
    """
    pairs = links.select("a", "b")
    while True:
        pairs = saved(pairs.mapInArrow(_joined_up, "a long, b long"), "links")
        # A root stands for itself, so a node with two values here has two parents, or has one and is one.
        found = (pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
                 .unionByName(pairs.select(F.col("b").alias("node"), F.col("b").alias("root")))
                 .groupBy("node").agg(F.min("root").alias("root"), F.max("root").alias("other")))
        if not found.agg(F.max(F.col("root") < F.col("other"))).first()[0]:
            return found.select("node", "root")
        parents = pairs.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("above"))
        pairs = pairs.join(parents, "b", "left").select("a", F.coalesce("above", "b").alias("b"))
        pairs = (pairs.join(pairs.groupBy("a").agg(F.min("b").alias("low")), "a")
                 .select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a != b"))


def connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The smallest ``label`` that each node can reach.

    ``nodes``: node, label. ``links``: a, b, between nodes. Nodes without links
    keep their own label.
    """
    labelled = nodes.join(rooted(links), "node", "left").select("node", "label", F.coalesce("root", "node").alias("root"))
    least = labelled.groupBy("root").agg(F.min("label").alias("least"))
    return labelled.join(least, "root").select("node", F.col("least").alias("label"))
