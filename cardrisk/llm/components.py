"""Connected components of a table of links, by spreading the smallest id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cardrisk.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """(node, component) for every id in ``links`` (a, b); component is the smallest id reachable.

    Each round gives every node the smallest label among its neighbours, then
    the label of its label, so long chains take few rounds.  Labels are
    written each round, which also lets Spark split the joins of large
    components.  Before the first round, each task replaces its links by as few
    that connect the same ids.
    """
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").mapInArrow(_fewest, "a long, b long")
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = scratch.save(both.where("a <> b").distinct(), f"{name}_edges")
    label = scratch.save(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")), f"{name}_0")
    step = 0
    while True:
        step += 1
        near = edges.join(label.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "component")
        least = near.union(label).groupBy("node").agg(F.min("component").alias("component"))
        spread = scratch.save(least, f"{name}_{step}_near")
        of_label = spread.select(F.col("node").alias("component"), F.col("component").alias("further"))
        after = scratch.save(spread.join(of_label, "component").select("node", F.col("further").alias("component")), f"{name}_{step}")
        changed = after.join(label.withColumnRenamed("component", "before"), "node").where("component <> before").limit(1).count()
        scratch.drop(f"{name}_{step}_near")
        if not changed:
            scratch.drop(f"{name}_edges")
            return after
        label = after


def _fewest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``spanning_links`` of all links of a task, a million at a time."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= 1_000_000:
            yield _spanning(held)
            held, rows = [], 0
    if rows:
        yield _spanning(held)


def _spanning(held: list[pa.RecordBatch]) -> pa.RecordBatch:
    links = pa.Table.from_batches(held)
    a, b = spanning_links(links["a"].to_numpy(), links["b"].to_numpy())
    return pa.RecordBatch.from_pydict({"a": a, "b": b})


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as connect what the links (a, b) connect: each node to its group's smallest."""
    nodes, both = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(both, 2)
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, root[side], low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    apart = root != np.arange(len(nodes))
    return nodes[apart], nodes[root[apart]]
