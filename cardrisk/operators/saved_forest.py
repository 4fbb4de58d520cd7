"""Random forests of two classes as Spark saves them, and their scores.

A forest has far more nodes than the objects of a loaded model let a processor
keep at hand.  For scoring, a node is therefore one number, siblings are
neighbours, and features are cut at the forest's own thresholds.  A batch of rows
goes down a tree together, one level at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A node: the place of its left child, then 16 bits each for its feature and the last bin on the left.  A leaf leads to itself.
BITS, LAST = 16, (1 << 16) - 1
#: Levels between two searches for rows that have reached a leaf.
LEVELS = 4


def _pack(ends: list[np.ndarray]):
    """The nodes of one tree as numbers, and the share of class 1 in each."""

    def run(nodes: pa.Table) -> pa.Table:
        column = {c: nodes[c].to_numpy() for c in nodes.column_names}
        order = np.argsort(column["id"])
        left, right, feature, threshold, a, b = (column[c][order].astype(t) for c, t in (("left", int), ("right", int), ("feature", int), ("threshold", float), ("a", float), ("b", float)))
        inner = np.flatnonzero(left >= 0)
        place = np.zeros(len(order), np.int64)
        place[left[inner]] = 2 * np.arange(len(inner)) + 1
        place[right[inner]] = 2 * np.arange(len(inner)) + 2
        numbers = place << 2 * BITS | LAST
        cut = np.zeros(len(order), np.int64)
        for f, end in enumerate(ends):
            of = np.flatnonzero((feature == f) & (left >= 0))
            cut[of] = np.searchsorted(end, threshold[of])
        numbers[inner] = place[left[inner]] << 2 * BITS | feature[inner] << BITS | cut[inner]
        back = np.argsort(place)
        return pa.table({"tree": nodes["tree"].slice(0, 1), "nodes": [numbers[back].tobytes()], "share": [(b / (a + b))[back].tobytes()]})

    return run


def _leaves(nodes: np.ndarray, bins: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The leaf of each row; ``bins`` holds the rows one after another, from ``starts`` on."""
    leaf = np.zeros(len(starts), np.int64)
    at, start, node = np.arange(len(starts)), starts, leaf
    while len(at):
        for _ in range(LEVELS):
            number = nodes.take(node)
            node = (number >> 2 * BITS) + (bins.take(start + (number >> BITS & LAST)) > (number & LAST))
        going = np.flatnonzero(nodes.take(node) & LAST != LAST)
        leaf[at] = node
        at, start, node = at[going], start[going], node[going]
    return leaf


def _score(forest, keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends, trees = forest.value
        for batch in batches:
            x = [batch.column(len(keep) + f).to_numpy(zero_copy_only=False) for f in range(len(ends))]
            bins = np.stack([np.searchsorted(end, v) for end, v in zip(ends, x)], axis=1).astype(np.uint16).ravel()
            starts, total = np.arange(len(batch)) * len(ends), np.zeros(len(batch))
            for nodes, share in trees:
                total += share.take(_leaves(nodes, bins, starts))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(total / len(trees))], names=[*keep, "probability"])

    return run


@dataclass(frozen=True)
class SavedForest:
    """A forest in the folder ``path``, where ``RandomForestClassificationModel.load`` finds it too."""

    spark: SparkSession
    path: str

    def load(self) -> RandomForestClassificationModel:
        return RandomForestClassificationModel.load(self.path)

    def save(self, path: str) -> None:
        """Write the forest to another folder, in place of one that is there."""
        self.spark.read.text(f"{self.path}/metadata").coalesce(1).write.mode("overwrite").text(f"{path}/metadata")
        for part in ("treesMetadata", "data"):
            self.spark.read.parquet(f"{self.path}/{part}").write.mode("overwrite").parquet(f"{path}/{part}")

    def score(self, rows: DataFrame, features: Sequence[str], keep: Sequence[str], name: str) -> DataFrame:
        """The columns ``keep`` of each row, and as ``name`` its mean share of class 1 over the trees."""
        forest = self.spark.sparkContext.broadcast(self._packed(len(features)))
        kept = rows.select(*keep)
        fields = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema], "probability double"])
        inputs = rows.select(*keep, *[F.col(f).cast("double").alias(f"_x{i}") for i, f in enumerate(features)])
        return inputs.mapInArrow(_score(forest, kept.columns), fields).withColumnRenamed("probability", name)

    def _packed(self, features: int) -> tuple[list[np.ndarray], list[tuple[np.ndarray, np.ndarray]]]:
        """The thresholds of each feature, and 16 bytes for each node."""
        n, stats = F.col("nodeData"), F.col("nodeData.impurityStats")
        nodes = self.spark.read.parquet(f"{self.path}/data").select(
            F.col("treeID").alias("tree"), n["id"].alias("id"), n["leftChild"].alias("left"), n["rightChild"].alias("right"),
            n["split"]["featureIndex"].alias("feature"), F.coalesce(F.get(n["split"]["leftCategoriesOrThreshold"], F.lit(0)), F.lit(0.0)).alias("threshold"),
            stats[0].alias("a"), stats[1].alias("b"),
        )
        ends = [[] for _ in range(features)]
        for r in nodes.where("left >= 0").select("feature", "threshold").distinct().collect():  # fewer than the bins of training
            ends[r["feature"]].append(r["threshold"])
        ends = [np.sort(np.array(e, float)) for e in ends]
        packed = nodes.groupBy("tree").applyInArrow(_pack(ends), "tree int, nodes binary, share binary").collect()  # one row for each tree
        return ends, [(np.frombuffer(r["nodes"], np.int64), np.frombuffer(r["share"], float)) for r in packed]
