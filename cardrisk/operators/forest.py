"""Random forest whose trees are grown by sending rows to their nodes.

Features are cut into at most ``maxBins`` bins, so a training row is a few bytes.
While a node has many rows, all tasks count its classes by bin and only the
counts are sent; one pass splits every such node of every tree.  As soon as a
node is small, its rows meet in one task, which grows all that lies below.  A
row is thus sent once for each tree, however deep the trees are.

The nodes are written in the layout in which Spark saves such models, so the
result can be loaded as an ordinary ``RandomForestClassificationModel``.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.scratch import Scratch
from cardrisk.operators.saved_forest import SavedForest

#: Rows up to which a node is grown in one task, and nodes of a tree that may have more.
LOCAL_ROWS, OPEN_NODES = 500_000, 200
#: Rows from which a node is counted by itself, as that is faster than counting many nodes at once.
MANY_ROWS = 64
#: Counts that are held at once while small nodes are split.
COUNTS = 1 << 18

#: How often a row is drawn, for each of 65,536 equally likely numbers: Poisson with mean 1.
_DRAWS = np.searchsorted(np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 10)])), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)

NODES = "tree int, root int, id int, feature int, threshold double, gain double, left int, right int, n_0 long, n_1 long"


@dataclass(frozen=True)
class Growth:
    """What all tasks know: settings, the weight of each class and the upper ends of each feature's bins."""

    seed: int
    trees: int
    tried: int
    leaf_rows: int
    weights: tuple[float, float]
    ends: list[np.ndarray]

    @property
    def bins(self) -> int:
        return max(map(len, self.ends)) + 1

    @property
    def packs(self) -> bool:
        """Whether the numbers of a row that is sent take six bits each."""
        return self.bins <= 64

    @property
    def width(self) -> int:
        """Numbers in a row that is sent: its bins and, as the last one, its draws and label."""
        return -(-(len(self.ends) + 1) // 4) * 4

    def draws(self, tree: int, block: int, rows: int) -> np.ndarray:
        return _DRAWS.take(np.random.default_rng([self.seed, tree, block]).integers(0, 1 << 16, rows, dtype=np.uint16))

    def count(self, bins: np.ndarray, label: np.ndarray, times: np.ndarray, node: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Rows by node, tried feature, bin and class; ``features`` has a row for each node, and rows are sorted by node."""
        nodes, tried = features.shape
        ends = np.searchsorted(node, np.arange(nodes + 1))
        many = np.diff(ends) >= MANY_ROWS
        if many.any():
            counts = np.zeros((nodes, tried, self.bins, 2))
            for k in np.flatnonzero(many):
                rows = slice(ends[k], ends[k + 1])
                weight = times[rows].astype(float)
                for j, f in enumerate(features[k]):
                    at = np.left_shift(bins[rows, f], 1, dtype=np.intp)
                    at += label[rows]
                    counts[k, j] = np.bincount(at, weight, 2 * self.bins).reshape(self.bins, 2)
            rest = np.flatnonzero(~many[node])
            if len(rest):
                few, place = np.flatnonzero(~many), np.cumsum(~many) - 1
                counts[few] = self.count(bins[rest], label[rest], times[rest], place[node[rest]], features[few])
            return counts
        at = bins.ravel()[np.arange(0, bins.size, bins.shape[1])[:, None] + features[node]].astype(np.int64)
        at += ((np.arange(nodes * tried) * self.bins).reshape(nodes, tried))[node]
        at *= 2
        at += label[:, None]
        counts = np.bincount(at.ravel(), np.repeat(times, tried), nodes * tried * self.bins * 2)
        return counts.reshape(nodes, tried, self.bins, 2)

    def add_counts(self, sums: np.ndarray, bins: np.ndarray, label: np.ndarray, times: np.ndarray, reached: list[tuple[int, np.ndarray]], features: np.ndarray) -> None:
        """Add the counts of the rows that ``reached`` each node; ``bins`` has a row for each feature."""
        few = [(k, rows) for k, rows in reached if len(rows) < MANY_ROWS]
        for k, rows in reached:
            if len(rows) >= MANY_ROWS:
                weight, of = times.take(rows).astype(float), label.take(rows)
                for j, f in enumerate(features[k]):
                    sums[k, j] += np.bincount(2 * bins[f].take(rows).astype(np.intp) + of, weight, 2 * self.bins).reshape(self.bins, 2).astype(np.int32)
        if few:
            at, node = np.concatenate([rows for _, rows in few]), np.repeat(np.arange(len(few)), [len(rows) for _, rows in few])
            which = [k for k, _ in few]
            sums[which] += self.count(bins[:, at].T, label[at], times[at], node, features[which]).astype(np.int32)

    def split(self, counts: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Feature, last bin on the left, Gini gain and class counts on the left of each node's best split; feature -1: none."""
        left = counts.cumsum(axis=2)
        every = left[:, :1, -1:]
        right = every - left
        fits = np.minimum(left.sum(axis=3), right.sum(axis=3)) >= self.leaf_rows
        mixed = sum(self._mixed(side) for side in (left, right))
        mixed[~fits] = np.inf
        mixed = mixed.reshape(len(counts), -1)
        best, each = mixed.argmin(axis=1), np.arange(len(counts))
        tried, cut = np.divmod(best, self.bins)
        found = np.isfinite(mixed[each, best])
        every = every[:, 0, 0]
        gain = 2 * (self._mixed(every) - np.where(found, mixed[each, best], 0)) / np.maximum(every @ np.array(self.weights), 1e-300)
        return np.where(found, features[each, tried], -1), cut, gain, left[each, tried, cut]

    def _mixed(self, n: np.ndarray) -> np.ndarray:
        """Half the weight times Gini impurity."""
        a, b = n[..., 0] * self.weights[0], n[..., 1] * self.weights[1]
        return a * b / np.maximum(a + b, 1e-300)


@dataclass
class Top:
    """The upper nodes of one tree.  ``open`` are those whose rows are still counted by all tasks, with the number of earlier tries."""

    open: dict[int, int]
    feature: list[int] = field(default_factory=lambda: [-1])
    cut: list[int] = field(default_factory=lambda: [0])
    left: list[int] = field(default_factory=lambda: [-1])
    gain: list[float] = field(default_factory=lambda: [-1.0])
    rows: list[tuple[int, int]] = field(default_factory=lambda: [(0, 0)])
    small: set[int] = field(default_factory=set)

    def tries(self, how: Growth, tree: int) -> np.ndarray:
        """The features that each open node tries next; over several tries, all of them."""
        out = []
        for node, tried in self.open.items():
            order = np.random.default_rng([how.seed, tree, node, 1]).permutation(len(how.ends))
            out.append(np.take(order, np.arange(how.tried) + tried * how.tried, mode="wrap"))
        return np.array(out)

    def reach(self, goals: Collection[int], bins: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Those of ``rows`` that reach each of the nodes ``goals``, in their order; ``bins`` has a row for each feature.

        Rows on their way to other nodes are left behind as soon as possible.
        """
        leads = np.zeros(len(self.left), bool)
        leads[list(goals)] = True
        for node in range(len(leads) - 1, -1, -1):  # children come after their parents
            if self.left[node] >= 0:
                leads[node] = leads[self.left[node]] or leads[self.left[node] + 1]
        ahead = [(0, rows)] if leads[0] else []
        while ahead:
            node, rows = ahead.pop()
            left = self.left[node]
            if left < 0:
                yield node, rows
                continue
            right = bins[self.feature[node]].take(rows) > self.cut[node]
            for child, side in ((left, ~right), (left + 1, right)):
                if leads[child] and side.any():
                    ahead.append((child, rows[side]))

    def divide(self, how: Growth, found: dict[int, tuple], local_rows: float) -> None:
        """Split the open nodes as ``found``, and open those children that have many rows."""
        before, self.open = self.open, {}
        for node, tried in before.items():
            feature, cut, gain, left, every = found[node]
            self.rows[node] = every
            if feature < 0:
                if (tried + 1) * how.tried < len(how.ends):
                    self.open[node] = tried + 1
                continue
            self.feature[node], self.cut[node], self.gain[node], self.left[node] = feature, cut, gain, len(self.left)
            for rows in (left, (every[0] - left[0], every[1] - left[1])):
                child = len(self.left)
                for of, value in ((self.feature, -1), (self.cut, 0), (self.left, -1), (self.gain, -1.0), (self.rows, rows)):
                    of.append(value)
                if min(rows) > 0 and sum(rows) > local_rows:
                    self.open[child] = 0
                elif min(rows) > 0:
                    self.small.add(child)


def _blocks(ends: list[np.ndarray]):
    """Each batch of rows as one row: its number, labels and bins."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for no, batch in enumerate(b for b in batches if len(b)):
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            bins = np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(ends)], axis=1).astype(np.uint8)
            label = batch.column("label").to_numpy().astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"block": [first + no], "n": [len(batch)], "label": [label.tobytes()], "bins": [bins.tobytes()]})

    return run


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            label = np.frombuffer(row["label"], np.uint8)
            yield row["block"], label, np.frombuffer(row["bins"], np.uint8).reshape(len(label), -1)


def _count_open(how: Growth, tops: list[Top]):
    """Class counts of all open nodes over the rows of one task, a row for each tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries = {t: top.tries(how, t) for t, top in enumerate(tops) if top.open}
        places = {t: {node: k for k, node in enumerate(tops[t].open)} for t in tries}
        sums = {t: np.zeros((*features.shape, how.bins, 2), np.int32) for t, features in tries.items()}
        for block, label, bins in _read(batches):
            columns = np.ascontiguousarray(bins.T)
            for t, features in tries.items():
                times = how.draws(t, block, len(label))
                reached = [(places[t][node], rows) for node, rows in tops[t].reach(tops[t].open, columns, np.flatnonzero(times))]
                how.add_counts(sums[t], columns, label, times, reached, features)
        for t, counts in sums.items():
            yield pa.RecordBatch.from_pydict({"tree": pa.array([t], pa.int32()), "counts": [counts.tobytes()]})

    return run


def _split_open(how: Growth, tops: list[Top]):
    """The best split of each open node of one tree."""

    def run(rows: pa.Table) -> pa.Table:
        t = rows["tree"][0].as_py()
        features = tops[t].tries(how, t)
        counts = np.zeros((*features.shape, how.bins, 2))
        for part in rows["counts"]:
            counts += np.frombuffer(part.as_buffer(), np.int32).reshape(counts.shape)
        feature, cut, gain, left = how.split(counts, features)
        every = counts[:, 0].sum(axis=1)
        columns = {"tree": np.full(len(cut), t, np.int32), "node": np.array(list(tops[t].open), np.int32), "feature": feature.astype(np.int32), "cut": cut.astype(np.int32), "gain": gain}
        return pa.table(columns | {f"{side}_{k}": n[:, k].astype(np.int64) for side, n in (("left", left), ("all", every)) for k in (0, 1)})

    return run


def pack(values: np.ndarray) -> np.ndarray:
    """Numbers below 64, four in three bytes; each row has a multiple of four."""
    a, b, c, d = np.moveaxis(values.reshape(len(values), -1, 4), 2, 0)
    return np.stack([a << 2 | b >> 4, b << 4 | c >> 2, c << 6 | d], axis=2).reshape(len(values), -1)


def unpack(packed: np.ndarray) -> np.ndarray:
    a, b, c = np.moveaxis(packed.reshape(len(packed), -1, 3), 2, 0)
    return np.stack([a >> 2, (a & 3) << 4 | b >> 4, (b & 15) << 2 | c >> 6, c & 63], axis=2).reshape(len(packed), -1)


def _send_small(how: Growth, tops: list[Top]):
    """The drawn rows of each block in each small node: bins, then twice the number of draws plus the label; packed if bins are few."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, label, bins in _read(batches):
            columns, rows = np.ascontiguousarray(bins.T), np.zeros((len(bins), how.width), np.uint8)
            rows[:, : bins.shape[1]] = bins
            rows = pack(rows) if how.packs else rows
            last = rows[:, -1].copy()
            for t, top in enumerate(tops):
                times = how.draws(t, block, len(label))
                rows[:, -1] = last | 2 * times + label
                parts = {root: rows.take(at, axis=0).tobytes() for root, at in top.reach(top.small, columns, np.flatnonzero(times)) if len(at)}
                if parts:
                    yield pa.RecordBatch.from_pydict({"tree": pa.array([t] * len(parts), pa.int32()), "root": pa.array(parts, pa.int32()), "rows": list(parts.values())})

    return run


def _grow(how: Growth):
    """All nodes below (and with) one small node, level by level."""

    def run(table: pa.Table) -> pa.Table:
        tree, root = table["tree"][0].as_py(), table["root"][0].as_py()
        rows = np.concatenate([np.frombuffer(r.as_buffer(), np.uint8) for r in table["rows"]])
        rows = unpack(rows.reshape(-1, how.width // 4 * 3)) if how.packs else rows.reshape(-1, how.width)
        bins, label, times = rows[:, : len(how.ends)], rows[:, -1] & 1, rows[:, -1] >> 1
        rng = np.random.default_rng([how.seed, tree, root, 2])
        node, size, first, levels = np.zeros(len(rows), np.int64), 1, 0, []
        while size:
            n = np.bincount(2 * node + label, times, 2 * size).reshape(size, 2)
            feature, cut, gain = np.full(size, -1), np.zeros(size, np.int64), np.full(size, -1.0)
            mixed = np.flatnonzero((n.min(axis=1) > 0) & (n.sum(axis=1) >= 2 * how.leaf_rows))
            tried = rng.random((len(mixed), len(how.ends))).argsort(axis=1)[:, : how.tried]
            _split_level(how, bins, label, times, node, mixed, tried, feature, cut, gain)
            # Where none of the tried features parts the rows, all are tried.
            rest = mixed[feature[mixed] < 0]
            _split_level(how, bins, label, times, node, rest, np.tile(np.arange(len(how.ends)), (len(rest), 1)), feature, cut, gain)
            parted = feature >= 0
            new = np.cumsum(parted) - 1
            below = int(parted.sum())
            left = np.where(parted, first + size + new, -1)
            levels.append((feature, cut, gain, left, np.where(parted, left + below, -1), n))
            keep = np.flatnonzero(parted[node])
            right = bins[keep, feature[node[keep]]] > cut[node[keep]]
            # Left children come first, so rows stay sorted by node.
            order = np.concatenate([keep[~right], keep[right]])
            node = np.concatenate([new[node[keep[~right]]], new[node[keep[right]]] + below])
            bins, label, times = bins.take(order, axis=0), label[order], times[order]
            first, size = first + size, 2 * below
        feature, cut, gain, left, right, n = (np.concatenate(x) for x in zip(*levels))
        i32 = lambda x: np.asarray(x, np.int32)
        threshold = _thresholds(how.ends, feature, cut)
        return pa.table(
            {"tree": i32([tree] * len(n)), "root": i32([root] * len(n)), "id": i32(np.arange(len(n))), "feature": i32(feature), "threshold": threshold, "gain": gain}
            | {"left": i32(left), "right": i32(right), "n_0": n[:, 0].astype(np.int64), "n_1": n[:, 1].astype(np.int64)}
        )

    return run


def _thresholds(ends: list[np.ndarray], feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
    start = np.cumsum([0, *map(len, ends)])
    return np.where(feature >= 0, np.append(np.concatenate(ends), 0.0)[np.where(feature >= 0, start[feature] + cut, -1)], 0.0)


def _split_level(how, bins, label, times, node, which, features, feature, cut, gain) -> None:
    """Set feature, cut and gain of the nodes ``which``; rows are sorted by node."""
    step = max(1, COUNTS // (features.shape[1] * how.bins * 2))
    for k in range(0, len(which), step):
        some = which[k : k + step]
        a, b = np.searchsorted(node, [some[0], some[-1] + 1])
        place = np.full(some[-1] + 1 - some[0], -1)
        place[some - some[0]] = np.arange(len(some))
        at = place[node[a:b] - some[0]]
        rows = slice(a, b)
        if len(some) < len(place):
            rows = a + np.flatnonzero(at >= 0)
            at = at[at >= 0]
        tried = features[k : k + step]
        feature[some], cut[some], gain[some], _ = how.split(how.count(bins[rows], label[rows], times[rows], at, tried), tried)


@dataclass(frozen=True)
class BinnedRows:
    """Training rows as bins, stored until ``drop``."""

    scratch: Scratch
    how: Growth
    blocks: DataFrame

    def drop(self) -> None:
        self.scratch.drop("blocks")


class RandomForest(RandomForestClassifier):
    """Spark's classifier for two classes (0 and 1) with Gini impurity and square-root feature subsets, grown as above.

    Trees grow until their leaves are pure or as small as allowed, whatever
    ``maxDepth`` says.  Weights must be the same for all rows of a class.
    """

    def _fit(self, dataset: DataFrame) -> RandomForestClassificationModel:
        binned = self.bin_rows(dataset)
        model = self._copyValues(self.grow(binned).load())
        binned.drop()
        return model

    def bin_rows(self, dataset: DataFrame) -> BinnedRows:
        """The training rows as bins, for any number of forests that differ in trees, seed or leaf size."""
        scratch = Scratch(dataset.sparkSession, "binned_rows")
        rows = dataset.select(vector_to_array(self.getFeaturesCol()).alias("x"), F.col(self.getLabelCol()).cast("int").alias("label"), F.col(self.getWeightCol()).alias("weight"))
        rows = scratch.save(rows, "rows")
        how = self._growth(rows)
        blocks = scratch.save(rows.select("x", "label").mapInArrow(_blocks(how.ends), "block long, n long, label binary, bins binary"), "blocks")
        scratch.drop("rows")
        return BinnedRows(scratch, how, blocks)

    def grow(self, binned: BinnedRows) -> SavedForest:
        """The fitted forest as a folder of the run, which needn't fit into the driver as a model does."""
        scratch, blocks = Scratch(binned.scratch.spark, "random_forest"), binned.blocks
        how = replace(binned.how, seed=self.getSeed() % 2**63, trees=self.getNumTrees(), leaf_rows=self.getMinInstancesPerNode())
        total = blocks.agg(F.sum("n")).first()[0]
        local_rows = max(LOCAL_ROWS, total / OPEN_NODES)
        tops = [Top({0: 0}) if total > local_rows else Top({}, small={0}) for _ in range(how.trees)]
        while any(top.open for top in tops):
            counts = blocks.mapInArrow(_count_open(how, tops), "tree int, counts binary")
            splits = counts.groupBy("tree").applyInArrow(_split_open(how, tops), "tree int, node int, feature int, cut int, gain double, left_0 long, left_1 long, all_0 long, all_1 long")
            found = [{} for _ in tops]
            for r in splits.collect():  # at most OPEN_NODES for each tree
                found[r["tree"]][r["node"]] = r["feature"], r["cut"], r["gain"], (r["left_0"], r["left_1"]), (r["all_0"], r["all_1"])
            for top, of in zip(tops, found):
                top.divide(how, of, local_rows)
        sent = blocks.mapInArrow(_send_small(how, tops), "tree int, root int, rows binary")
        grown = scratch.save(sent.groupBy("tree", "root").applyInArrow(_grow(how), NODES), "grown")
        forest = self._saved(scratch, how, _joined(grown, tops, how))
        for name in ("grown", "stumps"):
            scratch.drop(name)
        return forest

    def _growth(self, rows: DataFrame) -> Growth:
        classes = {r["label"]: r for r in rows.groupBy("label").agg(F.min("weight").alias("least"), F.max("weight").alias("most")).collect()}
        if not classes or not set(classes) <= {0, 1} or any(r["least"] != r["most"] for r in classes.values()):
            raise ValueError("the forest needs rows of the classes 0 and 1, with one weight for each class")
        features = len(rows.select("x").first()["x"])
        parts = [k / self.getMaxBins() for k in range(1, self.getMaxBins())]
        ends = rows.agg(*[F.percentile_approx(F.col("x")[f], parts, 2_000).alias(f"f{f}") for f in range(features)]).first()
        weights = tuple(float(classes[k]["most"]) if k in classes else 1.0 for k in (0, 1))
        return Growth(self.getSeed() % 2**63, self.getNumTrees(), int(np.ceil(np.sqrt(features))), self.getMinInstancesPerNode(), weights, [np.unique(e) for e in ends])

    def _saved(self, scratch: Scratch, how: Growth, nodes: DataFrame) -> SavedForest:
        """Save a forest of bare roots, and the same with ``nodes`` in their place."""
        spark, stumps, forest = scratch.spark, f"{scratch.root}/stumps", f"{scratch.root}/forest"
        none = Vectors.dense([0.0] * len(how.ends))
        bare = spark.createDataFrame([(none, k, 1.0) for k in (0, 1)], [self.getFeaturesCol(), self.getLabelCol(), self.getWeightCol()])
        self._copyValues(self._copyValues(RandomForestClassifier()).setMaxDepth(0).fit(bare)).write().save(stumps)
        spark.read.text(f"{stumps}/metadata").coalesce(1).write.text(f"{forest}/metadata")
        spark.read.parquet(f"{stumps}/treesMetadata").write.parquet(f"{forest}/treesMetadata")
        nodes.write.parquet(f"{forest}/data")
        return SavedForest(spark, forest)


def _joined(grown: DataFrame, tops: list[Top], how: Growth) -> DataFrame:
    """The nodes of all trees as Spark saves them: numbered from 0 in each tree, children after their parents."""
    spark = grown.sparkSession
    sizes = {(r["tree"], r["root"]): r["count"] for r in grown.groupBy("tree", "root").count().collect()}  # at most one for each upper node
    upper, starts = [], []
    for t, top in enumerate(tops):
        start = len(top.left)
        threshold = _thresholds(how.ends, np.array(top.feature), np.array(top.cut))
        for k, (a, b) in enumerate(top.rows):
            if (t, k) in sizes:
                starts.append((t, k, start - 1))
                start += sizes[t, k] - 1
            else:
                left = top.left[k]
                upper.append((t, k, k, top.feature[k], float(threshold[k]), float(top.gain[k]), left, left + 1 if left >= 0 else -1, a, b))
    moved = grown.join(F.broadcast(spark.createDataFrame(starts, "tree int, root int, start int")), ["tree", "root"])
    at = lambda c: F.when(F.col(c) > 0, F.col(c) + F.col("start")).otherwise(F.when(F.col(c) == 0, F.col("root")).otherwise(-1)).cast("int").alias(c)
    moved = moved.select("tree", "root", at("id"), "feature", "threshold", "gain", at("left"), at("right"), "n_0", "n_1")
    a, b = (F.col(f"n_{k}") * F.lit(how.weights[k]) for k in (0, 1))
    split = F.struct(
        F.col("feature").alias("featureIndex"),
        F.when(F.col("feature") >= 0, F.array("threshold")).otherwise(F.array().cast("array<double>")).alias("leftCategoriesOrThreshold"),
        F.lit(-1).alias("numCategories"),
    )
    node = F.struct(
        "id",
        (b > a).cast("double").alias("prediction"),
        F.coalesce(F.try_divide(2 * a * b, (a + b) * (a + b)), F.lit(0.0)).alias("impurity"),
        F.array(a, b).alias("impurityStats"),
        (F.col("n_0") + F.col("n_1")).alias("rawCount"),
        "gain",
        F.col("left").alias("leftChild"),
        F.col("right").alias("rightChild"),
        split.alias("split"),
    )
    return moved.unionByName(spark.createDataFrame(upper, NODES)).select(F.col("tree").alias("treeID"), node.alias("nodeData"))
