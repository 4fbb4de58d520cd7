"""Document quality by gradient-boosted trees over statistics of the text.

The trees are fitted on histograms of a bounded sample of labelled documents.
All are complete binary trees of one depth, flattened into arrays, so a batch
of documents goes down all of them with a few numpy operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cardrisk.llm.samples import labelled_sample
from cardrisk.llm.tokens import WHITE_SPACE, is_word_byte, slices, text_bytes, words

#: Labelled documents to fit on.
SAMPLE = 20_000
THRESHOLD = 0.3

FEATURES = (
    "log_bytes", "log_words", "word_length", "upper", "digit", "space", "newline", "stop", "comma", "other_ascii", "beyond_ascii",
    "distinct_words", "top_word", "one_letter_words", "long_words", "distinct_pairs", "words_per_line",
)
_WORD = is_word_byte(WHITE_SPACE)
_KIND = np.full(256, 9, np.int64)
for _kind, _bytes in enumerate([range(97, 123), range(65, 91), range(48, 58), b" \t\r\x0b\x0c", b"\n", b".!?", b",;:'\"-()", range(128, 256)]):
    _KIND[list(_bytes)] = _kind


def statistics(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text; empty and null texts have zeros."""
    n = len(column)
    raw, offsets = text_bytes(column)
    sizes = np.diff(offsets)
    kinds = np.bincount(np.repeat(np.arange(n) * 10, sizes) + _KIND[raw], minlength=10 * n).reshape(n, 10)
    share = kinds / np.maximum(sizes, 1)[:, None]
    w = words(column, _WORD)
    count = np.diff(w.first)
    per = np.maximum(count, 1)
    length = w.end - w.start
    total = lambda x: np.bincount(w.text, weights=x, minlength=n)
    pairs = w.hash[:-1] * np.uint64(3) + w.hash[1:]
    repeats = np.zeros((n, 3))
    for i in np.flatnonzero(count):
        a, b = w.first[i], w.first[i + 1]
        times = np.unique(w.hash[a:b], return_counts=True)[1]
        repeats[i] = len(times) / count[i], times.max() / count[i], (len(np.unique(pairs[a : b - 1])) / (count[i] - 1) if count[i] > 1 else 1)
    return np.column_stack(
        [np.log1p(sizes), np.log1p(count), total(length) / per, share[:, 1], share[:, 2], share[:, 3], share[:, 4], share[:, 5], share[:, 6], share[:, 9], share[:, 7]]
        + [repeats[:, 0], repeats[:, 1], total(length == 1) / per, total(length > 20) / per, repeats[:, 2], count / (kinds[:, 4] + 1)]
    )


@dataclass
class Trees:
    """``rounds`` complete trees: per inner node a feature and a cut, per leaf a value."""

    base: float
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        rows, trees = np.arange(len(x))[:, None], np.arange(len(self.leaf))[None]
        node = np.zeros((len(x), len(self.leaf)), np.int64)
        inner = self.feature.shape[1]
        while inner and node.size and node[0, 0] < inner:
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.cut[trees, node])
        return 1 / (1 + np.exp(-self.base - self.leaf[trees, node - inner].sum(axis=1)))


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.15, ridge: float = 2.0) -> Trees:
    """Boosted trees for 0/1 labels ``y``, grown level by level on histograms of ``bins`` quantile bins."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    base, inner, width = float(np.log(share / (1 - share))), 2**depth - 1, x.shape[1]
    feature, cut, leaf = np.zeros((rounds, inner), np.int64), np.full((rounds, inner), np.inf), np.zeros((rounds, inner + 1))
    if not 0 < y.sum() < len(y):
        return Trees(base, feature, cut, leaf)
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    code = np.column_stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(width)])
    place = code + np.arange(width) * bins
    logit = np.full(len(y), base)
    for r in range(rounds):
        p = 1 / (1 + np.exp(-logit))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, n = 2**level - 1, 2**level
            at = ((node - first)[:, None] * width * bins + place).ravel()
            g, h = (np.bincount(at, np.repeat(v, width), n * width * bins).reshape(n, width, bins).cumsum(axis=2) for v in (slope, curve))
            value = lambda a, b: a**2 / (b + ridge)
            gain = value(g, h) + value(g[:, :, -1:] - g, h[:, :, -1:] - h) - value(g[:, :, -1:], h[:, :, -1:])
            best = gain[:, :, :-1].reshape(n, -1).argmax(axis=1)
            f, b = np.divmod(best, bins - 1)
            feature[r, first : first + n], cut[r, first : first + n] = f, edges[b, f]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[r, node]] > cut[r, node])
        node -= inner
        leaf[r] = rate * np.bincount(node, slope, inner + 1) / (np.bincount(node, curve, inner + 1) + ridge)
        logit += leaf[r, node]
    return Trees(base, feature, cut, leaf)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        x = statistics(batch.column("text"))
        yield pa.RecordBatch.from_pydict({"label": batch.column("label"), "x": pa.array(list(x), pa.list_(pa.float64()))})


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE, usable=None) -> Trees:
    """Trees fitted on about ``rows`` documents of ``docs`` that ``labels`` (doc_id, label) marks 0 or 1.

    ``usable`` is a condition on the labels that may be learnt from.  Without
    usable labels the trees give 0.5 to every text.
    """
    sample = labelled_sample(labels.where(F.col(label).isin(0, 1)), label, rows, usable)
    marked = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(F.col("label").cast("long").alias("label"), "text")
    got = marked.mapInArrow(_describe, "label long, x array<double>").toPandas()
    x = np.stack(got["x"]) if len(got) else np.zeros((0, len(FEATURES)))
    return fit_trees(x, got["label"].to_numpy(float))


def score_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """``docs`` with ``score``: the probability of label 1 by its whole text.  A column of that name is replaced."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = {c: batch.column(c) for c in batch.schema.names if c != "score"}
            yield pa.RecordBatch.from_pydict(columns | {"score": pa.array(trees.score(statistics(batch.column("text"))))})

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "score"]
    return docs.mapInArrow(run, ", ".join([*fields, "score double"]))


def keep_good(docs: DataFrame, trees: Trees, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(trees.score(statistics(batch.column("text"))) >= threshold))

    return docs.mapInArrow(run, docs.schema)
