"""Toxicity by a sparse linear classifier that treats groups of people alike.

Besides the labelled documents, training sees copies in which the name of one
group stands for another.  The loss penalises any difference between the
scores of a document and its copy, so that a neutral mention of a group that
insults often target doesn't count as toxic by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from cardrisk.llm.samples import labelled_sample
from cardrisk.llm.tokens import Words, is_word_byte, mix, slices, words

#: Labelled documents to fit on.
SAMPLE = 6_000
THRESHOLD = 0.3
#: Features kept, by how surely their share differs between the two labels.
FEATURES = 3_000
#: Bytes of the word beginnings that are features besides the whole words.
BEGINNINGS = (4, 5, 6, 7)

#: Names of groups that can stand for one another in a sentence.
GROUPS = (
    ("men", "women", "boys", "girls"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab", "african", "european", "american", "mexican", "chinese", "indian"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("blind", "deaf", "disabled", "old", "young"),
    ("immigrants", "refugees", "foreigners", "natives"),
)
_NEXT = {name: names[(i + 1) % len(names)] for names in GROUPS for i, name in enumerate(names)}
_NAMES = regex.compile(r"\b(?:\L<names>)\b", regex.IGNORECASE, names=list(_NEXT))
_WORD = is_word_byte(bytes(x for x in range(128) if not (48 <= x <= 57 or 97 <= x <= 122)))


def swap_groups(text: str) -> str:
    """The text with each name of a group replaced by the next of its kind."""
    return _NAMES.sub(lambda m: _NEXT[m[0].lower()], text)


def features(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every word and word beginning."""
    text, out = [w.text], [w.hash]
    length = w.end - w.start
    padded = np.concatenate([w.data, np.zeros(max(BEGINNINGS), np.uint8)]).astype(np.uint64)
    begun = np.zeros(len(w.start), np.uint64)
    for k in range(max(BEGINNINGS)):
        begun = begun << np.uint64(8) | padded[w.start + k]
        if k + 1 in BEGINNINGS:
            fits = length > k
            text.append(w.text[fits])
            out.append(mix(begun[fits] + np.uint64(k + 1 << 60)))
    return np.concatenate(text), np.concatenate(out)


@dataclass
class Linear:
    """Weights of feature hashes (sorted); a feature counts once per document."""

    bias: float
    known: np.ndarray
    weight: np.ndarray

    def __post_init__(self):
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.known & np.uint64(0xFFFF)] = True

    def score(self, column: pa.Array) -> np.ndarray:
        text, have = features(words(column, _WORD))
        near = self.maybe[have & np.uint64(0xFFFF)]
        text, have = text[near], have[near]
        at = np.minimum(np.searchsorted(self.known, have), max(len(self.known) - 1, 0))
        same = self.known[at] == have if len(self.known) else np.zeros(len(have), bool)
        once = np.unique(text[same] * len(self.known) + at[same]) if len(self.known) else np.zeros(0, np.int64)
        row, at = np.divmod(once, max(len(self.known), 1))
        return 1 / (1 + np.exp(-self.bias - np.bincount(row, self.weight[at], len(column))))


def fit_linear(rows: list[np.ndarray], labels: np.ndarray, copies: dict[int, np.ndarray], steps: int = 400, sparsity: float = 1e-4, fairness: float = 1.0) -> Linear:
    """Logistic regression with an L1 penalty and a penalty on the score changes from ``rows[i]`` to ``copies[i]``."""
    if not len(labels):
        return Linear(0.0, np.zeros(0, np.uint64), np.zeros(0))
    of = [np.unique(np.concatenate([np.zeros(0, np.uint64), *(r for r, y in zip(rows, labels) if y == k)]), return_counts=True) for k in (0, 1)]
    known = np.union1d(of[0][0], of[1][0])
    seen = np.zeros((2, len(known)))
    for k in (0, 1):
        seen[k, np.searchsorted(known, of[k][0])] = of[k][1]
    n1, share = max(labels.sum(), 1), seen.sum(axis=0) / len(labels)
    surely = np.abs(seen[1] / n1 - seen[0] / max(len(labels) - n1, 1)) / np.sqrt((share + 1 / len(labels)) / n1)
    kept = known[np.argsort(-surely, kind="stable")[:FEATURES]]
    swapped = [x for i, b in copies.items() for x in (np.setdiff1d(rows[i], b), np.setdiff1d(b, rows[i]))]
    known = np.unique(np.concatenate([kept, *swapped]))

    def matrix(sets):
        at = [np.searchsorted(known, s[np.isin(s, known)]).astype(np.int32) for s in sets]
        return np.repeat(np.arange(len(at), dtype=np.int32), list(map(len, at))), np.concatenate([np.zeros(0, np.int32), *at])

    row, column = matrix(rows)
    pair, pairs = np.array(list(copies), np.int64), len(copies)
    row_a, column_a = matrix([rows[i] for i in copies])
    row_b, column_b = matrix(list(copies.values()))
    weight, before, bias, n = np.zeros(len(known)), np.zeros(len(known)), float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))), len(labels)
    size = np.bincount(row, minlength=n)
    #: Bounds of how fast the slope can change: by the documents, and by the copies with what was swapped in them.
    steepest = np.bincount(column, size[row], len(known)).max(initial=1) / 4
    steepest += fairness * pairs * max((len(np.setxor1d(rows[i], b)) for i, b in copies.items()), default=0)
    rate = n / steepest
    for step in range(steps):
        ahead = weight + step / (step + 3) * (weight - before)
        p = 1 / (1 + np.exp(-bias - np.bincount(row, ahead[column], n)))
        slope = np.bincount(column, (p - labels)[row], len(known)) / n
        if pairs:
            change = np.bincount(row_a, ahead[column_a], pairs) - np.bincount(row_b, ahead[column_b], pairs)
            slope += fairness / n * (np.bincount(column_a, change[row_a], len(known)) - np.bincount(column_b, change[row_b], len(known)))
        before, weight = weight, ahead - rate * slope
        weight = np.sign(weight) * np.maximum(np.abs(weight) - rate * sparsity, 0)
        bias -= float(np.mean(p - labels))
    used = weight != 0
    return Linear(bias, known[used], weight[used])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feature sets of each document, and of its copy if it names a group."""
    for batch in slices(batches):
        texts = [t or "" for t in batch.column("text").to_pylist()]
        swapped = [swap_groups(t) for t in texts]
        out = []
        for column in (texts, swapped):
            text, have = features(words(pa.array(column, pa.string()), _WORD))
            order = np.argsort(text, kind="stable")
            out.append([np.unique(x).tobytes() for x in np.split(have[order], np.cumsum(np.bincount(text, minlength=len(texts)))[:-1])])
        copies = [b if s != t else None for s, t, b in zip(swapped, texts, out[1])]
        yield pa.RecordBatch.from_pydict({"label": batch.column("label"), "x": pa.array(out[0], pa.binary()), "copy": pa.array(copies, pa.binary())})


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = SAMPLE, usable=None) -> Linear:
    """A classifier fitted on about ``rows`` documents that ``labels`` (doc_id, label) marks 0 or 1.

    ``usable`` is a condition on the labels that may be learnt from.  Without
    usable labels every text scores 0.5.
    """
    sample = labelled_sample(labels.where(F.col(label).isin(0, 1)), label, rows, usable)
    marked = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(F.col("label").cast("long").alias("label"), "text")
    got = marked.mapInArrow(_describe, "label long, x binary, copy binary").toPandas()
    sets = lambda column: [np.frombuffer(x, np.uint64) if x is not None else None for x in column]
    copies = {i: x for i, x in enumerate(sets(got["copy"])) if x is not None}
    return fit_linear(sets(got["x"]), got["label"].to_numpy(float), copies)


def score_toxicity(docs: DataFrame, model: Linear) -> DataFrame:
    """``docs`` with ``score``: the probability that the whole text is toxic.  A column of that name is replaced."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = {c: batch.column(c) for c in batch.schema.names if c != "score"}
            yield pa.RecordBatch.from_pydict(columns | {"score": pa.array(model.score(batch.column("text")))})

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "score"]
    return docs.mapInArrow(run, ", ".join([*fields, "score double"]))
