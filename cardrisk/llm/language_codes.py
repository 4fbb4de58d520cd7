"""Language of a text by error-correcting output codes.

Each language gets a word of bits.  One binary classifier per bit, linear in the
text's n-grams of letters, predicts that bit; the language whose word costs the
least loss over all bits is chosen.  Words differ in many bits, so single
classifiers may err.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from cardrisk.llm.samples import sample_of_each
from cardrisk.llm.tokens import slices, text_bytes

#: Labelled documents to fit on, shared out evenly among the languages, but at least so many of each language that has them.
SAMPLE = 5_000
LEAST = 200
BUCKETS = 2048
BITS = 15
#: Below this lead over the second language, a prediction is ambiguous.
CLEAR_LEAD = 0.2
UNKNOWN = "und"

_LETTER = np.zeros(256, np.int64)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def profiles(column: pa.Array) -> np.ndarray:
    """Unit vector of hashed three-byte runs of each text; bytes that aren't letters count as one space."""
    raw, offsets = text_bytes(column)
    n = len(column)
    runs = np.concatenate([[0], _LETTER[raw], [0]])
    runs = (runs[:-2] * 961 + runs[1:-1] * 31 + runs[2:]) * (runs[1:-1] > 0)
    place = np.repeat(np.arange(n) * BUCKETS, np.diff(offsets)) + (runs * 0x9E3779B1 >> 12) % BUCKETS
    counts = np.sqrt(np.bincount(place[runs > 0], minlength=n * BUCKETS).reshape(n, BUCKETS)).astype(np.float32)
    return counts / np.maximum(np.sqrt((counts * counts).sum(axis=1, keepdims=True)), 1)


def code_words(languages: int, bits: int = BITS) -> np.ndarray:
    """One row of -1 and 1 per language: of 300 random tables, the one whose closest rows differ most."""
    rng, best, apart = np.random.default_rng(5), None, -1
    bits = max(bits, 4 * languages.bit_length())
    for _ in range(300):
        table = rng.choice([-1, 1], (languages, bits))
        table[:, np.abs(table.sum(axis=0)) == languages] *= np.where(np.arange(languages) % 2, 1, -1)[:, None]
        least = min(((table[i] != table[:i]).sum(axis=1).min() for i in range(1, languages)), default=bits)
        if least > apart:
            best, apart = table, least
    return best


@dataclass
class Languages:
    names: list[str]
    words: np.ndarray
    weight: np.ndarray

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, its share of belief and whether the lead is small, for each text."""
        if not self.names:
            return [UNKNOWN] * len(column), np.zeros(len(column)), np.ones(len(column), bool)
        x = profiles(column)
        sure = x @ self.weight[:-1] + self.weight[-1]
        loss = np.stack([np.logaddexp(0, -sure * word).sum(axis=1) for word in self.words], axis=1)
        belief = np.exp(loss.min(axis=1, keepdims=True) - loss)
        belief /= belief.sum(axis=1, keepdims=True)
        ranked = np.sort(belief, axis=1)
        lead = ranked[:, -1] - (ranked[:, -2] if len(self.names) > 1 else 0)
        text = pc.fill_null(column, "")
        letters = np.asarray(pc.match_substring_regex(text, r"\p{L}"))
        best = belief.argmax(axis=1)
        return [self.names[k] if ok else UNKNOWN for k, ok in zip(best, letters)], np.where(letters, ranked[:, -1], 0.0), (lead < CLEAR_LEAD) | ~letters


def fit_bits(x: np.ndarray, bits: np.ndarray, steps: int = 120, ridge: float = 1e-4) -> np.ndarray:
    """Logistic regression of every column of -1 and 1 in ``bits``; the last row is the bias."""
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    weight = before = np.zeros((x.shape[1], bits.shape[1]), np.float32)
    for step in range(steps):
        ahead = weight + step / (step + 3) * (weight - before)
        pull = bits / (1 + np.exp(np.clip(bits * (x @ ahead), -30, 30)))
        before, weight = weight, ahead + 2.0 * ((x.T @ pull.astype(np.float32)) / len(x) - ridge * ahead)
    return weight


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        yield pa.RecordBatch.from_pydict({"label": batch.column("label"), "x": pa.array([x.tobytes() for x in profiles(batch.column("text"))], pa.binary())})


def fit_languages(docs: DataFrame, rows: int = SAMPLE, usable=None) -> Languages:
    """Classifiers for every language in ``docs`` (doc_id, text, lang), fitted on about ``rows`` rows, or ``LEAST`` of each language if that is more.

    ``usable`` is a condition on the rows that may be learnt from.
    """
    sample = sample_of_each(docs.select("doc_id", "lang"), "lang", rows, LEAST, usable)
    marked = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "text")
    got = marked.mapInArrow(_describe, "label string, x binary").toPandas()
    names = sorted(got["label"].unique())
    if not names:
        return Languages([], np.zeros((0, 0)), np.zeros((0, 0)))
    x = np.frombuffer(b"".join(got["x"]), np.float32).reshape(-1, BUCKETS)
    table = code_words(len(names))
    return Languages(names, table, fit_bits(x, table[np.searchsorted(names, got["label"])]))


def predict_languages(docs: DataFrame, model: Languages) -> DataFrame:
    """``docs`` with lang_pred, score (0 to 1) and ambiguous, in place of columns of these names.

    Null texts and texts without a letter are ``und`` with score 0.
    """
    new = ("lang_pred", "score", "ambiguous")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = {c: batch.column(c) for c in batch.schema.names if c not in new}
            yield pa.RecordBatch.from_pydict(columns | dict(zip(new, map(pa.array, model.predict(batch.column("text"))))))

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name not in new]
    return docs.mapInArrow(run, ", ".join([*fields, "lang_pred string, score double, ambiguous boolean"]))
