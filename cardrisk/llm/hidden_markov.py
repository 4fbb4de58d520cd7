"""Hidden Markov language model: probability of whole texts.

A latent state emits a class of words at each place, and the class emits the
word in proportion to its count in the training texts.  Classes come from how
words end, so their number is fixed while every word keeps its own probability.

Every pass of Baum-Welch covers all training texts, until their likelihood
settles, and Spark adds up what the tasks found.  To work on many places at once,
a task cuts long texts into segments.  Each is read together with the words
around it, so that the states carry over, and every word and every step from one
word to the next counts once.  A text is scored from its first word to its last
by the forward recursion, scaled at each step.

Word counts cover any vocabulary.  Texts are kept in pieces of a bounded size.
Each piece has one row for each of its distinct words, and Spark sums these rows by
word.  Totals go back for words that several pieces have; a piece knows the
others itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from cardrisk.llm.scratch import Scratch
from cardrisk.llm.tokens import WHITE_SPACE, Words, is_word_byte, mix, slices, words

CLASSES = 1024
STATES = 8
#: Words of a segment in training, and words read on either side of it.
SEGMENT = 120
AROUND = 8
#: Segments worked on at once.
SEGMENTS = 2048
#: Training ends when a pass raises the log likelihood of a token by less.
SETTLED = 0.002
ADD = 0.1
#: Text of one piece.
PIECE_BYTES = 8 << 20

_WORD = is_word_byte(WHITE_SPACE)
_END = np.uint64(0x5EED_0F_E4D)


def tokens(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of every token, texts in a row, each closed by an end token; and where each text starts."""
    n = len(w.first) - 1
    tail = np.concatenate([np.zeros(3, np.uint8), w.data]).astype(np.uint64)
    length = w.end - w.start
    ending = tail[w.end + 2] | (tail[w.end + 1] * (length > 1)) << np.uint64(8) | (tail[w.end] * (length > 2)) << np.uint64(16) | np.minimum(length, 4).astype(np.uint64) << np.uint64(24)
    ends = w.first[1:]
    kind = np.insert((mix(ending + np.uint64(1)) % np.uint64(CLASSES - 1)).astype(np.int64), ends, CLASSES - 1)
    return np.insert(w.hash, ends, _END), kind, w.first + np.arange(n + 1)


@dataclass
class Chain:
    """Start, transition and emission probabilities; ``inside`` are the shares of the states in all places."""

    start: np.ndarray
    inside: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Chain:
        start, inside, move, emit = np.split(counts, np.cumsum([STATES, STATES, STATES * STATES]))
        norm = lambda x: x / x.sum(axis=-1, keepdims=True)
        return cls(norm(start + ADD), norm(inside + ADD), norm(move.reshape(STATES, STATES) + ADD), norm(emit.reshape(STATES, CLASSES) + ADD))

    @classmethod
    def random(cls, counts: np.ndarray | float = 1.0) -> Chain:
        """States that differ at random from how often the classes occur."""
        rng = np.random.default_rng(17)
        return cls.from_counts(np.concatenate([np.ones(2 * STATES), (np.eye(STATES) * 20 + 1).ravel(), (rng.gamma(1.0, 1.0, (STATES, CLASSES)) * counts).ravel()]))

    def expect(self, kind: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Expected counts of starts, states, moves and emissions in texts given as classes, and last the log likelihood."""
        total = np.zeros(2 * STATES + STATES * STATES + STATES * CLASSES + 1)
        start, inside, move, emit, fit = np.split(total, np.cumsum([STATES, STATES, STATES * STATES, STATES * CLASSES]))
        sizes = np.diff(first)
        cuts = -(-sizes // SEGMENT)
        text_start, text_end = np.repeat(first[:-1], cuts), np.repeat(first[1:], cuts)
        core = text_start + SEGMENT * (np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts))
        begin = np.maximum(core - AROUND, text_start)
        length = np.minimum(core + SEGMENT + AROUND, text_end) - begin
        order = np.argsort(-length, kind="stable")
        # States come first, so that each operation runs along many segments.
        every = slice(None)
        moves = np.zeros((STATES, STATES))
        for at in range(0, len(order), SEGMENTS):
            mine = order[at : at + SEGMENTS]
            b, n, opens = begin[mine], length[mine], begin[mine] == text_start[mine]
            low = core[mine] - b
            high = low + np.minimum(SEGMENT, text_end[mine] - core[mine])
            alive = [int((n > t).sum()) for t in range(n[0])]
            ahead, scale, seen, own, kinds = [], [], [], [], []
            for t, k in enumerate(alive):
                kinds.append(kind[b[:k] + t])
                seen.append(np.take(self.emit, kinds[-1], axis=1))
                # Between these places every segment reads words of its own.
                own.append(every if AROUND <= t < SEGMENT else (low[:k] <= t) & (t < high[:k]))
                a = (np.where(opens, self.start[:, None], self.inside[:, None]) if t == 0 else self.move.T @ ahead[-1][:, :k]) * seen[-1]
                scale.append(a.sum(axis=0))
                a /= scale[-1]
                ahead.append(a)
            fit += sum(np.log(x[o]).sum() for x, o in zip(scale, own))
            back = np.ones((STATES, alive[-1]))
            states = []
            for t in range(len(alive) - 1, -1, -1):
                k = alive[t]
                if back.shape[1] < k:
                    back = np.concatenate([back, np.ones((STATES, k - back.shape[1]))], axis=1)
                belief = ahead[t] * back
                states.append(belief[:, own[t]])
                kinds[t] = kinds[t][own[t]]
                if t:
                    pull = seen[t]
                    pull *= back
                    pull /= scale[t]
                    moves += ahead[t - 1][:, :k][:, own[t]] @ pull[:, own[t]].T
                    back = self.move @ pull
            start += belief[:, opens & (low == 0)].sum(axis=1)
            belief, kinds = np.concatenate(states[::-1], axis=1), np.concatenate(kinds)
            inside += belief.sum(axis=1)
            emit += np.concatenate([np.bincount(kinds, x, CLASSES) for x in belief])
        move += (moves * self.move).ravel()
        return total

    def log10(self, kind: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log probability of the classes of each text."""
        sizes = np.diff(first)
        order = np.argsort(-sizes, kind="stable")
        alive = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
        out, ahead, emit, begin = np.zeros(len(sizes)), np.tile(self.start, (len(sizes), 1)), np.ascontiguousarray(self.emit.T), first[:-1][order]
        for t, k in enumerate(alive.tolist()):
            ahead = (ahead[:k] @ self.move if t else ahead[:k]) * emit[kind[begin[:k] + t]]
            scale = ahead.sum(axis=1)
            ahead /= scale[:, None]
            out[:k] += np.log10(scale)
        back = np.empty(len(sizes))
        back[order] = out
        return back


def _bytes(x: np.ndarray) -> bytes:
    return np.ascontiguousarray(x).tobytes()


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the pieces of the input."""
    first = TaskContext.get().partitionId() << 32
    for number, batch in enumerate(slices(batches, size=PIECE_BYTES), first):
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(batch), number))], names=[*batch.schema.names, "piece"])


def _piece_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each piece, by hash: class, and count in the texts to learn from."""
    for whole in slices(batches, size=PIECE_BYTES):
        piece = whole.column("piece").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(piece)]
        for start, end in zip(edges, edges[1:]):
            batch = whole.slice(start, end - start)
            have, kind, first = tokens(words(batch.column("text"), _WORD))
            unique, head, at = np.unique(have, return_index=True, return_inverse=True)
            count = np.bincount(at, np.repeat(batch.column("learn").to_numpy(zero_copy_only=False), np.diff(first)))
            columns = [np.full(len(unique), piece[start]), unique.view(np.int64), kind[head].astype(np.int16), count.astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["piece", "word", "kind", "count"])


def _classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The classes of each text's tokens, packed."""
    for batch in slices(batches):
        _, kind, first = tokens(words(batch.column("text"), _WORD))
        kind = kind.astype(np.int16)
        yield pa.RecordBatch.from_pydict({"kinds": pa.array([_bytes(kind[a:b]) for a, b in zip(first, first[1:])], pa.binary())})


def _expect(chain):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in slices(batches, "kinds"):
            texts = batch.column("kinds").to_pylist()
            first = np.cumsum([0, *(len(x) // 2 for x in texts)])
            total = total + chain.value.expect(np.frombuffer(b"".join(texts), np.int16).astype(np.int64), first)
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"counts": pa.array([total], pa.list_(pa.float64()))})

    return run


def _sum_places(arrays: DataFrame, column: str) -> np.ndarray:
    """Sum of equally long arrays, place by place."""
    rows = arrays.select(F.posexplode(column).alias("place", "x")).groupBy("place").agg(F.sum("x").alias("x")).toPandas()
    return rows.sort_values("place")["x"].to_numpy()


def train(learn: DataFrame, scratch: Scratch, counts: np.ndarray) -> Chain:
    """Baum-Welch over all rows of ``learn`` (text), whose tokens have the classes so often as ``counts`` says."""
    chain, before = Chain.random(counts / max(counts.mean(), 1e-9)), -np.inf
    kinds = scratch.save(learn.mapInArrow(_classes, "kinds binary"), "classes")
    while counts.sum():
        held = scratch.spark.sparkContext.broadcast(chain)
        *found, fit = _sum_places(kinds.mapInArrow(_expect(held), "counts array<double>"), "counts")
        chain = Chain.from_counts(np.array(found))
        if fit - before < SETTLED * counts.sum():
            break
        before = fit
    scratch.drop("classes")
    return chain


def score_texts(docs: DataFrame, scratch: Scratch, learn=None) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs`` (doc_id, text).

    ``learn`` is the condition of the rows to learn from, by default all.  Scores are log10
    probabilities: ``base_score`` by smoothed word counts, ``score`` by the
    model.  Null texts are empty, and an empty text is one end token.  Rows that
    repeat a doc_id are each scored.
    """
    learn = F.lit(True) if learn is None else learn
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    docs = scratch.save(docs.mapInArrow(_pieces, f"doc_id {kind}, text string, learn boolean, piece long"), "pieces")
    found = docs.select("text", "learn", "piece").mapInArrow(_piece_words, "piece long, word long, kind short, count long")
    word = Window.partitionBy("word").orderBy("piece")
    all_pieces = word.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = found.select("piece", "word", "kind", F.sum("count").over(all_pieces).alias("total"), F.count("*").over(all_pieces).alias("pieces"), F.row_number().over(word).alias("row"))
    found = scratch.save(found.select("piece", F.when(F.col("pieces") > 1, F.col("word")).alias("word"), "kind", "total", (F.col("row") == 1).alias("first")), "words")
    counts, distinct = np.zeros((2, CLASSES))
    for r in found.where("first").groupBy("kind").agg(F.sum("total").alias("total"), F.count_if(F.col("total") > 0).alias("words")).collect():  # one row for each class
        counts[r["kind"]], distinct[r["kind"]] = r["total"], r["words"]
    shared = found.where("word is not null").select("piece", "word", "total")
    n, whole = counts.sum(), counts.sum() + ADD * (distinct.sum() + 1)
    mass = np.log10(counts + ADD * (distinct + 1))
    chain = scratch.spark.sparkContext.broadcast(train(docs.where("learn").select("text"), scratch, counts))

    def score(texts: pa.Table, totals: pa.Table) -> pa.Table:
        hashes, kinds, first = tokens(words(pa.array(texts["text"].to_pylist(), pa.string()), _WORD))
        known, at = np.unique(hashes, return_inverse=True)
        total = np.bincount(at, np.repeat(texts["learn"].to_numpy(), np.diff(first)))
        total[np.searchsorted(known, totals["word"].to_numpy().view(np.uint64))] = totals["total"].to_numpy()
        times = total[at]
        sums = lambda x: np.add.reduceat(x, first[:-1])
        size, logs = np.diff(first), sums(np.log10(times + ADD))
        columns = {"doc_id": texts["doc_id"], "n_tokens": size, "n_known": sums((times > 0).astype(np.int64))}
        return pa.table(columns | {"base_score": logs - size * np.log10(whole), "score": logs + chain.value.log10(kinds, first) - sums(mass[kinds])})

    scored = docs.groupBy("piece").cogroup(shared.groupBy("piece"))
    scored = scored.applyInArrow(score, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(int(n)).cast("long").alias("train_tokens"), "base_score", "score")
