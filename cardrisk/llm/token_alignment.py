"""Which tokens of two tokenizers cover the same bytes of a text.

Each tokenizer cuts a text at the ends of its tokens.  Where both cut, the text
falls into groups, and the tokens of a group belong together.  To find the common
ends, each end of the shorter list gallops through the longer one: from where its
rank suggests, in doubling steps until it has passed its value, then by halving.
The common ends slice the tokens into groups, and the differences of their ranks say
how many tokens of either side a group has.

How often a pair of tokens goes together is counted over all documents.  A slice
of documents sends each of its pairs once and gets each count back once, however
many documents of the slice hold it.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from cardrisk.llm.scratch import Scratch
from cardrisk.llm.tokens import slices

BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast library for byte-level BPE fails on long runs of white space; texts with such runs take the slower one.
_LONG_SPACE = re.compile(r"\s{1000}")
#: Pairs of tokens that are looked at in one go, and tokens of a group from which on equal ones are first counted.
LINKS, LARGE = 4_000_000, 4_096


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it can be printed, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteTokenizer:
    """Byte-level BPE by a vocabulary in JSON; special tokens in a text are ordinary text."""

    def __init__(self, vocabulary: bytes):
        import tiktoken
        from tokenizers import Tokenizer

        content, alphabet = json.loads(vocabulary), byte_alphabet()
        special = {t["id"]: t["content"].encode() for t in content["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): i for token, i in content["model"]["vocab"].items() if i not in special}
        self.tokens = _by_id({i: token for token, i in ranks.items()} | special)
        self.fast = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.slow = Tokenizer.from_str(vocabulary.decode())
        self.slow.encode_special_tokens = True

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.slow.encode(" " + t, add_special_tokens=False).ids if _LONG_SPACE.search(t) else self.fast.encode_ordinary(" " + t) for t in texts]


class PieceTokenizer:
    """Pieces of text, and bytes for characters that have none; the library itself puts a space before each text."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        piece = lambda i: bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i) else self.model.id_to_piece(i).replace("▁", " ").encode()
        self.tokens = _by_id({i: piece(i) for i in ids})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def _by_id(tokens: dict[int, bytes]) -> list[bytes]:
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


@functools.lru_cache(2)
def _tokenizers(first: bytes, second: bytes) -> tuple[ByteTokenizer, PieceTokenizer, list[np.ndarray]]:
    """Both tokenizers; and for each, its ids in decimal with every mark that can follow one."""
    both = ByteTokenizer(first), PieceTokenizer(second)
    names = [np.array([f"{i}{mark}" for mark in marks for i in range(len(t.tokens))], object) for t, marks in zip(both, (",|", ",;"))]
    return *both, names


def gallop(values: np.ndarray, among: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Index of the first of ``among`` that isn't below each of ``values``, which its last element isn't.

    Both are sorted.  Every value searches outwards from its ``start`` in doubling
    steps, and then by halving what it has enclosed.
    """
    below = among[start] < values
    low, high = np.where(below, start, -1), np.where(below, len(among) - 1, start)
    open_, step = np.arange(len(values)), 1
    while len(open_):
        at = start[open_] + np.where(below[open_], step, -step)
        inside = (at >= 0) & (at < len(among))
        open_, at = open_[inside], at[inside]
        less = among[at] < values[open_]
        low[open_[less]], high[open_[~less]] = at[less], at[~less]
        open_ = open_[less == below[open_]]
        step *= 2
    open_ = np.flatnonzero(high - low > 1)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        less = among[middle] < values[open_]
        low[open_[less]], high[open_[~less]] = middle[less], middle[~less]
        open_ = open_[high[open_] - low[open_] > 1]
    return high


@dataclass
class Tokens:
    """The tokens of a slice of texts: ids, ends in bytes over all texts, and where each text's tokens start, plus the end."""

    ids: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, coded: list[list[int]], size: np.ndarray) -> Tokens:
        ids = np.concatenate([np.zeros(0, np.int64), *(np.array(c, np.int64) for c in coded)])
        return cls(ids, np.cumsum(size[ids]), np.cumsum([0, *map(len, coded)]))


def common_ends(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the tokens of ``a`` and of ``b`` that end at the same byte, in order."""
    found = []
    n_a, n_b = np.diff(a.first), np.diff(b.first)
    for short, long, n, m, mine in ((a, b, n_a, n_b, n_a <= n_b), (b, a, n_b, n_a, n_b < n_a)):
        text = np.repeat(np.arange(len(n)), np.where(mine, n, 0))
        at = np.flatnonzero(np.repeat(mine, n))
        # the token of the longer list that has the same rank in proportion
        start = long.first[text] + (at - short.first[text]) * m[text] // np.maximum(n[text], 1)
        to = gallop(short.end[at], long.end, start) if len(at) else at
        same = long.end[to] == short.end[at]
        found.append((at[same], to[same]) if short is a else (to[same], at[same]))
    i, j = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(i, kind="stable")
    return i[order], j[order]


def _count_equal(keys: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, times = np.concatenate([np.zeros(0, np.int64), *keys]), np.concatenate([np.zeros(0, np.int64), *times])
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order][first], np.add.reduceat(times[order], first) if len(first) else times


def linked_pairs(a: np.ndarray, b: np.ndarray, start_a: np.ndarray, n_a: np.ndarray, start_b: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ids that share a group, as a * 2^32 + b, and how many links each has."""
    keys, times = [], []
    large = n_a * n_b > LARGE
    for g in np.flatnonzero(large):
        (x, many_x), (y, many_y) = (np.unique(ids[s : s + n], return_counts=True) for ids, s, n in ((a, start_a[g], n_a[g]), (b, start_b[g], n_b[g])))
        keys.append(((x << 32)[:, None] + y).ravel())
        times.append(np.outer(many_x, many_y).ravel())
    start_a, n_a, start_b, n_b = (x[~large] for x in (start_a, n_a, start_b, n_b))
    links = np.cumsum(n_a * n_b)
    at = 0
    while at < len(links):
        to = int(np.searchsorted(links, (links[at - 1] if at else 0) + LINKS, side="right"))
        sa, na, sb, nb = (x[at:to] for x in (start_a, n_a, start_b, n_b))
        group = np.repeat(np.arange(to - at), na * nb)
        within = np.arange(len(group)) - np.repeat(np.cumsum(na * nb) - na * nb, na * nb)
        key, n = np.unique((a[sa[group] + within // nb[group]] << 32) + b[sb[group] + within % nb[group]], return_counts=True)
        keys.append(key)
        times.append(n)
        at = to
    return _count_equal(keys, times)


def _align(first, second):
    """A row for each document, and after each slice one with its pairs and in how many of its documents they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte, piece, names = _tokenizers(first.value, second.value)
        size_a, size_b = (np.array([len(t) for t in x.tokens]) for x in (byte, piece))
        number = TaskContext.get().partitionId() << 32
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            coded = []
            for text, x, y in zip(texts, byte.encode(texts), piece.encode(texts)):
                whole = b" " + text.encode()
                same = text and all(b"".join(map(t.tokens.__getitem__, ids)) == whole for t, ids in ((byte, x), (piece, y)))
                coded.append((x, y) if same else ([], []))
            a, b = Tokens.of([x for x, _ in coded], size_a), Tokens.of([y for _, y in coded], size_b)
            i, j = common_ends(a, b)
            start_a, start_b = np.append(0, i + 1)[:-1], np.append(0, j + 1)[:-1]
            n_a, n_b = i + 1 - start_a, j + 1 - start_b
            groups = np.searchsorted(i, a.first)
            links = np.append(0, np.cumsum(n_a * n_b))[groups]

            # the tokens of both sides in the order of their groups, each with the mark that follows it
            line = np.empty(len(a.ids) + len(b.ids), object)
            last_a, last_b = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
            last_a[i], last_b[j] = len(byte.tokens), len(piece.tokens)
            line[np.arange(len(a.ids)) + np.repeat(start_b, n_a)] = names[0][a.ids + last_a]
            line[np.arange(len(b.ids)) + np.repeat(i + 1, n_b)] = names[1][b.ids + last_b]
            ends = (a.first + b.first).tolist()

            own = [linked_pairs(a.ids, b.ids, *(x[s:e] for x in (start_a, n_a, start_b, n_b))) for s, e in zip(groups, groups[1:])]
            pairs, at = np.unique(np.concatenate([k for k, _ in own]), return_inverse=True)
            bounds = np.cumsum([0, *(len(k) for k, _ in own)])
            times = np.concatenate([t for _, t in own])
            parts = lambda x, kind: pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x, kind))
            n = len(batch)
            rows = {
                "slice": pa.array(np.full(n, number)),
                "doc_id": batch.column("doc_id"),
                "n_a": pa.array(np.diff(a.first)),
                "n_b": pa.array(np.diff(b.first)),
                "n_groups": pa.array(np.diff(groups)),
                "n_links": pa.array(np.diff(links)),
                "groups": pa.array(["".join(line[s:e].tolist())[:-1] for s, e in zip(ends, ends[1:])]),
                "at": parts(at, pa.int32()),
                "times": parts(times, pa.int64()),
            }
            rows["groups_sha256"] = pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in rows.pop("groups").to_pylist()])
            none = pa.nulls(n, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(rows | {"pairs": none, "docs": none})
            if len(pairs):
                one = {c: pa.nulls(1, x.type) for c, x in rows.items()} | {"slice": pa.array([number])}
                lists = {"pairs": pa.array([pairs], pa.list_(pa.int64())), "docs": pa.array([np.bincount(at, minlength=len(pairs))], pa.list_(pa.int64()))}
                yield pa.RecordBatch.from_pydict(one | lists)
            number += 1

    return run


def _weigh(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Sum up the counts of each document's links, from those of its slice's pairs."""
    n, best = np.zeros(len(counts), np.int64), np.zeros(len(counts), bool)
    n[counts["at"].to_numpy()], best[counts["at"].to_numpy()] = counts["n"].to_numpy(), counts["best"].to_numpy()
    docs = docs.combine_chunks()
    sums = []
    for at, times in zip(docs["at"], docs["times"]):
        at, times = at.values.to_numpy(), times.values.to_numpy()
        sums.append((int(times[best[at]].sum()), int((times * n[at]).sum())))
    out = docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    out = out.append_column("n_best", pa.array([b for b, _ in sums], pa.int64())).append_column("count_sum", pa.array([c for _, c in sums], pa.int64()))
    return out.append_column("groups_sha256", docs["groups_sha256"])


def align_tokens(docs: DataFrame, scratch: Scratch, byte_bpe_path: str | None = None, piece_bpe_path: str | None = None) -> DataFrame:
    """How two tokenizers cut each row of ``docs`` (doc_id, text), and how usual its pairs of tokens are.

    ``n_a`` and ``n_b`` count the tokens, ``n_groups`` the stretches of text between
    common ends, and ``n_links`` the pairs of tokens in one group.  A pair of
    ids counts once for each document that links it.  ``n_best`` has the links
    whose pair is the most usual one of its first id, and ``count_sum`` adds
    up the counts of all links.  ``groups_sha256`` is a digest of the groups.

    Both tokenizers see the text with a space before it.  Null and empty texts,
    and texts that a tokenizer changes, have zeros and an empty digest.
    Repeated rows count as documents of their own, and other columns are
    ignored.  Vocabularies come from the folder TOKENIZER_DIR unless paths are
    given; the driver reads them and sends them to the executors.
    """
    context = scratch.spark.sparkContext
    vocabularies = []
    for path, name in ((byte_bpe_path, BYTE_BPE), (piece_bpe_path, PIECE_BPE)):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
            vocabularies.append(context.broadcast(f.read()))
    kind = "slice long, doc_id long, n_a long, n_b long, n_groups long, n_links long, at array<int>, times array<long>, groups_sha256 string, pairs array<long>, docs array<long>"
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    aligned = scratch.save(docs.mapInArrow(_align(*vocabularies), kind), "aligned")

    sent = aligned.where("pairs is not null").select("slice", F.posexplode(F.arrays_zip("pairs", "docs")).alias("at", "pair")).select("slice", "at", "pair.*")
    counts = sent.groupBy("pairs").agg(F.sum("docs").alias("n"))
    # at most as many rows for each first id as the second vocabulary has
    counts = counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(F.shiftright("pairs", 32))))
    back = sent.select("slice", "at", "pairs").join(scratch.save(counts, "counts"), "pairs").select(F.col("slice").alias("of"), F.col("at"), "n", "best")
    rows = aligned.where("pairs is null").drop("pairs", "docs")
    return rows.groupBy("slice").cogroup(back.groupBy("of")).applyInArrow(
        _weigh, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )
