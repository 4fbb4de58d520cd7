"""Lines that many documents repeat, kept in an index that can also forget.

The index has two parts.  Exact tables count the documents of each line, so a
document can be taken back as well as added.  From them follow cuckoo filters,
one per shard of the keys, of the lines that are repeated often enough to go.
Filters are small: they sift the lines of new documents inside the tasks, and
only lines that pass are looked up in the exact table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from cardrisk.llm.scratch import Scratch, unused
from cardrisk.llm.tokens import slices

MIN_DOCS = 10
#: Filters broadcast at once; more are taken in several passes over the lines.
FILTER_BYTES = 32 << 20

_SPACE = bytes([0x20, *range(0x09, 0x0E)])
_SLOTS = 4
_KICKS = 200


def line_keys(text: bytes) -> list[bytes | None]:
    """A 16-byte key for each line, blind to ASCII case and outer white space; None for blank lines."""
    stripped = (line.strip(_SPACE).lower() for line in text.split(b"\n"))
    return [xxhash.xxh3_128_digest(line) if line else None for line in stripped]


class CuckooFilter:
    """A set of 16-byte keys as 16-bit fingerprints, with deletion.

    When a table is full, another one twice its size joins it.  Tables come and go
    as bytes.
    """

    def __init__(self, tables: list[bytes] | None = None, expected: int = 64):
        self.tables = [np.frombuffer(t, np.uint16).reshape(-1, _SLOTS).copy() for t in tables if len(t)] if tables is not None else []
        self.expected = expected

    def to_bytes(self) -> list[bytes]:
        return [t.tobytes() for t in self.tables]

    @staticmethod
    def _places(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint and both buckets of keys given as rows of two 64-bit numbers."""
        prints = (keys[:, 0] % np.uint64(65535) + np.uint64(1)).astype(np.int64)
        first = (keys[:, 1] % np.uint64(buckets)).astype(np.int64)
        return prints, first, CuckooFilter._other(first, prints, buckets)

    @staticmethod
    def _other(bucket, prints, buckets: int):
        return bucket ^ (prints * 0x5BD1E995 >> 7) % buckets

    def contains(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), bool)
        for t in self.tables:
            prints, a, b = self._places(keys, len(t))
            found |= ((t[a] == prints[:, None]) | (t[b] == prints[:, None])).any(axis=1)
        return found

    def _put(self, table: np.ndarray, key: np.ndarray) -> bool:
        prints, a, b = (int(x[0]) for x in self._places(key, len(table)))
        moves = []
        for turn in range(_KICKS):
            for bucket in (a, b):
                free = np.flatnonzero(table[bucket] == 0)
                if len(free):
                    table[bucket, free[0]] = prints
                    return True
            slot = (turn + prints) % _SLOTS
            moves.append((b, slot, int(table[b, slot])))
            table[b, slot], prints = prints, int(table[b, slot])
            a = b = int(self._other(b, prints, len(table)))
        for bucket, slot, was in reversed(moves):
            table[bucket, slot] = was
        return False

    def add(self, key: np.ndarray) -> None:
        if not self.tables:
            self.tables.append(np.zeros((1 << max(4, int(self.expected / 3).bit_length()), _SLOTS), np.uint16))
        if not self._put(self.tables[-1], key):
            self.tables.append(np.zeros((2 * len(self.tables[-1]), _SLOTS), np.uint16))
            self._put(self.tables[-1], key)

    def remove(self, key: np.ndarray) -> None:
        for t in self.tables:
            prints, a, b = (int(x[0]) for x in self._places(key, len(t)))
            for bucket in (a, b):
                at = np.flatnonzero(t[bucket] == prints)
                if len(at):
                    t[bucket, at[0]] = 0
                    return


def _numbers(keys) -> np.ndarray:
    """16-byte keys as rows of two numbers."""
    return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)


def _lines_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and distinct line key."""
    for batch in slices(batches):
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        keys = [{k for k in line_keys(t or b"") if k} for t in texts]
        flat = [k for x in keys for k in x]
        rows = np.repeat(np.arange(len(batch)), [len(x) for x in keys])
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").take(pa.array(rows)), "shard": pa.array([k[0] for k in flat], pa.int32()), "key": pa.array(flat, pa.binary())})


def _change_filter(changes: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
    """One shard's filter after the keys that became or ceased to be frequent."""
    cuckoo = CuckooFilter(list(held["tables"].iloc[0]) if len(held) else None, expected=len(changes))
    for key, frequent in zip(_numbers(changes["key"]), changes["frequent"]):
        (cuckoo.add if frequent else cuckoo.remove)(key[None])
    shard = (changes if len(changes) else held)["shard"].iloc[0]
    return pd.DataFrame({"shard": [shard], "tables": [cuckoo.to_bytes()]})


def _sift(filters):
    """One row per document and distinct line key that may be in one of the broadcast filters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuckoo = {shard: CuckooFilter(tables) for shard, tables in filters.value.items()}
        for batch in _lines_of(batches):
            shards = batch.column("shard").to_numpy()
            keys = _numbers(batch.column("key").to_pylist())
            keep = np.zeros(len(batch), bool)
            order = np.argsort(shards, kind="stable")
            for group in np.split(order, np.flatnonzero(np.diff(shards[order])) + 1):
                if len(group) and shards[group[0]] in cuckoo:
                    keep[group] = cuckoo[shards[group[0]]].contains(keys[group])
            yield batch.filter(pa.array(keep))

    return run


class LineIndex:
    """How many documents have each line, and which lines are frequent.

    ``add`` and ``remove`` take documents (doc_id, text); removing a document that
    was added restores the index.  Each row counts as one document.
    """

    def __init__(self, scratch: Scratch, min_docs: int = MIN_DOCS, filter_bytes: int = FILTER_BYTES):
        self.scratch, self.min_docs, self.filter_bytes = scratch, min_docs, filter_bytes
        self.version = 0
        self.counts = scratch.spark.createDataFrame([], "shard int, key binary, n long")
        self.filters = scratch.spark.createDataFrame([], "shard int, tables array<binary>")

    def lines(self, docs: DataFrame) -> DataFrame:
        docs = docs.select("doc_id", "text")
        return docs.mapInArrow(_lines_of, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, shard int, key binary")

    def add(self, docs: DataFrame) -> None:
        self._change(docs, 1)

    def remove(self, docs: DataFrame) -> None:
        self._change(docs, -1)

    def _change(self, docs: DataFrame, sign: int) -> None:
        self.version += 1
        new = self.lines(docs).groupBy("shard", "key").agg((F.count("*") * sign).alias("change"))
        both = self.counts.select("shard", "key", "n", F.lit(0).alias("change")).unionByName(new.withColumn("n", F.lit(0)))
        both = both.groupBy("shard", "key").agg(F.sum("n").alias("was"), F.sum(F.col("n") + F.col("change")).alias("n"))
        both = self.scratch.save(both, f"counts_{self.version}")
        crossed = both.where((F.col("was") >= self.min_docs) != (F.col("n") >= self.min_docs)).select("shard", "key", (F.col("n") >= self.min_docs).alias("frequent"))
        held = self.filters
        if sign < 0:
            # with several tables, a fingerprint to delete may be another key's: such a shard starts anew from the counts
            unsure = crossed.where("not frequent").join(held.where("size(tables) > 1"), "shard", "left_semi").select("shard").distinct()
            unsure = F.broadcast(self.scratch.save(unsure, f"unsure_{self.version}"))
            anew = both.where(F.col("n") >= self.min_docs).join(unsure, "shard", "left_semi").select("shard", "key", F.lit(True).alias("frequent"))
            crossed, held = crossed.join(unsure, "shard", "left_anti").unionByName(anew), held.join(unsure, "shard", "left_anti")
        changed = crossed.groupBy("shard").cogroup(held.groupBy("shard")).applyInPandas(_change_filter, "shard int, tables array<binary>")
        self.filters = self.scratch.save(changed, f"filters_{self.version}")
        self.counts = both.where("n > 0").select("shard", "key", "n")

    def frequent_lines(self, docs: DataFrame) -> DataFrame:
        """(doc_id, keys): the lines of each document that enough documents have."""
        size = F.expr("aggregate(tables, 0L, (n, t) -> n + length(t))")
        total = self.filters.agg(F.sum(size)).first()[0] or 0
        passes = total // self.filter_bytes + 1
        docs, schema, found = docs.select("doc_id", "text"), self.lines(docs).schema, None
        for k in range(passes):
            mine = F.pmod("shard", F.lit(passes)) == k
            held = self.scratch.spark.sparkContext.broadcast({r["shard"]: [bytes(t) for t in r["tables"]] for r in self.filters.where(mine).toLocalIterator()})
            part = docs.mapInArrow(_sift(held), schema)
            found = part if found is None else found.union(part)
        sure = found.join(self.counts.where(F.col("n") >= self.min_docs).select("key"), "key")
        return sure.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def _without(keys_name: str):
    """Drop the lines of each text whose keys are in column ``keys_name``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, n_lines, n_dropped = [], [], []
            for text, keys in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column(keys_name).to_pylist()):
                text = text or b""
                n_lines.append(text.count(b"\n") + 1)
                kept = text.split(b"\n") if keys else None
                if keys:
                    gone = set(keys)
                    kept = [line for line, key in zip(kept, line_keys(text)) if key not in gone]
                    text = b"\n".join(kept)
                n_dropped.append(n_lines[-1] - len(kept) if keys else 0)
                texts.append(text)
            new = {"text": pa.array(texts, pa.binary()).cast(pa.string()), "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())}
            old = {c: batch.column(c) for c in batch.schema.names if c not in {*new, keys_name}}
            yield pa.RecordBatch.from_pydict(old | new)

    return run


def drop_frequent_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` without the lines that are frequent in ``index``, and how many lines each had and lost.

    Adds n_lines and n_dropped, in place of columns of these names.  A null
    text counts as one empty line and becomes empty.  Blank lines stay.  Rows
    that repeat a doc_id or have none are each treated as a document.
    """
    of, keys = unused(docs, "gone_of"), unused(docs, "gone_keys")
    gone = index.frequent_lines(docs).select(F.col("doc_id").alias(of), F.col("keys").alias(keys))
    joined = docs.drop("n_lines", "n_dropped").join(gone, F.col("doc_id").eqNullSafe(F.col(of)), "left").drop(of)
    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema if f.name not in ("text", keys)]
    return joined.mapInArrow(_without(keys), ", ".join([*types, "text string", "n_lines long", "n_dropped long"]))
