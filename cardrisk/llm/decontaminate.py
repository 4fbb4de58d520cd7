"""Benchmark passages in training documents, by matching windows of words.

The windows of all benchmark items are broadcast as a hash set.  Each document
is scanned whole; where the hash of a window matches, its words are compared.
The benchmark is taken in blocks of bounded size, one pass over the documents
for each, so that a task never holds more than one block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cardrisk.llm.scratch import Scratch
from cardrisk.llm.tokens import Words, is_word_byte, mix, slices, words

WINDOW = 10
#: Text of one broadcast block; a block is held with its windows, about 50 bytes for each word.
BLOCK_BYTES = 16 << 20

#: Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
_WORD = is_word_byte(bytes(x for x in range(128) if not (48 <= x <= 57 or 97 <= x <= 122)))


def window_hashes(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each run of ``size`` words inside one text."""
    n = len(w.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    out = w.hash[:n].copy()
    for k in range(1, size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + w.hash[k : n + k]
    at = np.flatnonzero(w.text[:n] == w.text[size - 1 :])
    return at, mix(out[at] + np.uint64(size))


def passage(w: Words, at: int, size: int) -> bytes:
    return b" ".join(w.data[w.start[i] : w.end[i]].tobytes() for i in range(at, at + size))


def benchmark_windows(items: list[tuple[str, str]], window: int) -> dict[int, dict[int, dict[bytes, set[str]]]]:
    """For each length and hash: the words of the windows, and the items that have them."""
    found: dict = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    w = words(pa.array([t for _, t in items], pa.string()), _WORD)
    counts = np.diff(w.first)
    for size in sorted({min(window, int(c)) for c in counts if c}):
        at, hashes = window_hashes(w, size)
        for i, h in zip(at.tolist(), hashes.tolist()):
            item = int(np.searchsorted(w.first, i, side="right")) - 1
            if size == window or counts[item] == size:
                found[size][h][passage(w, i, size)].add(items[item][0])
    return {size: {h: dict(x) for h, x in by_hash.items()} for size, by_hash in found.items()}


def _scan(block, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = block.value
        known = {size: np.sort(np.fromiter(by_hash, np.uint64, len(by_hash))) for size, by_hash in windows.items()}
        for batch in slices(batches):
            w = words(batch.column("text"), _WORD)
            text_of = w.text
            hit = np.zeros(len(w.hash), bool)
            items = [set(x or ()) for x in batch.column("items").to_pylist()]
            for size, hashes in known.items():
                at, have = window_hashes(w, size)
                near = np.minimum(np.searchsorted(hashes, have), len(hashes) - 1)
                match = hashes[near] == have
                for i, h in zip(at[match].tolist(), have[match].tolist()):
                    ids = windows[size][h].get(passage(w, i, size))
                    if ids is not None:
                        hit[i : i + size] = True
                        items[text_of[i]] |= ids
            places = np.flatnonzero(hit)
            mine = np.searchsorted(places, w.first)
            hits = [sorted({*(old or ()), *(places[a:b] - first).tolist()}) for a, b, first, old in zip(mine, mine[1:], w.first, batch.column("hits").to_pylist())]
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array(np.diff(w.first), pa.int64()),
                "hits": pa.array(hits, pa.list_(pa.int64())),
                "items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_pydict(columns | ({"text": batch.column("text")} if with_text else {}))

    return run


def _blocks(spark: SparkSession, benchmark: DataFrame, window: int, block_bytes: int) -> Iterator:
    """The windows of all benchmark items, broadcast in blocks of about ``block_bytes`` of text."""
    bench = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null and text is not null")
    size = bench.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    for k in range(blocks):
        part = bench.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        yield spark.sparkContext.broadcast(benchmark_windows([tuple(r) for r in part.toLocalIterator()], window))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, scratch: Scratch, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, n_words, hits, items) for every row of ``docs``.

    ``hits`` are the numbers of the words, from 0, that lie inside a window of
    ``window`` words which a benchmark item also has; ``items`` are those items'
    ids as sorted strings.  An item with fewer words is one window; one
    without words has none.  Items with a null id are ignored.  Null and
    empty texts have no words.  Repeated rows each get a row, and other
    columns are ignored.
    """
    passes = list(_blocks(docs.sparkSession, benchmark, window, block_bytes))
    out = docs.select("doc_id", "text", F.expr("cast(null as array<bigint>)").alias("hits"), F.expr("cast(null as array<string>)").alias("items"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, hits array<long>, items array<string>"
    for k, held in enumerate(passes):
        last = k == len(passes) - 1
        out = out.mapInArrow(_scan(held, not last), schema + ("" if last else ", text string"))
        if not last:
            out = scratch.save(out, f"pass_{k}")
    return out


def _clean(block):
    """Keep the rows whose text has none of the windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = block.value
        known = {size: np.sort(np.fromiter(by_hash, np.uint64, len(by_hash))) for size, by_hash in windows.items()}
        for batch in slices(batches):
            w = words(batch.column("text"), _WORD)
            text_of, hit = w.text, np.zeros(len(batch), bool)
            for size, hashes in known.items():
                at, have = window_hashes(w, size)
                match = hashes[np.minimum(np.searchsorted(hashes, have), len(hashes) - 1)] == have
                for i, h in zip(at[match].tolist(), have[match].tolist()):
                    hit[text_of[i]] = hit[text_of[i]] or passage(w, i, size) in windows[size][h]
            yield batch.filter(pa.array(~hit))

    return run


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, scratch: Scratch, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` without a benchmark window; all columns stay.

    Each row is judged by its own text, whatever its doc_id.  Null and empty texts
    stay.  The benchmark is sent to the tasks in blocks of bounded size.
    """
    for k, windows in enumerate(_blocks(docs.sparkSession, benchmark, window, block_bytes)):
        docs = scratch.save(docs, f"clean_{k}") if k else docs
        docs = docs.mapInArrow(_clean(windows), docs.schema)
    return docs
