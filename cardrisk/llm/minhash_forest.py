"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every distinct set of word shingles gets a signature for each of 32 trees.  A
tree is one sorted order of all signatures: similar sets stand near each
other there, the nearer the longer the common prefix of their signatures.
Spark sorts all trees at once by range, so even a group with a third of all
documents is spread over many tasks.  Rows that share a prefix form a region;
its depth starts at three hashes and grows where a region is crowded.

A first pass links each row with its nearest likely neighbours.  A second pass
compares rows of one region that are still in different groups.  Regions that
stay crowded at full depth are compared whole, however many partners a row has:
their rows meet in blocks together with their full sets, and only as many links
leave a block as connect its groups.  Links count only if the full sets confirm them.

A pair of similarity 0.8 shares a region of depth three in a given tree with
probability 0.51, in none of 32 trees with 1e-10; at depth eight 0.003.  This
redundancy also covers regions that a range boundary cuts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cardrisk.llm.components import connected_components
from cardrisk.llm.scratch import Scratch, broadcast_if_small
from cardrisk.llm.tokens import WHITE_SPACE, is_word_byte, mix, slices, words

TREES = 32
DEPTH = 8
MIN_DEPTH = 3
#: Rows of a region from which on it is split by one hash more.
CROWD = 32
#: Rows on either side of one comparison in a crowded region, and shingles that they have together.
BLOCK, BLOCK_SHINGLES = 1_000, 4_000_000
#: A sketch has one bit of every hash.  Sets of similarity 0.8 agree in fewer than this many once in 10,000 pairs.
SKETCH_AGREES = 210
SKETCH = ("sketch_1", "sketch_2", "sketch_3", "sketch_4")

_WORD = is_word_byte(WHITE_SPACE)
_rng = np.random.default_rng(11)
_TIMES = _rng.integers(0, 2**31, TREES * DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLUS = _rng.integers(0, 2**32, TREES * DEPTH, dtype=np.uint32)


@dataclass(frozen=True)
class Similarity:
    """Documents are near duplicates if their sets of ``words``-word shingles overlap by ``percent`` of their union."""

    words: int = 5
    percent: int = 80


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of the runs of ``size`` words; a shorter text is one run."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    out = hashes[: len(hashes) - size + 1].copy()
    for k in range(1, size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : len(hashes) - size + 1 + k]
    return np.unique(mix(out + np.uint64(size)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The 32-bit MinHash of a set for every hash of every tree."""
    least = np.full(TREES * DEPTH, 2**32 - 1, dtype=np.uint32)
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(low), 4096):
        np.minimum(least, (low[at : at + 4096, None] * _TIMES + _PLUS).min(axis=0), out=least)
    return least


def _signatures(size: int):
    """Per document: its number of shingles, a fingerprint of the set, packed tree keys and the sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            w = words(batch.column("text"), _WORD)
            n = len(batch)
            count, prints = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
            least = np.zeros((n, TREES * DEPTH), np.uint32)
            for i in range(n):
                s = shingle_hashes(w.hash[w.first[i] : w.first[i + 1]], size)
                count[i] = len(s)
                if len(s):
                    prints[i] = s.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(s))
                    least[i] = signature(s)
            mixed = mix(least.astype(np.uint64) + np.uint64(1))
            parts = (mixed >> np.uint64(48)).reshape(n, TREES * 2, 4)
            keys = (parts << np.array([48, 32, 16, 0], np.uint64)).sum(axis=2, dtype=np.uint64)
            sketch = np.packbits((mixed & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(count),
                    pa.array(prints[:, 0].view(np.int64)),
                    pa.array(prints[:, 1].view(np.int64)),
                    pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), TREES * 2).cast(pa.list_(pa.int64())),
                    *(pa.array(np.ascontiguousarray(sketch[:, k])) for k in range(len(SKETCH))),
                ],
                names=["doc_id", "n_shingles", "print_1", "print_2", "keys", *SKETCH],
            )

    return run


def _regions(high: np.ndarray, low: np.ndarray, tree: np.ndarray) -> np.ndarray:
    """Number of the region of each row of a sorted run: the widest that isn't crowded, or the narrowest."""
    region = np.zeros(len(high), np.int64)
    open_ = np.ones(len(high), bool)
    for depth in range(MIN_DEPTH, DEPTH + 1):
        shift = np.int64(16 * (-depth % 4))
        last = (high if depth <= 4 else low) >> shift
        new = np.ones(len(high), bool)
        new[1:] = (last[1:] != last[:-1]) | (tree[1:] != tree[:-1])
        if depth > 4:
            new[1:] |= high[1:] != high[:-1]
        run = np.cumsum(new) - 1
        fits = open_ & ((np.bincount(run)[run] <= CROWD) | (depth == DEPTH))
        region[fits] = run[fits] * (DEPTH + 1) + depth
        open_ &= ~fits
    return region


def _likely(rows: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs of rows may be links between groups, and how many bits of their sketches agree."""
    agree = TREES * DEPTH - sum(np.bitwise_count((rows[s][a] ^ rows[s][b]).view(np.uint64)).astype(np.int64) for s in SKETCH)
    small, large = np.minimum(rows["n_shingles"][a], rows["n_shingles"][b]), np.maximum(rows["n_shingles"][a], rows["n_shingles"][b])
    return (agree >= SKETCH_AGREES) & (100 * small >= percent * large) & (rows["component"][a] != rows["component"][b]), agree


def _distinct_pairs(a: np.ndarray, b: np.ndarray) -> dict[str, np.ndarray]:
    both = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
    return {"a": np.ascontiguousarray(both[:, 0]), "b": np.ascontiguousarray(both[:, 1])}


def _neighbours(percent: int, nearest: bool):
    """Likely pairs of each sorted run.  ``nearest``: only the next one of each row; else all, but for regions crowded at full depth."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= 200_000:
                yield pairs(pa.Table.from_batches(held))
                held = []
        if held:
            yield pairs(pa.Table.from_batches(held))

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        col = {c: rows[c].to_numpy() for c in rows.column_names}
        region = _regions(col["high"], col["low"], col["tree"])
        at, found = np.arange(len(region)), []
        at = at if nearest else at[np.bincount(region)[region] <= CROWD]
        for step in range(1, CROWD + 1):
            at = at[at + step < len(region)]
            at = at[region[at] == region[at + step]]
            if not len(at):
                break
            to = at + step
            ok, _ = _likely(col, at, to, percent)
            found.append(np.stack([col["doc_id"][at[ok]], col["doc_id"][to[ok]]]))
            if nearest:
                at = at[~ok]
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.RecordBatch.from_pydict(_distinct_pairs(a, b))

    return run


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets of hashes, neither empty, overlap by ``percent`` of their union."""
    both = np.concatenate([x, y])
    both.sort(kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(both) - shared)


def _block_links(percent: int):
    """Links that connect the groups of one block of a crowded region, likely ones tried first."""

    def run(rows: pa.Table) -> pa.Table:
        col = {c: rows[c].to_numpy() for c in rows.column_names if c != "shingles"}
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()]
        asks, entries = np.flatnonzero(col["asks"]), np.flatnonzero(~col["asks"])
        group, found = np.unique(col["component"], return_inverse=True)[1], []
        for row in asks if len(entries) else []:
            ok, agree = _likely(col, np.full(len(entries), row), entries, percent)
            for to in entries[ok][np.argsort(-agree[ok], kind="stable")]:
                if group[to] != group[row] and similar(sets[row], sets[to], percent):
                    group[group == group[to]] = group[row]
                    found.append((col["doc_id"][row], col["doc_id"][to]))
        return pa.table(_distinct_pairs(*np.array(found, np.int64).reshape(-1, 2).T))

    return run


def _packed(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            w = words(batch.column("text"), _WORD)
            sets = [shingle_hashes(w.hash[a:b], size).tobytes() for a, b in zip(w.first, w.first[1:])]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "shingles": pa.array(sets, pa.binary())})

    return run


def _crowded_links(rows: DataFrame, docs: DataFrame, scratch: Scratch, similarity: Similarity) -> DataFrame | None:
    """(a, b): links between different groups in the regions that are crowded at full depth; None if there is no such region.

    Two rows of a region's largest group need no link, so only the others ask, and
    they ask all rows.
    """
    region = ["tree", "high", "low"]
    mixed = rows.groupBy(*region).agg(F.count("*").alias("n"), F.min("component").alias("least"), F.max("component").alias("most"))
    mixed = scratch.save(mixed.where((F.col("n") > CROWD) & (F.col("least") != F.col("most"))).select(*region), "crowded")
    if mixed.isEmpty():
        return None
    held = scratch.save(rows.join(broadcast_if_small(mixed), region), "crowded_rows")
    groups = held.groupBy(*region, "component").agg(F.struct(F.count("*").alias("n"), F.sum("n_shingles").alias("all")).alias("has"))
    blocks = lambda n, shingles: F.greatest(F.ceil(n / BLOCK), F.ceil(shingles / BLOCK_SHINGLES)).cast("long")
    sizes = groups.groupBy(*region).agg(F.sum("has.n").alias("n"), F.sum("has.all").alias("all"), F.max(F.struct("has", "component")).alias("top"))
    asking = blocks(F.col("n") - F.col("top.has.n"), F.col("all") - F.col("top.has.all"))
    sizes = sizes.select(*region, F.col("top.component").alias("largest"), blocks(F.col("n"), F.col("all")).alias("entry_blocks"), asking.alias("ask_blocks"))
    texts = docs.join(broadcast_if_small(scratch.save(held.select("doc_id").distinct(), "crowded_ids")), "doc_id", "left_semi")
    packed = scratch.save(texts.mapInArrow(_packed(similarity.words), "doc_id long, shingles binary"), "crowded_sets")
    held = held.join(broadcast_if_small(scratch.save(sizes, "crowded_sizes")), region).join(packed, "doc_id")
    own = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    entries = held.withColumn("e", own("entry_blocks")).withColumn("q", every("ask_blocks")).withColumn("asks", F.lit(False))
    asking = held.where("component <> largest").withColumn("q", own("ask_blocks")).withColumn("e", every("entry_blocks")).withColumn("asks", F.lit(True))
    both = entries.unionByName(asking).select(*region, "e", "q", "asks", "doc_id", "n_shingles", *SKETCH, "component", "shingles")
    return both.groupBy(*region, "e", "q").applyInArrow(_block_links(similarity.percent), "a long, b long")


def _confirm(size: int, percent: int):
    """Keep the pairs whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, "text_a"), "text_b"):
            left, right = (words(batch.column(c), _WORD) for c in ("text_a", "text_b"))
            keep = np.zeros(len(batch), bool)
            for i in range(len(batch)):
                keep[i] = similar(*(shingle_hashes(w.hash[w.first[i] : w.first[i + 1]], size) for w in (left, right)), percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def near_duplicates(docs: DataFrame, scratch: Scratch, similarity: Similarity = Similarity()) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): the group of near duplicates of every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links, and ``kept``
    marks that document.  Documents without words (null, empty or white
    space) are linked with nothing.  Rows that repeat a doc_id each get a
    row; if their texts differ, any one of them stands for this id in links.  A
    null doc_id gets a null component and is kept.  Other columns of
    ``docs`` are ignored.
    """
    size, percent = similarity.words, similarity.percent
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = scratch.save(
        docs.mapInArrow(_signatures(size), "doc_id long, n_shingles long, print_1 long, print_2 long, keys array<long>, " + ", ".join(f"{s} long" for s in SKETCH)),
        "signatures",
    )
    same = ["n_shingles", "print_1", "print_2"]
    first = scratch.save(signed.where("n_shingles > 0 and doc_id is not null").groupBy(same).agg(F.min("doc_id").alias("first_id")), "sets")
    members = signed.select("doc_id", *same).join(first, same, "left").select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id"))
    members = scratch.save(members, "members")
    sets = signed.join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = scratch.save(sets.drop("print_1", "print_2"), "distinct_sets")

    groups = None
    for turn in ("near", "rest"):
        now = sets.withColumn("component", F.col("doc_id"))
        if groups is not None:
            grouped = groups.select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
            now = sets.join(grouped, "doc_id", "left").withColumn("component", F.coalesce("group", "doc_id")).drop("group")
        trees = F.explode(F.expr(f"transform(sequence(0, {TREES - 1}), t -> struct(t as tree, keys[2 * t] as high, keys[2 * t + 1] as low))"))
        rows = now.select(trees.alias("t"), "doc_id", "n_shingles", *SKETCH, "component").select("t.*", "*").drop("t")
        order = ["tree", "high", "low", "doc_id"]
        pairs = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours(percent, turn == "near"), "a long, b long")
        pairs = scratch.save(pairs.distinct(), f"{turn}_pairs")
        ids = scratch.save(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), f"{turn}_ids")
        texts = docs.join(broadcast_if_small(ids), "doc_id", "left_semi")
        a, b = (texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
        both = pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b")
        found = scratch.save(both.mapInArrow(_confirm(size, percent), "a long, b long"), f"{turn}_links")
        if turn == "rest":
            crowded = _crowded_links(rows, docs, scratch, similarity)
            found = found if crowded is None else found.union(scratch.save(crowded, "crowded_links"))
        # Groups found before are as many links as they have members.  In few tasks, more links meet that say the same.
        links = found if groups is None else found.union(groups.select("component", "node"))
        groups = connected_components(links.coalesce(8), scratch, f"{turn}_groups")
    groups = groups.withColumnRenamed("node", "first_id")
    out = members.join(groups, "first_id", "left").withColumn("component_id", F.coalesce("component", "first_id"))
    return out.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, scratch: Scratch, similarity: Similarity = Similarity()) -> DataFrame:
    """The rows of ``docs`` but for near duplicates of a document with a smaller doc_id; all columns stay."""
    gone = near_duplicates(docs, scratch, similarity).where(~F.col("kept")).select(F.col("doc_id").alias("_gone_id")).distinct()
    gone = scratch.save(gone, "gone")
    return docs.join(broadcast_if_small(gone), docs["doc_id"] == gone["_gone_id"], "left_anti")
