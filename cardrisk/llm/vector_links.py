"""Near-duplicate vectors through an inverted index with product-quantised residuals.

Coarse centroids split the vectors into lists.  Inside a list, a vector is kept
as codes of its residual in eight subspaces.  A query goes to every list that a
partner may lie in, adds up distances from a table of its products with the
codes, and computes the exact cosine only where the coded one, plus the known
coding error, can reach the limit.  So coding loses no pair, and of two partners
one always probes the other's list.

In many dimensions a vector looks in many lists.  So neighbouring lists form
regions, and a query travels once to each region with the lists to look in
there, not once to each list.  Large regions are compared in blocks.  A block
returns how many partners each vector has and as few links as connect them,
never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from cardrisk.llm.components import connected_components, spanning_links
from cardrisk.llm.scratch import Scratch

COSINE = 0.95
#: Vectors to fit centroids and codes on.
SAMPLE = 16_000
MAX_LISTS = 65_536
PARTS = 8
CODES = 64
#: Most vectors on either side of one task's comparison, and products in memory at once.
BLOCK = 50_000
PRODUCTS = 2_000_000


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors and their units in double precision as bytes; null for those that link with nothing.

    A vector takes single precision where that holds it without loss.
    """
    for batch in batches:
        out, given = [], []
        for values in batch.column("embedding").to_pylist():
            x = np.array([np.nan if v is None else v for v in values or [np.nan]], float)
            with np.errstate(over="ignore"):
                short = x.astype(np.float32)
            given.append((short if np.array_equal(short, x) else x).tobytes())
            top = np.abs(x).max(initial=0)
            x = x / top if np.isfinite(top) and top > 0 else x * np.nan
            out.append((x / np.sqrt((x * x).sum()) + 0.0).tobytes() if np.isfinite(x).all() else None)
        yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "unit": pa.array(out, pa.binary()), "vector": pa.array(given, pa.binary())})


def _unit_rows(column: list[bytes], width: int) -> np.ndarray:
    """Unit vectors in double precision from bytes in single or double."""
    x = np.empty((len(column), width))
    short = np.array([len(v) == 4 * width for v in column], bool)
    for rows, kind in ((short, np.float32), (~short, np.float64)):
        x[rows] = np.frombuffer(b"".join([column[i] for i in np.flatnonzero(rows)]), kind).reshape(-1, width)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


def _centres(x: np.ndarray, k: int, turns: int = 8) -> np.ndarray:
    centres = x[np.random.default_rng(3).choice(len(x), min(k, len(x)), replace=False)].copy()
    for _ in range(turns):
        at = _nearest(x, centres)
        count = np.bincount(at, minlength=len(centres))
        order = np.argsort(at, kind="stable")
        full = count > 0
        centres[full] = np.add.reduceat(x[order], (np.cumsum(count) - count)[full]) / count[full, None]
    return centres


@dataclass
class Codebook:
    """Coarse centroids, for each part of the dimensions the codes of residuals, and the region of each centroid."""

    lists: np.ndarray
    parts: list[np.ndarray]
    codes: list[np.ndarray]
    regions: np.ndarray | None = None

    @classmethod
    def fit(cls, x: np.ndarray, lists: int, regions: int) -> Codebook:
        coarse = _centres(x, lists)
        rest = x - coarse[_nearest(x, coarse)]
        parts = [p for p in np.array_split(np.arange(x.shape[1]), PARTS) if len(p)]
        return cls(coarse, parts, [_centres(rest[:, p], CODES) for p in parts], _nearest(coarse, _centres(coarse, regions)))

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and length of the coding error of each vector."""
        home = _nearest(x, self.lists)
        rest = x - self.lists[home]
        code = np.column_stack([_nearest(rest[:, p], c) for p, c in zip(self.parts, self.codes)])
        left = np.hstack([rest[:, p] - c[code[:, i]] for i, (p, c) in enumerate(zip(self.parts, self.codes))])
        return home, code.astype(np.uint8), np.sqrt((left**2).sum(axis=1))

    def probes(self, x: np.ndarray, home: np.ndarray, cosine: float) -> list[np.ndarray]:
        """The lists whose border is near: of two partners in different lists, one is at most half their distance from it."""
        far = (self.lists**2).sum(axis=1) - 2 * x @ self.lists.T
        between = np.sqrt(np.maximum(((self.lists[:, None] - self.lists[None]) ** 2).sum(axis=2), 0)) if len(self.lists) <= 512 else None
        reach = np.sqrt(2 - 2 * cosine) / 2 + 1e-9
        out = []
        for i, h in enumerate(home):
            gap = between[h] if between is not None else np.sqrt(((self.lists - self.lists[h]) ** 2).sum(axis=1))
            out.append(np.flatnonzero(far[i] - far[i, h] <= 2 * reach * gap))
        return out


def _asked(lists: np.ndarray, regions: np.ndarray) -> list[dict]:
    """The lists to look in, by region."""
    at = regions[lists]
    return [{"region": r, "lists": lists[at == r].tolist()} for r in np.unique(at).tolist()]


def _index(book, width: int, cosine: float):
    asks = pa.list_(pa.struct([("region", pa.int32()), ("lists", pa.list_(pa.int32()))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 2000):
                batch = whole.slice(at, 2000)
                x = _unit_rows(batch.column("vector").to_pylist(), width)
                home, code, error = book.value.encode(x)
                probes = book.value.probes(x, home, cosine)
                columns = {c: batch.column(c) for c in batch.schema.names}
                columns |= {"home": pa.array(home, pa.int32()), "region": pa.array(book.value.regions[home], pa.int32())}
                columns |= {"code": pa.array([c.tobytes() for c in code], pa.binary()), "error": pa.array(error)}
                columns |= {"lists": pa.array(probes, pa.list_(pa.int32())), "asks": pa.array([_asked(p, book.value.regions) for p in probes], asks)}
                yield pa.RecordBatch.from_pydict(columns)

    return run


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Row number and value of each element."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy()), pc.list_flatten(lists).to_numpy()


def _linked(book: Codebook, here: int, q: np.ndarray, e: np.ndarray, code: np.ndarray, error: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``q`` and ``e`` (of list ``here``) with a cosine of ``cosine`` or more."""
    near = np.repeat((q @ book.lists[here])[:, None], len(e), axis=1)
    for i, (p, c) in enumerate(zip(book.parts, book.codes)):
        near += (q[:, p] @ c.T)[:, code[:, i]]
    a, b = np.nonzero(near >= cosine - error - 1e-9)
    exact = np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", q[a[k : k + 50_000]], e[b[k : k + 50_000]]) for k in range(0, len(a), 50_000))])
    return a[exact >= cosine], b[exact >= cosine]


def _compare(book, width: int, cosine: float):
    def run(rows: pa.Table) -> pa.Table:
        entry, query = (rows.filter(pc.equal(rows["asking"], asking)) for asking in (False, True))
        e_id, q_id = entry["vec_id"].to_numpy(), query["vec_id"].to_numpy()
        e_found, q_found = np.zeros(len(e_id), np.int64), np.zeros(len(q_id), np.int64)
        low, root = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if len(e_id) and len(q_id):
            e, q = (_unit_rows(t["vector"].to_pylist(), width) for t in (entry, query))
            code = np.frombuffer(b"".join(entry["code"].to_pylist()), np.uint8).reshape(len(e), -1)
            error, e_copies, q_copies = entry["error"].to_numpy(), entry["copies"].to_numpy(), query["copies"].to_numpy()
            homes, q_home = entry["home"].to_numpy(), query["home"].to_numpy()
            asker, asked = _flat(query["lists"])
            who, where = _flat(entry["lists"])
            looks = np.sort(who * len(book.value.lists) + where)
            for here in np.unique(homes).tolist():
                own, asking = np.flatnonzero(homes == here), asker[asked == here]
                step = max(1, PRODUCTS // len(own))
                for at in range(0, len(asking), step):
                    some = asking[at : at + step]
                    a, b = _linked(book.value, here, q[some], e[own], code[own], error[own], cosine)
                    a, b = some[a], own[b]
                    a, b = a[q_id[a] != e_id[b]], b[q_id[a] != e_id[b]]
                    if not len(a):
                        continue
                    np.add.at(q_found, a, e_copies[b])
                    # the entry finds the query itself if it looks in the query's list; else it is credited here
                    look = b * len(book.value.lists) + q_home[a]
                    silent = looks[np.minimum(np.searchsorted(looks, look), len(looks) - 1)] != look
                    np.add.at(e_found, b[silent], q_copies[a[silent]])
                    low, root = spanning_links(np.concatenate([low, q_id[a]]), np.concatenate([root, e_id[b]]))
        ids = [q_id[q_found > 0], e_id[e_found > 0]]
        counts = [q_found[q_found > 0], e_found[e_found > 0], np.zeros(len(low), np.int64)]
        return pa.table({"a": np.concatenate([*ids, low]), "n": np.concatenate(counts), "b": np.concatenate([*ids, root])})

    return run


def _links(vectors: DataFrame, width: int, total: int, scratch: Scratch, cosine: float) -> DataFrame:
    """(a, n, b) for distinct vectors of one width: partners counted, and links that connect them."""
    spark = scratch.spark
    part = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(min(1.0, SAMPLE / total) * (1 << 30))
    sample = _unit_rows([r["vector"] for r in vectors.where(part).select("vector").toLocalIterator()] or [vectors.first()["vector"]], width)
    block = min(BLOCK, max(1_000, total // 6))
    book = spark.sparkContext.broadcast(Codebook.fit(sample, int(min(MAX_LISTS, max(1, total**0.5))), -(-total // block)))
    kind = "vec_id long, copies long, vector binary, home int, region int, code binary, error double, lists array<int>, asks array<struct<region:int,lists:array<int>>>"
    index = scratch.save(vectors.select("vec_id", "copies", "vector").mapInArrow(_index(book, width, cosine), kind), f"index_{width}")

    blocks = lambda region, name: index.select(region.alias("region")).groupBy("region").agg(F.ceil(F.count("*") / block).alias(name))
    sizes = F.broadcast(blocks(F.col("region"), "entry_blocks").join(blocks(F.explode("asks.region"), "query_blocks"), "region"))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    entries = index.drop("asks").join(sizes, "region").withColumn("e", own("entry_blocks")).withColumn("q", every("query_blocks")).withColumn("asking", F.lit(False))
    queries = index.select("vec_id", "copies", "vector", "home", F.inline("asks")).join(sizes, "region").withColumn("q", own("query_blocks")).withColumn("e", every("entry_blocks")).withColumn("asking", F.lit(True))
    both = entries.unionByName(queries, allowMissingColumns=True).drop("entry_blocks", "query_blocks")
    return both.groupBy("region", "e", "q").applyInArrow(_compare(book, width, cosine), "a long, n long, b long")


def near_vectors(embeddings: DataFrame, scratch: Scratch, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``embeddings`` (vec_id, embedding).

    ``n_links`` counts the other vectors of cosine ``cosine`` or more, and
    ``component_id`` is the smallest vec_id reachable over them.  Vectors that
    are null, empty, zero or not finite link with nothing, and so do vectors
    of different length.  Rows that repeat a vec_id count as vectors of
    their own.  Other columns are ignored.
    """
    units = scratch.save(embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(_units, "vec_id long, unit binary, vector binary"), "units")
    usable = units.where("unit is not null and vec_id is not null")
    distinct = scratch.save(usable.groupBy("unit").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "distinct")
    found = None
    for row in distinct.groupBy((F.octet_length("unit") / 8).cast("int").alias("width")).count().collect():
        same = distinct.where(F.octet_length("unit") == 8 * row["width"])
        links = scratch.save(_links(same, row["width"], row["count"], scratch, cosine), f"links_{row['width']}")
        found = links if found is None else found.union(links)
    if found is None:
        found = scratch.spark.createDataFrame([], "a long, n long, b long")
    groups = connected_components(found.select("a", "b"), scratch, "vectors")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    of = distinct.join(counts, F.col("vec_id") == F.col("node"), "left").drop("node").join(groups, F.col("vec_id") == F.col("node"), "left")
    of = of.select(F.col("unit").alias("_unit"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "vec_id").alias("component"))
    out = units.drop("vector").join(scratch.save(of, "results"), F.col("unit") == F.col("_unit"), "left")
    out = out.select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
