"""Exact search for the vectors with the largest inner product.

Vectors are grouped by length.  A query first meets the longest vectors of all; its
k-th best score there is a floor for every later one.  Divided by the lengths of
query and group, the floor becomes the least cosine that a vector of this group needs.
Groups that no cosine can lift to the floor are skipped.  In the others each query
takes the cheaper of two ways to narrow the candidates: by length alone, or, if the
cosine is high, by the range in which the candidate's value at the query's largest
coordinate must lie.  What is left is multiplied out.

Large groups are cut into blocks, so neither a group nor the queries have to fit
into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from cardrisk.llm.scratch import Scratch

TOP = 20
SCALE = 64
#: The longest vector of a group is at most so many times as long as the shortest.
SPREAD = 1.05
#: Long vectors that give each query its floor.
SEEDS = 2_000
#: Rows and queries of one comparison.
ROWS, QUERIES = 8_192, 1_024
#: The product of two shorter vectors fits into 64 bits.
MAX_LENGTH = 2.0**31


def _scaled(scale: int):
    """Whole components as bytes, and the vector's length; both null for vectors that take no part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, lengths = [], []
            for values in batch.column("embedding").to_pylist():
                x = np.array([np.nan if v is None else v for v in values or [np.nan]], float)
                with np.errstate(over="ignore", invalid="ignore"):
                    x = np.floor(scale * x)
                    length = float(np.sqrt((x * x).sum()))
                usable = length < MAX_LENGTH
                data.append(x.tobytes() if usable else None)
                lengths.append(length if usable else None)
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "asks": batch.column("asks"), "data": pa.array(data, pa.binary()), "length": pa.array(lengths, pa.float64())})

    return run


def _matrix(column, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), float).reshape(-1, width)


def _products(rows: np.ndarray, query: np.ndarray, bound: float) -> np.ndarray:
    """Exact inner products; ``bound`` is the product of the largest lengths."""
    return (rows @ query).astype(np.int64) if bound < 2**53 else rows.astype(np.int64) @ query.astype(np.int64)


def _floors(seeds, groups, k: int):
    """For each query, its k-th best score among the seeds and the groups that can reach it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            floors, reached = [], []
            for row, data, length in zip(batch.column("row").to_pylist(), batch.column("data").to_pylist(), batch.column("length").to_pylist()):
                width, floor = len(data) // 8, -np.inf
                numbers, table, longest = seeds.value.get(width, ([], None, 0.0))
                if len(numbers):
                    score = _products(table, np.frombuffer(data), longest * length)[numbers != row]
                    floor = float(np.partition(score, -k)[-k]) if len(score) >= k else floor
                floors.append(floor)
                # a floor of 0 or less rules out no length
                reached.append([g for g, most in groups.value[width] if floor <= 0 or most * length * (1 + 1e-9) >= floor])
            columns = {c: batch.column(c) for c in ("row", "vec_id", "data", "length")}
            yield pa.RecordBatch.from_pydict(columns | {"floor": pa.array(floors, pa.float64()), "groups": pa.array(reached, pa.list_(pa.int64()))})

    return run


def candidates(query: np.ndarray, length: float, floor: float, lengths: np.ndarray, by_value: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Rows of a group that can reach ``floor``, by the cheaper of the two ways.

    Rows are sorted by falling length; ``by_value`` has the sorted values of their
    unit vectors at the query's largest coordinate, and ``order`` the rows in that order.
    """
    if floor <= 0 or not length:
        return np.arange(len(lengths))
    enough = int(np.searchsorted(-lengths, -floor / length * (1 - 1e-9), side="right"))
    cosine = floor / (length * lengths[0])
    if cosine >= 1:
        return np.arange(enough)
    own = min(1.0, np.abs(query).max() / length)
    turn, tilt = np.arccos(cosine), np.arccos(own)
    low, high = np.cos(min(np.pi, tilt + turn)) - 1e-9, np.cos(max(0.0, tilt - turn)) + 1e-9
    if query[np.abs(query).argmax()] < 0:
        low, high = -high, -low
    a, b = np.searchsorted(by_value, low), np.searchsorted(by_value, high, side="right")
    return order[a:b] if b - a < enough else np.arange(enough)


def _search(k: int):
    """The k best rows of a block for each of its queries."""

    def run(table: pa.Table) -> pa.Table:
        entry, query = (table.filter(pc.equal(table["asking"], x)) for x in (False, True))
        out = {"query": [], "query_id": [], "row": [], "vec_id": [], "score": []}
        if len(entry) and len(query):
            entry = entry.sort_by([("length", "descending")])
            width = len(entry["data"][0].as_py()) // 8
            rows, asks = _matrix(entry["data"], width), _matrix(query["data"], width)
            lengths, numbers, ids = (entry[c].to_numpy() for c in ("length", "row", "vec_id"))
            unit = (rows / np.maximum(lengths, 1e-300)[:, None]).T
            order = np.argsort(unit, axis=1)
            values = np.take_along_axis(unit, order, axis=1)
            for x, row, vec_id, length, floor in zip(asks, query["row"].to_pylist(), query["vec_id"].to_pylist(), query["length"].to_pylist(), query["floor"].to_pylist()):
                top = int(np.abs(x).argmax())
                at = candidates(x, length, floor, lengths, values[top], order[top])
                score = _products(rows[at], x, length * lengths[0])
                good = (score >= floor) & (numbers[at] != row)
                at, score = at[good], score[good]
                if len(at) > k:
                    keep = score >= np.partition(score, -k)[-k]
                    at, score = at[keep], score[keep]
                best = np.lexsort((numbers[at], ids[at], -score))[:k]
                for name, found in (("query", np.full(len(best), row)), ("query_id", np.full(len(best), vec_id)), ("row", numbers[at[best]]), ("vec_id", ids[at[best]]), ("score", score[best])):
                    out[name].append(found)
        return pa.table({name: np.concatenate([np.zeros(0, np.int64), *found]) for name, found in out.items()})

    return run


def top_products(vectors: DataFrame, queries: Column, scratch: Scratch, k: int = TOP, scale: int = SCALE) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that ``queries`` picks, the ``k`` others of largest inner product.

    Components count as floor(scale * x).  Equal scores rank by smaller vec_id.
    A query with fewer than ``k`` others gets them all.  Vectors that are null
    or empty, or hold nulls or values that aren't finite, take no part, nor do rows with
    a null vec_id and vectors so long that a score could outgrow 64 bits.  Only vectors
    of the same width are compared.  Rows that repeat a vec_id are vectors
    of their own.  Other columns are ignored.
    """
    spark = scratch.spark
    picked = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.coalesce(queries, F.lit(False)).alias("asks")).where("vec_id is not null")
    scaled = picked.mapInArrow(_scaled(scale), "vec_id long, asks boolean, data binary, length double").where("data is not null")
    group = F.when(F.col("length") > 0, F.floor(F.log("length") / float(np.log(SPREAD)))).otherwise(-1)
    width_of_data = (F.octet_length("data") / 8).cast("int")
    rows = scratch.save(scaled.withColumns({"row": F.monotonically_increasing_id(), "width": width_of_data, "group": group}), "rows")

    # One row for each width and step of length, however many vectors there are.
    sizes = rows.groupBy("width", "group").agg(F.max("length").alias("most"), F.ceil(F.count("*") / ROWS).alias("blocks")).collect()
    groups: dict[int, list] = {}
    for r in sizes:
        groups.setdefault(r["width"], []).append((r["group"], r["most"]))
    seeds = {}
    for width in groups:
        longest = rows.where(F.col("width") == width).orderBy(F.desc("length"), "row").limit(SEEDS).select("row", "data", "length").toArrow()
        seeds[width] = longest["row"].to_numpy(), _matrix(longest["data"], width), longest["length"][0].as_py()
    share = spark.sparkContext.broadcast
    asks = rows.where("asks").mapInArrow(_floors(share(seeds), share(groups), k), "row long, vec_id long, data binary, length double, floor double, groups array<long>")
    asks = scratch.save(asks.withColumns({"width": width_of_data, "group": F.explode("groups")}).drop("groups"), "asks")

    blocks = spark.createDataFrame([(r["width"], r["group"], r["blocks"]) for r in sizes], "width int, group long, blocks long")
    met = asks.groupBy("width", "group").agg(F.ceil(F.count("*") / QUERIES).alias("turns"))
    blocks = F.broadcast(blocks.join(F.broadcast(met), ["width", "group"]))
    own = lambda n: F.pmod(F.xxhash64("row"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    columns = ["width", "group", "e", "q", "row", "vec_id", "data", "length", "floor", "asking"]
    entries = rows.withColumn("floor", F.lit(0.0)).join(blocks, ["width", "group"]).withColumn("e", own("blocks")).withColumn("q", every("turns")).withColumn("asking", F.lit(False))
    asking = asks.join(blocks, ["width", "group"]).withColumn("q", own("turns")).withColumn("e", every("blocks")).withColumn("asking", F.lit(True))
    both = entries.select(columns).union(asking.select(columns))
    found = both.groupBy("width", "group", "e", "q").applyInArrow(_search(k), "query long, query_id long, row long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
