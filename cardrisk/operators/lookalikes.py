"""Legitimate transactions that resemble known fraud most.

Each fraud is compared with whole groups of similar transactions, and a group is
left out only if none of its rows can be among the nearest.  Two bounds tell: the
distance to the nearest rows of a small sample can't be less than that to the
nearest of all, and no row of a group is nearer than the group's centre less its
radius.  Results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk import settings as S
from cardrisk.functions import columns as C
from cardrisk.operators import models as M
from cardrisk.operators.anomaly import model_features
from cardrisk.session import work_folder
from cardrisk.sources import sinks

#: Rows of the sample, and how many of them are centres of groups.
SAMPLE = 2048
CENTRES = 256
#: Most transactions and frauds compared in one task, on average; larger groups are divided.
ROWS = 50_000
FRAUDS = 10_000


def scaled_features(ledger: DataFrame) -> DataFrame:
    """(transaction_id, class, x): the scaled features of rows that have finite values in all of them."""
    finite = C.all_present(S.MODEL_FEATURES)
    for c in S.MODEL_FEATURES:
        finite = finite & (F.abs(c) < float("inf"))
    rows = model_features(ledger).where(finite)
    return M.Scaler.fit(rows).transform(rows).select(S.TXN_ID, S.LABEL, F.array(*S.MODEL_FEATURES).alias("x"))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(S.MODEL_FEATURES))


def distances(rows: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Euclidean distance of each row to one other; equal rows have equal distances."""
    return np.sqrt(((rows - to) ** 2).sum(axis=1))


def nearest(fraud: np.ndarray, rows: np.ndarray, squares: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the ``k`` nearest rows, the lower id first among equals; ``squares`` are the rows' squared lengths."""
    rough = squares - 2 * (rows @ fraud)
    if len(rows) > k:
        # The short form errs in the last digits, so all rows near the cut are measured exactly.
        slack = 1e-12 * (fraud @ fraud + squares.max())
        near = np.flatnonzero(rough <= np.partition(rough, k - 1)[k - 1] + slack)
    else:
        near = np.arange(len(rows))
    exact = distances(rows[near], fraud)
    order = np.lexsort((ids[near], exact))[:k]
    return ids[near][order], exact[order]


def _join_groups(centres: np.ndarray):
    """Puts each transaction into the group of its nearest centre."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = (centres**2).sum(axis=1) / 2
        for batch in batches:
            x = _matrix(batch.column("x"))
            group = np.argmin(half - x @ centres.T, axis=1)
            away = np.sqrt(((x - centres[group]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(group), pa.array(away)], names=[*batch.schema.names, "cell", "away"])

    return run


def _choose_groups(sample: np.ndarray, centres: np.ndarray, radius: np.ndarray, k: int):
    """One row for each fraud and group that may hold one of its ``k`` nearest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A few frauds at a time, as each can need a row for every group.
        for batch in (b.slice(i, 100) for b in batches for i in range(0, len(b), 100)):
            x, cells = _matrix(batch.column("x")), []
            for fraud in x:
                within = np.sort(distances(sample, fraud))[k - 1] if len(sample) >= k else np.inf
                cells.append(np.flatnonzero((distances(centres, fraud) - radius) <= within * (1 + 1e-9) + 1e-9))
            chosen = batch.take(pa.array(np.repeat(np.arange(len(x)), [len(c) for c in cells])))
            yield pa.RecordBatch.from_arrays([*chosen.columns, pa.array(np.concatenate([np.zeros(0, np.int64), *cells]))], names=[*batch.schema.names, "cell"])

    return run


def _compare(k: int):
    def run(frauds: pa.Table, others: pa.Table) -> pa.Table:
        rows, ids, found = _matrix(others["x"]), others[S.TXN_ID].to_numpy(), []
        squares = (rows**2).sum(axis=1)
        if len(rows):
            found = [nearest(fraud, rows, squares, ids, k) for fraud in _matrix(frauds["x"])]
        owner = np.repeat(frauds["fraud_id"].to_numpy()[: len(found)], [len(i) for i, _ in found])
        pick = lambda place, kind: np.concatenate([np.zeros(0, kind), *(f[place] for f in found)])
        return pa.table({"fraud_id": owner, "lookalike_id": pick(0, np.int64), "distance": pick(1, float)})

    return run


def _share(parts: str) -> Column:
    """Deals the rows of a group out to its parts."""
    return F.pmod(F.xxhash64("id"), F.col(parts))


def fraud_lookalikes(ledger: DataFrame, k: int = 5, rows_per_task: int = ROWS, frauds_per_task: int = FRAUDS, centres: int = CENTRES) -> DataFrame:
    """(fraud_id, rank, lookalike_id, distance): the ``k`` legitimate transactions nearest to each fraud, or all if fewer.

    Rows with a missing or infinite feature take no part.  Ties go to the lower id.
    """
    spark, out = ledger.sparkSession, work_folder(ledger.sparkSession, "fraud_lookalikes")
    sinks.write_table(scaled_features(ledger), out, "scaled")
    scaled = sinks.read_back(spark, out, "scaled")
    frauds = scaled.where(F.col(S.LABEL) == 1).select(F.col(S.TXN_ID).alias("fraud_id"), "x")
    legitimate = scaled.where(F.col(S.LABEL) == 0).select(S.TXN_ID, "x")
    picked = legitimate.orderBy(F.xxhash64(S.TXN_ID), S.TXN_ID).limit(SAMPLE).collect()
    sample = np.array([r["x"] for r in picked]).reshape(-1, len(S.MODEL_FEATURES))
    middle = sample[:centres]
    if not len(sample):
        return spark.createDataFrame([], "fraud_id long, rank int, lookalike_id long, distance double")

    grouped = legitimate.mapInArrow(_join_groups(middle), f"{S.TXN_ID} long, x array<double>, cell long, away double")
    sinks.write_table(grouped, out, "grouped")
    grouped = sinks.read_back(spark, out, "grouped")
    radius = np.full(len(middle), -np.inf)
    sizes = grouped.groupBy("cell").agg(F.max("away").alias("radius"), F.count("*").alias("rows"))
    for r in sizes.collect():  # one row for each centre
        radius[r["cell"]] = r["radius"]
    sinks.write_table(frauds.mapInArrow(_choose_groups(sample, middle, radius, k), "fraud_id long, x array<double>, cell long"), out, "chosen")
    chosen = sinks.read_back(spark, out, "chosen")

    pieces = lambda n, most: F.ceil(F.col(n) / F.lit(most)).cast("long")
    parts = sizes.join(chosen.groupBy("cell").agg(F.count("*").alias("frauds")), "cell")
    parts = F.broadcast(parts.select("cell", pieces("rows", rows_per_task).alias("row_parts"), pieces("frauds", frauds_per_task).alias("fraud_parts")))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    left = chosen.withColumn("id", F.col("fraud_id")).join(parts, "cell").select("fraud_id", "x", "cell", _share("fraud_parts").alias("a"), each("row_parts").alias("b"))
    right = grouped.withColumn("id", F.col(S.TXN_ID)).join(parts, "cell").select(S.TXN_ID, "x", "cell", _share("row_parts").alias("b"), each("fraud_parts").alias("a"))
    key = ["cell", "a", "b"]
    near = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(_compare(k), "fraud_id long, lookalike_id long, distance double")
    rank = F.row_number().over(Window.partitionBy("fraud_id").orderBy("distance", "lookalike_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("fraud_id", "rank", "lookalike_id", "distance")
