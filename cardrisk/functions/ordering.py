"""Whole-table order without a single partition.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task.  The helpers here give the same answers -- dense row numbers, the
previous row's value and running sums in a global order -- while the work
stays spread over the cluster:

1. Spark deals the rows out by ranges of the whole order key, so rows that are
   equal in the first columns are still told apart by the last.  The number of
   a row's partition is kept as its bucket, in a table written once.
2. A window partitioned by bucket computes the local answer.
3. One small aggregate per bucket (count, sums, last row) is turned into
   per-bucket offsets and broadcast back.  It has a row per bucket, however
   many rows the data have.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.session import work_folder

BUCKET = "_order_bucket"


def _order_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def bucketed(df: DataFrame, order: Sequence[str | Column], buckets: int | None = None) -> DataFrame:
    """``df`` with a BIGINT column ``_order_bucket`` that never decreases along ``order``.

    Without ``buckets``, Spark chooses their number as for any shuffle.
    """
    columns = _order_columns(order)
    placed = df.repartitionByRange(buckets, *columns) if buckets else df.repartitionByRange(*columns)
    placed = placed.withColumn(BUCKET, F.spark_partition_id().cast("long"))
    path = work_folder(df.sparkSession, "order")
    placed.write.parquet(path)
    return df.sparkSession.read.schema(placed.schema).parquet(path)


def _local_window(order) -> Window:
    return Window.partitionBy(BUCKET).orderBy(*_order_columns(order))


def with_row_number(df: DataFrame, order: Sequence[str | Column], name: str, *, buckets: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N in ascending ``order``, which must be a total order (end it with a key)."""
    b = bucketed(df, order, buckets)
    sizes = b.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("bigint").alias("_offset"))
    out = b.join(F.broadcast(offsets), BUCKET).withColumn(
        name, (F.row_number().over(_local_window(order)) + F.col("_offset")).cast("bigint")
    )
    return out.drop(BUCKET, "_offset")


def with_previous(
    df: DataFrame, order: Sequence[str | Column], value: str, name: str, *, buckets: int | None = None
) -> DataFrame:
    """Add ``name`` = ``value`` of the row just before in ascending ``order``; NULL for the first row."""
    b = bucketed(df, order, buckets)
    cols = _order_columns(order)
    if isinstance(order[0], str) and order[0] == value:
        # The last row of a bucket holds its largest leading key: a plain (hash) max.
        last = b.groupBy(BUCKET).agg(F.max(value).alias("_v"))
    else:
        last = b.groupBy(BUCKET).agg(
            F.max(F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(cols)], F.col(value).alias("_v")))["_v"].alias("_v")
        )
    carry = last.select(BUCKET, F.lag("_v").over(Window.orderBy(BUCKET)).alias("_carry"))
    w = _local_window(order)
    out = b.join(F.broadcast(carry), BUCKET).withColumn(
        name, F.when(F.row_number().over(w) == 1, F.col("_carry")).otherwise(F.lag(value).over(w))
    )
    return out.drop(BUCKET, "_carry")


def with_running_sums(
    df: DataFrame,
    order: Sequence[str | Column],
    sums: dict[str, str | Column],
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Add inclusive running sums: for each (name, column), the sum of column over rows up to this one."""
    b = bucketed(df, order, buckets)
    exprs = {k: (F.col(v) if isinstance(v, str) else v) for k, v in sums.items()}
    totals = b.groupBy(BUCKET).agg(*[F.sum(e).alias(f"_t_{k}") for k, e in exprs.items()])
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        BUCKET, *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)).alias(f"_o_{k}") for k in exprs]
    )
    w = _local_window(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = b.join(F.broadcast(offsets), BUCKET)
    for k, e in exprs.items():
        out = out.withColumn(k, F.sum(e).over(w) + F.col(f"_o_{k}"))
    return out.drop(BUCKET, *[f"_o_{k}" for k in exprs])
