"""Running data-quality counts of the raw feed as it arrives.

The stream is aggregated by every column (NULL = NULL and NaN = NaN as
grouping keys), counting copies of each distinct row in the checkpointed
state -- so copies that arrive in different micro-batches still meet.  Each
batch writes the changed groups; copy counts only grow, so the current
state of a group is its largest count.  Every quality figure derives from
the distinct rows and their copy counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk import settings as S
from cardrisk.sources.tables import RAW_SCHEMA
from cardrisk.streaming.common import file_stream, run_once, write_epoch


def start(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None):
    rows = file_stream(spark, source, RAW_SCHEMA, max_files_per_trigger)
    grouped = rows.groupBy(*S.RAW_REQUIRED).agg(F.count(F.lit(1)).alias("copies"))

    def sink(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, out, "groups", epoch)

    return (
        grouped.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", os.path.join(out, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def current(spark: SparkSession, out: str) -> DataFrame:
    g = spark.read.parquet(os.path.join(out, "groups")).drop("epoch")
    latest = g.groupBy(*S.RAW_REQUIRED).agg(F.max("copies").alias("copies"))
    missing = sum(
        (F.when(F.col(c).isNull() | F.isnan(F.col(c)), 1).otherwise(0) for c in [S.RAW_TIME, *S.RAW_COMPONENTS, S.RAW_AMOUNT]),
        F.when(F.col(S.RAW_LABEL).isNull(), 1).otherwise(0),
    )
    amt, lab, n = F.col(S.RAW_AMOUNT), F.col(S.RAW_LABEL), F.col("copies")
    zero = F.lit(0).cast("bigint")
    return latest.agg(
        F.coalesce(F.sum(n), zero).cast("bigint").alias("rows"),
        F.coalesce(F.sum(n * missing), zero).cast("bigint").alias("missing_cells"),
        F.coalesce(F.sum(n - 1), zero).cast("bigint").alias("duplicate_rows"),
        F.coalesce(F.sum(F.when(amt.isNull() | F.isnan(amt) | (amt < 0), n)), zero).cast("bigint").alias("bad_amounts"),
        F.coalesce(F.sum(F.when(lab.isNotNull() & ~lab.isin(0, 1), n)), zero).cast("bigint").alias("bad_labels"),
        F.coalesce(F.sum(F.when(lab == 1, n)), zero).cast("bigint").alias("positives"),
    )


def run_to_completion(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    run_once(start(spark, source, out, max_files_per_trigger))
    return current(spark, out)
