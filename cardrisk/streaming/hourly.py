"""Hourly fraud-rate view maintained from a stream of ledger rows.

A stateful aggregation keeps (txns, fraud) per hour of the daily cycle; in
update mode each micro-batch emits the hours it changed with their running
totals, written under that batch's epoch.  The current view takes, per hour,
the row of the latest epoch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk import settings as S
from cardrisk.functions import columns as C
from cardrisk.sources.tables import LEDGER_SCHEMA
from cardrisk.streaming.common import file_stream, run_once, write_epoch


def start(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None, available_now: bool = True):
    rows = file_stream(spark, source, LEDGER_SCHEMA, max_files_per_trigger)
    agg = rows.groupBy(C.whole_hour_of_day().alias("hour_bucket")).agg(
        F.count(F.lit(1)).alias("txns"), F.sum(F.when(F.col(S.LABEL) == 1, 1).otherwise(0)).alias("fraud")
    )

    def sink(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, out, "updates", epoch)

    writer = agg.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", os.path.join(out, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current(spark: SparkSession, out: str) -> DataFrame:
    """The hourly view as of the latest processed micro-batch."""
    u = spark.read.parquet(os.path.join(out, "updates"))
    latest = u.groupBy("hour_bucket").agg(F.max_by(F.struct("txns", "fraud"), F.col("epoch")).alias("r"))
    return latest.select(
        F.col("hour_bucket").cast("int"),
        F.col("r.txns").cast("bigint").alias("txns"),
        F.col("r.fraud").cast("bigint").alias("fraud"),
        C.round_half_away(C.pct("r.fraud", "r.txns"), 4).alias("fraud_rate_pct"),
    )


def run_to_completion(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    run_once(start(spark, source, out, max_files_per_trigger))
    return current(spark, out)
