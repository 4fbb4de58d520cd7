"""Rule alerts kept current while ledger rows stream in, late rows included.

Thresholds are fixed before the stream starts.  The gap rule needs each
row's predecessor on the whole timeline, and a late row changes the gap of
the row after it, so every micro-batch:

1. appends its rows to a snapshot partitioned by hour bucket (floor(t / 3600));
2. records the last (time, id) of each bucket it touched;
3. recomputes rule hits for the touched buckets and the next non-empty
   bucket after each -- the only rows whose predecessor can have changed --
   taking each bucket's first predecessor from the bucket summary;
4. writes the alerts of those buckets under its epoch.

The alert table is, per bucket, the alerts of the latest epoch that
recomputed it: an upsert by (alert_source, transaction_id) at bucket grain,
and alerts invalidated by a late row are withdrawn.  Work per batch is
bounded by the touched buckets, not the whole ledger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardrisk import settings as S
from cardrisk.operators import rules as R
from cardrisk.sources.store import exists
from cardrisk.sources.tables import LEDGER_SCHEMA
from cardrisk.streaming.common import file_stream, run_once, write_epoch

BUCKET_SECONDS = 3600.0


def _bucket(t):
    return F.floor(t / F.lit(BUCKET_SECONDS)).cast("bigint")


def _read(spark: SparkSession, out: str, name: str, upto: int) -> DataFrame:
    return spark.read.parquet(os.path.join(out, name)).where(F.col("epoch") <= upto)


def process_batch(spark: SparkSession, batch: DataFrame, epoch: int, out: str, rules: list[R.Rule], thresholds: DataFrame) -> None:
    rows = batch.select(S.TXN_ID, S.TXN_TIME, S.AMOUNT, S.LABEL).withColumn("bucket", _bucket(F.col(S.TXN_TIME)))
    # One file per touched bucket: later batches read back only the buckets they recompute.
    write_epoch(rows.repartition("bucket"), out, "rows", epoch, ["bucket"])
    last = rows.groupBy("bucket").agg(F.max(F.struct(S.TXN_TIME, S.TXN_ID)).alias("last"))
    write_epoch(last, out, "bucket_last", epoch)

    summary = _read(spark, out, "bucket_last", epoch).groupBy("bucket").agg(F.max("last").alias("last"))
    summary = summary.select(
        "bucket",
        F.lag(F.col("last." + S.TXN_TIME)).over(Window.orderBy("bucket")).alias("carry"),  # one row per bucket
        F.lead("bucket").over(Window.orderBy("bucket")).alias("next_bucket"),
    ).cache()
    touched = [r["bucket"] for r in spark.read.parquet(os.path.join(out, "rows", f"epoch={int(epoch)}")).select("bucket").distinct().collect()]
    nxt = summary.where(F.col("bucket").isin(touched)).select("next_bucket").collect()
    redo = sorted({*touched, *[r["next_bucket"] for r in nxt if r["next_bucket"] is not None]})
    if not redo:
        summary.unpersist()
        return
    snap = _read(spark, out, "rows", epoch).where(F.col("bucket").isin(redo)).drop("epoch")
    w = Window.partitionBy("bucket").orderBy(S.TXN_TIME, S.TXN_ID)
    with_prev = snap.join(F.broadcast(summary.select("bucket", "carry")), "bucket").withColumn(
        "_prev", F.when(F.row_number().over(w) == 1, F.col("carry")).otherwise(F.lag(S.TXN_TIME).over(w))
    )
    gaps = with_prev.withColumn("gap_sec", F.col(S.TXN_TIME) - F.col("_prev")).drop("_prev", "carry")
    hour = F.pmod(F.col(S.TXN_TIME), F.lit(float(S.SECONDS_PER_DAY))) / F.lit(float(S.SECONDS_PER_HOUR))
    flagged = gaps.crossJoin(F.broadcast(thresholds)).withColumn(S.HOUR_OF_DAY, hour)
    flagged = flagged.withColumns({r.hit: R.predicate(r, F.col("gap_sec"), F.col(S.HOUR_OF_DAY)) for r in rules})
    alerts = R.rule_alerts(flagged, rules, keep=["bucket"]).drop("rule_order")
    write_epoch(alerts, out, "alerts", epoch)
    write_epoch(spark.createDataFrame([(int(b),) for b in redo], "bucket bigint"), out, "recomputed", epoch)
    summary.unpersist()


def start(
    spark: SparkSession,
    source: str,
    out: str,
    rules: list[R.Rule],
    thresholds: DataFrame,
    max_files_per_trigger: int | None = None,
):
    """Start the stream; ``thresholds`` is one row with a column per rule threshold (see rules.flag)."""
    thr = thresholds.cache()
    stream = file_stream(spark, source, LEDGER_SCHEMA, max_files_per_trigger)

    def sink(batch: DataFrame, epoch: int) -> None:
        process_batch(spark, batch, epoch, out, rules, thr)

    return (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", os.path.join(out, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def current(spark: SparkSession, out: str) -> DataFrame:
    """The alert table: per bucket, the alerts of the latest epoch that recomputed it."""
    if not exists(spark, os.path.join(out, "recomputed")):
        return spark.createDataFrame([], "transaction_id bigint, alert_source string, alert_type string, risk_score double, alert_status string")
    rec = spark.read.parquet(os.path.join(out, "recomputed"))
    latest = rec.groupBy("bucket").agg(F.max("epoch").alias("epoch"))
    alerts = spark.read.parquet(os.path.join(out, "alerts"))
    return alerts.join(latest, ["bucket", "epoch"]).select(S.TXN_ID, "alert_source", "alert_type", "risk_score", "alert_status")


def run_to_completion(
    spark: SparkSession,
    source: str,
    ledger_for_thresholds: DataFrame,
    catalog: DataFrame,
    out: str,
    thresholds: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    rules = R.load_rules(catalog)
    thr = thresholds if thresholds is not None else R.thresholds_row(ledger_for_thresholds, rules)
    run_once(start(spark, source, out, rules, thr, max_files_per_trigger))
    return current(spark, out)
