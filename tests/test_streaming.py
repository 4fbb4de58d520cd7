"""Streaming jobs end in the same state as their batch counterparts, across batches and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cardrisk import catalog
from cardrisk.operators import rules as R
from cardrisk.sources import tables as T
from cardrisk.streaming import feed_quality, hourly
from cardrisk.streaming import rule_alerts as stream_rules

from .helpers import assert_same_rows, rows_of


def split_files(df, folder, parts, order_col=None):
    """Write df as several Parquet files whose order scrambles time (late rows arrive last)."""
    keyed = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns[:2]), F.lit(parts)))
    keyed.repartition(parts, "_part").drop("_part").write.mode("overwrite").parquet(folder)
    return folder


def test_hourly_stream_matches_view_after_restart(spark, sf001, tmp_path):
    led = T.ledger(spark, sf001)
    src = split_files(led, str(tmp_path / "src"), 4)
    out = str(tmp_path / "out")
    q = hourly.start(spark, src, out, max_files_per_trigger=1)
    q.awaitTermination()
    first = rows_of(hourly.current(spark, out))
    # a second run from the same checkpoint finds nothing new and counts nothing twice
    hourly.start(spark, src, out, max_files_per_trigger=1).awaitTermination()
    again = rows_of(hourly.current(spark, out))
    want = rows_of(catalog.vw_hourly_analysis(spark, sf001))
    assert_same_rows(first, want)
    assert_same_rows(again, want)
    files = [f for f in os.listdir(src) if f.endswith(".parquet")]
    assert len(os.listdir(os.path.join(out, "updates"))) == len(files) > 1


def test_feed_quality_stream_counts_copies_across_batches(spark, odd, tmp_path):
    raw = T.raw_feed(spark, odd)
    src = split_files(raw, str(tmp_path / "src"), 3)
    got = feed_quality.run_to_completion(spark, src, str(tmp_path / "out"), max_files_per_trigger=1).collect()[0]
    rows = raw.count()
    assert got["rows"] == rows
    assert got["duplicate_rows"] == rows - raw.distinct().count()
    report = {r["check_no"]: r for r in catalog.quality_report(spark, odd).collect()}
    assert got["missing_cells"] == report[3]["n"]
    assert got["bad_amounts"] == report[5]["n"]
    assert got["positives"] == raw.where(F.col("Class") == 1).count()
    assert got["bad_labels"] == raw.where(F.col("Class").isNotNull() & ~F.col("Class").isin(0, 1)).count()


def test_rule_alert_stream_matches_batch_with_late_rows(spark, sf001, tmp_path):
    led = T.ledger(spark, sf001)
    src = split_files(led, str(tmp_path / "src"), 5)
    got = stream_rules.run_to_completion(
        spark, src, led, T.rule_catalog(spark, sf001), str(tmp_path / "out"), max_files_per_trigger=1
    )
    want = catalog.rule_alerts(spark, sf001)
    assert_same_rows(rows_of(got.select(*want.columns)), rows_of(want))


def test_rule_alert_stream_with_fixed_thresholds(spark, sf001, tmp_path):
    led = T.ledger(spark, sf001)
    rules = R.load_rules(T.rule_catalog(spark, sf001))
    thr = R.thresholds_from_values(spark, rules, {r.name: 100.0 for r in rules})
    got = stream_rules.run_to_completion(spark, f"{sf001}/card_transactions.parquet", led, T.rule_catalog(spark, sf001), str(tmp_path / "o"), thresholds=thr)
    want = R.rule_alerts(R.flag(led.select("transaction_id", "transaction_time", "amount", "class"), rules, thr), rules).drop("rule_order")
    assert_same_rows(rows_of(got.select(*want.columns)), rows_of(want))
