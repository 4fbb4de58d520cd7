"""Batch jobs: ingest, rule scoring, export, the query set and the eight-stage run."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cardrisk import catalog
from cardrisk import settings as S
from cardrisk.plans import end_to_end, export, ingest, rule_scoring
from cardrisk.sources import sinks
from cardrisk.sources import tables as T

from .helpers import assert_same_rows, rows_of


def test_ingest_loads_distinct_valid_rows(spark, odd, tmp_path):
    raw = T.raw_feed(spark, odd)
    out = str(tmp_path / "store")
    res = ingest.run(spark, raw, out)
    assert res.status in ("PASS", "WARN")
    led = T.ledger(spark, out)
    distinct = raw.distinct()
    ok = distinct.where(
        F.col("Time").isNotNull() & F.col("Amount").isNotNull() & ~F.isnan("Amount") & (F.col("Amount") >= 0) & F.col("Class").isin(0, 1)
    )
    assert led.count() == ok.count() == res.rows
    assert sorted(r[0] for r in led.select(S.TXN_ID).collect()) == list(range(1, res.rows + 1))
    quarantined = spark.read.parquet(sinks.table_path(out, "quarantine"))
    assert quarantined.count() == distinct.count() - ok.count()
    assert spark.read.parquet(sinks.table_path(out, "fraud_alerts")).count() == 0
    first = led.orderBy(S.TXN_ID).first()
    assert first[S.TXN_TIME] == ok.agg(F.min("Time")).collect()[0][0]


def test_rule_job_numbers_alerts_and_keeps_other_sources(spark, sf001, tmp_path):
    out = str(tmp_path / "rules")
    run_at = dt.datetime(2025, 1, 2, 3, 4, 5)
    alerts = T.alerts(spark, sf001)
    got = rule_scoring.run(spark, T.ledger(spark, sf001), T.rule_catalog(spark, sf001), alerts, out, run_at)
    rows = got.orderBy("alert_id").collect()
    largest = alerts.where(F.col("alert_source") == S.ANOMALY_SOURCE).agg(F.max("alert_id")).first()[0]
    assert [r["alert_id"] for r in rows] == list(range(largest + 1, largest + len(rows) + 1))
    order = {n: i for i, n in enumerate(["rule_high_value", "rule_high_value_rapid", "rule_night_high_value"])}
    keys = [(order[r["alert_source"]], r[S.TXN_ID]) for r in rows]
    assert keys == sorted(keys)
    assert all(r["created_at"] == run_at for r in rows)
    table = spark.read.parquet(sinks.table_path(out, "fraud_alerts"))
    assert table.where(F.col("alert_source") == S.ANOMALY_SOURCE).count() == alerts.where(F.col("alert_source") == S.ANOMALY_SOURCE).count()
    again = rule_scoring.run(spark, T.ledger(spark, sf001), T.rule_catalog(spark, sf001), alerts, str(tmp_path / "rules2"), run_at)
    assert_same_rows(rows_of(again), rows_of(got))


def test_export_writes_each_view(spark, sf001, tmp_path):
    out = str(tmp_path / "export")
    res = {r["view_name"]: r["rows"] for r in export.run(spark, T.ledger(spark, sf001), T.alerts(spark, sf001), T.predictions(spark, sf001), out).collect()}
    assert len(res) == 7
    assert res["vw_transaction_monitoring"] == T.ledger(spark, sf001).count()
    assert spark.sql("SELECT COUNT(*) FROM vw_hourly_analysis").collect()[0][0] == res["vw_hourly_analysis"]
    header = open([os.path.join(out, "vw_class_overview", f) for f in os.listdir(os.path.join(out, "vw_class_overview")) if f.endswith(".csv")][0]).readline()
    assert header.strip() == "class,txns,share_pct,total_amount"


def test_query_set_reports_every_query(spark, sf001):
    got = {r["query_name"]: r for r in catalog.sql_analytics_job(spark, sf001).collect()}
    assert len(got) == 23 and all(r["status"] == "ok" for r in got.values())
    assert got["fraud_rate"]["rows"] == 1


def test_query_set_isolates_failures(spark, sf001, tmp_path):
    from cardrisk.plans import analytics_run

    def broken(spark, folder):
        raise RuntimeError("made-up failure for the test")

    got = {r["query_name"]: r for r in analytics_run.run(spark, sf001, {"bad": broken, "fraud_rate": catalog.fraud_rate}, str(tmp_path)).collect()}
    assert got["bad"]["status"] == "failed" and "made-up failure" in got["bad"]["error"] and got["bad"]["rows"] is None
    assert got["fraud_rate"]["status"] == "ok"


@pytest.mark.slow
def test_eight_stages_and_resume(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "run")
    raw = T.raw_feed(spark, folder)
    calls = []

    def stop_at_six(no):
        calls.append(no)
        if no == 6 and calls.count(6) == 1:
            raise RuntimeError("made-up stop for the test")

    first = {r["stage_no"]: r["status"] for r in end_to_end.run(spark, raw, out, T.rule_catalog(spark, folder), stage_hook=stop_at_six).collect()}
    assert first[6] == "failed" and first[5] == "ok" and first[8] == "ok"
    assert spark.read.parquet(sinks.table_path(out, "stage_errors")).count() == 1
    second = {r["stage_no"]: r for r in end_to_end.run(spark, raw, out, T.rule_catalog(spark, folder), stage_hook=stop_at_six).collect()}
    assert all(r["status"] == "ok" and r["seconds"] >= 0 for r in second.values())
    clean = str(tmp_path / "clean")
    third = {r["stage_no"]: r["status"] for r in end_to_end.run(spark, raw, clean, T.rule_catalog(spark, folder)).collect()}
    assert set(third.values()) == {"ok"}
    tables = [("stage1", "extra_columns"), ("stage4", "card_transactions"), ("stage5", "rule_risk"), ("stage6", "split"), ("stage7", "anomaly_scores"), ("stage7", "top_k_sweep"), ("", "stage_errors")]
    for stage, name in tables:
        a, b = (spark.read.parquet(sinks.table_path(os.path.join(run, stage), name)) for run in (out, clean))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    for name in ("experiment_log", "anomaly_log"):
        a, b = (sinks.read_log(spark, sinks.table_path(run, name)).drop("run_at", "experiment_at") for run in (out, clean))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    views = [os.path.join("stage8", v) for v in ("vw_alert_overview", "vw_transaction_monitoring")]
    for view in views:
        a, b = (spark.read.option("header", True).csv(os.path.join(run, view)) for run in (out, clean))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, view
    summary = spark.read.parquet(sinks.table_path(out, "run_summary")).collect()[0]
    assert summary["exit_status"] == 0
