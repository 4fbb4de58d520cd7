"""The shared table store, the jobs that update it, and the log of alert statuses, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cardrisk import catalog
from cardrisk.operators import alert_status as AS
from cardrisk.operators import quality
from cardrisk.session import log_folder
from cardrisk.sources import sinks, tables
from cardrisk.sources.store import StoreConflict, TableStore

from .helpers import assert_same_rows, rows_of

START = dt.datetime(2024, 5, 1, 12)


def changes_of(spark, rows):
    """(change_id, alert_id, status, hours after the start) as a log of changes."""
    return spark.createDataFrame([(c, a, s, START + dt.timedelta(hours=h)) for c, a, s, h in rows], tables.STATUS_CHANGE_SCHEMA)


def alerts_of(spark, ids, source="rule_high_value", status="New"):
    return spark.createDataFrame([(i, 10 * i, source, None, None, status, START) for i in ids], tables.ALERT_SCHEMA)


def test_publishing_replaces_tables_together(spark, tmp_path):
    root = str(tmp_path / "store")
    first = TableStore(spark, root, base="/nowhere")
    assert first.path("a") == "/nowhere/a.parquet"
    first.publish({"a": spark.range(2), "b": spark.range(3)})
    reader = TableStore(spark, root)
    first.publish({"a": spark.read.parquet(first.path("a")).union(spark.range(5))}, {"view": "versions/x"})
    assert spark.read.parquet(reader.path("a")).count() == 2
    now = TableStore(spark, root)
    assert (spark.read.parquet(now.path("a")).count(), spark.read.parquet(now.path("b")).count()) == (7, 3)
    assert now.exports() == {"view": f"{root}/versions/x"}
    with pytest.raises(StoreConflict):
        reader.publish({"a": spark.range(1)})
    assert TableStore(spark, root).path("a") == now.path("a")


def test_refresh_adds_each_flag_once_and_keeps_review_work(spark, sf001, tmp_path):
    root = str(tmp_path / "store")
    names = ["card_transactions", "rule_catalog", "anomaly_scores", "fraud_alerts", "model_predictions"]
    stored = {n: tables.read_table(spark, sf001, n) for n in names}
    reviewed = stored["fraud_alerts"].withColumn("alert_status", F.lit("Escalated"))
    TableStore(spark, root).publish(stored | {"fraud_alerts": reviewed})
    added = catalog.monitoring_refresh_job(spark, root)
    rows = added.orderBy("alert_source", "transaction_id").collect()
    largest = reviewed.agg(F.max("alert_id")).first()[0]
    assert rows and [r["alert_id"] for r in rows] == list(range(largest + 1, largest + 1 + len(rows)))
    flags = catalog.rule_alerts(spark, sf001).select("alert_source", "transaction_id").union(
        catalog.flag_top_fraction(spark, sf001).select(F.lit("isolation_forest"), "transaction_id")
    )
    known = {tuple(r) for r in reviewed.select("alert_source", "transaction_id").collect()}
    assert {(r["alert_source"], r["transaction_id"]) for r in rows} == {tuple(r) for r in flags.collect()} - known
    assert catalog.monitoring_refresh_job(spark, root).count() == 0
    # later jobs read the enlarged table, and the export covers it
    now = tables.alerts(spark, root)
    assert now.count() == reviewed.count() + len(rows) and reviewed.exceptAll(now).count() == 0
    overview = spark.read.option("header", True).csv({r["view_name"]: r["path"] for r in catalog.latest_export(spark, root).collect()}["vw_alert_overview"])
    assert overview.count() == catalog.vw_alert_overview(spark, root).count()
    log = sinks.read_log(spark, log_folder(spark, "monitoring_refresh_log")).orderBy("commit").collect()
    assert [r["added_alerts"] for r in log][-2:] == [len(rows), 0]


def test_a_new_export_replaces_the_latest(spark, sf001):
    paths = []
    for _ in range(2):
        catalog.dashboard_export_job(spark, sf001)
        paths.append({r["view_name"]: r["path"] for r in catalog.latest_export(spark, sf001).collect()})
    assert len(paths[1]) == 7 and not set(paths[0].values()) & set(paths[1].values())


def test_logs_return_the_rows_of_their_run(spark, sf001):
    first, second = catalog.experiment_log(spark, sf001), catalog.experiment_log(spark, sf001)
    assert first.count() == second.count() == first.select("model").distinct().count()
    assert sinks.read_log(spark, log_folder(spark, "experiment_log")).count() >= 2 * first.count()


def test_status_of_the_last_valid_change(spark):
    rows = [(1, 1, "Under Review", 5), (2, 1, "Closed", 5), (3, 1, "closed", 9), (4, 2, "Escalated ", 1), (5, 9, "Closed", 1), (6, 3, "Escalated", 3), (7, 3, "New", 2), (7, 3, "New", 2), (8, 9, "gone", 1)]
    alerts = alerts_of(spark, [1, 2, 3, 3, 4], status="Under Review")
    for seed in range(3):
        log = changes_of(spark, random.Random(seed).sample(rows, len(rows)))
        got = AS.apply_changes(alerts, log)
        assert {r["alert_id"]: r["alert_status"] for r in got.collect()} == {1: "Closed", 2: "Under Review", 3: "Escalated", 4: "Under Review"}
        assert got.count() == 4 and got.exceptAll(AS.apply_changes(got, log)).count() == 0
        rejected = {(r["change_id"], r["broken_rule"]) for r in AS.rejected_changes(alerts, log).collect()}
        assert rejected == {(3, "status_not_allowed"), (4, "status_not_allowed"), (5, "alert_unknown"), (8, "status_not_allowed")}


def test_transitions_and_times_of_made_up_changes(spark):
    rows = [(1, 1, "New", 1), (2, 1, "Closed", 30), (3, 1, "Closed", 40), (4, 2, "Closed", 2), (5, 2, "Under Review", 3), (6, 2, "Closed", 10), (7, 2, "Closed", 12), (8, 3, "Escalated", -1), (9, 3, "odd", 50), (2, 1, "Closed", 30)]
    log = changes_of(spark, rows)
    flow = {tuple(r) for r in AS.status_flow(log).collect()}
    day = dt.date(2024, 5, 1)
    assert flow == {(dt.date(2024, 5, 2), "New", "Closed", 1, 1), (day, "New", "Closed", 1, 1), (day, "Closed", "Under Review", 1, 1), (day, "Under Review", "Closed", 1, 1), (day, "New", "Escalated", 1, 1)}
    (times,) = AS.handling_times(alerts_of(spark, [1, 2, 3, 4]), log).collect()
    assert tuple(times) == ("rule_high_value", 4, 3, 2, 2.0, 20.0, pytest.approx(28.0))


def test_backlog_counts_reopened_alerts_again(spark):
    log = changes_of(spark, [(1, 1, "Closed", 1), (2, 1, "Escalated", 25), (3, 2, "Closed", 49), (4, 7, "Closed", 400)])
    got = [tuple(r) for r in AS.backlog(alerts_of(spark, [1, 2]), log).orderBy("backlog_date").collect()]
    want = [(1, 1, 0, 12.0), (2, 2, 1, 36.0), (3, 1, 1, 60.0)]
    assert got == [(dt.date(2024, 5, d), "rule_high_value", n, e, age) for d, n, e, age in want]


def test_empty_tables_have_no_status_rows(spark):
    none, log = alerts_of(spark, []), changes_of(spark, [])
    for df in (AS.apply_changes(none, log), AS.rejected_changes(none, log), AS.status_flow(log), AS.handling_times(none, log), AS.backlog(none, log)):
        assert df.count() == 0


def test_quality_report_names_and_extra_columns(spark, sf001):
    raw = tables.raw_feed(spark, sf001).withColumn("channel", F.lit("web"))
    names = [r["check"] for r in quality.quality_report(raw).orderBy("check_no").collect()]
    assert names == ["required_columns", "column_dtypes", "missing_values", "duplicate_rows", "amount_range", "target_labels", "overall"]
    assert_same_rows(rows_of(quality.extra_columns(raw)), [("channel", "string")])
    assert quality.extra_columns(tables.raw_feed(spark, sf001)).count() == 0
