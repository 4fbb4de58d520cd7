"""Feed scoring, forward tests, drift and the scorecard, on the stored tables and on made-up changes to them."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrisk import settings as S
from cardrisk.operators import drift
from cardrisk.operators import scorecard
from cardrisk.plans import backtest, scoring, training
from cardrisk.sources import sinks, tables

AT = dt.datetime(2024, 1, 1)


def test_feed_scores_ignore_labels_and_keep_earlier_runs(spark, sf001, tmp_path):
    out = lambda name: str(tmp_path / name)
    stored = training.run(spark, tables.ledger(spark, sf001), out("trained"), AT)
    feed = tables.raw_feed(spark, sf001)
    relabelled = feed.withColumn("Class", (F.col("Time") % 2).cast("int")).withColumn("extra", F.lit(1))
    first = scoring.run(spark, feed, out("trained"), out("a"), out("scores"), AT, "a")
    second = scoring.run(spark, relabelled.repartition(3), out("trained"), out("b"), out("scores"), AT, "b")
    assert first.exceptAll(second).count() == 0 and first.count() == second.count() > 0
    assert sinks.read_log(spark, out("scores")).count() == 2 * first.count()
    assert sinks.read_back(spark, out("b"), "extra_columns").collect()[0]["column"] == "extra"
    aside = {r["reason"] for r in sinks.read_back(spark, out("a"), "set_aside").collect()}
    assert aside == {"value_missing", "amount_negative"}
    assert first.agg(F.max("row_no")).first()[0] * 2 == first.count()
    # the numbered rows are stored once for all models
    assert sinks.read_back(spark, out("a"), "features").count() * 2 == first.count()
    # a ledger row sent as a feed row gets the score it had in training
    ledger = tables.ledger(spark, sf001).join(stored.select(S.TXN_ID).distinct(), S.TXN_ID, "left_semi").limit(20)
    as_feed = ledger.select(F.col(S.TXN_TIME).alias("Time"), *[F.col(c).alias(c.upper()) for c in S.COMPONENTS], F.col(S.AMOUNT).cast("double").alias("Amount"))
    again = scoring.run(spark, as_feed, out("trained"), out("c"), out("scores"), AT, "c")
    want = stored.join(ledger.select(S.TXN_ID, S.TXN_TIME, F.col(S.AMOUNT).cast("double").alias(S.AMOUNT)), S.TXN_ID)
    both = again.join(want, ["model_name", S.TXN_TIME, S.AMOUNT]).select(again.fraud_probability.cast("double"), want.fraud_probability.cast("double"), again.predicted_label, want.predicted_label).collect()
    assert len(both) == 40 and all(p == pytest.approx(q, abs=1e-7) and a == b for p, q, a, b in both)


def test_a_day_never_affects_its_own_fit(spark, sf001, tmp_path):
    ledger = tables.ledger(spark, sf001).where("transaction_time < 172800")
    got = backtest.run(spark, ledger, str(tmp_path / "a")).collect()
    assert [(r["test_day"], r["model_name"]) for r in got] == [(1, S.LOGISTIC), (1, S.FOREST)]
    # the labels of day 1 turned round
    turned = ledger.withColumn(S.LABEL, F.when(F.col(S.TXN_TIME) >= 86400, 1 - F.col(S.LABEL)).otherwise(F.col(S.LABEL)))
    after = backtest.run(spark, turned, str(tmp_path / "b")).collect()
    for a, b in zip(got, after):
        assert a["roc_auc"] + b["roc_auc"] == pytest.approx(1) and a["test_rows"] - a["test_positives"] == b["test_positives"]


def test_backtest_without_both_classes(spark, sf001, tmp_path):
    legit = tables.ledger(spark, sf001).where("class = 0")
    rows = backtest.run(spark, legit, str(tmp_path / "a")).collect()
    assert rows and all(r["roc_auc"] is None and r["average_precision"] is None and r["fit_positives"] == 0 for r in rows)
    assert backtest.run(spark, legit.limit(0), str(tmp_path / "b")).count() == 0


def as_feed(ledger):
    return ledger.select(F.col(S.TXN_TIME).alias("Time"), *[F.col(c).alias(c.upper()) for c in S.COMPONENTS], F.col(S.AMOUNT).cast("double").alias("Amount"))


def test_equal_tables_have_no_drift(spark, odd):
    ledger = tables.ledger(spark, odd)
    rows = drift.feed_drift(ledger, as_feed(ledger)).collect()
    assert len(rows) == 30 and all(r["psi"] == 0 and r["baseline_missing_pct"] == r["feed_missing_pct"] for r in rows)
    none = drift.feed_drift(ledger, as_feed(ledger).limit(0)).collect()
    assert len(none) == 30 and all(r["psi"] is None and r["feed_missing_pct"] is None for r in none)


@pytest.mark.parametrize("accuracy", [20, 2_000])
def test_edges_are_exact_however_rough_the_bounds(spark, monkeypatch, accuracy):
    monkeypatch.setattr(drift, "ACCURACY", accuracy)
    rng = np.random.default_rng(3)
    values = {"a": rng.normal(size=1001), "b": rng.integers(0, 4, 500).astype(float), "c": np.array([5.0])}
    table = spark.createDataFrame([(f, float(x)) for f, xs in values.items() for x in xs] + [("a", None)], "feature string, x double")
    got = {r["feature"]: r["edges"] for r in drift.edges(table).collect()}
    for f, xs in values.items():
        assert got[f] == sorted({np.sort(xs)[-(-k * len(xs) // 10) - 1] for k in range(1, 10)})


def test_a_detector_without_flags_has_a_row(spark, sf001):
    predictions = tables.predictions(spark, sf001).withColumn("predicted_label", F.when(F.col("model_name") == S.FOREST, 0).otherwise(F.col("predicted_label")))
    tables_ = (tables.ledger(spark, sf001), tables.rule_catalog(spark, sf001), tables.anomaly_scores(spark, sf001), predictions)
    rows = {r["detector"]: r for r in scorecard.detector_scorecard(*tables_).collect()}
    assert set(rows) == {"rules", "isolation_forest", S.LOGISTIC, S.FOREST}
    assert tuple(rows[S.FOREST])[1:] == (0, 0, 0, 0.0, 0.0, 0.0)
