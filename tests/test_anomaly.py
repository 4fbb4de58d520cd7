"""Isolation Forest, risk scaling and the top-k operators."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrisk import settings as S
from cardrisk.operators import anomaly as AN
from cardrisk.operators import evaluation as E


def features_frame(spark, n=600, outlier=None, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    if outlier is not None:
        x[outlier, 0] = 100.0
    rows = [(i, *map(float, x[i])) for i in range(n)]
    return spark.createDataFrame(rows, "transaction_id long, a double, b double, c double")


def test_planted_outlier_scores_high(spark):
    df = features_frame(spark, outlier=17)
    nodes, psi = AN.fit_isolation_forest(df, ["a", "b", "c"], trees=50)
    scores = AN.score_isolation_forest(df, nodes, psi, ["a", "b", "c"])
    risk = AN.with_risk(scores).toPandas()
    top = risk.sort_values("risk_score", ascending=False).iloc[0]
    assert int(top["transaction_id"]) == 17
    assert risk.loc[risk.transaction_id == 17, "risk_score"].iloc[0] > risk["risk_score"].median()
    assert risk["risk_score"].between(0, 1).all()


def test_forest_is_repeatable_and_sized(spark):
    df = features_frame(spark, n=300)
    n1, psi = AN.fit_isolation_forest(df, ["a", "b", "c"], trees=20)
    n2, _ = AN.fit_isolation_forest(df, ["a", "b", "c"], trees=20)
    assert psi == 256
    a = sorted(map(tuple, n1.collect()))
    b = sorted(map(tuple, n2.collect()))
    assert a == b
    roots = [r for r in a if r[1] == 0]
    assert len(roots) == 20 and all(r[6] == 256 for r in roots)


def test_path_length_normaliser():
    assert AN.average_path([1, 2])[0] == 0.0 and AN.average_path([2])[0] == 1.0
    assert AN.average_path([256])[0] == pytest.approx(2 * (np.log(255) + 0.5772156649) - 2 * 255 / 256)


def scored(spark, risks, labels=None):
    labels = labels or [0] * len(risks)
    return spark.createDataFrame([(i + 1, float(r), int(y)) for i, (r, y) in enumerate(zip(risks, labels))], "transaction_id long, risk_score double, class int")


def test_flag_top_fraction_exact_count(spark):
    risks = list(np.linspace(0, 1, 500))
    got = AN.flag_top_fraction(scored(spark, risks), 0.02).collect()
    assert len(got) == 10 and all(r["risk_score"] > 0.97 for r in got)


def test_flag_top_fraction_breaks_ties_by_id(spark):
    got = AN.flag_top_fraction(scored(spark, [0.5] * 10), 0.2).collect()
    assert sorted(r[S.TXN_ID] for r in got) == [1, 2]


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_top_rows_are_exact_however_rough_the_cut(spark, monkeypatch, accuracy):
    monkeypatch.setattr(AN, "CUT_ACCURACY", accuracy)
    rng = random.Random(1)
    risks = [round(rng.random(), 2) for _ in range(2000)]
    rows = scored(spark, risks).withColumn("neg", -F.col("risk_score"))
    order = sorted(range(1, 2001), key=lambda i: (-risks[i - 1], i))
    for k in (0, 1, 7, 400, 1999, 2000, 5000):
        assert {r[S.TXN_ID] for r in AN.top_rows(rows, k, ["neg", S.TXN_ID]).collect()} == set(order[:k])


def test_top_k_sweep_monotone_and_includes_ties(spark):
    rng = random.Random(2)
    risks = [round(rng.random(), 2) for _ in range(400)]
    labels = [1 if rng.random() < 0.1 else 0 for _ in risks]
    rows = AN.top_k_sweep(scored(spark, risks, labels)).collect()
    assert [r["operating_point"] for r in rows] == [f"top_{k}" for k in S.TOP_K_LIST]
    captured = [r["fraud_captured"] for r in rows]
    assert captured == sorted(captured)
    srt = sorted(risks, reverse=True)
    for r, k in zip(rows, S.TOP_K_LIST):
        cut = srt[k - 1]
        assert r["n_flagged"] == sum(1 for x in risks if x >= cut)


def test_anomaly_job_table_quality(spark, sf001):
    from cardrisk import catalog

    scores = catalog.isolation_forest_fit(spark, sf001)
    led = spark.read.parquet(f"{sf001}/card_transactions.parquet").select(S.TXN_ID, S.LABEL)
    p = scores.join(led, S.TXN_ID).select(F.lit("if").alias("model_name"), (-F.col("anomaly_score")).alias("score"), F.col(S.LABEL).alias("label"))
    assert E.roc_auc(p).collect()[0]["roc_auc"] >= 0.8


def test_replace_source_alerts_keeps_other_sources(spark, odd):
    from datetime import datetime

    from cardrisk.sources import tables as T

    alerts = T.alerts(spark, odd)
    run_at = datetime(2025, 1, 1)
    new = AN.anomaly_alerts(AN.flag_top_fraction(AN.with_risk(T.anomaly_scores(spark, odd))))
    out = AN.replace_source_alerts(alerts, new, run_at)
    others = alerts.where(F.col("alert_source") != S.ANOMALY_SOURCE)
    assert out.where(F.col("alert_source") != S.ANOMALY_SOURCE).exceptAll(others).count() == 0
    assert others.exceptAll(out.where(F.col("alert_source") != S.ANOMALY_SOURCE)).count() == 0
    fresh = out.where(F.col("alert_source") == S.ANOMALY_SOURCE).collect()
    m = others.agg(F.max("alert_id")).collect()[0][0]
    assert sorted(r["alert_id"] for r in fresh) == list(range(m + 1, m + 1 + len(fresh)))
    empty = AN.replace_source_alerts(alerts, new.limit(0), run_at)
    assert empty.where(F.col("alert_source") == S.ANOMALY_SOURCE).count() == 0
    again = AN.replace_source_alerts(alerts, new, run_at)
    assert again.exceptAll(out).count() == 0 and out.exceptAll(again).count() == 0
