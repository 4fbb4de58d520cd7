"""Hand-worked values: unrounded inputs, constant columns, text where numbers belong, long messages."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cardrisk import settings as S
from cardrisk.operators import anomaly, quality, stats
from cardrisk.plans import analytics_run, ingest
from cardrisk.sources import sinks, tables


def raw_rows(spark, amounts):
    rows = [(float(i), *[i / 7.0 + k for k in range(28)], a, i % 2) for i, a in enumerate(amounts)]
    return spark.createDataFrame(rows, tables.RAW_SCHEMA)


def ledger_rows(spark, amounts):
    raw = raw_rows(spark, amounts).withColumn(S.TXN_ID, F.col(S.RAW_TIME).cast("long") + 1)
    from cardrisk.operators import prepare

    return prepare.to_ledger(raw).select(*tables.LEDGER_SCHEMA.fieldNames())


def test_log_amount_comes_from_the_unrounded_amount(spark, tmp_path):
    result = ingest.run(spark, raw_rows(spark, [23.154, 10.0]), str(tmp_path))
    got = {float(r[S.AMOUNT]): r[S.AMOUNT_LOG] for r in ingest.loaded_ledger(spark, result, str(tmp_path)).collect()}
    assert got[23.15] == pytest.approx(math.log(24.154), abs=1e-12)


def test_mean_amount_is_unrounded(spark):
    rows = {r[S.LABEL]: r for r in stats.amount_stats(ledger_rows(spark, [1.0, 5.0, 1.0, 5.0, 2.0, 7.0])).collect()}
    assert rows[0]["mean"] == pytest.approx(4 / 3, abs=1e-14)
    assert rows[1]["mean"] == pytest.approx(17 / 3, abs=1e-14)


def test_correlation_with_a_constant_column_is_null(spark):
    got = {(r["feature_a"], r["feature_b"]): r["corr"] for r in stats.feature_correlation(ledger_rows(spark, [3.0] * 8)).collect()}
    assert all(v is None for (a, b), v in got.items() if S.AMOUNT_LOG in (a, b))
    assert any(v == pytest.approx(1.0) for (a, b), v in got.items() if a != b and v is not None)


def test_text_amount_fails_the_type_check(spark):
    raw = raw_rows(spark, [1.0, 2.0, 3.0]).withColumn(S.RAW_AMOUNT, F.lit("three euros"))
    report = {r["check"]: r["status"] for r in quality.quality_report(raw).withColumnRenamed("check_name", "check").collect()}
    assert report["column_dtypes"] == "FAIL" and report["overall"] == "FAIL"


def test_long_error_arrives_whole(spark, tmp_path):
    def fails(spark, folder):
        raise ValueError("x" * 5000)

    row = analytics_run.run(spark, str(tmp_path), {"fails": fails}, str(tmp_path / "out")).collect()[0]
    assert row["status"] == "failed" and "x" * 5000 in row["error"]


def test_anomaly_record_without_test_rows(spark, sf001):
    ledger, scores, none = tables.ledger(spark, sf001), tables.anomaly_scores(spark, sf001), spark.createDataFrame([], tables.PREDICTION_SCHEMA)
    import datetime as dt

    rows = anomaly.anomaly_log_record(scores, none, ledger, dt.datetime(2024, 1, 1)).collect()
    assert len(rows) == 1 and rows[0]["test_fraud"] == 0


def test_log_keeps_other_runs_and_replaces_its_own(spark, tmp_path):
    import datetime as dt

    path, first, second = str(tmp_path / "log.parquet"), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    for at, n in ((first, 2), (second, 3), (second, 1)):
        sinks.log_run(spark.range(n), path, at)
    assert sinks.read_log(spark, path).count() == 3
