"""Raw-feed checks, cleaning and the stored-table audits."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cardrisk import settings as S
from cardrisk.operators import prepare, quality
from cardrisk.sources.tables import RAW_SCHEMA


def raw_rows(n=60, seed=0):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        rows.append((float(i * 10), *[rng.gauss(0, 1) for _ in range(28)], round(rng.uniform(1, 200), 2), 1 if i % 10 == 0 else 0))
    return rows


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(raw_rows(), RAW_SCHEMA)


def report(df):
    return {r["check_no"]: r for r in quality.quality_report(df).collect()}


def test_clean_frame_passes(raw):
    r = report(raw)
    assert [r[i]["status"] for i in range(1, 8)] == ["PASS"] * 7
    assert r[7]["n"] == 60 and r[7]["detail"] == "0=54,1=6"
    assert r[7]["fraction"] == pytest.approx(0.1)


def test_missing_column_fails(raw):
    r = report(raw.drop("Time"))
    assert r[1]["status"] == "FAIL" and r[1]["detail"] == "Time" and r[7]["status"] == "FAIL"


def test_empty_input_fails(raw):
    r = quality.quality_report(raw.limit(0)).collect()
    assert [(x["check"], x["status"]) for x in r] == [("overall", "FAIL")]


def test_null_label_and_copies_warn(spark):
    rows = raw_rows()
    rows[3] = (*rows[3][:-1], None)
    rows += rows[5:10]
    r = report(spark.createDataFrame(rows, RAW_SCHEMA))
    assert r[3]["status"] == "WARN" and r[3]["n"] == 1 and r[3]["detail"] == "Class=1"
    assert r[4]["status"] == "WARN" and r[4]["n"] == 5


def test_negative_amount_and_bad_label_fail(spark):
    rows = raw_rows()
    rows[1] = (*rows[1][:-2], -1.0, 0)
    rows[2] = (*rows[2][:-1], 3)
    r = report(spark.createDataFrame(rows, RAW_SCHEMA))
    assert r[5]["status"] == "FAIL" and r[5]["n"] == 1
    assert r[6]["status"] == "FAIL" and r[6]["detail"] == "0,1,3"
    assert r[7]["status"] == "FAIL"


def test_warn_masks_fail_in_overall(spark):
    rows = raw_rows()
    rows[2] = (*rows[2][:-1], 7)
    rows.append(rows[0])
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    assert quality.overall_status(quality.quality_report(df)) == "WARN"
    assert quality.overall_status(quality.quality_report(df, warn_masks_fail=False)) == "FAIL"


def test_clean_drops_copies_and_numbers_densely(spark):
    rows = raw_rows()
    extra = rows[:11]
    df = spark.createDataFrame(extra + rows, RAW_SCHEMA)
    cleaned = prepare.clean_transactions(df)
    ids = sorted(r[0] for r in cleaned.select(S.TXN_ID).collect())
    assert ids == list(range(1, 61))
    kept_all = prepare.clean_transactions(df, drop_duplicates=False)
    assert kept_all.count() == 71
    audit = prepare.clean_audit(df).collect()[0]
    assert (audit["input_rows"], audit["dropped_duplicates"], audit["output_rows"]) == (71, 11, 60)
    assert audit["dropped_duplicate_fraud_rows"] == 2


def test_clean_rejects_bad_label(spark):
    rows = raw_rows()
    rows[4] = (*rows[4][:-1], 7)
    with pytest.raises(ValueError):
        prepare.clean_transactions(spark.createDataFrame(rows, RAW_SCHEMA))


def test_ids_follow_time_then_columns(spark):
    rows = raw_rows(10)
    rows.reverse()
    cleaned = prepare.clean_transactions(spark.createDataFrame(rows, RAW_SCHEMA)).orderBy(S.TXN_ID)
    times = [r["Time"] for r in cleaned.collect()]
    assert times == sorted(times)


def test_constraint_violations_counts(spark, odd):
    from cardrisk import catalog

    got = {(r["table_name"], r["rule"]): r["violations"] for r in catalog.constraint_violations(spark, odd).collect()}
    assert len(got) == 17
    alerts = spark.read.parquet(f"{odd}/fraud_alerts.parquet")
    assert got[("fraud_alerts", "pk_unique")] == alerts.count() - alerts.select("alert_id").distinct().count()
    ledger_ids = spark.read.parquet(f"{odd}/card_transactions.parquet").select("transaction_id")
    orphans = alerts.join(ledger_ids, "transaction_id", "left_anti").count()
    assert got[("fraud_alerts", "fk_transaction")] == orphans
    assert got[("card_transactions", "day_allowed")] == (
        spark.read.parquet(f"{odd}/card_transactions.parquet").where(F.floor(F.col("transaction_time") / 86400) > 1).count()
    )
