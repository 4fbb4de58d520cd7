"""Loading a delivery into the stored ledger, on rows made up for the tests."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest

from cardrisk import settings as S
from cardrisk.plans import incremental_load
from cardrisk.sources import tables
from cardrisk.sources.store import TableStore

NAN, INF = math.nan, math.inf


def feed_row(time, v1, amount, label):
    return (float(time), v1, *[0.0] * 27, amount, label)


def stored_row(number, time, v1, amount, label):
    values = {S.TXN_ID: number, S.TXN_TIME: float(time), "v1": v1, S.AMOUNT: Decimal(amount), S.LABEL: label}
    return tuple(values.get(f.name, 0.0) for f in tables.LEDGER_SCHEMA)


@pytest.fixture()
def store(spark, tmp_path):
    ledger = [
        stored_row(3, 10, 1.0, "5.00", 0),
        stored_row(7, 20, None, "1.13", 1),
        stored_row(8, 30, NAN, "2.00", 0),
        stored_row(9, 40, 0.0, "9.00", 0),
        stored_row(10, 40, 0.0, "9.00", 1),
    ]
    store = TableStore(spark, str(tmp_path / "store"))
    predictions = spark.createDataFrame([(1, 7)], "prediction_id long, transaction_id long")
    store.publish({"card_transactions": spark.createDataFrame(ledger, tables.LEDGER_SCHEMA), "model_predictions": predictions})
    return store


FEED = [
    feed_row(10, 1.0, 5.001, 0),  # known; another copy has the other label
    feed_row(10, 1.0, 5.0, 1),
    feed_row(20, None, 1.125, 1),  # known, rounded away from zero
    feed_row(30, NAN, 2.0, 1),
    feed_row(40, -0.0, 9.0, 1),  # stored twice, once with this label
    feed_row(50, 2.0, 1.0, 0),
    feed_row(50, None, 1.0, 0),
    feed_row(50, NAN, 1.0, 0),
    feed_row(5, 2.0, 1.0, 0),
    feed_row(5, 2.0, 1.0, 0),
    feed_row(60, 1.0, -1.0, 0),
    feed_row(60, 1.0, INF, 0),
    feed_row(60, 1.0, NAN, 0),
    feed_row(60, 1.0, None, 0),
    feed_row(60, 1.0, 1.0, 2),
    feed_row(60, 1.0, 1.0, None),
]


def load(spark, store, rows, out):
    return incremental_load.run(spark, store, spark.createDataFrame(rows, tables.RAW_SCHEMA), str(out)).collect()


def test_a_delivery_corrects_labels_and_adds_what_is_new(spark, store, tmp_path):
    got = load(spark, store, FEED, tmp_path / "first")
    assert {(r[S.TXN_ID], r["change"], r[S.TXN_TIME], r[S.LABEL]) for r in got} == {
        (3, "relabelled", 10.0, 1),
        (8, "relabelled", 30.0, 1),
        (9, "relabelled", 40.0, 1),
        (11, "added", 5.0, 0),
        (12, "added", 50.0, 0),
        (13, "added", 50.0, 0),
        (14, "added", 50.0, 0),
    }
    ledger = {r[S.TXN_ID]: r for r in spark.read.parquet(store.path("card_transactions")).collect()}
    assert {k: r[S.LABEL] for k, r in ledger.items()} == {3: 1, 7: 1, 8: 1, 9: 1, 10: 1, 11: 0, 12: 0, 13: 0, 14: 0}
    assert ledger[12]["v1"] is None and ledger[13]["v1"] == 2.0 and math.isnan(ledger[14]["v1"])
    rejected = spark.read.parquet(store.path("rejected_transactions")).groupBy("reason").count().collect()
    assert {r["reason"]: r["count"] for r in rejected} == {"amount_negative": 1, "amount_not_finite": 3, "label_not_binary": 2}
    assert spark.read.parquet(store.path("model_predictions")).collect() == [(1, 7)]


def test_the_same_delivery_again_changes_nothing(spark, store, tmp_path):
    load(spark, store, FEED, tmp_path / "first")
    before = spark.read.parquet(store.path("card_transactions")).drop("v1").collect()
    assert load(spark, store, FEED[::-1], tmp_path / "second") == []
    assert sorted(spark.read.parquet(store.path("card_transactions")).drop("v1").collect()) == sorted(before)


def test_a_first_delivery_is_numbered_from_one(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.publish({"card_transactions": spark.createDataFrame([], tables.LEDGER_SCHEMA)})
    got = load(spark, store, [feed_row(2, 1.0, 1.0, 0), feed_row(1, 1.0, 1.0, 1)], tmp_path / "out")
    assert sorted((r[S.TXN_ID], r[S.TXN_TIME]) for r in got) == [(1, 1.0), (2, 2.0)]
    assert load(spark, store, [], tmp_path / "empty") == []
