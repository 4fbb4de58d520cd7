"""Nearest legitimate transactions of each fraud against comparing all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrisk import settings as S
from cardrisk.operators import lookalikes
from cardrisk.operators.anomaly import model_features
from cardrisk.sources import tables


def by_hand(ledger, k=5):
    rows = model_features(ledger).toPandas()
    x = rows[S.MODEL_FEATURES].to_numpy(float)
    ok = np.isfinite(x).all(axis=1)
    x, ids, label = x[ok], rows[S.TXN_ID].to_numpy()[ok], rows[S.LABEL].to_numpy()[ok]
    scale = x.std(axis=0)
    x = (x - x.mean(axis=0)) / np.where(scale > 0, scale, 1)
    out = {}
    for i in np.flatnonzero(label == 1):
        d = np.sqrt(((x[label == 0] - x[i]) ** 2).sum(axis=1))
        out.update({(ids[i], rank): distance for rank, distance in enumerate(np.sort(d)[:k], 1)})
    return out


def check(ledger, got):
    want = by_hand(ledger)
    assert {(r["fraud_id"], r["rank"]): r["distance"] for r in got} == pytest.approx(want, abs=1e-6)
    assert len({(r["fraud_id"], r["lookalike_id"]) for r in got}) == len(got) == len(want)


@pytest.mark.parametrize("sizes", [{}, {"rows_per_task": 40, "frauds_per_task": 2, "centres": 9}])
def test_equal_to_comparing_all_pairs(spark, sf001, sizes):
    ledger = tables.ledger(spark, sf001)
    check(ledger, lookalikes.fraud_lookalikes(ledger, **sizes).collect())


def test_copies_gaps_and_few_rows(spark, sf001):
    ledger = tables.ledger(spark, sf001).orderBy(S.TXN_ID)
    legitimate, fraud = ledger.where("class = 0").limit(40), ledger.where("class = 1").limit(3)
    # Made up: forty copies of the same rows, and rows that lack a value.
    copies = legitimate.limit(2).withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(40)))).withColumn(S.TXN_ID, F.col(S.TXN_ID) + F.col("n") * 1_000_000).drop("n")
    odd = [legitimate.limit(1).withColumns({S.TXN_ID: F.lit(-i).cast("long"), "v3": F.lit(v).cast("double")}) for i, v in enumerate([None, math.nan, math.inf], 1)]
    rows = legitimate.union(copies).union(fraud)
    for r in odd:
        rows = rows.union(r)
    got = lookalikes.fraud_lookalikes(rows, rows_per_task=7, centres=3).collect()
    check(rows, got)
    for one, two in zip(got, got[1:]):
        if one["fraud_id"] == two["fraud_id"] and one["distance"] == two["distance"]:
            assert one["lookalike_id"] < two["lookalike_id"]
    few = legitimate.limit(2).union(fraud)
    check(few, lookalikes.fraud_lookalikes(few).collect())
    assert lookalikes.fraud_lookalikes(fraud).collect() == []
    assert lookalikes.fraud_lookalikes(legitimate).collect() == []
