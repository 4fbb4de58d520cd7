"""Derived features and the rule engine."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrisk import catalog
from cardrisk import settings as S
from cardrisk.operators import prepare
from cardrisk.operators import rules as R
from cardrisk.sources.tables import LEDGER_SCHEMA


def ledger(spark, rows):
    """rows: (id, time, amount, class); components are 0."""
    full = [(i, t, *([0.0] * 28), a, c) for i, t, a, c in rows]
    return spark.createDataFrame(full, LEDGER_SCHEMA).withColumn(S.AMOUNT, F.col(S.AMOUNT).cast("decimal(18,2)"))


def test_time_features_wrap_days(spark):
    from decimal import Decimal

    df = ledger(spark, [(i + 1, t, Decimal("1.00"), 0) for i, t in enumerate([0.0, 3600.0, 86400.0, 90000.0, 172800.0])])
    got = prepare.build_features(df).orderBy(S.TXN_ID).collect()
    assert [r[S.HOUR_OF_DAY] for r in got] == [0.0, 1.0, 0.0, 1.0, 0.0]
    assert [r[S.DAY_INDEX] for r in got] == [0, 0, 1, 1, 2]
    assert got[0][S.AMOUNT_LOG] == pytest.approx(np.log1p(1.0))


def test_combined_risk_of_two_rules(spark):
    from decimal import Decimal

    df = ledger(spark, [(1, 10.0, Decimal("100.00"), 1), (2, 20.0, Decimal("1.00"), 0)])
    rules = [R.Rule(1, "r1", "A", "Medium", 0.5, 0.5), R.Rule(2, "r2", "B", "High", 0.5, 0.5)]
    flagged = R.flag(df, rules)
    risk = {r[S.TXN_ID]: r for r in R.rule_risk(flagged, rules).collect()}
    assert (risk[1]["rules_triggered"], risk[1]["n_rules"], risk[1]["risk_score"]) == ("r1;r2", 2, 0.75)
    assert (risk[2]["rules_triggered"], risk[2]["n_rules"], risk[2]["risk_score"]) == ("", 0, 0.0)


def test_rules_on_tables_match_brute_force(spark, sf001):
    led = spark.read.parquet(f"{sf001}/card_transactions.parquet").toPandas()
    led["amount"] = led["amount"].astype(float)
    led = led.sort_values(["transaction_time", "transaction_id"])
    led["gap"] = led["transaction_time"].diff()
    hour = (led["transaction_time"] % 86400) / 3600
    amt_cents = np.sort((led["amount"] * 100).round().to_numpy())

    def q(p):
        return np.quantile(amt_cents, p) / 100

    want = {
        "rule_high_value": set(led.loc[led["amount"] > q(0.99), "transaction_id"]),
        "rule_high_value_rapid": set(led.loc[(led["amount"] > q(0.90)) & (led["gap"] <= 1), "transaction_id"]),
        "rule_night_high_value": set(led.loc[(led["amount"] > q(0.95)) & (hour < 6), "transaction_id"]),
    }
    got = {}
    for r in catalog.rule_alerts(spark, sf001).collect():
        got.setdefault(r["alert_source"], set()).add(r[S.TXN_ID])
    assert {k: v for k, v in got.items()} == {k: v for k, v in want.items() if v}
    ev = {r["rule"]: r for r in catalog.rule_evaluation(spark, sf001).collect()}
    assert "ANY_RULE" in ev
    any_hit = set().union(*want.values())
    assert ev["ANY_RULE"]["alerts"] == len(any_hit)


def test_any_rule_present_without_hits(spark):
    from decimal import Decimal

    df = ledger(spark, [(1, 10.0, Decimal("5.00"), 0), (2, 500.0, Decimal("5.00"), 1)])
    rules = R.load_rules(catalog.T.default_rule_catalog(spark))
    ev = R.rule_evaluation(R.flag(df, rules), rules).collect()
    assert [(r["rule"], r["alerts"], r["recall_pct"]) for r in ev] == [("ANY_RULE", 0, 0.0)]


def test_rule_thresholds_are_exact(spark, sf001):
    amt = np.sort(spark.read.parquet(f"{sf001}/card_transactions.parquet").toPandas()["amount"].astype(float).to_numpy())
    got = catalog.rule_thresholds(spark, sf001).collect()[0]
    assert [got["p90"], got["p95"], got["p99"]] == pytest.approx([np.quantile(amt, q) for q in (0.9, 0.95, 0.99)])


def test_approximate_thresholds_within_rank_bound(spark, sf001):
    amt = np.sort(spark.read.parquet(f"{sf001}/card_transactions.parquet").toPandas()["amount"].astype(float).to_numpy())
    n = len(amt)
    got = catalog.approx_rule_thresholds(spark, sf001).collect()[0]
    for q, v in zip((0.9, 0.95, 0.99), (got["p90"], got["p95"], got["p99"])):
        lo = max(0, int(np.floor(q * (n - 1) - 0.001 * n)))
        hi = min(n - 1, int(np.ceil(q * (n - 1) + 0.001 * n)))
        assert amt[lo] <= v <= amt[hi] and v in set(amt)


def test_activity_bins_rounded_or_floored(spark, sf001):
    from cardrisk.operators import analytics as A

    led = spark.read.parquet(f"{sf001}/card_transactions.parquet")
    rounded = {r["bin_start"] for r in A.activity_density(led).collect()}
    floored = {r["bin_start"] for r in A.activity_density(led, rounding="floor").collect()}
    assert rounded <= set(range(0, 25, 2)) and 24 in rounded
    assert floored <= set(range(0, 24, 2))
    assert sum(r["txns"] for r in A.activity_density(led, rounding="floor").collect()) == led.count()
