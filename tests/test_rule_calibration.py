"""Refitted rule thresholds against trying every threshold in plain Python."""

from __future__ import annotations

import numpy as np
import pytest

from cardrisk.plans import rule_calibration
from cardrisk.sources import sinks, tables


def by_hand(ledger, rules, until):
    rows = sorted(ledger, key=lambda r: (r["transaction_time"], r["transaction_id"]))
    gaps = [None, *(b["transaction_time"] - a["transaction_time"] for a, b in zip(rows, rows[1:]))]
    rows = [(r["transaction_time"], float(r["amount"]), r["class"], g) for r, g in zip(rows, gaps)]
    out = {}
    for rule in rules:
        meets = lambda t, g: (rule["max_gap_sec"] is None or g is not None and g <= rule["max_gap_sec"]) and (rule["max_hour_of_day"] is None or t % 86400 / 3600 < rule["max_hour_of_day"])

        def score(cut, part):
            flagged = [y for t, a, y, g in part if cut is not None and meets(t, g) and a > cut]
            total = len(flagged) + sum(y for _, _, y, _ in part)
            return len(flagged), sum(flagged), 2 * sum(flagged) / total if total else 0.0

        first, later = [r for r in rows if r[0] < until], [r for r in rows if r[0] >= until]
        old = float(np.quantile([a for _, a, _, _ in first], rule["amount_quantile"])) if first else None
        tried = {0.0, *(a for t, a, _, g in first if meets(t, g))}
        scored = [(score(c, first)[2], -c) for c in tried if score(c, first)[1]]
        new = -max(scored)[1] if scored else old
        out[rule["rule_name"]] = (old, new, *score(old, later), *score(new, later))
    return out


@pytest.mark.parametrize("until", [86400.0, 0.0, 10_000.0])
def test_thresholds_match_trying_each(spark, data_root, tmp_path, until):
    ledger, catalog = tables.ledger(spark, f"{data_root}/sf0.001"), tables.rule_catalog(spark, f"{data_root}/sf0.001")
    got = {r[0]: tuple(r)[1:] for r in rule_calibration.run(spark, ledger, catalog, str(tmp_path), until).collect()}
    want = by_hand(ledger.collect(), catalog.collect(), until)
    assert set(got) == set(want)
    for name, row in want.items():
        assert got[name] == tuple(x if x is None else pytest.approx(x) for x in row), name
    recorded = {r["rule_name"]: r["amount_threshold"] for r in sinks.read_back(spark, str(tmp_path), "rule_catalog").collect()}
    assert recorded == {name: row[1] for name, row in got.items()}
