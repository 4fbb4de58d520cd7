"""Every query with a SQL statement of its result matches it, run by DuckDB on the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from cardrisk import catalog
from cardrisk.operators.sql import oracle_queries

from .helpers import assert_same_rows, normalise

TABLES = ["card_transactions", "fraud_alerts", "model_predictions", "anomaly_scores", "rule_catalog", "raw_transactions", "alert_status_changes"]
STATEMENTS = oracle_queries()


def run_sql(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(normalise(v) for v in r) for r in res.fetchall()]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    df = getattr(catalog, name)(spark, folder)
    cols, want = run_sql(folder, STATEMENTS[name])
    assert df.columns == cols
    assert_same_rows([tuple(normalise(v) for v in r) for r in df.collect()], want)


@pytest.mark.parametrize(
    "name", ["time_gaps", "amount_ntile_rate", "amount_extremes", "gap_stats", "precision_ladder", "fraud_amount_bands"]
)
def test_ordered_queries_with_many_buckets(spark, data_root, small_buckets, name):
    folder = os.path.join(data_root, "odd")
    df = getattr(catalog, name)(spark, folder)
    _, want = run_sql(folder, STATEMENTS[name])
    assert_same_rows([tuple(normalise(v) for v in r) for r in df.collect()], want)
