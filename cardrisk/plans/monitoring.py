"""Monitoring refresh: flag the ledger anew, add what isn't stored yet, and republish the dashboard.

Alerts that analysts already work on stay as they are, whether or not their
transaction is still flagged.  Everything a run changes becomes current in one
commit of the store: the enlarged alert table and the seven exported views.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk import settings as S
from cardrisk.functions import ordering
from cardrisk.operators import anomaly as AN
from cardrisk.operators import rules as R
from cardrisk.plans import export
from cardrisk.sources import sinks, tables
from cardrisk.sources.store import TableStore

FLAG = ["alert_source", S.TXN_ID]


def current_flags(ledger: DataFrame, catalog: DataFrame, scores: DataFrame, fraction: float = S.ANOMALY_FRACTION) -> DataFrame:
    """What rules and anomaly scores flag now: transaction, source, type and risk."""
    rules = R.load_rules(catalog)
    hits = R.rule_alerts(R.flag(ledger.select(S.TXN_ID, S.TXN_TIME, S.AMOUNT, S.LABEL), rules), rules)
    odd = AN.anomaly_alerts(AN.flag_top_fraction(AN.with_risk(scores), fraction))
    columns = [S.TXN_ID, "alert_source", "alert_type", F.col("risk_score").cast("decimal(10,4)").alias("risk_score")]
    return hits.select(columns).union(odd.select(columns))


def new_alerts(flags: DataFrame, alerts: DataFrame, run_at: dt.datetime) -> DataFrame:
    """Alerts for the flags that no stored alert of the same source and transaction covers, numbered after the largest stored id."""
    unknown = flags.join(alerts.select(FLAG), FLAG, "left_anti")
    largest = alerts.agg(F.max("alert_id")).first()[0] or 0
    return ordering.with_row_number(unknown, FLAG, "rank").select(
        (F.col("rank") + F.lit(largest)).cast("bigint").alias("alert_id"),
        S.TXN_ID,
        "alert_source",
        "alert_type",
        "risk_score",
        F.lit("New").alias("alert_status"),
        F.lit(run_at).cast("timestamp_ntz").alias("created_at"),
    )


def run(spark: SparkSession, store: TableStore, out: str, log_path: str, run_at: dt.datetime, run_id: str) -> DataFrame:
    """Refresh the store and return the alerts added.

    ``out`` takes this run's own tables, and the log at ``log_path`` one record.
    """
    read = lambda name: tables.conform(spark.read.parquet(store.path(name)), tables.SCHEMAS[name])
    ledger, alerts, predictions = read("card_transactions"), read("fraud_alerts"), read("model_predictions")
    flags = current_flags(ledger, read("rule_catalog"), read("anomaly_scores"))
    sinks.write_table(new_alerts(flags, alerts, run_at), out, "new_alerts")
    added = sinks.read_back(spark, out, "new_alerts")
    sinks.write_table(alerts.unionByName(added), out, "fraud_alerts")
    enlarged = sinks.read_back(spark, out, "fraud_alerts")
    _, exports = export.to_store(spark, store, ledger, enlarged, predictions)
    store.publish({"fraud_alerts": enlarged}, exports)
    record = [(run_at, run_id, alerts.count(), added.count(), store.number)]
    sinks.log_run(spark.createDataFrame(record, "run_at timestamp_ntz, run_id string, stored_alerts long, added_alerts long, commit long"), log_path, run_at, run_id)
    return added
