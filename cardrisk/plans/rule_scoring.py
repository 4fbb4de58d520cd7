"""Rule scoring job: fit thresholds, flag transactions, write rule alerts.

Outputs in ``out``: ``rule_catalog`` with the fitted thresholds, ``rule_risk``
per transaction, ``rule_evaluation``, and ``fraud_alerts`` -- the alerts of
other sources unchanged plus this run's rule alerts, numbered after the largest
id that stays, by rule order then transaction id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk import settings as S
from cardrisk.functions import ordering
from cardrisk.operators import rules as R
from cardrisk.sources import sinks


def fitted_catalog(catalog: DataFrame, thresholds: DataFrame, rules: list[R.Rule]) -> DataFrame:
    """The catalogue with each rule's fitted amount threshold."""
    spark = catalog.sparkSession
    vals = thresholds.collect()[0]
    rows = [(r.name, float(vals[r.threshold]) if vals[r.threshold] is not None else None) for r in rules]
    t = spark.createDataFrame(rows, "rule_name string, amount_threshold double")
    return catalog.join(F.broadcast(t), "rule_name", "left").orderBy("rule_order")


def numbered_alerts(flagged: DataFrame, rules: list[R.Rule], run_at: dt.datetime, largest_id: int = 0) -> DataFrame:
    """Rule alerts with ids from ``largest_id`` + 1 on, by rule_order then transaction_id, and created_at."""
    a = R.rule_alerts(flagged, rules)
    numbered = ordering.with_row_number(a, ["rule_order", S.TXN_ID], "alert_id")
    return numbered.select(
        (F.col("alert_id") + F.lit(largest_id)).cast("bigint").alias("alert_id"),
        S.TXN_ID,
        "alert_source",
        "alert_type",
        F.col("risk_score").cast("decimal(10,4)"),
        "alert_status",
        F.lit(run_at).cast("timestamp_ntz").alias("created_at"),
    )


def run(
    spark: SparkSession,
    ledger: DataFrame,
    catalog: DataFrame,
    alerts: DataFrame | None,
    out: str,
    run_at: dt.datetime,
    keep_other_sources: bool = True,
) -> DataFrame:
    """Fit, flag and write; returns the new rule alerts.

    With ``keep_other_sources`` False the alert table is replaced as a whole
    by this run's rule alerts, instead of keeping other sources' alerts.
    """
    rules = R.load_rules(catalog)
    base = ledger.select(S.TXN_ID, S.TXN_TIME, S.AMOUNT, S.LABEL)
    thr = R.thresholds_row(base, rules).cache()
    sinks.write_table(fitted_catalog(catalog, thr, rules), out, "rule_catalog")
    flagged_path = sinks.write_table(R.flag(base, rules, thr), out, "flagged")
    flagged = spark.read.parquet(flagged_path)
    sinks.write_table(R.rule_risk(flagged, rules), out, "rule_risk")
    sinks.write_table(R.rule_evaluation(flagged, rules), out, "rule_evaluation")
    names = [r.name for r in rules]
    if alerts is not None and keep_other_sources:
        kept = alerts.where(~F.col("alert_source").isin(names) | F.col("alert_source").isNull())
        new = numbered_alerts(flagged, rules, run_at, kept.agg(F.max("alert_id")).first()[0] or 0)
        table = kept.select(*new.columns).unionByName(new)
    else:
        table = numbered_alerts(flagged, rules, run_at)
    sinks.write_table(table, out, "fraud_alerts")
    return sinks.read_back(spark, out, "fraud_alerts").where(F.col("alert_source").isin(names))
