"""Monitoring views and the dashboard figures computed over them.

The seven views are the tables the dashboard reads.  Each is a lazy
DataFrame; :func:`register_views` exposes them to ad-hoc SQL.  The KPI
functions take a view (optionally filtered or grouped by the caller, in
place of a BI tool's filter context) and return the headline figures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk import settings as S
from cardrisk.functions import columns as C


def _pos():
    return F.col(S.LABEL) == 1


def distinct_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts with identical repeated rows kept once."""
    return alerts.distinct()


def latest_prediction(
    predictions: DataFrame, model_name: str = S.FOREST, split: str = "test", name: str = "probability"
) -> DataFrame:
    """One row per transaction: the model's probability from its latest (timestamp, prediction_id) row."""
    p = predictions.where((F.col("model_name") == model_name) & (F.col("split") == split))
    best = p.groupBy(S.TXN_ID).agg(
        F.max(F.struct("prediction_timestamp", "prediction_id", "fraud_probability", "predicted_label")).alias("_m")
    )
    return best.select(
        S.TXN_ID,
        F.col("_m.fraud_probability").cast("double").alias(name),
        F.col("_m.predicted_label").alias("predicted_label"),
    )


def vw_transaction_monitoring(ledger: DataFrame, alerts: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every ledger row with its time features, alert summary and random-forest test probability.

    Alerts are reduced per transaction before the join (at most one row per
    transaction on each side), so the ledger is shuffled once by transaction_id.
    """
    per_txn = distinct_alerts(alerts).groupBy(S.TXN_ID).agg(
        F.count(F.lit(1)).cast("int").alias("_n"),
        F.max("risk_score").cast("double").alias("_max"),
        F.array_join(F.sort_array(F.collect_set("alert_source")), " | ").alias("_sources"),
    )
    rf = latest_prediction(predictions, name="rf_probability_test").drop("predicted_label")
    base = ledger.select(S.TXN_ID, S.TXN_TIME, S.AMOUNT, S.LABEL)
    j = base.join(per_txn, S.TXN_ID, "left").join(rf, S.TXN_ID, "left")
    return j.select(
        S.TXN_ID,
        C.hour_since_start().alias("hour_since_start"),
        C.hour_of_day().alias(S.HOUR_OF_DAY),
        C.day_index().alias(S.DAY_INDEX),
        F.col(S.AMOUNT).cast("double").alias(S.AMOUNT),
        F.col(S.LABEL).cast("int").alias(S.LABEL),
        F.coalesce("_n", F.lit(0)).cast("int").alias("alert_count"),
        F.coalesce("_max", F.lit(0.0)).alias("max_risk_score"),
        F.coalesce("_sources", F.lit("")).alias("alert_sources"),
        "rf_probability_test",
    )


def vw_alert_overview(alerts: DataFrame) -> DataFrame:
    g = distinct_alerts(alerts).groupBy("alert_source", "alert_type", "alert_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("alerts"),
        F.avg("risk_score").alias("_avg"),
        F.max("risk_score").alias("_max"),
    )
    total = F.sum("alerts").over(Window.partitionBy())
    return g.select(
        "alert_source",
        "alert_type",
        "alert_status",
        "alerts",
        C.round_half_away(F.round("_avg", 3), 3).alias("avg_risk"),
        F.col("_max").cast("double").alias("max_risk"),
        C.round_half_away(C.pct("alerts", total), 3).alias("share_pct"),
    )


def vw_class_overview(ledger: DataFrame) -> DataFrame:
    g = ledger.groupBy(S.LABEL).agg(
        F.count(F.lit(1)).cast("bigint").alias("txns"), F.sum(S.AMOUNT).alias("_total")
    )
    return g.select(
        F.col(S.LABEL).cast("int").alias(S.LABEL),
        "txns",
        C.round_half_away(C.pct("txns", F.sum("txns").over(Window.partitionBy())), 3).alias("share_pct"),
        F.col("_total").cast("decimal(18,2)").alias("total_amount"),
    )


def vw_hourly_analysis(ledger: DataFrame) -> DataFrame:
    g = ledger.groupBy(C.whole_hour_of_day().alias("hour_bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("txns"), C.count_if(_pos()).alias("fraud")
    )
    return g.select("hour_bucket", "txns", "fraud", C.round_half_away(C.pct("fraud", "txns"), 4).alias("fraud_rate_pct"))


def amount_bucket(amount: Column) -> Column:
    """Left-closed amount bands; an amount equal to a bound goes to the higher band."""
    return (
        F.when(amount < 10, "1 <10")
        .when(amount < 25, "2 10-25")
        .when(amount < 50, "3 25-50")
        .when(amount < 100, "4 50-100")
        .when(amount < 200, "5 100-200")
        .otherwise("6 200+")
    )


def vw_amount_buckets(ledger: DataFrame) -> DataFrame:
    g = ledger.groupBy(amount_bucket(F.col(S.AMOUNT)).alias("bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("txns"), C.count_if(_pos()).alias("fraud")
    )
    return g.select("bucket", "txns", "fraud", C.round_half_away(C.pct("fraud", "txns"), 4).alias("fraud_rate_pct"))


def test_pairs(predictions: DataFrame, ledger: DataFrame, split: str = "test") -> DataFrame:
    """Stored predictions of a split whose transaction is in the ledger, with the ledger label."""
    p = predictions.where(F.col("split") == split)
    return p.join(ledger.select(S.TXN_ID, S.LABEL), S.TXN_ID)


def vw_model_test_confusion(predictions: DataFrame, ledger: DataFrame) -> DataFrame:
    pairs = test_pairs(predictions, ledger)
    pl = F.col("predicted_label")
    g = pairs.groupBy("model_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("test_rows"),
        C.count_if((pl == 1) & _pos()).alias("tp"),
        C.count_if((pl == 1) & (F.col(S.LABEL) == 0)).alias("fp"),
        C.count_if((pl == 0) & _pos()).alias("fn"),
        C.count_if((pl == 0) & (F.col(S.LABEL) == 0)).alias("tn"),
    )
    return g.select(
        "model_name",
        "test_rows",
        "tp",
        "fp",
        "fn",
        "tn",
        C.round_half_away(C.pct("tp", F.col("tp") + F.col("fp")), 2).alias("precision_pct"),
        C.round_half_away(C.pct("tp", F.col("tp") + F.col("fn")), 2).alias("recall_pct"),
        C.round_half_away(C.pct(F.col("tp") * 2, F.col("tp") * 2 + F.col("fp") + F.col("fn")), 2).alias("f1_pct"),
    )


def risk_bucket(risk: Column) -> Column:
    return (
        F.when(risk >= 0.9, "1 high >=0.90")
        .when(risk >= 0.7, "2 medium 0.70-0.89")
        .when(risk >= 0.5, "3 low 0.50-0.69")
        .otherwise("4 very-low <0.50")
    )


def vw_alert_risk_buckets(alerts: DataFrame) -> DataFrame:
    a = distinct_alerts(alerts)
    return a.groupBy("alert_source", risk_bucket(F.col("risk_score")).alias("risk_bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("alerts")
    )


VIEW_NAMES = [
    "vw_transaction_monitoring",
    "vw_alert_overview",
    "vw_class_overview",
    "vw_hourly_analysis",
    "vw_amount_buckets",
    "vw_model_test_confusion",
    "vw_alert_risk_buckets",
]


def build_views(ledger: DataFrame, alerts: DataFrame, predictions: DataFrame) -> dict[str, DataFrame]:
    """The seven monitoring views by name."""
    return {
        "vw_transaction_monitoring": vw_transaction_monitoring(ledger, alerts, predictions),
        "vw_alert_overview": vw_alert_overview(alerts),
        "vw_class_overview": vw_class_overview(ledger),
        "vw_hourly_analysis": vw_hourly_analysis(ledger),
        "vw_amount_buckets": vw_amount_buckets(ledger),
        "vw_model_test_confusion": vw_model_test_confusion(predictions, ledger),
        "vw_alert_risk_buckets": vw_alert_risk_buckets(alerts),
    }


def register_views(views: dict[str, DataFrame]) -> None:
    """Expose the views to ``spark.sql`` under their names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


# Dashboard figures.


def kpi_class(class_view: DataFrame, where: Column | None = None, groups: Sequence[str] = ()) -> DataFrame:
    """Total rows, positive rows and their ratio x 100 (0 if empty) over vw_class_overview."""
    v = class_view.where(where) if where is not None else class_view
    g = v.groupBy(*groups).agg(
        F.coalesce(F.sum("txns"), F.lit(0)).cast("bigint").alias("txns"),
        F.coalesce(F.sum(F.when(F.col(S.LABEL) == 1, F.col("txns"))), F.lit(0)).cast("bigint").alias("fraud_txns"),
    )
    return g.select(*groups, "txns", "fraud_txns", C.ratio_or_zero("fraud_txns", "txns", 100.0).alias("fraud_rate_pct"))


def kpi_hourly(hourly_view: DataFrame, where: Column | None = None) -> DataFrame:
    """Total rows and the unweighted mean of the hourly rates over vw_hourly_analysis."""
    v = hourly_view.where(where) if where is not None else hourly_view
    return v.agg(
        F.sum("txns").cast("bigint").alias("hourly_txns"),
        F.avg("fraud_rate_pct").cast("double").alias("fraud_rate_pct_avg"),
    )


def kpi_models(confusion_view: DataFrame) -> DataFrame:
    """Per model: sums of the view's precision, recall and F1 percentages."""
    return confusion_view.groupBy("model_name").agg(
        F.sum("precision_pct").alias("precision_pct_sum"),
        F.sum("recall_pct").alias("recall_pct_sum"),
        F.sum("f1_pct").alias("f1_pct_sum"),
    )


def kpi_alerts(overview_view: DataFrame, buckets_view: DataFrame, sources: Sequence[str] | None = None) -> DataFrame:
    """Alert totals by source x type and by source x risk band, related on source."""
    ov, bk = overview_view, buckets_view
    if sources is not None:
        keep = [str(s) for s in sources]
        # The same source filter applies to both views: they relate on source.
        ov = ov.where(F.col("alert_source").isin(keep))
        bk = bk.where(F.col("alert_source").isin(keep))
    by_type = ov.groupBy("alert_source", "alert_type").agg(F.sum("alerts").cast("bigint").alias("alerts")).select(
        "alert_source", F.lit("type").alias("dimension"), F.col("alert_type").alias("value"), "alerts"
    )
    by_risk = bk.groupBy("alert_source", "risk_bucket").agg(F.sum("alerts").cast("bigint").alias("alerts")).select(
        "alert_source", F.lit("risk_bucket").alias("dimension"), F.col("risk_bucket").alias("value"), "alerts"
    )
    return by_type.unionByName(by_risk)


def alert_worklist(monitoring_view: DataFrame, min_alert_count: int = 1, label: int | None = None) -> DataFrame:
    """Monitored transactions with at least ``min_alert_count`` alerts, optionally one class."""
    v = monitoring_view.where(F.col("alert_count") >= min_alert_count)
    if label is not None:
        v = v.where(F.col(S.LABEL) == label)
    return v


def alert_load_by_hour(alerts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Alert workload per whole hour of the daily cycle and alert source.

    Distinct alerts joined to their ledger transaction (orphans drop): alerts,
    distinct transactions alerted, and how many of those are positives.  One
    row per (hour, source) present; shows when review load arrives and how
    much of it is fraud.
    """
    a = distinct_alerts(alerts).select(S.TXN_ID, "alert_source")
    t = ledger.select(S.TXN_ID, C.whole_hour_of_day().alias("hour"), S.LABEL)
    j = a.join(t, S.TXN_ID)
    per_txn = j.groupBy("hour", "alert_source", S.TXN_ID).agg(
        F.count(F.lit(1)).alias("_n"), F.max(S.LABEL).alias("_label")
    )
    return per_txn.groupBy("hour", "alert_source").agg(
        F.sum("_n").cast("bigint").alias("alerts"),
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        C.count_if(F.col("_label") == 1).alias("fraud_transactions"),
    )


def detector_agreement_by_hour(alerts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per whole hour of the daily cycle: alerted ledger transactions flagged by rules only,
    by the anomaly detector only, or by both, and the positives among each.

    Alerts are reduced to one row per transaction (two flags) before meeting
    the ledger; orphan alerts drop.
    """
    a = distinct_alerts(alerts).groupBy(S.TXN_ID).agg(
        F.max(F.when(F.col("alert_source").startswith("rule_"), 1).otherwise(0)).alias("_rule"),
        F.max(F.when(F.col("alert_source") == S.ANOMALY_SOURCE, 1).otherwise(0)).alias("_anomaly"),
    )
    t = ledger.select(S.TXN_ID, C.whole_hour_of_day().alias("hour"), S.LABEL)
    j = a.join(t, S.TXN_ID)
    rule_only = (F.col("_rule") == 1) & (F.col("_anomaly") == 0)
    anomaly_only = (F.col("_rule") == 0) & (F.col("_anomaly") == 1)
    both = (F.col("_rule") == 1) & (F.col("_anomaly") == 1)
    pos = F.col(S.LABEL) == 1
    return j.groupBy("hour").agg(
        C.count_if(rule_only).alias("rules_only"),
        C.count_if(anomaly_only).alias("anomaly_only"),
        C.count_if(both).alias("both"),
        C.count_if(rule_only & pos).alias("rules_only_fraud"),
        C.count_if(anomaly_only & pos).alias("anomaly_only_fraud"),
        C.count_if(both & pos).alias("both_fraud"),
    )
