"""Rules, anomaly detector and classifiers compared on the same held-out transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk import settings as S
from cardrisk.functions import columns as C
from cardrisk.operators import anomaly as AN
from cardrisk.operators import rules as R


def detector_flags(ledger: DataFrame, catalog: DataFrame, scores: DataFrame, predictions: DataFrame, held_out: DataFrame) -> DataFrame:
    """(detector, transaction_id): which held-out transactions each detector flags, each pair once."""
    rules = R.load_rules(catalog)
    flagged = R.flag(ledger.select(S.TXN_ID, S.TXN_TIME, S.AMOUNT, S.LABEL), rules)
    by_rule = R.rule_alerts(flagged, rules).select(F.lit("rules").alias("detector"), S.TXN_ID).distinct()
    odd = AN.riskiest(scores, held_out).select(F.lit(S.ANOMALY_SOURCE).alias("detector"), S.TXN_ID)
    latest = F.max_by("predicted_label", F.struct("prediction_timestamp", "prediction_id"))
    models = predictions.where(F.col("split") == "test").groupBy(F.col("model_name").alias("detector"), S.TXN_ID).agg(latest.alias("label"))
    every = by_rule.union(odd).union(models.where("label = 1").select("detector", S.TXN_ID))
    return every.join(held_out.select(S.TXN_ID), S.TXN_ID, "left_semi").select("detector", S.TXN_ID)


def detector_scorecard(ledger: DataFrame, catalog: DataFrame, scores: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per detector: alerts, fraud caught, fraud that no other detector flags, precision, recall and alert rate.

    Held out are the transactions with a stored test prediction of the random
    forest.  All flags of a transaction meet in one group, at most one for each
    detector.  A detector without flags still has its row.
    """
    held_out = AN.test_transactions(predictions, ledger)
    flags = detector_flags(ledger, catalog, scores, predictions, held_out)
    caught = flags.groupBy(S.TXN_ID).agg(F.collect_set("detector").alias("by")).join(held_out, S.TXN_ID)
    each = caught.select(F.explode("by").alias("detector"), (F.col(S.LABEL) == 1).alias("fraud"), (F.size("by") == 1).alias("alone"))
    counts = each.groupBy("detector").agg(F.count("*").alias("alerts"), C.count_if(F.col("fraud")).alias("fraud_caught"), C.count_if(F.col("fraud") & F.col("alone")).alias("caught_alone"))
    fixed = ledger.sparkSession.createDataFrame([("rules",), (S.ANOMALY_SOURCE,)], "detector string")
    detectors = fixed.union(predictions.where(F.col("split") == "test").select("model_name")).distinct()
    totals = held_out.agg(F.count("*").alias("rows"), C.count_if(F.col(S.LABEL) == 1).alias("frauds"))
    full = detectors.join(counts, "detector", "left").fillna(0).crossJoin(F.broadcast(totals))  # totals: one row
    return full.select(
        "detector",
        "alerts",
        "fraud_caught",
        "caught_alone",
        C.ratio_or_zero("fraud_caught", "alerts", 100.0).alias("precision_pct"),
        C.ratio_or_zero("fraud_caught", "frauds", 100.0).alias("recall_pct"),
        C.ratio_or_zero("alerts", "rows", 100.0).alias("alert_rate_pct"),
    )
