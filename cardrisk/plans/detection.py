"""Anomaly detection job: fit an Isolation Forest outside the test split,
score every transaction and raise alerts on the riskiest fraction.

Outputs in ``out``: ``isolation_forest_nodes`` (the fitted forest),
``anomaly_scores``, ``fraud_alerts`` (other sources unchanged, anomaly alerts
replaced), ``top_k_sweep``, ``detector_overlap`` with ``detector_overlap_ids``,
and one appended row in the anomaly run log.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk import settings as S
from cardrisk.functions import columns as C
from cardrisk.operators import anomaly as AN
from cardrisk.operators import models as M
from cardrisk.plans import concurrent
from cardrisk.sources import sinks, tables


def run(
    spark: SparkSession,
    ledger: DataFrame,
    alerts: DataFrame | None,
    predictions: DataFrame | None,
    out: str,
    run_at: dt.datetime,
    split_rows: DataFrame | None = None,
    fraction: float = S.ANOMALY_FRACTION,
    log_path: str | None = None,
) -> DataFrame:
    if split_rows is None:
        split_rows = M.prepared(ledger)
    outside_test = split_rows.where(F.col("split") != "test").select(S.TXN_ID)
    fit_ledger = ledger.join(outside_test, S.TXN_ID, "left_semi")
    feats_fit = AN.model_features(fit_ledger).where(C.all_present(S.MODEL_FEATURES))
    fit_rows = feats_fit.count()
    nodes, psi = AN.fit_isolation_forest(feats_fit, S.MODEL_FEATURES)
    nodes_path = sinks.write_table(nodes, out, "isolation_forest_nodes")
    nodes = spark.read.parquet(nodes_path)
    scores = AN.score_isolation_forest(AN.model_features(ledger), nodes, psi, S.MODEL_FEATURES)
    sinks.write_table(scores, out, "anomaly_scores")
    scores = sinks.read_back(spark, out, "anomaly_scores")

    risk = AN.with_risk(scores)
    flagged = AN.flag_top_fraction(risk, fraction)
    new_alerts = AN.anomaly_alerts(flagged)
    base_alerts = alerts if alerts is not None else spark.createDataFrame([], tables.ALERT_SCHEMA)
    sinks.write_table(AN.replace_source_alerts(base_alerts, new_alerts, run_at), out, "fraud_alerts")

    preds = predictions if predictions is not None else spark.createDataFrame([], tables.PREDICTION_SCHEMA)
    test_ids = split_rows.where(F.col("split") == "test").select(S.TXN_ID, S.LABEL)
    scored_test = test_ids.join(risk.select(S.TXN_ID, "risk_score"), S.TXN_ID)
    flags = AN.detector_overlap_flags(scores, preds, ledger, test=test_ids)
    record = AN.anomaly_log_record(scores, preds, ledger, run_at, fraction, fit_rows, test=test_ids)
    # Independent result tables, written side by side.
    done = concurrent.run_all(
        {
            "top_k_sweep": lambda: sinks.write_table(AN.top_k_sweep(scored_test), out, "top_k_sweep"),
            "detector_overlap": lambda: sinks.write_table(AN.detector_overlap(flags), out, "detector_overlap"),
            "detector_overlap_ids": lambda: sinks.write_table(AN.overlap_categories(flags), out, "detector_overlap_ids"),
            "anomaly_log": lambda: sinks.log_run(record, log_path or os.path.join(out, "anomaly_log.parquet"), run_at),
        }
    )
    for name, (ok, value) in done.items():
        if not ok:
            raise RuntimeError(f"writing {name} failed") from value

    return sinks.read_back(spark, out, "fraud_alerts").where(F.col("alert_source") == S.ANOMALY_SOURCE).select(
        S.TXN_ID, "alert_source", "alert_type", "risk_score", "alert_status"
    )
