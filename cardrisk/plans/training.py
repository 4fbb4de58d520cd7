"""Supervised training job: split, fit both classifiers, tune on validation, store test predictions.

Outputs in ``out``: ``split`` (stored once for reuse), ``models/<name>`` with
``scaler`` and ``thresholds`` (what scoring other rows needs),
``threshold_tables``, ``model_metrics`` on test, ``model_predictions`` (the
test rows of both models), and an appended row per model in the experiment log.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk import settings as S
from cardrisk.functions import ordering
from cardrisk.operators import evaluation as E
from cardrisk.operators import models as M
from cardrisk.plans import concurrent
from cardrisk.sources import sinks

MODELS = (S.LOGISTIC, S.FOREST)


def run(
    spark: SparkSession, ledger: DataFrame, out: str, run_at: dt.datetime, log_path: str | None = None
) -> DataFrame:
    split_path = sinks.write_table(M.prepared(ledger), out, "split")
    split_rows = spark.read.parquet(split_path)
    data = M.training_set(split_rows)

    def fit(name):
        def go():
            model = M.fit_model(data, name)
            M.save_model(model, os.path.join(out, "models", name))
            return sinks.write_table(M.score_rows(model, data).withColumn(E.MODEL, F.lit(name)), out, f"scored_{name}")

        return go

    # The two classifiers share the cached training set and fit side by side.
    fitted = concurrent.run_all({name: fit(name) for name in MODELS}, workers=len(MODELS))
    data.release()
    scaler = list(zip(data.scaler.features, data.scaler.means, data.scaler.scales))
    sinks.write_table(spark.createDataFrame(scaler, "feature string, mean double, scale double"), out, "scaler")
    for name, (ok, value) in fitted.items():
        if not ok:
            raise RuntimeError(f"fitting {name} failed") from value
    scored_paths = {name: value for name, (_, value) in fitted.items()}
    scored = None
    for name in MODELS:
        part = spark.read.parquet(scored_paths[name])
        scored = part if scored is None else scored.unionByName(part)

    def pairs(split: str) -> DataFrame:
        return scored.where(F.col("split") == split).select(
            E.MODEL, F.col("fraud_probability").alias("score"), F.col(S.LABEL).alias("label")
        )

    sinks.write_table(E.threshold_table(pairs("validation")), out, "threshold_tables")
    table = sinks.read_back(spark, out, "threshold_tables")
    sinks.write_table(E.best_threshold(table).select(E.MODEL, "threshold"), out, "thresholds")
    best = sinks.read_back(spark, out, "thresholds")
    sinks.write_table(E.model_metrics(pairs("test"), best), out, "model_metrics")
    metrics = sinks.read_back(spark, out, "model_metrics")
    log = E.experiment_records(pairs("validation"), pairs("test"), run_at, table=table, test_metrics=metrics)

    test = scored.where(F.col("split") == "test").join(F.broadcast(best), E.MODEL)
    preds = test.select(
        S.TXN_ID,
        E.MODEL,
        F.round(F.col("fraud_probability"), 8).cast("decimal(10,8)").alias("fraud_probability"),
        (F.col("fraud_probability") >= F.col("threshold")).cast("int").alias("predicted_label"),
        F.lit("test").alias("split"),
    )
    numbered = ordering.with_row_number(preds, [E.MODEL, S.TXN_ID], "prediction_id")
    stored = numbered.select(
        F.col("prediction_id").cast("bigint"),
        S.TXN_ID,
        E.MODEL,
        "fraud_probability",
        "predicted_label",
        "split",
        F.lit(run_at).cast("timestamp_ntz").alias("prediction_timestamp"),
    )
    sinks.write_table(stored, out, "model_predictions")
    sinks.log_run(log, log_path or os.path.join(out, "experiment_log.parquet"), run_at)
    return sinks.read_back(spark, out, "model_predictions").select(
        S.TXN_ID, E.MODEL, "fraud_probability", "predicted_label", "split"
    )


def fitted_scores(spark: SparkSession, ledger: DataFrame, model: str) -> DataFrame:
    """Split, fit one model on training rows and score every complete row: id, split, probability."""
    split_rows = M.prepared(ledger).cache()
    scored, _, _ = M.fit_and_score(split_rows, model)
    return scored.select(S.TXN_ID, "split", "fraud_probability")
