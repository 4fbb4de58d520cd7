"""Turn the scores of each model into fraud probabilities that match observed fraud rates.

A curve is the non-decreasing function of the score that fits the labels best
(isotonic regression).  To judge it fairly, transactions are dealt into two halves,
and each half gets its probabilities from the curve of the other.  Scores still to
come use the curve over all pairs, which the job saves.
"""

from __future__ import annotations

import os
from urllib.parse import quote

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk import settings as S
from cardrisk.functions import columns as C
from cardrisk.operators.evaluation import MODEL
from cardrisk.plans import concurrent
from cardrisk.sources import sinks

SCORE = "fraud_probability"
CALIBRATED = "calibrated_probability"


def latest_pairs(predictions: DataFrame, ledger: DataFrame, split: str = "test") -> DataFrame:
    """(transaction_id, model_name, fraud_probability, label, half): the latest score of each transaction and model."""
    latest = F.max(F.struct("prediction_timestamp", "prediction_id", SCORE))[SCORE]
    scores = predictions.where(F.col("split") == split).groupBy(S.TXN_ID, MODEL).agg(latest.alias(SCORE))
    labels = ledger.select(S.TXN_ID, F.col(S.LABEL).alias("label"))
    return scores.join(labels, S.TXN_ID).withColumn("half", F.pmod(F.col(S.TXN_ID), F.lit(2)).cast("int"))


def fit_curve(counts: DataFrame) -> IsotonicRegressionModel:
    """The curve over ``counts`` (score, positives, pairs), in which a score may have several rows.

    Spark pools neighbouring scores inside each partition first; only the steps
    that are left, far fewer than the scores, meet on the driver.
    """
    points = counts.groupBy("score").agg(C.ratio(F.sum("positives"), F.sum("pairs")).alias("rate"), F.sum("pairs").cast("double").alias("pairs"))
    return IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="pairs", predictionCol=CALIBRATED).fit(points)


def curve_path(folder: str, model: str) -> str:
    return os.path.join(folder, "curves", quote(model, safe=""))


def calibrate(scores: DataFrame, curve: IsotonicRegressionModel) -> DataFrame:
    """Add ``calibrated_probability``: linear between the scores of the curve, and constant beyond them."""
    return curve.transform(scores.withColumn("score", F.col(SCORE).cast("double"))).drop("score")


def run(spark: SparkSession, predictions: DataFrame, ledger: DataFrame, out: str) -> DataFrame:
    """Calibrated probability of every pair, by the other half's curve; null if the other half has no pairs.

    The curve over all pairs of a model is saved at ``curve_path(out, model)``.
    """
    sinks.write_table(latest_pairs(predictions, ledger), out, "pairs")
    pairs = sinks.read_back(spark, out, "pairs")
    counts = pairs.groupBy(MODEL, "half", F.col(SCORE).cast("double").alias("score"))
    sinks.write_table(counts.agg(C.count_if(F.col("label") == 1).alias("positives"), F.count("*").alias("pairs")), out, "score_counts")
    counts = sinks.read_back(spark, out, "score_counts")
    filled = {(r[MODEL], r["half"]) for r in counts.select(MODEL, "half").distinct().collect()}  # two rows for each model
    models = sorted({model for model, _ in filled})

    def fit(model, half=None):
        def go():
            mine = counts.where(F.col(MODEL) == model)
            curve = fit_curve(mine if half is None else mine.where(F.col("half") == half))
            if half is None:
                curve.write().save(curve_path(out, model))
            return curve

        return go

    curves = concurrent.run_all({(m, h): fit(m, h) for m in models for h in (0, 1, None) if h is None or (m, h) in filled})
    for (model, _), (ok, value) in curves.items():
        if not ok:
            raise RuntimeError(f"calibrating {model} failed") from value

    result = pairs.limit(0).withColumn(CALIBRATED, F.lit(None).cast("double"))
    for model, half in sorted(filled):
        mine = pairs.where((F.col(MODEL) == model) & (F.col("half") == half))
        other = curves.get((model, 1 - half))
        result = result.unionByName(calibrate(mine, other[1]) if other else mine.withColumn(CALIBRATED, F.lit(None).cast("double")))
    return result.select(S.TXN_ID, MODEL, SCORE, CALIBRATED)
