"""Score a newly delivered feed with the classifiers that a training run saved.

Models, scaling and thresholds come from one training folder and are used
together, so a feed is scored exactly as the test rows of that run were.  The labels
of the feed, if it has any, play no part.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk import settings as S
from cardrisk.functions import ordering
from cardrisk.operators import anomaly as AN
from cardrisk.operators import models as M
from cardrisk.operators import quality
from cardrisk.operators.saved_forest import SavedForest
from cardrisk.sources import sinks, tables

LOADERS = {S.LOGISTIC: lambda spark, path: LogisticRegressionModel.load(path), S.FOREST: SavedForest}
#: What makes two feed rows the same transaction, and the order in which they are numbered.
FEED_KEY = [S.RAW_TIME, *S.RAW_COMPONENTS, S.RAW_AMOUNT]


@dataclass(frozen=True)
class SavedClassifiers:
    """What a training run saved: models by name, their thresholds and the scaling of the features."""

    models: dict[str, object]
    thresholds: dict[str, float]
    scaler: M.Scaler

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SavedClassifiers:
        scale = {r["feature"]: r for r in sinks.read_back(spark, folder, "scaler").collect()}
        features = tuple(S.MODEL_FEATURES)
        return cls(
            {name: loader(spark, os.path.join(folder, "models", name)) for name, loader in LOADERS.items()},
            {r["model_name"]: r["threshold"] for r in sinks.read_back(spark, folder, "thresholds").collect()},
            M.Scaler(features, tuple(scale[f]["mean"] for f in features), tuple(scale[f]["scale"] for f in features)),
        )

    def score(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        """``keep``, model_name, fraud_probability and predicted_label of each row under each model; rows have the model features."""
        scaled = self.scaler.transform(rows)
        out = None
        for name, model in self.models.items():
            one = M.fraud_probability(model, scaled, keep).select(*keep, F.lit(name).alias("model_name"), "fraud_probability")
            one = one.withColumn("predicted_label", (F.col("fraud_probability") >= F.lit(self.thresholds[name])).cast("int"))
            out = one if out is None else out.union(one)
        return out


def tag_feed(feed: DataFrame) -> DataFrame:
    """Each distinct feed row with the reason why it cannot be scored; null if it can."""
    missing = F.lit(False)
    for c in FEED_KEY:
        missing = missing | F.col(c).isNull() | F.isnan(c)
    rows = tables.conform(feed.select(*FEED_KEY), tables.T.StructType([f for f in tables.RAW_SCHEMA if f.name in FEED_KEY])).distinct()
    return rows.withColumn("reason", F.when(missing, "value_missing").when(F.col(S.RAW_AMOUNT) < 0, "amount_negative"))


def run(spark: SparkSession, feed: DataFrame, trained: str, out: str, scores_path: str, run_at: dt.datetime, run_id: str = "") -> DataFrame:
    """Score ``feed`` with what lies in ``trained``; returns a row for each scored row and model.

    Writes to ``out``: ``tagged_feed``, ``set_aside`` (rows that can't be scored, with
    the reason) and ``extra_columns``.  The scores go to ``scores_path``, beside
    those of earlier runs.
    """
    sinks.write_table(quality.extra_columns(feed), out, "extra_columns")
    sinks.write_table(tag_feed(feed), out, "tagged_feed")
    tagged = sinks.read_back(spark, out, "tagged_feed")
    sinks.write_table(tagged.where("reason is not null"), out, "set_aside")
    numbered = ordering.with_row_number(tagged.where("reason is null").drop("reason"), FEED_KEY, S.TXN_ID)
    ledger = tables.raw_to_ledger_names(numbered.withColumn(S.RAW_LABEL, F.lit(0)))
    # Stored, so that the rows are numbered once and not for each model.
    sinks.write_table(AN.model_features(ledger, S.TXN_TIME, S.AMOUNT), out, "features")
    scored = SavedClassifiers.load(spark, trained).score(sinks.read_back(spark, out, "features"), [S.TXN_ID, S.TXN_TIME, S.AMOUNT])
    scores = scored.select(F.col(S.TXN_ID).alias("row_no"), "model_name", S.TXN_TIME, S.AMOUNT, "fraud_probability", "predicted_label")
    return spark.read.parquet(sinks.log_run(scores, scores_path, run_at, run_id))
