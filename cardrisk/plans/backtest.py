"""Test the classifiers forward in time: fit on all earlier days, measure on the next.

A random split lets a model learn from transactions later than those it is tested
on.  Here scaling, class weights and models see earlier days only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk import settings as S
from cardrisk.functions import columns as C
from cardrisk.operators import anomaly as AN
from cardrisk.operators import evaluation as E
from cardrisk.operators import models as M
from cardrisk.plans import concurrent
from cardrisk.sources import sinks

MODELS = (S.LOGISTIC, S.FOREST)
RESULT = "test_day int, model_name string, fit_rows long, fit_positives long, test_rows long, test_positives long"


def run(spark: SparkSession, ledger: DataFrame, out: str) -> DataFrame:
    """One row for each day with an earlier one, and model; the scores of every test day are written to ``out``."""
    features = AN.model_features(ledger).where(C.all_present(S.MODEL_FEATURES))
    sinks.write_table(features, out, "features")
    features = sinks.read_back(spark, out, "features")
    day = F.col(S.DAY_INDEX)
    # One row for each day of the timeline.
    days = features.groupBy(day.cast("int").alias("day")).agg(F.count("*").alias("rows"), C.count_if(F.col(S.LABEL) == 1).alias("positives")).orderBy("day").collect()

    rows, tasks, fit_rows, fit_positives = [], {}, 0, 0
    for test in days:
        if fit_rows:
            rows += [(test["day"], model, fit_rows, fit_positives, test["rows"], test["positives"]) for model in MODELS]
            if 0 < fit_positives < fit_rows:
                tasks[str(test["day"])] = _score_day(features, test["day"], out)
        fit_rows, fit_positives = fit_rows + test["rows"], fit_positives + test["positives"]
    for name, (ok, value) in concurrent.run_all(tasks, workers=2).items():
        if not ok:
            raise RuntimeError(f"testing on day {name} failed") from value

    result = spark.createDataFrame(rows, RESULT)
    if not tasks:
        return result.withColumns({c: F.lit(None).cast("double") for c in ("average_precision", "roc_auc")})
    scores = spark.read.parquet(*[sinks.table_path(out, f"scores_{day}_{model}") for day in tasks for model in MODELS])
    # Each day and model is a model of its own to the metrics.
    run_name = F.concat_ws("/", "test_day", "model_name")
    counts = E.score_counts(scores.select(run_name.alias(E.MODEL), F.col("fraud_probability").alias("score"), F.col(S.LABEL).alias("label")))
    areas = E.average_precision(None, counts).join(E.roc_auc(None, counts), E.MODEL).withColumnRenamed(E.MODEL, "run_name")
    both = F.col("test_positives").between(1, F.col("test_rows") - 1)
    full = result.withColumn("run_name", run_name).join(areas, "run_name", "left")
    return full.select(*result.columns, *[F.when(both, F.col(c)).alias(c) for c in ("average_precision", "roc_auc")])


def _score_day(features: DataFrame, day: int, out: str):
    """A task that fits both models on the days before ``day`` and writes their scores of it."""

    def go():
        split = F.when(F.col(S.DAY_INDEX) < day, "train").otherwise("test")
        data = M.training_set(features.where(F.col(S.DAY_INDEX) <= day).withColumn("split", split))
        try:
            for model in MODELS:
                scored = M.score_rows(M.fit_model(data, model), data, "test")
                sinks.write_table(scored.select(F.lit(day).alias("test_day"), F.lit(model).alias("model_name"), S.TXN_ID, S.LABEL, "fraud_probability"), out, f"scores_{day}_{model}")
        finally:
            data.release()

    return go
