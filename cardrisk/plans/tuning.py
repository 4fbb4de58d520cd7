"""Choose the settings of each classifier by cross-validation, then measure the chosen ones once.

Candidates are compared on training rows only: each is fitted on two thirds of
them, scaling and class weights included, and scores the last third, three times
over.  Test rows are scored by the chosen candidates alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk import settings as S
from cardrisk.functions import columns as C
from cardrisk.functions import ordering
from cardrisk.operators import evaluation as E
from cardrisk.operators import models as M
from cardrisk.plans import concurrent
from cardrisk.sources import sinks

#: Inverse strength of the penalty; fewest training rows in a leaf.
CANDIDATES = {S.LOGISTIC: (0.0001, 0.01, 1.0), S.FOREST: (1.0, 5.0, 25.0)}
FOLDS = 3
RESULT = "model_name string, setting double, cv_average_precision double, chosen boolean"


def with_folds(train: DataFrame, folds: int = FOLDS, seed: int = S.SPLIT_SEED) -> DataFrame:
    """Add ``fold``: 0 to folds - 1, with the rows of each class dealt out in turn, in an order fixed by ``seed``."""
    shuffled = train.withColumn("_h", F.xxhash64(F.lit(seed), F.lit("fold"), F.col(S.TXN_ID)))
    numbered = ordering.with_row_number(shuffled, [S.LABEL, "_h", S.TXN_ID], "_n")
    return numbered.withColumn("fold", (F.col("_n") % folds).cast("int")).drop("_h", "_n")


def choose(means: dict[tuple[str, float], float | None]) -> set[tuple[str, float]]:
    """The candidate of each model with the highest mean; of equal ones, that with the smallest setting."""
    best = {}
    for (model, setting), mean in sorted(means.items()):
        if mean is not None and (model not in best or mean > means[model, best[model]]):
            best[model] = setting
    return set(best.items())


def _run_all(tasks: dict, what: str) -> None:
    for name, (ok, value) in concurrent.run_all(tasks, workers=3).items():
        if not ok:
            raise RuntimeError(f"{what} {name} failed") from value


def _areas(spark: SparkSession, paths: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Average precision and ROC area of each candidate run in ``paths``."""
    if not paths:
        return {}
    counts = E.score_counts(spark.read.parquet(*paths))
    return {r[0]: (r[1], r[2]) for r in E.average_precision(None, counts).join(E.roc_auc(None, counts), E.MODEL).collect()}


def run(spark: SparkSession, ledger: DataFrame, out: str, candidates: dict[str, tuple[float, ...]] = CANDIDATES) -> DataFrame:
    """One row per candidate; the chosen models are saved under ``models`` in ``out``, with the ``scaler`` they need."""
    sinks.write_table(M.prepared(ledger), out, "split")
    rows = sinks.read_back(spark, out, "split")
    sinks.write_table(with_folds(rows.where("split = 'train'").drop("split")), out, "folds")
    train = sinks.read_back(spark, out, "folds")
    every = [(model, setting) for model, settings in candidates.items() for setting in settings]

    def fit(split_rows, chosen, part, save=False):
        def go():
            data = M.training_set(split_rows)
            try:
                for model, setting in chosen:
                    fitted = M.fit_model(data, model, setting)
                    if save:
                        M.save_model(fitted, os.path.join(out, "models", model))
                    scored = M.score_rows(fitted, data, "test")
                    run_name = F.lit(f"{part}/{model}/{setting}").alias(E.MODEL)
                    sinks.write_table(scored.select(run_name, F.col("fraud_probability").alias("score"), F.col(S.LABEL).alias("label")), out, f"scores_{part}_{model}_{setting}")
            finally:
                data.release()
            if save:
                scaler = list(zip(data.scaler.features, data.scaler.means, data.scaler.scales))
                sinks.write_table(spark.createDataFrame(scaler, "feature string, mean double, scale double"), out, "scaler")

        return go

    path = lambda part, model, setting: sinks.table_path(out, f"scores_{part}_{model}_{setting}")
    classes = {k: {} for k in (0, 1)}
    for r in train.groupBy("fold", S.LABEL).count().collect():  # two rows for each fold
        classes[r[S.LABEL]][r["fold"]] = r["count"]
    # A fold counts if both classes are in it and in the others.
    usable = [f for f in range(FOLDS) if all(0 < of.get(f, 0) < sum(of.values()) for of in classes.values())]
    held_out = lambda f: train.withColumn("split", F.when(F.col("fold") == f, "test").otherwise("train"))
    _run_all({f: fit(held_out(f), every, f) for f in usable}, "cross-validation on fold")
    areas = _areas(spark, [path(f, *c) for f in usable for c in every])
    means = {(m, s): sum(areas[f"{f}/{m}/{s}"][0] for f in usable) / len(usable) if usable else None for m, s in every}

    chosen = choose(means)
    if chosen:
        _run_all({"all": fit(rows.where("split <> 'validation'"), sorted(chosen), "all", save=True)}, "fitting on")
    final = _areas(spark, [path("all", *c) for c in chosen])
    result = [(m, s, means[m, s], (m, s) in chosen, *final.get(f"all/{m}/{s}", (None, None))) for m, s in every]
    return spark.createDataFrame(result, f"{RESULT}, test_average_precision double, test_roc_auc double")
