"""Calibrated scores against pooling neighbours in plain Python, and the choice of settings."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import functions as F

from cardrisk import settings as S
from cardrisk.operators import models
from cardrisk.plans import score_calibration, tuning
from cardrisk.sources import tables


def curve(pairs):
    """Scores and values of the best non-decreasing fit."""
    by_score = defaultdict(list)
    for p, y in pairs:
        by_score[p].append(y)
    blocks = []  # sum of labels, pairs, scores
    for p in sorted(by_score):
        blocks.append([sum(by_score[p]), len(by_score[p]), [p]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + scores]
    return [p for _, _, scores in blocks for p in scores], [total / n for total, n, scores in blocks for _ in scores]


def check(spark, predictions, ledger, out):
    got = score_calibration.run(spark, predictions, ledger, out).collect()
    labels = {r[S.TXN_ID]: r[S.LABEL] for r in ledger.collect()}
    latest = {}
    for r in sorted(predictions.where("split = 'test'").collect(), key=lambda r: (r["prediction_timestamp"], r["prediction_id"])):
        if r[S.TXN_ID] in labels:
            latest[r["model_name"], r[S.TXN_ID]] = float(r["fraud_probability"])
    halves = defaultdict(list)
    for (model, number), p in latest.items():
        halves[model, number % 2].append((p, labels[number]))
    assert len(got) == len(latest)
    for r in got:
        other = halves[r["model_name"], 1 - r[S.TXN_ID] % 2]
        p = latest[r["model_name"], r[S.TXN_ID]]
        assert float(r["fraud_probability"]) == p
        assert r["calibrated_probability"] == (pytest.approx(np.interp(p, *curve(other)), abs=1e-9) if other else None)
    return halves


def test_calibrated_scores_match_pooling_by_hand(spark, sf001, tmp_path):
    halves = check(spark, tables.predictions(spark, sf001), tables.ledger(spark, sf001), str(tmp_path))
    for model in {model for model, _ in halves}:
        saved = IsotonicRegressionModel.load(score_calibration.curve_path(str(tmp_path), model))
        scores, values = curve(halves[model, 0] + halves[model, 1])
        assert np.interp(scores, saved.boundaries.toArray(), saved.predictions.toArray()) == pytest.approx(values, abs=1e-9)


def test_calibration_of_few_pairs(spark, tmp_path):
    # Made up: model "a/b" has ties and a repeated scoring, model "one half" only odd ids.
    rng, at = np.random.default_rng(5), dt.datetime(2024, 1, 1)
    rows = [(i, i, "a/b", round(float(rng.integers(0, 9)) / 8, 3), "test", at) for i in range(60)]
    rows += [(100, 7, "a/b", 0.9, "test", at), (101, 8, "a/b", 0.9, "full", at), (102, 999, "a/b", 0.9, "test", at)]
    rows += [(200 + i, i, "one half", i / 10, "test", at) for i in (1, 3, 5)]
    predictions = spark.createDataFrame(rows, "prediction_id long, transaction_id long, model_name string, fraud_probability double, split string, prediction_timestamp timestamp_ntz")
    predictions = tables.conform_predictions(predictions.withColumn("fraud_probability", F.col("fraud_probability").cast("decimal(10,8)")))
    ledger = spark.createDataFrame([(i, int(rng.random() < 0.4)) for i in range(60)], "transaction_id long, class int")
    check(spark, predictions, ledger, str(tmp_path / "some"))
    assert score_calibration.run(spark, predictions.limit(0), ledger, str(tmp_path / "none")).collect() == []


def test_folds_hold_equal_shares_of_each_class(spark, sf001, small_buckets):
    rows = tables.ledger(spark, sf001).select(S.TXN_ID, S.LABEL)
    dealt = tuning.with_folds(rows).collect()
    count = Counter((r[S.LABEL], r["fold"]) for r in dealt)
    assert len(dealt) == rows.count()
    for label in (0, 1):
        sizes = [count[label, fold] for fold in range(tuning.FOLDS)]
        assert max(sizes) - min(sizes) <= 1
    assert sorted(dealt) == sorted(tuning.with_folds(rows.repartition(5)).collect())


def test_the_highest_mean_is_chosen():
    means = {("a", 1.0): 0.5, ("a", 0.1): 0.5, ("a", 5.0): 0.4, ("b", 1.0): None, ("b", 2.0): 0.1, ("c", 1.0): None}
    assert tuning.choose(means) == {("a", 0.1), ("b", 2.0)}


def test_settings_are_chosen_without_test_rows(spark, sf001, tmp_path):
    ledger, candidates = tables.ledger(spark, sf001), {S.LOGISTIC: (0.0001, 1.0)}
    got = tuning.run(spark, ledger, str(tmp_path / "a"), candidates).collect()
    assert [r["setting"] for r in got] == [0.0001, 1.0]
    best = max(got, key=lambda r: (r["cv_average_precision"], -r["setting"]))
    assert [r["chosen"] for r in got] == [r is best for r in got]
    assert all((r["test_roc_auc"] is not None) == r["chosen"] for r in got)
    assert best["test_roc_auc"] > 0.8
    assert LogisticRegressionModel.load(str(tmp_path / "a" / "models" / S.LOGISTIC)).numFeatures == len(S.MODEL_FEATURES)
    # Other amounts in test rows must not change the comparison.
    test = models.prepared(ledger).where("split = 'test'").select(S.TXN_ID, F.lit(1).alias("test"))
    altered = ledger.join(test, S.TXN_ID, "left").withColumn(S.AMOUNT, F.when(F.col("test") == 1, F.lit(7).cast("decimal(18,2)")).otherwise(F.col(S.AMOUNT)))
    again = tuning.run(spark, altered.select(ledger.columns), str(tmp_path / "b"), candidates).collect()
    assert [r["cv_average_precision"] for r in again] == pytest.approx([r["cv_average_precision"] for r in got])


def test_one_class_alone_gives_no_choice(spark, sf001, tmp_path):
    got = tuning.run(spark, tables.ledger(spark, sf001).where("class = 0"), str(tmp_path)).collect()
    assert len(got) == 6 and not any(r["chosen"] for r in got)
    assert {r["cv_average_precision"] for r in got} == {None}
