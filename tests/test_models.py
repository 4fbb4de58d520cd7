"""Stratified split, scaling, class weights and the two classifiers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from cardrisk import catalog
from cardrisk import settings as S
from cardrisk.operators import forest
from cardrisk.operators import models as M
from cardrisk.operators.saved_forest import SavedForest


def test_split_sizes():
    assert M.split_sizes(473) == (284, 94, 95)
    assert M.split_sizes(7) == (4, 1, 2)
    assert M.split_sizes(1) == (1, 0, 0)


def test_split_exact_and_repeatable(spark):
    rows = [(i, 1 if i % 7 == 0 else 0) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "transaction_id long, class int")
    a = M.stratified_split(df)
    counts = {(r["class"], r["split"]): r["count"] for r in a.groupBy("class", "split").count().collect()}
    for label in (0, 1):
        n = sum(1 for _, c in rows if c == label)
        tr, va, te = M.split_sizes(n)
        assert (counts[(label, "train")], counts.get((label, "validation"), 0), counts[(label, "test")]) == (tr, va, te)
    b = M.stratified_split(df)
    assert a.exceptAll(b).count() == 0


def test_scaler_uses_population_deviation_of_fit_rows(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (100.0, 7.0)], "a double, b double")
    sc = M.Scaler.fit(df.limit(2), ["a", "b"])
    assert sc.means == (2.0, 5.0) and sc.scales == (1.0, 1.0)
    got = [r["a"] for r in sc.transform(df).collect()]
    assert got == [-1.0, 1.0, 98.0]


def test_class_weights_balance(spark, sf001):
    w = {r["class"]: r for r in catalog.balanced_weights(spark, sf001).collect()}
    n = w[0]["n_class"] + w[1]["n_class"]
    assert w[1]["weight"] == pytest.approx(n / (2 * w[1]["n_class"]))
    assert w[0]["weight"] * w[0]["n_class"] == pytest.approx(w[1]["weight"] * w[1]["n_class"])


def test_standard_scale_matches_numpy(spark, sf001):
    from cardrisk.operators.anomaly import model_features

    feats = model_features(spark.read.parquet(f"{sf001}/card_transactions.parquet")).toPandas()
    got = {r["feature"]: r for r in catalog.standard_scale(spark, sf001).collect()}
    assert list(got) == S.MODEL_FEATURES
    for f in ["v1", "amount_log", "day_index"]:
        assert got[f]["mean"] == pytest.approx(feats[f].mean())
        assert got[f]["scale"] == pytest.approx(np.std(feats[f].dropna().to_numpy()))


@pytest.mark.parametrize("name", ["logistic_regression_fit", "random_forest_fit"])
def test_classifier_ranks_test_rows(spark, sf001, name):
    from cardrisk.operators import evaluation as E

    scored = getattr(catalog, name)(spark, sf001)
    led = spark.read.parquet(f"{sf001}/card_transactions.parquet").select(S.TXN_ID, S.LABEL)
    test = scored.where(F.col("split") == "test").join(led, S.TXN_ID)
    p = test.select(F.lit(name).alias("model_name"), F.col("fraud_probability").alias("score"), F.col(S.LABEL).alias("label"))
    assert E.roc_auc(p).collect()[0]["roc_auc"] >= 0.85
    probs = [r[0] for r in scored.select("fraud_probability").collect()]
    assert min(probs) >= 0.0 and max(probs) <= 1.0
    assert scored.count() == scored.select(S.TXN_ID).distinct().count()


def test_forest_probability_is_vote_share(spark, sf001):
    data = M.training_set(M.prepared(spark.read.parquet(f"{sf001}/card_transactions.parquet")))
    est = M.random_forest(trees=12)
    model = est.fit(data.train)
    df = M.assemble(data.scaled)
    out = df
    names = []
    for i, tree in enumerate(model.trees):
        t = tree.copy()
        t.setPredictionCol(f"_t{i}").setRawPredictionCol("").setProbabilityCol("").setLeafCol("")
        out = t.transform(out)
        names.append(f"_t{i}")
    votes = out.select(S.TXN_ID, (sum(F.col(c) for c in names) / len(names)).alias("votes"))
    scored = M.score_rows(model, data).select(S.TXN_ID, "fraud_probability")
    diff = votes.join(scored, S.TXN_ID).agg(F.max(F.abs(F.col("votes") - F.col("fraud_probability")))).collect()[0][0]
    assert diff < 1e-12
    data.release()


def test_forest_keeps_the_node_of_each_row_between_passes(spark):
    assert M.random_forest().getCacheNodeIds()


@pytest.mark.parametrize("local_rows", [100, 1_000_000])
def test_trees_grow_until_leaves_are_pure(spark, monkeypatch, local_rows):
    """Classes that alternate along a line need a level for nearly every value, in large and in small nodes."""
    monkeypatch.setattr(forest, "LOCAL_ROWS", local_rows)
    rows = spark.range(3_000).select((F.col("id") % 60).cast("double").alias("x"), (F.col("id") % 2).cast("int").alias(S.LABEL), F.lit(1.0).alias("weight"))
    rows = VectorAssembler(inputCols=["x"], outputCol="features").transform(rows).repartition(4, "x")
    scored = M.random_forest(trees=3).fit(rows).transform(rows)
    assert scored.where(vector_to_array("probability")[1] != F.col(S.LABEL)).count() == 0


def test_leaves_keep_the_fewest_rows(spark, monkeypatch):
    monkeypatch.setattr(forest, "LOCAL_ROWS", 500)
    rows = spark.range(2_000).select(F.rand(1).alias("x"), F.rand(2).alias("y"), (F.rand(3) < 0.3).cast("int").alias(S.LABEL), F.lit(1.0).alias("weight"))
    rows = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(rows)
    model = M.random_forest(trees=4, leaf_rows=40).fit(rows)
    leaves = [tree.numNodes // 2 + 1 for tree in model.trees]
    assert all(8 <= n <= 2_200 / 40 for n in leaves)


def test_saved_forest_scores_as_the_loaded_model(spark, monkeypatch, tmp_path):
    """On rows made up for the test, many of them on thresholds and some without a value."""
    monkeypatch.setattr(forest, "LOCAL_ROWS", 500)
    names = S.MODEL_FEATURES
    rows = spark.range(3_000).select("id", *[F.round(F.randn(k), 1).alias(f) for k, f in enumerate(names)], (F.rand(99) < 0.2).cast("int").alias(S.LABEL), F.lit(2.0).alias("weight"))
    estimator = M.random_forest(trees=5)
    saved = estimator.grow(estimator.bin_rows(M.assemble(rows)))
    M.save_model(saved, str(tmp_path / "forest"))
    few = rows.withColumn("v1", F.when(F.col("id") % 50 == 0, float("nan")).otherwise(F.col("v1")))
    got = {r["id"]: r["fraud_probability"] for r in M.fraud_probability(SavedForest(spark, str(tmp_path / "forest")), few, ["id"]).collect()}
    model = RandomForestClassificationModel.load(str(tmp_path / "forest"))
    assert model.getMaxDepth() == 30 and model.getNumTrees == 5
    vectors = VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep").transform(few)
    want = {r["id"]: r["p"] for r in model.transform(vectors).select("id", vector_to_array("probability")[1].alias("p")).collect()}
    assert len(got) == 3_000 and got == pytest.approx(want, abs=1e-12)


def test_forests_share_the_binned_rows(spark, monkeypatch):
    """On rows made up for the test: the second forest of a training set doesn't prepare its rows again."""
    rows = spark.range(400).select("id", *[F.randn(k).alias(f) for k, f in enumerate(S.MODEL_FEATURES)], (F.rand(99) < 0.3).cast("int").alias(S.LABEL), F.lit(1.0).alias("weight"))
    data = M.TrainingSet(rows, M.assemble(rows), 400, None)
    first = M.fit_model(data, S.FOREST, 1).load()
    monkeypatch.setattr(forest.RandomForest, "bin_rows", None)
    second = M.fit_model(data, S.FOREST, 20).load()
    assert max(t.numNodes for t in second.trees) < 50 < min(t.numNodes for t in first.trees)
    data.release()


def test_nodes_are_counted_alike_whatever_their_size():
    """On rows made up for the test, in nodes of 1 to 500 rows."""
    rng, size = np.random.default_rng(1), [500, 1, 64, 3, 200, 63]
    how = forest.Growth(1, 1, 2, 1, (1.0, 1.0), [np.arange(9.0)] * 4)
    node, features = np.repeat(np.arange(6), size), np.array([[0, 3], [1, 2], [2, 0], [3, 1], [0, 1], [2, 3]])
    bins, label, times = rng.integers(0, 10, (len(node), 4), np.uint8), rng.integers(0, 2, len(node), np.uint8), rng.integers(1, 4, len(node), np.uint8)
    want = np.zeros((6, 2, 10, 2))
    for row, k in enumerate(node):
        for j, f in enumerate(features[k]):
            want[k, j, bins[row, f], label[row]] += times[row]
    assert np.array_equal(how.count(bins, label, times, node, features), want)


def test_rows_are_only_followed_to_the_nodes_asked_for():
    """On rows made up for the test; the tree parts at feature 0, then its right side at feature 1."""
    rng = np.random.default_rng(2)
    top = forest.Top({3: 0}, feature=[0, -1, 1, -1, -1], cut=[20, 0, 40, 0, 0], left=[1, -1, 3, -1, -1], small={1, 4})
    bins, rows = rng.integers(0, 64, (2, 900), np.uint8), np.arange(0, 900, 2)
    right, above = bins[0, rows] > 20, bins[1, rows] > 40
    want = {1: rows[~right], 3: rows[right & ~above], 4: rows[right & above]}
    for goals in (top.open, top.small):
        got = dict(top.reach(goals, bins, rows))
        assert set(got) == set(goals) and all(np.array_equal(got[k], want[k]) for k in goals)
    assert not list(top.reach([], bins, rows))
    # counts of the open node are those of its rows, be they many or few
    how, features = forest.Growth(1, 1, 2, 1, (1.0, 1.0), [np.arange(63.0)] * 2), np.array([[1, 0]])
    label, times = rng.integers(0, 2, 900, np.uint8), rng.integers(1, 4, 900, np.uint8)
    for at in (want[3], want[3][:5]):
        sums = np.zeros((1, 2, 64, 2), np.int32)
        how.add_counts(sums, bins, label, times, [(0, at)], features)
        assert np.array_equal(sums, how.count(bins[:, at].T, label[at], times[at], np.zeros(len(at), int), features))


def test_packed_numbers_come_back():
    values = np.random.default_rng(3).integers(0, 64, (50, 32), np.uint8)
    packed = forest.pack(values)
    assert packed.shape == (50, 24) and np.array_equal(forest.unpack(packed), values)
