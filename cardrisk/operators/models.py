"""Supervised models: exact stratified split, train-only scaling, balanced
class weights, logistic regression and random forest on MLlib.

The split ranks each class by a seeded hash of the transaction id with the
bucketed global order, so its sizes are exact (``randomSplit`` and
``sampleBy`` are not) and a rerun gives the same membership.  Scaling is fitted
on training rows only, with the population deviation, and applied as one
projection before the features are assembled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk import settings as S
from cardrisk.functions import columns as C
from cardrisk.functions import ordering
from cardrisk.operators.anomaly import model_features
from cardrisk.operators.forest import BinnedRows, RandomForest
from cardrisk.operators.saved_forest import SavedForest


def split_sizes(n: int, train: float = S.SPLIT_TRAIN) -> tuple[int, int, int]:
    """(train, validation, test) sizes for n rows: round(0.6 n) half to even, the larger half of the rest to test."""
    n_train = round(train * n)
    rest = n - n_train
    n_test = (rest + 1) // 2
    return n_train, rest - n_test, n_test


def stratified_split(
    df: DataFrame, seed: int = S.SPLIT_SEED, label: str = S.LABEL, id_col: str = S.TXN_ID, train: float = S.SPLIT_TRAIN
) -> DataFrame:
    """Add ``split`` ('train', 'validation', 'test') with exact per-class sizes.

    Rows are ranked within their class by (xxhash64(seed, id), id).
    """
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(id_col)))
    n = keyed.count()
    ranked = ordering.with_row_number(keyed, [label, "_h", id_col], "_rn")
    sizes = keyed.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))  # one row per class
    earlier = Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        label,
        "_n",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"),
        F.bround(F.col("_n") * F.lit(train), 0).cast("bigint").alias("_train"),
    ).withColumn("_test", F.floor((F.col("_n") - F.col("_train") + 1) / 2).cast("bigint"))
    j = ranked.join(F.broadcast(sizes), label)
    r = F.col("_rn") - F.col("_start")
    split = F.when(r <= F.col("_train"), "train").when(r <= F.col("_train") + F.col("_test"), "test").otherwise("validation")
    return j.withColumn("split", split).drop("_h", "_rn", "_n", "_start", "_train", "_test")


def fit_scaler(rows: DataFrame, features: Sequence[str] = S.MODEL_FEATURES) -> DataFrame:
    """Per feature in order: mean and population deviation (1 when 0), NULLs ignored."""
    long = rows.select(*features).unpivot([], list(features), "feature", "_x")
    g = long.groupBy("feature").agg(F.avg("_x").alias("_m"), F.stddev_pop("_x").alias("_s"))
    order = rows.sparkSession.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, _i int")
    out = order.join(F.broadcast(g), "feature", "left").orderBy("_i")
    return out.select(
        "feature",
        F.col("_m").cast("double").alias("mean"),
        F.when(F.col("_s") > 0, F.col("_s")).otherwise(F.lit(1.0)).cast("double").alias("scale"),
    )


@dataclass(frozen=True)
class Scaler:
    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str] = S.MODEL_FEATURES) -> "Scaler":
        got = {r["feature"]: r for r in fit_scaler(rows, features).collect()}  # one row per feature
        return cls(
            tuple(features),
            tuple(0.0 if got[f]["mean"] is None else float(got[f]["mean"]) for f in features),
            tuple(float(got[f]["scale"]) for f in features),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {f: (F.col(f) - F.lit(m)) / F.lit(s) for f, m, s in zip(self.features, self.means, self.scales)}
        )


def class_weights(rows: DataFrame, label: str = S.LABEL) -> DataFrame:
    """Per class: n_class and weight = n / (2 n_class)."""
    g = rows.groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias("n_class"))
    total = F.sum("n_class").over(Window.partitionBy())  # one row per class
    return g.select(F.col(label).cast("int").alias(label), "n_class", (total / (F.lit(2.0) * F.col("n_class"))).alias("weight"))


def with_weights(rows: DataFrame, label: str = S.LABEL, name: str = "weight") -> DataFrame:
    w = class_weights(rows, label).select(label, F.col("weight").alias(name))
    return rows.join(F.broadcast(w), label)


def prepared(ledger: DataFrame, seed: int = S.SPLIT_SEED) -> DataFrame:
    """Model features and label for rows with no NULL feature, with the stratified split."""
    feats = model_features(ledger).where(C.all_present(S.MODEL_FEATURES))
    return stratified_split(feats, seed)


def assemble(df: DataFrame) -> DataFrame:
    """Add the vector of all model features, in their order."""
    return VectorAssembler(inputCols=list(S.MODEL_FEATURES), outputCol="features").transform(df)


def logistic_regression(train_rows: int, max_iter: int = S.LR_MAX_ITER, c: float = 1.0) -> LogisticRegression:
    """Class-weighted logistic regression with an L2 penalty of inverse strength C.

    With balanced weights the weights sum to the training size n, so the
    per-row penalty 1 / (C x n) is Spark's regParam.  Features are already
    standardised, so Spark's own standardisation is off.
    """
    return LogisticRegression(
        featuresCol="features",
        labelCol=S.LABEL,
        weightCol="weight",
        maxIter=max_iter,
        regParam=1.0 / (c * max(1, train_rows)),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        tol=1e-8,
    )


def random_forest(trees: int = S.RF_TREES, seed: int = S.SPLIT_SEED, leaf_rows: int = 1) -> RandomForest:
    """Class-weighted random forest: Gini, sqrt(features) per split, grown to pure leaves or ``leaf_rows`` in a leaf.

    ``maxDepth`` is the highest value that Spark takes; it doesn't limit these
    trees.  Rows stay with the node that they have reached once it is small.
    """
    return RandomForest(
        featuresCol="features",
        labelCol=S.LABEL,
        weightCol="weight",
        numTrees=trees,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        maxDepth=30,
        maxBins=64,
        minInstancesPerNode=leaf_rows,
        bootstrap=True,
        cacheNodeIds=True,
        seed=seed,
    )


@dataclass
class TrainingSet:
    """Rows scaled with training statistics, and the weighted training vectors (cached), also as bins once a forest needs them."""

    scaled: DataFrame
    train: DataFrame
    rows: int
    scaler: Scaler
    binned: BinnedRows | None = None

    def release(self) -> None:
        self.train.unpersist()
        if self.binned:
            self.binned.drop()
            self.binned = None


def training_set(split_rows: DataFrame) -> TrainingSet:
    """Fit the scaler on the training rows, scale every row and cache the weighted training vectors."""
    scaler = Scaler.fit(split_rows.where(F.col("split") == "train"))
    scaled = scaler.transform(split_rows)
    train_scaled = with_weights(scaled.where(F.col("split") == "train"))
    train = assemble(train_scaled).select("features", S.LABEL, "weight").cache()
    return TrainingSet(scaled, train, train.count(), scaler)


def fit_model(data: TrainingSet, estimator: str, setting: float = 1):
    """``setting`` is C of the regression, or the fewest training rows in a leaf of the forest."""
    if estimator == S.LOGISTIC:
        return logistic_regression(data.rows, c=setting).fit(data.train)
    if estimator == S.FOREST:
        forest = random_forest(leaf_rows=int(setting))
        data.binned = data.binned or forest.bin_rows(data.train)
        return forest.grow(data.binned)
    raise ValueError(f"unknown estimator {estimator!r}")


def save_model(model, path: str) -> None:
    """Save a fitted model where Spark's own loader finds it, in place of an earlier one."""
    if isinstance(model, SavedForest):
        model.save(path)
    else:
        model.write().overwrite().save(path)


def fraud_probability(model, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` and fraud_probability of each row; rows have the scaled model features."""
    if isinstance(model, SavedForest):
        return model.score(rows, S.MODEL_FEATURES, keep, "fraud_probability")
    return model.transform(assemble(rows)).select(*keep, vector_to_array("probability")[1].cast("double").alias("fraud_probability"))


def score_rows(model, data: TrainingSet, split: str | None = None) -> DataFrame:
    """transaction_id, split, label and fraud_probability for every scaled row, or for those of one split."""
    rows = data.scaled.where(F.col("split") == split) if split else data.scaled
    return fraud_probability(model, rows, [S.TXN_ID, "split", S.LABEL])


def fit_and_score(split_rows: DataFrame, estimator: str) -> tuple[DataFrame, object, Scaler]:
    """Fit one model on the training rows (scaled with training statistics) and score every row."""
    data = training_set(split_rows)
    model = fit_model(data, estimator)
    data.release()
    return score_rows(model, data), model, data.scaler
