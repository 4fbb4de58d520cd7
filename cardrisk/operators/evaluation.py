"""Evaluation of (label, score) pairs, per model.

All metrics come from per-score counts: the pairs are reduced once to one row
per (model, distinct score) with positives and negatives, and running
totals over those rows give every precision, recall and rate.  Every function
takes either the pairs or these counts.  Nothing here
sorts the pairs themselves in one partition, and no metric needs a pass per
threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk import settings as S
from cardrisk.functions import columns as C
from cardrisk.functions import ordering
from cardrisk.functions import quantiles as Q

MODEL = "model_name"


def threshold_grid(steps: int = S.GRID_STEPS, low: float = S.GRID_LOW, high: float = S.GRID_HIGH) -> list[float]:
    """``steps`` even thresholds from low to high in double arithmetic, the last exactly ``high``."""
    step = (high - low) / (steps - 1)
    return [i * step + low for i in range(steps - 1)] + [high]


def stored_pairs(predictions: DataFrame, ledger: DataFrame, split: str = "test") -> DataFrame:
    """(model_name, score, label) for stored predictions of a split whose transaction is in the ledger.

    Every stored row counts, repeated scorings included.
    """
    p = predictions.where(F.col("split") == split).select(S.TXN_ID, MODEL, F.col("fraud_probability").cast("double").alias("score"))
    return p.join(ledger.select(S.TXN_ID, F.col(S.LABEL).alias("label")), S.TXN_ID).select(MODEL, "score", "label")


def reduced(pairs: DataFrame) -> DataFrame:
    """(model_name, score, pos, neg): positives and other rows of each distinct score; counts are returned as they are."""
    if "label" not in pairs.columns:
        return pairs
    positive = F.col("label") == 1
    return pairs.groupBy(MODEL, "score").agg(C.count_if(positive).alias("pos"), C.count_if(~positive | positive.isNull()).alias("neg"))


def score_counts(pairs: DataFrame) -> DataFrame:
    """Per (model, distinct score): pos, neg, and cumulative counts from the top.

    Adds ``tp`` / ``fp`` = positives / negatives scoring at or above the score,
    and per-model totals ``n_pos`` / ``n_neg``.
    """
    r = Q.ranked_values(reduced(pairs), "score", groups=[MODEL], extra={"pos": F.col("pos"), "neg": F.col("neg")}, name="score")
    return r.select(
        MODEL,
        "score",
        F.col("pos").cast("bigint").alias("pos"),
        F.col("neg").cast("bigint").alias("neg"),
        (F.col("group_pos") - F.col("pos_below")).cast("bigint").alias("tp"),
        (F.col("group_neg") - F.col("neg_below")).cast("bigint").alias("fp"),
        (F.col("neg_below")).cast("bigint").alias("neg_below"),
        F.col("group_pos").cast("bigint").alias("n_pos"),
        F.col("group_neg").cast("bigint").alias("n_neg"),
    )


def average_precision(pairs: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Step-wise area under the precision-recall curve per model: sum of (R_k - R_(k-1)) P_k."""
    c = counts if counts is not None else score_counts(pairs)
    # R_k - R_(k-1) is the share of positives at score s_k; P_k = tp / (tp + fp) there.
    g = c.groupBy(MODEL).agg(
        F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("_s"), F.first("n_pos").alias("_p")
    )
    return g.select(MODEL, F.when(F.col("_p") > 0, F.col("_s") / F.col("_p")).alias("average_precision"))


def pr_curve_area(pairs: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Trapezoidal area under the precision-recall curve per model.

    The curve runs over the distinct scores from the highest down and starts
    at recall 0 with the first point's precision.  Unlike average precision,
    it interpolates between points.  The previous point comes from the
    bucketed global order, so one model's scores never meet in one task.
    """
    c = counts if counts is not None else score_counts(pairs)
    pts = c.select(
        MODEL,
        (-F.col("score")).alias("_neg"),
        F.struct(
            C.ratio_or_zero("tp", "n_pos").alias("r"), (F.col("tp") / (F.col("tp") + F.col("fp"))).cast("double").alias("p")
        ).alias("_pt"),
        "n_pos",
    )
    prev = ordering.with_previous(pts, [MODEL, "_neg"], "_pt", "_prev")
    # A model's first point starts from (recall 0, its own precision); one row per model.
    starts = pts.groupBy(MODEL).agg(F.min("_neg").alias("_first"))
    j = prev.join(F.broadcast(starts), MODEL)
    r, p = F.col("_pt.r"), F.col("_pt.p")
    pr, pp = F.col("_prev.r"), F.col("_prev.p")
    is_first = F.col("_neg") == F.col("_first")
    piece = F.when(is_first, r * p).otherwise((r - pr) * (p + pp) / F.lit(2.0))
    g = j.groupBy(MODEL).agg(F.sum(piece).alias("_area"), F.first("n_pos").alias("_p"))
    return g.select(MODEL, F.when(F.col("_p") > 0, F.col("_area")).alias("pr_curve_area"))


def roc_auc(pairs: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Probability a positive outscores a negative, ties counted half; NULL without both classes."""
    c = counts if counts is not None else score_counts(pairs)
    g = c.groupBy(MODEL).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / F.lit(2.0))).alias("_u"),
        F.first("n_pos").alias("_p"),
        F.first("n_neg").alias("_n"),
    )
    return g.select(MODEL, F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_u") / (F.col("_p") * F.col("_n"))).alias("roc_auc"))


def pr_curve(pairs: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    c = counts if counts is not None else score_counts(pairs)
    return c.select(
        MODEL,
        F.col("score").alias("threshold"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).cast("double").alias("precision"),
        C.ratio_or_zero("tp", "n_pos").alias("recall"),
    )


def roc_curve(pairs: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    c = counts if counts is not None else score_counts(pairs)
    return c.select(MODEL, F.col("score").alias("threshold"), C.ratio("tp", "n_pos").alias("tpr"), C.ratio("fp", "n_neg").alias("fpr"))


def _prf(tp, fp, fn):
    precision = C.ratio_or_zero(tp, tp + fp)
    recall = C.ratio_or_zero(tp, tp + fn)
    f1 = F.coalesce(F.try_divide(F.lit(2.0) * precision * recall, precision + recall), F.lit(0.0))
    return precision, recall, f1


def threshold_table(pairs: DataFrame, grid: Sequence[float] | None = None) -> DataFrame:
    """Precision, recall and F1 at each grid threshold per model (predict 1 when score >= threshold).

    Each score is placed in its grid interval by binary search against the
    grid values (the same comparison the prediction makes), pairs are counted
    per interval, and a reverse running sum over the grid gives the counts at
    or above each threshold.
    """
    grid = list(grid or threshold_grid())
    spark = pairs.sparkSession
    splits = [float("-inf"), *grid, float("inf")]
    b = Bucketizer(splits=splits, inputCol="score", outputCol="_bin", handleInvalid="keep")
    pairs = reduced(pairs)
    binned = b.transform(pairs.where(F.col("score").isNotNull()))
    per_bin = binned.groupBy(MODEL, (F.col("_bin").cast("int") - 1).alias("step_no")).agg(F.sum("pos").alias("_pos"), F.sum("neg").alias("_neg"))
    steps = spark.createDataFrame(list(enumerate(grid)), "step_no int, threshold double")
    models = pairs.select(MODEL).distinct()
    full = models.crossJoin(F.broadcast(steps)).join(per_bin, [MODEL, "step_no"], "left").fillna(0, ["_pos", "_neg"])
    w = Window.partitionBy(MODEL).orderBy(F.col("step_no").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = pairs.groupBy(MODEL).agg(F.sum("pos").alias("_P"))
    full = full.withColumn("tp", F.sum("_pos").over(w)).withColumn("fp", F.sum("_neg").over(w)).join(totals, MODEL)
    precision, recall, f1 = _prf(F.col("tp"), F.col("fp"), F.col("_P") - F.col("tp"))
    return full.select(MODEL, "step_no", "threshold", precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))


def best_threshold(table: DataFrame, objective: str = "f1") -> DataFrame:
    """Per model, the grid row with the largest objective; the lowest threshold wins ties."""
    w = Window.partitionBy(MODEL).orderBy(F.col(objective).desc(), F.col("threshold"))
    return (
        table.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select(MODEL, "threshold", "precision", "recall", "f1")
    )


def confusion(pairs: DataFrame, threshold: float | DataFrame = 0.5) -> DataFrame:
    """tn, fp, fn, tp per model at a threshold (a number, or a table of model_name, threshold)."""
    pairs = reduced(pairs)
    if isinstance(threshold, DataFrame):
        j = pairs.join(F.broadcast(threshold.select(MODEL, "threshold")), MODEL)
    else:
        j = pairs.withColumn("threshold", F.lit(float(threshold)))
    pred = F.col("score") >= F.col("threshold")
    total = lambda n, cond: F.coalesce(F.sum(F.when(cond, F.col(n))), F.lit(0)).cast("bigint")
    g = j.groupBy(MODEL, "threshold").agg(
        total("neg", ~pred).alias("tn"), total("neg", pred).alias("fp"), total("pos", ~pred).alias("fn"), total("pos", pred).alias("tp")
    )
    return g.select(F.col(MODEL).alias("model"), F.col("threshold").cast("double"), "tn", "fp", "fn", "tp")


def model_metrics(pairs: DataFrame, thresholds: DataFrame | float | None = None) -> DataFrame:
    """Threshold and ranking metrics per model; threshold defaults to each model's best F1 threshold."""
    pairs = Q.materialize(reduced(pairs))
    if thresholds is None:
        thresholds = best_threshold(threshold_table(pairs)).select(MODEL, "threshold")
    conf = confusion(pairs, thresholds)
    counts = score_counts(pairs)
    ap = average_precision(pairs, counts).withColumnRenamed(MODEL, "model")
    auc = roc_auc(pairs, counts).withColumnRenamed(MODEL, "model")
    j = conf.join(ap, "model", "left").join(auc, "model", "left")
    precision, recall, f1 = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    return j.select(
        "model",
        "threshold",
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1"),
        F.col("average_precision").alias("pr_auc"),
        "roc_auc",
        "tp",
        "fp",
        "fn",
        "tn",
        (F.col("tp") + F.col("fp")).cast("bigint").alias("n_alerts"),
        F.col("tp").alias("fraud_captured"),
        F.col("fn").alias("fraud_missed"),
    )


EXPERIMENT_SCHEMA = T.StructType(
    [
        T.StructField("experiment_at", T.TimestampNTZType()),
        T.StructField("model", T.StringType()),
        T.StructField("best_val_threshold", T.DoubleType()),
        T.StructField("val_max_precision", T.DoubleType()),
        T.StructField("val_recall_at_best_f1", T.DoubleType()),
        T.StructField("test_precision", T.DoubleType()),
        T.StructField("test_recall", T.DoubleType()),
        T.StructField("test_f1", T.DoubleType()),
        T.StructField("test_pr_auc", T.DoubleType()),
        T.StructField("test_roc_auc", T.DoubleType()),
        T.StructField("test_n_alerts", T.LongType()),
        T.StructField("test_fraud_captured", T.LongType()),
        T.StructField("test_fraud_missed", T.LongType()),
    ]
)


def experiment_records(
    val_pairs: DataFrame,
    test_pairs: DataFrame,
    run_at,
    table: DataFrame | None = None,
    test_metrics: DataFrame | None = None,
) -> DataFrame:
    """One record per model: tuned validation threshold and summary, and test metrics at that threshold.

    ``table`` (the validation threshold table) and ``test_metrics`` (model
    metrics on test at the tuned thresholds) may be passed in when already
    computed.
    """
    table = table if table is not None else threshold_table(val_pairs)
    best = best_threshold(table)
    val = table.groupBy(MODEL).agg(F.max("precision").alias("val_max_precision")).join(
        best.select(MODEL, F.col("threshold").alias("best_val_threshold"), F.col("recall").alias("val_recall_at_best_f1")),
        MODEL,
    )
    test = test_metrics if test_metrics is not None else model_metrics(test_pairs, best.select(MODEL, "threshold"))
    j = val.join(test, val[MODEL] == test["model"])
    return j.select(
        F.lit(run_at).cast("timestamp_ntz").alias("experiment_at"),
        F.col(MODEL).alias("model"),
        "best_val_threshold",
        "val_max_precision",
        "val_recall_at_best_f1",
        F.col("precision").alias("test_precision"),
        F.col("recall").alias("test_recall"),
        F.col("f1").alias("test_f1"),
        F.col("pr_auc").alias("test_pr_auc"),
        F.col("roc_auc").alias("test_roc_auc"),
        F.col("n_alerts").cast("bigint").alias("test_n_alerts"),
        F.col("fraud_captured").cast("bigint").alias("test_fraud_captured"),
        F.col("fraud_missed").cast("bigint").alias("test_fraud_missed"),
    )


def evaluation_tables(pairs: DataFrame) -> dict[str, DataFrame]:
    """Curves, sweeps, metrics and confusion rows for all models, by table name."""
    pairs = Q.materialize(reduced(pairs))
    counts = score_counts(pairs)
    table = threshold_table(pairs)
    best = best_threshold(table)
    return {
        "pr_curve": pr_curve(pairs, counts),
        "roc_curve": roc_curve(pairs, counts),
        "threshold_table": table,
        "best_threshold": best,
        "model_metrics": model_metrics(pairs, best.select(MODEL, "threshold")),
        "confusion": confusion(pairs, best.select(MODEL, "threshold")),
    }


def probability_calibration(predictions: DataFrame, ledger: DataFrame, split: str = "test") -> DataFrame:
    """Per model and tenth of the probability range: predicted and observed fraud rates, and the mean squared error.

    Bins are cut in exact decimals, so 0.3 opens the fourth.  Every stored scoring
    of a transaction in the ledger counts.
    """
    p = predictions.where(F.col("split") == split).select(S.TXN_ID, MODEL, F.col("fraud_probability").cast("decimal(10,8)").alias("p"))
    pairs = p.join(ledger.select(S.TXN_ID, F.col(S.LABEL).alias("label")), S.TXN_ID)
    bin_no = F.least(F.greatest(F.floor(F.col("p") * 10), F.lit(0)), F.lit(9)).cast("int")
    positive = (F.col("label") == 1).cast("int")
    g = pairs.groupBy(MODEL, bin_no.alias("bin_no")).agg(
        F.count("*").alias("predictions"),
        F.sum(positive).alias("positives"),
        F.sum("p").cast("double").alias("all_p"),
        F.avg(F.pow(F.col("p").cast("double") - positive, F.lit(2.0))).alias("brier_score"),
    )
    return g.select(
        MODEL, "bin_no", "predictions", "positives", (F.col("all_p") / F.col("predictions")).alias("mean_probability"), (F.col("positives") / F.col("predictions")).alias("fraud_rate"), "brier_score"
    )
