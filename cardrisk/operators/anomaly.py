"""Anomaly detection: an Isolation Forest on Spark, risk scaling and top-k evaluation.

Isolation Forest (Liu, Ting and Zhou, 2008) isolates points with random
axis-parallel cuts; anomalies need fewer cuts.  On Spark:

* Sampling: each tree needs psi = min(256, n) distinct fit rows.  A pool of
  at most trees x psi rows is chosen by a seeded hash (a bounded top-k), then
  every tree ranks the pool by its own seeded hash and keeps the psi smallest.
  A Bernoulli pre-filter keeps only a few hundred candidates per tree before
  that ranking, so the work is bounded by the forest size, not the data.
* Growth: ``groupBy("tree").applyInPandas`` grows one tree per group with
  NumPy (psi rows each) and returns its nodes as rows.
* Scoring: the node table has at most trees x (2 psi - 1) rows, so it is a
  proven-small broadcast.  ``mapInPandas`` walks all trees for an Arrow
  batch at once with vectorised NumPy.

Scores follow the usual convention: score = -2^(-E[h(x)] / c(psi)), lower is
more anomalous.  Risk rescales scores to 0..1 with 1 the most anomalous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk import settings as S
from cardrisk.functions import columns as C
from cardrisk.functions import ordering
from cardrisk.functions import quantiles as Q

EULER_GAMMA = 0.5772156649
NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
    ]
)


def average_path(m):
    """c(m): average path length of an unsuccessful search in a binary tree of m points."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    out[m == 2] = 1.0
    return out


def _grow_tree(tree: int, x: np.ndarray, seed: int, max_depth: int) -> list[tuple]:
    """Grow one isolation tree on the rows of x; nodes in creation order."""
    rng = np.random.default_rng([seed, tree])
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        me = len(nodes)
        nodes.append([tree, me, -1, 0.0, -1, -1, int(len(idx)), depth])
        if depth >= max_depth or len(idx) <= 1:
            return me
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            return me
        f = int(rng.choice(usable))
        cut = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < cut
        if go_left.all() or not go_left.any():
            return me
        left = build(idx[go_left], depth + 1)
        right = build(idx[~go_left], depth + 1)
        nodes[me][2], nodes[me][3], nodes[me][4], nodes[me][5] = f, cut, left, right
        return me

    build(np.arange(len(x)), 0)
    return [tuple(n) for n in nodes]


def _sample_trees(fit: DataFrame, features: Sequence[str], trees: int, psi: int, n: int, seed: int) -> DataFrame:
    """(tree, features...) with exactly psi distinct fit rows per tree."""
    pool_size = min(n, trees * psi)
    key = F.xxhash64(F.lit(seed), F.col("_id"))
    if pool_size < n:
        # A hash cut leaves about twice the pool, so the exact choice sorts a bounded number of rows.
        near = F.pmod(key, F.lit(1 << 40)) < int(min(1.0, 2.0 * pool_size / n) * (1 << 40))
        pool = fit.withColumn("_h", F.pmod(key, F.lit(1 << 40))).where(near).orderBy("_h", "_id").limit(pool_size).drop("_h")
    else:
        pool = fit
    ids = pool.select("_id")
    tree_key = F.xxhash64(F.lit(seed), F.col("tree"), F.col("_id"))
    uniform = (F.pmod(tree_key, F.lit(1 << 30)).cast("double")) / F.lit(float(1 << 30))
    margin = psi + 8.0 * math.sqrt(psi) + 64.0
    p = min(1.0, margin / max(1, pool_size))
    exploded = ids.select("_id", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    cand = exploded.withColumn("_k", tree_key).where(uniform < F.lit(p)) if p < 1.0 else exploded.withColumn("_k", tree_key)
    if p < 1.0:
        # One small check (a row per tree): fall back to every pool row if any tree fell short.
        per_tree = cand.groupBy("tree").count().agg(F.count(F.lit(1)).alias("t"), F.min("count").alias("m")).collect()[0]
        if per_tree["t"] < trees or (per_tree["m"] or 0) < psi:
            cand = exploded.withColumn("_k", tree_key)
    w = Window.partitionBy("tree").orderBy("_k", "_id")  # a few hundred rows per tree
    chosen = cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= psi).select("tree", "_id")
    return chosen.join(pool, "_id").select("tree", *features)


def fit_isolation_forest(
    fit_rows: DataFrame,
    features: Sequence[str],
    trees: int = S.IF_TREES,
    max_samples: int = S.IF_MAX_SAMPLES,
    seed: int = S.IF_SEED,
    id_col: str = S.TXN_ID,
) -> tuple[DataFrame, int]:
    """Grow the forest; returns (node table, psi).  Rows with a NULL feature are left out."""
    complete = fit_rows.where(C.all_present(features)).select(F.col(id_col).alias("_id"), *features)
    n = complete.count()
    if n == 0:
        raise ValueError("no complete rows to fit the isolation forest on")
    psi = min(max_samples, n)
    max_depth = max(1, math.ceil(math.log2(psi))) if psi > 1 else 0
    samples = _sample_trees(complete, list(features), trees, psi, n, seed)
    feats = list(features)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        x = pdf[feats].to_numpy(dtype=float)
        return pd.DataFrame(_grow_tree(tree, x, seed, max_depth), columns=NODE_SCHEMA.fieldNames())

    nodes = samples.groupBy("tree").applyInPandas(grow, NODE_SCHEMA)
    return nodes, psi


def _forest_arrays(nodes_pdf: pd.DataFrame) -> dict:
    """Pack the node table into flat arrays; child links become global offsets."""
    nodes_pdf = nodes_pdf.sort_values(["tree", "node"]).reset_index(drop=True)
    # Global index of each tree's root; local child links shift by it.
    offset = nodes_pdf.index.to_numpy() - nodes_pdf["node"].to_numpy()
    left = np.where(nodes_pdf["left"].to_numpy() >= 0, nodes_pdf["left"].to_numpy() + offset, -1)
    right = np.where(nodes_pdf["right"].to_numpy() >= 0, nodes_pdf["right"].to_numpy() + offset, -1)
    roots = nodes_pdf.index[nodes_pdf["node"] == 0].to_numpy()
    return {
        "roots": roots.astype(np.int64),
        "feature": nodes_pdf["feature"].to_numpy().astype(np.int64),
        "threshold": nodes_pdf["threshold"].to_numpy().astype(float),
        "left": left.astype(np.int64),
        "right": right.astype(np.int64),
        "leaf_path": (nodes_pdf["depth"].to_numpy() + average_path(nodes_pdf["size"].to_numpy())).astype(float),
        "max_depth": int(nodes_pdf["depth"].max()),
        "n_trees": int(len(roots)),
    }


def path_lengths(x: np.ndarray, forest: dict) -> np.ndarray:
    """Mean adjusted path length of each row of x over all trees."""
    n = len(x)
    idx = np.broadcast_to(forest["roots"], (n, forest["n_trees"])).copy()
    rows = np.arange(n)[:, None]
    feat, thr, left, right = forest["feature"], forest["threshold"], forest["left"], forest["right"]
    for _ in range(forest["max_depth"]):
        f = feat[idx]
        inner = f >= 0
        if not inner.any():
            break
        val = x[rows, np.where(inner, f, 0)]
        nxt = np.where(val < thr[idx], left[idx], right[idx])
        idx = np.where(inner, nxt, idx)
    return forest["leaf_path"][idx].mean(axis=1)


def score_isolation_forest(
    rows: DataFrame,
    nodes: DataFrame,
    psi: int,
    features: Sequence[str],
    id_col: str = S.TXN_ID,
    digits: int = 6,
) -> DataFrame:
    """(id, anomaly_score) for every row with complete features; lower is more anomalous."""
    spark = rows.sparkSession
    forest = _forest_arrays(nodes.toPandas())  # bounded: trees x (2 psi - 1) rows
    shared = spark.sparkContext.broadcast(forest)
    norm = float(average_path(np.array([psi]))[0]) or 1.0
    feats = list(features)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        f = shared.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[feats].to_numpy(dtype=float)
            s = -np.power(2.0, -path_lengths(x, f) / norm)
            yield pd.DataFrame({id_col: pdf[id_col].to_numpy(), "anomaly_score": np.round(s, digits)})

    complete = rows.where(C.all_present(feats)).select(id_col, *feats)
    return complete.mapInPandas(score, f"{id_col} long, anomaly_score double")


def save_nodes(nodes: DataFrame, path: str) -> None:
    nodes.write.mode("overwrite").parquet(path)


# Risk and its evaluation.


def with_risk(scores: DataFrame, name: str = "risk_score", digits: int = 4) -> DataFrame:
    """risk = (max - s) / (max - min) over all rows from unrounded scores, 0 when max = min, half to even."""
    mm = scores.agg(F.max("anomaly_score").alias("_mx"), F.min("anomaly_score").alias("_mn"))
    j = scores.crossJoin(F.broadcast(mm))
    r = F.when(F.col("_mx") > F.col("_mn"), (F.col("_mx") - F.col("anomaly_score")) / (F.col("_mx") - F.col("_mn"))).otherwise(F.lit(0.0))
    return j.withColumn(name, C.round_half_even(r, digits)).drop("_mx", "_mn")


def anomaly_risk(scores: DataFrame, ledger: DataFrame) -> DataFrame:
    r = with_risk(scores)
    return r.join(ledger.select(S.TXN_ID, S.LABEL), S.TXN_ID, "left").select(
        S.TXN_ID, "anomaly_score", "risk_score", F.col(S.LABEL).cast("int").alias(S.LABEL)
    )


#: An approximate quantile is off by one in so many rows at most.
CUT_ACCURACY = 10_000


def top_rows(df: DataFrame, k: int, order: Sequence[str], rows: int | None = None) -> DataFrame:
    """Exactly the first k rows of a total order; k can grow with the data.

    An approximate quantile of the leading column, a number without nulls, leaves
    little more than k rows.  Only these are put in order.
    """
    rows = df.count() if rows is None else rows
    if k <= 0 or not rows:
        return df.limit(0)
    share = min(1.0, k / rows + 2 / CUT_ACCURACY)
    cut = df.agg(F.percentile_approx(order[0], share, CUT_ACCURACY)).first()[0]
    near = df.where(F.col(order[0]) <= F.lit(cut))
    return ordering.with_row_number(near, order, "_top_rn").where(F.col("_top_rn") <= k).drop("_top_rn")


def flag_top_fraction(scored: DataFrame, fraction: float = S.ANOMALY_FRACTION, risk_col: str = "risk_score") -> DataFrame:
    """Exactly ceil(fraction x N) rows, highest rounded risk first, ties by lower transaction_id."""
    n = scored.count()
    k = math.ceil(fraction * n - 1e-12)
    neg = scored.withColumn("_neg_risk", -F.col(risk_col))
    return top_rows(neg, k, ["_neg_risk", S.TXN_ID], n).drop("_neg_risk")


def top_k_sweep(scored: DataFrame, ks: Sequence[int] = S.TOP_K_LIST, risk_col: str = "risk_score") -> DataFrame:
    """Flag risk >= the k-th largest risk (ties at the cut included) for each k; 3 dp half to even."""
    spark = scored.sparkSession
    r = Q.ranked_values(scored, risk_col, extra={"_p": F.when(F.col(S.LABEL) == 1, 1).otherwise(0)}, name="value")
    r = r.select(
        "value",
        "rows",
        (F.col("group_rows") - F.col("rows_below")).alias("at_or_above"),
        (F.col("group__p") - F.col("_p_below")).alias("pos_at_or_above"),
        F.col("group_rows").alias("n"),
        F.col("group__p").alias("positives"),
    )
    klist = spark.createDataFrame([(int(k), i) for i, k in enumerate(ks)], "k int, _i int")
    inside = r.join(F.broadcast(klist), (F.col("at_or_above") >= F.col("k")) & (F.col("at_or_above") - F.col("rows") < F.col("k")) & (F.col("k") < F.col("n")))
    inside = inside.select("k", "_i", F.col("at_or_above").alias("n_flagged"), F.col("pos_at_or_above").alias("fraud_captured"), "positives")
    totals = scored.agg(F.count(F.lit(1)).alias("n"), C.count_if(F.col(S.LABEL) == 1).alias("positives"))
    beyond = klist.crossJoin(totals).where(F.col("k") >= F.col("n")).select(
        "k", "_i", F.col("n").alias("n_flagged"), F.col("positives").alias("fraud_captured"), "positives"
    )
    both = inside.unionByName(beyond)

    def p(num, den):
        return C.round_half_even(C.ratio_or_zero(num, den, 100.0), 3)

    return both.orderBy("_i").select(
        F.concat(F.lit("top_"), F.col("k").cast("string")).alias("operating_point"),
        F.col("n_flagged").cast("bigint"),
        F.col("fraud_captured").cast("bigint"),
        p("fraud_captured", "n_flagged").alias("precision_pct"),
        p("fraud_captured", "positives").alias("recall_pct"),
    )


def test_transactions(predictions: DataFrame, ledger: DataFrame, model: str = S.FOREST) -> DataFrame:
    """Ledger rows (id, class) that have a stored test prediction of ``model``."""
    ids = predictions.where((F.col("model_name") == model) & (F.col("split") == "test")).select(S.TXN_ID).distinct()
    return ledger.select(S.TXN_ID, S.LABEL).join(ids, S.TXN_ID, "left_semi")


def riskiest(scores: DataFrame, test: DataFrame, n_if: int = 200) -> DataFrame:
    """The ``n_if`` rows of ``test`` with the highest anomaly risk, ties by lower transaction_id."""
    scored = test.join(with_risk(scores).select(S.TXN_ID, "risk_score"), S.TXN_ID)
    return top_rows(scored.withColumn("_neg", -F.col("risk_score")), n_if, ["_neg", S.TXN_ID])


def detector_overlap_flags(
    scores: DataFrame, predictions: DataFrame, ledger: DataFrame, n_if: int = 200, test: DataFrame | None = None
) -> DataFrame:
    """Test positives with their anomaly flag (top n_if test rows by risk) and classifier flag.

    ``test`` are the held-out transactions with their labels, by default those
    of the stored predictions.
    """
    from cardrisk.operators.views import latest_prediction

    test = test_transactions(predictions, ledger) if test is None else test
    flagged_if = riskiest(scores, test, n_if).select(S.TXN_ID, F.lit(True).alias("if_flag"))
    rf = latest_prediction(predictions).select(S.TXN_ID, (F.col("predicted_label") == 1).alias("rf_flag"))
    pos = test.where(F.col(S.LABEL) == 1)
    j = pos.join(F.broadcast(flagged_if), S.TXN_ID, "left").join(rf, S.TXN_ID, "left")
    return j.select(
        S.TXN_ID,
        F.coalesce("if_flag", F.lit(False)).alias("if_flag"),
        F.coalesce("rf_flag", F.lit(False)).alias("rf_flag"),
    )


def detector_overlap(flags: DataFrame) -> DataFrame:
    """Counts of test positives caught by the anomaly detector only, the classifier only, or both."""
    cat = F.when(F.col("if_flag") & F.col("rf_flag"), "both").when(F.col("if_flag"), "IF_only").when(F.col("rf_flag"), "RF_only")
    g = flags.groupBy(cat.alias("category")).agg(F.count(F.lit(1)).cast("bigint").alias("fraud_rows"))
    spark = flags.sparkSession
    cats = spark.createDataFrame([("IF_only", 0), ("RF_only", 1), ("both", 2)], "category string, _i int")
    return cats.join(g, "category", "left").orderBy("_i").select("category", F.coalesce("fraud_rows", F.lit(0)).cast("bigint").alias("fraud_rows"))


def overlap_categories(flags: DataFrame) -> DataFrame:
    """The transaction ids in each overlap category."""
    cat = F.when(F.col("if_flag") & F.col("rf_flag"), "both").when(F.col("if_flag"), "IF_only").when(F.col("rf_flag"), "RF_only")
    return flags.select(cat.alias("category"), S.TXN_ID).where(F.col("category").isNotNull())


ANOMALY_LOG_KS = S.TOP_K_LIST


def anomaly_log_record(
    scores: DataFrame,
    predictions: DataFrame,
    ledger: DataFrame,
    run_at,
    contamination: float = S.ANOMALY_FRACTION,
    fit_rows: int | None = None,
    test: DataFrame | None = None,
) -> DataFrame:
    """One run record: test PR-AUC and ROC-AUC of the risk, test positives and recall at each top-k.

    ``test`` are the held-out transactions with their labels, by default those
    of the stored predictions.  Without any there is still a record.
    """
    from cardrisk.operators import evaluation as E

    test = test_transactions(predictions, ledger) if test is None else test
    scored = test.join(with_risk(scores).select(S.TXN_ID, "risk_score"), S.TXN_ID).cache()
    pairs = scored.select(F.lit("isolation_forest").alias("model_name"), F.col("risk_score").alias("score"), F.col(S.LABEL).alias("label"))
    counts = E.score_counts(pairs)
    ap = E.average_precision(pairs, counts)
    auc = E.roc_auc(pairs, counts)
    sweep = top_k_sweep(scored, ANOMALY_LOG_KS)
    recall = sweep.groupBy().pivot("operating_point", [f"top_{k}" for k in ANOMALY_LOG_KS]).agg(F.first("recall_pct"))
    fraud = scored.agg(C.count_if(F.col(S.LABEL) == 1).alias("test_fraud"))
    areas = ap.join(auc, "model_name", "full")
    one = fraud.crossJoin(recall).join(areas, F.lit(True), "left")
    return one.select(
        F.lit(run_at).cast("timestamp_ntz").alias("run_at"),
        F.lit(float(contamination)).alias("contamination"),
        F.lit(fit_rows).cast("bigint").alias("fit_rows"),
        F.col("average_precision").alias("test_pr_auc"),
        F.col("roc_auc").alias("test_roc_auc"),
        F.col("test_fraud").cast("bigint"),
        *[F.col(f"top_{k}").cast("double").alias(f"recall_top_{k}") for k in ANOMALY_LOG_KS],
    )


def anomaly_alerts(flagged: DataFrame) -> DataFrame:
    """Flagged rows shaped as alerts of the anomaly source."""
    return flagged.select(
        S.TXN_ID,
        F.lit(S.ANOMALY_SOURCE).alias("alert_source"),
        F.lit(S.ANOMALY_TYPE).alias("alert_type"),
        F.col("risk_score").cast("decimal(10,4)").alias("risk_score"),
        F.lit("New").alias("alert_status"),
    )


def replace_source_alerts(
    alerts: DataFrame, new_alerts: DataFrame, run_at, source: str = S.ANOMALY_SOURCE
) -> DataFrame:
    """Every alert of other sources unchanged, plus the new rows numbered after the kept maximum id.

    New ids are M + rank, M the largest kept alert_id; rank orders the new rows
    by risk descending then transaction_id.
    """
    kept = alerts.where(F.col("alert_source").isNull() | (F.col("alert_source") != source))
    m = kept.agg(F.coalesce(F.max("alert_id"), F.lit(0)).alias("_m"))
    numbered = ordering.with_row_number(new_alerts.withColumn("_neg", -F.col("risk_score")), ["_neg", S.TXN_ID], "_rank")
    fresh = numbered.crossJoin(F.broadcast(m)).select(
        (F.col("_m") + F.col("_rank")).cast("bigint").alias("alert_id"),
        S.TXN_ID,
        F.lit(source).alias("alert_source"),
        F.col("alert_type"),
        F.col("risk_score").cast("decimal(10,4)").alias("risk_score"),
        F.lit("New").alias("alert_status"),
        F.lit(run_at).cast("timestamp_ntz").alias("created_at"),
    )
    return kept.select(*fresh.columns).unionByName(fresh)


def model_features(ledger: DataFrame, *keep: str) -> DataFrame:
    """Ledger id, label, the columns ``keep`` and the 31 model features (v1..v28, amount_log, hour_of_day, day_index)."""
    return ledger.select(
        S.TXN_ID,
        S.LABEL,
        *keep,
        *S.COMPONENTS,
        C.amount_log().alias(S.AMOUNT_LOG),
        C.hour_of_day().alias(S.HOUR_OF_DAY),
        C.day_index().cast("double").alias(S.DAY_INDEX),
    )


def isolation_forest_scores(ledger: DataFrame, fit_filter=None, nodes_path: str | None = None) -> tuple[DataFrame, DataFrame, int, int]:
    """Fit on (a filter of) the ledger's complete rows and score every complete row.

    Returns (scores, nodes, psi, fit_rows).
    """
    feats = model_features(ledger)
    fit = feats.where(fit_filter) if fit_filter is not None else feats
    fit = fit.where(C.all_present(S.MODEL_FEATURES))
    fit_rows = fit.count()
    nodes, psi = fit_isolation_forest(fit, S.MODEL_FEATURES)
    nodes = nodes.cache()
    if nodes_path:
        save_nodes(nodes, nodes_path)
    scores = score_isolation_forest(feats, nodes, psi, S.MODEL_FEATURES)
    return scores, nodes, psi, fit_rows
