"""Statistical profile of the ledger: class balance, amount statistics, effect
sizes, a rank test, and the tables behind histograms and box plots.

Every statistic is one or two aggregates; per-feature statistics for all
components come from a single pass.  Exact quantiles and ranks use the
value-count helpers in :mod:`cardrisk.functions.quantiles`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk import settings as S
from cardrisk.functions import columns as C
from cardrisk.functions import quantiles as Q
from cardrisk.operators import analytics as A


def _pos():
    return F.col(S.LABEL) == 1


def imbalance_summary(ledger: DataFrame) -> DataFrame:
    """Rows 'legitimate' and 'fraud', present even at count 0, with unrounded shares."""
    one = ledger.agg(C.count_if(F.col(S.LABEL) == 0).alias("_n0"), C.count_if(_pos()).alias("_n1"))
    rows = F.explode(
        F.array(
            F.struct(F.lit("legitimate").alias("label"), F.col("_n0").alias("count")),
            F.struct(F.lit("fraud").alias("label"), F.col("_n1").alias("count")),
        )
    )
    return one.select("_n0", "_n1", rows.alias("r")).select(
        F.col("r.label").alias("label"),
        F.col("r.count").cast("bigint").alias("count"),
        C.pct("r.count", F.col("_n0") + F.col("_n1")).alias("share_pct"),
    )


def _both_classes(spark) -> DataFrame:
    return spark.createDataFrame([(0,), (1,)], f"{S.LABEL} int")


def amount_stats(ledger: DataFrame) -> DataFrame:
    """Per class 0 and 1 (present even when empty): n, mean, sample std, min, quartiles, p95, p99, max."""
    names = ["p25", "median", "p75", "p95", "p99"]
    q = A.amount_profile(ledger, [0.25, 0.5, 0.75, 0.95, 0.99], names)
    moments = ledger.groupBy(S.LABEL).agg(
        F.stddev_samp(F.col(S.AMOUNT).cast("double")).alias("std"),
    )
    out = _both_classes(ledger.sparkSession).join(q, S.LABEL, "left").join(moments, S.LABEL, "left")
    return out.orderBy(S.LABEL).select(
        F.col(S.LABEL).cast("int").alias(S.LABEL),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.col("mean_amount").cast("double").alias("mean"),
        F.col("std").cast("double"),
        F.col("min_amount").cast("double").alias("min"),
        *[F.col(n).cast("double") for n in names],
        F.col("max_amount").cast("double").alias("max"),
    )


def cohens_d_ranking(ledger: DataFrame, top_n: int = 8, features: Sequence[str] = S.COMPONENTS) -> DataFrame:
    """Components ranked by absolute Cohen's d (nulls last, ties by name), top_n of them."""
    m = A.class_moments(ledger, features).select(
        "feature",
        "fraud_mean",
        "legit_mean",
        A.cohens_d(F.col("fraud_mean"), F.col("legit_mean"), F.col("fraud_sd"), F.col("legit_sd")).alias("cohens_d"),
    )
    w = Window.orderBy(F.abs("cohens_d").desc_nulls_last(), "feature")  # 28 rows
    ranked = m.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top_n).select("rank", "feature", "fraud_mean", "legit_mean", "cohens_d").orderBy("rank")


def time_patterns(ledger: DataFrame, band_hours: int = 3) -> DataFrame:
    """Fraud rate and plain-ratio lift per band of the daily cycle, unrounded."""
    band = F.floor(C.hour_of_day() / F.lit(band_hours)) * F.lit(float(band_hours))
    g = ledger.groupBy(band.cast("double").alias("hour_band")).agg(
        F.count(F.lit(1)).cast("bigint").alias("txns"), C.count_if(_pos()).alias("fraud")
    )
    all_rows = Window.partitionBy()
    glob = C.ratio(F.sum("fraud").over(all_rows), F.sum("txns").over(all_rows))
    return g.select(
        "hour_band",
        "txns",
        "fraud",
        C.pct("fraud", "txns").alias("fraud_rate_pct"),
        F.try_divide(C.ratio("fraud", "txns"), glob).alias("lift"),
    )


def _rank_test(ledger: DataFrame) -> dict:
    """U, sigma and class sizes of the two-sided Mann-Whitney test on amount, with mid-ranks."""
    r = Q.ranked_values(ledger, S.AMOUNT, extra={"_p": F.when(_pos(), 1).otherwise(0)}, name="value")
    one = r.agg(
        F.sum(F.col("_p") * (F.col("rows_below") + (F.col("rows") + 1) / F.lit(2.0))).alias("r1"),
        F.sum(F.col("rows").cast("double") ** 3 - F.col("rows").cast("double")).alias("ties"),
        F.sum("rows").alias("n"),
        F.sum("_p").alias("n1"),
    ).collect()[0]
    return one.asDict()


def mann_whitney(ledger: DataFrame) -> DataFrame:
    """Two-sided Mann-Whitney U test of positives against negatives on amount and log amount.

    Uses the tie-corrected normal approximation with continuity correction.
    ln(1 + amount) is monotone, so both variables share one ranking; only the
    medians differ.
    """
    spark = ledger.sparkSession
    t = _rank_test(ledger)
    n = float(t["n"] or 0)
    n1 = float(t["n1"] or 0)
    n0 = n - n1
    u = p = None
    if n > 0:
        u = float(t["r1"] or 0.0) - n1 * (n1 + 1) / 2.0
    if n1 > 0 and n0 > 0:
        var = n1 * n0 / 12.0 * (n + 1 - float(t["ties"]) / (n * (n - 1))) if n > 1 else 0.0
        sigma = math.sqrt(var) if var > 0 else 0.0
        if sigma > 0:
            z = (abs(u - n1 * n0 / 2.0) - 0.5) / sigma
            p = min(1.0, math.erfc(z / math.sqrt(2.0)))
    med_a = Q.quantiles(ledger, S.AMOUNT, [0.5], ["m"], [S.LABEL], decimals=2).collect()
    med_l = Q.quantiles(ledger, C.amount_log(), [0.5], ["m"], [S.LABEL]).collect()

    def med(rows, label):
        return next((r["m"] for r in rows if r[S.LABEL] == label), None)

    schema = T.StructType(
        [
            T.StructField("variable", T.StringType()),
            T.StructField("test", T.StringType()),
            T.StructField("u_statistic", T.DoubleType()),
            T.StructField("p_value", T.DoubleType()),
            T.StructField("fraud_median", T.DoubleType()),
            T.StructField("legit_median", T.DoubleType()),
        ]
    )
    rows = [
        ("amount", "Mann-Whitney U", u, p, med(med_a, 1), med(med_a, 0)),
        ("amount_log", "Mann-Whitney U", u, p, med(med_l, 1), med(med_l, 0)),
    ]
    return spark.createDataFrame(rows, schema)


def class_histogram(ledger: DataFrame, column: str = S.AMOUNT_LOG, bins: int | None = None) -> DataFrame:
    """Equal-width histogram per class over the class's own range, every bin present."""
    if bins is None:
        bins = 80 if column == S.AMOUNT_LOG else 60
    x = C.amount_log() if column == S.AMOUNT_LOG else F.col(column).cast("double")
    vals = ledger.select(F.col(S.LABEL), x.alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    rng = vals.groupBy(S.LABEL).agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n"))
    rng = rng.withColumn("width", F.when(F.col("hi") > F.col("lo"), (F.col("hi") - F.col("lo")) / F.lit(float(bins))).otherwise(F.lit(1.0)))
    b = F.least(F.floor((F.col("x") - F.col("lo")) / F.col("width")) + 1, F.lit(bins)).cast("int")
    counts = vals.join(F.broadcast(rng), S.LABEL).groupBy(S.LABEL, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select(S.LABEL, "lo", "width", "n", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [S.LABEL, "bin"], "left")
    start = F.col("lo") + (F.col("bin") - 1) * F.col("width")
    return out.select(
        F.col(S.LABEL).cast("int").alias(S.LABEL),
        F.col("bin").cast("int"),
        start.alias("bin_start"),
        (start + F.col("width")).alias("bin_end"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        (F.coalesce("count", F.lit(0)) / (F.col("n") * F.col("width"))).alias("density"),
    ).orderBy(S.LABEL, "bin")


def box_stats(ledger: DataFrame) -> DataFrame:
    """Log-amount quartiles, 1.5 IQR whiskers and outlier counts per class."""
    x = C.amount_log()
    q = Q.quantiles(ledger, x, [0.25, 0.5, 0.75], ["q1", "median", "q3"], [S.LABEL])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    vals = ledger.select(S.LABEL, x.alias("x")).where(F.col("x").isNotNull())
    j = vals.join(F.broadcast(q), S.LABEL)  # one row per class
    lo_fence = F.col("q1") - F.lit(1.5) * F.col("iqr")
    hi_fence = F.col("q3") + F.lit(1.5) * F.col("iqr")
    # Values below the low fence are exactly those below the low whisker (and likewise above).
    w = j.groupBy(S.LABEL, "q1", "median", "q3", "iqr").agg(
        F.min(F.when(F.col("x") >= lo_fence, F.col("x"))).alias("whisker_low"),
        F.max(F.when(F.col("x") <= hi_fence, F.col("x"))).alias("whisker_high"),
        C.count_if((F.col("x") < lo_fence) | (F.col("x") > hi_fence)).alias("n_outliers"),
    )
    return w.select(
        F.col(S.LABEL).cast("int").alias(S.LABEL), "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "n_outliers"
    )


def quantile_bin_rate(ledger: DataFrame, bins: int = 10) -> DataFrame:
    """Fraud rate in right-closed amount quantile bins; repeated edges are merged (maybe fewer bins)."""
    qs = [i / bins for i in range(bins + 1)]
    edges = Q.quantiles(ledger, S.AMOUNT, qs, [f"e{i}" for i in range(bins + 1)], decimals=2)
    edges = edges.select(F.array_distinct(F.array(*[F.col(f"e{i}") for i in range(bins + 1)])).alias("_e"))
    inner = F.slice(F.col("_e"), 2, F.greatest(F.size("_e") - 2, F.lit(0)))
    amt = F.col(S.AMOUNT).cast("double")
    dec = (F.size(F.filter(inner, lambda e: e < amt)) + 1).cast("int")
    j = ledger.select(S.AMOUNT, S.LABEL).crossJoin(F.broadcast(edges))
    g = j.groupBy(dec.alias("decile")).agg(F.count(F.lit(1)).cast("bigint").alias("txns"), C.count_if(_pos()).alias("fraud"))
    return g.select("decile", "txns", "fraud", C.pct("fraud", "txns").alias("fraud_rate_pct")).orderBy("decile")


def _corr(a: str, b: str):
    """Pearson correlation over the rows that have both; null if either doesn't vary."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def feature_correlation(ledger: DataFrame, top_n: int = 8) -> DataFrame:
    """Pearson correlations of the top components by |Cohen's d| and log amount, all ordered pairs."""
    top = [r["feature"] for r in cohens_d_ranking(ledger, top_n).collect()]
    feats = [*top, S.AMOUNT_LOG]
    base = ledger.select(*top, C.amount_log().alias(S.AMOUNT_LOG))
    pairs = [(a, b) for i, a in enumerate(feats) for b in feats[i:]]
    one = base.agg(*[_corr(a, b).alias(f"_c{k}") for k, (a, b) in enumerate(pairs)])
    entries = []
    for k, (a, b) in enumerate(pairs):
        v = F.col(f"_c{k}")
        if a == b:
            v = F.when(v.isNotNull(), F.lit(1.0))
        entries.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), v.alias("corr")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("feature_a"), F.lit(a).alias("feature_b"), v.alias("corr")))
    return one.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def describe_columns(ledger: DataFrame, rule_risk: DataFrame) -> DataFrame:
    """Metric/value summary of the prepared ledger and the rule risk quartiles."""
    feats = [
        (S.HOUR_OF_DAY, C.hour_of_day()),
        (S.DAY_INDEX, C.day_index().cast("double")),
        (S.AMOUNT_LOG, C.amount_log()),
    ]
    aggs = [
        C.count_if(F.col(S.LABEL) == 0).cast("double").alias("rows_class_0"),
        C.count_if(_pos()).cast("double").alias("rows_class_1"),
        F.min(S.AMOUNT).cast("double").alias("amount_min"),
        F.max(S.AMOUNT).cast("double").alias("amount_max"),
    ]
    for name, e in feats:
        pe = F.when(_pos(), e)
        aggs += [
            F.avg(pe).alias(f"{name}_mean"),
            F.stddev_samp(pe).alias(f"{name}_std"),
            F.min(pe).alias(f"{name}_min"),
            F.max(pe).alias(f"{name}_max"),
        ]
    aggs.append(F.count_distinct(C.day_index()).cast("double").alias("distinct_days"))
    one = ledger.agg(*aggs)
    rq = Q.quantiles(rule_risk, "risk_score", [0.25, 0.5, 0.75], ["risk_q25", "risk_q50", "risk_q75"], decimals=4)
    wide = one.crossJoin(rq)
    metrics = [c for c in wide.columns]
    return wide.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("r")
    ).select("r.*")


def run_profile(ledger: DataFrame) -> dict[str, DataFrame]:
    """The whole statistical profile as named results over one (cached) input."""
    data = ledger.cache()
    return {
        "fraud_rate": A.fraud_rate(data),
        "imbalance_summary": imbalance_summary(data),
        "amount_stats": amount_stats(data),
        "cohens_d_ranking": cohens_d_ranking(data, 28),
        "time_patterns": time_patterns(data),
        "mann_whitney": mann_whitney(data),
        "class_histogram": class_histogram(data),
        "box_stats": box_stats(data),
        "quantile_bin_rate": quantile_bin_rate(data),
        "feature_correlation": feature_correlation(data),
    }
