"""Exploratory and investigation queries over the ledger.

Each function takes the ledger (and, where needed, predictions or alerts)
and returns one small result table.  Totals that a query divides by come
from a window over its own grouped rows, or from a one-row aggregate joined
by broadcast, so no query scans the ledger twice for a denominator.

Rates named ``*_pct`` are percentages.  Rounding is half away from zero
unless a function says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk import settings as S
from cardrisk.functions import columns as C
from cardrisk.functions import ordering
from cardrisk.functions import quantiles as Q
from cardrisk.operators import prepare

def _pos():
    return F.col(S.LABEL) == 1


def _all_rows():
    """A window over every row; only ever applied to grouped, bounded results."""
    return Window.partitionBy()


def _fraud_int():
    return F.when(_pos(), 1).otherwise(0)


def fraud_rate(ledger: DataFrame) -> DataFrame:
    """Overall rows, positives and rate (4 dp; NULL over no rows)."""
    agg = ledger.agg(F.count(F.lit(1)).alias("total"), C.count_if(_pos()).alias("fraud"))
    return agg.select(
        F.col("total").cast("bigint"),
        F.col("fraud").cast("bigint"),
        C.round_half_away(C.pct("fraud", "total"), 4).alias("fraud_rate_pct"),
    )


def rate_by(ledger: DataFrame, key, name: str, digits: int = 4) -> DataFrame:
    """txns, fraud and rounded fraud_rate_pct per value of ``key``."""
    return (
        ledger.groupBy(key.alias(name))
        .agg(F.count(F.lit(1)).cast("bigint").alias("txns"), C.count_if(_pos()).alias("fraud"))
        .withColumn("fraud_rate_pct", C.round_half_away(C.pct("fraud", "txns"), digits))
    )


def amount_profile(
    ledger: DataFrame,
    qs: Sequence[float],
    names: Sequence[str],
    groups: Sequence[str] = (S.LABEL,),
    amount_col: str = S.AMOUNT,
) -> DataFrame:
    """Per group: n, exact decimal mean and sum, min, max and exact quantiles of amount.

    One shuffle counts rows per distinct amount; everything else is derived
    from those counts.
    """
    counts = Q.value_counts(ledger, F.col(amount_col) * F.lit(100), groups, name="_cents")
    agg = counts.groupBy(*groups).agg(
        F.sum("rows").cast("bigint").alias("n"),
        F.sum(F.col("_cents") * F.col("rows")).alias("_sum_cents"),
        F.min("_cents").alias("_min_cents"),
        F.max("_cents").alias("_max_cents"),
        F.percentile(F.col("_cents").cast("double"), [float(q) for q in qs], F.col("rows")).alias("_q"),
    )
    return agg.select(
        *groups,
        "n",
        (F.col("_sum_cents") / F.lit(100)).cast("decimal(38,2)").alias("sum_amount"),
        (F.col("_sum_cents").cast("double") / F.col("n") / F.lit(100.0)).alias("mean_amount"),
        (F.col("_min_cents") / F.lit(100)).cast("decimal(18,2)").alias("min_amount"),
        (F.col("_max_cents") / F.lit(100)).cast("decimal(18,2)").alias("max_amount"),
        *[(F.col("_q")[i] / F.lit(100.0)).alias(n) for i, n in enumerate(names)],
        *[(F.round(F.col("_q")[i], 0) / F.lit(100.0)).alias(f"{n}_2dp") for i, n in enumerate(names)],
    )


def amount_distribution(ledger: DataFrame) -> DataFrame:
    """Per class: n, mean, median, quartiles, 99th percentile and max of amount, 2 dp."""
    p = amount_profile(ledger, [0.5, 0.25, 0.75, 0.99], ["median_amount", "q25_amount", "q75_amount", "q99_amount"])
    return p.select(
        F.col(S.LABEL).cast("int").alias("class"),
        "n",
        C.round_half_away(F.round(F.col("mean_amount"), 2), 2).alias("mean_amount"),
        *[F.col(f"{c}_2dp").alias(c) for c in ["median_amount", "q25_amount", "q75_amount", "q99_amount"]],
        C.round_half_away("max_amount", 2).alias("max_amount"),
    )


def band_lift(ledger: DataFrame, band_hours: int = 6, scale: float = 100.0) -> DataFrame:
    """Fraud rate per band of the daily cycle and its lift over the global rate.

    ``scale`` = 100 reports lift as the band rate in percent over the global
    fraction (100 means 1x); 2 dp.
    """
    band = (F.floor(C.hour_of_day() / F.lit(band_hours)) * F.lit(band_hours)).cast("int")
    g = ledger.groupBy(band.alias("band_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("txns"), C.count_if(_pos()).alias("fraud")
    )
    g = g.withColumn("_all", F.sum("txns").over(_all_rows())).withColumn("_pos", F.sum("fraud").over(_all_rows()))
    rate = C.pct("fraud", "txns")
    lift = F.try_divide(rate * F.lit(scale / 100.0), C.ratio("_pos", "_all"))
    return g.select(
        "band_start",
        (F.col("band_start") + band_hours).cast("int").alias("band_end"),
        "txns",
        "fraud",
        C.round_half_away(rate, 4).alias("band_fraud_rate_pct"),
        C.round_half_away(lift, 2).alias("lift_vs_global"),
    )


def daily_rate(ledger: DataFrame) -> DataFrame:
    return rate_by(ledger, C.day_index(), "day_index").select(
        F.col("day_index").cast("int"), "txns", "fraud", "fraud_rate_pct"
    )


def gap_stats(ledger: DataFrame) -> DataFrame:
    """Gaps between consecutive transactions, grouped by the class of the later one; 1 dp."""
    gaps = prepare.with_gap(ledger.select(S.TXN_ID, S.TXN_TIME, S.LABEL)).where(F.col("gap_sec").isNotNull())
    counts = Q.value_counts(gaps, "gap_sec", [S.LABEL], name="_g")
    agg = counts.groupBy(S.LABEL).agg(
        F.sum("rows").cast("bigint").alias("n_gaps"),
        (F.sum(F.col("_g") * F.col("rows")) / F.sum("rows")).alias("_mean"),
        F.percentile(F.col("_g"), [0.5, 0.05], F.col("rows")).alias("_q"),
    )
    return agg.select(
        F.col(S.LABEL).cast("int").alias("class"),
        "n_gaps",
        C.round_half_away("_mean", 1).alias("mean_gap_sec"),
        C.round_half_away(F.col("_q")[0], 1).alias("median_gap_sec"),
        C.round_half_away(F.col("_q")[1], 1).alias("p05_gap_sec"),
    )


def ntile_of(rn, n, tiles: int):
    """Tile 1..tiles of 1-based row number rn among n rows: the first n mod tiles tiles get one extra row."""
    q = F.floor(n / F.lit(tiles))
    m = n - q * F.lit(tiles)
    big = m * (q + 1)
    return F.when(rn <= big, F.ceil(rn / (q + 1))).otherwise(m + F.ceil((rn - big) / q)).cast("int")


def amount_ntile_rate(ledger: DataFrame, tiles: int = 10) -> DataFrame:
    """Fraud rate per equal-count amount tile (ties split across tiles by transaction_id)."""
    base = ledger.select(S.TXN_ID, S.AMOUNT, S.LABEL)
    n = base.count()
    ranked = ordering.with_row_number(base, [S.AMOUNT, S.TXN_ID], "_rn")
    tiled = ranked.withColumn("decile", ntile_of(F.col("_rn"), F.lit(n), tiles))
    g = tiled.groupBy("decile").agg(
        F.count(F.lit(1)).cast("bigint").alias("txns"), C.count_if(_pos()).alias("fraud"), F.max(S.AMOUNT).alias("_mx")
    )
    return g.select(
        "decile",
        "txns",
        "fraud",
        C.round_half_away(C.pct("fraud", "txns"), 4).alias("fraud_rate_pct"),
        C.round_half_away("_mx", 2).alias("band_max_amount"),
    )


def class_moments(ledger: DataFrame, features: Sequence[str] = S.COMPONENTS) -> DataFrame:
    """One row per feature: class means and sample deviations (NULLs ignored).

    The features are unpivoted to (feature, value) rows and aggregated by
    feature: a few aggregates over one group per feature, combined map-side,
    instead of four aggregates per feature in one very wide row.
    """
    long = ledger.select(S.LABEL, *features).unpivot([S.LABEL], list(features), "feature", "_x")
    pos, neg = F.col(S.LABEL) == 1, F.col(S.LABEL) == 0
    g = long.groupBy("feature").agg(
        F.avg(F.when(pos, F.col("_x"))).alias("fraud_mean"),
        F.avg(F.when(neg, F.col("_x"))).alias("legit_mean"),
        F.stddev_samp(F.when(pos, F.col("_x"))).alias("fraud_sd"),
        F.stddev_samp(F.when(neg, F.col("_x"))).alias("legit_sd"),
    )
    order = ledger.sparkSession.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, position int")
    return order.join(F.broadcast(g), "feature", "left").select(
        "feature", "position", "fraud_mean", "legit_mean", "fraud_sd", "legit_sd"
    )


def cohens_d(fraud_mean, legit_mean, fraud_sd, legit_sd):
    """(m1 - m0) / sqrt((sd1^2 + sd0^2) / 2); NULL when that root is 0 or undefined."""
    root = F.sqrt((fraud_sd * fraud_sd + legit_sd * legit_sd) / F.lit(2.0))
    return F.when(root > 0, (fraud_mean - legit_mean) / root)


def feature_separation(ledger: DataFrame, top_n: int = 8) -> DataFrame:
    """Top components by absolute class-mean difference with their effect size; 4 dp."""
    m = class_moments(ledger)
    m = m.select(
        F.format_string("v%02d", F.col("position") + 1).alias("feat"),
        "fraud_mean",
        "legit_mean",
        (F.col("fraud_mean") - F.col("legit_mean")).alias("mean_diff"),
        cohens_d(F.col("fraud_mean"), F.col("legit_mean"), F.col("fraud_sd"), F.col("legit_sd")).alias("cohens_d"),
    )
    top = m.orderBy(F.abs("mean_diff").desc_nulls_last(), "feat").limit(top_n)
    return top.select("feat", *[C.round_half_away(c, 4).alias(c) for c in ["fraud_mean", "legit_mean", "mean_diff", "cohens_d"]])


def largest(ledger: DataFrame, label: int, k: int = 10, with_hour: bool = False) -> DataFrame:
    rows = ledger.where(F.col(S.LABEL) == label).orderBy(F.col(S.AMOUNT).desc(), F.col(S.TXN_ID)).limit(k)
    cols = [S.TXN_ID, S.TXN_TIME]
    if with_hour:
        cols.append(C.hour_of_day().alias(S.HOUR_OF_DAY))
    return rows.select(*cols, S.AMOUNT, C.amount_log().alias(S.AMOUNT_LOG))


def largest_fraud(ledger: DataFrame, k: int = 10) -> DataFrame:
    return largest(ledger, 1, k, with_hour=True)


def largest_legit(ledger: DataFrame, k: int = 10) -> DataFrame:
    return largest(ledger, 0, k)


def activity_density(ledger: DataFrame, bin_hours: int = 2, rounding: str = "half_even") -> DataFrame:
    """Share of rows per two-hour bin of the daily cycle.

    Bins are formed by rounding hour / 2 half to even (13 bins, the first and
    last half-width), or with ``rounding="floor"`` by flooring (12 full bins).
    """
    scaled = C.hour_of_day() / F.lit(float(bin_hours))
    cut = F.floor(scaled) if rounding == "floor" else F.bround(scaled, 0)
    b = (cut * F.lit(bin_hours)).cast("int")
    g = ledger.groupBy(b.alias("bin_start")).agg(F.count(F.lit(1)).cast("bigint").alias("txns"))
    return g.select(
        "bin_start",
        (F.col("bin_start") + bin_hours).cast("int").alias("bin_end"),
        "txns",
        C.round_half_away(C.pct("txns", F.sum("txns").over(_all_rows())), 3).alias("share_pct"),
    )


def ranked_amounts(ledger: DataFrame) -> DataFrame:
    """Distinct amounts with rows, positives and the percent rank of each amount."""
    r = Q.ranked_values(ledger, S.AMOUNT, extra={"fraud": _fraud_int()}, name="value")
    return r.withColumn("pct_rank", Q.percent_rank())


def amount_extremes(ledger: DataFrame) -> DataFrame:
    """Fraud counts, rates and shares of all fraud in percent-rank bands of amount."""
    r = ranked_amounts(ledger)
    band = (
        F.when(F.col("pct_rank") >= 0.99, "top_1pct")
        .when(F.col("pct_rank") >= 0.95, "95_99")
        .when(F.col("pct_rank") >= 0.90, "90_95")
        .otherwise("bottom_90")
    )
    g = r.groupBy(band.alias("amount_band")).agg(
        F.sum("rows").cast("bigint").alias("txns"),
        F.sum("fraud").cast("bigint").alias("fraud"),
        F.first("group_fraud").alias("_pos"),
    )
    return g.select(
        "amount_band",
        "txns",
        "fraud",
        C.round_half_away(C.pct("fraud", "txns"), 4).alias("fraud_rate_pct"),
        C.round_half_away(C.pct("fraud", "_pos"), 2).alias("share_of_all_fraud_pct"),
    )


def log_amount_skew(ledger: DataFrame) -> DataFrame:
    """Per class: mean, exact median and max of ln(1 + amount), 4 dp."""
    x = C.amount_log()
    counts = Q.value_counts(ledger, x, [S.LABEL], name="_x")
    agg = counts.groupBy(S.LABEL).agg(
        (F.sum(F.col("_x") * F.col("rows")) / F.sum("rows")).alias("_mean"),
        F.percentile("_x", [0.5], F.col("rows")).alias("_q"),
        F.max("_x").alias("_max"),
    )
    return agg.select(
        F.col(S.LABEL).cast("int").alias("class"),
        C.round_half_away("_mean", 4).alias("mean_log_amount"),
        C.round_half_away(F.col("_q")[0], 4).alias("median_log_amount"),
        C.round_half_away("_max", 4).alias("max_log_amount"),
    )


def shortest_gaps(ledger: DataFrame, k: int = 15, max_gap: float = 1.0) -> DataFrame:
    gaps = prepare.with_gap(ledger.select(S.TXN_ID, S.TXN_TIME, S.LABEL, S.AMOUNT))
    top = gaps.where(F.col("gap_sec") <= max_gap).orderBy("gap_sec", F.col(S.AMOUNT).desc(), S.TXN_ID).limit(k)
    return top.select(S.TXN_ID, S.TXN_TIME, S.LABEL, S.AMOUNT, C.round_half_away("gap_sec", 2).alias("gap_sec"))


def high_value_baseline(ledger: DataFrame, q: float = 0.99) -> DataFrame:
    """Yield of flagging amount above its q-quantile."""
    # The threshold stays in cents, where interpolation and the comparison are exact.
    thr = Q.quantiles(ledger, F.col(S.AMOUNT) * F.lit(100), [q], ["_thr_cents"])
    totals = ledger.agg(C.count_if(_pos()).alias("_pos"))
    cents = (F.col(S.AMOUNT) * F.lit(100)).cast("double")
    flagged = ledger.crossJoin(F.broadcast(thr)).where(cents > F.col("_thr_cents"))
    agg = flagged.agg(
        F.count(F.lit(1)).cast("bigint").alias("alerts"),
        F.sum(_fraud_int()).cast("bigint").alias("fraud_captured"),
    )
    out = thr.crossJoin(agg).crossJoin(totals)
    return out.select(
        (F.round("_thr_cents", 0) / F.lit(100.0)).alias("threshold_amount"),
        "alerts",
        "fraud_captured",
        C.round_half_away(C.pct("fraud_captured", "alerts"), 2).alias("precision_pct"),
        C.round_half_away(C.pct("fraud_captured", "_pos"), 2).alias("recall_pct"),
    )


def _rank_steps(ledger: DataFrame, steps: Sequence[float]) -> DataFrame:
    """Per percent-rank step with at least one flagged row: alerts, captured positives and totals."""
    r = ranked_amounts(ledger)
    spark = ledger.sparkSession
    st = spark.createDataFrame([(float(s),) for s in steps], "threshold_pct double")
    j = r.join(F.broadcast(st), F.col("pct_rank") >= F.col("threshold_pct"))
    return j.groupBy("threshold_pct").agg(
        F.sum("rows").cast("bigint").alias("alerts"),
        F.sum("fraud").cast("bigint").alias("fraud_captured"),
        F.first("group_rows").alias("_all"),
        F.first("group_fraud").alias("_pos"),
    )


def precision_ladder(ledger: DataFrame, steps: Sequence[float] = (0.90, 0.95, 0.97, 0.99, 0.995)) -> DataFrame:
    g = _rank_steps(ledger, steps)
    return g.select(
        "threshold_pct",
        "alerts",
        "fraud_captured",
        C.round_half_away(C.pct("fraud_captured", "alerts"), 2).alias("precision_pct"),
        C.round_half_away(C.pct("fraud_captured", "_pos"), 2).alias("recall_pct"),
    )


def operating_point(
    ledger: DataFrame,
    target_recall_pct: float = 60.0,
    steps: Sequence[float] = (0.70, 0.80, 0.85, 0.90, 0.95, 0.99),
) -> DataFrame:
    """The percent-rank step reaching the recall target with the fewest alerts (may be empty)."""
    g = _rank_steps(ledger, steps).withColumn("_recall", C.pct("fraud_captured", "_pos"))
    best = g.where(F.col("_recall") >= F.lit(float(target_recall_pct))).orderBy("alerts", F.col("threshold_pct").desc()).limit(1)
    return best.select(
        "threshold_pct",
        "alerts",
        C.round_half_away(C.pct("alerts", "_all"), 3).alias("alert_rate_pct"),
        "fraud_captured",
        C.round_half_away("_recall", 2).alias("recall_pct"),
        C.round_half_away(C.pct("fraud_captured", "alerts"), 2).alias("precision_pct"),
    )


def suspicious_hours(ledger: DataFrame, min_lift: float = 150.0) -> DataFrame:
    """Whole hours whose rounded lift (100 = global rate) exceeds ``min_lift``, highest first."""
    g = ledger.groupBy(C.whole_hour_of_day().alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("candidates"),
        C.count_if(_pos()).alias("known_fraud"),
        F.sum(S.AMOUNT).alias("_sum"),
    )
    # An average of decimals keeps too few digits to round once; a quotient has enough.
    g = g.withColumn("_avg", F.col("_sum") / F.col("candidates"))
    g = g.withColumn("_all", F.sum("candidates").over(_all_rows())).withColumn("_pos", F.sum("known_fraud").over(_all_rows()))
    lift = F.try_divide(C.pct("known_fraud", "candidates"), C.ratio("_pos", "_all"))
    g = g.withColumn("lift", C.round_half_away(lift, 2))
    return (
        g.where(F.col("lift") > F.lit(min_lift))
        .select("hour", "lift", "candidates", "known_fraud", C.round_half_away(F.round("_avg", 2), 2).alias("avg_candidate_amount"))
        .orderBy(F.col("lift").desc(), "hour")
    )


def rapid_summary(ledger: DataFrame, max_gap: float = 1.0) -> DataFrame:
    gaps = prepare.with_gap(ledger.select(S.TXN_ID, S.TXN_TIME, S.LABEL, S.AMOUNT))
    rapid = gaps.where(F.col("gap_sec") <= max_gap)
    med = Q.quantiles(rapid, S.AMOUNT, [0.5], ["_median"], decimals=2, rounded=True)
    agg = rapid.agg(F.count(F.lit(1)).cast("bigint").alias("rapid_txns"), C.count_if(_pos()).alias("rapid_fraud"))
    return agg.crossJoin(med).select(
        "rapid_txns",
        "rapid_fraud",
        C.round_half_away(C.pct("rapid_fraud", "rapid_txns"), 2).alias("fraud_share_pct"),
        F.col("_median").alias("median_amount"),
    )


def nearest_positive_by_time(ledger: DataFrame, window_sec: float = 60.0) -> DataFrame:
    """For each distinct time of a class-0 row, the nearest positive within window_sec.

    Returns (t, dist, ref_fraud_id); ties in distance go to the lower positive id.
    Positives are copied into their time bucket and both neighbours, so the
    match is an equi-join on the bucket plus a distance filter -- no
    Cartesian product.  Distinct times first collapse hot timestamps.
    """
    w = float(window_sec)
    pos = ledger.where(_pos()).groupBy(F.col(S.TXN_TIME).alias("_pt")).agg(F.min(S.TXN_ID).alias("_pid"))
    pb = F.floor(F.col("_pt") / F.lit(w))
    pos = pos.withColumn("_b", F.explode(F.array(pb - 1, pb, pb + 1)))
    neg = ledger.where(F.col(S.LABEL) == 0).select(F.col(S.TXN_TIME).alias("t")).distinct()
    neg = neg.withColumn("_b", F.floor(F.col("t") / F.lit(w)))
    pairs = neg.join(pos, "_b").withColumn("_d", F.abs(F.col("t") - F.col("_pt"))).where(F.col("_d") <= F.lit(w))
    best = pairs.groupBy("t").agg(F.min(F.struct("_d", "_pid")).alias("_m"))
    return best.select("t", F.col("_m._d").alias("dist"), F.col("_m._pid").alias("ref_fraud_id"))


def fraud_proximity(ledger: DataFrame, k: int = 20, window_sec: float = 60.0) -> DataFrame:
    """The k legitimate rows closest in time to a positive within window_sec, ties by transaction_id."""
    near = nearest_positive_by_time(ledger, window_sec)
    # Every matched time has at least one row, so the k-th nearest time bounds the k-th nearest row.
    cut = near.orderBy("dist", "t").limit(k).agg(F.max("dist").alias("_cut"))
    cand = near.crossJoin(F.broadcast(cut)).where(F.col("dist") <= F.col("_cut")).drop("_cut")
    rows = ledger.where(F.col(S.LABEL) == 0).select(S.TXN_ID, S.TXN_TIME, S.AMOUNT)
    # No more than k rows of one time can be returned; Spark drops the others before the shuffle.
    in_time = F.row_number().over(Window.partitionBy(S.TXN_TIME).orderBy(S.TXN_ID))
    rows = rows.withColumn("_in_time", in_time).where(F.col("_in_time") <= k).drop("_in_time")
    joined = rows.join(cand, rows[S.TXN_TIME] == cand["t"])
    top = joined.orderBy("dist", S.TXN_ID).limit(k)
    return top.select(
        S.TXN_ID, S.TXN_TIME, S.AMOUNT, "ref_fraud_id", C.round_half_away("dist", 1).alias("delta_from_fraud_sec")
    )


def legit_outliers(ledger: DataFrame, min_rank: float = 0.995, k: int = 20) -> DataFrame:
    """Largest class-0 rows whose percent rank among class-0 amounts is at least min_rank."""
    legit = ledger.where(F.col(S.LABEL) == 0)
    r = Q.ranked_values(legit, S.AMOUNT, name="value").withColumn("pct_rank", Q.percent_rank())
    qualifying = r.where(F.col("pct_rank") >= F.lit(min_rank)).select("value", "pct_rank")
    cut = qualifying.agg(F.min("value").alias("_cut"))
    top = (
        legit.crossJoin(F.broadcast(cut))
        .where(F.col(S.AMOUNT) >= F.col("_cut"))
        .orderBy(F.col(S.AMOUNT).desc(), S.TXN_ID)
        .limit(k)
    )
    # At most k rows meet the qualifying amounts here.
    out = F.broadcast(top).join(qualifying, F.col(S.AMOUNT) == F.col("value"))
    return out.orderBy(F.col(S.AMOUNT).desc(), S.TXN_ID).select(
        S.TXN_ID, S.AMOUNT, C.amount_log().alias(S.AMOUNT_LOG), C.round_half_away("pct_rank", 4).alias("amount_pct_rank")
    )


def fraud_amount_bands(ledger: DataFrame) -> DataFrame:
    """Bands of positives by percent rank among positives: share of fraud and amount range."""
    fraud = ledger.where(_pos())
    r = Q.ranked_values(fraud, S.AMOUNT, name="value").withColumn("pct_rank", Q.percent_rank())
    band = (
        F.when(F.col("pct_rank") < 0.5, "below_median")
        .when(F.col("pct_rank") < 0.9, "p50_90")
        .when(F.col("pct_rank") < 0.99, "p90_99")
        .otherwise("top_1pct")
    )
    g = r.groupBy(band.alias("amount_band")).agg(
        F.sum("rows").cast("bigint").alias("fraud"),
        F.first("group_rows").alias("_all"),
        F.min("value").alias("band_min"),
        F.max("value").alias("band_max"),
        F.min("pct_rank").alias("_order"),
    )
    return g.orderBy("_order").select(
        "amount_band",
        "fraud",
        C.round_half_away(C.pct("fraud", "_all"), 2).alias("share_of_fraud_pct"),
        F.col("band_min").cast("decimal(18,2)"),
        F.col("band_max").cast("decimal(18,2)"),
    )


def model_worklist(predictions: DataFrame, ledger: DataFrame, k: int = 50) -> DataFrame:
    """The k highest-probability predictions across models with each row's rank within its model.

    A row's model-mates ahead of it in the shared order are all ahead of it
    overall, so ranking the global top k per model gives the model rank.
    """
    led = ledger.select(S.TXN_ID, S.AMOUNT, S.LABEL)
    order = [F.col("fraud_probability").desc(), F.col("model_name"), F.col(S.TXN_ID), F.col("prediction_id")]
    top = predictions.join(led, S.TXN_ID).orderBy(*order).limit(k)
    w = Window.partitionBy("model_name").orderBy(*order)
    return top.select(
        "model_name",
        S.TXN_ID,
        S.AMOUNT,
        S.LABEL,
        "fraud_probability",
        "predicted_label",
        "prediction_timestamp",
        F.row_number().over(w).cast("int").alias("rank_in_model"),
    ).orderBy(*[F.col("fraud_probability").desc(), "model_name", S.TXN_ID])


def alert_queue(alerts: DataFrame) -> DataFrame:
    """Distinct alerts by source and status: count, mean and maximum risk (4 dp)."""
    a = alerts.distinct()
    g = a.groupBy("alert_source", "alert_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("risk_score").alias("_avg"),
        F.max("risk_score").alias("_max"),
    )
    return g.select(
        "alert_source",
        "alert_status",
        "n",
        C.round_half_away(F.round("_avg", 4), 4).alias("avg_risk_score"),
        C.round_half_away("_max", 4).alias("max_risk_score"),
    )
