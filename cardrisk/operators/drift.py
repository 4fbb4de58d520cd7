"""How far the features of a new feed have moved away from the stored ledger.

The ledger's deciles cut each feature into bins, and the population stability
index compares the shares of both tables in them.  Exact deciles of continuous
values need no sort of the ledger: an approximate quantile on either side of each
decile encloses it, and only the few values in between are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk import settings as S
from cardrisk.functions import columns as C

#: An approximate quantile is off by one in so many values at most.
ACCURACY = 2_000
#: Share of a bin that is empty on one side.
LEAST_SHARE = 0.0001


def drift_features(rows: DataFrame, time: str, amount: str, components: list[str]) -> DataFrame:
    """(feature, x) for the components, the amount and the hour of day; x is null where it is missing or not finite."""
    values = [F.col(c).cast("double").alias(name) for c, name in zip(components, S.COMPONENTS)]
    wide = rows.select(*values, F.col(amount).cast("double").alias(S.AMOUNT), C.hour_of_day(time).alias(S.HOUR_OF_DAY))
    finite = F.col("x").isNotNull() & ~F.isnan("x") & (F.abs("x") < float("inf"))
    return wide.unpivot([], wide.columns, "feature", "x").select("feature", F.when(finite, F.col("x") + 0.0).alias("x"))


def edges(values: DataFrame, parts: int = 10) -> DataFrame:
    """(feature, edges): the distinct smallest values with at least 1/parts, 2/parts, ... of the values at or below them."""
    known = values.where("x is not null")
    shares = [min(1.0, max(0.0, k / parts + side / ACCURACY)) for k in range(1, parts) for side in (-2, 2)]
    near = known.groupBy("feature").agg(F.count("*").alias("n"), F.percentile_approx("x", shares, ACCURACY).alias("q"))
    bounds = F.array(*[F.struct(F.lit(k).alias("k"), F.col("q")[2 * k - 2].alias("low"), F.col("q")[2 * k - 1].alias("high")) for k in range(1, parts)])
    bounds = near.select("feature", "n", F.inline(bounds))  # one row for each feature and edge
    around = known.join(F.broadcast(bounds), "feature").where("x <= high")
    # Values below the bounds are only counted.
    counts = around.groupBy("feature", "k", "n", F.when(F.col("x") >= F.col("low"), F.col("x")).alias("x")).agg(F.count("*").alias("rows"))
    up_to = F.sum("rows").over(Window.partitionBy("feature", "k").orderBy(F.asc_nulls_first("x")))
    reached = counts.withColumn("up_to", up_to).where((F.col("up_to") * parts >= F.col("k") * F.col("n")) & F.col("x").isNotNull())
    return reached.groupBy("feature", "k").agg(F.min("x").alias("x")).groupBy("feature").agg(F.sort_array(F.collect_set("x")).alias("edges"))


def feed_drift(ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """Per feature: the stability index of the feed against the ledger, and the share of missing values of both."""
    base = drift_features(ledger, S.TXN_TIME, S.AMOUNT, S.COMPONENTS)
    new = drift_features(feed, S.RAW_TIME, S.RAW_AMOUNT, S.RAW_COMPONENTS)
    both = base.withColumn("new", F.lit(0)).union(new.withColumn("new", F.lit(1)))
    cut = both.join(F.broadcast(edges(base)), "feature", "left")  # one row for each feature
    bin_no = F.when(F.col("x").isNotNull(), F.size(F.filter("edges", lambda e: e < F.col("x"))))
    counts = cut.groupBy("feature", F.size("edges").alias("last"), bin_no.alias("bin")).agg(F.sum(1 - F.col("new")).alias("p"), F.sum("new").alias("f"))
    known = F.col("bin").isNotNull()
    total = lambda side, cond: F.coalesce(F.sum(F.when(cond, F.col(side))), F.lit(0))
    filled = F.collect_list(F.when(known, F.struct("p", "f")))
    g = counts.groupBy("feature", "last").agg(*[total(s, known).alias(f"{s}_known") for s in "pf"], *[total(s, ~known).alias(f"{s}_missing") for s in "pf"], filled.alias("bins"))
    share = lambda n, all_: F.when(n > 0, n / all_).otherwise(LEAST_SHARE)

    def term(b):
        p, f = share(b["p"], F.col("p_known")), share(b["f"], F.col("f_known"))
        return (f - p) * F.ln(f / p)

    # A bin without rows on either side has equal shares and adds nothing.
    psi = F.aggregate(F.transform("bins", term), F.lit(0.0), lambda a, b: a + b)
    rows = ledger.sparkSession.createDataFrame([(c,) for c in (*S.COMPONENTS, S.AMOUNT, S.HOUR_OF_DAY)], "feature string")
    return rows.join(g, "feature", "left").select(
        "feature",
        F.when((F.col("p_known") > 0) & (F.col("f_known") > 0), psi).alias("psi"),
        C.pct("p_missing", F.col("p_missing") + F.col("p_known")).alias("baseline_missing_pct"),
        C.pct("f_missing", F.col("f_missing") + F.col("f_known")).alias("feed_missing_pct"),
    )
