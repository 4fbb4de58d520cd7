"""Refit each rule's amount threshold to the labels of a first period, and compare old and new on what follows.

The catalogue fixes a rule's threshold by a quantile of all amounts.  Here every
amount of a row that meets the rule's other conditions is tried, in one pass of
running sums, and the one with the best F1 on the first period is kept.  Later
labels play no part in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk import settings as S
from cardrisk.functions import columns as C
from cardrisk.functions import quantiles as Q
from cardrisk.operators import prepare
from cardrisk.operators import rules as R
from cardrisk.sources import sinks


def f1(caught: Column, flagged: Column, positives: Column) -> Column:
    return C.ratio_or_zero(caught, flagged + positives, 2.0)


def eligible(ledger: DataFrame, rules: list[R.Rule]) -> DataFrame:
    """(rule_name, transaction_time, amount, class) for each rule and row that meets its gap and hour conditions."""
    rows = prepare.with_gap(ledger.select(S.TXN_ID, S.TXN_TIME, S.AMOUNT, S.LABEL))

    def meets(rule: R.Rule) -> Column:
        ok = F.lit(True) if rule.max_gap_sec is None else F.coalesce(F.col("gap_sec") <= rule.max_gap_sec, F.lit(False))
        return ok if rule.max_hour_of_day is None else ok & (C.hour_of_day() < rule.max_hour_of_day)

    names = F.array_compact(F.array(*[F.when(meets(r), F.lit(r.name)) for r in rules]))
    return rows.select(F.explode(names).alias("rule_name"), S.TXN_TIME, F.col(S.AMOUNT).cast("double").alias(S.AMOUNT), S.LABEL)


def thresholds(first: DataFrame, candidates: DataFrame, rules: list[R.Rule]) -> DataFrame:
    """(rule_name, old_threshold, new_threshold) from the calibration rows, and those of them that each rule may flag."""
    quantiles = sorted({r.amount_quantile for r in rules})
    old = Q.quantiles(first, S.AMOUNT, quantiles, [f"q{i}" for i in range(len(quantiles))], decimals=2).first()  # one row
    fixed = first.sparkSession.createDataFrame([(r.name, old[f"q{quantiles.index(r.amount_quantile)}"]) for r in rules], "rule_name string, old_threshold double")
    positives = first.agg(C.count_if(F.col(S.LABEL) == 1)).first()[0]
    positive = (F.col(S.LABEL) == 1).cast("int")
    ranked = Q.ranked_values(candidates, S.AMOUNT, ["rule_name"], {"pos": positive}, name="threshold")
    above = lambda all_, below, here: (F.col(all_) - F.col(below) - F.col(here)).cast("long")
    tried = ranked.select("rule_name", "threshold", above("group_rows", "rows_below", "rows").alias("flagged"), above("group_pos", "pos_below", "pos").alias("caught"))
    more = F.col(S.AMOUNT) > 0
    zero = candidates.groupBy("rule_name").agg(F.lit(0.0).alias("threshold"), C.count_if(more).alias("flagged"), C.count_if(more & (F.col(S.LABEL) == 1)).alias("caught"))
    score = f1(F.col("caught"), F.col("flagged"), F.lit(positives))
    best = tried.union(zero).where("caught > 0").groupBy("rule_name").agg(F.max(F.struct(score.alias("f1"), (-F.col("threshold")).alias("low")))["low"].alias("low"))
    return fixed.join(best, "rule_name", "left").select("rule_name", "old_threshold", F.coalesce(0.0 - F.col("low"), "old_threshold").alias("new_threshold"))


def run(spark: SparkSession, ledger: DataFrame, catalog: DataFrame, out: str, until: float = S.SECONDS_PER_DAY) -> DataFrame:
    """One row per rule: both thresholds, and what they flag and catch from ``until`` on.

    Writes ``rule_catalog`` to ``out``, with the new thresholds beside the rules.
    """
    rules = R.load_rules(catalog)
    sinks.write_table(eligible(ledger, rules), out, "eligible")
    rows = sinks.read_back(spark, out, "eligible")
    early = F.col(S.TXN_TIME) < until
    sinks.write_table(thresholds(ledger.where(early), rows.where(early), rules), out, "thresholds")
    fitted = sinks.read_back(spark, out, "thresholds")
    recorded = catalog.join(F.broadcast(fitted.select("rule_name", F.col("new_threshold").alias("amount_threshold"))), "rule_name", "left")
    sinks.write_table(recorded, out, "rule_catalog")

    positives = F.lit(ledger.where(~early).agg(C.count_if(F.col(S.LABEL) == 1)).first()[0])
    later = fitted.join(rows.where(~early), "rule_name", "left")
    hit = lambda side: F.coalesce(F.col(S.AMOUNT) > F.col(f"{side}_threshold"), F.lit(False))
    counts = [x for side in ("old", "new") for x in (C.count_if(hit(side)).alias(f"{side}_alerts"), C.count_if(hit(side) & (F.col(S.LABEL) == 1)).alias(f"{side}_fraud"))]
    g = later.groupBy("rule_name", "old_threshold", "new_threshold").agg(*counts)
    sides = [x for s in ("old", "new") for x in (f"{s}_alerts", f"{s}_fraud", f1(F.col(f"{s}_fraud"), F.col(f"{s}_alerts"), positives).alias(f"{s}_f1"))]
    return g.select("rule_name", "old_threshold", "new_threshold", *sides)
