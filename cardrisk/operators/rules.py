"""Rule-based detection.

A rule flags a transaction when its amount is strictly above an amount
quantile of the whole ledger, optionally only shortly after the previous
transaction or early in the daily cycle.  Rules come from a catalogue table
(a handful of rows, read once to build the column predicates); thresholds are
exact quantiles joined back as a one-row broadcast, so the whole flagging
step is one projection over the ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk import settings as S
from cardrisk.functions import columns as C
from cardrisk.functions import quantiles as Q
from cardrisk.operators import prepare


@dataclass(frozen=True)
class Rule:
    order: int
    name: str
    alert_type: str
    risk_indicator: str
    weight: float
    amount_quantile: float
    max_gap_sec: float | None = None
    max_hour_of_day: float | None = None
    description: str | None = None

    @property
    def hit(self) -> str:
        return f"_hit_{self.order}"

    @property
    def threshold(self) -> str:
        return f"_thr_{self.order}"


def load_rules(catalog: DataFrame) -> list[Rule]:
    """Read the rule catalogue (a few rows) in rule_order."""
    rows = catalog.orderBy("rule_order").collect()
    return [
        Rule(
            int(r["rule_order"]),
            r["rule_name"],
            r["alert_type"],
            r["risk_indicator"],
            float(r["weight"]),
            float(r["amount_quantile"]),
            None if r["max_gap_sec"] is None else float(r["max_gap_sec"]),
            None if r["max_hour_of_day"] is None else float(r["max_hour_of_day"]),
            r.asDict().get("description"),
        )
        for r in rows
    ]


def rule_thresholds(ledger: DataFrame, qs=(0.90, 0.95, 0.99), names=("p90", "p95", "p99")) -> DataFrame:
    """Exact amount quantiles, one row, unrounded."""
    return Q.quantiles(ledger, S.AMOUNT, list(qs), list(names), decimals=2)


def approx_rule_thresholds(
    ledger: DataFrame, qs=(0.90, 0.95, 0.99), names=("p90", "p95", "p99"), relative_error: float = 0.0005
) -> DataFrame:
    """Amount quantiles from one bounded-memory pass (Greenwald-Khanna sketch).

    Each value is an actual amount whose rank is within relative_error x N of
    the exact position; use it when exact thresholds are too costly.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    p = F.percentile_approx(F.col(S.AMOUNT).cast("double"), list(qs), accuracy)
    return ledger.agg(p.alias("_q")).select(*[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def _fitted(ledger: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row holding every rule's threshold."""
    qs = sorted({r.amount_quantile for r in rules})
    t = Q.quantiles(ledger, S.AMOUNT, qs, [f"_q{i}" for i in range(len(qs))], decimals=2)
    return t.select(*[F.col(f"_q{qs.index(r.amount_quantile)}").alias(r.threshold) for r in rules])


def predicate(rule: Rule, gap: Column, hour: Column) -> Column:
    cond = F.col(S.AMOUNT).cast("double") > F.col(rule.threshold)
    if rule.max_gap_sec is not None:
        cond = cond & gap.isNotNull() & (gap <= F.lit(rule.max_gap_sec))
    if rule.max_hour_of_day is not None:
        cond = cond & (hour < F.lit(rule.max_hour_of_day))
    return F.coalesce(cond, F.lit(False))


def flag(ledger: DataFrame, rules: list[Rule], thresholds: DataFrame | None = None) -> DataFrame:
    """The ledger with gap_sec, hour_of_day and one boolean hit column per rule.

    ``thresholds`` (one row with a column per rule threshold) fixes the
    thresholds; by default they are fitted on this ledger.
    """
    with_gap = prepare.with_gap(ledger)
    thr = thresholds if thresholds is not None else _fitted(ledger, rules)
    gap, hour = F.col("gap_sec"), C.hour_of_day()
    j = with_gap.crossJoin(F.broadcast(thr)).withColumn(S.HOUR_OF_DAY, hour)
    return j.withColumns({r.hit: predicate(r, gap, F.col(S.HOUR_OF_DAY)) for r in rules}).drop(
        *[r.threshold for r in rules]
    )


def thresholds_row(ledger: DataFrame, rules: list[Rule]) -> DataFrame:
    """The fitted thresholds as one row with columns named for flag()."""
    return _fitted(ledger, rules)


def thresholds_from_values(spark, rules: list[Rule], values: dict[str, float]) -> DataFrame:
    """A thresholds row from fixed values per rule name."""
    return spark.createDataFrame([tuple(float(values[r.name]) for r in rules)], ", ".join(f"{r.threshold} double" for r in rules))


def rule_risk(flagged: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per transaction: hit rule names in rule order joined by ';', their count and 1 - prod(1 - weight) (4 dp)."""
    names = F.concat_ws(";", *[F.when(F.col(r.hit), F.lit(r.name)) for r in rules])
    n = sum((F.col(r.hit).cast("int") for r in rules), F.lit(0))
    keep = F.lit(1.0)
    for r in rules:
        keep = keep * F.when(F.col(r.hit), F.lit(1.0 - r.weight)).otherwise(F.lit(1.0))
    return flagged.select(
        S.TXN_ID,
        names.alias("rules_triggered"),
        n.cast("int").alias("n_rules"),
        C.round_half_even(F.lit(1.0) - keep, 4).alias("risk_score"),
    )


def rule_alerts(flagged: DataFrame, rules: list[Rule], keep: list[str] | None = None) -> DataFrame:
    """One alert per (rule, hit transaction), all rules in one scan; ``keep`` carries extra columns."""
    keep = list(keep or [])
    structs = [
        F.struct(
            F.col(r.hit).alias("hit"),
            F.lit(r.order).alias("rule_order"),
            F.lit(r.name).alias("alert_source"),
            F.lit(r.alert_type).alias("alert_type"),
            F.lit(float(r.weight)).alias("risk_score"),
        )
        for r in rules
    ]
    hits = flagged.select(S.TXN_ID, *keep, F.inline(F.filter(F.array(*structs), lambda s: s["hit"])))
    return hits.select(
        S.TXN_ID, "rule_order", "alert_source", "alert_type", "risk_score", F.lit("New").alias("alert_status"), *keep
    )


def rule_evaluation(flagged: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per rule with a hit (by name), then ANY_RULE: alerts, positives, precision, recall and alert rate (3 dp, half to even)."""
    pos = F.col(S.LABEL) == 1
    any_hit = F.lit(False)
    for r in rules:
        any_hit = any_hit | F.col(r.hit)
    aggs = [F.count(F.lit(1)).alias("_all"), C.count_if(pos).alias("_pos")]
    for r in rules:
        aggs += [C.count_if(F.col(r.hit)).alias(f"_a_{r.order}"), C.count_if(F.col(r.hit) & pos).alias(f"_f_{r.order}")]
    aggs += [C.count_if(any_hit).alias("_a_any"), C.count_if(any_hit & pos).alias("_f_any")]
    one = flagged.agg(*aggs)
    entries = [(r.name, f"_a_{r.order}", f"_f_{r.order}", 0) for r in sorted(rules, key=lambda r: r.name)]
    entries.append(("ANY_RULE", "_a_any", "_f_any", 1))
    long = one.select(
        "_all",
        "_pos",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("rule"), F.col(a).alias("alerts"), F.col(f).alias("fraud_alerts"), F.lit(k).alias("_any"), F.lit(i).alias("_i"))
                    for i, (name, a, f, k) in enumerate(entries)
                ]
            )
        ).alias("e"),
    ).select("_all", "_pos", "e.*")
    long = long.where((F.col("alerts") > 0) | (F.col("_any") == 1))

    def p(num, den):
        return C.round_half_even(C.ratio_or_zero(num, den, 100.0), 3)

    return long.orderBy("_i").select(
        "rule",
        F.col("alerts").cast("bigint"),
        F.col("fraud_alerts").cast("bigint"),
        p("fraud_alerts", "alerts").alias("precision_pct"),
        p("fraud_alerts", "_pos").alias("recall_pct"),
        p("alerts", "_all").alias("alert_rate_pct"),
    )
