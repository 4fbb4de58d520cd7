"""Exact quantiles and value ranks computed over value counts.

Amounts, gaps and rounded scores have far fewer distinct values than rows.
Counting rows per distinct value is an ordinary shuffle aggregate with
map-side combining, so the N-row work is spread over the cluster; only the
distinct values of a group then meet in one aggregate.  Quantiles use
Spark's exact ``percentile`` with the counts as frequencies: the position is
q x (N - 1) of the ascending values, linearly interpolated.

Percent ranks and mid-ranks need, for every distinct value, the number of rows
strictly below it.  Those are running sums over the distinct values and use
the bucketed global order of :mod:`cardrisk.functions.ordering`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions import ordering


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used for per-value tables that are read several times (a count, a
    sample and the main pass), so the full-data shuffle behind them runs once.
    The checkpoint lives in the session's checkpoint directory.
    """
    from cardrisk.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def value_counts(
    df: DataFrame,
    value: str | Column,
    groups: Sequence[str] = (),
    extra: dict[str, Column] | None = None,
    name: str = "value",
) -> DataFrame:
    """One row per (groups, distinct non-null value): ``rows`` and the sum of each extra column."""
    extra = extra or {}
    v = F.col(value) if isinstance(value, str) else value
    picked = df.select(*groups, v.alias(name), *[e.alias(f"_x_{k}") for k, e in extra.items()])
    return (
        picked.where(F.col(name).isNotNull())
        .groupBy(*groups, name)
        .agg(F.count(F.lit(1)).alias("rows"), *[F.sum(f"_x_{k}").alias(k) for k in extra])
    )


def quantiles(
    df: DataFrame,
    value: str | Column,
    qs: Sequence[float],
    names: Sequence[str],
    groups: Sequence[str] = (),
    *,
    decimals: int | None = None,
    rounded: bool = False,
) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value`` per group (one row per group present).

    Without groups the result always has one row, NULL over no rows.  With
    ``decimals`` the values are scaled to whole units of 10^-decimals before
    interpolating, so a midpoint of two cents is exact (12.34 and 12.35 give
    1234.5 cents); ``rounded`` then rounds half away from zero in those units
    before scaling back, so 12.345 becomes 12.35 rather than depending on the
    binary form of 12.345.
    """
    v = F.col(value) if isinstance(value, str) else value
    if decimals is not None:
        v = v * F.lit(10**decimals)
    counts = value_counts(df, v, groups, name="_qv")
    agg = counts.groupBy(*groups).agg(
        F.percentile(F.col("_qv").cast("double"), [float(q) for q in qs], F.col("rows")).alias("_q")
    )

    def scale(c: Column) -> Column:
        if decimals is None:
            return c
        if rounded:
            c = F.round(c, 0)
        return c / F.lit(float(10**decimals))

    return agg.select(*groups, *[scale(F.col("_q")[i]).alias(n) for i, n in enumerate(names)])


def ranked_values(
    df: DataFrame,
    value: str | Column,
    groups: Sequence[str] = (),
    extra: dict[str, Column] | None = None,
    name: str = "value",
) -> DataFrame:
    """Distinct values per group with ``rows``, extra sums, ``rows_below`` (rows with a strictly
    smaller value in the group), ``group_rows`` (rows in the group) and the same for extras as
    ``<extra>_below`` / ``group_<extra>``.

    Percent rank of a value = rows_below / (group_rows - 1); mid-rank = rows_below + (rows + 1) / 2.
    """
    extra = extra or {}
    counts = materialize(value_counts(df, value, groups, extra, name=name))
    sums = {"_cum_rows": F.col("rows"), **{f"_cum_{k}": F.col(k) for k in extra}}
    cum = ordering.with_running_sums(counts, [*groups, name], sums)
    totals = counts.groupBy(*groups).agg(
        F.sum("rows").alias("group_rows"), *[F.sum(k).alias(f"group_{k}") for k in extra]
    )
    if groups:
        # Running sums are global; subtract what earlier groups hold.  One row per group.
        earlier = Window.orderBy(*groups).rowsBetween(Window.unboundedPreceding, -1)
        totals = totals.select(
            "*",
            F.coalesce(F.sum("group_rows").over(earlier), F.lit(0)).alias("_start_rows"),
            *[F.coalesce(F.sum(f"group_{k}").over(earlier), F.lit(0)).alias(f"_start_{k}") for k in extra],
        )
        out = cum.join(F.broadcast(totals), list(groups))
    else:
        totals = totals.select("*", F.lit(0).alias("_start_rows"), *[F.lit(0).alias(f"_start_{k}") for k in extra])
        out = cum.crossJoin(F.broadcast(totals))
    out = out.withColumn("rows_below", (F.col("_cum_rows") - F.col("rows") - F.col("_start_rows")).cast("bigint"))
    for k in extra:
        out = out.withColumn(f"{k}_below", F.col(f"_cum_{k}") - F.col(k) - F.col(f"_start_{k}"))
    return out.drop(*sums.keys(), "_start_rows", *[f"_start_{k}" for k in extra])


def percent_rank(rows_below: str | Column = "rows_below", total: str | Column = "group_rows") -> Column:
    """rows_below / (N - 1), 0 when N = 1."""
    rb = F.col(rows_below) if isinstance(rows_below, str) else rows_below
    n = F.col(total) if isinstance(total, str) else total
    return F.when(n <= 1, F.lit(0.0)).otherwise(rb.cast("double") / (n - 1).cast("double"))
