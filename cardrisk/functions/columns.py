"""Column expressions: rounding, safe ratios and the derived time/amount features.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardrisk import settings as S


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: str | Column, digits: int) -> Column:
    """Round half away from zero, returned as a double."""
    return F.round(col(c).cast("double"), digits)


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round half to even (banker's rounding), returned as a double."""
    return F.bround(col(c).cast("double"), digits)


def ratio(num: str | Column, den: str | Column, scale: float = 1.0) -> Column:
    """scale x num / den as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(num).cast("double") * F.lit(float(scale)), col(den).cast("double"))


def ratio_or_zero(num: str | Column, den: str | Column, scale: float = 1.0) -> Column:
    """As ratio, but 0 for a zero denominator."""
    return F.coalesce(ratio(num, den, scale), F.lit(0.0))


def pct(num: str | Column, den: str | Column) -> Column:
    return ratio(num, den, 100.0)


def is_positive(label: str = S.LABEL) -> Column:
    return F.col(label) == F.lit(1)


def count_if(cond: Column) -> Column:
    """Rows where cond is true, as BIGINT (0 over no rows)."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint"), F.lit(0).cast("bigint"))


def hour_of_day(t: str | Column = S.TXN_TIME) -> Column:
    """(t mod 86400) / 3600, fractional and never negative."""
    return F.pmod(col(t).cast("double"), F.lit(float(S.SECONDS_PER_DAY))) / F.lit(float(S.SECONDS_PER_HOUR))


def whole_hour_of_day(t: str | Column = S.TXN_TIME) -> Column:
    """floor((t mod 86400) / 3600) as INT, 0 to 23."""
    return F.floor(hour_of_day(t)).cast("int")


def day_index(t: str | Column = S.TXN_TIME) -> Column:
    """floor(t / 86400) as INT."""
    return F.floor(col(t).cast("double") / F.lit(float(S.SECONDS_PER_DAY))).cast("int")


def hour_since_start(t: str | Column = S.TXN_TIME) -> Column:
    return F.floor(col(t).cast("double") / F.lit(float(S.SECONDS_PER_HOUR))).cast("int")


def amount_log(a: str | Column = S.AMOUNT) -> Column:
    """ln(1 + amount)."""
    return F.log1p(col(a).cast("double"))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL: Spark orders NaN above every number, pandas treats it as missing."""
    x = col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def is_missing(c: str | Column, dtype: str) -> Column:
    """NULL, or NaN for floating columns."""
    x = col(c)
    if dtype in ("double", "float"):
        return x.isNull() | F.isnan(x)
    return x.isNull()


def all_present(cols) -> Column:
    """Every column is neither NULL nor NaN.

    Written as one conjunct per column rather than ``dropna``: Catalyst keeps
    single-column constraints, while one predicate over many columns makes
    constraint inference grow exponentially with later aliases.
    """
    cond = F.lit(True)
    for c in cols:
        x = F.col(c)
        cond = cond & x.isNotNull() & ~F.isnan(x)
    return cond
