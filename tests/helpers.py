"""Comparison helpers for result tables."""

from __future__ import annotations

import datetime
import decimal
import math


def normalise(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(normalise(v) for v in r) for r in df.collect()]


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, "%.6g" % v))
        elif isinstance(v, (datetime.date, datetime.datetime)):
            out.append((2, v.isoformat()))
        else:
            out.append((3, str(v)))
    return tuple(out)


def same_value(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], rel=1e-9) -> None:
    """Equal as multisets, floats within a relative tolerance."""
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for x, y in zip(sorted(got, key=_sort_key), sorted(want, key=_sort_key)):
        assert len(x) == len(y) and all(same_value(p, q, rel) for p, q in zip(x, y)), f"{x} != {y}"
