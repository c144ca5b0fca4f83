"""Scalar column expressions: guarded ratios, clipping, unit conversion, code tests.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000.0


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: Column | str) -> Column:
    """NaN means "missing" in the source system; Spark orders NaN above every number."""
    c = _c(col)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def guarded_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den``, or 0.0 where the divisor is 0 (or null)."""
    n, d = _c(num), _c(den)
    return F.when(d != 0, n.cast("double") / d.cast("double")).otherwise(F.lit(0.0))


def clip(col: Column | str, lo: float | None = None, hi: float | None = None) -> Column:
    """Clamp into [lo, hi]; null stays null (``least``/``greatest`` would return the bound)."""
    c = _c(col)
    out = c
    if lo is not None:
        out = F.when(c < lo, F.lit(float(lo))).otherwise(out)
    if hi is not None:
        out = F.when(c > hi, F.lit(float(hi))).otherwise(out)
    return out


def ms_to_hours(col: Column | str) -> Column:
    return _c(col).cast("double") / F.lit(MS_PER_HOUR)


def is_maintenance_code(col: Column | str) -> Column:
    """Maintenance orders: the code starts with '5' and is longer than 6 characters."""
    c = _c(col)
    return c.startswith("5") & (F.length(c) > 6)


def contains_test(col: Column | str) -> Column:
    """True where the code contains 'test' in any letter case; false for null codes."""
    return F.coalesce(F.lower(_c(col)).contains("test"), F.lit(False))


def has_text(col: Column | str) -> Column:
    """True where the string holds at least one non-white-space character."""
    return F.coalesce(_c(col).rlike(r"\S"), F.lit(False))


def pair_label(prev: Column | str, cur: Column | str) -> Column:
    """'previous-current' label of a changeover; null if either side is null."""
    return F.concat(_c(prev), F.lit("-"), _c(cur))
