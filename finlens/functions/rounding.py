"""Percent and rounding helpers.

Reports differ in how they round halves: SQL-style reports round halves away
from zero, the adoption report rounds halves to even.  Both are kept, and a
zero denominator gives NULL instead of failing the report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ratio_pct(num: Column | str, den: Column | str) -> Column:
    """100 * num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(_c(num).cast("double") * F.lit(100.0), _c(den).cast("double"))


def pct_half_even(num: Column | str, den: Column | str) -> Column:
    """Whole percent, halves to even (12.5 -> 12, 13.5 -> 14)."""
    return F.bround(ratio_pct(num, den), 0).cast("bigint")


def pct_half_up(num: Column | str, den: Column | str, scale: int = 0) -> Column:
    """Percent rounded to ``scale`` decimals, halves away from zero."""
    r = F.round(ratio_pct(num, den), scale)
    return r.cast("bigint") if scale == 0 else r.cast("double")
