"""App version comparisons.

Versions are compared as text by default, as the reports always have, so
``'2.10.0'`` sorts below ``'2.5.0'``.  ``numeric_version`` gives the
dotted-integer order for callers that want it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def numeric_version(col: Column | str) -> Column:
    """Version text as an array of integers, for numeric ordering."""
    c = F.col(col) if isinstance(col, str) else col
    return F.transform(F.split(c, r"\."), lambda p: p.try_cast("int"))


def at_least(col: Column | str, floor: str, numeric: bool = False) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    if numeric:
        return numeric_version(c) >= numeric_version(F.lit(floor))
    return c >= F.lit(floor)


def below(col: Column | str, ceiling: str, numeric: bool = False) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    if numeric:
        return numeric_version(c) < numeric_version(F.lit(ceiling))
    return c < F.lit(ceiling)
