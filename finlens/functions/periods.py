"""Date windows.

Every report window is a half-open range of calendar dates ``[lo, hi)``
built from an explicit ``as_of`` date, never from the wall clock, so a rerun
for the same date gives the same answer.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = dt.date | str


def to_date(value: DateLike) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class Window:
    """Half-open date range ``[lo, hi)``; ``hi=None`` leaves it open-ended."""

    lo: dt.date
    hi: dt.date | None

    @classmethod
    def of(cls, lo: DateLike, hi: DateLike | None) -> "Window":
        return cls(to_date(lo), None if hi is None else to_date(hi))

    @classmethod
    def day(cls, day: DateLike) -> "Window":
        d = to_date(day)
        return cls(d, d + dt.timedelta(days=1))

    @classmethod
    def days_before(cls, as_of: DateLike, days: int) -> "Window":
        """The ``days`` whole days before ``as_of``, today excluded."""
        end = to_date(as_of)
        return cls(end - dt.timedelta(days=days), end)

    @classmethod
    def month_to_date(cls, as_of: DateLike) -> "Window":
        """From the first of ``as_of``'s month up to, not including, ``as_of``."""
        end = to_date(as_of)
        return cls(end.replace(day=1), end)

    @classmethod
    def calendar_month(cls, as_of: DateLike, months_back: int) -> "Window":
        """The whole calendar month ``months_back`` months before ``as_of``'s month."""
        first = month_start(to_date(as_of), -months_back)
        return cls(first, month_start(first, 1))

    def open_end(self) -> "Window":
        return Window(self.lo, None)

    def contains(self, col: Column | str) -> Column:
        c = F.col(col) if isinstance(col, str) else col
        cond = c >= F.lit(self.lo)
        if self.hi is not None:
            cond = cond & (c < F.lit(self.hi))
        return cond


def month_start(d: dt.date, shift: int = 0) -> dt.date:
    """First day of the month ``shift`` months away from ``d``'s month."""
    index = d.year * 12 + (d.month - 1) + shift
    return dt.date(index // 12, index % 12 + 1, 1)


def month_end(d: dt.date) -> dt.date:
    return month_start(d, 1) - dt.timedelta(days=1)


def utc_date(col: Column | str) -> Column:
    """Calendar date of a timestamp in UTC (the session clock is UTC)."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def local_date(col: Column | str, zone: str) -> Column:
    """Calendar date of a timestamp in a named time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(F.from_utc_timestamp(c, zone))
