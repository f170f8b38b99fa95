"""Calendar helpers on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_label(ts: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp."""
    return F.date_format(_c(ts), "yyyy-MM")


def month_index(ts: Column | str) -> Column:
    """Months since year 0, so calendar-month differences are subtractions."""
    c = _c(ts)
    return F.year(c) * 12 + F.month(c)


def weekday0(ts: Column | str) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(_c(ts))


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed 24-hour periods from ``start`` to ``end``, rounded down."""
    return F.timestamp_diff("DAY", _c(start), _c(end))


def fractional_days_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed time from ``start`` to ``end`` in days, with the fraction kept."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)).cast("double") / F.lit(86_400_000_000.0)
