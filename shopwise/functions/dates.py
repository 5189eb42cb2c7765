"""Calendar helpers for zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(ts: Column) -> Column:
    """``yyyy-MM`` label of a timestamp (a registration cohort)."""
    return F.date_format(ts, "yyyy-MM")


def months_since(t: Column, r: Column) -> Column:
    """Whole calendar months from ``r`` to ``t``, time of day ignored.

    Twelve times the year difference plus the month difference, minus one
    when ``t``'s day of month is earlier than ``r``'s, unless both fall on the
    last day of their months.  Negative when ``t`` precedes ``r``.
    """
    both_month_end = (F.to_date(t) == F.last_day(t)) & (F.to_date(r) == F.last_day(r))
    short = (F.dayofmonth(t) < F.dayofmonth(r)) & ~both_month_end
    return ((F.year(t) - F.year(r)) * 12 + F.month(t) - F.month(r)
            - F.when(short, 1).otherwise(0)).cast("int")


def micros_between(a: Column, b: Column) -> Column:
    """Microseconds from ``a`` to ``b`` (zone-less, so no daylight-saving shifts)."""
    return F.timestamp_diff("MICROSECOND", a, b)


def whole_seconds_between(a: Column, b: Column) -> Column:
    """Whole seconds from ``a`` to ``b``, rounded down."""
    return F.floor(micros_between(a, b) / F.lit(1_000_000)).cast("long")


def iso_key_time(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss``, plus ``.ffffff`` when the microseconds are not
    zero: the time part of a sortable row key."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(ts, "SSSSSS")
    return F.when(frac == "000000", base).otherwise(F.concat(base, F.lit("."), frac))


def iso_weekday(ts: Column) -> Column:
    """Day of week 1 = Monday .. 7 = Sunday."""
    return (F.weekday(ts) + 1).cast("int")
