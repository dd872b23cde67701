"""Day-of-week expressions that do not depend on locale or time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English day names, Monday first (ISO order).
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def weekday_no(date: Column | str) -> Column:
    """ISO weekday number of a date: 1 for Monday through 7 for Sunday."""
    return (F.weekday(date) + 1).cast("int")


def weekday_name(date: Column | str) -> Column:
    """Full English weekday name of a date, from a fixed list, not the locale."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, weekday_no(date))
