"""Calendar helpers for dates held as separate year, month and day fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flight_date(year: Column | str = "year", month: Column | str = "month",
                day: Column | str = "day") -> Column:
    """The calendar date of year, month and day; null when they form no date."""
    return F.try_make_timestamp_ntz(_col(year), _col(month), _col(day),
                                    F.lit(0), F.lit(0), F.lit(0)).cast("date")


def iso_weekday(date: Column | str) -> Column:
    """ISO day of week, Monday 1 to Sunday 7."""
    return F.weekday(_col(date)) + 1


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return _col(year).cast("bigint") * 12 + _col(month).cast("bigint") - 1
