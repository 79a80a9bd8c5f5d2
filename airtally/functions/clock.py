"""Clock arithmetic on local ``hhmm`` integers (905 is 09:05)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HHMM = "hhmm"
MINUTES = "minutes"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_minutes(hhmm: Column | str) -> Column:
    """Minutes after midnight: (h div 100) * 60 + h mod 100, as bigint."""
    h = _col(hhmm).cast("bigint")
    return ((h - h % 100) / 100).cast("bigint") * 60 + h % 100


def arrival_delay(actual: Column | str = "arr_time",
                  scheduled: Column | str = "sched_arr_time",
                  delay: str = HHMM) -> Column:
    """Arrival delay from the actual and scheduled arrival clock times.

    ``hhmm`` subtracts the clock values as plain numbers (10:05 against 09:55
    gives 50), the measure the classic delay reports use. ``minutes`` converts
    both to minutes and wraps the difference into [-720, 720), so an arrival at
    00:20 against 23:50 is 30 minutes late.
    """
    a, s = _col(actual).cast("bigint"), _col(scheduled).cast("bigint")
    if delay == HHMM:
        return a - s
    if delay == MINUTES:
        d = clock_minutes(a) - clock_minutes(s)
        return (d + 2160) % 1440 - 720
    raise ValueError(f"delay must be 'hhmm' or 'minutes', got {delay!r}")
