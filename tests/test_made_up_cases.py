"""Queries whose test tables give few or no rows, on rows built by the test."""

from __future__ import annotations

import datetime as dt
import statistics

from airtally.plans import analytics
from airtally.schema import RECORD_SCHEMA


def _record(year, month, day, origin, arr_delay, sched_dep=900, dest="ZZZ"):
    values = {n.name: None for n in RECORD_SCHEMA.fields}
    values.update(year=year, month=month, day=day, origin=origin, dest=dest, arr_delay=arr_delay,
                  sched_dep_time=sched_dep, carrier="AA", src_file="f",
                  loaded_at=dt.datetime(2008, 2, 1))
    return tuple(values[n.name] for n in RECORD_SCHEMA.fields)


def test_anomalous_day_is_flagged(spark):
    # made-up airport with 30 ordinary days and one day where most flights are late
    rows = []
    for day in range(1, 31):
        late = 2 + day % 3
        rows += [_record(2008, 1, day, "AAA", 30 if i < late else 0) for i in range(20)]
    rows += [_record(2008, 1, 31, "AAA", 60 if i < 18 else 0) for i in range(20)]
    rows += [_record(2008, 1, 31, "BBB", 60) for _ in range(5)]   # too few flights to judge
    rows += [_record(2008, 2, 30, "AAA", 99) for _ in range(25)]  # not a date
    flights = spark.createDataFrame(rows, RECORD_SCHEMA)
    got = analytics.anomalous_delay_days(flights).collect()
    rates = [(2 + d % 3) / 20 for d in range(1, 31)] + [18 / 20]
    mean, std = statistics.fmean(rates), statistics.pstdev(rates)
    assert [(r.origin, r.flight_date, r.flown) for r in got] == [("AAA", dt.date(2008, 1, 31), 20)]
    assert abs(got[0].z - (0.9 - mean) / std) < 1e-9
