"""Queries on what was known when: against reference SQL, the reports they follow, and made-up series."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from airtally.functions.parsing import LENIENT, STRICT
from airtally.plans import delays, history, profiles, records, traffic
from airtally.sources.tables import read_table
from tests.conftest import assert_same_rows, duck
from tests.test_schedule import flights_of, record


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["delay_history_before_flight", "monthly_figures_as_landed", "carrier_delay_adjusted"])
def test_queries_equal_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(history, name)(read_table(spark, data_dir, "flights")), duck(data_dir), getattr(history, f"{name.upper()}_SQL"))


def test_later_landings_change_no_earlier_history(spark, sf0001):
    flights = read_table(spark, sf0001, "flights")
    cut = dt.datetime(2007, 6, 1)
    before = flights.where(F.col("loaded_at") < cut)
    late_again = before.withColumns({"loaded_at": F.lit(cut), "arr_delay": F.lit(99)})
    rows = lambda df: sorted(tuple(r) for r in history.delay_history_before_flight(df).where("year < 2007 or (year = 2007 and month < 6)").collect())
    assert rows(before) == rows(before.unionByName(late_again))


def test_last_figures_are_those_of_the_current_flights(spark, odd):
    flights = read_table(spark, odd, "flights")
    last = history.monthly_figures_as_landed(flights).groupBy("year", "month").agg(F.max_by("flights", "as_of").alias("n"), F.max("flights").alias("most"))
    current = records.upsert_current_flights(flights).groupBy("year", "month").agg(F.count("*").alias("n"))
    assert {tuple(r) for r in last.collect()} == {(r.year, r.month, r.n, r.n) for r in current.collect()}


def test_figures_worked_by_hand(spark):
    # Made-up landings of two flights: one is late, then cancelled, then late again; the other lands in March.
    at = lambda month, **v: record(origin="AAA", sched_dep_time=900, loaded_at=dt.datetime(2008, month, 3), **v)
    rows = [at(1, arr_delay=20), at(1, arr_delay=20), at(2, cancelled="1"), at(4, arr_delay=15), at(3, flight_num=2, arr_delay=0), at(5, day=None)]
    got = sorted(tuple(r)[2:] for r in history.monthly_figures_as_landed(flights_of(spark, rows)).collect())
    assert got == [(dt.date(2008, 1, 1), 1, 0, 1), (dt.date(2008, 2, 1), 1, 1, 0), (dt.date(2008, 3, 1), 2, 1, 0), (dt.date(2008, 4, 1), 2, 0, 1)]


def test_adjusted_delays_worked_by_hand(spark):
    # Made-up flights: at 9 h two of AA's three and BB's one are late; BB alone flies at 10 h, on time.
    rows = [record(flight_num=n, carrier=c, origin="AAA", sched_dep_time=at, arr_delay=delay)
            for n, (c, at, delay) in enumerate([("AA", 900, 15), ("AA", 910, 40), ("AA", 959, 14), ("BB", 930, 20), ("BB", 1000, 0), ("CC", 1100, 0), ("AA", 900, None)])]
    got = {r[0]: tuple(r)[1:] for r in history.carrier_delay_adjusted(flights_of(spark, rows)).collect()}
    assert got == {"AA": (3, 2, 2.25, pytest.approx(2 / 2.25)), "BB": (2, 1, 0.75, pytest.approx(1 / 0.75)), "CC": (1, 0, 0.0, None)}


def test_planted_shifts_are_found(spark):
    """Made-up airports: one gets later for good, one is steady, one has a late season every year."""
    rng = random.Random(7)
    rows = []
    for day in range(730):
        date = dt.date(2006, 1, 1) + dt.timedelta(day)
        for origin, share in (("NEW", 0.1 if day < 400 else 0.35), ("OLD", 0.2), ("SUM", 0.5 if date.month in (6, 7) else 0.1)):
            rows += [record(year=date.year, month=date.month, day=date.day, origin=origin, flight_num=n, arr_delay=30 * (rng.random() < share)) for n in range(6)]
    rows += [record(origin="ONE", arr_delay=50), record(origin="", arr_delay=50), record(origin="BAD", day=40, arr_delay=50)]
    flights = flights_of(spark, rows)
    got = {r.origin: r for r in history.on_time_change_points(flights).collect()}
    assert {o for o, r in got.items() if r.shifted} == {"NEW"} and set(got) == {"NEW", "OLD", "SUM"}
    # Months of both years are judged together, which blurs the day within its month.
    assert abs((got["NEW"].change_date - dt.date(2006, 1, 1)).days - 400) <= 31
    # The definition, row by row.
    for origin, row in got.items():
        own = sorted((dt.date(*r[:3]), r[1], r[14] >= 15) for r in rows if r[16] == origin)
        month = {m: [x[2] for x in own if x[1] == m] for m in range(1, 13)}
        p = {m: sum(x) / len(x) for m, x in month.items() if x}
        excess, peaks = 0.0, {}
        for date, m, late in own:
            excess += late - p[m]
            peaks[date] = abs(excess)
        far = max(peaks.values())
        peak = min(d for d, x in peaks.items() if x >= far - 1e-6)
        before, after = ([x[2] for x in own if (x[0] <= peak) == side] for side in (True, False))
        assert row.change_date == min(x[0] for x in own if x[0] > peak)
        assert row.rate_before == pytest.approx(sum(before) / len(before)) and row.rate_after == pytest.approx(sum(after) / len(after))
        assert row.score == pytest.approx(far / sum(p[x[1]] * (1 - p[x[1]]) for x in own) ** 0.5)


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_forecast_beats_last_year(spark, request, folder):
    flights = read_table(spark, request.getfixturevalue(folder), "flights")
    rows = history.airport_departures_forecast(flights).collect()
    counts = {(r.origin, r.year, r.month): r["count"] for r in flights.groupBy("origin", "year", "month").count().collect()}
    airports = {o for o, y, m in counts if o and y in (2006, 2007) and m and 1 <= m <= 12}
    assert sorted((r.airport, r.month) for r in rows) == sorted((a, m) for a in airports for m in range(1, 13))
    assert all(r.departures == counts.get((r.airport, 2008, r.month), 0) and r.predicted >= 0 for r in rows)
    error = sum((r.predicted - r.departures) ** 2 for r in rows)
    assert error <= 0.7 * sum((counts.get((r.airport, 2007, r.month), 0) - r.departures) ** 2 for r in rows)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_differences_are_those_of_the_reports(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = read_table(spark, data_dir, "flight_lines")
    result = profiles.strict_lenient_differences(lines)
    assert_same_rows(result, duck(data_dir), profiles.STRICT_LENIENT_DIFFERENCES_SQL)
    assert result._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1
    reports = {"arrivals": lambda p: traffic.airport_counts(lines, ["inbound"], p), "departures": lambda p: traffic.airport_counts(lines, ["outbound"], p),
               "carriers": lambda p: traffic.carrier_popularity(lines, p).drop("popularity"), "routes": lambda p: traffic.route_counts(lines, p),
               "weekdays": lambda p: delays.delay_rate_by_weekday(lines, profile=p).select("month", "dow", "total")}
    text = lambda v: None if v is None else str(v)
    want = set()
    for name, report in reports.items():
        both = [{(text(r[0]), text(r[1])): r[2] for r in report(p).collect()} for p in (STRICT, LENIENT)]
        want |= {(name, *k, both[0].get(k, 0), both[1].get(k, 0)) for k in both[0].keys() | both[1].keys() if both[0].get(k, 0) != both[1].get(k, 0)}
    assert {tuple(r) for r in result.collect()} == want and want
