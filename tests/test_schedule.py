"""Queries on what the schedule allows: against reference SQL, plain searches and hand-worked days."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest

from airtally.plans import schedule
from airtally.schema import RECORD_SCHEMA
from airtally.sources.tables import read_table
from tests.conftest import assert_same_rows, duck

BOTH = [("rebook_cancelled_flights", ["flights"]), ("minimum_fleet_by_day", ["flights"]), ("aircraft_delay_chains", ["flights", "planes"])]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,tables", BOTH, ids=[n for n, _ in BOTH])
def test_queries_equal_reference_sql(spark, request, folder, name, tables):
    data_dir = request.getfixturevalue(folder)
    result = getattr(schedule, name)(*(read_table(spark, data_dir, t) for t in tables))
    assert_same_rows(result, duck(data_dir), getattr(schedule, f"{name.upper()}_SQL"))


def record(**values):
    base = {f.name: None for f in RECORD_SCHEMA.fields} | dict(
        year=2008, month=5, day=1, carrier="AA", flight_num=1, cancelled="0", tail_num="N1", src_file="f", loaded_at=dt.datetime(2008, 6, 1))
    return tuple((base | values).values())


def flights_of(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_rebooking_equals_a_plain_search(spark):
    # Made-up flights between five airports over three days, some past midnight.
    rng = random.Random(3)
    clock = lambda m: m // 60 * 100 + m % 60
    rows, legs = [], []
    for n in range(220):
        origin, dest = rng.sample("ABCDE", 2)
        day, leaves, lasts = rng.randrange(1, 4), rng.randrange(1441), rng.randrange(1, 1441)
        gone = rng.random() < 0.2
        rows.append(record(day=day, flight_num=n, origin=origin, dest=dest, sched_dep_time=clock(leaves), sched_arr_time=clock((leaves + lasts) % 1440),
                           cancelled="1.00" if gone else rng.choice(["0", None])))
        legs.append((n, origin, dest, day * 1440 + leaves, day * 1440 + leaves + lasts, gone))
    start = dt.datetime(2008, 4, 30)
    moment = lambda found: start + dt.timedelta(minutes=min(found)) if found else None
    usable = [leg for leg in legs if not leg[5]]
    want = {}
    for n, origin, dest, at, _, gone in legs:
        if gone:
            first = [u for u in usable if u[1] == origin and u[3] >= at and u[4] <= at + 1440]
            want[n] = (moment([u[4] for u in first if u[2] == dest]),
                       moment([v[4] for u in first for v in usable if v[1] == u[2] and v[2] == dest and v[3] >= u[4] + 40 and v[4] <= at + 1440]))
    got = {r.flight_num: (r.direct_arrival, r.one_stop_arrival) for r in schedule.rebook_cancelled_flights(flights_of(spark, rows)).collect()}
    assert got == want
    assert any(a for a, _ in want.values()) and any(b for _, b in want.values()) and any(b is None for _, b in want.values())


def test_smallest_fleet_equals_an_assignment(spark):
    """Small made-up days; a leg follows another where it can, by the largest matching."""
    rng = random.Random(4)
    rows, want = [], {}
    for day in range(1, 29):
        legs = []
        for n in range(rng.randrange(1, 9)):
            a, b = rng.choice("ABC"), rng.choice("ABC")
            hour, hours = rng.randrange(24), rng.randrange(1, 25)
            legs.append((a, b, hour, hour + hours))
            rows.append(record(day=day, flight_num=n, origin=a, dest=b, sched_dep_time=hour * 100, sched_arr_time=(hour + hours) % 24 * 100))
        follows = {i: [j for j, y in enumerate(legs) if y[0] == x[1] and y[2] >= x[3]] for i, x in enumerate(legs)}
        taken = {}

        def place(i, seen):
            for j in follows[i]:
                if j not in seen:
                    seen.add(j)
                    if j not in taken or place(taken[j], seen):
                        taken[j] = i
                        return True
            return False

        want[dt.date(2008, 5, day)] = (len(legs), len(legs) - sum(place(i, set()) for i in follows))
    got = {r.flight_date: (r.legs, r.aircraft) for r in schedule.minimum_fleet_by_day(flights_of(spark, rows)).collect()}
    assert got == want


def test_delay_chains_worked_by_hand(spark):
    # Made-up days: (day, departure, departure delay, arrival delay).
    days = [(1, 600, 0, 20), (1, 800, 15, 15), (1, 1000, 30, 14), (1, 1200, 40, 50), (1, 1400, 20, None), (1, 1600, 60, 70),
            (1, 2300, 90, 95), (2, 100, 80, 80), (2, 300, None, 40), (2, 500, 16, 0)]
    rows = [record(day=d, flight_num=i, origin="AAA", dest="BBB", sched_dep_time=t, dep_delay=x, arr_delay=y) for i, (d, t, x, y) in enumerate(days)]
    rows.append(record(day=1, flight_num=99, sched_dep_time=700, origin="AAA", cancelled="1"))  # breaks nothing
    rows.append(record(day=1, flight_num=98, sched_dep_time=2310, origin="AAA", dep_delay=90, tail_num="unknown"))
    planes = spark.createDataFrame([("N1",)], "tail_num string")
    got = sorted(tuple(r) for r in schedule.aircraft_delay_chains(flights_of(spark, rows), planes).collect())
    chain = lambda day, i, at, *rest: ("N1", dt.date(2008, 5, day), "AA", i, "AAA", at, *rest)
    assert got == [chain(1, 0, 600, 20, 3, 45), chain(1, 3, 1200, 50, 2, 20), chain(1, 5, 1600, 70, 2, 90), chain(2, 8, 300, 40, 2, 16)]


@pytest.mark.parametrize("one_in", [2, 4, 500])
def test_tours_equal_plain_counting(spark, one_in):
    rng = random.Random(5)
    rows, days = [], {}
    for day in range(1, 25):
        at, visits = rng.choice("ABCD"), []
        for n in range(rng.randrange(1, 5)):
            start = at if rng.random() < 0.8 else rng.choice("ABCD")
            end = rng.choice("ABCD")
            rows.append(record(day=day, flight_num=n, origin=start, dest=end, sched_dep_time=100 * n))
            visits += [v for v in (start, end)]
            at = end
        days[day] = [v for i, v in enumerate(visits) if not i or v != visits[i - 1]]
    counts = {}
    for visits in days.values():
        for tour in {t for k in range(2, len(visits) + 1) for t in combinations(visits, k)}:
            counts[tour] = counts.get(tour, 0) + 1
    planes = spark.createDataFrame([("N1",)], "tail_num string")
    got = {tuple(r.tour): r.aircraft_days for r in schedule.frequent_aircraft_tours(flights_of(spark, rows), planes, one_in).collect()}
    assert got == {t: n for t, n in counts.items() if n * one_in >= len(days)}


def test_rebooking_looks_up_only_airports_served_around_that_day(spark, monkeypatch):
    """Made-up flights: A is linked with ten airports, with eight of them only in another month."""
    def leg(month, origin, dest, leaves, cancelled="0"):
        return record(month=month, origin=origin, dest=dest, sched_dep_time=leaves, sched_arr_time=leaves + 100, cancelled=cancelled)

    rows = [leg(1, "A", "Z", 800, "1"), leg(1, "A", "B", 900), leg(1, "B", "Z", 1100), leg(1, "A", "C", 901)]
    rows += [leg(5, "A", f"X{i}", 910 + i) for i in range(8)] + [leg(5, "C", "Z", 1200)]
    asked_for = []
    earliest = schedule.earliest_arrivals
    monkeypatch.setattr(schedule, "earliest_arrivals", lambda asked, legs: asked_for.append(asked.count()) or earliest(asked, legs))
    got = schedule.rebook_cancelled_flights(flights_of(spark, rows)).collect()
    assert [(r.direct_arrival, r.one_stop_arrival.isoformat()) for r in got] == [(None, "2008-01-01T12:00:00")]
    assert asked_for == [1, 2, 1]  # the trip itself, its stops, and the ways on from them


def test_timetable_has_one_row_a_day_and_each_minute_once(spark):
    """Made-up legs: many flights of an airport pair leave in the same two minutes."""
    legs = spark.range(400).selectExpr("'A' AS origin", "'B' AS dest", "1440 + id % 2 AS departs", "1500 + id AS arrives")
    got = {r.day: sorted(tuple(o) for o in r.offers) for r in schedule.timetable(legs).collect()}
    assert got == {0: [(1440, 1500), (1441, 1501)], 1: [(1440, 1500), (1441, 1501)]}
