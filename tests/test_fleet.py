"""Aircraft and connection queries against their reference SQL."""

from __future__ import annotations

import pytest

from airtally.plans import fleet
from airtally.sources.tables import read_table
from tests.conftest import assert_same_rows, duck
from tests.test_schedule import flights_of, record

PLANE_CASES = [
    ("fleet_utilization_by_month", fleet.fleet_utilization_by_month, fleet.FLEET_UTILIZATION_BY_MONTH_SQL),
    ("delay_by_aircraft_age", fleet.delay_by_aircraft_age, fleet.DELAY_BY_AIRCRAFT_AGE_SQL),
    ("aircraft_rotation_breaks", fleet.aircraft_rotation_breaks, fleet.AIRCRAFT_ROTATION_BREAKS_SQL),
]


@pytest.mark.parametrize("name,query,sql", PLANE_CASES, ids=[c[0] for c in PLANE_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_plane_queries(spark, request, folder, name, query, sql):
    data_dir = request.getfixturevalue(folder)
    result = query(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "planes"))
    assert_same_rows(result, duck(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_connections(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = fleet.connecting_itineraries(read_table(spark, data_dir, "flights"))
    assert_same_rows(result, duck(data_dir), fleet.CONNECTING_ITINERARIES_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_missed_connections(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = fleet.missed_connections(read_table(spark, data_dir, "flights"))
    assert_same_rows(result, duck(data_dir), fleet.MISSED_CONNECTIONS_SQL)


def test_missed_connections_worked_by_hand(spark):
    # Made-up flights: two arrive at HUB at 10:00, 45 and 60 minutes late; three leave from there at 11:00.
    arrival = lambda n, origin, late: record(flight_num=n, origin=origin, dest="HUB", sched_dep_time=800, sched_arr_time=1000, arr_delay=late)
    departure = lambda n, dest, late: record(flight_num=n, origin="HUB", dest=dest, sched_dep_time=1100, sched_arr_time=1200, dep_delay=late)
    rows = [arrival(1, "AAA", 45), arrival(2, "BBB", 60), arrival(3, "DDD", None), departure(4, "AAA", -5), departure(5, "CCC", 0), departure(6, "CCC", -10)]
    # From AAA (10:45) both flights to CCC are reached. From BBB (11:00) the one at 11:00 is, those at 10:55 and 10:50 are not.
    assert [tuple(r) for r in fleet.missed_connections(flights_of(spark, rows)).collect()] == [("HUB", "AA", 5, 2, 0.4)]


def test_counting_connections_multiplies_no_leg(spark):
    """Made-up legs; none is copied for the arrivals that it may meet."""
    legs = spark.createDataFrame([("AA", 1, "A", "B", 500, 400), ("AA", 1, "B", "C", 700, 540), ("AA", 1, "B", "D", 900, 681)],
                                 "carrier string, flight_date int, origin string, dest string, arr_min int, dep_min int")
    met = fleet._meetings(legs, 40, 180, [], [])
    assert [tuple(r) for r in met.collect()] == [("B", "AA", 1)]
    assert "explode" not in met._jdf.queryExecution().optimizedPlan().toString()


def test_departures_look_into_two_buckets_of_arrivals():
    assert (fleet.MAX_CONNECT - fleet.MIN_CONNECT) / fleet._BUCKET <= 1
