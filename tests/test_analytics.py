"""Typed-record analytics against their reference SQL."""

from __future__ import annotations

import pytest

from airtally.plans import analytics as A
from airtally.sources.tables import read_table
from tests.conftest import assert_same_rows, duck

FLIGHT_CASES = [
    ("arrivals_by_month_from_records", A.arrivals_by_month_from_records, A.ARRIVALS_BY_MONTH_FROM_RECORDS_SQL),
    ("airport_daily_traffic", A.airport_daily_traffic, A.AIRPORT_DAILY_TRAFFIC_SQL),
    ("weekly_airport_traffic", A.weekly_airport_traffic, A.WEEKLY_AIRPORT_TRAFFIC_SQL),
    ("airport_rank_movers", A.airport_rank_movers, A.AIRPORT_RANK_MOVERS_SQL),
    ("taxi_time_by_airport", A.taxi_time_by_airport, A.TAXI_TIME_BY_AIRPORT_SQL),
    ("on_time_performance_by_airport", A.on_time_performance_by_airport, A.ON_TIME_PERFORMANCE_BY_AIRPORT_SQL),
    ("departure_hour_delay_rate", A.departure_hour_delay_rate, A.DEPARTURE_HOUR_DELAY_RATE_SQL),
    ("rolling_7day_delay_rate", A.rolling_7day_delay_rate, A.ROLLING_7DAY_DELAY_RATE_SQL),
    ("anomalous_delay_days", A.anomalous_delay_days, A.ANOMALOUS_DELAY_DAYS_SQL),
    ("delay_rate_rollup", A.delay_rate_rollup, A.DELAY_RATE_ROLLUP_SQL),
    ("carrier_monthly_share", A.carrier_monthly_share, A.CARRIER_MONTHLY_SHARE_SQL),
    ("cumulative_carrier_traffic", A.cumulative_carrier_traffic, A.CUMULATIVE_CARRIER_TRAFFIC_SQL),
    ("cancellation_rate_by_carrier_month", A.cancellation_rate_by_carrier_month,
     A.CANCELLATION_RATE_BY_CARRIER_MONTH_SQL),
    ("delay_cause_minutes_by_carrier", A.delay_cause_minutes_by_carrier, A.DELAY_CAUSE_MINUTES_BY_CARRIER_SQL),
    ("normalized_route_counts", A.normalized_route_counts, A.NORMALIZED_ROUTE_COUNTS_SQL),
    ("undirected_route_counts", A.undirected_route_counts, A.UNDIRECTED_ROUTE_COUNTS_SQL),
    ("monthly_arrival_bags", A.monthly_arrival_bags, A.MONTHLY_ARRIVAL_BAGS_SQL),
    ("route_delay_stats", A.route_delay_stats, A.ROUTE_DELAY_STATS_SQL),
    ("route_competition", A.route_competition, A.ROUTE_COMPETITION_SQL),
]

AIRPORT_CASES = [
    ("top_airports_with_names", A.top_airports_with_names, A.TOP_AIRPORTS_WITH_NAMES_SQL),
    ("route_distance_check", A.route_distance_check, A.ROUTE_DISTANCE_CHECK_SQL),
]


@pytest.mark.parametrize("name,query,sql", FLIGHT_CASES, ids=[c[0] for c in FLIGHT_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_flight_analytics(spark, request, folder, name, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(read_table(spark, data_dir, "flights")), duck(data_dir), sql)


@pytest.mark.parametrize("name,query,sql", AIRPORT_CASES, ids=[c[0] for c in AIRPORT_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_airport_analytics(spark, request, folder, name, query, sql):
    data_dir = request.getfixturevalue(folder)
    result = query(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airports"))
    assert_same_rows(result, duck(data_dir), sql)
