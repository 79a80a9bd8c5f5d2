"""Raw-line traffic queries against their reference SQL."""

from __future__ import annotations

import pytest

from airtally.plans import traffic
from airtally.sources.tables import read_table
from tests.conftest import assert_same_rows, duck

CASES = [
    ("top_inbound_airports", lambda l: traffic.top_inbound_airports(l), traffic.TOP_INBOUND_AIRPORTS_SQL),
    ("top_outbound_airports", lambda l: traffic.top_outbound_airports(l), traffic.TOP_OUTBOUND_AIRPORTS_SQL),
    ("top_total_airports", lambda l: traffic.top_total_airports(l), traffic.TOP_TOTAL_AIRPORTS_SQL),
    ("top_inbound_airports_lenient", lambda l: traffic.top_inbound_airports(l, profile="lenient"),
     traffic.TOP_INBOUND_AIRPORTS_LENIENT_SQL),
    ("top_outbound_airports_lenient", lambda l: traffic.top_outbound_airports(l, profile="lenient"),
     traffic.TOP_OUTBOUND_AIRPORTS_LENIENT_SQL),
    ("top_total_airports_lenient", lambda l: traffic.top_total_airports(l, profile="lenient"),
     traffic.TOP_TOTAL_AIRPORTS_LENIENT_SQL),
    ("airport_traffic_report", traffic.airport_traffic_report, traffic.AIRPORT_TRAFFIC_REPORT_SQL),
    ("flight_legs", traffic.flight_legs, traffic.FLIGHT_LEGS_SQL),
    ("carrier_popularity", lambda l: traffic.carrier_popularity(l), traffic.CARRIER_POPULARITY_SQL),
    ("carrier_popularity_lenient", lambda l: traffic.carrier_popularity(l, "lenient"),
     traffic.CARRIER_POPULARITY_LENIENT_SQL),
    ("route_counts", lambda l: traffic.route_counts(l), traffic.ROUTE_COUNTS_SQL),
    ("route_counts_lenient", lambda l: traffic.route_counts(l, "lenient"), traffic.ROUTE_COUNTS_LENIENT_SQL),
    ("busiest_routes", lambda l: traffic.busiest_routes(l), traffic.BUSIEST_ROUTES_SQL),
    ("monthly_arrivals", traffic.monthly_arrivals, traffic.MONTHLY_ARRIVALS_SQL),
    ("top_total_airports_by_year_month", traffic.top_total_airports_by_year_month,
     traffic.TOP_TOTAL_AIRPORTS_BY_YEAR_MONTH_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "sf0001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, query, sql):
    data_dir = request.getfixturevalue(folder)
    lines = read_table(spark, data_dir, "flight_lines")
    assert_same_rows(query(lines), duck(data_dir), sql)
