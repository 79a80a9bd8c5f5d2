"""Approximate aggregates checked against exact answers within their bounds."""

from __future__ import annotations

import math

import pytest

from airtally.plans import approx
from airtally.sources.tables import read_table
from tests.conftest import duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_tails(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {(r.year, r.carrier): r.tails for r in
           approx.distinct_tails_per_carrier_approx(read_table(spark, data_dir, "flights")).collect()}
    exact = dict(((y, c), n) for y, c, n in duck(data_dir).execute(
        "SELECT year, carrier, count(DISTINCT tail_num) FROM flights WHERE year IS NOT NULL AND carrier "
        "IS NOT NULL AND tail_num IS NOT NULL AND tail_num NOT IN ('', '0', 'UNKNOW') GROUP BY 1, 2").fetchall())
    assert set(got) == set(exact)
    errs = [abs(got[k] - v) / v for k, v in exact.items()]
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_routes(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {(r.year, r.month): r.routes for r in
           approx.distinct_routes_per_month_approx(read_table(spark, data_dir, "flights")).collect()}
    exact = dict(((y, m), n) for y, m, n in duck(data_dir).execute(
        "SELECT year, month, count(DISTINCT (origin, dest)) FROM flights WHERE year IS NOT NULL AND month "
        "IS NOT NULL AND origin <> '' AND dest <> '' GROUP BY 1, 2").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quantiles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r.carrier: r for r in approx.arr_delay_quantiles_approx(read_table(spark, data_dir, "flights")).collect()}
    values = {}
    for c, d in duck(data_dir).execute(
            "SELECT carrier, arr_delay FROM flights WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL").fetchall():
        values.setdefault(c, []).append(d)
    assert set(got) == set(values)
    for c, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[c].flown == n
        for q, v in ((0.5, got[c].p50), (0.9, got[c].p90), (0.99, got[c].p99)):
            target = math.ceil(q * n)
            lo = sum(x < v for x in vs) + 1
            hi = sum(x <= v for x in vs)
            assert v in vs
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_heavy_hitters(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {(r.origin, r.dest): r.est_flights for r in
           approx.heavy_hitter_routes_approx(read_table(spark, data_dir, "flights")).collect()}
    exact = dict(((o, d), n) for o, d, n in duck(data_dir).execute(
        "SELECT origin, dest, count(*) FROM flights WHERE origin <> '' AND dest <> '' GROUP BY 1, 2").fetchall())
    n = sum(exact.values())
    for key, c in exact.items():
        if c >= 0.005 * n:
            assert key in got
        if c < 0.004 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * n


def test_heavy_hitters_skewed_made_up_routes(spark):
    # made-up skewed input: one route holds a third of the rows, many rare ones
    rows = [("HUB", "X")] * 3000 + [("A", "B")] * 90 + \
        [(f"R{i}", f"S{i % 97}") for i in range(5910)]
    df = spark.createDataFrame(rows, "origin string, dest string").repartition(7)
    got = {(r.origin, r.dest): r.est_flights for r in approx.heavy_hitter_routes_approx(df).collect()}
    assert set(got) == {("HUB", "X"), ("A", "B")}
    assert abs(got[("HUB", "X")] - 3000) <= 9
