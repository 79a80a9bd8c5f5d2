"""Route-network queries: SQL references and a brute-force PageRank."""

from __future__ import annotations

import numpy as np
import pytest

from airtally.plans import network
from airtally.sources.tables import read_table
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_components(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = network.airport_connected_components(read_table(spark, data_dir, "flights"))
    assert_same_rows(got, duck(data_dir), network.AIRPORT_CONNECTED_COMPONENTS_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_hops(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = network.hub_hop_distance(read_table(spark, data_dir, "flights"))
    assert_same_rows(got, duck(data_dir), network.HUB_HOP_DISTANCE_SQL)


def _dense_pagerank(edges, damping=0.85):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        p = np.divide(m, out, out=np.zeros_like(m), where=out > 0)
        r = (1 - damping) / n + damping * (p @ r + dangling / n)
    return dict(zip(nodes, r))


def test_pagerank_matches_dense_power_iteration(spark, sf0001):
    flights = read_table(spark, sf0001, "flights")
    got = {r.airport: r for r in network.airport_pagerank(flights).collect()}
    edges = [(r.src, r.dst, r.w) for r in network.route_edges(flights).collect()]
    want = _dense_pagerank(edges)
    assert set(got) == set(want)
    assert abs(sum(r.pagerank for r in got.values()) - 1.0) < 1e-9
    for a, v in want.items():
        assert abs(got[a].pagerank - v) <= 1e-7 * v
    out = {}
    for a, _, w in edges:
        out[a] = out.get(a, 0) + w
    assert all(got[a].out_flights == out.get(a, 0) for a in got)


def test_pagerank_with_dangling_node(spark):
    # made-up three-airport graph where C has no outgoing route
    flights = spark.createDataFrame(
        [("A", "B")] * 3 + [("B", "A"), ("B", "C"), ("A", "A"), ("", "C")],
        "origin string, dest string")
    got = {r.airport: r.pagerank for r in network.airport_pagerank(flights).collect()}
    want = _dense_pagerank([("A", "B", 3), ("B", "A", 1), ("B", "C", 1)])
    for a, v in want.items():
        assert abs(got[a] - v) <= 1e-9


def test_empty_graph(spark):
    # made-up records with no usable route: empty codes and a self-loop
    flights = spark.createDataFrame([("", "A"), ("B", "B"), (None, "C")], "origin string, dest string")
    assert network.airport_pagerank(flights).count() == 0
    assert network.airport_connected_components(flights).count() == 0
    assert network.hub_hop_distance(flights).count() == 0
