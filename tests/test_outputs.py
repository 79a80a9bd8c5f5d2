"""Text sinks: round trips, refusal of existing folders, sharding and order."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from airtally.plans import outputs, traffic
from airtally.session import fresh_dir
from airtally.sources.tables import read_table
from tests.conftest import assert_same_rows, duck, rows_of_spark


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_delimited_round_trip(spark, odd):
    lines = read_table(spark, odd, "flight_lines")
    path = fresh_dir(spark, "t-delim")
    written = outputs.write_delimited_results(spark, lines, path)
    assert_same_rows(written, duck(odd), outputs.WRITE_DELIMITED_RESULTS_SQL)
    assert rows_of_spark(outputs.parse_route_lines(written)) == rows_of_spark(traffic.route_counts(lines))
    with pytest.raises(AnalysisException):
        outputs.write_delimited_results(spark, lines, path)


def test_key_value_round_trip_same_for_any_file_count(spark, sf001):
    lines = read_table(spark, sf001, "flight_lines")
    a = outputs.write_key_value_results(spark, lines, fresh_dir(spark, "t-kv"))
    assert_same_rows(a, duck(sf001), outputs.WRITE_KEY_VALUE_RESULTS_SQL)
    one = fresh_dir(spark, "t-kv1")
    traffic.arrivals_line(traffic.monthly_arrivals(lines)).coalesce(1).write.text(one)
    assert sorted(r.value for r in spark.read.text(one).collect()) == sorted(r.line for r in a.collect())


def test_sorted_shards(spark, sf001):
    lines = read_table(spark, sf001, "flight_lines")
    path = fresh_dir(spark, "t-shards")
    got = outputs.write_sorted_route_shards(spark, lines, path, n=8)
    rows = got.collect()
    routes = {(r.origin, r.dest): r.flights for r in traffic.route_counts(lines).collect()}
    assert {(r.origin, r.dest): r.flights for r in rows} == routes
    files = sorted(os.path.join(root, f) for root, _, names in os.walk(_local(path))
                   for f in names if f.startswith("part-"))
    assert len(files) == 8
    origin_file = {}
    for i, name in enumerate(files):
        with open(name, encoding="utf-8") as fh:
            keys = [tuple(line.rstrip("\n").split("\t")[0][1:-1].split(",")) for line in fh]
        assert keys and keys == sorted(keys)
        for o, _ in keys:
            assert origin_file.setdefault(o, i) == i
    assert {r.file_index for r in rows} == set(range(8))
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_index, []).append(r.line_no)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in by_file.values())


def test_shards_fill_every_file_when_keys_allow(spark):
    # made-up routes from exactly five origins into five shards
    routes = spark.createDataFrame([(o, d, 1) for o in "ABCDE" for d in "XY"],
                                   "origin string, dest string, flights bigint")
    path = fresh_dir(spark, "t-five")
    from airtally.sinks.text import write_sorted_shards
    from pyspark.sql import functions as F
    write_sorted_shards(routes, path, ["origin", "dest"], 5, F.concat_ws(",", "origin", "dest"),
                        shard_by=["origin"])
    files = [f for _, _, names in os.walk(_local(path)) for f in names if f.startswith("part-")]
    assert len(files) == 5


def test_codes_ending_in_a_carriage_return_keep_their_line(spark):
    """Made-up line whose destination ends in a carriage return."""
    line = "2008,1,1,5,800,800,1000,1000,AA,1,N1,120,120,100,0,0,ATL,ORD\r,606,5,15,0,,0,NA,NA,NA,NA,NA"
    lines = spark.createDataFrame([("a.csv", 0, line), ("a.csv", 99, line.replace("ORD\r", "SFO"))],
                                  "src_file string, byte_offset bigint, value string")
    routes = rows_of_spark(traffic.route_counts(lines))
    written = outputs.write_delimited_results(spark, lines, fresh_dir(spark, "t-cr"))
    assert rows_of_spark(outputs.parse_route_lines(written)) == routes and len(routes) == 2
    shards = outputs.write_sorted_route_shards(spark, lines, fresh_dir(spark, "t-cr-shards"), n=2)
    assert rows_of_spark(shards.select("origin", "dest", "flights")) == routes
    assert sorted(r.line_no for r in shards.collect()) == [1, 2]
