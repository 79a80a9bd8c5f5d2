"""A small dirty CSV file pins both reading profiles.

The rows are made up for the test: two delays either side of the 15-minute
threshold, clock times crossing an hour and midnight, a cancelled flight, a
padded carrier and origin, an empty destination, a literal NULL day, a
9-field line and a line with trailing empty fields.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from airtally.operators import bags, columns, counting, ranking
from airtally.plans import delays, text, traffic
from airtally.schema import HEADER_LINE
from airtally.sources.lines import read_flights, read_text_lines

LINES = [
    HEADER_LINE,
    "2008,1,3,4,800,800,1014,1000,AA,2,N2,134,120,114,14,0,ATL,ORD,606,5,15,0,,0,NA,NA,NA,NA,NA",
    "2008,1,3,4,800,800,1015,1000,AA,3,N3,135,120,115,15,0,ATL,ORD,606,5,15,0,,0,15,0,0,0,0",
    "2008,1,3,4,755,755,1005,955,AA,4,N4,130,120,110,10,0,ORD,ATL,606,5,15,0,,0,NA,NA,NA,NA,NA",
    "2008,1,3,4,2150,2150,20,2350,UA,5,N5,150,120,130,30,0,ORD,SFO,1846,5,15,0,,0,30,0,0,0,0",
    "2008,1,3,4,NA,800,NA,1000,UA,6,,NA,120,NA,NA,NA,ATL,ORD,606,NA,NA,1,B,0,NA,NA,NA,NA,NA",
    "2008,2,1,5,2205,2205,2355,5,AA,7,N7,110,120,90,-10,0,SFO,ATL,2139,5,15,0,,0,NA,NA,NA,NA,NA",
    "2008,2,1,5,800,800,1000,1000, AA,8,N8,120,120,100,0,0, ATL,ORD,606,5,15,0,,0,NA,NA,NA,NA,NA",
    "2008,2,1,5,800,800,1000,1000,UA,9,N9,120,120,100,0,0,ATL,,606,5,15,0,,0,NA,NA,NA,NA,NA",
    "2008,2,NULL,5,800,800,1030,1000,UA,10,N10,150,120,130,30,0,SFO,ATL,2139,5,15,0,,0,30,0,0,0,0",
    "2008,2,1,5,800,800,1020,1000,UA",
    "2008,2,1,5,800,800,1000,1000,UA,12,N12,120,120,100,0,0,ORD,,,,,,,,,,,,",
]


@pytest.fixture(scope="module")
def folder():
    path = tempfile.mkdtemp(prefix="golden-")
    with open(os.path.join(path, "2008.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(LINES) + "\n")
    return path


@pytest.fixture(scope="module")
def lines(spark, folder):
    return read_text_lines(spark, folder).cache()


def ranked(df, direction=None):
    rows = df.collect() if direction is None else df.where(F.col("direction") == direction).collect()
    out = {}
    for r in sorted(rows, key=lambda r: (r.month, r.rank)):
        out.setdefault(r.month, []).append((r.airport, r.flights))
    return out


def test_offsets_and_fields(lines):
    rows = lines.orderBy("byte_offset").collect()
    assert [r.value for r in rows] == LINES
    offsets, pos = [], 0
    for line in LINES:
        offsets.append(pos)
        pos += len(line.encode()) + 1
    assert [r.byte_offset for r in rows] == offsets


def test_strict_rankings(lines):
    assert ranked(traffic.top_inbound_airports(lines)) == {
        1: [("ORD", 3), ("ATL", 1), ("SFO", 1)], 2: [("ATL", 2), ("ORD", 1)]}
    assert ranked(traffic.top_outbound_airports(lines)) == {
        1: [("ATL", 3), ("ORD", 2)], 2: [("SFO", 2), (" ATL", 1), ("ATL", 1)]}
    assert ranked(traffic.top_total_airports(lines)) == {
        1: [("ORD", 5), ("ATL", 4), ("SFO", 1)], 2: [("ATL", 3), ("SFO", 2), (" ATL", 1), ("ORD", 1)]}
    report = traffic.airport_traffic_report(lines)
    assert ranked(report, "total") == ranked(traffic.top_total_airports(lines))
    assert ranked(report, "inbound") == ranked(traffic.top_inbound_airports(lines))


def test_lenient_rankings(lines):
    assert ranked(traffic.top_inbound_airports(lines, profile="lenient")) == {
        1: [("ORD", 3), ("ATL", 1), ("SFO", 1)], 2: [(None, 3), ("ATL", 2), ("ORD", 1)]}
    assert ranked(traffic.top_outbound_airports(lines, profile="lenient")) == {
        1: [("ATL", 3), ("ORD", 2)], 2: [("SFO", 2), (" ATL", 1), ("ATL", 1), ("ORD", 1), (None, 1)]}
    assert ranked(traffic.top_total_airports(lines, profile="lenient")) == {
        1: [("ORD", 5), ("ATL", 4), ("SFO", 1)],
        2: [(None, 4), ("ATL", 3), ("ORD", 2), ("SFO", 2), (" ATL", 1)]}


def test_carrier_popularity(lines):
    got = {(r.month, r.carrier): r.flights for r in traffic.carrier_popularity(lines).collect()}
    assert got == {(1, "AA"): 3, (1, "UA"): 2, (2, " AA"): 1, (2, "AA"): 1, (2, "UA"): 4}
    assert got == {(r.month, r.carrier): r.flights
                   for r in traffic.carrier_popularity(lines, "lenient").collect()}


def test_delay_rates(lines):
    def q3(df):
        return {(r.month, r.dow): (r.total, r.delayed) for r in df.collect()}
    assert q3(delays.delay_rate_by_weekday(lines)) == {(1, 4): (4, 2), (2, 5): (5, 2)}
    assert q3(delays.delay_rate_by_weekday(lines, profile="lenient")) == {(1, 4): (5, 2), (2, 5): (5, 2)}
    assert q3(delays.delay_rate_by_weekday(lines, delay="minutes")) == {(1, 4): (4, 2), (2, 5): (5, 1)}
    assert q3(delays.delay_rate_by_weekday(lines, delay="minutes", profile="lenient")) == \
        {(1, 4): (5, 2), (2, 5): (5, 1)}
    q4a = {r.carrier: (r.total, r.delayed) for r in delays.delay_rate_by_carrier(lines).collect()}
    assert q4a == {" AA": (1, 0), "AA": (4, 3), "UA": (6, 2)}
    q4b = {(r.month, r.carrier): (r.total, r.delayed)
           for r in delays.delay_rate_by_carrier_month(lines).collect()}
    assert q4b == {(1, "AA"): (3, 2), (1, "UA"): (1, 0), (2, " AA"): (1, 0), (2, "AA"): (1, 1),
                   (2, "UA"): (3, 1)}


def test_routes(lines):
    strict = {(r.origin, r.dest): r.flights for r in traffic.route_counts(lines).collect()}
    assert strict == {("ATL", "ORD"): 3, ("SFO", "ATL"): 2, (" ATL", "ORD"): 1, ("ORD", "ATL"): 1,
                      ("ORD", "SFO"): 1}
    lenient = {(r.origin, r.dest): r.flights for r in traffic.route_counts(lines, "lenient").collect()}
    assert lenient == {**strict, ("ATL", None): 1, ("ORD", None): 1, (None, None): 0}
    top = traffic.busiest_routes(lines, k=2).collect()
    assert [(r.origin, r.dest, r.rank) for r in top] == [("ATL", "ORD", 1), ("SFO", "ATL", 2)]


def test_header_as_data(spark, folder):
    typed = read_flights(spark, folder, header=False)
    assert typed.where(F.col("origin") == "Origin").count() == 1
    assert typed.where(F.col("origin") == "Origin").first().month is None


def test_month_with_fraction(spark):
    # a made-up one-line file whose month is written 2.5
    line = "2008,2.5,1,5,800,800,1000,1000,UA,9,N9,120,120,100,0,0,ATL,ORD,606,5,15,0,,0,NA,NA,NA,NA,NA"
    df = spark.createDataFrame([("f", 0, line)], "src_file string, byte_offset bigint, value string")
    from airtally.sources.lines import parse_lines
    assert parse_lines(df, "strict").first().month is None
    assert parse_lines(df, "lenient").first().month == 2


def test_operators_on_small_rows(spark):
    # made-up rows with nulls, empties, padding and a repeated key
    df = spark.createDataFrame(
        [("1", "AA", " ATL"), ("1", "AA", " ATL"), ("NA", "", "ORD"), ("2.5", None, "SFO"), ("-3", "UA", "")],
        "m string, c string, o string")
    assert columns.filter_non_empty(df, ["c", "o"]).count() == 2
    assert columns.filter_numeric(df, ["m"], decimals=False).count() == 3
    assert columns.filter_numeric(df, ["m"]).count() == 4
    cast = columns.cast_int_fields(df, ["m"], "lenient").collect()
    assert [r.m for r in cast] == [1, 1, None, 2, -3]
    assert [r.o for r in columns.scrub_fields(df, ["o"]).collect()] == ["ATL", "ATL", "ORD", "SFO", None]
    renamed = columns.project_rename(df, {"o": "origin", "c": "carrier"})
    assert renamed.columns == ["origin", "carrier"]
    assert columns.union_all(df, df).count() == 10
    labels = columns.format_labels(df, ["m", "c"], brackets=True).collect()
    assert [r.label for r in labels] == ["(1,AA)", "(1,AA)", "(NA,)", "(2.5,)", "(-3,UA)"]
    counts = counting.count_non_null_by_keys(df, ["m"], "c").collect()
    assert {r.m: r.flights for r in counts} == {"1": 2, "NA": 1, "2.5": 0, "-3": 1}
    summed = counting.sum_by_keys(counting.count_by_keys(df, ["m", "c"]), ["m"], "flights").collect()
    assert {r.m: r.flights for r in summed} == {"1": 2, "NA": 1, "2.5": 1, "-3": 1}
    bag = bags.group_to_bag(df, ["m"], ["o", "c"], name="rows")
    flat = bags.flatten_bag(bag, "rows", ["m"])
    assert sorted(map(tuple, flat.collect()), key=str) == sorted(map(tuple, df.select("m", "o", "c").collect()), key=str)
    top = ranking.top_k_per_group(counting.count_by_keys(df, ["m", "o"]), ["m"], [F.desc("flights")], 1)
    assert top.count() == 4
    assert [r.word for r in text.tokenize(spark.createDataFrame([("a\tb\u00a0c",)], "text string")).collect()] == \
        ["a", "b\u00a0c"]


def test_offsets_across_file_splits(spark):
    # made-up lines of varying length, some non-ASCII and one ending in CR,
    # in a file read as many small splits
    lines = [f"{i},{'x' * (i % 37)},é{'ü' * (i % 5)}" for i in range(2000)] + ["tail\r", ""]
    path = tempfile.mkdtemp(prefix="splits-")
    with open(os.path.join(path, "big.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        assert spark.read.text(path).rdd.getNumPartitions() > 5
        df = read_text_lines(spark, path)
        got = [(r.byte_offset, r.value) for r in df.orderBy("byte_offset").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want, pos = [], 0
    for line in lines:
        want.append((pos, line))
        pos += len(line.encode()) + 1
    assert got == want
