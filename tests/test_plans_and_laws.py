"""Plan shapes and laws that hold for any input."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from airtally.operators.lookup import sized_broadcast
from airtally.plans import delays, traffic
from airtally.sources.tables import read_table
from tests.conftest import rows_of_spark


def explained(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_report_scans_once_and_limits_per_group(spark, sf0001):
    lines = read_table(spark, sf0001, "flight_lines")
    plan = explained(traffic.airport_traffic_report(lines))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    assert "WindowGroupLimit" in plan
    assert "ReadSchema: struct<value:string>" in plan


@pytest.mark.parametrize("query", [traffic.top_total_airports, traffic.carrier_popularity,
                                   traffic.route_counts, delays.delay_rate_by_weekday])
def test_no_python_in_line_plans(spark, sf0001, query):
    plan = explained(query(read_table(spark, sf0001, "flight_lines")), "extended")
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_total_is_inbound_plus_outbound_before_the_cut(spark, odd):
    lines = read_table(spark, odd, "flight_lines")
    k = 10_000
    inbound = {(r.month, r.airport): r.flights for r in traffic.top_inbound_airports(lines, k).collect()}
    outbound = {(r.month, r.airport): r.flights for r in traffic.top_outbound_airports(lines, k).collect()}
    total = {(r.month, r.airport): r.flights for r in traffic.top_total_airports(lines, k).collect()}
    assert total == {key: inbound.get(key, 0) + outbound.get(key, 0) for key in set(inbound) | set(outbound)}


def test_delayed_never_exceeds_total(spark, odd):
    lines = read_table(spark, odd, "flight_lines")
    for profile in ("strict", "lenient"):
        rates = delays.delay_rate_by_weekday(lines, profile=profile)
        assert rates.where((F.col("delayed") > F.col("total")) | (F.col("delayed") < 0)).count() == 0


def test_results_do_not_depend_on_partition_count(spark, odd):
    lines = read_table(spark, odd, "flight_lines")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows_of_spark(traffic.top_total_airports(lines.repartition(5)))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = rows_of_spark(traffic.top_total_airports(lines.repartition(2)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_profiles_agree_on_clean_lines(spark, sf0001):
    lines = read_table(spark, sf0001, "flight_lines")
    clean = lines.where(F.col("value").rlike(r"\A[0-9]{4},[0-9]{1,2},[0-9]{1,2},[0-9],([^,]*,){4}[A-Z0-9]{2},"
                                             r"([^,]*,){7}[A-Z]{3},[A-Z]{3},.*\z"))
    assert rows_of_spark(traffic.route_counts(clean)) == rows_of_spark(traffic.route_counts(clean, "lenient"))
    assert rows_of_spark(traffic.carrier_popularity(clean)) == \
        rows_of_spark(traffic.carrier_popularity(clean, "lenient"))


def test_sized_broadcast_falls_back_above_limit(spark):
    small = spark.range(10)
    big = spark.range(100)
    assert "strategy=broadcast" in explained(small.join(sized_broadcast(small, 50), "id"), "extended")
    assert "strategy=broadcast" not in explained(big.join(sized_broadcast(big, 50), "id"), "extended")
