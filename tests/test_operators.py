"""Operators on small made-up rows, against brute-force answers."""

from __future__ import annotations

import statistics

from pyspark.sql import functions as F

from airtally.operators import bags, columns, ranking
from airtally.operators.quantiles import exact_median


def test_exact_median_matches_brute_force(spark):
    # made-up groups: odd and even counts, repeated values, nulls, a group of nulls only
    rows = ([("a", v) for v in [5, 1, 3, 3, None]] + [("b", v) for v in [10, -2, 7, 4]]
            + [("c", None)] + [("hot", v % 97 - 40) for v in range(5001)])
    df = spark.createDataFrame(rows, "k string, v int").repartition(5)
    got = {r.k: r.median for r in exact_median(df, ["k"], "v").collect()}
    want = {}
    for k in {k for k, _ in rows}:
        vals = [v for kk, v in rows if kk == k and v is not None]
        if vals:
            want[k] = float(statistics.median(vals))
    assert got == want


def test_top_by_value_and_sort(spark):
    df = spark.createDataFrame([("x", 3), ("a", 3), ("b", 5), ("c", 1), ("d", None)], "k string, n int")
    top = ranking.top_by_value(df, "n", 3, tiebreak=["k"]).collect()
    assert [(r.k, r.rank) for r in top] == [("b", 1), ("a", 2), ("x", 3)]
    assert [r.k for r in ranking.sort_by_keys(df, ["n", "k"]).collect()] == ["d", "c", "a", "x", "b"]


def test_flatten_struct_and_arrival_delay(spark):
    df = spark.createDataFrame([(1, 1014, 1000), (2, 20, 2350), (3, None, 1000)],
                               "id int, arr_time int, sched_arr_time int")
    hhmm = columns.with_arrival_delay(df).orderBy("id").collect()
    assert [r.delay for r in hhmm] == [14, -2330, None]
    minutes = columns.with_arrival_delay(df, delay="minutes").orderBy("id").collect()
    assert [r.delay for r in minutes] == [14, 30, None]
    nested = df.select("id", F.struct("arr_time", "sched_arr_time").alias("t"))
    assert bags.flatten_struct(nested, "t", ["id"]).columns == ["id", "arr_time", "sched_arr_time"]
