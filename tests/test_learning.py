"""Learned predictors: held-out quality against simple baselines."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from airtally.functions.parsing import cancelled_flag
from airtally.plans import learning as L
from airtally.schema import NATURAL_KEY
from airtally.session import fresh_dir


def auc(y, s) -> float:
    """Area under the ROC curve with tied scores sharing their mean rank."""
    y, s = np.asarray(y), np.asarray(s, dtype=float)
    order = np.argsort(s, kind="mergesort")
    ranks = np.empty(len(s))
    sorted_s = s[order]
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and sorted_s[j + 1] == sorted_s[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    pos = y.sum()
    neg = len(y) - pos
    return (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return L._tables(spark, sf001)


def _baseline(frame, group_col, label):
    pdf = frame.select(*NATURAL_KEY, group_col, label.alias("y")).toPandas()
    train, test = pdf[pdf.year.isin([2006, 2007])], pdf[pdf.year == 2008]
    share = train.groupby(group_col).y.mean()
    return test, test[group_col].map(share).fillna(train.y.mean())


def test_delay_prediction_beats_baseline(spark, tables):
    out = L.delay_prediction(spark, *tables, fresh_dir(spark, "t-delay")).toPandas()
    frame = L.model_frame(*tables).where(F.col("arr_delay").isNotNull())
    test, base = _baseline(frame, "c_carrier_hour", (F.col("arr_delay") >= 15).cast("int"))
    assert len(out) == len(test)
    assert out.late_prob.between(0, 1).all()
    assert auc(out.late, out.late_prob) >= auc(test.y, base) - 0.01


def test_cancellation_prediction_beats_baseline(spark, tables):
    out = L.cancellation_prediction(spark, *tables, fresh_dir(spark, "t-cancel")).toPandas()
    frame = L.model_frame(*tables)
    test, base = _baseline(frame, "c_origin_month",
                           F.coalesce(cancelled_flag(), F.lit(False)).cast("int"))
    assert len(out) == len(test)
    assert auc(out.cancelled, out.cancel_prob) >= auc(test.y, base) - 0.01


def test_elapsed_regression_error(spark, tables):
    out = L.elapsed_time_regression(spark, *tables, fresh_dir(spark, "t-elapsed")).toPandas()
    rmse = float(np.sqrt(((out.predicted_min - out.elapsed_min) ** 2).mean()))
    assert rmse <= 0.2 * out.elapsed_min.std(ddof=0)


def test_clusters_cover_every_airport(spark, tables):
    flights = tables[0]
    got = L.airport_delay_clusters(flights).collect()
    origins = {r.origin for r in flights.where("origin <> '' AND year IS NOT NULL AND month BETWEEN 1 AND 12")
               .select("origin").distinct().collect()}
    assert {r.airport for r in got} == origins
    assert {r.cluster for r in got} <= set(range(4))


def test_code_averages_are_looked_up_whatever_their_number(spark):
    """Made-up labels: value i of 3,000 has the label i, and value 0 occurs twice."""
    train = spark.range(3000).selectExpr("cast(id as string) AS c_route", "cast(id as double) AS label")
    train = train.union(train.where("label = 0"))
    averages = L.code_averages(train, "label", ["route"], smoothing=1.0)
    asked = spark.createDataFrame([("0",), ("7",), ("new",)], "c_route string")
    scored = L.with_code_averages(asked, averages, ["route"])
    overall = sum(range(3000)) / 3001
    got = {r.c_route: r.t_route for r in scored.collect()}
    assert got == pytest.approx({"0": overall / 3, "7": (7 + overall) / 2, "new": overall})
    # No value stands in the plan, which every row would have to be compared with.
    assert len(scored._jdf.queryExecution().optimizedPlan().toString()) < 10_000
