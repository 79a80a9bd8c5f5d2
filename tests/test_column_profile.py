"""The column profile against reference SQL and on rows worked by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from airtally.plans import column_profile
from airtally.sources.tables import read_table
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_flights_profile_equals_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = column_profile.column_profile(read_table(spark, data_dir, "flights"))
    assert_same_rows(result, duck(data_dir), column_profile.FLIGHTS_COLUMN_PROFILE_SQL)


def test_profile_worked_by_hand(spark):
    at = dt.datetime(2008, 1, 2, 3, 4, 5, 60)
    rows = [(10, "b", at, None), (9, " ", at, None), (9, "", None, None), (10, "B", None, None), (None, "b ", None, None)]
    table = spark.createDataFrame(rows, "n int, t string, at timestamp, none string")
    got = {r[0]: tuple(r)[1:] for r in column_profile.column_profile(table).collect()}
    shown = "2008-01-02 03:04:05.000060"
    assert got == {"n": (1, 0, 2, "9", "10", "9", 2), "t": (0, 2, 5, "", "b ", "", 1),
                   "at": (3, 0, 1, shown, shown, shown, 2), "none": (5, 0, 0, None, None, None, 0)}
    assert {tuple(r)[1:] for r in column_profile.column_profile(table.limit(0)).collect()} == {(0, 0, 0, None, None, None, 0)}
