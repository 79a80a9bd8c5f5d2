"""Delay rates and word count against their reference SQL."""

from __future__ import annotations

import pytest

from airtally.plans import delays, text
from airtally.sources.tables import read_table
from tests.conftest import assert_same_rows, duck

CASES = [
    ("delay_rate_by_weekday", lambda l: delays.delay_rate_by_weekday(l), delays.DELAY_RATE_BY_WEEKDAY_SQL),
    ("delay_rate_by_weekday_lenient", lambda l: delays.delay_rate_by_weekday(l, profile="lenient"),
     delays.DELAY_RATE_BY_WEEKDAY_LENIENT_SQL),
    ("delay_rate_by_weekday_minutes", lambda l: delays.delay_rate_by_weekday(l, delay="minutes"),
     delays.DELAY_RATE_BY_WEEKDAY_MINUTES_SQL),
    ("delay_rate_by_carrier", delays.delay_rate_by_carrier, delays.DELAY_RATE_BY_CARRIER_SQL),
    ("delay_rate_by_carrier_month", delays.delay_rate_by_carrier_month,
     delays.DELAY_RATE_BY_CARRIER_MONTH_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_delays_match_reference_sql(spark, request, folder, name, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(read_table(spark, data_dir, "flight_lines")), duck(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_word_count_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = text.word_count(read_table(spark, data_dir, "documents"))
    assert_same_rows(result, duck(data_dir), text.WORD_COUNT_SQL)


def test_word_count_keeps_case_punctuation_and_unicode_spaces(spark):
    docs = spark.createDataFrame(
        [("The the. the\tThe\n",), (None,), ("a\u00a0b  a\r\n\fa",), ("",)], "text string")
    got = {r.word: r.occurrences for r in text.word_count(docs).collect()}
    assert got == {"The": 2, "the.": 1, "the": 1, "a\u00a0b": 1, "a": 2}
