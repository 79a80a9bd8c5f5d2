"""Field parsing against plain-Python definitions on random strings."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airtally.functions import parsing as P

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
# Characters that matter to the rules: digits, sign, dot, padding, line
# endings, a non-ASCII digit and separators.
ALPHABET = "0123456789-+. \t\r\nA,٣"


def strict_int(s):
    if s is None or not re.fullmatch(r"-?[0-9]+", s):
        return None
    v = int(s)
    return v if INT_MIN <= v <= INT_MAX else None


def lenient_int(s):
    if s is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", s):
        return None
    v = int(s.split(".")[0])
    return v if INT_MIN <= v <= INT_MAX else None


def field_count(s):
    fields = s.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    return len(fields)


values = st.one_of(st.text(alphabet=ALPHABET, max_size=14),
                   st.integers(min_value=-(2 ** 40), max_value=2 ** 40).map(str),
                   st.decimals(allow_nan=False, allow_infinity=False, places=2).map(str))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(values, min_size=50, max_size=300))
def test_parsing_matches_definitions(spark, strings):
    df = spark.createDataFrame([(s,) for s in strings], "s string")
    got = df.select("s", P.strict_int("s").alias("a"), P.lenient_int("s").alias("b"),
                    P.field_count("s").alias("n")).collect()
    for r in got:
        assert r.a == strict_int(r.s), r.s
        assert r.b == lenient_int(r.s), r.s
        assert r.n == field_count(r.s), r.s


def test_split_fields_keeps_every_field(spark):
    df = spark.createDataFrame([("a,,b,,",), ("",), (",",), ("x",)], "v string")
    got = [r.f for r in df.select(P.split_fields("v").alias("f")).collect()]
    assert got == [["a", "", "b", "", ""], [""], ["", ""], ["x"]]
    limited = [r.f for r in df.select(P.split_fields("v", upto=1).alias("f")).collect()]
    assert limited[0][:2] == ["a", ""]
    assert df.select(P.field(F.split("v", ","), 9).alias("x")).where("x IS NOT NULL").count() == 0
