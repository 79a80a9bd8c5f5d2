"""Row-level table steps: renaming, unions, field filters, casts and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.clock import HHMM, arrival_delay
from airtally.functions.parsing import (DECIMAL_PATTERN, STRICT_INT_PATTERN, non_empty,
                                        parse_int, scrub)
from airtally.sinks.text import delimited


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep the mapped columns, renamed (``{old: new}``), in mapping order."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of both inputs by position, duplicates kept."""
    return a.union(b)


def filter_min_fields(df: DataFrame, n: int, column: str = "n_fields") -> DataFrame:
    """Rows with at least n fields."""
    return df.where(F.col(column) >= n)


def filter_non_empty(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where every listed field is neither null nor empty (a space passes)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & non_empty(c)
    return df.where(cond)


def filter_numeric(df: DataFrame, cols: list[str], decimals: bool = True) -> DataFrame:
    """Rows where every listed text field is a whole (or, with ``decimals``,
    decimal) number: no sign other than '-', no padding, no ``NA``."""
    pattern = DECIMAL_PATTERN if decimals else STRICT_INT_PATTERN
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.coalesce(F.col(c).rlike(pattern), F.lit(False))
    return df.where(cond)


def cast_int_fields(df: DataFrame, cols: list[str], profile: str) -> DataFrame:
    """Text fields to integers under a reading profile (invalid becomes null)."""
    return df.withColumns({c: parse_int(F.col(c), profile) for c in cols})


def scrub_fields(df: DataFrame, cols: list[str]) -> DataFrame:
    """Remove commas, semicolons and whitespace from text fields; '' becomes null."""
    return df.withColumns({c: scrub(c) for c in cols})


def with_arrival_delay(df: DataFrame, delay: str = HHMM, name: str = "delay") -> DataFrame:
    """Add the arrival delay (``hhmm`` difference or true ``minutes``)."""
    return df.withColumn(name, arrival_delay("arr_time", "sched_arr_time", delay))


def format_labels(df: DataFrame, cols: list[Column | str], name: str = "label",
                  sep: str = ",", brackets: bool = False) -> DataFrame:
    """Add a text label such as ``1,AA``, ``(ATL,ORD)`` or ``1 ATL``; nulls
    are written as empty text so columns never shift."""
    label = delimited(*cols, sep=sep)
    if brackets:
        label = F.concat(F.lit("("), label, F.lit(")"))
    return df.withColumn(name, label)
