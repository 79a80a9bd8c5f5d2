"""Counting aggregates. All of them combine map-side (partial aggregation),
so a hot key costs one partial row per input partition, not one per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by_keys(df: DataFrame, keys: list[str], name: str = "flights") -> DataFrame:
    """Rows per single or composite key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_non_null_by_keys(df: DataFrame, keys: list[str], counted: str,
                           name: str = "flights") -> DataFrame:
    """Rows per key whose ``counted`` column is not null; a group can count 0."""
    return df.groupBy(*keys).agg(F.count(counted).alias(name))


def sum_by_keys(df: DataFrame, keys: list[str], column: str,
                name: str | None = None) -> DataFrame:
    """Sum of an earlier count per key."""
    return df.groupBy(*keys).agg(F.sum(column).alias(name or column))


def conditional_count(df: DataFrame, keys: list[str], cond: Column,
                      counted: Column | None = None, total: str = "total",
                      matched: str = "delayed") -> DataFrame:
    """Per key: rows counted, and those of them meeting ``cond``.

    ``counted`` decides which rows count at all (non-null), defaulting to all
    rows; a group with no match stays with 0.
    """
    x = counted if counted is not None else F.lit(1)
    return df.groupBy(*keys).agg(
        F.count(x).alias(total),
        F.count(F.when(cond, x)).alias(matched))


def with_ratio(df: DataFrame, num: str, den: str, name: str = "ratio") -> DataFrame:
    """Floating quotient of two counts; null for a zero divisor."""
    return df.withColumn(name, F.try_divide(F.col(num).cast("double"), F.col(den)))


def with_log10(df: DataFrame, column: str, name: str = "popularity") -> DataFrame:
    """Base-10 logarithm of a count; null for zero."""
    return df.withColumn(name, F.log10(F.nullif(F.col(column), F.lit(0))))


def valid_count(df: DataFrame, keys: list[str], valid: Column,
                name: str = "flights") -> DataFrame:
    """Rows per key among those where ``valid`` holds; keys with none are dropped.

    Validation is folded into the aggregate instead of a filter before it. A
    filter on parsed fields would be pushed down to the raw lines and re-parse
    each line once per checked field; here each line is parsed once, in the
    projection feeding the map-side partial aggregate.
    """
    return (df.groupBy(*keys).agg(F.count(F.when(valid, F.lit(1))).alias(name))
            .where(F.col(name) > 0))
