"""Exact medians without collecting a group's values.

Spark's exact ``percentile`` buffers every value of a group in one task, so a
route carrying a third of all flights would land whole in one executor. The
median here is read off a value histogram instead: rows are first counted per
(group, value), which combines map-side, and a running count over the
histogram (one row per distinct value, bounded by the value domain) finds the
middle positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, keys: list[str], value: str,
                 name: str = "median") -> DataFrame:
    """Per group, the middle of the sorted non-null values (mean of the two
    middle ones for an even count); groups with no value are absent."""
    hist = (df.where(F.col(value).isNotNull()).groupBy(*keys, value)
            .agg(F.count(F.lit(1)).alias("_c")))
    w = Window.partitionBy(*keys).orderBy(value)
    cum = hist.select(*keys, value,
                      F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
                      F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    return cum.groupBy(*keys).agg(
        ((F.min(F.when(F.col("_cum") >= lo, F.col(value))).cast("double")
          + F.min(F.when(F.col("_cum") >= hi, F.col(value))).cast("double")) / 2).alias(name))


def histogram_median(value: str, name: str = "median") -> Column:
    """Aggregate expression for the median of ``value`` over the rows of a
    histogram prepared by ``with_running_counts``; use it in
    ``groupBy(keys).agg(...)`` on that table."""
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    return ((F.min(F.when(F.col("_cum") >= lo, F.col(value))).cast("double")
             + F.min(F.when(F.col("_cum") >= hi, F.col(value))).cast("double")) / 2).alias(name)


def with_running_counts(hist: DataFrame, keys: list[str], value: str, count: str) -> DataFrame:
    """Add ``_cum`` (rows with a non-null value up to this one, in value
    order) and ``_n`` (rows with a non-null value in the group)."""
    present = F.when(F.col(value).isNotNull(), F.col(count)).otherwise(F.lit(0))
    w = Window.partitionBy(*keys).orderBy(value)
    return hist.select("*",
                       F.sum(present).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
                       F.sum(present).over(Window.partitionBy(*keys)).alias("_n"))
