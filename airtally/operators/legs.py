"""Airport legs: one flight seen as an arrival at ``dest`` and a departure
from ``origin``, in one pass over the input (``stack``), so the inbound and
outbound views share a single scan instead of a union of two scans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INBOUND = "inbound"
OUTBOUND = "outbound"
TOTAL = "total"


def airport_legs(df: DataFrame, keep: list[str], origin: str = "origin",
                 dest: str = "dest") -> DataFrame:
    """Two rows per input row: (direction 'inbound', airport = dest) and
    (direction 'outbound', airport = origin), carrying the ``keep`` columns."""
    return df.selectExpr(
        *[f"`{c}`" for c in keep],
        f"stack(2, '{INBOUND}', `{dest}`, '{OUTBOUND}', `{origin}`) AS (direction, airport)")


def direction_counts(legs: DataFrame, keys: list[str], valid: Column,
                     counted: Column | None = None) -> DataFrame:
    """Per key: inbound, outbound and total leg counts, one shuffle.

    ``valid`` decides whether a leg exists; ``counted`` (default: every valid
    leg) decides whether it adds to the count.
    """
    # Validity is folded into the counts (keys with no valid leg dropped)
    # rather than filtered first, so a line is parsed once (see valid_count).
    x = F.when(valid, counted if counted is not None else F.lit(1))
    is_in = F.col("direction") == INBOUND
    return (legs.groupBy(*keys).agg(
        F.count(F.when(is_in, x)).alias(INBOUND),
        F.count(F.when(~is_in, x)).alias(OUTBOUND),
        F.count(x).alias(TOTAL)).where(F.col(TOTAL) > 0))
