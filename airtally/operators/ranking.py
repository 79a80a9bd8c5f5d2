"""Top-k per group and global top-k.

Per-group top-k is ``row_number`` over a window filtered to ``<= k``; Spark
plans it with a partial ``WindowGroupLimit`` before the shuffle, so only k
rows per group and input partition travel. The global top-k sorts inside
each partition, keeps k, and merges (``TakeOrderedAndProject``): nothing
global moves except k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """At most k rows per group in ``order``, numbered 1..k without gaps."""
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` over the whole input, numbered 1..k.

    The ranking window runs after the limit, over at most k rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def sort_by_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Ascending total order on several columns (a range-partitioned sort)."""
    return df.orderBy(*keys)


def top_by_value(df: DataFrame, by: str, k: int, tiebreak: list[str] | None = None,
                 rank_col: str = "rank") -> DataFrame:
    """The k rows with the largest ``by``, ties broken by ``tiebreak``
    ascending, numbered 1..k."""
    order = [F.desc(by)] + [F.asc(c) for c in (tiebreak or [])]
    return top_k(df, order, k, rank_col)
