"""Nested results: grouping rows into a bag and flattening them back.

Bags are for small, bounded groups (such as the airports of one month);
aggregations never need them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_to_bag(df: DataFrame, keys: list[str], fields: list[str],
                 name: str = "bag", sort: bool = True) -> DataFrame:
    """One row per key holding the list of its rows' ``fields`` as structs,
    sorted by those fields when ``sort``."""
    bag = F.collect_list(F.struct(*fields))
    return df.groupBy(*keys).agg((F.array_sort(bag) if sort else bag).alias(name))


def flatten_bag(df: DataFrame, bag: str, keep: list[str]) -> DataFrame:
    """One row per bag element, its struct fields as columns."""
    return df.select(*keep, F.inline(bag))


def flatten_struct(df: DataFrame, column: str, keep: list[str] | None = None) -> DataFrame:
    """A struct column's fields as top-level columns."""
    return df.select(*(keep or []), f"{column}.*")
