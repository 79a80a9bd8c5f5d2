"""Current versions of records identified by a natural key.

The current row of a key is the one with the greatest ``loaded_at``, then the
greatest ``src_file``; remaining ties are broken by the whole row, so the
choice is deterministic. The reduction is a ``max`` over a struct, an
ordinary aggregate with a map-side partial step: a key repeated millions of
times costs one partial row per input partition, and merging in any order or
twice gives the same answer (max is associative, commutative, idempotent).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.schema import NATURAL_KEY


def key_complete(keys: list[str] = NATURAL_KEY) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def latest_per_key(df: DataFrame, keys: list[str] = NATURAL_KEY,
                   order: list[str] = ("loaded_at", "src_file")) -> DataFrame:
    """One row per complete key: the row that is greatest in ``order``.

    Rows with a null key part are left out. Output columns keep input order.
    """
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    reduced = df.where(key_complete(keys)).groupBy(*keys).agg(best)
    return reduced.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c)
                            for c in df.columns])
