"""Bounded-memory summaries: Misra-Gries heavy hitters.

Each partition keeps at most ``k`` counters while it streams its Arrow
batches (a batch is counted with pandas, merged into the counters, and the
counters are cut back to ``k`` by subtracting the (k+1)-th largest count).
The per-partition summaries are then added up by key. Every estimate is an
undercount by at most N / (k + 1), N the number of rows summarised, and any
key with more than N / (k + 1) rows keeps a counter.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _prune(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def misra_gries(df: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Per-key count estimates (``est``) plus the number of rows summarised
    (``rows``, on one extra row per partition whose ``is_total`` is true)."""
    key_fields = [df.schema[c] for c in keys]
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in key_fields]
                          + [T.StructField("est", T.LongType()),
                             T.StructField("is_total", T.BooleanType())])

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            if pdf.empty:
                continue
            rows += len(pdf)
            batch = pdf.groupby(keys, dropna=False).size()
            counters = batch if counters.empty else counters.add(batch, fill_value=0)
            counters = _prune(counters.astype("int64"), k)
        out = counters.rename("est").reset_index() if not counters.empty else \
            pd.DataFrame({**{c: pd.Series(dtype="object") for c in keys},
                          "est": pd.Series(dtype="int64")})
        out["is_total"] = False
        total = pd.DataFrame({**{c: [None] for c in keys}, "est": [rows], "is_total": [True]})
        yield pd.concat([out, total], ignore_index=True)

    return df.select(*keys).mapInPandas(summarize, schema)


def heavy_hitters(df: DataFrame, keys: list[str], min_share: float, k: int) -> tuple[DataFrame, int]:
    """Keys whose estimated count is at least ``min_share`` of all rows, with
    their estimates, and the row count. One pass over ``df``."""
    summary = misra_gries(df, keys, k).cache()
    n = summary.where("is_total").agg(F.sum("est")).first()[0] or 0
    est = (summary.where(~F.col("is_total")).groupBy(*keys)
           .agg(F.sum("est").cast("bigint").alias("est")))
    return est.where(F.col("est") >= F.lit(min_share * n)), n
