"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.session import fresh_dir

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and
    continue from the written table: later steps neither recompute it nor
    depend on the executors that made it."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def fold(doc_id: Column, parts: int) -> Column:
    """The part (0 to ``parts`` - 1) a document belongs to: CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def ranked(df: DataFrame, keys: list[str], order: list[str], name: str,
           bins: int = 4096) -> DataFrame:
    """``df`` with ``name``: the row's position from 0 within its ``keys`` group
    in a seeded random order given by the unsigned hash column ``_pick``, ties by ``order``.

    A group may hold any share of the rows. It is cut into ``bins`` hash
    ranges; each range is numbered alone and offset by the sizes of the ranges
    before it, so no task sorts a whole group.
    """
    from pyspark.sql import Window

    binned = df.withColumn("_bin", F.shiftrightunsigned("_pick", 64 - (bins - 1).bit_length()))
    sizes = binned.groupBy(*keys, "_bin").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*(F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)),
                          F.col("_bin").alias("_b"),
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    same = F.col("_bin") == F.col("_b")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    within = Window.partitionBy(*keys, "_bin").orderBy("_pick", *order)
    return (binned.withColumn("_row", F.row_number().over(within))
            .join(starts, same)
            .withColumn(name, F.col("_start") + F.col("_row") - 1)
            .drop("_bin", "_b", "_start", "_row", *(f"_k{i}" for i in range(len(keys)))))
