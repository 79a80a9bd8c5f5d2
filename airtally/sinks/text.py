"""Text sinks: delimited lines, key-tab-value lines and hash-sharded sorted files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_of(c: Column | str) -> Column:
    """A value as text, null written as nothing."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def delimited(*cols: Column | str, sep: str = ",") -> Column:
    """Values joined by ``sep``, nulls as empty text (no shifting of columns)."""
    return F.concat_ws(sep, *[text_of(c) for c in cols])


def tuple_text(*cols: Column | str) -> Column:
    """A tuple written in parentheses, such as ``(ATL,ORD)``."""
    return F.concat(F.lit("("), delimited(*cols), F.lit(")"))


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row; refuses an existing folder."""
    lines.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)


def write_delimited(df: DataFrame, path: str, cols: list[Column | str] | None = None,
                    sep: str = ",") -> None:
    """Header-less delimited text: no quoting, padding kept, null as empty."""
    cols = cols if cols is not None else df.columns
    write_lines(df.select(delimited(*cols, sep=sep).alias("line")), path)


def key_value_line(key: Column, value: Column) -> Column:
    """``key``, a tab, then ``value``."""
    return F.concat(text_of(key), F.lit("\t"), text_of(value))


def write_key_value(df: DataFrame, path: str, key: Column, value: Column) -> None:
    """Key, tab, value text lines."""
    write_lines(df.select(key_value_line(key, value).alias("line")), path)


# Shard keys are numbered within this many hash groups at once.
NUMBERING_GROUPS = 1024


def write_sorted_shards(df: DataFrame, path: str, keys: list[str], n: int,
                        line: Column, shard_by: list[str] | None = None) -> None:
    """Split rows into n shards by ``shard_by`` (default: ``keys``), one text
    file per shard in folder ``shard=<i>`` (i zero-padded), each sorted by ``keys``.

    All rows of one shard key share a file. The distinct keys are numbered
    (within hash groups, each offset by the sizes of the groups before it) and
    dealt round-robin, so n files are written whenever there are n keys or more.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    shard_by = shard_by or keys
    width = len(str(n - 1))
    grouped = df.select(*shard_by).distinct().withColumn("_g", F.pmod(F.xxhash64(*shard_by), F.lit(NUMBERING_GROUPS)))
    before = Window.orderBy("_g").rowsBetween(Window.unboundedPreceding, -1)
    starts = grouped.groupBy("_g").agg(F.count(F.lit(1)).alias("_n")).select(
        "_g", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_g").orderBy(*shard_by)) - 1
    dealt = grouped.withColumn("_place", place).join(F.broadcast(starts), "_g").select(
        *[F.col(c).alias(f"_k{j}") for j, c in enumerate(shard_by)], ((F.col("_start") + F.col("_place")) % n).alias("_i"))
    same = [F.col(c).eqNullSafe(F.col(f"_k{j}")) for j, c in enumerate(shard_by)]
    (df.join(dealt, same).withColumn("shard", F.lpad(F.col("_i").cast("string"), width, "0"))
     .repartition(n, "shard")
     .sortWithinPartitions("shard", *keys)
     .select("shard", line.alias("value"))
     .write.mode("errorifexists").partitionBy("shard").text(path))


def read_lines(spark, path: str) -> DataFrame:
    """Lines of a written text folder (shard folders included), with the
    path of the file each came from."""
    return (spark.read.text(path, lineSep="\n")
            .select(F.col("value").alias("line"),
                    F.col("_metadata.file_path").alias("file_name")))
