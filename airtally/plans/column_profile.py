"""A profile of every column of a table, for a look at its data before reports rely on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airtally.schema import RECORD_COLUMN_NAMES
from airtally.sources.tables import read_table


def _entry(field: T.StructField) -> Column:
    """The column's name and its value: as a number to order by (null where the text orders it) and as text to show."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
        # Times without a zone are ordered by their text: a detour by way of the session's zone would shift some.
        number = F.unix_micros(value) if isinstance(field.dataType, T.TimestampType) else F.lit(None).cast("long")
        shown = value.cast("string")
        text = F.rpad(F.when(shown.contains("."), shown).otherwise(F.concat(shown, F.lit("."))), 26, "0")
    elif isinstance(field.dataType, T.IntegralType):
        number, text = value.cast("long"), value.cast("string")
    elif isinstance(field.dataType, T.StringType):
        number, text = F.lit(None).cast("long"), value
    else:
        raise TypeError(f"column {field.name}: {field.dataType.simpleString()} is not a whole number, text or time")
    return F.struct(F.lit(field.name).alias("column"), number.alias("number"), text.alias("text"))


def column_profile(table: DataFrame) -> DataFrame:
    """One row per column: ``nulls``, ``blanks`` (texts of spaces or nothing), ``distinct_values``,
    ``smallest`` and ``largest``, and the ``commonest`` value (of equals the smallest) with its rows.

    Repeated rows count. Whole numbers and times compare by value, texts by their bytes. An empty
    table gives a row per column, too. All columns are counted in one pass, each value once per
    partition before anything moves.
    """
    counted = (table.select(F.inline(F.array(*map(_entry, table.schema.fields))))
               .groupBy("column", "number", "text").agg(F.count("*").alias("n")))
    names = F.explode(F.array(*map(F.lit, table.columns))).alias("column")
    every = table.sparkSession.range(1).select(names, F.lit(None).cast("long").alias("number"), F.lit(None).cast("string").alias("text"), F.lit(0).cast("long").alias("n"))
    present = F.col("text").isNotNull()
    value = F.when(present, F.struct("number", "text"))
    blank = present & F.col("number").isNull() & (F.rtrim("text") == "")
    out = counted.union(every).groupBy("column").agg(
        F.sum(F.when(present, 0).otherwise(F.col("n"))).alias("nulls"), F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blanks"),
        F.count("text").alias("distinct_values"), F.min(value).alias("least"), F.max(value).alias("most"),
        F.min(F.when(present, F.struct((-F.col("n")).alias("less"), "number", "text"))).alias("top"))
    return out.select("column", "nulls", "blanks", "distinct_values", F.col("least.text").alias("smallest"), F.col("most.text").alias("largest"),
                      F.col("top.text").alias("commonest"), F.coalesce(-F.col("top.less"), F.lit(0)).alias("commonest_rows"))


def flights_column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_profile(read_table(spark, data_dir, "flights"))


# --- reference SQL (DuckDB) ------------------------------------------------------

def _column_sql(name: str) -> str:
    shown = f"strftime({name}, '%Y-%m-%d %H:%M:%S.%f')" if name == "loaded_at" else f"CAST({name} AS VARCHAR)"
    counts = f"(SELECT {name} AS v, {shown} AS shown, count(*) AS n FROM flights WHERE {name} IS NOT NULL GROUP BY ALL)"
    blank = f"rtrim({name}, ' ') = ''" if name in ("carrier", "tail_num", "origin", "dest", "cancelled", "cancel_code", "src_file") else "false"
    return f"""
SELECT '{name}' AS "column", (SELECT count(*) FROM flights WHERE {name} IS NULL) AS nulls, (SELECT count(*) FROM flights WHERE {blank}) AS blanks,
       count(*) AS distinct_values, arg_min(shown, v) AS smallest, arg_max(shown, v) AS largest,
       (SELECT shown FROM {counts} ORDER BY n DESC, v LIMIT 1) AS commonest, coalesce(max(n), 0) AS commonest_rows
FROM {counts}"""


FLIGHTS_COLUMN_PROFILE_SQL = " UNION ALL ".join(map(_column_sql, RECORD_COLUMN_NAMES))
