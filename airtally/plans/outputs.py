"""Writing results as text for downstream tools, and reading them back.

Each job writes to a new folder (an existing folder is refused) inside the
session's shared checkpoint folder, then returns what was written as read
back from the files, so the round trip itself is what the job delivers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.plans.traffic import (MONTHLY_ARRIVALS_SQL, ROUTE_COUNTS_SQL,
                                    arrivals_line, monthly_arrivals, route_counts,
                                    route_line)
from airtally.session import fresh_dir
from airtally.sinks.delivery import deliver_table
from airtally.sinks.text import read_lines, tuple_text, write_lines, write_sorted_shards
from airtally.sources.lines import numbered_text_lines
from airtally.sources.tables import read_table

DEFAULT_SHARDS = 8


def write_delimited_results(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Strict route counts as ``(origin,dest),flights`` lines, read back."""
    write_lines(route_line(route_counts(lines)), path)
    return read_lines(spark, path).select("line")


def parse_route_lines(written: DataFrame) -> DataFrame:
    """Route lines back into ``origin, dest, flights`` (empty text is null)."""
    m = r"(?s)\A\((.*),(.*)\),([0-9]+)\z"
    return written.select(
        F.nullif(F.regexp_extract("line", m, 1), F.lit("")).alias("origin"),
        F.nullif(F.regexp_extract("line", m, 2), F.lit("")).alias("dest"),
        F.regexp_extract("line", m, 3).cast("bigint").alias("flights"))


def write_key_value_results(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Monthly arrivals as ``month dest<TAB>flights`` lines, read back."""
    write_lines(arrivals_line(monthly_arrivals(lines)), path)
    return read_lines(spark, path).select("line")


def write_sorted_route_shards(spark: SparkSession, lines: DataFrame, path: str,
                              n: int = DEFAULT_SHARDS) -> DataFrame:
    """Strict route counts split into n files by origin (one file per shard
    folder), each sorted by (origin, dest), returned per written line with
    its file index (files in path order) and line number.

    The file list has at most n entries, so numbering files is a window over
    that small table; a line's number is its place in its file.
    """
    # Dealing origins to files and writing the rows both read the counts.
    routes = deliver_table(spark, route_counts(lines), "route-counts")
    line = F.concat(tuple_text("origin", "dest"), F.lit("\t"), F.col("flights").cast("string"))
    write_sorted_shards(routes, path, ["origin", "dest"], n, line, shard_by=["origin"])
    written = numbered_text_lines(spark, path)
    m = r"(?s)\A\((.*),(.*)\)\t([0-9]+)\z"
    parsed = written.select(
        "src_file", F.col("line_no").cast("int"),
        F.nullif(F.regexp_extract("value", m, 1), F.lit("")).alias("origin"),
        F.nullif(F.regexp_extract("value", m, 2), F.lit("")).alias("dest"),
        F.regexp_extract("value", m, 3).cast("bigint").alias("flights"))
    files = written.select("src_file").distinct()
    files = files.select("src_file", (F.row_number().over(Window.orderBy("src_file")) - 1)
                         .cast("int").alias("file_index"))
    return (parsed.join(F.broadcast(files), "src_file")
            .select("file_index", "line_no", "origin", "dest", "flights"))


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "flight_lines")


def write_delimited_results_job(spark, data_dir):
    return write_delimited_results(spark, _lines(spark, data_dir), fresh_dir(spark, "routes-csv"))


def write_key_value_results_job(spark, data_dir):
    return write_key_value_results(spark, _lines(spark, data_dir), fresh_dir(spark, "arrivals-kv"))


def write_sorted_route_shards_job(spark, data_dir):
    return write_sorted_route_shards(spark, _lines(spark, data_dir), fresh_dir(spark, "route-shards"))


# --- reference SQL (DuckDB, over the flight_lines view) --------------------

WRITE_DELIMITED_RESULTS_SQL = f"""
SELECT '(' || coalesce(origin, '') || ',' || coalesce(dest, '') || '),' || CAST(flights AS VARCHAR) AS line
FROM ({ROUTE_COUNTS_SQL})"""

WRITE_KEY_VALUE_RESULTS_SQL = f"""
SELECT CAST(month AS VARCHAR) || ' ' || dest || chr(9) || CAST(flights AS VARCHAR) AS line
FROM ({MONTHLY_ARRIVALS_SQL})"""
