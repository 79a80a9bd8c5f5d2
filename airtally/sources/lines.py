"""Raw on-time CSV lines: reading, header handling and typed parsing.

A line table has ``src_file``, ``byte_offset`` and ``value`` (the line without
its line feed). It comes either from landed Parquet (``flight_lines``) or from
CSV files read as text, where each line's byte offset is computed from the
file's line lengths.

CSV is split positionally at every comma with no quoting, as the source
system writes it; ``spark.read.csv`` fits neither profile (it trims, quotes
and infers), so the reader splits text itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.functions import parsing as P
from airtally.schema import FLIGHT_COLUMNS, HEADER_PREFIX


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as lines: ``src_file``, ``byte_offset``, ``value``."""
    return numbered_text_lines(spark, path).drop("line_no")


def numbered_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of text files, each with its place in its file: ``src_file``,
    ``line_no`` (from 1), ``byte_offset``, ``value``.

    Only a line feed ends a line, so a final carriage return stays in the
    value. A line's byte offset is the UTF-8 size (plus one line feed) of all
    lines before it in its file. Spark reads a large file as several splits,
    so the offset is computed in two levels: a running sum inside each split
    (bounded by ``spark.sql.files.maxPartitionBytes``) plus the total size of
    the earlier splits of the same file, taken from a small per-split table.
    """
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.col("_metadata.file_path").alias("src_file"),
                   F.col("_metadata.file_block_start").alias("_split"),
                   F.monotonically_increasing_id().alias("_pos"),
                   "value")
           .withColumn("_size", F.octet_length("value") + 1))
    in_split = Window.partitionBy("src_file", "_split").orderBy("_pos")
    local = raw.withColumn("_local", F.sum("_size").over(in_split) - F.col("_size"))
    local = local.withColumn("_line", F.row_number().over(in_split))
    splits = raw.groupBy("src_file", "_split").agg(F.sum("_size").alias("_bytes"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("src_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("src_file", "_split",
                           F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_base"),
                           F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_first"))
    return (local.join(splits, ["src_file", "_split"])
            .select("src_file", (F.col("_first") + F.col("_line")).alias("line_no"),
                    (F.col("_base") + F.col("_local")).cast("bigint").alias("byte_offset"),
                    "value"))


def without_headers(lines: DataFrame) -> DataFrame:
    """Drop header lines (those starting 'Year,Month,')."""
    return lines.where(~F.col("value").startswith(HEADER_PREFIX))


def with_fields(lines: DataFrame, keep: list[str] | None = None,
                upto: int | None = None) -> DataFrame:
    """Project the split fields (0..``upto``, default all) and the field
    count of each line. ``keep`` lists input columns to carry along."""
    keep = keep or []
    return lines.select(*keep, P.split_fields("value", upto).alias("fields"),
                        P.field_count("value").alias("n_fields"))


def parse_columns(fields: str = "fields", profile: str = P.STRICT,
                  names: list[str] | None = None) -> list:
    """Typed columns for fields of a split line, by name, in source order."""
    wanted = set(names) if names is not None else None
    out = []
    for i, (name, kind) in enumerate(FLIGHT_COLUMNS):
        if wanted is not None and name not in wanted:
            continue
        raw = P.field(fields, i)
        value = P.parse_int(raw, profile) if kind == "int" else P.text(raw)
        out.append(value.alias(name))
    return out


def parse_lines(lines: DataFrame, profile: str = P.STRICT,
                names: list[str] | None = None, keep: list[str] | None = None,
                skip_header: bool = True) -> DataFrame:
    """Typed records of raw lines under a profile, with ``n_fields``.

    ``names`` limits the parsed columns (all 29 by default) so a query parses
    only what it reads; ``keep`` carries input columns such as ``src_file``.
    """
    P.check_profile(profile)
    if skip_header:
        lines = without_headers(lines)
    wanted = [i for i, (name, _) in enumerate(FLIGHT_COLUMNS)
              if names is None or name in names]
    split = with_fields(lines, keep, upto=max(wanted) if names is not None else None)
    return split.select(*(keep or []), *parse_columns("fields", profile, names),
                        "n_fields")


def read_flights(spark: SparkSession, path: str, profile: str = P.STRICT,
                 header: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Typed on-time records (29 columns and ``n_fields``) from CSV files, in one plain scan.

    The schema is positional and explicit; nothing is inferred. Only a line feed
    ends a line. With ``header=True`` header lines are dropped; with ``header=False`` they are
    read as data (and fail every strict integer test). ``keep`` names partition
    columns of the folder to carry along, such as ``src_file``.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return parse_lines(lines, profile, keep=keep, skip_header=header)
