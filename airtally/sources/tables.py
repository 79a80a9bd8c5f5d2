"""Loading the landed tables of a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("flights", "flight_lines", "airports", "carriers", "planes", "documents")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
