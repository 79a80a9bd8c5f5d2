"""Delivering a job's result: write it, and hand back what was delivered."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from airtally.session import fresh_dir


def deliver_small(spark: SparkSession, result: DataFrame,
                  writer: Callable[[DataFrame, str], None], label: str) -> DataFrame:
    """For an aggregated result (bounded by keys, not by input rows): keep it
    (memory, spilling to disk), write it with ``writer`` to a new folder in the
    shared checkpoint folder, and return the kept result."""
    kept = result.persist(StorageLevel.MEMORY_AND_DISK)
    writer(kept, fresh_dir(spark, label))
    return kept


def deliver_table(spark: SparkSession, result: DataFrame, label: str) -> DataFrame:
    """For a result as large as its input: write it as a Parquet table to a
    new folder in the shared checkpoint folder and return the written table."""
    path = fresh_dir(spark, label)
    result.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
