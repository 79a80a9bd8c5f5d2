"""Approximate aggregates with stated error bounds.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``) at 1%
  relative standard deviation: a fixed-size sketch per group, merged
  map-side, so a hot carrier costs no more memory than a cold one.
* Quantiles use Spark's Greenwald-Khanna style ``percentile_approx`` with
  accuracy 10,000: each returned value is an actual input value whose rank is
  within 0.01% of the row count of the exact rank.
* Heavy-hitter routes use per-partition Misra-Gries summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.parsing import non_empty
from airtally.operators.sketches import heavy_hitters
from airtally.sources.tables import read_table

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
# Tail numbers that stand for an unknown aircraft.
UNKNOWN_TAILS = ["0", "UNKNOW"]


def distinct_tails_per_carrier_approx(flights: DataFrame) -> DataFrame:
    """Estimated distinct aircraft per (year, carrier)."""
    base = flights.where(F.col("year").isNotNull() & F.col("carrier").isNotNull()
                         & non_empty("tail_num") & ~F.col("tail_num").isin(*UNKNOWN_TAILS))
    return base.groupBy("year", "carrier").agg(
        F.approx_count_distinct("tail_num", DISTINCT_RSD).alias("tails"))


def distinct_routes_per_month_approx(flights: DataFrame) -> DataFrame:
    """Estimated distinct directed routes per (year, month)."""
    base = flights.where(F.col("year").isNotNull() & F.col("month").isNotNull()
                         & non_empty("origin") & non_empty("dest"))
    return base.groupBy("year", "month").agg(
        F.approx_count_distinct(F.struct("origin", "dest"), DISTINCT_RSD).alias("routes"))


def arr_delay_quantiles_approx(flights: DataFrame) -> DataFrame:
    """Exact flown count and approximate 50th, 90th and 99th percentile of
    arrival delay per carrier."""
    base = flights.where(F.col("carrier").isNotNull() & F.col("arr_delay").isNotNull())
    agg = base.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("flown"),
        F.percentile_approx("arr_delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"))
    return agg.select("carrier", "flown", *[F.col("_q")[i].cast("int").alias(name)
                                            for i, name in enumerate(["p50", "p90", "p99"])])


# Report threshold and counter budget: estimates undercount by at most
# N / (k + 1) = 0.0005 N, so reporting at 0.0045 N keeps every route at or
# above 0.5% and no route below 0.4%.
HEAVY_SHARE = 0.0045
HEAVY_COUNTERS = 1999


def heavy_hitter_routes_approx(flights: DataFrame) -> DataFrame:
    """Routes carrying at least 0.5% of all flights, from one pass of
    bounded-memory summaries."""
    base = flights.where(non_empty("origin") & non_empty("dest")).select("origin", "dest")
    routes, _ = heavy_hitters(base, ["origin", "dest"], HEAVY_SHARE, HEAVY_COUNTERS)
    return routes.select("origin", "dest", F.col("est").alias("est_flights"))


def _flights(spark, data_dir):
    return read_table(spark, data_dir, "flights")


def distinct_tails_per_carrier_approx_job(spark, data_dir):
    return distinct_tails_per_carrier_approx(_flights(spark, data_dir))


def distinct_routes_per_month_approx_job(spark, data_dir):
    return distinct_routes_per_month_approx(_flights(spark, data_dir))


def arr_delay_quantiles_approx_job(spark, data_dir):
    return arr_delay_quantiles_approx(_flights(spark, data_dir))


def heavy_hitter_routes_approx_job(spark, data_dir):
    return heavy_hitter_routes_approx(_flights(spark, data_dir))
