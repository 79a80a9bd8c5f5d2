"""The route network: airports as nodes, flights as weighted directed edges.

An edge a->b carries the number of flights from a to b with both codes
non-empty and different (repeats included). Graph algorithms run as
iterative DataFrame jobs (``airtally.operators.graph``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.parsing import non_empty
from airtally.operators import graph
from airtally.sources.tables import read_table


def route_edges(flights: DataFrame) -> DataFrame:
    """``src, dst, w``: flights per directed pair of distinct airports."""
    return (flights.where(non_empty("origin") & non_empty("dest")
                          & (F.col("origin") != F.col("dest")))
            .groupBy(F.col("origin").alias("src"), F.col("dest").alias("dst"))
            .agg(F.count(F.lit(1)).alias("w")))


def _degrees(edges: DataFrame) -> DataFrame:
    out_w = edges.groupBy(F.col("src").alias("airport")).agg(F.sum("w").alias("out_flights"))
    in_w = edges.groupBy(F.col("dst").alias("airport")).agg(F.sum("w").alias("in_flights"))
    return out_w.join(in_w, "airport", "full").select(
        "airport", F.coalesce("out_flights", F.lit(0)).cast("bigint").alias("out_flights"),
        F.coalesce("in_flights", F.lit(0)).cast("bigint").alias("in_flights"))


def airport_pagerank(flights: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of each airport in the weighted route graph, with its
    outgoing and incoming flight counts."""
    edges = route_edges(flights).cache()
    ranks = graph.pagerank(edges, damping=damping)
    return ranks.join(_degrees(edges), "airport").select(
        "airport", "pagerank", "out_flights", "in_flights")


def airport_connected_components(flights: DataFrame) -> DataFrame:
    """Each airport's connected part of the network, ignoring direction,
    named by its smallest code, with the part's size."""
    labels = graph.connected_components(route_edges(flights).cache())
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("int").alias("component_size"))
    return labels.join(sizes, "component").select("airport", "component", "component_size")


def busiest_departure_airport(edges: DataFrame) -> DataFrame:
    """One row: the airport with most outgoing flights, ties to the smallest code."""
    out_w = edges.groupBy(F.col("src").alias("airport")).agg(F.sum("w").alias("_out"))
    return out_w.orderBy(F.desc("_out"), F.asc("airport")).limit(1).select("airport")


def hub_hop_distance(flights: DataFrame) -> DataFrame:
    """Fewest legs from the busiest departure airport to every reachable airport."""
    edges = route_edges(flights).cache()
    source = busiest_departure_airport(edges).cache()
    return graph.bfs_hops(edges, source).select("airport", F.col("hops").cast("int"), "source")


def airport_pagerank_job(spark, data_dir):
    return airport_pagerank(read_table(spark, data_dir, "flights"))


def airport_connected_components_job(spark, data_dir):
    return airport_connected_components(read_table(spark, data_dir, "flights"))


def hub_hop_distance_job(spark, data_dir):
    return hub_hop_distance(read_table(spark, data_dir, "flights"))


# --- reference SQL (DuckDB) ------------------------------------------------------

_EDGES_SQL = """
edges AS (
  SELECT origin AS src, dest AS dst, count(*) AS w FROM flights
  WHERE origin IS NOT NULL AND origin <> '' AND dest IS NOT NULL AND dest <> '' AND origin <> dest
  GROUP BY ALL
)"""

AIRPORT_CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE {_EDGES_SQL},
und AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
reach(a, b) AS (
  SELECT a, a FROM und
  UNION
  SELECT r.a, u.b FROM reach r JOIN und u ON u.a = r.b
), comp AS (SELECT a AS airport, min(b) AS component FROM reach GROUP BY a)
SELECT airport, component, CAST(count(*) OVER (PARTITION BY component) AS INTEGER) AS component_size
FROM comp"""

HUB_HOP_DISTANCE_SQL = f"""
WITH RECURSIVE {_EDGES_SQL},
source AS (
  SELECT src AS airport FROM edges GROUP BY src ORDER BY sum(w) DESC, src LIMIT 1
), n AS (SELECT count(*) AS n FROM (SELECT src FROM edges UNION SELECT dst FROM edges)),
walk(airport, hops) AS (
  SELECT airport, 0 FROM source
  UNION
  SELECT e.dst, w.hops + 1 FROM walk w JOIN edges e ON e.src = w.airport WHERE w.hops < (SELECT n FROM n)
)
SELECT airport, CAST(min(hops) AS INTEGER) AS hops, (SELECT airport FROM source) AS source
FROM walk GROUP BY airport"""
