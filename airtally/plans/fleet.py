"""Aircraft-level analyses: utilisation, delay by age, rotation breaks and
same-carrier connections.

Aircraft are matched to the register (``planes``) by exact ``tail_num``. The
register grows with the fleet, so it is broadcast only after a size check;
per-aircraft aggregates are computed before the join so only one row per
(aircraft, period) meets it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.calendar import flight_date
from airtally.functions.clock import clock_minutes
from airtally.functions.parsing import cancelled_flag, non_empty
from airtally.operators.lookup import sized_broadcast
from airtally.operators.versions import latest_per_key
from airtally.plans.records import UPSERT_CURRENT_FLIGHTS_SQL
from airtally.schema import NATURAL_KEY
from airtally.sinks.delivery import deliver_table
from airtally.sources.tables import read_table

LATE = 15


def _registered(planes: DataFrame, *cols: str) -> DataFrame:
    return sized_broadcast(planes.select("tail_num", *cols))


def fleet_utilization_by_month(flights: DataFrame, planes: DataFrame) -> DataFrame:
    """Per registered aircraft and (year, month): legs, flown legs, block
    minutes and distinct airports touched, with manufacturer and build year."""
    base = flights.where(F.col("tail_num").isNotNull() & F.col("year").isNotNull()
                         & F.col("month").between(1, 12))
    legs = base.selectExpr(
        "tail_num", "year", "month",
        "stack(2, origin, elapsed_min, true, dest, CAST(NULL AS INT), false) "
        "AS (airport, elapsed, first)")
    first = F.col("first")
    usage = legs.groupBy("tail_num", "year", "month").agg(
        F.count(F.when(first, 1)).alias("legs"),
        F.count(F.when(first, F.col("elapsed"))).alias("flown_legs"),
        F.coalesce(F.sum(F.when(first, F.col("elapsed"))), F.lit(0)).cast("bigint").alias("block_minutes"),
        F.count_distinct("airport").cast("int").alias("airports"))
    reg = _registered(planes, "manufacturer", "year").select("tail_num", "manufacturer",
                     F.when(F.col("year") > 0, F.col("year")).alias("build_year"))
    return usage.join(reg, "tail_num").select(
        "tail_num", "year", "month", "legs", "flown_legs", "block_minutes", "airports",
        "manufacturer", "build_year")


def delay_by_aircraft_age(flights: DataFrame, planes: DataFrame) -> DataFrame:
    """Late-arrival rate by aircraft age in whole years (flight year minus
    build year), over flown legs of registered aircraft."""
    per = (flights.where(F.col("tail_num").isNotNull() & F.col("year").isNotNull()
                         & F.col("arr_delay").isNotNull())
           .groupBy("tail_num", "year").agg(
               F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("arr_delay") >= LATE, 1)).alias("l"),
               F.sum("arr_delay").alias("s")))
    reg = _registered(planes, F.col("year").alias("built")).where(F.col("built") > 0)
    aged = per.join(reg, "tail_num").withColumn("age", (F.col("year") - F.col("built")).cast("int"))
    out = aged.where(F.col("age") >= 0).groupBy("age").agg(
        F.sum("n").alias("flown"), F.sum("l").alias("late"), F.sum("s").alias("_s"))
    return out.select("age", "flown", "late",
                      (F.col("late") / F.col("flown")).alias("late_rate"),
                      (F.col("_s") / F.col("flown")).alias("mean_arr_delay"))


def current_operated_legs(flights: DataFrame) -> DataFrame:
    """Current versions of flights that operated: not cancelled, a valid
    date, a scheduled departure, and non-empty origin and destination."""
    current = latest_per_key(flights, NATURAL_KEY)
    return (current.where(~F.coalesce(cancelled_flag(), F.lit(False)))
            .withColumn("flight_date", flight_date())
            .where(F.col("flight_date").isNotNull() & F.col("sched_dep_time").isNotNull()
                   & non_empty("origin") & non_empty("dest")))


def aircraft_rotation_breaks(flights: DataFrame, planes: DataFrame) -> DataFrame:
    """Legs of a registered aircraft departing from somewhere other than
    where its previous leg that day arrived."""
    legs = current_operated_legs(flights).join(_registered(planes), "tail_num", "left_semi")
    w = Window.partitionBy("tail_num", "flight_date").orderBy(
        "sched_dep_time", "origin", "dest", "carrier", "flight_num")
    seq = legs.select("tail_num", "flight_date", "origin", "sched_dep_time", "carrier",
                      "flight_num", F.lag("dest").over(w).alias("prev_dest"),
                      F.lag("sched_dep_time").over(w).alias("prev_sched_dep"))
    return seq.where(F.col("prev_dest").isNotNull() & (F.col("prev_dest") != F.col("origin"))).select(
        "tail_num", "flight_date", "prev_dest", "origin", "prev_sched_dep", "sched_dep_time",
        "carrier", "flight_num")


# Connection window, in minutes between a leg's scheduled arrival and the
# next leg's scheduled departure.
MIN_CONNECT = 40
MAX_CONNECT = 180
# Arrivals stand in buckets as long as the window, so a departure looks into two.
_BUCKET = MAX_CONNECT - MIN_CONNECT


def _connecting_legs(flights: DataFrame, *columns: str) -> DataFrame:
    """Operated legs that arrive on their day, with the minutes of their schedule and ``columns``.

    They are written once: arrivals and departures are counted in several ways,
    and each would find the current versions of all records again.
    """
    legs = current_operated_legs(flights).where("sched_arr_time >= sched_dep_time")
    return deliver_table(flights.sparkSession, legs.select(
        "carrier", "flight_date", "origin", "dest", clock_minutes("sched_arr_time").alias("arr_min"),
        clock_minutes("sched_dep_time").alias("dep_min"), *columns), "connecting-legs")


def _meetings(legs: DataFrame, min_connect: int, max_connect: int, arr_other: list[Column], dep_other: list[Column]) -> DataFrame:
    """Pairs of an arriving and a later departing leg per (airport, carrier), counted minute
    by minute: each minute's departures meet the sum of the arrivals in their window."""
    day = ["carrier", "flight_date", "airport", *[f"other{i}" for i in range(len(arr_other))]]
    arr = legs.select("carrier", "flight_date", F.col("dest").alias("airport"), *arr_other, F.col("arr_min").alias("at"),
                      F.lit(1).alias("arrives"), F.lit(0).alias("leaves"))
    dep = legs.select("carrier", "flight_date", F.col("origin").alias("airport"), *dep_other, F.col("dep_min").alias("at"),
                      F.lit(0).alias("arrives"), F.lit(1).alias("leaves"))
    minutes = arr.union(dep).groupBy(*day, "at").agg(F.sum("arrives").alias("arrives"), F.sum("leaves").alias("leaves"))
    before = Window.partitionBy(*day).orderBy("at").rangeBetween(-max_connect, -min_connect)
    return (minutes.withColumn("met", F.sum("arrives").over(before)).where("leaves > 0 and met > 0")
            .groupBy("airport", "carrier").agg(F.sum(F.col("leaves") * F.col("met")).alias("n")))


def connecting_itineraries(flights: DataFrame, min_connect: int = MIN_CONNECT,
                           max_connect: int = MAX_CONNECT) -> DataFrame:
    """Same-carrier, same-day connections per (airport, carrier): arriving
    legs followed by departing legs ``min_connect``..``max_connect`` minutes
    later, and the number of distinct (from, to) markets they link.

    No leg is paired with another. Connections are counted from legs per minute
    of the day, less those that return to where they came from. For the
    markets, an airport's arrivals from (or departures to) another airport are
    one row per day with their minutes.
    """
    legs = _connecting_legs(flights)
    back = _meetings(legs, min_connect, max_connect, [F.col("origin").alias("other0")], [F.col("dest").alias("other0")])
    connections = (_meetings(legs, min_connect, max_connect, [], []).union(back.withColumn("n", -F.col("n")))
                   .groupBy("airport", "carrier").agg(F.sum("n").alias("connections")).where("connections > 0"))
    arrivals = legs.groupBy("carrier", "flight_date", F.col("dest").alias("airport"), F.col("origin").alias("from_airport")).agg(
        F.collect_set("arr_min").alias("arrivals"))
    departures = legs.groupBy("carrier", "flight_date", F.col("origin").alias("airport"), F.col("dest").alias("to_airport")).agg(
        F.collect_set("dep_min").alias("departures"))
    meets = F.exists("arrivals", lambda a: F.exists("departures", lambda d: (d - a).between(min_connect, max_connect)))
    markets = (arrivals.join(departures, ["carrier", "flight_date", "airport"])
               .where((F.col("from_airport") != F.col("to_airport")) & meets)
               .groupBy("airport", "carrier").agg(F.count_distinct("from_airport", "to_airport").alias("distinct_markets")))
    return connections.join(markets, ["airport", "carrier"])


def _outcomes(legs: DataFrame, min_connect: int, max_connect: int, returning: bool) -> DataFrame:
    """Connections per (airport, carrier) and those missed, from legs counted by their scheduled
    and real minute; with ``returning``, only those that lead back to where they came from."""
    day = ["carrier", "flight_date", "airport", *(["other"] if returning else [])]
    arr = (legs.where("arr_delay is not null").withColumns({"airport": F.col("dest"), "other": F.col("origin"), "arrived": F.col("arr_min") + F.col("arr_delay")})
           .groupBy(*day, "arr_min", "arrived").agg(F.count("*").alias("n_arr")).withColumn("bucket", F.floor(F.col("arr_min") / _BUCKET)))
    dep = (legs.where("dep_delay is not null").withColumns({"airport": F.col("origin"), "other": F.col("dest"), "left": F.col("dep_min") + F.col("dep_delay")})
           .groupBy(*day, "dep_min", "left").agg(F.count("*").alias("n_dep")))
    lo, hi = (F.floor((F.col("dep_min") - m) / _BUCKET) for m in (max_connect, min_connect))
    n = F.col("n_arr") * F.col("n_dep")
    return (arr.join(dep.withColumn("bucket", F.explode(F.sequence(lo, hi))), [*day, "bucket"])
            .where((F.col("dep_min") - F.col("arr_min")).between(min_connect, max_connect))
            .groupBy("airport", "carrier").agg(F.sum(n).alias("connections"), F.sum(F.when(F.col("left") < F.col("arrived"), n).otherwise(0)).alias("missed")))


def missed_connections(flights: DataFrame, min_connect: int = MIN_CONNECT, max_connect: int = MAX_CONNECT) -> DataFrame:
    """Of the connections that ``connecting_itineraries`` finds in the schedule, per (airport, carrier)
    those that passengers missed: the second flight really left before the first really arrived.

    Connections without both delays are left out. Of equally recent versions of a flight, the
    greatest in the order of the columns selected here counts.
    """
    legs = _connecting_legs(flights.select(*NATURAL_KEY, "loaded_at", "src_file", "cancelled", "dest", "sched_arr_time", "arr_delay", "dep_delay"),
                            "arr_delay", "dep_delay")
    back = _outcomes(legs, min_connect, max_connect, True).withColumns({"connections": -F.col("connections"), "missed": -F.col("missed")})
    return (_outcomes(legs, min_connect, max_connect, False).union(back).groupBy("airport", "carrier")
            .agg(F.sum("connections").alias("connections"), F.sum("missed").alias("missed")).where("connections > 0")
            .withColumn("missed_share", F.col("missed") / F.col("connections")))


def fleet_utilization_by_month_job(spark, data_dir):
    return fleet_utilization_by_month(read_table(spark, data_dir, "flights"),
                                      read_table(spark, data_dir, "planes"))


def delay_by_aircraft_age_job(spark, data_dir):
    return delay_by_aircraft_age(read_table(spark, data_dir, "flights"),
                                 read_table(spark, data_dir, "planes"))


def aircraft_rotation_breaks_job(spark, data_dir):
    return aircraft_rotation_breaks(read_table(spark, data_dir, "flights"),
                                    read_table(spark, data_dir, "planes"))


def connecting_itineraries_job(spark, data_dir):
    return connecting_itineraries(read_table(spark, data_dir, "flights"))


def missed_connections_job(spark, data_dir):
    return missed_connections(read_table(spark, data_dir, "flights"))


# --- reference SQL (DuckDB) ------------------------------------------------------

FLEET_UTILIZATION_BY_MONTH_SQL = """
WITH base AS (
  SELECT * FROM flights WHERE tail_num IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12
), usage AS (
  SELECT tail_num, year, month, CAST(count(*) AS BIGINT) AS legs, CAST(count(elapsed_min) AS BIGINT) AS flown_legs,
         CAST(coalesce(sum(elapsed_min), 0) AS BIGINT) AS block_minutes
  FROM base GROUP BY ALL
), airports AS (
  SELECT tail_num, year, month, CAST(count(DISTINCT a) AS INTEGER) AS airports FROM (
    SELECT tail_num, year, month, origin AS a FROM base UNION ALL SELECT tail_num, year, month, dest FROM base)
  GROUP BY ALL
)
SELECT u.tail_num, u.year, u.month, legs, flown_legs, block_minutes, airports, p.manufacturer,
       CASE WHEN p.year > 0 THEN p.year END AS build_year
FROM usage u JOIN airports a USING (tail_num, year, month) JOIN planes p ON p.tail_num = u.tail_num"""

DELAY_BY_AIRCRAFT_AGE_SQL = """
SELECT CAST(f.year - p.year AS INTEGER) AS age, CAST(count(*) AS BIGINT) AS flown,
       CAST(count(CASE WHEN f.arr_delay >= 15 THEN 1 END) AS BIGINT) AS late,
       count(CASE WHEN f.arr_delay >= 15 THEN 1 END) / count(*) AS late_rate,
       avg(f.arr_delay) AS mean_arr_delay
FROM flights f JOIN planes p ON p.tail_num = f.tail_num
WHERE p.year IS NOT NULL AND p.year > 0 AND f.year IS NOT NULL AND f.arr_delay IS NOT NULL
  AND f.year - p.year >= 0
GROUP BY 1"""

_OPERATED_SQL = f"""
current AS ({UPSERT_CURRENT_FLIGHTS_SQL}),
operated AS (
  SELECT *, try_strptime(printf('%d-%d-%d', year, month, day), '%Y-%m-%d')::DATE AS flight_date
  FROM current
  WHERE NOT coalesce(TRY_CAST(cancelled AS DOUBLE) = 1, false)
    AND try_strptime(printf('%d-%d-%d', year, month, day), '%Y-%m-%d') IS NOT NULL
    AND sched_dep_time IS NOT NULL AND origin IS NOT NULL AND origin <> ''
    AND dest IS NOT NULL AND dest <> ''
)"""

AIRCRAFT_ROTATION_BREAKS_SQL = f"""
WITH {_OPERATED_SQL}, seq AS (
  SELECT tail_num, flight_date, origin, sched_dep_time, carrier, flight_num,
         lag(dest) OVER w AS prev_dest, lag(sched_dep_time) OVER w AS prev_sched_dep
  FROM operated WHERE tail_num IN (SELECT tail_num FROM planes)
  WINDOW w AS (PARTITION BY tail_num, flight_date ORDER BY sched_dep_time, origin, dest, carrier, flight_num)
)
SELECT tail_num, flight_date, prev_dest, origin, prev_sched_dep, sched_dep_time, carrier, flight_num
FROM seq WHERE prev_dest IS NOT NULL AND prev_dest <> origin"""

CONNECTING_ITINERARIES_SQL = f"""
WITH {_OPERATED_SQL}, legs AS (
  SELECT *, (sched_dep_time // 100) * 60 + sched_dep_time % 100 AS dep_m,
            (sched_arr_time // 100) * 60 + sched_arr_time % 100 AS arr_m
  FROM operated WHERE sched_arr_time IS NOT NULL AND sched_arr_time >= sched_dep_time
)
SELECT a.dest AS airport, a.carrier, CAST(count(*) AS BIGINT) AS connections,
       CAST(count(DISTINCT (a.origin, b.dest)) AS BIGINT) AS distinct_markets
FROM legs a JOIN legs b
  ON a.carrier = b.carrier AND a.flight_date = b.flight_date AND a.dest = b.origin
 AND b.dep_m - a.arr_m BETWEEN 40 AND 180 AND a.origin <> b.dest
GROUP BY 1, 2"""

MISSED_CONNECTIONS_SQL = f"""
WITH current AS (
  SELECT * FROM flights WHERE {' AND '.join(c + ' IS NOT NULL' for c in NATURAL_KEY)}
  QUALIFY row_number() OVER (PARTITION BY {', '.join(NATURAL_KEY)} ORDER BY loaded_at DESC, src_file DESC, cancelled DESC NULLS LAST, dest DESC NULLS LAST,
    sched_arr_time DESC NULLS LAST, arr_delay DESC NULLS LAST, dep_delay DESC NULLS LAST) = 1
), legs AS (
  SELECT *, try_strptime(printf('%d-%d-%d', year, month, day), '%Y-%m-%d')::DATE AS flight_date,
         (sched_dep_time // 100) * 60 + sched_dep_time % 100 AS dep_m, (sched_arr_time // 100) * 60 + sched_arr_time % 100 AS arr_m
  FROM current WHERE coalesce(TRY_CAST(cancelled AS DOUBLE), 0) <> 1 AND trim(origin) <> '' AND trim(dest) <> '' AND sched_arr_time >= sched_dep_time
)
SELECT a.dest AS airport, a.carrier, count(*) AS connections, count(*) FILTER (WHERE b.dep_m + b.dep_delay < a.arr_m + a.arr_delay) AS missed,
       count(*) FILTER (WHERE b.dep_m + b.dep_delay < a.arr_m + a.arr_delay) / count(*) AS missed_share
FROM legs a JOIN legs b ON a.carrier = b.carrier AND a.flight_date = b.flight_date AND a.dest = b.origin
 AND b.dep_m - a.arr_m BETWEEN 40 AND 180 AND a.origin <> b.dest
WHERE a.arr_delay IS NOT NULL AND b.dep_delay IS NOT NULL
GROUP BY 1, 2"""
