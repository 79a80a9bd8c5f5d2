"""Traffic, punctuality and route statistics over typed flight records.

Input is the landed ``flights`` table, every row counted (exact repeats and
revised versions included) unless a query says otherwise. Codes are taken
verbatim: case and padding are kept, and an empty code is no code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.calendar import flight_date, month_index
from airtally.functions.geo import haversine_miles
from airtally.functions.parsing import cancelled_flag, non_empty
from airtally.operators.bags import group_to_bag
from airtally.operators.legs import INBOUND, OUTBOUND, airport_legs
from airtally.operators.lookup import sized_broadcast
from airtally.operators.quantiles import histogram_median, with_running_counts
from airtally.operators.ranking import top_k_per_group
from airtally.sources.tables import read_table

LATE = 15


def _late(c: str = "arr_delay") -> Column:
    return F.col(c) >= LATE


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den)


def _valid_month() -> Column:
    return F.col("month").between(1, 12)


# --- airports ------------------------------------------------------------------

def arrivals_by_month_from_records(flights: DataFrame) -> DataFrame:
    """Arrivals per (month, dest) over all landed rows with a month and a dest."""
    return (flights.where(F.col("month").isNotNull() & non_empty("dest"))
            .groupBy("month", "dest").agg(F.count(F.lit(1)).alias("flights")))


def airport_daily_traffic(flights: DataFrame) -> DataFrame:
    """Departures, arrivals and their total per (airport, calendar day)."""
    dated = flights.select(flight_date().alias("flight_date"), "origin", "dest").where(
        F.col("flight_date").isNotNull())
    legs = airport_legs(dated, ["flight_date"]).where(non_empty("airport"))
    return legs.groupBy("airport", "flight_date").agg(
        F.count(F.when(F.col("direction") == OUTBOUND, 1)).alias("departures"),
        F.count(F.when(F.col("direction") == INBOUND, 1)).alias("arrivals"),
        F.count(F.lit(1)).alias("total"))


def weekly_airport_traffic(flights: DataFrame) -> DataFrame:
    """Departures, arrivals and their total per airport and calendar week
    (weeks start on Monday), over rows with a valid flight date."""
    dated = flights.select(F.date_trunc("week", flight_date()).cast("date").alias("week_start"),
                           "origin", "dest").where(F.col("week_start").isNotNull())
    legs = airport_legs(dated, ["week_start"]).where(non_empty("airport"))
    return legs.groupBy("airport", "week_start").agg(
        F.count(F.when(F.col("direction") == OUTBOUND, 1)).alias("departures"),
        F.count(F.when(F.col("direction") == INBOUND, 1)).alias("arrivals"),
        F.count(F.lit(1)).alias("total"))


def _monthly_airport_traffic(flights: DataFrame) -> DataFrame:
    base = flights.where(F.col("year").isNotNull() & _valid_month())
    legs = airport_legs(base, ["year", "month"]).where(non_empty("airport"))
    return legs.groupBy("year", "month", "airport").agg(F.count(F.lit(1)).alias("flights"))


def airport_rank_movers(flights: DataFrame) -> DataFrame:
    """Each airport's total-traffic rank per (year, month) and its change
    from the previous calendar month."""
    counts = _monthly_airport_traffic(flights)
    w = Window.partitionBy("year", "month").orderBy(F.desc("flights"), F.asc("airport"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).withColumn(
        "_m", month_index("year", "month"))
    prev = ranked.select("airport", (F.col("_m") + 1).alias("_m"), F.col("rank").alias("prev_rank"))
    return (ranked.join(prev, ["airport", "_m"], "left")
            .select("year", "month", "airport", "flights", "rank", "prev_rank",
                    (F.col("prev_rank") - F.col("rank")).alias("rank_change")))


def top_airports_with_names(flights: DataFrame, airports: DataFrame, k: int = 20) -> DataFrame:
    """Monthly top-k airports by arrivals plus departures, labelled with the
    airport's name, city and state."""
    base = flights.where(F.col("month").isNotNull())
    legs = airport_legs(base, ["month"]).where(non_empty("airport"))
    counts = legs.groupBy("month", "airport").agg(F.count(F.lit(1)).alias("flights"))
    top = top_k_per_group(counts, ["month"], [F.desc("flights"), F.asc("airport")], k)
    names = sized_broadcast(airports.select(F.col("iata").alias("airport"),
                                            F.col("airport").alias("name"), "city", "state"))
    return top.join(names, "airport", "left").select(
        "month", "airport", "name", "city", "state", "flights", F.col("rank").cast("int"))


def taxi_time_by_airport(flights: DataFrame) -> DataFrame:
    """Average and maximum taxi-out at the origin and taxi-in at the
    destination per (airport, month)."""
    base = flights.where(F.col("month").isNotNull()).select(
        "month", "origin", "dest", "taxi_out", "taxi_in")
    legs = base.selectExpr(
        "month", "stack(2, origin, taxi_out, CAST(NULL AS INT), dest, CAST(NULL AS INT), taxi_in) "
        "AS (airport, taxi_out, taxi_in)").where(non_empty("airport"))
    return (legs.groupBy("airport", "month").agg(
        F.avg("taxi_out").alias("avg_taxi_out"), F.avg("taxi_in").alias("avg_taxi_in"),
        F.max("taxi_out").alias("max_taxi_out"), F.max("taxi_in").alias("max_taxi_in"))
        .where(F.col("max_taxi_out").isNotNull() | F.col("max_taxi_in").isNotNull()))


def on_time_performance_by_airport(flights: DataFrame) -> DataFrame:
    """Monthly on-time departure and arrival rates per airport (on time is a
    known delay under 15 minutes)."""
    base = flights.where(F.col("year").isNotNull() & F.col("month").isNotNull()).select(
        "year", "month", "origin", "dest",
        (F.col("dep_delay") < LATE).alias("dep_ok"), (F.col("arr_delay") < LATE).alias("arr_ok"))
    legs = base.selectExpr(
        "year", "month",
        "stack(2, 'dep', origin, dep_ok, 'arr', dest, arr_ok) AS (kind, airport, on_time)"
    ).where(non_empty("airport"))
    dep, arr = F.col("kind") == "dep", F.col("kind") == "arr"
    counts = legs.groupBy("year", "month", "airport").agg(
        F.count(F.when(dep, 1)).alias("departures"),
        F.count(F.when(dep & F.col("on_time"), 1)).alias("on_time_departures"),
        F.count(F.when(arr, 1)).alias("arrivals"),
        F.count(F.when(arr & F.col("on_time"), 1)).alias("on_time_arrivals"))
    return counts.select(
        "*", _ratio(F.col("on_time_departures"), F.col("departures")).alias("dep_rate"),
        _ratio(F.col("on_time_arrivals"), F.col("arrivals")).alias("arr_rate"))


def departure_hour_delay_rate(flights: DataFrame) -> DataFrame:
    """Flights, flown, late and late rate by (origin, scheduled departure hour)."""
    hour = (F.col("sched_dep_time") - F.col("sched_dep_time") % 100) / 100
    base = flights.where(F.col("origin").isNotNull() & F.col("sched_dep_time").isNotNull()).select(
        "origin", hour.cast("int").alias("hour"), "arr_delay", "dep_delay").where(
        F.col("hour").between(0, 23))
    counts = base.groupBy("origin", "hour").agg(
        F.count(F.lit(1)).alias("flights"), F.count("arr_delay").alias("flown"),
        F.count(F.when(_late(), 1)).alias("late"), F.avg("dep_delay").alias("mean_dep_delay"))
    return counts.select("origin", "hour", "flights", "flown", "late",
                         _ratio(F.col("late"), F.col("flown")).alias("late_rate"),
                         "mean_dep_delay")


def rolling_7day_delay_rate(flights: DataFrame) -> DataFrame:
    """Per origin and day, the late-arrival rate over that day and the six
    calendar days before it."""
    base = flights.select(flight_date().alias("flight_date"), "origin", "arr_delay").where(
        F.col("flight_date").isNotNull() & non_empty("origin"))
    daily = base.groupBy("origin", "flight_date").agg(
        F.count("arr_delay").alias("day_flown"), F.count(F.when(_late(), 1)).alias("day_late"))
    w = (Window.partitionBy("origin").orderBy(F.unix_date("flight_date")).rangeBetween(-6, 0))
    out = daily.select("origin", "flight_date",
                       F.sum("day_flown").over(w).alias("flown_7d"),
                       F.sum("day_late").over(w).alias("late_7d"))
    return out.withColumn("rate_7d", _ratio(F.col("late_7d"), F.col("flown_7d")))


def anomalous_delay_days(flights: DataFrame, min_flown: int = 20,
                         z_min: float = 3.0) -> DataFrame:
    """Airport-days whose late-arrival rate is at least ``z_min`` standard
    deviations above the airport's mean daily rate (days with at least
    ``min_flown`` flown flights)."""
    base = flights.select(flight_date().alias("flight_date"), "origin", "arr_delay").where(
        F.col("flight_date").isNotNull() & non_empty("origin") & F.col("arr_delay").isNotNull())
    daily = base.groupBy("origin", "flight_date").agg(
        F.count(F.lit(1)).alias("flown"), F.avg(_late().cast("int")).alias("rate"))
    busy = daily.where(F.col("flown") >= min_flown)
    w = Window.partitionBy("origin")
    scored = busy.select("*", F.avg("rate").over(w).alias("_mean"),
                         F.stddev_pop("rate").over(w).alias("_std"))
    scored = scored.withColumn("z", (F.col("rate") - F.col("_mean")) / F.col("_std"))
    return scored.where((F.col("_std") > 0) & (F.col("z") >= z_min)).select(
        "origin", "flight_date", "flown", "rate", "z")


def delay_rate_rollup(flights: DataFrame) -> DataFrame:
    """Late-arrival rate per (month, dow), per month and overall, in one
    grouping-sets aggregation."""
    base = flights.where(F.col("month").isNotNull() & F.col("dow").isNotNull()
                         & F.col("arr_delay").isNotNull())
    rolled = base.rollup("month", "dow").agg(
        F.count(F.lit(1)).alias("flown"), F.count(F.when(_late(), 1)).alias("late"),
        F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "month_dow").when(F.col("_g") == 1, "month")
             .otherwise("all"))
    return rolled.select(level.alias("level"), "month", "dow", "flown", "late",
                         _ratio(F.col("late"), F.col("flown")).alias("rate"))


# --- carriers -----------------------------------------------------------------

def carrier_monthly_share(flights: DataFrame) -> DataFrame:
    """Each carrier's share of all flights per (year, month)."""
    base = flights.where(F.col("year").isNotNull() & F.col("month").isNotNull()
                         & non_empty("carrier"))
    counts = base.groupBy("year", "month", "carrier").agg(F.count(F.lit(1)).alias("flights"))
    total = F.sum("flights").over(Window.partitionBy("year", "month"))
    return counts.select("year", "month", "carrier", "flights",
                         total.alias("month_flights"),
                         (F.col("flights") / total).alias("share"))


def cumulative_carrier_traffic(flights: DataFrame) -> DataFrame:
    """Flights per (year, month, carrier) and the carrier's year-to-date total."""
    base = flights.where(F.col("year").isNotNull() & _valid_month() & non_empty("carrier"))
    counts = base.groupBy("year", "month", "carrier").agg(F.count(F.lit(1)).alias("flights"))
    w = (Window.partitionBy("year", "carrier").orderBy("month")
         .rangeBetween(Window.unboundedPreceding, 0))
    return counts.withColumn("ytd_flights", F.sum("flights").over(w))


CANCEL_REASONS = [("A", "carrier_cx"), ("B", "weather_cx"), ("C", "nas_cx"),
                  ("D", "security_cx")]


def cancellation_rate_by_carrier_month(flights: DataFrame) -> DataFrame:
    """Cancelled share and cancellations by reason per (year, month, carrier)."""
    base = flights.where(F.col("year").isNotNull() & F.col("month").isNotNull()
                         & F.col("carrier").isNotNull()).withColumn("_cx", cancelled_flag())
    counts = base.groupBy("year", "month", "carrier").agg(
        F.count(F.lit(1)).alias("flights"), F.count(F.when(F.col("_cx"), 1)).alias("cancelled"),
        *[F.count(F.when(F.col("_cx") & (F.col("cancel_code") == code), 1)).alias(name)
          for code, name in CANCEL_REASONS])
    return counts.select("year", "month", "carrier", "flights", "cancelled",
                         _ratio(F.col("cancelled"), F.col("flights")).alias("rate"),
                         *[name for _, name in CANCEL_REASONS])


CAUSE_COLUMNS = [("carrier_delay", "carrier_min"), ("weather_delay", "weather_min"),
                 ("nas_delay", "nas_min"), ("security_delay", "security_min"),
                 ("late_aircraft_delay", "late_aircraft_min")]


def delay_cause_minutes_by_carrier(flights: DataFrame) -> DataFrame:
    """Late flights, minutes by delay cause and mean late delay per (year, carrier)."""
    base = flights.where(F.col("year").isNotNull() & F.col("carrier").isNotNull())
    return base.groupBy("year", "carrier").agg(
        F.count(F.when(_late(), 1)).alias("late_flights"),
        *[F.sum(c).cast("bigint").alias(name) for c, name in CAUSE_COLUMNS],
        F.avg(F.when(_late(), F.col("arr_delay"))).alias("avg_arr_delay"))


# --- routes -------------------------------------------------------------------

def normalized_route_counts(flights: DataFrame) -> DataFrame:
    """Flights per route after trimming whitespace and upper-casing codes."""
    def norm(c):
        return F.upper(F.regexp_replace(F.col(c), r"\A\s+|\s+\z", ""))
    base = flights.select(norm("origin").alias("origin"), norm("dest").alias("dest")).where(
        non_empty("origin") & non_empty("dest"))
    return base.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("flights"))


def undirected_route_counts(flights: DataFrame) -> DataFrame:
    """Flights per unordered airport pair with each direction's count."""
    base = flights.where(non_empty("origin") & non_empty("dest")
                         & (F.col("origin") != F.col("dest")))
    a, b = F.least("origin", "dest"), F.greatest("origin", "dest")
    return base.groupBy(a.alias("airport_a"), b.alias("airport_b")).agg(
        F.count(F.when(F.col("origin") == a, 1)).alias("a_to_b"),
        F.count(F.when(F.col("origin") == b, 1)).alias("b_to_a"),
        F.count(F.lit(1)).alias("flights"))


def monthly_arrival_bags(flights: DataFrame) -> DataFrame:
    """Per month, the sorted list of (dest, flights) pairs and its size.

    The list holds one entry per destination airport of the month, so its
    size is bounded by the airport code space, not by the data volume.
    """
    counts = arrivals_by_month_from_records(flights)
    bags = group_to_bag(counts, ["month"], ["dest", "flights"], name="airports")
    return bags.select("month", "airports", F.size("airports").alias("n_airports"))


def route_delay_stats(flights: DataFrame) -> DataFrame:
    """Per directed route: flights, flown, mean and exact median arrival
    delay, and the late share.

    Everything comes from one histogram of (route, delay) counts (null delay
    is its own bucket), so the records are scanned and shuffled once and a
    busy route's delays are never gathered in one place.
    """
    base = flights.where(non_empty("origin") & non_empty("dest")).select(
        "origin", "dest", "arr_delay")
    keys = ["origin", "dest"]
    hist = base.groupBy(*keys, "arr_delay").agg(F.count(F.lit(1)).alias("_c"))
    ranked = with_running_counts(hist, keys, "arr_delay", "_c")
    known = F.col("arr_delay").isNotNull()
    stats = ranked.groupBy(*keys).agg(
        F.sum("_c").alias("flights"),
        F.sum(F.when(known, F.col("_c")).otherwise(0)).alias("flown"),
        F.sum(F.col("_c") * F.col("arr_delay")).alias("_sum"),
        F.sum(F.when(_late(), F.col("_c")).otherwise(0)).alias("_late"),
        histogram_median("arr_delay", "median_delay"))
    return stats.select(
        "origin", "dest", "flights", "flown",
        _ratio(F.col("_sum"), F.col("flown")).alias("mean_delay"), "median_delay",
        _ratio(F.col("_late"), F.col("flown")).alias("late_share"))


def route_competition(flights: DataFrame) -> DataFrame:
    """Per (year, route): carriers, flights, the leading carrier, its share
    and the Herfindahl-Hirschman concentration index."""
    base = flights.where(F.col("year").isNotNull() & non_empty("origin") & non_empty("dest")
                         & non_empty("carrier"))
    per = base.groupBy("year", "origin", "dest", "carrier").agg(F.count(F.lit(1)).alias("n"))
    agg = per.groupBy("year", "origin", "dest").agg(
        F.count(F.lit(1)).cast("int").alias("carriers"), F.sum("n").alias("flights"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("carrier").alias("c"))).alias("_top"),
        F.sum(F.col("n").cast("double") * F.col("n")).alias("_sq"))
    return agg.select("year", "origin", "dest", "carriers", "flights",
                      F.col("_top.c").alias("top_carrier"),
                      (-F.col("_top.neg") / F.col("flights")).alias("top_share"),
                      (F.col("_sq") / (F.col("flights").cast("double") * F.col("flights"))).alias("hhi"))


def route_distance_check(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Reported route distances against the great-circle distance.

    Distances are first reduced to min, max and count per route; only that
    small table meets the (size-checked, broadcast) airport coordinates.
    """
    per = (flights.where(F.col("distance").isNotNull())
           .groupBy("origin", "dest").agg(F.min("distance").alias("reported_min"),
                                          F.max("distance").alias("reported_max"),
                                          F.count(F.lit(1)).alias("rows")))
    coords = sized_broadcast(airports.select("iata", "lat", "lon"))
    o = coords.select(F.col("iata").alias("origin"), F.col("lat").alias("_olat"),
                      F.col("lon").alias("_olon"))
    d = coords.select(F.col("iata").alias("dest"), F.col("lat").alias("_dlat"),
                      F.col("lon").alias("_dlon"))
    j = per.join(o, "origin").join(d, "dest")
    gc = haversine_miles(F.col("_olat"), F.col("_olon"), F.col("_dlat"), F.col("_dlon"))
    return j.select("origin", "dest", "reported_min", "reported_max", gc.alias("great_circle"),
                    F.greatest(F.abs(F.col("reported_min") - gc),
                               F.abs(F.col("reported_max") - gc)).alias("max_abs_gap"),
                    "rows")


# --- entry points ----------------------------------------------------------------

def _flights(spark, data_dir):
    return read_table(spark, data_dir, "flights")


def arrivals_by_month_from_records_job(spark, data_dir):
    return arrivals_by_month_from_records(_flights(spark, data_dir))


def airport_daily_traffic_job(spark, data_dir):
    return airport_daily_traffic(_flights(spark, data_dir))


def weekly_airport_traffic_job(spark, data_dir):
    return weekly_airport_traffic(_flights(spark, data_dir))


def airport_rank_movers_job(spark, data_dir):
    return airport_rank_movers(_flights(spark, data_dir))


def top_airports_with_names_job(spark, data_dir):
    return top_airports_with_names(_flights(spark, data_dir),
                                   read_table(spark, data_dir, "airports"))


def taxi_time_by_airport_job(spark, data_dir):
    return taxi_time_by_airport(_flights(spark, data_dir))


def on_time_performance_by_airport_job(spark, data_dir):
    return on_time_performance_by_airport(_flights(spark, data_dir))


def departure_hour_delay_rate_job(spark, data_dir):
    return departure_hour_delay_rate(_flights(spark, data_dir))


def rolling_7day_delay_rate_job(spark, data_dir):
    return rolling_7day_delay_rate(_flights(spark, data_dir))


def anomalous_delay_days_job(spark, data_dir):
    return anomalous_delay_days(_flights(spark, data_dir))


def delay_rate_rollup_job(spark, data_dir):
    return delay_rate_rollup(_flights(spark, data_dir))


def carrier_monthly_share_job(spark, data_dir):
    return carrier_monthly_share(_flights(spark, data_dir))


def cumulative_carrier_traffic_job(spark, data_dir):
    return cumulative_carrier_traffic(_flights(spark, data_dir))


def cancellation_rate_by_carrier_month_job(spark, data_dir):
    return cancellation_rate_by_carrier_month(_flights(spark, data_dir))


def delay_cause_minutes_by_carrier_job(spark, data_dir):
    return delay_cause_minutes_by_carrier(_flights(spark, data_dir))


def normalized_route_counts_job(spark, data_dir):
    return normalized_route_counts(_flights(spark, data_dir))


def undirected_route_counts_job(spark, data_dir):
    return undirected_route_counts(_flights(spark, data_dir))


def monthly_arrival_bags_job(spark, data_dir):
    return monthly_arrival_bags(_flights(spark, data_dir))


def route_delay_stats_job(spark, data_dir):
    return route_delay_stats(_flights(spark, data_dir))


def route_competition_job(spark, data_dir):
    return route_competition(_flights(spark, data_dir))


def route_distance_check_job(spark, data_dir):
    return route_distance_check(_flights(spark, data_dir), read_table(spark, data_dir, "airports"))


# --- reference SQL (DuckDB, over the flights and airports views) --------------

_DATE_SQL = "try_strptime(printf('%d-%d-%d', year, month, day), '%Y-%m-%d')::DATE"


def _nonempty_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '')"


ARRIVALS_BY_MONTH_FROM_RECORDS_SQL = f"""
SELECT month, dest, CAST(count(*) AS BIGINT) AS flights FROM flights
WHERE month IS NOT NULL AND {_nonempty_sql('dest')} GROUP BY month, dest"""

AIRPORT_DAILY_TRAFFIC_SQL = f"""
WITH d AS (SELECT {_DATE_SQL} AS flight_date, origin, dest FROM flights),
legs AS (
  SELECT origin AS airport, flight_date, 1 AS dep, 0 AS arr FROM d WHERE flight_date IS NOT NULL AND {_nonempty_sql('origin')}
  UNION ALL
  SELECT dest, flight_date, 0, 1 FROM d WHERE flight_date IS NOT NULL AND {_nonempty_sql('dest')}
)
SELECT airport, flight_date, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(count(*) AS BIGINT) AS total
FROM legs GROUP BY airport, flight_date"""

WEEKLY_AIRPORT_TRAFFIC_SQL = f"""
WITH d AS (SELECT date_trunc('week', {_DATE_SQL})::DATE AS week_start, origin, dest FROM flights),
legs AS (
  SELECT origin AS airport, week_start, 1 AS dep, 0 AS arr FROM d WHERE week_start IS NOT NULL AND {_nonempty_sql('origin')}
  UNION ALL
  SELECT dest, week_start, 0, 1 FROM d WHERE week_start IS NOT NULL AND {_nonempty_sql('dest')}
)
SELECT airport, week_start, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(count(*) AS BIGINT) AS total
FROM legs GROUP BY airport, week_start"""

_MONTHLY_LEGS_SQL = f"""
legs AS (
  SELECT year, month, origin AS airport FROM flights
  WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 AND {_nonempty_sql('origin')}
  UNION ALL
  SELECT year, month, dest FROM flights
  WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 AND {_nonempty_sql('dest')}
)"""

AIRPORT_RANK_MOVERS_SQL = f"""
WITH {_MONTHLY_LEGS_SQL},
ranked AS (
  SELECT year, month, airport, CAST(count(*) AS BIGINT) AS flights,
         CAST(row_number() OVER (PARTITION BY year, month ORDER BY count(*) DESC, airport) AS INTEGER) AS rank,
         year * 12 + month - 1 AS m
  FROM legs GROUP BY year, month, airport
)
SELECT r.year, r.month, r.airport, r.flights, r.rank, p.rank AS prev_rank, p.rank - r.rank AS rank_change
FROM ranked r LEFT JOIN ranked p ON p.airport = r.airport AND p.m + 1 = r.m"""

TOP_AIRPORTS_WITH_NAMES_SQL = f"""
WITH legs AS (
  SELECT month, origin AS airport FROM flights WHERE month IS NOT NULL AND {_nonempty_sql('origin')}
  UNION ALL
  SELECT month, dest FROM flights WHERE month IS NOT NULL AND {_nonempty_sql('dest')}
), ranked AS (
  SELECT month, airport, CAST(count(*) AS BIGINT) AS flights,
         CAST(row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, airport) AS INTEGER) AS rank
  FROM legs GROUP BY month, airport
)
SELECT r.month, r.airport, a.airport AS name, a.city, a.state, r.flights, r.rank
FROM ranked r LEFT JOIN airports a ON a.iata = r.airport WHERE r.rank <= 20"""

TAXI_TIME_BY_AIRPORT_SQL = f"""
WITH legs AS (
  SELECT origin AS airport, month, taxi_out, CAST(NULL AS INTEGER) AS taxi_in FROM flights
  WHERE month IS NOT NULL AND {_nonempty_sql('origin')}
  UNION ALL
  SELECT dest, month, NULL, taxi_in FROM flights WHERE month IS NOT NULL AND {_nonempty_sql('dest')}
)
SELECT airport, month, avg(taxi_out) AS avg_taxi_out, avg(taxi_in) AS avg_taxi_in,
       max(taxi_out) AS max_taxi_out, max(taxi_in) AS max_taxi_in
FROM legs GROUP BY airport, month
HAVING max(taxi_out) IS NOT NULL OR max(taxi_in) IS NOT NULL"""

ON_TIME_PERFORMANCE_BY_AIRPORT_SQL = f"""
WITH legs AS (
  SELECT year, month, origin AS airport, 'dep' AS kind, dep_delay < 15 AS on_time FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND {_nonempty_sql('origin')}
  UNION ALL
  SELECT year, month, dest, 'arr', arr_delay < 15 FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND {_nonempty_sql('dest')}
), c AS (
  SELECT year, month, airport,
         CAST(count(CASE WHEN kind = 'dep' THEN 1 END) AS BIGINT) AS departures,
         CAST(count(CASE WHEN kind = 'dep' AND on_time THEN 1 END) AS BIGINT) AS on_time_departures,
         CAST(count(CASE WHEN kind = 'arr' THEN 1 END) AS BIGINT) AS arrivals,
         CAST(count(CASE WHEN kind = 'arr' AND on_time THEN 1 END) AS BIGINT) AS on_time_arrivals
  FROM legs GROUP BY year, month, airport
)
SELECT *, CASE WHEN departures > 0 THEN on_time_departures / departures END AS dep_rate,
       CASE WHEN arrivals > 0 THEN on_time_arrivals / arrivals END AS arr_rate
FROM c"""

DEPARTURE_HOUR_DELAY_RATE_SQL = """
SELECT origin, hour, CAST(count(*) AS BIGINT) AS flights, CAST(count(arr_delay) AS BIGINT) AS flown,
       CAST(count(CASE WHEN arr_delay >= 15 THEN 1 END) AS BIGINT) AS late,
       CASE WHEN count(arr_delay) > 0 THEN count(CASE WHEN arr_delay >= 15 THEN 1 END) / count(arr_delay) END AS late_rate,
       avg(dep_delay) AS mean_dep_delay
FROM (SELECT origin, CAST(sched_dep_time // 100 AS INTEGER) AS hour, arr_delay, dep_delay FROM flights
      WHERE origin IS NOT NULL AND sched_dep_time IS NOT NULL)
WHERE hour BETWEEN 0 AND 23
GROUP BY origin, hour"""

ROLLING_7DAY_DELAY_RATE_SQL = f"""
WITH daily AS (
  SELECT origin, {_DATE_SQL} AS flight_date, count(arr_delay) AS day_flown,
         count(CASE WHEN arr_delay >= 15 THEN 1 END) AS day_late
  FROM flights WHERE {_DATE_SQL} IS NOT NULL AND {_nonempty_sql('origin')}
  GROUP BY ALL
)
SELECT a.origin, a.flight_date, CAST(sum(b.day_flown) AS BIGINT) AS flown_7d,
       CAST(sum(b.day_late) AS BIGINT) AS late_7d,
       CASE WHEN sum(b.day_flown) > 0 THEN sum(b.day_late) / sum(b.day_flown) END AS rate_7d
FROM daily a JOIN daily b ON a.origin = b.origin AND b.flight_date BETWEEN a.flight_date - 6 AND a.flight_date
GROUP BY a.origin, a.flight_date"""

ANOMALOUS_DELAY_DAYS_SQL = f"""
WITH daily AS (
  SELECT origin, {_DATE_SQL} AS flight_date, CAST(count(*) AS BIGINT) AS flown,
         count(CASE WHEN arr_delay >= 15 THEN 1 END) / count(*) AS rate
  FROM flights WHERE {_DATE_SQL} IS NOT NULL AND {_nonempty_sql('origin')} AND arr_delay IS NOT NULL
  GROUP BY ALL
), busy AS (
  SELECT *, avg(rate) OVER (PARTITION BY origin) AS mu, stddev_pop(rate) OVER (PARTITION BY origin) AS sd
  FROM daily WHERE flown >= 20
)
SELECT origin, flight_date, flown, rate, (rate - mu) / sd AS z FROM busy
WHERE sd > 0 AND (rate - mu) / sd >= 3"""

DELAY_RATE_ROLLUP_SQL = """
SELECT CASE WHEN grouping(month, dow) = 0 THEN 'month_dow' WHEN grouping(month, dow) = 1 THEN 'month' ELSE 'all' END AS level,
       month, dow, CAST(count(*) AS BIGINT) AS flown,
       CAST(count(CASE WHEN arr_delay >= 15 THEN 1 END) AS BIGINT) AS late,
       count(CASE WHEN arr_delay >= 15 THEN 1 END) / count(*) AS rate
FROM flights WHERE month IS NOT NULL AND dow IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY ROLLUP (month, dow)"""

CARRIER_MONTHLY_SHARE_SQL = f"""
WITH c AS (
  SELECT year, month, carrier, CAST(count(*) AS BIGINT) AS flights FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND {_nonempty_sql('carrier')} GROUP BY ALL
)
SELECT year, month, carrier, flights, CAST(sum(flights) OVER (PARTITION BY year, month) AS BIGINT) AS month_flights,
       flights / sum(flights) OVER (PARTITION BY year, month) AS share
FROM c"""

CUMULATIVE_CARRIER_TRAFFIC_SQL = f"""
WITH c AS (
  SELECT year, month, carrier, CAST(count(*) AS BIGINT) AS flights FROM flights
  WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 AND {_nonempty_sql('carrier')} GROUP BY ALL
)
SELECT year, month, carrier, flights,
       CAST(sum(flights) OVER (PARTITION BY year, carrier ORDER BY month) AS BIGINT) AS ytd_flights
FROM c"""

CANCELLATION_RATE_BY_CARRIER_MONTH_SQL = """
WITH f AS (
  SELECT year, month, carrier, cancel_code, coalesce(TRY_CAST(cancelled AS DOUBLE) = 1, false) AS cx
  FROM flights WHERE year IS NOT NULL AND month IS NOT NULL AND carrier IS NOT NULL
)
SELECT year, month, carrier, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(CASE WHEN cx THEN 1 END) AS BIGINT) AS cancelled,
       count(CASE WHEN cx THEN 1 END) / count(*) AS rate,
       CAST(count(CASE WHEN cx AND cancel_code = 'A' THEN 1 END) AS BIGINT) AS carrier_cx,
       CAST(count(CASE WHEN cx AND cancel_code = 'B' THEN 1 END) AS BIGINT) AS weather_cx,
       CAST(count(CASE WHEN cx AND cancel_code = 'C' THEN 1 END) AS BIGINT) AS nas_cx,
       CAST(count(CASE WHEN cx AND cancel_code = 'D' THEN 1 END) AS BIGINT) AS security_cx
FROM f GROUP BY year, month, carrier"""

DELAY_CAUSE_MINUTES_BY_CARRIER_SQL = """
SELECT year, carrier, CAST(count(CASE WHEN arr_delay >= 15 THEN 1 END) AS BIGINT) AS late_flights,
       CAST(sum(carrier_delay) AS BIGINT) AS carrier_min, CAST(sum(weather_delay) AS BIGINT) AS weather_min,
       CAST(sum(nas_delay) AS BIGINT) AS nas_min, CAST(sum(security_delay) AS BIGINT) AS security_min,
       CAST(sum(late_aircraft_delay) AS BIGINT) AS late_aircraft_min,
       avg(CASE WHEN arr_delay >= 15 THEN arr_delay END) AS avg_arr_delay
FROM flights WHERE year IS NOT NULL AND carrier IS NOT NULL GROUP BY year, carrier"""

NORMALIZED_ROUTE_COUNTS_SQL = r"""
SELECT origin, dest, CAST(count(*) AS BIGINT) AS flights FROM (
  SELECT upper(regexp_replace(origin, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS origin,
         upper(regexp_replace(dest, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS dest
  FROM flights)
WHERE origin IS NOT NULL AND origin <> '' AND dest IS NOT NULL AND dest <> ''
GROUP BY origin, dest"""

UNDIRECTED_ROUTE_COUNTS_SQL = f"""
SELECT least(origin, dest) AS airport_a, greatest(origin, dest) AS airport_b,
       CAST(count(CASE WHEN origin < dest THEN 1 END) AS BIGINT) AS a_to_b,
       CAST(count(CASE WHEN origin > dest THEN 1 END) AS BIGINT) AS b_to_a,
       CAST(count(*) AS BIGINT) AS flights
FROM flights WHERE {_nonempty_sql('origin')} AND {_nonempty_sql('dest')} AND origin <> dest
GROUP BY 1, 2"""

MONTHLY_ARRIVAL_BAGS_SQL = f"""
WITH c AS ({ARRIVALS_BY_MONTH_FROM_RECORDS_SQL})
SELECT month, list({{'dest': dest, 'flights': flights}} ORDER BY dest) AS airports,
       CAST(count(*) AS INTEGER) AS n_airports
FROM c GROUP BY month"""

ROUTE_DELAY_STATS_SQL = f"""
SELECT origin, dest, CAST(count(*) AS BIGINT) AS flights, CAST(count(arr_delay) AS BIGINT) AS flown,
       avg(arr_delay) AS mean_delay, median(arr_delay)::DOUBLE AS median_delay,
       CASE WHEN count(arr_delay) > 0 THEN count(CASE WHEN arr_delay >= 15 THEN 1 END) / count(arr_delay) END AS late_share
FROM flights WHERE {_nonempty_sql('origin')} AND {_nonempty_sql('dest')}
GROUP BY origin, dest"""

ROUTE_COMPETITION_SQL = f"""
WITH per AS (
  SELECT year, origin, dest, carrier, count(*) AS n FROM flights
  WHERE year IS NOT NULL AND {_nonempty_sql('origin')} AND {_nonempty_sql('dest')} AND {_nonempty_sql('carrier')}
  GROUP BY ALL
)
SELECT year, origin, dest, CAST(count(*) AS INTEGER) AS carriers, CAST(sum(n) AS BIGINT) AS flights,
       arg_min(carrier, (-n, carrier)) AS top_carrier, max(n) / sum(n) AS top_share,
       sum(n * n) / (sum(n) * sum(n)) AS hhi
FROM per GROUP BY year, origin, dest"""

ROUTE_DISTANCE_CHECK_SQL = """
SELECT f.origin, f.dest, min(f.distance) AS reported_min, max(f.distance) AS reported_max,
       any_value(2 * 3958.8 * asin(least(1.0, sqrt(pow(sin(radians(d.lat - o.lat) / 2), 2)
         + cos(radians(o.lat)) * cos(radians(d.lat)) * pow(sin(radians(d.lon - o.lon) / 2), 2))))) AS great_circle,
       max(abs(f.distance - 2 * 3958.8 * asin(least(1.0, sqrt(pow(sin(radians(d.lat - o.lat) / 2), 2)
         + cos(radians(o.lat)) * cos(radians(d.lat)) * pow(sin(radians(d.lon - o.lon) / 2), 2)))))) AS max_abs_gap,
       CAST(count(*) AS BIGINT) AS rows
FROM flights f JOIN airports o ON o.iata = f.origin JOIN airports d ON d.iata = f.dest
WHERE f.distance IS NOT NULL
GROUP BY f.origin, f.dest"""
