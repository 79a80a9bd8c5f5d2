"""What the schedule of a day allows: rebooking after a cancellation, the
smallest fleet, late aircraft that stay late, and tours that many aircraft fly.

All queries read the current version of each flight. Moments are minutes since
1970-01-01 on the local clock; time zones are ignored.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.functions.calendar import flight_date
from airtally.functions.clock import clock_minutes
from airtally.functions.parsing import cancelled_flag, non_empty
from airtally.operators.lookup import sized_broadcast
from airtally.operators.versions import latest_per_key
from airtally.schema import NATURAL_KEY
from airtally.sinks.delivery import deliver_table
from airtally.sources.tables import read_table

LATE = 15
DAY = 1440
# A change of planes takes this many minutes, and a passenger travels for a day at most.
CHANGE = 40


def current_flights(flights: DataFrame, columns: list[str]) -> DataFrame:
    """The current version of each flight with a valid date, as the natural key, ``columns``
    and ``flight_date``. Versions that landed together in one file are told apart by ``columns``: the greatest counts."""
    current = latest_per_key(flights.select(*NATURAL_KEY, "loaded_at", "src_file", *columns))
    return current.drop("loaded_at", "src_file").withColumn("flight_date", flight_date()).where("flight_date is not null")


def is_clock_time(hhmm: str) -> Column:
    """True for 0 to 2400 with minutes below 60."""
    return F.coalesce(F.col(hhmm).between(0, 2400) & (F.col(hhmm) % 100 < 60), F.lit(False))


def timed_legs(flights: DataFrame) -> DataFrame:
    """``flights`` between two different airports with ``departs`` and ``arrives``: a flight
    leaves on its date and arrives at the next scheduled arrival time after that, within a day."""
    departs = F.unix_date("flight_date").cast("bigint") * DAY + clock_minutes("sched_dep_time")
    flown = F.pmod(clock_minutes("sched_arr_time") - clock_minutes("sched_dep_time"), F.lit(DAY))
    return (flights.where(non_empty("origin") & non_empty("dest") & is_clock_time("sched_dep_time") & is_clock_time("sched_arr_time"))
            .withColumn("departs", departs)
            .withColumn("arrives", F.col("departs") + F.when(flown == 0, DAY).otherwise(flown)))


def day_of(minutes: str) -> Column:
    return F.floor(F.col(minutes) / DAY)


def answered_days(departs: str) -> Column:
    """One row for each day whose trips a leg answers: its own and the one before."""
    return F.explode(F.array(day_of(departs), day_of(departs) - 1))


def timetable(legs: DataFrame) -> DataFrame:
    """The ``legs`` that answer trips of a day, one row per airport pair: ``origin, dest, day, offers``.
    ``offers`` has each minute of departure once, with its earliest arrival, so it is bounded by the minutes of two days."""
    return (legs.groupBy("origin", "dest", "departs").agg(F.min("arrives").alias("arrives"))
            .select("origin", "dest", answered_days("departs").alias("day"), F.struct("departs", "arrives").alias("offer"))
            .groupBy("origin", "dest", "day").agg(F.collect_list("offer").alias("offers")))


def earliest_arrivals(asked: DataFrame, offers: str) -> DataFrame:
    """The trips ``asked`` with ``arrival``: the earliest one among their ``offers`` that leave
    from ``ready`` on. Trips without one are left out."""
    still = F.filter(offers, lambda leg: leg["departs"] >= F.col("ready"))
    return (asked.withColumn("arrival", F.array_min(F.transform(still, lambda leg: leg["arrives"])))
            .where("arrival is not null").drop(offers))


def rebook_cancelled_flights(flights: DataFrame, change: int = CHANGE, within: int = DAY) -> DataFrame:
    """For every cancelled flight, when a passenger could still arrive: on a direct flight of any
    carrier, and with one stop of ``change`` minutes or more. Null if nothing arrives ``within``
    so many minutes (a day at most) of the cancelled departure."""
    # Trips and stops are looked up in the legs three times, so legs and timetable are written once.
    legs = deliver_table(flights.sparkSession, timed_legs(
        current_flights(flights, ["cancelled", "dest", "sched_arr_time"]).where("origin <> dest")), "timed-legs")
    gone = F.coalesce(cancelled_flag(), F.lit(False))
    cancelled = legs.where(gone)
    offered = deliver_table(flights.sparkSession, timetable(legs.where(~gone)), "timetable")
    trips = cancelled.select("origin", "dest", F.col("departs").alias("ready"), day_of("departs").alias("day")).distinct()
    direct = earliest_arrivals(trips.join(offered, ["origin", "dest", "day"], "left"), "offers")

    # The earliest arrival at each stop leaves the most flights on, so it alone is followed.
    stops = earliest_arrivals(trips.join(offered.withColumnRenamed("dest", "stop"), ["origin", "day"]).where("stop <> dest"), "offers")
    onward = (stops.where(F.col("arrival") + change < F.col("ready") + within)
              .select("origin", "dest", "stop", F.col("ready").alias("departs"), (F.col("arrival") + change).alias("ready"))
              .withColumn("day", day_of("ready"))
              .join(offered.withColumnRenamed("origin", "stop"), ["stop", "dest", "day"]))
    one_stop = earliest_arrivals(onward, "offers").groupBy("origin", "dest", "departs").agg(F.min("arrival").alias("one_stop"))

    def moment(minutes: str) -> Column:
        kept = F.when(F.col(minutes) <= F.col("departs") + within, F.col(minutes))
        return (F.to_timestamp_ntz(F.lit("1970-01-01")) + F.make_dt_interval(mins=kept.cast("int"))).alias(f"{minutes}_arrival")

    trip = ["origin", "dest", "departs"]
    return (cancelled.join(direct.select("origin", "dest", F.col("ready").alias("departs"), F.col("arrival").alias("direct")), trip, "left")
            .join(one_stop, trip, "left")
            .select(*NATURAL_KEY, "dest", moment("direct"), moment("one_stop")))


def minimum_fleet_by_day(flights: DataFrame) -> DataFrame:
    """Per carrier and date: its legs, and the fewest aircraft that can fly them all.

    Aircraft start the day anywhere and move only by flying legs. An airport needs as many
    at the start as its departures are ahead of its arrivals at the worst moment of the day.
    """
    legs = timed_legs(current_flights(flights, ["dest", "sched_arr_time"]))
    events = legs.select("carrier", "flight_date", F.inline(F.array(
        F.struct(F.col("origin").alias("airport"), F.col("departs").alias("at"), F.lit(1).alias("leaves"), F.lit(1).alias("change")),
        F.struct(F.col("dest").alias("airport"), F.col("arrives").alias("at"), F.lit(0).alias("leaves"), F.lit(-1).alias("change")))))
    # Who arrives in a minute can leave in it.
    by_minute = events.groupBy("carrier", "flight_date", "airport", "at").agg(F.sum("leaves").alias("leaves"), F.sum("change").alias("change"))
    so_far = Window.partitionBy("carrier", "flight_date", "airport").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    needs = by_minute.withColumn("ahead", F.sum("change").over(so_far)).groupBy("carrier", "flight_date", "airport").agg(
        F.sum("leaves").alias("legs"), F.greatest(F.max("ahead"), F.lit(0)).alias("aircraft"))
    return needs.groupBy("carrier", "flight_date").agg(F.sum("legs").alias("legs"), F.sum("aircraft").alias("aircraft"))


def _of_registered(flights: DataFrame, planes: DataFrame, columns: list[str]) -> DataFrame:
    """Current flights that operated with a registered aircraft."""
    return (current_flights(flights, columns).where(~F.coalesce(cancelled_flag(), F.lit(False)))
            .join(sized_broadcast(planes.select("tail_num")), "tail_num", "left_semi"))


LEG_ORDER = ["sched_dep_time", "carrier", "flight_num", "origin"]


def aircraft_delay_chains(flights: DataFrame, planes: DataFrame, late: int = LATE) -> DataFrame:
    """Runs of an aircraft's successive legs of a day in which each late arrival is followed by a
    late departure, one row per run: its first leg with that leg's arrival delay, its number of
    legs, and the minutes of departure delay over all legs but the first."""
    legs = _of_registered(flights, planes, ["cancelled", "tail_num", "arr_delay", "dep_delay"])
    day = Window.partitionBy("tail_num", "flight_date").orderBy(*LEG_ORDER)
    caught = F.coalesce((F.lag("arr_delay").over(day) >= late) & (F.col("dep_delay") >= late), F.lit(False))
    runs = legs.withColumn("caught", caught).withColumn("run", F.sum((~F.col("caught")).cast("int")).over(day))
    return (runs.groupBy("tail_num", "flight_date", "run").agg(
                F.min(F.struct(*LEG_ORDER, "arr_delay")).alias("first"), F.count("*").cast("int").alias("legs"),
                F.sum(F.when(F.col("caught"), F.col("dep_delay"))).alias("knock_on_min"))
            .where("legs > 1")
            .select("tail_num", "flight_date", "first.carrier", "first.flight_num", "first.origin", "first.sched_dep_time",
                    F.col("first.arr_delay").alias("first_delay"), "legs", "knock_on_min"))


def frequent_aircraft_tours(flights: DataFrame, planes: DataFrame, one_in: int = 500) -> DataFrame:
    """Airport sequences of two or more that at least ``one_in`` of so many aircraft-days visit in
    this order, with or without others between: ``tour, aircraft_days``. Sequences are grown airport by
    airport (PrefixSpan), so one is looked at only if its beginning is frequent."""
    legs = _of_registered(flights, planes, ["cancelled", "tail_num", "dest"]).where(non_empty("origin") & non_empty("dest"))
    days = legs.groupBy("tail_num", "flight_date").agg(F.sort_array(F.collect_list(F.struct(*LEG_ORDER, "dest"))).alias("legs"))
    stops = F.flatten(F.transform("legs", lambda leg: F.array(leg["origin"], leg["dest"])))
    visits = days.select(stops.alias("stops")).select(F.expr(
        "transform(filter(stops, (s, i) -> i = 0 OR s <> stops[i - 1]), s -> array(s))").alias("sequence")).persist()
    total = visits.count()
    longest = visits.agg(F.max(F.size("sequence"))).first()[0] or 1
    # The share is set a little low, as its product is rounded; the exact test follows.
    found = PrefixSpan(minSupport=(1 - 1e-9) / one_in, maxPatternLength=longest, sequenceCol="sequence").findFrequentSequentialPatterns(visits)
    return found.where((F.size("sequence") > 1) & (F.col("freq") * one_in >= total)).select(
        F.flatten("sequence").alias("tour"), F.col("freq").alias("aircraft_days"))


def rebook_cancelled_flights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebook_cancelled_flights(read_table(spark, data_dir, "flights"))


def minimum_fleet_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return minimum_fleet_by_day(read_table(spark, data_dir, "flights"))


def aircraft_delay_chains_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return aircraft_delay_chains(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "planes"))


def frequent_aircraft_tours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_aircraft_tours(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "planes"))


# --- reference SQL (DuckDB) ------------------------------------------------------

def _current_sql(*ties: str) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ("loaded_at", "src_file", *ties))
    return f"""
current AS (
  SELECT *, try_strptime(printf('%d-%d-%d', year, month, day), '%Y-%m-%d')::DATE AS flight_date,
         coalesce(TRY_CAST(cancelled AS DOUBLE) = 1, false) AS gone
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND carrier IS NOT NULL
    AND flight_num IS NOT NULL AND origin IS NOT NULL AND sched_dep_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY year, month, day, carrier, flight_num, origin, sched_dep_time ORDER BY {order}) = 1
)"""


_TIMED_SQL = """
clocked AS (
  SELECT *, (sched_dep_time // 100) * 60 + sched_dep_time % 100 AS d, (sched_arr_time // 100) * 60 + sched_arr_time % 100 AS a
  FROM current
  WHERE flight_date IS NOT NULL AND origin <> '' AND dest <> ''
    AND sched_dep_time BETWEEN 0 AND 2400 AND sched_dep_time % 100 < 60
    AND sched_arr_time BETWEEN 0 AND 2400 AND sched_arr_time % 100 < 60
), timed AS (
  SELECT *, flight_date + to_minutes(d) AS departs, flight_date + to_minutes(d + (a - d - 1 + 2880) % 1440 + 1) AS arrives FROM clocked
)"""

REBOOK_CANCELLED_FLIGHTS_SQL = f"""
WITH {_current_sql('cancelled', 'dest', 'sched_arr_time')}, {_TIMED_SQL},
legs AS (SELECT * FROM timed WHERE origin <> dest),
direct AS (
  SELECT c.origin, c.dest, c.departs, min(u.arrives) AS arrival
  FROM legs c JOIN legs u ON u.origin = c.origin AND u.dest = c.dest AND u.departs >= c.departs
                         AND u.arrives <= c.departs + INTERVAL 1 DAY
  WHERE c.gone AND NOT u.gone GROUP BY ALL
), one_stop AS (
  SELECT c.origin, c.dest, c.departs, min(v.arrives) AS arrival
  FROM legs c JOIN legs u ON u.origin = c.origin AND u.departs >= c.departs AND u.arrives <= c.departs + INTERVAL 1 DAY
  JOIN legs v ON v.origin = u.dest AND v.dest = c.dest AND v.departs >= u.arrives + INTERVAL 40 MINUTE
             AND v.arrives <= c.departs + INTERVAL 1 DAY
  WHERE c.gone AND NOT u.gone AND NOT v.gone GROUP BY ALL
)
SELECT year, month, day, carrier, flight_num, c.origin, sched_dep_time, c.dest,
       x.arrival AS direct_arrival, y.arrival AS one_stop_arrival
FROM legs c LEFT JOIN direct x USING (origin, dest, departs) LEFT JOIN one_stop y USING (origin, dest, departs)
WHERE c.gone"""

MINIMUM_FLEET_BY_DAY_SQL = f"""
WITH {_current_sql('dest', 'sched_arr_time')}, {_TIMED_SQL},
needs AS (
  SELECT x.carrier, x.flight_date, x.origin, x.departs,
         count(*) FILTER (WHERE y.origin = x.origin AND y.departs <= x.departs)
         - count(*) FILTER (WHERE y.dest = x.origin AND y.arrives <= x.departs) AS ahead
  FROM (SELECT DISTINCT carrier, flight_date, origin, departs FROM timed) x JOIN timed y USING (carrier, flight_date)
  GROUP BY ALL
), airports AS (SELECT carrier, flight_date, origin, greatest(max(ahead), 0) AS n FROM needs GROUP BY ALL)
SELECT carrier, flight_date, CAST(any_value(l.legs) AS BIGINT) AS legs, CAST(sum(n) AS BIGINT) AS aircraft
FROM airports JOIN (SELECT carrier, flight_date, count(*) AS legs FROM timed GROUP BY ALL) l USING (carrier, flight_date)
GROUP BY carrier, flight_date"""

AIRCRAFT_DELAY_CHAINS_SQL = f"""
WITH {_current_sql('cancelled', 'tail_num', 'arr_delay', 'dep_delay')},
legs AS (
  SELECT *, row_number() OVER w AS i, coalesce(arr_delay >= 15 AND lead(dep_delay) OVER w >= 15, false) AS hands_on
  FROM current WHERE NOT gone AND flight_date IS NOT NULL AND tail_num IN (SELECT tail_num FROM planes)
  WINDOW w AS (PARTITION BY tail_num, flight_date ORDER BY sched_dep_time, carrier, flight_num, origin)
), links AS (
  SELECT *, i - row_number() OVER (PARTITION BY tail_num, flight_date ORDER BY i) AS run FROM legs WHERE hands_on
), runs AS (
  SELECT tail_num, flight_date, min(i) AS first, max(i) + 1 AS last FROM links GROUP BY tail_num, flight_date, run
)
SELECT r.tail_num, r.flight_date, f.carrier, f.flight_num, f.origin, f.sched_dep_time, f.arr_delay AS first_delay,
       CAST(last - first + 1 AS INTEGER) AS legs,
       CAST((SELECT sum(dep_delay) FROM legs l WHERE l.tail_num = r.tail_num AND l.flight_date = r.flight_date
             AND l.i > r.first AND l.i <= r.last) AS BIGINT) AS knock_on_min
FROM runs r JOIN legs f ON f.tail_num = r.tail_num AND f.flight_date = r.flight_date AND f.i = r.first"""
