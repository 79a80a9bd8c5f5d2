"""What was known when, and how figures develop: delay records before a flight,
published figures as files landed, shifts of an airport's delays, and a forecast of departures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.functions.calendar import flight_date
from airtally.functions.parsing import cancelled_flag, non_empty
from airtally.operators.versions import key_complete, latest_per_key
from airtally.schema import NATURAL_KEY
from airtally.sources.tables import read_table

LATE = 15


def known_before(history: DataFrame, flights: DataFrame, keys: list[str], name: str) -> DataFrame:
    """For each of the ``keys`` and dates of ``flights``: how many of the ``history`` rows with
    these keys had landed before that date (``<name>_flown``) and how many of them were late.

    Rows are counted per landing day first; a running sum over days then answers all dates.
    """
    landed = history.groupBy(*keys, F.to_date("loaded_at").alias("on")).agg(F.count("*").alias("n"), F.sum("late").alias("late"))
    line = landed.withColumn("asked", F.lit(False)).unionByName(
        flights.select(*keys, F.col("flight_date").alias("on")).distinct().withColumns({"n": F.lit(0), "late": F.lit(0), "asked": F.lit(True)}))
    # What lands on the day itself is not known before it.
    earlier = Window.partitionBy(*keys).orderBy(F.unix_date("on")).rangeBetween(Window.unboundedPreceding, -1)
    known = {f"{name}_flown": F.coalesce(F.sum("n").over(earlier), F.lit(0)), f"{name}_late": F.coalesce(F.sum("late").over(earlier), F.lit(0))}
    return line.withColumns(known).where("asked").select(*keys, F.col("on").alias("flight_date"), *known)


def delay_history_before_flight(flights: DataFrame, late: int = LATE) -> DataFrame:
    """Every scheduled flight with the delay record of its carrier, its origin and its flight
    number, from all rows that landed before its date. Later landings never change a row."""
    history = flights.where("arr_delay is not null").withColumn("late", (F.col("arr_delay") >= late).cast("int"))
    dated = (flights.where(key_complete()).select(*NATURAL_KEY).distinct()
             .withColumn("flight_date", flight_date()).where("flight_date is not null"))
    out = dated
    for name, keys in (("carrier", ["carrier"]), ("origin", ["origin"]), ("number", ["carrier", "flight_num"])):
        out = out.join(known_before(history, dated, keys, name), [*keys, "flight_date"])
    return out.select(*NATURAL_KEY, *(f"{name}_{what}" for name in ("carrier", "origin", "number") for what in ("flown", "late")))


def monthly_figures_as_landed(flights: DataFrame, late: int = LATE) -> DataFrame:
    """Per flight month, its flights, cancelled and late ones as known at the end of each month in
    which rows of it landed. A flight's latest rows count; if several landed together, any of them.

    Each landing is turned into what it changes: a flight's first one adds it, later ones add or
    take away its being cancelled or late. The changes are summed up over the landing months.
    """
    landing = F.struct("loaded_at", "src_file", F.coalesce(cancelled_flag(), F.lit(False)).cast("int").alias("is")), F.struct(
        "loaded_at", "src_file", F.coalesce(F.col("arr_delay") >= late, F.lit(False)).cast("int").alias("is"))
    states = (flights.where(key_complete()).groupBy(*NATURAL_KEY, F.trunc("loaded_at", "month").alias("as_of"))
              .agg(F.max(landing[0]).alias("cancelled"), F.max(landing[1]).alias("late")))
    flight = Window.partitionBy(*NATURAL_KEY).orderBy("as_of")
    change = lambda name: (F.col(f"{name}.is") - F.coalesce(F.lag(f"{name}.is").over(flight), F.lit(0))).alias(name)
    changes = states.select("year", "month", "as_of", (F.row_number().over(flight) == 1).cast("int").alias("flights"), change("cancelled"), change("late"))
    figures = ["flights", "cancelled", "late"]
    months = changes.groupBy("year", "month", "as_of").agg(*(F.sum(f).alias(f) for f in figures))
    so_far = Window.partitionBy("year", "month").orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select("year", "month", "as_of", *(F.sum(f).over(so_far).alias(f) for f in figures))


def on_time_change_points(flights: DataFrame, late: int = LATE, limit: float = 1.63) -> DataFrame:
    """Per origin, the day from which its share of late arrivals differs most from before, each flight
    measured against the usual share of its origin and month. ``shifted`` tells a shift from
    chance: a steady airport's ``score`` passes 1.63 once in a hundred times."""
    days = (flights.where(non_empty("origin") & F.col("arr_delay").isNotNull()).withColumn("flight_date", flight_date())
            .where("flight_date is not null").groupBy("origin", "month", "flight_date")
            .agg(F.count("*").alias("n"), F.sum((F.col("arr_delay") >= late).cast("int")).alias("late")))
    season = Window.partitionBy("origin", "month")
    usual = F.sum("late").over(season) / F.sum("n").over(season)
    by_day = Window.partitionBy("origin").orderBy("flight_date")
    so_far, whole = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow), Window.partitionBy("origin")
    line = (days.withColumn("p", usual)
            .withColumns({"excess": F.abs(F.sum(F.col("late") - F.col("n") * F.col("p")).over(so_far)), "next": F.lead("flight_date").over(by_day),
                          "n_before": F.sum("n").over(so_far), "late_before": F.sum("late").over(so_far),
                          "spread": F.sum(F.col("n") * F.col("p") * (1 - F.col("p"))).over(whole),
                          "n_all": F.sum("n").over(whole), "late_all": F.sum("late").over(whole)})
            .withColumn("farthest", F.max("excess").over(whole)))
    # Sums differ in the last digits with the order of rows, so nearly equal peaks are ties.
    peak = (line.where((F.col("farthest") > 1e-6) & (F.col("excess") >= F.col("farthest") - 1e-6)).groupBy("origin").agg(
        F.min(F.struct("flight_date", "next", "excess", "n_before", "late_before", "spread", "n_all", "late_all")).alias("at")))
    score = F.col("at.excess") / F.sqrt("at.spread")
    return peak.select("origin", F.col("at.next").alias("change_date"), (F.col("at.late_before") / F.col("at.n_before")).alias("rate_before"),
                       ((F.col("at.late_all") - F.col("at.late_before")) / (F.col("at.n_all") - F.col("at.n_before"))).alias("rate_after"),
                       score.alias("score"), (score >= limit).alias("shifted"))


def airport_departures_forecast(flights: DataFrame, year: int = 2008) -> DataFrame:
    """Each airport's monthly departures of ``year`` as forecast from the two years before, beside the true number.

    One airport's month is mostly chance. So the forecast is the airport's usual year, dealt out
    over the months as the departures of all airports together are.
    """
    counted = (flights.where(non_empty("origin") & F.col("month").between(1, 12) & F.col("year").between(year - 2, year))
               .groupBy("origin", "month").agg(F.count(F.when(F.col("year") == year, 1)).alias("departures"),
                                               F.count(F.when(F.col("year") < year, 1)).alias("past")))
    airports = counted.groupBy("origin").agg(F.sum("past").alias("usual")).where("usual > 0")
    months = flights.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month"))
    # Twelve rows: the share of each month in all past departures.
    season = months.join(counted.groupBy("month").agg(F.sum("past").alias("past")), "month", "left").select(
        "month", (F.coalesce("past", F.lit(0)) / F.sum("past").over(Window.partitionBy(F.lit(1)))).alias("share"))
    every = airports.select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    return (every.join(F.broadcast(season), "month").join(counted.select("origin", "month", "departures"), ["origin", "month"], "left")
            .select(F.col("origin").alias("airport"), "month", F.coalesce("departures", F.lit(0)).alias("departures"),
                    (F.col("usual") / 2 * F.col("share")).alias("predicted")))


def carrier_delay_adjusted(flights: DataFrame, late: int = LATE) -> DataFrame:
    """Each carrier's late arrivals beside those to expect where and when it flies: every flight counts
    the late share of all carriers' flights from its origin in its month and scheduled hour.

    ``late_index`` above 1 is worse than others in the same places and hours. Of equally recent
    versions of a flight, the latest arrival counts.
    """
    flown = latest_per_key(flights.select(*NATURAL_KEY, "loaded_at", "src_file", "arr_delay")).where("arr_delay is not null")
    alike = ["origin", "month", "hour"]
    per = (flown.withColumn("hour", F.expr("sched_dep_time div 100")).groupBy("carrier", *alike)
           .agg(F.count("*").alias("flown"), F.sum((F.col("arr_delay") >= late).cast("int")).alias("late")))
    everyone = Window.partitionBy(*alike)
    expected = F.col("flown") * F.sum("late").over(everyone) / F.sum("flown").over(everyone)
    return (per.withColumn("expected", expected).groupBy("carrier")
            .agg(F.sum("flown").alias("flown"), F.sum("late").alias("late"), F.sum("expected").alias("expected_late"))
            .withColumn("late_index", F.when(F.col("expected_late") > 0, F.col("late") / F.col("expected_late"))))


def delay_history_before_flight_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_history_before_flight(read_table(spark, data_dir, "flights"))


def monthly_figures_as_landed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_figures_as_landed(read_table(spark, data_dir, "flights"))


def on_time_change_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return on_time_change_points(read_table(spark, data_dir, "flights"))


def airport_departures_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_departures_forecast(read_table(spark, data_dir, "flights"))


def carrier_delay_adjusted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return carrier_delay_adjusted(read_table(spark, data_dir, "flights"))


# --- reference SQL (DuckDB) ------------------------------------------------------

_DATE_SQL = "try_strptime(printf('%d-%d-%d', year, month, day), '%Y-%m-%d')::DATE"
_KEY_SQL = ", ".join(NATURAL_KEY)
_COMPLETE_SQL = " AND ".join(f"{c} IS NOT NULL" for c in NATURAL_KEY)

DELAY_HISTORY_BEFORE_FLIGHT_SQL = f"""
WITH landed AS (
  SELECT carrier, origin, flight_num, loaded_at::DATE AS landed_on, count(*) AS n, count(*) FILTER (WHERE arr_delay >= 15) AS late
  FROM flights WHERE arr_delay IS NOT NULL GROUP BY ALL
), asked AS (
  SELECT DISTINCT {_KEY_SQL}, {_DATE_SQL} AS d FROM flights WHERE {_COMPLETE_SQL} AND {_DATE_SQL} IS NOT NULL
), c AS (
  SELECT a.carrier, a.d, sum(n) AS n, sum(late) AS late FROM (SELECT DISTINCT carrier, d FROM asked) a
  JOIN (SELECT carrier, landed_on, sum(n) AS n, sum(late) AS late FROM landed GROUP BY ALL) h ON h.carrier = a.carrier AND landed_on < d GROUP BY ALL
), o AS (
  SELECT a.origin, a.d, sum(n) AS n, sum(late) AS late FROM (SELECT DISTINCT origin, d FROM asked) a
  JOIN (SELECT origin, landed_on, sum(n) AS n, sum(late) AS late FROM landed GROUP BY ALL) h ON h.origin = a.origin AND landed_on < d GROUP BY ALL
), f AS (
  SELECT a.carrier, a.flight_num, a.d, sum(n) AS n, sum(late) AS late FROM (SELECT DISTINCT carrier, flight_num, d FROM asked) a
  JOIN landed h ON h.carrier = a.carrier AND h.flight_num = a.flight_num AND landed_on < d GROUP BY ALL
)
SELECT {', '.join('asked.' + c for c in NATURAL_KEY)},
       CAST(coalesce(c.n, 0) AS BIGINT) AS carrier_flown, CAST(coalesce(c.late, 0) AS BIGINT) AS carrier_late,
       CAST(coalesce(o.n, 0) AS BIGINT) AS origin_flown, CAST(coalesce(o.late, 0) AS BIGINT) AS origin_late,
       CAST(coalesce(f.n, 0) AS BIGINT) AS number_flown, CAST(coalesce(f.late, 0) AS BIGINT) AS number_late
FROM asked LEFT JOIN c ON c.carrier = asked.carrier AND c.d = asked.d
LEFT JOIN o ON o.origin = asked.origin AND o.d = asked.d
LEFT JOIN f ON f.carrier = asked.carrier AND f.flight_num = asked.flight_num AND f.d = asked.d"""

MONTHLY_FIGURES_AS_LANDED_SQL = f"""
WITH landed AS (SELECT *, date_trunc('month', loaded_at)::DATE AS landed_in FROM flights WHERE {_COMPLETE_SQL}),
cuts AS (SELECT DISTINCT year, month, landed_in AS as_of FROM landed),
latest AS (
  SELECT as_of, l.*, rank() OVER (PARTITION BY as_of, {', '.join('l.' + c for c in NATURAL_KEY)} ORDER BY loaded_at DESC, src_file DESC) AS place
  FROM cuts JOIN landed l ON l.year = cuts.year AND l.month = cuts.month AND landed_in <= as_of
), flown AS (
  SELECT as_of, {_KEY_SQL}, bool_or(coalesce(TRY_CAST(cancelled AS DOUBLE) = 1, false)) AS gone, bool_or(coalesce(arr_delay >= 15, false)) AS late
  FROM latest WHERE place = 1 GROUP BY ALL
)
SELECT year, month, as_of, count(*) AS flights, count(*) FILTER (WHERE gone) AS cancelled, count(*) FILTER (WHERE late) AS late
FROM flown GROUP BY year, month, as_of"""

CARRIER_DELAY_ADJUSTED_SQL = f"""
WITH flown AS (
  SELECT * FROM (SELECT * FROM flights WHERE {_COMPLETE_SQL}
    QUALIFY row_number() OVER (PARTITION BY {_KEY_SQL} ORDER BY loaded_at DESC, src_file DESC, arr_delay DESC NULLS LAST) = 1)
  WHERE arr_delay IS NOT NULL
), expected AS (
  SELECT carrier, arr_delay >= 15 AS late, avg((arr_delay >= 15)::INT) OVER (PARTITION BY origin, month, sched_dep_time // 100) AS p FROM flown
)
SELECT carrier, count(*) AS flown, count(*) FILTER (WHERE late) AS late, sum(p) AS expected_late, count(*) FILTER (WHERE late) / nullif(sum(p), 0) AS late_index
FROM expected GROUP BY carrier"""
