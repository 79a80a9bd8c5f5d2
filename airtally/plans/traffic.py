"""Airport and route traffic from raw on-time lines.

Two reading profiles exist because the two classic implementations of these
reports disagree on dirty input:

* ``strict`` (default) validates each line: enough fields, the month a strict
  integer, key codes non-empty. Lines failing a query's test are left out.
* ``lenient`` reads every non-header line positionally: missing fields are
  null, integer fields keep the integer part of a decimal, and null keys form
  their own groups. A group counts its lines whose first projected column is
  not null, so a group can count 0.

Codes are kept verbatim (``' ATL'`` and ``'ATL'`` are different airports).
Every ranking breaks ties by code ascending, nulls last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.parsing import LENIENT, STRICT, check_profile
from airtally.operators.counting import valid_count, with_log10
from airtally.operators.legs import (INBOUND, OUTBOUND, TOTAL, airport_legs,
                                     direction_counts)
from airtally.operators.ranking import top_k, top_k_per_group
from airtally.plans.lines_sql import (SPLIT_LINES_SQL, lenient_int_sql,
                                      strict_int_sql, text_sql)
from airtally.sinks.delivery import deliver_small
from airtally.sinks.text import (delimited, key_value_line, tuple_text,
                                 write_lines)
from airtally.sources.lines import parse_lines
from airtally.sources.tables import read_table

# A line must have this many fields (after trailing empty ones are dropped)
# before its origin (field 16) and destination (field 17) are read.
MIN_FIELDS_AIRPORTS = 18
# ... and this many before its carrier (field 8) is read.
MIN_FIELDS_CARRIER = 9
DEFAULT_K = 20



def _rank_order():
    return [F.desc("flights"), F.asc_nulls_last("airport")]


def _airport_legs(lines: DataFrame, profile: str, keep: list[str] | None = None) -> DataFrame:
    keep = keep or []
    parsed = parse_lines(lines, profile, names=["month", "origin", "dest"], keep=keep)
    return airport_legs(parsed, keep=keep + ["month", "n_fields"])


def _strict_leg(legs: DataFrame):
    return ((F.col("n_fields") >= MIN_FIELDS_AIRPORTS) & F.col("month").isNotNull()
            & F.col("airport").isNotNull())


def flight_legs(lines: DataFrame) -> DataFrame:
    """Each strict line as an inbound leg (dest) and an outbound leg (origin),
    each validated alone: ``src_file, byte_offset, direction, month, airport``."""
    legs = _airport_legs(lines, STRICT, keep=["src_file", "byte_offset"])
    return (legs.where(_strict_leg(legs))
            .select("src_file", "byte_offset", "direction", "month", "airport"))


def airport_counts(lines: DataFrame, directions: list[str],
                   profile: str = STRICT) -> DataFrame:
    """Flights per (month, airport) over the chosen leg directions.

    strict: legs of valid lines; lenient: every (month, airport) group of the
    chosen legs, counting those with a non-null month. A flight from an
    airport to itself counts once per direction.
    """
    check_profile(profile)
    if set(directions) == {INBOUND, OUTBOUND}:
        legs = _airport_legs(lines, profile)
    else:
        (direction,) = directions
        code = "dest" if direction == INBOUND else "origin"
        legs = parse_lines(lines, profile, names=["month", code]).select(
            "month", "n_fields", F.col(code).alias("airport"))
    if profile == STRICT:
        return valid_count(legs, ["month", "airport"], _strict_leg(legs))
    return legs.groupBy("month", "airport").agg(F.count("month").alias("flights"))


def _ranked(counts: DataFrame, k: int) -> DataFrame:
    return (top_k_per_group(counts, ["month"], _rank_order(), k)
            .select("month", "airport", "flights", F.col("rank").cast("int")))


def top_inbound_airports(lines: DataFrame, k: int = DEFAULT_K,
                         profile: str = STRICT) -> DataFrame:
    """Per month, the k destinations with the most flights."""
    return _ranked(airport_counts(lines, [INBOUND], profile), k)


def top_outbound_airports(lines: DataFrame, k: int = DEFAULT_K,
                          profile: str = STRICT) -> DataFrame:
    """Per month, the k origins with the most flights."""
    return _ranked(airport_counts(lines, [OUTBOUND], profile), k)


def top_total_airports(lines: DataFrame, k: int = DEFAULT_K,
                       profile: str = STRICT) -> DataFrame:
    """Per month, the k airports with most arrivals plus departures, summed
    before the cut."""
    return _ranked(airport_counts(lines, [INBOUND, OUTBOUND], profile), k)


def airport_traffic_report(lines: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """All three strict rankings from one scan and one aggregation.

    Legs are counted per (month, airport) into inbound, outbound and total
    columns, unpivoted into a ``direction`` column, zero counts dropped, and
    ranked per (direction, month).
    """
    legs = _airport_legs(lines, STRICT)
    counts = direction_counts(legs, ["month", "airport"], _strict_leg(legs))
    long = counts.selectExpr(
        "month", "airport",
        f"stack(3, '{INBOUND}', {INBOUND}, '{OUTBOUND}', {OUTBOUND}, '{TOTAL}', {TOTAL}) "
        "AS (direction, flights)").where(F.col("flights") > 0)
    return (top_k_per_group(long, ["direction", "month"], _rank_order(), k)
            .select("direction", "month", "airport", "flights",
                    F.col("rank").cast("int")))


def top_total_airports_by_year_month(lines: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Per (year, month), the k airports with most arrivals plus departures,
    strict reading (a valid year is required as well). The classic monthly
    ranking merges equal months of different years; this one keeps them apart."""
    parsed = parse_lines(lines, STRICT, names=["year", "month", "origin", "dest"])
    legs = airport_legs(parsed, keep=["year", "month", "n_fields"])
    valid = _strict_leg(legs) & F.col("year").isNotNull()
    counts = valid_count(legs, ["year", "month", "airport"], valid)
    return (top_k_per_group(counts, ["year", "month"], _rank_order(), k)
            .select("year", "month", "airport", "flights", F.col("rank").cast("int")))


def write_ranking(ranking: DataFrame, path: str) -> None:
    """A ranking as comma-delimited text: month,airport,flights,rank."""
    write_lines(ranking.select(
        delimited("month", "airport", "flights", "rank").alias("line")), path)


def write_traffic_report(report: DataFrame, path: str) -> None:
    """The three rankings as three folders under ``path`` (one per direction),
    written by one job; an existing ``path`` is refused."""
    (report.select("direction",
                   delimited("month", "airport", "flights", "rank").alias("value"))
     .write.mode("errorifexists").partitionBy("direction").text(path))


def carrier_popularity(lines: DataFrame, profile: str = STRICT) -> DataFrame:
    """Flights per (month, carrier) and their base-10 logarithm.

    strict: lines with at least 9 fields, a strict-integer month and a
    non-empty carrier. lenient: every (month, carrier) group, counting lines
    with a non-null month; the logarithm of 0 is null.
    """
    check_profile(profile)
    parsed = parse_lines(lines, profile, names=["month", "carrier"])
    if profile == STRICT:
        counts = valid_count(parsed, ["month", "carrier"],
                             (F.col("n_fields") >= MIN_FIELDS_CARRIER)
                             & F.col("month").isNotNull() & F.col("carrier").isNotNull())
    else:
        counts = parsed.groupBy("month", "carrier").agg(F.count("month").alias("flights"))
    return with_log10(counts, "flights", "popularity")


def write_carrier_popularity(result: DataFrame, path: str) -> None:
    """``month,carrier,popularity`` text lines."""
    write_lines(result.select(delimited("month", "carrier", "popularity").alias("line")), path)


def route_counts(lines: DataFrame, profile: str = STRICT) -> DataFrame:
    """Flights per directed route (origin, dest).

    strict: lines with at least 18 fields and both codes non-empty; no other
    field is checked. lenient: every (origin, dest) group, counting lines
    with a non-null origin.
    """
    check_profile(profile)
    parsed = parse_lines(lines, profile, names=["origin", "dest"])
    if profile == STRICT:
        return valid_count(parsed, ["origin", "dest"],
                           (F.col("n_fields") >= MIN_FIELDS_AIRPORTS)
                           & F.col("origin").isNotNull() & F.col("dest").isNotNull())
    return parsed.groupBy("origin", "dest").agg(F.count("origin").alias("flights"))


def route_line(routes: DataFrame) -> DataFrame:
    """Routes as ``(origin,dest),flights`` lines."""
    return routes.select(F.concat(tuple_text("origin", "dest"), F.lit(","),
                                  F.col("flights").cast("string")).alias("line"))


def busiest_routes(lines: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k strict routes with the most flights, ties by origin then dest."""
    routes = route_counts(lines, STRICT)
    return top_k(routes, [F.desc("flights"), F.asc("origin"), F.asc("dest")], k).select(
        "origin", "dest", "flights", F.col("rank").cast("int"))


def monthly_arrivals(lines: DataFrame) -> DataFrame:
    """Strict arrivals per (month, dest), no cut; '01' and '1' are one month."""
    parsed = parse_lines(lines, STRICT, names=["month", "dest"])
    return valid_count(parsed, ["month", "dest"],
                       (F.col("n_fields") >= MIN_FIELDS_AIRPORTS)
                       & F.col("month").isNotNull() & F.col("dest").isNotNull())


def arrivals_line(arrivals: DataFrame) -> DataFrame:
    """Arrivals as ``month dest<TAB>flights`` lines."""
    key = F.concat(F.col("month").cast("string"), F.lit(" "), F.col("dest"))
    return arrivals.select(key_value_line(key, F.col("flights")).alias("line"))


# --- entry points over a data folder -------------------------------------
# Each job computes its result, writes it in its text layout to a new folder
# in the shared checkpoint folder, and returns the result.

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_lines")


def write_routes(routes: DataFrame, path: str) -> None:
    """One ``(origin,dest),flights`` line per route."""
    write_lines(route_line(routes), path)


def write_arrivals(arrivals: DataFrame, path: str) -> None:
    """``month dest<TAB>flights`` lines."""
    write_lines(arrivals_line(arrivals), path)


def flight_legs_job(spark, data_dir):
    return flight_legs(_lines(spark, data_dir))


def top_inbound_airports_job(spark, data_dir):
    return deliver_small(spark, top_inbound_airports(_lines(spark, data_dir)),
                         write_ranking, "top-inbound")


def top_inbound_airports_lenient_job(spark, data_dir):
    return deliver_small(spark, top_inbound_airports(_lines(spark, data_dir), profile=LENIENT),
                         write_ranking, "top-inbound-lenient")


def top_outbound_airports_job(spark, data_dir):
    return deliver_small(spark, top_outbound_airports(_lines(spark, data_dir)),
                         write_ranking, "top-outbound")


def top_outbound_airports_lenient_job(spark, data_dir):
    return deliver_small(spark, top_outbound_airports(_lines(spark, data_dir), profile=LENIENT),
                         write_ranking, "top-outbound-lenient")


def top_total_airports_job(spark, data_dir):
    return deliver_small(spark, top_total_airports(_lines(spark, data_dir)),
                         write_ranking, "top-total")


def top_total_airports_lenient_job(spark, data_dir):
    return deliver_small(spark, top_total_airports(_lines(spark, data_dir), profile=LENIENT),
                         write_ranking, "top-total-lenient")


def airport_traffic_report_job(spark, data_dir):
    return deliver_small(spark, airport_traffic_report(_lines(spark, data_dir)),
                         write_traffic_report, "traffic-report")


def carrier_popularity_job(spark, data_dir):
    return deliver_small(spark, carrier_popularity(_lines(spark, data_dir)),
                         write_carrier_popularity, "carrier-popularity")


def carrier_popularity_lenient_job(spark, data_dir):
    return deliver_small(spark, carrier_popularity(_lines(spark, data_dir), profile=LENIENT),
                         write_carrier_popularity, "carrier-popularity-lenient")


def route_counts_job(spark, data_dir):
    return deliver_small(spark, route_counts(_lines(spark, data_dir)), write_routes, "routes")


def route_counts_lenient_job(spark, data_dir):
    return deliver_small(spark, route_counts(_lines(spark, data_dir), profile=LENIENT),
                         write_routes, "routes-lenient")


def top_total_airports_by_year_month_job(spark, data_dir):
    return top_total_airports_by_year_month(_lines(spark, data_dir))


def busiest_routes_job(spark, data_dir):
    return busiest_routes(_lines(spark, data_dir))


def monthly_arrivals_job(spark, data_dir):
    return deliver_small(spark, monthly_arrivals(_lines(spark, data_dir)), write_arrivals,
                         "arrivals")


# --- reference SQL (DuckDB, over the flight_lines view) --------------------

_M_STRICT, _M_LENIENT = strict_int_sql(1), lenient_int_sql(1)
_ORIGIN, _DEST, _CARRIER = text_sql(16), text_sql(17), text_sql(8)

_STRICT_LEGS_SQL = f"""
legs AS (
  SELECT {_M_STRICT} AS month, {_DEST} AS airport, 'inbound' AS direction, n_fields FROM split_lines
  UNION ALL
  SELECT {_M_STRICT} AS month, {_ORIGIN} AS airport, 'outbound' AS direction, n_fields FROM split_lines
), valid_legs AS (
  SELECT * FROM legs WHERE n_fields >= 18 AND month IS NOT NULL AND airport IS NOT NULL
)"""


def _rank_sql(counts: str) -> str:
    return f"""
SELECT month, airport, flights, CAST(rank AS INTEGER) AS rank FROM (
  SELECT month, airport, CAST(flights AS BIGINT) AS flights,
         row_number() OVER (PARTITION BY month ORDER BY flights DESC, airport ASC NULLS LAST) AS rank
  FROM ({counts})
) WHERE rank <= 20"""


def _strict_top_sql(directions: str) -> str:
    return (f"WITH {SPLIT_LINES_SQL}, {_STRICT_LEGS_SQL}"
            + _rank_sql(f"SELECT month, airport, count(*) AS flights FROM valid_legs "
                        f"WHERE direction IN ({directions}) GROUP BY month, airport"))


def _lenient_top_sql(parts: list[str]) -> str:
    legs = " UNION ALL ".join(
        f"SELECT {_M_LENIENT} AS month, {p} AS airport FROM split_lines" for p in parts)
    return (f"WITH {SPLIT_LINES_SQL}, legs AS ({legs})"
            + _rank_sql("SELECT month, airport, count(month) AS flights FROM legs "
                        "GROUP BY month, airport"))


TOP_INBOUND_AIRPORTS_SQL = _strict_top_sql("'inbound'")
TOP_OUTBOUND_AIRPORTS_SQL = _strict_top_sql("'outbound'")
TOP_TOTAL_AIRPORTS_SQL = _strict_top_sql("'inbound', 'outbound'")
TOP_INBOUND_AIRPORTS_LENIENT_SQL = _lenient_top_sql([_DEST])
TOP_OUTBOUND_AIRPORTS_LENIENT_SQL = _lenient_top_sql([_ORIGIN])
TOP_TOTAL_AIRPORTS_LENIENT_SQL = _lenient_top_sql([_DEST, _ORIGIN])

AIRPORT_TRAFFIC_REPORT_SQL = f"""
WITH {SPLIT_LINES_SQL}, {_STRICT_LEGS_SQL},
counts AS (
  SELECT direction, month, airport, count(*) AS flights FROM valid_legs GROUP BY ALL
  UNION ALL
  SELECT 'total', month, airport, count(*) FROM valid_legs GROUP BY month, airport
)
SELECT direction, month, airport, flights, CAST(rank AS INTEGER) AS rank FROM (
  SELECT direction, month, airport, CAST(flights AS BIGINT) AS flights,
         row_number() OVER (PARTITION BY direction, month ORDER BY flights DESC, airport) AS rank
  FROM counts
) WHERE rank <= 20"""

FLIGHT_LEGS_SQL = f"""
WITH {SPLIT_LINES_SQL}, legs AS (
  SELECT src_file, byte_offset, 'inbound' AS direction, {_M_STRICT} AS month, {_DEST} AS airport, n_fields FROM split_lines
  UNION ALL
  SELECT src_file, byte_offset, 'outbound', {_M_STRICT}, {_ORIGIN}, n_fields FROM split_lines
)
SELECT src_file, byte_offset, direction, month, airport FROM legs
WHERE n_fields >= 18 AND month IS NOT NULL AND airport IS NOT NULL"""

CARRIER_POPULARITY_SQL = f"""
WITH {SPLIT_LINES_SQL}
SELECT month, carrier, CAST(count(*) AS BIGINT) AS flights, log10(count(*)) AS popularity
FROM (SELECT {_M_STRICT} AS month, {_CARRIER} AS carrier, n_fields FROM split_lines)
WHERE n_fields >= 9 AND month IS NOT NULL AND carrier IS NOT NULL
GROUP BY month, carrier"""

CARRIER_POPULARITY_LENIENT_SQL = f"""
WITH {SPLIT_LINES_SQL}
SELECT month, carrier, CAST(count(month) AS BIGINT) AS flights,
       log10(NULLIF(count(month), 0)) AS popularity
FROM (SELECT {_M_LENIENT} AS month, {_CARRIER} AS carrier FROM split_lines)
GROUP BY month, carrier"""

ROUTE_COUNTS_SQL = f"""
WITH {SPLIT_LINES_SQL}
SELECT origin, dest, CAST(count(*) AS BIGINT) AS flights
FROM (SELECT {_ORIGIN} AS origin, {_DEST} AS dest, n_fields FROM split_lines)
WHERE n_fields >= 18 AND origin IS NOT NULL AND dest IS NOT NULL
GROUP BY origin, dest"""

ROUTE_COUNTS_LENIENT_SQL = f"""
WITH {SPLIT_LINES_SQL}
SELECT origin, dest, CAST(count(origin) AS BIGINT) AS flights
FROM (SELECT {_ORIGIN} AS origin, {_DEST} AS dest FROM split_lines)
GROUP BY origin, dest"""

BUSIEST_ROUTES_SQL = f"""
SELECT origin, dest, flights,
       CAST(row_number() OVER (ORDER BY flights DESC, origin, dest) AS INTEGER) AS rank
FROM ({ROUTE_COUNTS_SQL})
ORDER BY flights DESC, origin, dest
LIMIT 20"""

MONTHLY_ARRIVALS_SQL = f"""
WITH {SPLIT_LINES_SQL}
SELECT month, dest, CAST(count(*) AS BIGINT) AS flights
FROM (SELECT {_M_STRICT} AS month, {_DEST} AS dest, n_fields FROM split_lines)
WHERE n_fields >= 18 AND month IS NOT NULL AND dest IS NOT NULL
GROUP BY month, dest"""

TOP_TOTAL_AIRPORTS_BY_YEAR_MONTH_SQL = f"""
WITH {SPLIT_LINES_SQL}, legs AS (
  SELECT {strict_int_sql(0)} AS year, {_M_STRICT} AS month, {_DEST} AS airport, n_fields FROM split_lines
  UNION ALL
  SELECT {strict_int_sql(0)}, {_M_STRICT}, {_ORIGIN}, n_fields FROM split_lines
), counts AS (
  SELECT year, month, airport, count(*) AS flights FROM legs
  WHERE n_fields >= 18 AND year IS NOT NULL AND month IS NOT NULL AND airport IS NOT NULL
  GROUP BY ALL
)
SELECT year, month, airport, flights, CAST(rank AS INTEGER) AS rank FROM (
  SELECT year, month, airport, CAST(flights AS BIGINT) AS flights,
         row_number() OVER (PARTITION BY year, month ORDER BY flights DESC, airport) AS rank
  FROM counts
) WHERE rank <= 20"""
