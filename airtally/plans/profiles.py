"""Where the two ways to read raw lines disagree.

All reports are counted under both profiles from one pass over the lines: each
line gives one small row per report and profile, which says whether it counts there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.parsing import LENIENT, STRICT
from airtally.plans import delays, traffic
from airtally.plans.lines_sql import SPLIT_LINES_SQL, lenient_int_sql, strict_int_sql, text_sql
from airtally.sources.lines import parse_columns, with_fields, without_headers
from airtally.sources.tables import read_table

# Report: its two keys, the field whose presence a lenient count needs, and the number of
# fields and the further fields that a strict count needs.
REPORTS = {
    "arrivals": ("month", "dest", "month", traffic.MIN_FIELDS_AIRPORTS, []),
    "departures": ("month", "origin", "month", traffic.MIN_FIELDS_AIRPORTS, []),
    "carriers": ("month", "carrier", "month", traffic.MIN_FIELDS_CARRIER, []),
    "weekdays": ("month", "dow", "day", delays.MIN_FIELDS_WEEKDAY, ["day", "arr_time", "sched_arr_time"]),
    "routes": ("origin", "dest", "origin", traffic.MIN_FIELDS_AIRPORTS, []),
}
FIELDS = ["month", "day", "dow", "arr_time", "sched_arr_time", "carrier", "origin", "dest"]


def strict_lenient_differences(lines: DataFrame) -> DataFrame:
    """Every figure of the traffic, carrier, weekday and route reports on which the strict and the
    lenient reading differ: ``report, key1, key2, strict_flights, lenient_flights``. A key that
    one reading lacks counts 0 there."""
    split = with_fields(without_headers(lines), upto=17)
    read = split.select("n_fields", *(F.struct(*parse_columns("fields", profile, FIELDS)).alias(profile) for profile in (STRICT, LENIENT)))

    def entry(report: str, profile: str) -> Column:
        first, second, counted, fewest, others = REPORTS[report]
        has = lambda *names: F.forall(F.array(*(F.col(f"{profile}.{n}").isNotNull() for n in names)), lambda x: x)
        counts = (F.col("n_fields") >= fewest) & has(first, second, *others) if profile == STRICT else has(counted)
        return F.struct(F.lit(report).alias("report"), *(F.col(f"{profile}.{k}").cast("string").alias(f"key{i}") for i, k in enumerate((first, second), 1)),
                        *((counts if p == profile else F.lit(False)).cast("int").alias(p) for p in (STRICT, LENIENT)))

    entries = F.array(*(entry(report, profile) for report in REPORTS for profile in (STRICT, LENIENT)))
    counts = read.select(F.inline(entries)).where(f"{STRICT} + {LENIENT} > 0").groupBy("report", "key1", "key2").agg(
        F.sum(STRICT).alias("strict_flights"), F.sum(LENIENT).alias("lenient_flights"))
    return counts.where("strict_flights <> lenient_flights")


def strict_lenient_differences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return strict_lenient_differences(read_table(spark, data_dir, "flight_lines"))


# --- reference SQL (DuckDB) ------------------------------------------------------

def _pair_sql(report: str, key1: str, key2: str, strict: str, lenient: str) -> str:
    return f"""
SELECT '{report}' AS report, CAST(coalesce(s.{key1}, l.{key1}) AS VARCHAR) AS key1, CAST(coalesce(s.{key2}, l.{key2}) AS VARCHAR) AS key2,
       coalesce(s.n, 0) AS strict_flights, coalesce(l.n, 0) AS lenient_flights
FROM ({strict}) s FULL JOIN ({lenient}) l ON s.{key1} IS NOT DISTINCT FROM l.{key1} AND s.{key2} IS NOT DISTINCT FROM l.{key2}
WHERE coalesce(s.n, 0) <> coalesce(l.n, 0)"""


def _counts_sql() -> str:
    fields = {"month": 1, "day": 2, "dow": 3, "arr_time": 6, "sched_arr_time": 7, "carrier": 8, "origin": 16, "dest": 17}
    texts = ("carrier", "origin", "dest")

    def typed(to_int) -> str:
        return ", ".join(f"{text_sql(i) if n in texts else to_int(i)} AS {n}" for n, i in fields.items())

    parts = []
    for report, (key1, key2, counted, fewest, others) in REPORTS.items():
        needed = " AND ".join(f"{n} IS NOT NULL" for n in (key1, key2, *others))
        parts.append(_pair_sql(report, key1, key2, f"SELECT {key1}, {key2}, count(*) AS n FROM strict WHERE n_fields >= {fewest} AND {needed} GROUP BY ALL",
                               f"SELECT {key1}, {key2}, count({counted}) AS n FROM lenient GROUP BY ALL"))
    return (f"WITH {SPLIT_LINES_SQL}, strict AS (SELECT n_fields, {typed(strict_int_sql)} FROM split_lines), "
            f"lenient AS (SELECT {typed(lenient_int_sql)} FROM split_lines)" + " UNION ALL ".join(parts))


STRICT_LENIENT_DIFFERENCES_SQL = _counts_sql()
