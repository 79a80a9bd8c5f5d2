"""Arrival delay rates from raw on-time lines.

The delay is the actual minus the scheduled arrival clock time. By default
(``delay="hhmm"``) the two ``hhmm`` values are subtracted as plain numbers,
the measure the classic on-time reports use; ``delay="minutes"`` measures true
minutes, wrapping across midnight. A flight is delayed at ``delay >= 15``.

strict: a line counts only with enough fields and every field the query reads
a strict integer (and, where a carrier is read, a non-empty carrier).
lenient: every non-header line counts in its group if its counted field is
non-null; a missing arrival time leaves it counted but never delayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.clock import HHMM, MINUTES, arrival_delay
from airtally.functions.parsing import LENIENT, STRICT, check_profile
from airtally.operators.counting import conditional_count, with_ratio
from airtally.plans.lines_sql import (SPLIT_LINES_SQL, lenient_int_sql,
                                      strict_int_sql, text_sql)
from airtally.sinks.delivery import deliver_small
from airtally.sinks.text import delimited, tuple_text, write_lines, write_sorted_shards
from airtally.sources.lines import parse_lines
from airtally.sources.tables import read_table

DEFAULT_THRESHOLD = 15
MIN_FIELDS_WEEKDAY = 8
MIN_FIELDS_CARRIER = 9


def _rates(parsed: DataFrame, keys: list[str], threshold: int, delay: str,
           counted=None, valid=None) -> DataFrame:
    """total, delayed and ratio per key. Strict validation (``valid``) is
    folded into the counts, and keys with no valid line are dropped, so each
    line is parsed once (see ``valid_count``)."""
    d = arrival_delay("arr_time", "sched_arr_time", delay)
    if valid is not None:
        counted = F.when(valid, F.lit(1))
    counts = conditional_count(parsed, keys, d >= threshold, counted=counted)
    if valid is not None:
        counts = counts.where(F.col("total") > 0)
    return with_ratio(counts, "delayed", "total")


def delay_rate_by_weekday(lines: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                          delay: str = HHMM, profile: str = STRICT) -> DataFrame:
    """Per (month, dow): flights, delayed flights and their ratio.

    strict: at least 8 fields with month, day, dow, arr_time and
    sched_arr_time all strict integers. lenient: every (month, dow) group,
    counting lines with a non-null day.
    """
    check_profile(profile)
    parsed = parse_lines(lines, profile,
                         names=["month", "day", "dow", "arr_time", "sched_arr_time"])
    if profile == STRICT:
        valid = ((F.col("n_fields") >= MIN_FIELDS_WEEKDAY) & F.col("month").isNotNull()
                 & F.col("day").isNotNull() & F.col("dow").isNotNull()
                 & F.col("arr_time").isNotNull() & F.col("sched_arr_time").isNotNull())
        return _rates(parsed, ["month", "dow"], threshold, delay, valid=valid)
    return _rates(parsed, ["month", "dow"], threshold, delay, counted=F.col("day"))


def delay_rate_by_carrier(lines: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                          delay: str = HHMM) -> DataFrame:
    """Per carrier over all months (lenient): flights with a non-null month,
    those delayed, and their ratio; a null carrier is its own group."""
    parsed = parse_lines(lines, LENIENT,
                         names=["month", "arr_time", "sched_arr_time", "carrier"])
    return _rates(parsed, ["carrier"], threshold, delay, counted=F.col("month"))


def delay_rate_by_carrier_month(lines: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                                delay: str = HHMM) -> DataFrame:
    """Per (month, carrier), strict: at least 9 fields, month, day, arr_time and
    sched_arr_time strict integers, carrier non-empty."""
    parsed = parse_lines(lines, STRICT,
                         names=["month", "day", "arr_time", "sched_arr_time", "carrier"])
    valid = ((F.col("n_fields") >= MIN_FIELDS_CARRIER) & F.col("month").isNotNull()
             & F.col("day").isNotNull() & F.col("arr_time").isNotNull()
             & F.col("sched_arr_time").isNotNull() & F.col("carrier").isNotNull())
    return _rates(parsed, ["month", "carrier"], threshold, delay, valid=valid)


def write_weekday_rates(rates: DataFrame, path: str) -> None:
    """``(month,dow),total,delayed,ratio`` lines."""
    write_lines(rates.select(F.concat(tuple_text("month", "dow"), F.lit(","),
                                      delimited("total", "delayed", "ratio")).alias("line")),
                path)


def write_carrier_rates(rates: DataFrame, path: str) -> None:
    """``carrier,total,delayed,ratio`` lines."""
    write_lines(rates.select(delimited("carrier", "total", "delayed", "ratio").alias("line")),
                path)


def write_carrier_month_shards(rates: DataFrame, path: str, n: int = 2) -> None:
    """n files split by carrier hash, each sorted by month then carrier, with
    ``month,carrier<TAB>total,delayed,ratio`` lines."""
    line = F.concat(delimited("month", "carrier"), F.lit("\t"),
                    delimited("total", "delayed", "ratio"))
    write_sorted_shards(rates, path, ["month", "carrier"], n, line, shard_by=["carrier"])


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "flight_lines")


def delay_rate_by_weekday_job(spark, data_dir):
    return deliver_small(spark, delay_rate_by_weekday(_lines(spark, data_dir)),
                         write_weekday_rates, "weekday-rates")


def delay_rate_by_weekday_lenient_job(spark, data_dir):
    return deliver_small(spark, delay_rate_by_weekday(_lines(spark, data_dir), profile=LENIENT),
                         write_weekday_rates, "weekday-rates-lenient")


def delay_rate_by_weekday_minutes_job(spark, data_dir):
    return delay_rate_by_weekday(_lines(spark, data_dir), delay=MINUTES)


def delay_rate_by_carrier_job(spark, data_dir):
    return deliver_small(spark, delay_rate_by_carrier(_lines(spark, data_dir)),
                         write_carrier_rates, "carrier-rates")


def delay_rate_by_carrier_month_job(spark, data_dir):
    return deliver_small(spark, delay_rate_by_carrier_month(_lines(spark, data_dir)),
                         write_carrier_month_shards, "carrier-month-rates")


# --- reference SQL (DuckDB, over the flight_lines view) --------------------

def _minutes_sql(h: str) -> str:
    return f"((CAST({h} AS BIGINT) // 100) * 60 + CAST({h} AS BIGINT) % 100)"


def _rate_sql(select: str, where: str, keys: str, counted: str, delay: str) -> str:
    return f"""
WITH {SPLIT_LINES_SQL}, parsed AS ({select})
SELECT {keys}, CAST(count({counted}) AS BIGINT) AS total,
       CAST(count(CASE WHEN {delay} >= 15 THEN {counted} END) AS BIGINT) AS delayed,
       CASE WHEN count({counted}) > 0
            THEN CAST(count(CASE WHEN {delay} >= 15 THEN {counted} END) AS DOUBLE) / count({counted})
       END AS ratio
FROM parsed WHERE {where}
GROUP BY {keys}"""


_HHMM_DELAY = "(CAST(arr_time AS BIGINT) - CAST(sched_arr_time AS BIGINT))"
_MIN_DELAY = (f"((({_minutes_sql('arr_time')} - {_minutes_sql('sched_arr_time')}) + 2160) "
              "% 1440 - 720)")

_WEEKDAY_STRICT_SELECT = (
    f"SELECT {strict_int_sql(1)} AS month, {strict_int_sql(2)} AS day, {strict_int_sql(3)} AS dow, "
    f"{strict_int_sql(6)} AS arr_time, {strict_int_sql(7)} AS sched_arr_time, n_fields FROM split_lines")
_WEEKDAY_STRICT_WHERE = ("n_fields >= 8 AND month IS NOT NULL AND day IS NOT NULL AND dow IS NOT NULL "
                         "AND arr_time IS NOT NULL AND sched_arr_time IS NOT NULL")

DELAY_RATE_BY_WEEKDAY_SQL = _rate_sql(_WEEKDAY_STRICT_SELECT, _WEEKDAY_STRICT_WHERE,
                                      "month, dow", "1", _HHMM_DELAY)
DELAY_RATE_BY_WEEKDAY_MINUTES_SQL = _rate_sql(_WEEKDAY_STRICT_SELECT, _WEEKDAY_STRICT_WHERE,
                                              "month, dow", "1", _MIN_DELAY)
DELAY_RATE_BY_WEEKDAY_LENIENT_SQL = _rate_sql(
    f"SELECT {lenient_int_sql(1)} AS month, {lenient_int_sql(2)} AS day, {lenient_int_sql(3)} AS dow, "
    f"{lenient_int_sql(6)} AS arr_time, {lenient_int_sql(7)} AS sched_arr_time FROM split_lines",
    "TRUE", "month, dow", "day", _HHMM_DELAY)
DELAY_RATE_BY_CARRIER_SQL = _rate_sql(
    f"SELECT {lenient_int_sql(1)} AS month, {lenient_int_sql(6)} AS arr_time, "
    f"{lenient_int_sql(7)} AS sched_arr_time, {text_sql(8)} AS carrier FROM split_lines",
    "TRUE", "carrier", "month", _HHMM_DELAY)
DELAY_RATE_BY_CARRIER_MONTH_SQL = _rate_sql(
    f"SELECT {strict_int_sql(1)} AS month, {strict_int_sql(2)} AS day, {strict_int_sql(6)} AS arr_time, "
    f"{strict_int_sql(7)} AS sched_arr_time, {text_sql(8)} AS carrier, n_fields FROM split_lines",
    "n_fields >= 9 AND month IS NOT NULL AND day IS NOT NULL AND arr_time IS NOT NULL "
    "AND sched_arr_time IS NOT NULL AND carrier IS NOT NULL",
    "month, carrier", "1", _HHMM_DELAY)
