"""Landing hygiene for on-time data: typing raw lines, quarantining bad
ones, rule checks on typed records, landing-file summaries, de-duplication,
current versions, revision history and the partitioned flights store."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airtally.functions.calendar import flight_date, iso_weekday, month_index
from airtally.functions.parsing import (LENIENT, STRICT, STRICT_INT_PATTERN,
                                        field, field_count, is_header, scrub,
                                        split_fields, strict_int)
from airtally.operators.lookup import sized_broadcast
from airtally.operators.versions import key_complete, latest_per_key
from airtally.plans.lines_sql import (SPLIT_LINES_SQL, lenient_int_sql,
                                      strict_int_sql, text_sql)
from airtally.schema import FLIGHT_COLUMNS, NATURAL_KEY, RECORD_COLUMN_NAMES, RECORD_SCHEMA
from airtally.session import fresh_dir
from airtally.sinks.delivery import deliver_table
from airtally.sources.lines import parse_lines
from airtally.sources.tables import read_table

# Field positions checked for integers by the quarantine: year, month, day,
# dow, the four clock times, flight number and distance.
QUARANTINE_INT_FIELDS = [0, 1, 2, 3, 4, 5, 6, 7, 9, 18]
# Markers the source writes for a missing value.
MISSING_MARKERS = ["NA", "NULL"]
MIN_COMPLETE_FIELDS = 18
MAX_FIELDS = 29


# --- typing raw lines ------------------------------------------------------

def parse_flight_lines(lines: DataFrame, profile: str = STRICT) -> DataFrame:
    """Every non-header line as a typed 29-column record with ``n_fields``,
    keyed by ``src_file`` and ``byte_offset``."""
    return parse_lines(lines, profile, keep=["src_file", "byte_offset"])


def write_records(records: DataFrame, path: str) -> None:
    """Typed records as a Parquet table; an existing folder is refused."""
    records.write.mode("errorifexists").parquet(path)


def scrub_flight_fields(lines: DataFrame) -> DataFrame:
    """Code fields (carrier, tail_num, origin, dest) of non-header lines with
    semicolons and whitespace removed; an empty result is null."""
    body = lines.where(~is_header("value")).select(
        "src_file", "byte_offset", split_fields("value").alias("f"))
    return body.select("src_file", "byte_offset",
                       *[scrub(field("f", i)).alias(n) for i, n in
                         [(8, "carrier"), (10, "tail_num"), (16, "origin"), (17, "dest")]])


def _quarantine_reason(f: str, n: str, value: str):
    def missing(i):
        x = field(f, i)
        return x.isNull() | x.isin("", *MISSING_MARKERS)

    bad_int = F.lit(False)
    for i in QUARANTINE_INT_FIELDS:
        x = field(f, i)
        bad_int = bad_int | ((x != "") & ~x.rlike(STRICT_INT_PATTERN)
                             & ~x.isin(*MISSING_MARKERS))
    return (F.when(F.col(value).rlike(r"\A\s*\z"), "blank")
            .when((F.col(n) < MIN_COMPLETE_FIELDS) | (F.col(n) > MAX_FIELDS), "field_count")
            .when(bad_int, "bad_integer")
            .when(missing(1) | missing(16) | missing(17), "missing_key"))


def _with_reason(lines: DataFrame) -> DataFrame:
    body = lines.where(~is_header("value"))
    return body.withColumn("_f", split_fields("value")).withColumn(
        "_n", field_count("value")).withColumn("reason", _quarantine_reason("_f", "_n", "value"))


def quarantine_flight_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines that cannot be complete records, with the first
    failing check: blank, field_count, bad_integer or missing_key."""
    return (_with_reason(lines).where(F.col("reason").isNotNull())
            .select("src_file", "byte_offset", "reason", "value"))


def split_quarantine(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean typed records, quarantined lines). The checked lines are written
    once, so that using both does not check every line twice."""
    reasoned = deliver_table(lines.sparkSession, _with_reason(lines).select(
        "src_file", "byte_offset", "value", "reason"), "checked-lines")
    bad = reasoned.where(F.col("reason").isNotNull()).select(
        "src_file", "byte_offset", "reason", "value")
    good = parse_flight_lines(reasoned.where(F.col("reason").isNull())
                              .select("src_file", "byte_offset", "value"))
    return good, bad


def write_quarantine(lines: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Passing lines, typed, to the clean table; failing ones to their own."""
    good, bad = split_quarantine(lines)
    bad.write.mode("errorifexists").parquet(quarantine_path)
    good.write.mode("errorifexists").parquet(clean_path)


# --- rule checks on typed records ------------------------------------------

RULES = ["month_range", "day_of_week", "clock", "unknown_origin", "unknown_dest",
         "unknown_carrier", "same_airport"]
CLOCK_COLUMNS = ["dep_time", "sched_dep_time", "arr_time", "sched_arr_time"]


def validate_flight_records(flights: DataFrame, airports: DataFrame,
                            carriers: DataFrame) -> DataFrame:
    """One row per (record, broken rule); repeated records repeat their rows.

    Code lookups are broadcast after a size check, so checking every rule
    costs one pass over the records and no shuffle of them.
    """
    iata = sized_broadcast(airports.select(F.col("iata").alias("_code")).distinct())
    codes = sized_broadcast(carriers.select(F.col("code").alias("_carrier")).distinct())
    o = iata.select(F.col("_code").alias("_o"))
    d = iata.select(F.col("_code").alias("_d"))
    f = (flights.join(o, flights["origin"] == o["_o"], "left")
         .join(d, flights["dest"] == d["_d"], "left")
         .join(codes, flights["carrier"] == codes["_carrier"], "left"))
    date = flight_date("year", "month", "day")
    bad_clock = F.lit(False)
    for c in CLOCK_COLUMNS:
        x = F.col(c)
        bad_clock = bad_clock | (x.isNotNull() & ((x % 100 > 59) | (x < 0) | (x > 2400)))
    checks = {
        "month_range": F.col("month").isNull() | ~F.col("month").between(1, 12),
        "day_of_week": F.col("dow").isNull()
        | (date.isNotNull() & (iso_weekday(date) != F.col("dow"))),
        "clock": bad_clock,
        "unknown_origin": F.col("_o").isNull(),
        "unknown_dest": F.col("_d").isNull(),
        "unknown_carrier": F.col("_carrier").isNull(),
        "same_airport": F.col("origin").isNotNull() & F.col("dest").isNotNull()
        & (F.col("origin") == F.col("dest")),
    }
    broken = F.filter(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in checks.items()]),
                      lambda x: x.isNotNull())
    return f.select("src_file", "loaded_at", "carrier", "flight_num", "year", "month",
                    "day", "origin", F.explode(broken).alias("rule"))


def rule_counts(violations: DataFrame) -> DataFrame:
    """Violations per rule."""
    return violations.groupBy("rule").agg(F.count(F.lit(1)).alias("violations"))


def write_violations(violations: DataFrame, table_path: str, counts_path: str) -> None:
    """The violations table, then per-rule counts taken from the written
    table (so the records are checked once)."""
    violations.write.mode("errorifexists").parquet(table_path)
    written = violations.sparkSession.read.parquet(table_path)
    rule_counts(written).write.mode("errorifexists").parquet(counts_path)


# --- landing files -----------------------------------------------------------

def landing_file_manifest(lines: DataFrame) -> DataFrame:
    """One summary row per landed file: lines, headers, blank and short lines,
    bytes, flight-date range and distinct non-header values."""
    f = split_fields("value")
    header = is_header("value")
    blank = F.regexp_replace("value", r"\r\z", "") == ""
    date = flight_date(strict_int(field(f, 0)), strict_int(field(f, 1)),
                       strict_int(field(f, 2)))
    return lines.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(header, 1)).alias("header_lines"),
        F.count(F.when(blank, 1)).alias("blank_lines"),
        F.count(F.when(~header & ~blank & (field_count("value") < MAX_FIELDS), 1)
                ).alias("short_lines"),
        F.sum(F.octet_length("value") + 1).cast("bigint").alias("bytes"),
        F.min(date).alias("min_date"),
        F.max(date).alias("max_date"),
        F.count_distinct(F.when(~header, F.col("value"))).alias("distinct_values"))


def late_landed_records(flights: DataFrame) -> DataFrame:
    """Per landing file, rows whose flight month is earlier than the file's
    own month (the valid month most of its rows carry, ties to the later).

    Everything comes from one aggregate of rows per (file, year, month), so
    no row of the records is joined or shuffled twice.
    """
    valid = F.col("year").isNotNull() & F.col("month").between(1, 12)
    per_month = (flights.where(valid).groupBy("src_file", "year", "month")
                 .agg(F.count(F.lit(1)).alias("rows")))
    w = Window.partitionBy("src_file").orderBy(F.desc("rows"), F.desc("year"), F.desc("month"))
    file_month = (per_month.withColumn("_r", F.row_number().over(w)).where("_r = 1")
                  .select("src_file", F.col("year").alias("file_year"),
                          F.col("month").alias("file_month")))
    j = per_month.join(file_month, "src_file")
    gap = month_index("file_year", "file_month") - month_index("year", "month")
    return (j.where(gap > 0).groupBy("src_file", "file_year", "file_month")
            .agg(F.sum("rows").cast("bigint").alias("late_rows"),
                 F.max(gap).cast("int").alias("max_months_late")))


# --- de-duplication and current versions -------------------------------------

def dedupe_flight_records(flights: DataFrame) -> DataFrame:
    """Distinct rows over all columns (nulls equal). Repeats are rare, so rows are dealt
    out first: looking for repeats while reading would only keep every row in memory."""
    return flights.repartition(*flights.columns).distinct()


def upsert_current_flights(flights: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """One current row per natural key, merging landed records into an
    optional current table: the latest ``loaded_at`` wins, then the latest
    ``src_file``. Merging all at once, file by file or twice agrees."""
    rows = flights.select(*RECORD_COLUMN_NAMES)
    if current is not None:
        rows = current.select(*RECORD_COLUMN_NAMES).unionByName(rows)
    return latest_per_key(rows, NATURAL_KEY)


# The persistent table keeps up to two whole copies of a month, in slots 0 and 1. Late
# records wait in slots of their own after these, until they are worth a new copy:
# when they come to this share of the month's rows, or fill all their slots.
LATE_SHARE = 0.25
LATE_SLOTS = range(2, 10)
STORE_SCHEMA = T.StructType([*RECORD_SCHEMA.fields, T.StructField("slot", T.IntegerType())])
PUBLISHED_SCHEMA = "year int, month int, slot int, merge bigint, landed bigint"


def _published(spark: SparkSession, store: str) -> list[Row]:
    """The slots that make up each month now, with the records landed in each; none before the first merge."""
    try:
        log = spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{store}/published")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    last = log.groupBy("year", "month").agg(F.max("merge").alias("merge"))
    return log.join(last, ["year", "month", "merge"]).select(log.columns).orderBy("year", "month", "slot").collect()


def _stored_months(spark: SparkSession, store: str, months: list[Row]) -> DataFrame:
    """The rows of published slots, reading only their partitions."""
    if not months:
        return spark.createDataFrame([], RECORD_SCHEMA)
    wanted = reduce(or_, [(F.col("year") == m["year"]) & (F.col("month") == m["month"]) & (F.col("slot") == m["slot"])
                          for m in months])
    return spark.read.schema(STORE_SCHEMA).parquet(f"{store}/flights").where(wanted).select(*RECORD_COLUMN_NAMES)


def _publish(spark: SparkSession, store: str, months: list[tuple]) -> None:
    """Make the written slots current, all at once: one file, moved into place when complete."""
    spark.createDataFrame(months, PUBLISHED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/published")


def _merged_by_day(current: DataFrame, batch: DataFrame) -> DataFrame:
    """The current version of each flight. Rows are dealt out by flight day before they
    are compared, so they move once, and a task that reads them holds no sorted copy."""
    return upsert_current_flights(current.unionByName(batch).repartition("year", "month", "day"))


def _next_slot(held: list[Row], landed: int) -> int:
    """Where newly landed records of a month go: 0 or 1 for a new whole copy, else a free slot for late records."""
    if not held:
        return 0
    whole, *late = sorted(held, key=lambda m: m["slot"])
    if len(late) == len(LATE_SLOTS) or landed + sum(m["landed"] for m in late) >= LATE_SHARE * whole["landed"]:
        return 1 - whole["slot"]
    return min(set(LATE_SLOTS) - {m["slot"] for m in late})


def merge_into_current_store(spark: SparkSession, store: str, batch: DataFrame) -> None:
    """Merge landed records into a persistent current-flights table.

    The table is partitioned by (year, month), which are natural-key columns,
    so a batch touches only its own months. A month that gets many records is
    merged into a new whole copy. A few late ones are kept beside the copy
    and meet it when the table is read, so that they do not cause the month to
    be written again. Nothing current is overwritten: new slots count once the
    whole merge is published. A merge that stops before that changes nothing,
    and running it again gives the same table.
    """
    batch = batch.select(*RECORD_COLUMN_NAMES).where(key_complete())
    landed = {(r["year"], r["month"]): r["count"] for r in batch.groupBy("year", "month").count().collect()}
    if not landed:
        return
    published = _published(spark, store)
    merge = 1 + max((m["merge"] for m in published), default=0)
    held = {month: [m for m in published if (m["year"], m["month"]) == month] for month in landed}
    slots = {month: _next_slot(held[month], n) for month, n in landed.items()}
    renewed = [m for month, slot in slots.items() if slot not in LATE_SLOTS for m in held[month]]
    name = F.concat_ws("-", "year", "month")
    slot_of = F.coalesce(*[F.when(name.isin([f"{y}-{m}" for (y, m), s in slots.items() if s == slot]), F.lit(slot))
                           for slot in sorted(set(slots.values()))])
    (_merged_by_day(_stored_months(spark, store, renewed), batch).withColumn("slot", slot_of)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month", "slot").parquet(f"{store}/flights"))
    kept = [(m["year"], m["month"], m["slot"], merge, m["landed"])
            for month, slot in slots.items() if slot in LATE_SLOTS for m in held[month]]
    written = [(*month, slot, merge, landed[month] + (0 if slot in LATE_SLOTS else sum(m["landed"] for m in held[month])))
               for month, slot in slots.items()]
    _publish(spark, store, kept + written)


def read_current_store(spark: SparkSession, store: str) -> DataFrame:
    """The current flights as last published: late records meet the whole copy of their month here."""
    published = _published(spark, store)
    with_late = {(m["year"], m["month"]) for m in published if m["slot"] in LATE_SLOTS}
    whole, split = (_stored_months(spark, store, [m for m in published if ((m["year"], m["month"]) in with_late) == late])
                    for late in (False, True))
    return whole.unionByName(upsert_current_flights(split.repartition("year", "month", "day"))) if with_late else whole


OUTCOME_COLUMNS = ["arr_time", "arr_delay", "cancelled", "cancel_code", "diverted"]


def flight_revision_changes(flights: DataFrame) -> DataFrame:
    """Outcome changes between consecutive landed versions of a flight.

    Versions are first reduced to one row per (key, loaded_at), so a window
    per key orders only distinct landings, not every repeated row.
    """
    versions = latest_per_key(
        flights.select(*NATURAL_KEY, "loaded_at", "src_file", *OUTCOME_COLUMNS),
        NATURAL_KEY + ["loaded_at"], order=["src_file"])
    w = Window.partitionBy(*NATURAL_KEY).orderBy("loaded_at")
    prev = versions.select(
        *NATURAL_KEY, F.col("loaded_at").alias("new_loaded_at"),
        F.lag("loaded_at").over(w).alias("old_loaded_at"),
        *[F.col(c).cast("string").alias(f"new_{c}") for c in OUTCOME_COLUMNS],
        *[F.lag(F.col(c).cast("string")).over(w).alias(f"old_{c}") for c in OUTCOME_COLUMNS])
    changes = F.filter(F.array(*[
        F.when(~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")),
               F.struct(F.lit(c).alias("column"), F.col(f"old_{c}").alias("old_value"),
                        F.col(f"new_{c}").alias("new_value")))
        for c in OUTCOME_COLUMNS]), lambda x: x.isNotNull())
    return (prev.where(F.col("old_loaded_at").isNotNull())
            .select(*NATURAL_KEY, F.explode(changes).alias("ch"), "old_loaded_at", "new_loaded_at")
            .select(*NATURAL_KEY, "ch.column", "ch.old_value", "ch.new_value",
                    "old_loaded_at", "new_loaded_at"))


# --- partitioned store -------------------------------------------------------

def store_partitioned_flights(flights: DataFrame, path: str) -> None:
    """Write records partitioned by flight (year, month); rows without a valid
    year and month go to the partition where both are null. A rerun replaces
    only the partitions it writes (dynamic partition overwrite).

    Rows are clustered by partition before writing so each month gets few
    files; the rebalance hint lets adaptive execution split a month holding
    a large share of the rows over several writing tasks."""
    ok = F.col("year").isNotNull() & F.col("month").between(1, 12)
    keyed = flights.select(
        *[c for c in flights.columns if c not in ("year", "month")],
        F.when(ok, F.col("year")).alias("year"), F.when(ok, F.col("month")).alias("month"))
    (keyed.hint("rebalance", "year", "month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").parquet(path))


def partition_census(store: DataFrame) -> DataFrame:
    """Rows, distinct landing files and latest landing per partition."""
    return store.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("src_file").alias("distinct_files"),
        F.max("loaded_at").alias("max_loaded_at"))


# --- entry points --------------------------------------------------------------

def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def parse_flight_lines_strict_job(spark, data_dir):
    """Typed records, written as a Parquet table and read back."""
    return deliver_table(spark, parse_flight_lines(_t(spark, data_dir, "flight_lines"), STRICT),
                         "typed-lines")


def parse_flight_lines_lenient_job(spark, data_dir):
    return parse_flight_lines(_t(spark, data_dir, "flight_lines"), LENIENT)


def scrub_flight_fields_job(spark, data_dir):
    return scrub_flight_fields(_t(spark, data_dir, "flight_lines"))


def quarantine_flight_lines_job(spark, data_dir):
    """Writes the clean typed table and the quarantine table; returns the
    quarantine table as written."""
    clean, quarantine = fresh_dir(spark, "clean-lines"), fresh_dir(spark, "quarantine")
    write_quarantine(_t(spark, data_dir, "flight_lines"), clean, quarantine)
    return spark.read.parquet(quarantine)


def validate_flight_records_job(spark, data_dir):
    """Writes the violations table and per-rule counts; returns the
    violations as written."""
    table, counts = fresh_dir(spark, "violations"), fresh_dir(spark, "rule-counts")
    write_violations(validate_flight_records(_t(spark, data_dir, "flights"),
                                             _t(spark, data_dir, "airports"),
                                             _t(spark, data_dir, "carriers")), table, counts)
    return spark.read.parquet(table)


def landing_file_manifest_job(spark, data_dir):
    return landing_file_manifest(_t(spark, data_dir, "flight_lines"))


def late_landed_records_job(spark, data_dir):
    return late_landed_records(_t(spark, data_dir, "flights"))


def dedupe_flight_records_job(spark, data_dir):
    """Distinct records, written as a Parquet table and read back."""
    return deliver_table(spark, dedupe_flight_records(_t(spark, data_dir, "flights")),
                         "distinct-flights")


def upsert_current_flights_job(spark, data_dir):
    """Merge the landed records into a new current-flights store and read
    the store back."""
    flights = _t(spark, data_dir, "flights")
    store = fresh_dir(spark, "current-flights")
    merge_into_current_store(spark, store, flights)
    return read_current_store(spark, store)


def flight_revision_changes_job(spark, data_dir):
    return flight_revision_changes(_t(spark, data_dir, "flights"))


def flights_partitioned_store_job(spark, data_dir):
    path = fresh_dir(spark, "flights-by-month")
    store_partitioned_flights(_t(spark, data_dir, "flights"), path)
    return partition_census(spark.read.parquet(path))


# --- reference SQL (DuckDB) ----------------------------------------------------



def _typed_sql(int_sql) -> str:
    cols = ", ".join(
        f"{int_sql(i) if kind == 'int' else text_sql(i)} AS {name}"
        for i, (name, kind) in enumerate(FLIGHT_COLUMNS))
    return f"WITH {SPLIT_LINES_SQL}\nSELECT src_file, byte_offset, {cols}, CAST(n_fields AS INTEGER) AS n_fields FROM split_lines"


PARSE_FLIGHT_LINES_STRICT_SQL = _typed_sql(strict_int_sql)
PARSE_FLIGHT_LINES_LENIENT_SQL = _typed_sql(lenient_int_sql)

SCRUB_FLIGHT_FIELDS_SQL = f"""
WITH {SPLIT_LINES_SQL}
SELECT src_file, byte_offset,
       NULLIF(regexp_replace(f[9], '[;\\s\\x0B]', '', 'g'), '') AS carrier,
       NULLIF(regexp_replace(f[11], '[;\\s\\x0B]', '', 'g'), '') AS tail_num,
       NULLIF(regexp_replace(f[17], '[;\\s\\x0B]', '', 'g'), '') AS origin,
       NULLIF(regexp_replace(f[18], '[;\\s\\x0B]', '', 'g'), '') AS dest
FROM split_lines"""

_BAD_INT_SQL = " OR ".join(
    f"(f[{i + 1}] <> '' AND NOT regexp_full_match(f[{i + 1}], '-?[0-9]+') AND f[{i + 1}] NOT IN ('NA', 'NULL'))"
    for i in QUARANTINE_INT_FIELDS)


def _missing_sql(i: int) -> str:
    return f"(f[{i + 1}] IS NULL OR f[{i + 1}] IN ('', 'NA', 'NULL'))"


QUARANTINE_FLIGHT_LINES_SQL = f"""
WITH {SPLIT_LINES_SQL}, reasoned AS (
  SELECT src_file, byte_offset, value,
         CASE WHEN regexp_full_match(value, '[ \\t\\n\\r\\f\\x0B]*') THEN 'blank'
              WHEN n_fields < 18 OR n_fields > 29 THEN 'field_count'
              WHEN {_BAD_INT_SQL} THEN 'bad_integer'
              WHEN {_missing_sql(1)} OR {_missing_sql(16)} OR {_missing_sql(17)} THEN 'missing_key'
         END AS reason
  FROM split_lines
)
SELECT src_file, byte_offset, reason, value FROM reasoned WHERE reason IS NOT NULL"""

VALIDATE_FLIGHT_RECORDS_SQL = """
WITH checked AS (
  SELECT f.src_file, f.loaded_at, f.carrier, f.flight_num, f.year, f.month, f.day, f.origin,
    [CASE WHEN f.month IS NULL OR f.month NOT BETWEEN 1 AND 12 THEN 'month_range' END,
     CASE WHEN f.dow IS NULL OR (try_strptime(printf('%d-%d-%d', f.year, f.month, f.day), '%Y-%m-%d') IS NOT NULL
          AND isodow(try_strptime(printf('%d-%d-%d', f.year, f.month, f.day), '%Y-%m-%d')) <> f.dow)
          THEN 'day_of_week' END,
     CASE WHEN (f.dep_time IS NOT NULL AND (f.dep_time % 100 > 59 OR f.dep_time < 0 OR f.dep_time > 2400))
            OR (f.sched_dep_time IS NOT NULL AND (f.sched_dep_time % 100 > 59 OR f.sched_dep_time < 0 OR f.sched_dep_time > 2400))
            OR (f.arr_time IS NOT NULL AND (f.arr_time % 100 > 59 OR f.arr_time < 0 OR f.arr_time > 2400))
            OR (f.sched_arr_time IS NOT NULL AND (f.sched_arr_time % 100 > 59 OR f.sched_arr_time < 0 OR f.sched_arr_time > 2400))
          THEN 'clock' END,
     CASE WHEN f.origin IS NULL OR f.origin NOT IN (SELECT iata FROM airports) THEN 'unknown_origin' END,
     CASE WHEN f.dest IS NULL OR f.dest NOT IN (SELECT iata FROM airports) THEN 'unknown_dest' END,
     CASE WHEN f.carrier IS NULL OR f.carrier NOT IN (SELECT code FROM carriers) THEN 'unknown_carrier' END,
     CASE WHEN f.origin = f.dest THEN 'same_airport' END] AS rules
  FROM flights f
)
SELECT src_file, loaded_at, carrier, flight_num, year, month, day, origin, rule
FROM (SELECT *, unnest(rules) AS rule FROM checked) WHERE rule IS NOT NULL"""

LANDING_FILE_MANIFEST_SQL = f"""
WITH lines AS (
  SELECT src_file, value, starts_with(value, 'Year,Month,') AS header,
         regexp_replace(value, '\r$', '') = '' AS blank,
         string_split(value, ',') AS f,
         CASE WHEN regexp_replace(value, ',+$', '') = '' THEN 0
              ELSE length(regexp_replace(value, ',+$', ''))
                   - length(replace(regexp_replace(value, ',+$', ''), ',', '')) + 1 END AS n_fields
  FROM flight_lines
), dated AS (
  SELECT *, try_strptime(printf('%d-%d-%d', {strict_int_sql(0)}, {strict_int_sql(1)}, {strict_int_sql(2)}),
                         '%Y-%m-%d')::DATE AS d
  FROM lines
)
SELECT src_file, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(CASE WHEN header THEN 1 END) AS BIGINT) AS header_lines,
       CAST(count(CASE WHEN blank THEN 1 END) AS BIGINT) AS blank_lines,
       CAST(count(CASE WHEN NOT header AND NOT blank AND n_fields < 29 THEN 1 END) AS BIGINT) AS short_lines,
       CAST(sum(octet_length(encode(value)) + 1) AS BIGINT) AS bytes,
       min(d) AS min_date, max(d) AS max_date,
       CAST(count(DISTINCT CASE WHEN NOT header THEN value END) AS BIGINT) AS distinct_values
FROM dated GROUP BY src_file"""

LATE_LANDED_RECORDS_SQL = """
WITH per_month AS (
  SELECT src_file, year, month, count(*) AS n FROM flights
  WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY ALL
), file_month AS (
  SELECT src_file, year AS file_year, month AS file_month FROM per_month
  QUALIFY row_number() OVER (PARTITION BY src_file ORDER BY n DESC, year DESC, month DESC) = 1
)
SELECT p.src_file, file_year, file_month, CAST(sum(n) AS BIGINT) AS late_rows,
       CAST(max((file_year * 12 + file_month) - (year * 12 + month)) AS INTEGER) AS max_months_late
FROM per_month p JOIN file_month USING (src_file)
WHERE (file_year * 12 + file_month) > (year * 12 + month)
GROUP BY ALL"""

DEDUPE_FLIGHT_RECORDS_SQL = "SELECT DISTINCT * FROM flights"

# Rows that tie on (loaded_at, src_file) are decided by their remaining
# columns, greatest first with nulls lowest, as the Spark reduction does.
_TIE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in RECORD_COLUMN_NAMES
                       if c not in NATURAL_KEY and c not in ("loaded_at", "src_file"))

UPSERT_CURRENT_FLIGHTS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month, day, carrier, flight_num, origin, sched_dep_time
                               ORDER BY loaded_at DESC, src_file DESC, {_TIE_ORDER}) AS rn
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND carrier IS NOT NULL
    AND flight_num IS NOT NULL AND origin IS NOT NULL AND sched_dep_time IS NOT NULL
) WHERE rn = 1"""

FLIGHT_REVISION_CHANGES_SQL = """
WITH v AS (
  SELECT * FROM (
    SELECT year, month, day, carrier, flight_num, origin, sched_dep_time, loaded_at,
           arr_time AS f_arr_time, arr_delay AS f_arr_delay, diverted AS f_diverted,
           CAST(arr_time AS VARCHAR) AS arr_time, CAST(arr_delay AS VARCHAR) AS arr_delay,
           cancelled, cancel_code, CAST(diverted AS VARCHAR) AS diverted,
           row_number() OVER (PARTITION BY year, month, day, carrier, flight_num, origin, sched_dep_time, loaded_at
                              ORDER BY src_file DESC, f_arr_time DESC NULLS LAST, f_arr_delay DESC NULLS LAST,
                                       cancelled DESC NULLS LAST, cancel_code DESC NULLS LAST,
                                       f_diverted DESC NULLS LAST) AS rn
    FROM flights
    WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND carrier IS NOT NULL
      AND flight_num IS NOT NULL AND origin IS NOT NULL AND sched_dep_time IS NOT NULL
  ) WHERE rn = 1
), pairs AS (
  SELECT *, lag(loaded_at) OVER k AS old_loaded_at,
         lag(arr_time) OVER k AS o_arr_time, lag(arr_delay) OVER k AS o_arr_delay,
         lag(cancelled) OVER k AS o_cancelled, lag(cancel_code) OVER k AS o_cancel_code,
         lag(diverted) OVER k AS o_diverted
  FROM v
  WINDOW k AS (PARTITION BY year, month, day, carrier, flight_num, origin, sched_dep_time ORDER BY loaded_at)
), long AS (
  SELECT *, unnest([
    {'column': 'arr_time', 'o': o_arr_time, 'n': arr_time},
    {'column': 'arr_delay', 'o': o_arr_delay, 'n': arr_delay},
    {'column': 'cancelled', 'o': o_cancelled, 'n': cancelled},
    {'column': 'cancel_code', 'o': o_cancel_code, 'n': cancel_code},
    {'column': 'diverted', 'o': o_diverted, 'n': diverted}]) AS ch
  FROM pairs WHERE old_loaded_at IS NOT NULL
)
SELECT year, month, day, carrier, flight_num, origin, sched_dep_time,
       ch['column'] AS "column", ch['o'] AS old_value, ch['n'] AS new_value,
       old_loaded_at, loaded_at AS new_loaded_at
FROM long WHERE ch['o'] IS DISTINCT FROM ch['n']"""

FLIGHTS_PARTITIONED_STORE_SQL = """
SELECT CASE WHEN year IS NOT NULL AND month BETWEEN 1 AND 12 THEN year END AS year,
       CASE WHEN year IS NOT NULL AND month BETWEEN 1 AND 12 THEN month END AS month,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT src_file) AS BIGINT) AS distinct_files,
       max(loaded_at) AS max_loaded_at
FROM flights GROUP BY 1, 2"""
