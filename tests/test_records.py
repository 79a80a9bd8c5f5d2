"""Record hygiene queries against their reference SQL, plus store laws."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from airtally.plans import records
from airtally.sources.tables import read_table
from airtally.session import fresh_dir
from tests.conftest import assert_same_rows, duck, rows_of_spark

LINE_CASES = [
    ("parse_strict", lambda l: records.parse_flight_lines(l, "strict"), records.PARSE_FLIGHT_LINES_STRICT_SQL),
    ("parse_lenient", lambda l: records.parse_flight_lines(l, "lenient"), records.PARSE_FLIGHT_LINES_LENIENT_SQL),
    ("scrub", records.scrub_flight_fields, records.SCRUB_FLIGHT_FIELDS_SQL),
    ("quarantine", records.quarantine_flight_lines, records.QUARANTINE_FLIGHT_LINES_SQL),
    ("manifest", records.landing_file_manifest, records.LANDING_FILE_MANIFEST_SQL),
]

FLIGHT_CASES = [
    ("late_landed", records.late_landed_records, records.LATE_LANDED_RECORDS_SQL),
    ("dedupe", records.dedupe_flight_records, records.DEDUPE_FLIGHT_RECORDS_SQL),
    ("upsert", records.upsert_current_flights, records.UPSERT_CURRENT_FLIGHTS_SQL),
    ("revisions", records.flight_revision_changes, records.FLIGHT_REVISION_CHANGES_SQL),
]


@pytest.mark.parametrize("name,query,sql", LINE_CASES, ids=[c[0] for c in LINE_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_line_queries(spark, request, folder, name, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(read_table(spark, data_dir, "flight_lines")), duck(data_dir), sql)


@pytest.mark.parametrize("name,query,sql", FLIGHT_CASES, ids=[c[0] for c in FLIGHT_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_flight_queries(spark, request, folder, name, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(read_table(spark, data_dir, "flights")), duck(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_validate(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = records.validate_flight_records(read_table(spark, data_dir, "flights"),
                                          read_table(spark, data_dir, "airports"),
                                          read_table(spark, data_dir, "carriers"))
    assert_same_rows(got, duck(data_dir), records.VALIDATE_FLIGHT_RECORDS_SQL)


def test_partitioned_store_census(spark, odd):
    flights = read_table(spark, odd, "flights")
    path = fresh_dir(spark, "store-test")
    records.store_partitioned_flights(flights, path)
    census = records.partition_census(spark.read.parquet(path))
    assert_same_rows(census, duck(odd), records.FLIGHTS_PARTITIONED_STORE_SQL)
    # a rerun of one month replaces only that partition
    one = flights.where("year = 2007 AND month = 3")
    records.store_partitioned_flights(one.limit(5), path)
    again = {(r.year, r.month): r.rows for r in records.partition_census(spark.read.parquet(path)).collect()}
    before = {(r.year, r.month): r.rows for r in census.collect()}
    assert again[(2007, 3)] == 5
    assert {k: v for k, v in again.items() if k != (2007, 3)} == \
        {k: v for k, v in before.items() if k != (2007, 3)}


def test_current_store_merges_file_by_file_like_all_at_once(spark, sf0001):
    flights = read_table(spark, sf0001, "flights")
    store = fresh_dir(spark, "current-test")
    files = [r.src_file for r in flights.select("src_file").distinct().orderBy("src_file").collect()]
    for chunk in (files[:5], files[5:20], files[20:], files[:10]):
        records.merge_into_current_store(spark, store, flights.where(F.col("src_file").isin(chunk)))
    got = rows_of_spark(records.read_current_store(spark, store).select(*records.RECORD_COLUMN_NAMES))
    want = rows_of_spark(records.upsert_current_flights(flights))
    assert got == want


def test_a_merge_that_stops_before_publishing_changes_nothing(spark, sf0001, monkeypatch):
    flights = read_table(spark, sf0001, "flights")
    early, late = (flights.where(F.crc32("src_file") % 2 == i) for i in (0, 1))
    store = fresh_dir(spark, "t-stopped")
    records.merge_into_current_store(spark, store, early)
    before = rows_of_spark(records.read_current_store(spark, store))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(records, "_publish", stop)
        with pytest.raises(RuntimeError):
            records.merge_into_current_store(spark, store, late)
    assert rows_of_spark(records.read_current_store(spark, store)) == before
    for _ in range(3):
        records.merge_into_current_store(spark, store, late)
    assert rows_of_spark(records.read_current_store(spark, store)) == rows_of_spark(records.upsert_current_flights(flights))


def test_a_few_late_records_do_not_rewrite_their_month(spark, sf0001):
    """Late records are kept beside the month's copy until they are many; the table is the same all along."""
    flights = read_table(spark, sf0001, "flights").where("year = 2007 AND month = 3")
    store = fresh_dir(spark, "t-late")
    late = flights.where("flight_num % 10 = 0").withColumn("loaded_at", F.expr("loaded_at + INTERVAL 400 DAYS")).withColumn("arr_delay", F.lit(7))
    landed, slots = flights, []
    for batch in (flights, late.where("day < 16"), late.where("day >= 16"), flights):
        records.merge_into_current_store(spark, store, batch)
        landed = landed.union(batch)
        slots.append([m["slot"] for m in records._published(spark, store)])
        assert rows_of_spark(records.read_current_store(spark, store)) == rows_of_spark(records.upsert_current_flights(landed))
    assert slots == [[0], [0, 2], [0, 2, 3], [1]]


def test_stored_months_are_read_by_partition(spark, sf0001):
    store = fresh_dir(spark, "t-pruned")
    records.merge_into_current_store(spark, store, read_table(spark, sf0001, "flights"))
    months = records._published(spark, store)
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    try:
        plan = records._stored_months(spark, store, months[:1])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    filters = re.search(r"PartitionFilters: \[(.*?)\], PushedFilters", plan).group(1)
    for column in ("year", "month", "slot"):
        assert re.search(rf"{column}#\d+ = {months[0][column]}\)", filters)


@pytest.mark.parametrize("result", [records.dedupe_flight_records, lambda f: records._merged_by_day(f.limit(0), f)])
def test_rows_are_compared_after_they_move_once(spark, odd, result):
    """Tasks that read the records keep no rows to compare: both steps of the grouping stand above the only exchange by a key."""
    found = result(read_table(spark, odd, "flights"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Exchange hashpartitioning", 1)
    assert above.count("Aggregate") == 2 and "Aggregate" not in below and "hashpartitioning" not in below
