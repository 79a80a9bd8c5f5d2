"""The on-time record layout shared by raw lines and typed records."""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 source columns of an on-time CSV line, in source order, with the
# type each field is read as.
FLIGHT_COLUMNS: list[tuple[str, str]] = [
    ("year", "int"), ("month", "int"), ("day", "int"), ("dow", "int"),
    ("dep_time", "int"), ("sched_dep_time", "int"), ("arr_time", "int"),
    ("sched_arr_time", "int"), ("carrier", "string"), ("flight_num", "int"),
    ("tail_num", "string"), ("elapsed_min", "int"), ("sched_elapsed_min", "int"),
    ("air_min", "int"), ("arr_delay", "int"), ("dep_delay", "int"),
    ("origin", "string"), ("dest", "string"), ("distance", "int"),
    ("taxi_in", "int"), ("taxi_out", "int"), ("cancelled", "string"),
    ("cancel_code", "string"), ("diverted", "int"), ("carrier_delay", "int"),
    ("weather_delay", "int"), ("nas_delay", "int"), ("security_delay", "int"),
    ("late_aircraft_delay", "int"),
]

FLIGHT_COLUMN_NAMES = [name for name, _ in FLIGHT_COLUMNS]
FIELD_INDEX = {name: i for i, name in enumerate(FLIGHT_COLUMN_NAMES)}

# Typed records as landed: the 29 columns plus where and when they landed.
RECORD_COLUMN_NAMES = FLIGHT_COLUMN_NAMES + ["src_file", "loaded_at"]

# A flight leg is identified by its schedule: date, carrier, number, origin
# and scheduled departure.
NATURAL_KEY = ["year", "month", "day", "carrier", "flight_num", "origin",
               "sched_dep_time"]

# The first characters of the header line every landing file starts with.
HEADER_PREFIX = "Year,Month,"

# The header line in full, as written by the source system.
HEADER_LINE = (
    "Year,Month,DayofMonth,DayOfWeek,DepTime,CRSDepTime,ArrTime,CRSArrTime,"
    "UniqueCarrier,FlightNum,TailNum,ActualElapsedTime,CRSElapsedTime,AirTime,"
    "ArrDelay,DepDelay,Origin,Dest,Distance,TaxiIn,TaxiOut,Cancelled,"
    "CancellationCode,Diverted,CarrierDelay,WeatherDelay,NASDelay,SecurityDelay,"
    "LateAircraftDelay"
)

_SPARK_TYPES = {"int": T.IntegerType(), "string": T.StringType()}

RECORD_SCHEMA = T.StructType(
    [T.StructField(n, _SPARK_TYPES[t], True) for n, t in FLIGHT_COLUMNS]
    + [T.StructField("src_file", T.StringType(), True),
       T.StructField("loaded_at", T.TimestampNTZType(), True)]
)

LINE_SCHEMA = T.StructType([
    T.StructField("src_file", T.StringType(), True),
    T.StructField("byte_offset", T.LongType(), True),
    T.StructField("value", T.StringType(), True),
])
