"""airtally: airline on-time analytics as Spark DataFrame jobs.

The package reads raw on-time CSV lines or typed flight records and computes
airport rankings, carrier popularity, delay rates, route statistics, record
hygiene reports, network measures, streaming counts and learned predictors.
Every job is a lazy DataFrame plan, so Catalyst prunes columns, pushes filters
into the Parquet scan and combines aggregates map-side before any shuffle.
"""

__version__ = "0.1.0"
