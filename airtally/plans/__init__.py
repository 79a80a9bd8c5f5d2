"""Query plans. Each module holds DataFrame functions (input tables in, result
out) and ``*_job(spark, data_dir)`` entry points that load the landed tables
from a data folder and run them. Reference SQL for DuckDB sits beside a query
as a ``*_SQL`` constant where the result can be stated in SQL."""
