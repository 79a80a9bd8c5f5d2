"""Training-data operators: text statistics, filters, de-duplication, mixing and sharding.

Each module holds one operator with its own DataFrame interface and a
``*_job(spark, data_dir)`` entry point that applies it to a whole table.
Nothing else in the package imports this subpackage.
"""
