"""Writers for results as text folders, key-value lines and sorted shards.

All sinks keep Spark's ``errorifexists`` mode: an existing output folder is
refused rather than overwritten.
"""
