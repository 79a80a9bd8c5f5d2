"""Joins against lookup tables whose size is checked before broadcasting.

A lookup (airports, carriers, aircraft register) is broadcast only after its
row count is measured and found under a limit; larger ones fall back to a
shuffled join, so a lookup that grows with the data never overwhelms memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups up to this many rows are shipped to every task instead of shuffling
# the large side. Airport and carrier code spaces (3 and 2 characters) stay
# far below it.
BROADCAST_ROW_LIMIT = 200_000


def sized_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(lookup)`` if it has at most ``max_rows`` rows, else unchanged."""
    n = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if n <= max_rows else lookup
