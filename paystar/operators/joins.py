"""Lookup joins with a checked broadcast.

A lookup side is broadcast only after its row count is measured and found
under a cap; otherwise the join is left to the planner (sort-merge, which AQE
may still turn into a broadcast or split for skew at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup row here is a key and one or two short strings (well under 200
# bytes), so this cap keeps a broadcast table under about 100 MB.
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``lookup`` for broadcast when it holds at most ``max_rows`` rows."""
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(lookup)
    return lookup


def lookup_join(left: DataFrame, lookup: DataFrame, on, how: str = "left",
                max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``left`` to a lookup table, broadcasting the lookup when proven small."""
    return left.join(broadcast_if_small(lookup, max_rows), on, how)
