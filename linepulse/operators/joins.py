"""Join helpers: broadcast a side only behind a checked row bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# dimension tables above this many rows are left to the planner (sort-merge or AQE's
# runtime broadcast decision) instead of being forced into every task's memory
DEFAULT_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` if it provably holds at most ``max_rows`` rows, else return it as is.

    The check runs one ``limit(max_rows + 1).count()`` job, which stops early on a
    big table, so the size bound is measured rather than assumed.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
