"""Size-checked broadcasting.

A dimension is broadcast only after its size has been checked against a
bound; beyond the bound the join is left to the planner, which shuffles both
sides (and adaptive execution may still broadcast at run time).  The check
first reads the optimiser's size estimate (free, no job); only when that
estimate is unavailable or too large are the rows counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows of a dimension that may be shipped to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000

# Upper bound on the optimiser's size estimate (on-disk bytes for file scans,
# so it is scaled by a decompression factor) that is broadcast without counting.
ESTIMATE_LIMIT_BYTES = 8 * 1024 * 1024
DECOMPRESSION_FACTOR = 10


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimiser's size estimate for ``df``, or None when not available."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it is provably small, else ``df`` unchanged."""
    est = estimated_bytes(df)
    if est is not None and est * DECOMPRESSION_FACTOR <= ESTIMATE_LIMIT_BYTES:
        return F.broadcast(df)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
