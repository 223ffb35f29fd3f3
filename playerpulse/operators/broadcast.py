"""Broadcasting only what is proven small.

A side is broadcast after its row count has been checked against a bound;
above the bound the plain join is kept and Spark shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast for a small dimension such as a run-date or
# period table (a few bytes per row).
MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    Counting runs the (small) plan of ``df`` once; callers pass tables that
    are already cheap to compute, such as a list of requested dates.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
