"""A fixed-order preview of a result, as shown to an operator before a write."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def preview_rows(df: DataFrame, keys: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows ordered by ``keys`` ascending, nulls first.

    Strings sort by their binary value. Spark plans sort-plus-limit as a
    per-partition top-n and a final merge, so the whole result is never
    sorted in one task.
    """
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)
