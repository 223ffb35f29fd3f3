"""Reading relational-database tables through Spark's JDBC source.

Reads are split on a numeric column into id ranges, one task per range,
so a large table is pulled in parallel instead of through one connection.
Spark's ranges are half-open strides between the bounds, with the first
and last range open-ended, so no row is lost or read twice at an edge and
rows outside ``[lower, upper]`` still land in the end ranges.

Connection settings (URL, user, password, driver) come from the caller;
nothing here looks up secrets.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_by_id_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    id_column: str,
    num_ranges: int,
    properties: Mapping[str, str] | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_ranges`` parallel ranges of ``id_column``.

    ``bounds`` are the smallest and largest id; when omitted they are read
    with one ``MIN``/``MAX`` query pushed to the database.
    """
    props = dict(properties or {})
    if bounds is None:
        probe = (
            spark.read.jdbc(url, f"(SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {table}) b", properties=props)
            .select(F.col("lo").cast("long"), F.col("hi").cast("long"))
            .first()
        )
        lo, hi = (probe[0] or 0), (probe[1] or 0)
    else:
        lo, hi = bounds
    return spark.read.jdbc(
        url,
        table,
        column=id_column,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=max(1, num_ranges),
        properties=props,
    )
