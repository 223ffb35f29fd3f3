"""Writing metric results to Parquet tables.

Three ways to write, matching how a metric table is kept:

* ``append`` adds rows and deletes nothing; a rerun adds a second copy.
* ``write_unless_empty`` tests the result first and writes nothing -- no
  row, file or partition -- for an empty one.
* ``replace_partitions`` overwrites only the partitions present in the
  result (dynamic partition overwrite), so rerunning a period replaces
  that period and leaves every other one alone.

Results are small (one row per group) and are checkpointed to the shared
checkpoint folder before they are checked, counted and written, so the
plan behind them runs once and survives the loss of an executor. Before a
partitioned write the rows are clustered by the partition columns, so each
period is written as one file by one task rather than as a small file from
every task. A backfill has hundreds of small periods, and its time goes into
opening files: those of a small result are dealt to all cores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playerpulse.session import materialize


# A result of fewer rows is small: adaptive execution would write it all in one task.
SMALL_RESULT_ROWS = 1_000_000


def _by_partition(df: DataFrame, partition_by: Sequence[str], rows: int | None) -> DataFrame:
    """``df`` with the rows of each partition together; ``rows`` is their number if known."""
    if rows is not None and rows < SMALL_RESULT_ROWS:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *partition_by)
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() != "true":
        return df.repartition(*partition_by)  # the hint below is ignored then, as in batches of a stream with state
    return df.hint("rebalance", *partition_by)  # a large partition is split


def append(df: DataFrame, path: str, partition_by: Sequence[str] = (), rows: int | None = None) -> None:
    """Append ``df`` to the Parquet table at ``path``."""
    if partition_by:
        _by_partition(df, partition_by, rows).write.mode("append").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("append").parquet(path)


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], rows: int | None = None, small: bool = False
) -> None:
    """Overwrite the partitions of ``path`` that ``df`` has rows for, only those.

    ``small`` says that the result has few rows where their number is not known.
    """
    (
        _by_partition(df, partition_by, 0 if small else rows)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_unless_empty(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    replace: bool = False,
    materialized: bool = False,
) -> int:
    """Write ``df`` unless it is empty; returns the number of rows written.

    With ``replace`` the partitions in ``df`` are replaced, else rows are
    appended. An empty result writes nothing at all. Unless the caller
    says ``df`` is ``materialized`` already, it is checkpointed first.
    """
    kept = df if materialized else materialize(df)
    n = kept.count()
    if n:
        if replace:
            replace_partitions(kept, path, partition_by, n)
        else:
            append(kept, path, partition_by, n)
    return n


def read_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path`` with ``schema``'s columns in ``schema``'s order.

    Partition columns get their type from ``schema``. A path that was never
    written reads as an empty table with that schema.
    """
    try:
        table = spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    return table.select(*schema.fieldNames())
