"""Catalog tables: saving a log under a database and table name, reading it back.

The catalog is Spark's own (``spark_catalog``); a database is created with
an explicit location so that its tables live in shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if it does not exist, optionally at ``location``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")


def save_table(
    df: DataFrame, database: str, table: str, mode: str = "overwrite"
) -> str:
    """Save ``df`` as Parquet catalog table ``database.table``; returns its name."""
    name = f"{_quote(database)}.{_quote(table)}"
    df.write.mode(mode).format("parquet").saveAsTable(name)
    return name


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Catalog table ``database.table``, with the schema the catalog declares."""
    return spark.table(f"{_quote(database)}.{_quote(table)}")


def save_bucketed_table(
    df: DataFrame,
    database: str,
    table: str,
    keys: list[str],
    buckets: int,
    mode: str = "overwrite",
) -> str:
    """Save ``df`` as a Parquet catalog table bucketed and sorted by ``keys``.

    A join or aggregation on ``keys`` (or a superset of them) then reads the
    table already partitioned and needs no shuffle on this side. Choose
    ``buckets`` near the shuffle partition count of the jobs that join it.
    """
    name = f"{_quote(database)}.{_quote(table)}"
    (
        df.write.mode(mode)
        .format("parquet")
        .bucketBy(buckets, *keys)
        .sortBy(*keys)
        .saveAsTable(name)
    )
    return name


def name_files(spark: SparkSession, database: str, table: str, path: str, schema: StructType) -> bool:
    """Declare Parquet files as ``database.table`` where they lie.

    A table that exists is left as it is; returns whether a new one was made.
    """
    name = f"{_quote(database)}.{_quote(table)}"
    if spark.catalog.tableExists(name):
        return False
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    return True
