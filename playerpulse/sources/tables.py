"""Reading the logs from Parquet folders or files, with declared schemas.

A declared schema keeps column types fixed whatever the files hold, lets
Spark skip schema inference over many files, and means the scan reads
only the columns a plan uses (``ReadSchema`` in ``explain``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playerpulse.schemas import LOGIN_SCHEMA, REGISTER_SCHEMA, RUN_REQUEST_SCHEMA


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet file or folder, read with ``schema``."""
    return spark.read.schema(schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """The file of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The login log, ``log_login``."""
    return read_parquet(spark, table_path(tables_dir, "log_login"), LOGIN_SCHEMA)


def read_registers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registration log, ``log_register``."""
    return read_parquet(spark, table_path(tables_dir, "log_register"), REGISTER_SCHEMA)


def read_run_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run dates asked of the metric jobs, ``run_requests``."""
    return read_parquet(
        spark, table_path(tables_dir, "run_requests"), RUN_REQUEST_SCHEMA
    )
