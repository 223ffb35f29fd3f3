"""Schemas of the input logs and of the metric tables.

Input logs are read with a declared schema, so an empty or partial input
keeps its types and a metric over an empty period still has its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LOGIN_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("item_id", StringType()),
        StructField("env_code", StringType()),
        StructField("game_id", LongType()),
        StructField("os_code", StringType()),
        StructField("uid", LongType()),
        StructField("created_dt", TimestampNTZType()),
    ]
)

REGISTER_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("item_id", StringType()),
        StructField("env_code", StringType()),
        StructField("game_id", LongType()),
        StructField("country_code", StringType()),
        StructField("uid", LongType()),
        StructField("created_dt", TimestampNTZType()),
    ]
)

RUN_REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("metric", StringType()),
        StructField("run_date", DateType()),
        StructField("requested_at", TimestampNTZType()),
    ]
)

DAU_SCHEMA = StructType(
    [
        StructField("env_code", StringType()),
        StructField("game_id", LongType()),
        StructField("login_date", DateType()),
        StructField("country_code", StringType()),
        StructField("os_code", StringType()),
        StructField("login_count", LongType()),
    ]
)

PERIOD_ACTIVE_SCHEMA = StructType(
    [
        StructField("env_code", StringType()),
        StructField("game_id", LongType()),
        StructField("country_code", StringType()),
        StructField("os_code", StringType()),
        StructField("login_start_date", DateType()),
        StructField("login_end_date", DateType()),
        StructField("login_count", LongType()),
    ]
)

NRU_SCHEMA = StructType(
    [
        StructField("env_code", StringType()),
        StructField("game_id", LongType()),
        StructField("country_code", StringType()),
        StructField("register_date", DateType()),
        StructField("register_count", LongType()),
    ]
)

RETENTION_SCHEMA = StructType(
    [
        StructField("game_id", LongType()),
        StructField("env_code", StringType()),
        StructField("reg_date", DateType()),
        StructField("ret_count", LongType()),
        StructField("curr_date", DateType()),
    ]
)

# Output schema of each metric table, by table name.
METRIC_SCHEMAS = {
    "dau": DAU_SCHEMA,
    "wau": PERIOD_ACTIVE_SCHEMA,
    "mau": PERIOD_ACTIVE_SCHEMA,
    "nru": NRU_SCHEMA,
    "retention": RETENTION_SCHEMA,
}


def require_columns(df: DataFrame, *names: str) -> None:
    """Fail early, with the missing names, when ``df`` lacks a column."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; have {df.columns}")
