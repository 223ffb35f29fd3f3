"""Jobs that exercise how metric tables are written and how logs are read.

* ``sink_append`` -- appending never deletes: a rerun adds a second copy.
* ``sink_skip_empty`` -- an empty result writes nothing at all.
* ``dau_replace_by_period`` / ``retention_replace_by_period`` -- a table
  partitioned by its period column, where each write replaces only its
  own period, so reruns leave no duplicates.
* ``scan_catalog_table`` -- the login log saved as a named catalog table
  and read back by database and table name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from playerpulse.jobs.metric_jobs import compute_and_write
from playerpulse.plans.metrics import dau, retention
from playerpulse.schemas import DAU_SCHEMA, RETENTION_SCHEMA
from playerpulse.session import run_folder
from playerpulse.sinks.tables import read_back, write_unless_empty
from playerpulse.sources.catalog import ensure_database, read_table, save_table
from playerpulse.sources.tables import read_logins, read_registers


def append_runs(
    spark: SparkSession, tables_dir: str, run_dates: list[str], target: str
) -> DataFrame:
    """Append the DAU result of each run date, in order, to ``target``."""
    logins, registers = read_logins(spark, tables_dir), read_registers(spark, tables_dir)
    for run_date in run_dates:
        compute_and_write("dau", logins, registers, run_date, target)
    return read_back(spark, target, DAU_SCHEMA)


def sink_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DAU for 2024-01-21 and 2024-01-22, then 2024-01-21 again, appended."""
    target = f"{run_folder(spark, 'sink-append')}/dau"
    return append_runs(spark, tables_dir, ["2024-01-21", "2024-01-22", "2024-01-21"], target)


def sink_skip_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DAU for 2024-01-21, then for 2025-06-15, a day without logins."""
    target = f"{run_folder(spark, 'sink-skip-empty')}/dau"
    return append_runs(spark, tables_dir, ["2024-01-21", "2025-06-15"], target)


def replace_runs(
    spark: SparkSession,
    tables_dir: str,
    metric: str,
    run_dates: list[str],
    target: str,
) -> DataFrame:
    """Write ``metric`` for each run date, replacing that run's period partition."""
    logins, registers = read_logins(spark, tables_dir), read_registers(spark, tables_dir)
    if metric == "dau":
        build, period_col, schema = (lambda r: dau(logins, registers, r)), "login_date", DAU_SCHEMA
    elif metric == "retention":
        build, period_col, schema = (lambda r: retention(logins, registers, r)), "curr_date", RETENTION_SCHEMA
    else:
        raise ValueError(f"no period partition for {metric!r}")
    for run_date in run_dates:
        write_unless_empty(build(run_date), target, partition_by=[period_col], replace=True)
    return read_back(spark, target, schema)


def dau_replace_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DAU for 2024-01-21, 2024-02-10, then 2024-01-21 again, replacing by day."""
    target = f"{run_folder(spark, 'dau-replace')}/dau"
    return replace_runs(spark, tables_dir, "dau", ["2024-01-21", "2024-02-10", "2024-01-21"], target)


def retention_replace_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention for 2024-01-21, 2024-01-22, then 2024-01-21 again, by activity day."""
    target = f"{run_folder(spark, 'retention-replace')}/retention"
    return replace_runs(
        spark, tables_dir, "retention", ["2024-01-21", "2024-01-22", "2024-01-21"], target
    )


def scan_catalog_table(
    spark: SparkSession, tables_dir: str, database: str | None = None, table: str = "log_login"
) -> DataFrame:
    """Save the login log as catalog table ``database.table``; read it by name.

    Without a name the database is a new one. A table that exists is left
    as it is, and reported.
    """
    database = database or f"game_logs_{uuid.uuid4().hex[:12]}"
    if spark.catalog.databaseExists(database) and spark.catalog.tableExists(f"{database}.{table}"):
        raise ValueError(f"table {database}.{table} exists already")
    location = f"{run_folder(spark, 'catalog')}/{database}.db"
    ensure_database(spark, database, location)
    save_table(read_logins(spark, tables_dir), database, table)
    return read_table(spark, database, table)


def bucket_registrations(
    spark: SparkSession,
    tables_dir: str,
    database: str = "game_logs",
    table: str = "log_register_by_user",
    buckets: int = 64,
    location: str | None = None,
) -> DataFrame:
    """Save the registration log bucketed by (``uid, env_code, game_id``).

    The active-user metrics join every login period against the whole
    registration history on exactly these keys; reading this table instead
    of the raw log removes the shuffle of that history from every run.
    Returns the bucketed table, read by name.
    """
    from playerpulse.operators.joins import USER_KEYS
    from playerpulse.sources.catalog import save_bucketed_table

    ensure_database(spark, database, location or f"{run_folder(spark, 'catalog')}/{database}.db")
    save_bucketed_table(read_registers(spark, tables_dir), database, table, list(USER_KEYS), buckets)
    return read_table(spark, database, table)


def refresh_user_day_rollup(
    logins: DataFrame, target: str, first: str | None = None, last: str | None = None
) -> int:
    """Rebuild the rollup's day partitions in ``[first, last]`` (an end left out is open).

    Only the days present in the rebuilt range are replaced; run it for the
    last few days each day to take in late rows. Returns rows written.
    """
    from playerpulse.functions.dates import within_days
    from playerpulse.plans.rollup import user_day_rollup

    period = logins
    if first is not None or last is not None:
        period = within_days(logins, first or "1900-01-01", last or "9000-01-01")
    return write_unless_empty(user_day_rollup(period), target, partition_by=["created_dt"], replace=True)


def user_day_rollup(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The user-day rollup of the whole login log, written and read back."""
    from playerpulse.plans.rollup import ROLLUP_SCHEMA

    path = target or f"{run_folder(spark, 'rollup')}/user_day"
    refresh_user_day_rollup(read_logins(spark, tables_dir), path)
    return read_back(spark, path, ROLLUP_SCHEMA)
