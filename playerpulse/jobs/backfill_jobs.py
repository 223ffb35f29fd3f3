"""Backfill jobs: every requested run date of a metric in one job.

The requested dates come from ``run_requests``; a repeated request is one
run and a null run date is skipped. Results carry a ``run_date`` column
and are appended to the metric's table as they are (the table is small:
one row per group and run date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playerpulse.plans.backfill import backfill, requested_run_dates
from playerpulse.session import materialize, run_folder
from playerpulse.sinks.tables import write_unless_empty
from playerpulse.sources.tables import read_logins, read_registers, read_run_requests


def run_backfill(
    spark: SparkSession, metric: str, tables_dir: str, target: str | None = None,
    logins: DataFrame | None = None, registers: DataFrame | None = None,
) -> DataFrame:
    """Compute ``metric`` for all its requested run dates and append it to ``target``.

    The logs are those of ``tables_dir`` unless given.
    """
    logins = read_logins(spark, tables_dir) if logins is None else logins
    registers = read_registers(spark, tables_dir) if registers is None else registers
    target = target or f"{run_folder(spark, metric + '-backfill')}/{metric}"
    runs = requested_run_dates(read_run_requests(spark, tables_dir), metric)
    result = backfill(metric, logins, registers, runs)
    result = materialize(result)
    write_unless_empty(result, target, partition_by=["run_date"], materialized=True)
    return result


def dau_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily active users for every requested ``dau`` run date."""
    return run_backfill(spark, "dau", tables_dir)


def wau_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing-week active users for every requested ``wau`` run date."""
    return run_backfill(spark, "wau", tables_dir)


def mau_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous-month active users for every requested ``mau`` run date."""
    return run_backfill(spark, "mau", tables_dir)


def nru_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly registered users for every requested ``nru`` run date."""
    return run_backfill(spark, "nru", tables_dir)


def retention_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention for every requested ``retention`` run date."""
    return run_backfill(spark, "retention", tables_dir)
