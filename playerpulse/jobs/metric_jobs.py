"""The metric jobs: read both logs, compute one metric for a run date, write it.

Each job takes the run date as an argument (never the clock), appends a
non-empty result to its metric table and writes nothing for an empty one.
Retention drops null-typed columns before its write. The functions with a
``(spark, tables_dir)`` signature run a job over a folder of
``<table>.parquet`` logs; without a ``target`` they write into a new
folder under the session's shared checkpoint folder.

``run_date`` defaults to 2024-01-21 (``mau``: 2024-02-01), the reporting
day used throughout this project's examples and tests.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from playerpulse.functions.dates import DateLike, to_date_value
from playerpulse.operators.projections import drop_null_fields
from playerpulse.plans.metrics import METRIC_NAMES, metric_frame
from playerpulse.session import materialize, run_folder
from playerpulse.sinks.tables import write_unless_empty
from playerpulse.sources.tables import read_logins, read_registers

log = logging.getLogger("playerpulse.jobs")

EXAMPLE_RUN_DATE = "2024-01-21"
EXAMPLE_MONTH_RUN_DATE = "2024-02-01"

RUN_REPORT_SCHEMA = StructType(
    [
        StructField("metric", StringType()),
        StructField("run_date", DateType()),
        StructField("rows_written", LongType()),
    ]
)


def compute_and_write(
    name: str,
    logins: DataFrame,
    registers: DataFrame,
    run_date: DateLike,
    target: str,
    before_write: Callable[[DataFrame], None] | None = None,
) -> tuple[DataFrame, int]:
    """Compute metric ``name`` for ``run_date`` and append it to ``target``.

    The rows go to the run date's partition of the table, the layout that
    backfills and requested runs use too, so all may share one target.
    ``before_write`` is called with the computed result first.

    Returns the result, computed once into the checkpoint folder, and the
    number of rows written: 0 when the result was empty and nothing was
    written.
    """
    result = metric_frame(name, logins, registers, run_date)
    if name == "retention":
        result = drop_null_fields(result)
    result = materialize(result)
    if before_write is not None:
        before_write(result)
    n = write_unless_empty(result, f"{target}/run_date={to_date_value(run_date)}", materialized=True)
    log.info("%s run_date=%s rows_written=%d target=%s", name, run_date, n, target)
    return result, n


def run_metric_job(
    spark: SparkSession,
    name: str,
    tables_dir: str,
    run_date: DateLike,
    target: str | None = None,
) -> DataFrame:
    """Run one metric job over the logs in ``tables_dir``; returns its rows."""
    target = target or f"{run_folder(spark, name)}/{name}"
    result, _ = compute_and_write(
        name, read_logins(spark, tables_dir), read_registers(spark, tables_dir), run_date, target
    )
    return result


def dau_job(spark: SparkSession, tables_dir: str, run_date: DateLike = EXAMPLE_RUN_DATE, target: str | None = None) -> DataFrame:
    """Daily active users for the day before ``run_date``, appended to ``dau``."""
    return run_metric_job(spark, "dau", tables_dir, run_date, target)


def wau_job(spark: SparkSession, tables_dir: str, run_date: DateLike = EXAMPLE_RUN_DATE, target: str | None = None) -> DataFrame:
    """Active users over the seven days before ``run_date``, appended to ``wau``."""
    return run_metric_job(spark, "wau", tables_dir, run_date, target)


def mau_job(spark: SparkSession, tables_dir: str, run_date: DateLike = EXAMPLE_MONTH_RUN_DATE, target: str | None = None) -> DataFrame:
    """Active users over the month before ``run_date``'s month, appended to ``mau``."""
    return run_metric_job(spark, "mau", tables_dir, run_date, target)


def nru_job(spark: SparkSession, tables_dir: str, run_date: DateLike = EXAMPLE_RUN_DATE, target: str | None = None) -> DataFrame:
    """Newly registered users on the day before ``run_date``, appended to ``nru``."""
    return run_metric_job(spark, "nru", tables_dir, run_date, target)


def retention_job(spark: SparkSession, tables_dir: str, run_date: DateLike = EXAMPLE_RUN_DATE, target: str | None = None) -> DataFrame:
    """Retention for the day before ``run_date``, appended to ``retention``."""
    return run_metric_job(spark, "retention", tables_dir, run_date, target)


def daily_metrics_run(
    spark: SparkSession,
    tables_dir: str,
    run_date: DateLike = EXAMPLE_RUN_DATE,
    target_root: str | None = None,
) -> DataFrame:
    """Run all five metric jobs for ``run_date``; report rows written by each.

    Each non-empty result is appended to ``<target_root>/<metric>``. The
    report has one row per metric with ``rows_written`` (0 when the result
    was empty and nothing was written). Rerunning appends the rows again.
    """
    root = target_root or run_folder(spark, "daily")
    return write_all_metrics(read_logins(spark, tables_dir), read_registers(spark, tables_dir), run_date, root)


def write_all_metrics(logins: DataFrame, registers: DataFrame, run_date: DateLike, root: str) -> DataFrame:
    """Append all five metrics of ``run_date`` to the tables under ``root``; report the rows."""
    report = []
    for name in METRIC_NAMES:
        _, n = compute_and_write(name, logins, registers, run_date, f"{root}/{name}")
        report.append((name, to_date_value(run_date), n))
    return logins.sparkSession.createDataFrame(report, RUN_REPORT_SCHEMA)


def daily_metrics_run_sql(run_date: str) -> str:
    """SQL (DuckDB) of the ``daily_metrics_run`` report for an ISO ``run_date``."""
    from playerpulse.plans.metrics import metric_sql

    parts = [
        f"SELECT '{name}' AS metric, DATE '{run_date}' AS run_date, "
        f"(SELECT COUNT(*) FROM ({metric_sql(name, run_date)}) m) AS rows_written"
        for name in METRIC_NAMES
    ]
    return "\nUNION ALL\n".join(parts)
