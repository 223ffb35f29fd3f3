"""The metric run over logs that the catalog knows by database and table name."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.functions.dates import DateLike, previous_day, previous_month, trailing_week, within_days
from playerpulse.jobs.metric_jobs import EXAMPLE_RUN_DATE, compute_and_write
from playerpulse.operators.preview import preview_rows
from playerpulse.plans.metrics import METRIC_NAMES, metric_sql
from playerpulse.schemas import LOGIN_SCHEMA, REGISTER_SCHEMA
from playerpulse.session import run_folder
from playerpulse.sources.catalog import ensure_database, name_files, read_table
from playerpulse.sources.tables import table_path

log = logging.getLogger("playerpulse.jobs")

REPORT_SCHEMA = "metric string, source_rows long, result_rows long"


def source_period(metric: str, run_date: DateLike) -> tuple[F.Column, F.Column]:
    """First and last day of the log rows that a metric counts."""
    if metric == "wau":
        return trailing_week(run_date)
    if metric == "mau":
        return previous_month(run_date)
    return previous_day(run_date), previous_day(run_date)


def run_metrics_with_preview(logins: DataFrame, registers: DataFrame, run_date: DateLike, root: str) -> DataFrame:
    """Run all five metrics; show each one's source count and first rows before its write.

    The source rows are counted by a scan of their own, which reads one
    column of the period. Counters inside the metric's plan would cost
    nothing, but count a task twice when a lost executor makes it run again.
    """
    report = []
    for name in METRIC_NAMES:
        source = registers if name == "nru" else logins
        source_rows = within_days(source, *source_period(name, run_date)).count()

        def show(result: DataFrame) -> None:
            log.info("%s run_date=%s source_rows=%d", name, run_date, source_rows)
            print(f"{name} for {run_date}: {source_rows} source rows")
            preview_rows(result, result.columns, 20).show(20, truncate=False)

        _, written = compute_and_write(name, logins, registers, run_date, f"{root}/{name}", before_write=show)
        report.append((name, source_rows, written))
    return logins.sparkSession.createDataFrame(report, REPORT_SCHEMA)


def catalog_metrics_run(
    spark: SparkSession, tables_dir: str, run_date: DateLike = EXAMPLE_RUN_DATE, database: str | None = None,
    login_table: str = "log_login", register_table: str = "log_register", target: str | None = None,
) -> DataFrame:
    """Run the five metrics over the logs named ``database.table``.

    A table the catalog does not have yet is declared over the files in
    ``tables_dir``, without copying them; one that exists is used as it is.
    Without a name the database is a new one.
    """
    root = target or run_folder(spark, "catalog-run")
    database = database or f"game_logs_{uuid.uuid4().hex[:12]}"
    ensure_database(spark, database, f"{run_folder(spark, 'catalog')}/{database}.db")
    name_files(spark, database, login_table, table_path(tables_dir, "log_login"), LOGIN_SCHEMA)
    name_files(spark, database, register_table, table_path(tables_dir, "log_register"), REGISTER_SCHEMA)
    logins, registers = read_table(spark, database, login_table), read_table(spark, database, register_table)
    return run_metrics_with_preview(logins, registers, run_date, root)


def catalog_metrics_run_sql(run_date: str = EXAMPLE_RUN_DATE) -> str:
    """SQL (DuckDB) of the report for an ISO ``run_date``."""
    day = f"DATE '{run_date}'"
    month = f"DATE_TRUNC('month', {day})"
    periods = {"wau": (f"{day} - 7", f"{day} - 1"), "mau": (f"{month} - INTERVAL 1 MONTH", f"{month} - INTERVAL 1 DAY")}
    parts = []
    for name in METRIC_NAMES:
        first, last = periods.get(name, (f"{day} - 1", f"{day} - 1"))
        table = "log_register" if name == "nru" else "log_login"
        parts.append(
            f"SELECT '{name}' AS metric, (SELECT COUNT(*) FROM {table} WHERE CAST(created_dt AS DATE) BETWEEN {first} AND {last}) "
            f"AS source_rows, (SELECT COUNT(*) FROM ({metric_sql(name, run_date)}) m) AS result_rows"
        )
    return "\nUNION ALL\n".join(parts)
