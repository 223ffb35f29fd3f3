"""Correcting stored metric tables after log rows arrived late.

A metric table is partitioned by run date. A correction compares it with the
results that the logs give now and replaces only the partitions that differ,
so correcting again, or after a stop midway, does what is left to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from playerpulse.plans.backfill import backfill
from playerpulse.plans.metrics import METRIC_NAMES
from playerpulse.plans.published import published, run_table, user_days
from playerpulse.schemas import METRIC_SCHEMAS
from playerpulse.session import materialize, run_folder, written_once
from playerpulse.sinks.tables import read_back, replace_partitions, write_unless_empty
from playerpulse.sources.tables import read_logins, read_registers, read_run_requests

COUNT_COLUMNS = {"dau": "login_count", "wau": "login_count", "mau": "login_count", "nru": "register_count", "retention": "ret_count"}


def read_metric_runs(spark: SparkSession, metric: str, path: str) -> DataFrame:
    """The table of ``metric`` at ``path`` with the run date of each row."""
    return read_back(spark, path, StructType([StructField("run_date", DateType()), *METRIC_SCHEMAS[metric].fields]))


def correct_metric_table(metric: str, current: DataFrame, path: str) -> DataFrame:
    """Make the table at ``path`` hold ``current`` for the run dates of either.

    Returns one row per run date that was wrong: ``rows_missing`` (added),
    ``rows_withdrawn`` (removed) and ``rows_changed`` (another count). A run
    date that has no current row at all keeps its partition; late rows only
    add to a log, so they never empty a result.
    """
    current = materialize(current)
    count = COUNT_COLUMNS[metric]
    keys = ["run_date", *(c for c in METRIC_SCHEMAS[metric].fieldNames() if c != count)]
    # Grouping matches null keys, which a join would not.
    now = current.select(*keys, F.col(count).alias("now"), F.lit(None).cast("long").alias("stored"))
    stored = read_metric_runs(current.sparkSession, metric, path).select(*keys, F.lit(None).cast("long").alias("now"), F.col(count).alias("stored"))
    rows = now.unionByName(stored).groupBy(*keys).agg(F.max("now").alias("now"), F.max("stored").alias("stored"))
    wrong = materialize(
        rows.where("NOT now <=> stored").groupBy("run_date").agg(
            F.count_if(F.col("stored").isNull()).alias("rows_missing"),
            F.count_if(F.col("now").isNull()).alias("rows_withdrawn"),
            F.count_if(F.col("now") != F.col("stored")).alias("rows_changed"),
        )
    )
    corrected = materialize(current.join(wrong, "run_date", "left_semi"))
    n = corrected.count()
    if n:
        replace_partitions(corrected, path, ["run_date"], n)
    return wrong


def metric_corrections(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish every requested run as it saw the logs, then correct all five tables.

    The tables are ``<root>/<metric>``. Returns one row per requested metric
    and run date with the rows that late arrivals had made wrong.
    """
    logins, registers = read_logins(spark, tables_dir), read_registers(spark, tables_dir)
    requests = read_run_requests(spark, tables_dir).where("run_date IS NOT NULL").select("metric", "run_date").distinct()
    requests = materialize(requests.where(F.col("metric").isin(*METRIC_NAMES)))
    dates = [row["run_date"] for row in requests.select("run_date").distinct().collect()]  # at most one per calendar day
    runs = materialize(run_table(logins, registers, dates))
    days = written_once(user_days(logins), "user-days")
    root = root or run_folder(spark, "corrected-metrics")
    found = None
    for metric in METRIC_NAMES:
        asked = requests.where(F.col("metric") == metric).select("run_date")
        path = f"{root}/{metric}"
        seen = published(metric, days, registers, runs.join(asked, "run_date", "left_semi"))
        write_unless_empty(seen, path, partition_by=["run_date"], replace=True)
        wrong = correct_metric_table(metric, backfill(metric, logins, registers, asked), path)
        wrong = wrong.withColumn("metric", F.lit(metric))
        found = wrong if found is None else found.unionByName(wrong)
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_missing", "rows_withdrawn", "rows_changed")]
    return requests.join(found, ["metric", "run_date"], "left").select("metric", "run_date", *counts)
