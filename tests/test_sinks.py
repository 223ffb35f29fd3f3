"""How metric tables are written: append, skip-empty, replace-by-period."""

import os

from pyspark.sql import functions as F

from helpers import norm
from playerpulse.jobs import metric_jobs
from playerpulse.operators.projections import drop_null_fields, with_null_field
from playerpulse.plans import metrics
from playerpulse.schemas import DAU_SCHEMA
from playerpulse.session import run_folder
from playerpulse.sinks.tables import append, read_back, write_unless_empty
from playerpulse.sources.tables import read_logins, read_registers


def test_append_twice_doubles(spark, sf001):
    target = f"{run_folder(spark, 'test-append')}/dau"
    df = metrics.dau(read_logins(spark, sf001), read_registers(spark, sf001), "2024-01-21")
    append(df, target)
    append(df, target)
    back = read_back(spark, target, DAU_SCHEMA).collect()
    rows = df.collect()
    assert norm(back) == norm(rows + rows)


def test_replace_twice_keeps_one_copy_and_other_days(spark, sf001):
    target = f"{run_folder(spark, 'test-replace')}/dau"
    logins, registers = read_logins(spark, sf001), read_registers(spark, sf001)
    a = metrics.dau(logins, registers, "2024-01-21")
    b = metrics.dau(logins, registers, "2024-01-25")
    for df in (a, b, a):
        write_unless_empty(df, target, partition_by=["login_date"], replace=True)
    back = read_back(spark, target, DAU_SCHEMA).collect()
    assert norm(back) == norm(a.collect() + b.collect())


def test_empty_result_writes_nothing(spark, sf001):
    target = f"{run_folder(spark, 'test-empty')}/dau"
    empty = metrics.dau(read_logins(spark, sf001), read_registers(spark, sf001), "2025-06-15")
    assert write_unless_empty(empty, target) == 0
    assert not os.path.exists(target.replace("file:", ""))
    back = read_back(spark, target, DAU_SCHEMA)
    assert back.count() == 0 and back.schema == DAU_SCHEMA


def test_job_appends_and_reports_rows(spark, sf001):
    root = run_folder(spark, "test-daily")
    report = metric_jobs.daily_metrics_run(spark, sf001, "2024-01-21", root).collect()
    assert [r["metric"] for r in report] == ["dau", "wau", "mau", "nru", "retention"]
    dau_rows = dict((r["metric"], r["rows_written"]) for r in report)["dau"]
    assert read_back(spark, f"{root}/dau", DAU_SCHEMA).count() == dau_rows
    metric_jobs.daily_metrics_run(spark, sf001, "2024-01-21", root)
    assert read_back(spark, f"{root}/dau", DAU_SCHEMA).count() == 2 * dau_rows


def test_drop_null_fields_goes_by_type(spark):
    df = spark.range(3).withColumn("typed_nulls", F.lit(None).cast("string"))
    cleaned = drop_null_fields(with_null_field(df, "untyped"))
    assert cleaned.columns == ["id", "typed_nulls"]
