"""The command-line runner writes the tables it is asked for."""

from pyspark.sql import functions as F

from playerpulse.__main__ import main
from playerpulse.schemas import DAU_SCHEMA
from playerpulse.session import run_folder
from playerpulse.sinks.tables import read_back
from playerpulse.sources.tables import read_registers


def test_daily_run_writes_each_metric(spark, data_root):
    tables = f"{data_root}/sf0.001"
    target = run_folder(spark, "test-cli")
    main(["daily", "--tables", tables, "--run-date", "2024-01-21", "--target", target])
    assert read_back(spark, f"{target}/dau", DAU_SCHEMA).count() > 0


def test_metric_from_rollup_equals_metric_from_log(spark, data_root):
    tables = f"{data_root}/sf0.001"
    root = run_folder(spark, "test-cli-rollup")
    main(["rollup", "--tables", tables, "--target", f"{root}/rollup"])
    main(["dau", "--tables", tables, "--run-date", "2024-01-21", "--target", f"{root}/from_log"])
    main(["dau", "--tables", tables, "--logins-rollup", f"{root}/rollup", "--run-date", "2024-01-21",
          "--target", f"{root}/from_rollup"])
    a = read_back(spark, f"{root}/from_log", DAU_SCHEMA).collect()
    b = read_back(spark, f"{root}/from_rollup", DAU_SCHEMA).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b)) and a


def test_backfill_and_requested_runs(spark, data_root):
    from playerpulse.jobs.metric_jobs import RUN_REPORT_SCHEMA

    tables = f"{data_root}/sf0.001"
    root = run_folder(spark, "test-cli-backfill")
    main(["backfill", "--metric", "nru", "--tables", tables, "--target", f"{root}/nru"])
    assert spark.read.parquet(f"{root}/nru").where("run_date IS NULL").count() == 0
    main(["requested", "--tables", tables, "--target", f"{root}/all", "--max-steps", "2"])
    first = read_back(spark, f"{root}/all/_units", RUN_REPORT_SCHEMA).count()
    main(["requested", "--tables", tables, "--target", f"{root}/all"])
    ledger = read_back(spark, f"{root}/all/_units", RUN_REPORT_SCHEMA)
    assert 0 < first < ledger.count()
    assert ledger.count() == ledger.select("metric", "run_date").distinct().count()


def test_daily_and_backfill_read_the_named_registrations(spark, data_root):
    tables = f"{data_root}/sf0.001"
    root = run_folder(spark, "test-cli-named")
    read_registers(spark, tables).withColumn("country_code", F.lit("ZZ")).createOrReplaceTempView("moved_registrations")
    named = ["--tables", tables, "--registrations-table", "moved_registrations"]
    main(["daily", *named, "--run-date", "2024-01-21", "--target", f"{root}/daily"])
    main(["backfill", *named, "--metric", "nru", "--target", f"{root}/nru"])
    for table in ("daily/nru", "nru"):
        assert [r[0] for r in spark.read.parquet(f"{root}/{table}").select("country_code").distinct().collect()] == ["ZZ"]
