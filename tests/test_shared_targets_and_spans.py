"""Jobs sharing a target, rows arriving later, and logs of other dates."""

import datetime as dt

import pytest
from helpers import norm

from playerpulse.functions.dates import in_days
from playerpulse.jobs import incremental, metric_jobs, table_jobs
from playerpulse.plans import activity, metrics
from playerpulse.plans.forecast import dau_forecast
from playerpulse.schemas import DAU_SCHEMA
from playerpulse.session import run_folder
from playerpulse.sinks.tables import read_back
from playerpulse.sources.tables import read_logins, read_registers



def test_rows_after_the_last_bookmark_are_read(spark, data_root):
    logins, registers = (read(spark, f"{data_root}/sf0.001") for read in (read_logins, read_registers))
    root = run_folder(spark, "test-late-ids")
    middle = logins.selectExpr("cast((min(id) + max(id)) / 2 as long)").first()[0]
    incremental.refresh_dau_by_bookmark(spark, logins.where(f"id <= {middle}"), registers, root, 2000)
    got = incremental.refresh_dau_by_bookmark(spark, logins, registers, root, 2000)
    assert norm(got.collect()) == norm(metrics.dau_every_day(logins, registers).collect())


@pytest.mark.parametrize("requested_first", [True, False])
def test_daily_and_requested_runs_share_a_target(spark, data_root, requested_first):
    tables = f"{data_root}/sf0.001"
    logins, registers = read_logins(spark, tables), read_registers(spark, tables)
    root = run_folder(spark, "test-shared")
    requests = spark.createDataFrame([(1, "dau", dt.date(2024, 2, 10))], "request_id long, metric string, run_date date")
    jobs = [
        lambda: metric_jobs.daily_metrics_run(spark, tables, "2024-01-21", root),
        lambda: incremental.run_requested_units(spark, logins, registers, requests, root),
    ]
    for job in reversed(jobs) if requested_first else jobs:
        job()
    expected = metrics.dau(logins, registers, "2024-01-21").union(metrics.dau(logins, registers, "2024-02-10"))
    assert norm(read_back(spark, f"{root}/dau", DAU_SCHEMA).collect()) == norm(expected.collect())


def made_up_logins(spark, days, users):
    rows = [(i, 1, u, f"{day} 10:00:00") for i, day in enumerate(days) for u in range(users(day))]
    return spark.createDataFrame(rows, "id long, game_id long, uid long, at string").selectExpr(
        "id", "game_id", "uid", "'prod' env_code", "'web' os_code", "cast(at as timestamp_ntz) created_dt"
    )


def test_forecast_and_anomalies_follow_the_log(spark):
    days = [dt.date(2024, 4, 20) + dt.timedelta(days=i) for i in range(60)]
    outage = days[45]
    logins = made_up_logins(spark, [dt.date(1970, 1, 1), *days], lambda day: 1 if day == outage else 5)
    flagged = activity.dau_anomalies(logins).where("active_users = 1").collect()
    assert [(r.activity_date, r.z_score) for r in flagged] == [(outage, None)]
    assert dau_forecast(logins).selectExpr("min(forecast_date)").first()[0] == days[-1] + dt.timedelta(days=1)


def test_anomalies_reach_quiet_days_at_both_ends(spark):
    days = [dt.date(2024, 2, 1) + dt.timedelta(days=i) for i in range(100)]
    users = {day: 2 if i < 35 else 250 for i, day in enumerate(days)} | {days[30]: 1, days[-1]: 1}
    strays = [dt.date(1970, 1, 1), dt.date(2999, 1, 1)]
    logins = made_up_logins(spark, [*strays, *days], lambda day: users.get(day, 1))
    flagged = {r.activity_date: r.active_users for r in activity.dau_anomalies(logins).collect()}
    assert flagged[days[30]] == 1 and flagged[days[-1]] == 1 and max(flagged) == days[-1]


def test_a_game_that_starts_after_the_span_has_zero_rows(spark):
    registers = made_up_logins(spark, [dt.date(2024, 6, 1)], lambda day: 3)
    found = activity.cumulative_registered_users(registers, "2024-01-01", "2024-01-03").collect()
    assert [(r.registered_users, r.new_users) for r in found] == [(0, 0)] * 3


def test_distant_days_are_pushed_as_separate_ranges(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")  # the plan shows all filters
    logins = read_logins(spark, f"{data_root}/sf0.001")
    plan = in_days(logins, ["1970-01-01", "2024-01-20"])._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan[plan.index("PushedFilters") :].split("\n")[0]
    assert "Or(" in pushed and "1970-01-02" in pushed and "2024-01-20" in pushed


def test_an_existing_catalog_table_is_left_alone(spark, data_root):
    tables = f"{data_root}/sf0.001"
    assert table_jobs.scan_catalog_table(spark, tables, "kept_logs").count() > 0
    with pytest.raises(ValueError, match="exists already"):
        table_jobs.scan_catalog_table(spark, tables, "kept_logs")
