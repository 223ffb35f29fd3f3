"""Plan shape: pushed date bounds, pruned columns, no Python, top-k before shuffle."""

import contextlib
import io

import pytest

from playerpulse.plans import activity, metrics
from playerpulse.sources.tables import read_logins, read_registers


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def logs(spark, sf001):
    return read_logins(spark, sf001), read_registers(spark, sf001)


@pytest.mark.parametrize("name", ["dau", "wau", "mau", "nru", "retention"])
def test_metrics_run_without_python_and_push_bounds(logs, name):
    logins, registers = logs
    text = plan_text(metrics.metric_frame(name, logins, registers, "2024-01-21"))
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "GreaterThanOrEqual(created_dt" in text or "LessThan(created_dt" in text


def test_scan_reads_only_used_columns(logs):
    logins, registers = logs
    text = plan_text(metrics.dau(logins, registers, "2024-01-21"))
    assert "item_id" not in text and " id#" not in text


def test_top_users_limit_runs_before_the_shuffle(logs):
    logins, _ = logs
    text = plan_text(activity.top_users_by_logins(logins))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_bucketed_registrations_need_no_shuffle(spark, sf001):
    from playerpulse.jobs.table_jobs import bucket_registrations

    logins = read_logins(spark, sf001)
    bucketed = bucket_registrations(spark, sf001, database="plan_test", buckets=4)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(metrics.dau(logins, bucketed, "2024-01-21"))
        plain = plan_text(metrics.dau(logins, read_registers(spark, sf001), "2024-01-21"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "Bucketed: true" in text
    assert text.count("Arguments: hashpartitioning") == plain.count("Arguments: hashpartitioning") - 2


def _final_plan(df):
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue().split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name",
    ["stickiness", "os_share", "cumulative", "activation", "late_rows", "forecast", "rolling", "lifecycle"],
)
def test_each_input_is_scanned_once(spark, sf001, name):
    from playerpulse.plans import forecast, quality, users

    logins, registers = read_logins(spark, sf001), read_registers(spark, sf001)
    build = {
        "stickiness": lambda: activity.stickiness_ratio(logins),
        "os_share": lambda: activity.os_share_daily(logins),
        "cumulative": lambda: activity.cumulative_registered_users(registers),
        "activation": lambda: users.activation_within_days(logins, registers),
        "late_rows": lambda: quality.late_rows_per_day(logins),
        "forecast": lambda: forecast.dau_forecast(logins),
        "rolling": lambda: activity.rolling_30day_active(logins),
        "lifecycle": lambda: users.lifecycle_states(logins),
    }[name]
    text = _final_plan(build())
    for table in ("log_login", "log_register"):
        scans = [line for line in text.splitlines() if "FileScan" in line and table in line]
        assert len(scans) <= 1, (table, scans)


def test_day_list_filter_pushes_a_range_to_the_scan(spark, sf001):
    from playerpulse.functions.dates import in_days

    text = plan_text(in_days(read_logins(spark, sf001), ["2024-02-29", "2023-12-31", "2024-01-20", "2024-01-20"]))
    pushed = next(line for line in text.splitlines() if "PushedFilters" in line)
    assert "GreaterThanOrEqual(created_dt,2023-12-31T00:00)" in pushed
    assert "LessThan(created_dt,2024-03-01T00:00)" in pushed
