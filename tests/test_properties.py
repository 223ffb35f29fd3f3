"""Laws the metrics obey whatever the data."""

import pytest
from pyspark.sql import functions as F

from helpers import norm
from playerpulse.plans import activity, metrics, users
from playerpulse.sources.tables import read_logins, read_registers


@pytest.fixture(scope="module")
def logs(spark, sf001):
    return read_logins(spark, sf001), read_registers(spark, sf001)


@pytest.mark.parametrize("name", ["dau", "wau", "mau", "nru", "retention"])
def test_repeated_logins_change_nothing(logs, name):
    logins, registers = logs
    run = "2024-02-01" if name == "mau" else "2024-01-21"
    once = metrics.metric_frame(name, logins, registers, run).collect()
    twice = metrics.metric_frame(name, logins.unionByName(logins), registers, run).collect()
    assert norm(once) == norm(twice)


def test_repeated_registrations_double_only_retention(logs):
    logins, registers = logs
    doubled = registers.unionByName(registers)
    for name in ["dau", "wau", "nru"]:
        a = metrics.metric_frame(name, logins, registers, "2024-01-21").collect()
        b = metrics.metric_frame(name, logins, doubled, "2024-01-21").collect()
        assert norm(a) == norm(b), name
    a = metrics.retention(logins, registers, "2024-01-21")
    b = metrics.retention(logins, doubled, "2024-01-21")
    expected = a.withColumn("ret_count", F.col("ret_count") * 2).collect()
    assert norm(b.collect()) == norm(expected)


def test_daily_count_never_exceeds_weekly(logs):
    logins, registers = logs
    keys = ["env_code", "game_id", "country_code", "os_code"]
    d = metrics.dau(logins, registers, "2024-01-21").select(*keys, "login_count")
    w = metrics.wau(logins, registers, "2024-01-21").select(*keys, F.col("login_count").alias("w"))
    joined = d.join(w, [d[k].eqNullSafe(w[k]) for k in keys], "left")
    assert joined.where(F.col("w").isNull() | (F.col("login_count") > F.col("w"))).count() == 0


def test_january_reports_previous_december(logs):
    logins, registers = logs
    row = metrics.mau(logins, registers, "2024-01-15").select("login_start_date", "login_end_date").first()
    assert (row[0].isoformat(), row[1].isoformat()) == ("2023-12-01", "2023-12-31")


def test_cumulative_registered_law(spark, sf001):
    df = activity.cumulative_registered_users(read_registers(spark, sf001)).toPandas()
    for _, g in df.sort_values("reg_day").groupby("game_id"):
        reg, new = g["registered_users"].tolist(), g["new_users"].tolist()
        assert all(reg[i] == reg[i - 1] + new[i] for i in range(1, len(reg)))


def test_lifecycle_states_sum_to_users_seen(spark, sf001):
    logins = read_logins(spark, sf001)
    states = users.lifecycle_states(logins).groupBy("game_id", "activity_date").agg(F.sum("users").alias("s"))
    firsts = (
        users.user_active_days(logins.where(F.col("created_dt") >= F.lit("2023-10-01").cast("timestamp_ntz")))
        .groupBy("game_id", "uid")
        .agg(F.min("activity_date").alias("f"))
    )
    seen = states.join(firsts, "game_id").where(F.col("f") <= F.col("activity_date")).groupBy(
        "game_id", "activity_date"
    ).agg(F.first("s").alias("s"), F.count("uid").alias("n"))
    assert seen.where(F.col("s") != F.col("n")).count() == 0


def test_user_summary_laws(spark, sf001):
    s = activity.user_activity_summary(read_logins(spark, sf001))
    span = F.datediff("last_login_date", "first_login_date") + 1
    assert s.where((F.col("active_days") > span) | (F.col("active_days") > F.col("login_rows"))).count() == 0
