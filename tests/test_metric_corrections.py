"""Late rows: what a run saw, and metric tables that are put right afterwards."""

import datetime as dt
import os
import uuid

import pytest

from helpers import duck, logins_df, norm, registers_df
from playerpulse.jobs.corrections import COUNT_COLUMNS, correct_metric_table, metric_corrections, read_metric_runs
from playerpulse.plans.backfill import backfill
from playerpulse.plans.metrics import METRIC_NAMES, metric_sql
from playerpulse.plans.published import published, run_table, user_days
from playerpulse.session import run_folder

SAMPLE = [dt.date(2023, 11, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 15), dt.date(2024, 3, 11), dt.date(2025, 6, 15)]


def as_seen(tables_dir, metric, run_date):
    """The metric's SQL over the rows that had arrived when ``run_date`` began."""
    con = duck(tables_dir)
    for log in ("log_login", "log_register"):
        cut = con.sql(f"SELECT MIN(id) FROM {log} WHERE CAST(created_dt AS DATE) >= DATE '{run_date}'").fetchall()[0][0]
        con.sql(f"CREATE OR REPLACE VIEW {log} AS SELECT * FROM '{tables_dir}/{log}.parquet' WHERE id < {2**63 - 1 if cut is None else cut}")
    return [(run_date, *row) for row in con.sql(metric_sql(metric, run_date)).fetchall()]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_corrections_equal_two_runs_of_each_metric(spark, tables):
    folder = f"{os.environ['TEST_DATA_DIR']}/{tables}"
    root = run_folder(spark, "corrections-test")
    report = {(r.metric, r.run_date): tuple(r)[2:] for r in metric_corrections(spark, folder, root).collect()}
    con = duck(folder)
    asked = con.sql("SELECT DISTINCT metric, run_date FROM run_requests WHERE run_date IS NOT NULL").fetchall()
    assert set(report) == set(asked)
    for metric in METRIC_NAMES:
        table = read_metric_runs(spark, metric, f"{root}/{metric}").collect()
        count = read_metric_runs(spark, metric, f"{root}/{metric}").columns.index(COUNT_COLUMNS[metric])
        key = lambda row: row[:count] + row[count + 1 :]
        for run_date in (d for d in SAMPLE if (metric, d) in report):
            now = [(run_date, *row) for row in con.sql(metric_sql(metric, run_date)).fetchall()]
            before = as_seen(folder, metric, run_date)
            assert norm(r for r in table if r.run_date == run_date) == norm(now)
            old, new = {key(r): r for r in before}, {key(r): r for r in now}
            changed = sum(old[k] != new[k] for k in old.keys() & new.keys())
            assert report[metric, run_date] == (len(new.keys() - old.keys()), len(old.keys() - new.keys()), changed)
    assert sum(map(sum, report.values())) > 0


def test_late_registration_moves_a_player_to_another_country(spark):
    logins = logins_df(spark, [
        (1, "prod", 1, "ios", 7, "2024-01-01 10:00:00"), (2, "prod", 1, "ios", 8, "2024-01-01 11:00:00"),
        (3, "prod", 1, "ios", 7, "2024-01-02 10:00:00"), (4, "prod", 1, "ios", 9, "2024-01-01 12:00:00"),
    ])
    registers = registers_df(spark, [
        (1, "prod", 1, "KR", 8, "2024-01-01 09:00:00"), (2, "prod", 1, "US", 1, "2024-01-02 00:00:00"),
        (3, "prod", 1, "JP", 7, "2024-01-01 09:00:00"), (4, "prod", 1, "KR", 9, "2024-01-01 09:00:00"),
    ])
    run = dt.date(2024, 1, 2)
    runs = run_table(logins, registers, [run])
    path = f"{run_folder(spark, 'late')}/{uuid.uuid4().hex}"
    seen = published("dau", user_days(logins), registers, runs)
    assert {(r.country_code, r.login_count) for r in seen.collect()} == {("XX", 1), ("KR", 1)}
    seen.write.partitionBy("run_date").parquet(path)
    current = backfill("dau", logins, registers, runs.select("run_date"))
    assert [tuple(r) for r in correct_metric_table("dau", current, path).collect()] == [(run, 1, 1, 1)]
    assert {(r.country_code, r.login_count) for r in read_metric_runs(spark, "dau", path).collect()} == {("JP", 1), ("KR", 2)}
    assert correct_metric_table("dau", current, path).count() == 0


def test_empty_logs_need_no_correction(spark):
    logins, registers = logins_df(spark, []), registers_df(spark, [])
    runs = run_table(logins, registers, [dt.date(2024, 1, 2)])
    for metric in METRIC_NAMES:
        seen = published(metric, user_days(logins), registers, runs)
        current = backfill(metric, logins, registers, runs.select("run_date"))
        assert seen.count() == 0 and correct_metric_table(metric, current, f"{run_folder(spark, 'none')}/{metric}").count() == 0
