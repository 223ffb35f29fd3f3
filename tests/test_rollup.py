"""Distinct-user metrics give the same rows from the user-day rollup as from the log."""

import pytest

from helpers import norm
from playerpulse.jobs.table_jobs import refresh_user_day_rollup
from playerpulse.plans import activity, backfill, metrics, rollup, users
from playerpulse.session import run_folder
from playerpulse.sinks.tables import read_back
from playerpulse.sources.tables import read_logins, read_registers, read_run_requests


@pytest.fixture(scope="module")
def both(spark, sf001):
    logins = read_logins(spark, sf001)
    target = f"{run_folder(spark, 'test-rollup')}/user_day"
    refresh_user_day_rollup(logins, target)
    return logins, read_back(spark, target, rollup.ROLLUP_SCHEMA), read_registers(spark, sf001), sf001


CASES = {
    "dau": lambda l, r, q: metrics.dau(l, r, "2024-01-21"),
    "wau": lambda l, r, q: metrics.wau(l, r, "2024-01-21"),
    "mau": lambda l, r, q: metrics.mau(l, r, "2024-02-01"),
    "retention": lambda l, r, q: metrics.retention(l, r, "2024-01-21"),
    "dau_backfill": lambda l, r, q: backfill.dau_backfill(l, r, backfill.requested_run_dates(q, "dau")),
    "wau_backfill": lambda l, r, q: backfill.wau_backfill(l, r, backfill.requested_run_dates(q, "wau")),
    "retention_backfill": lambda l, r, q: backfill.retention_backfill(l, r, backfill.requested_run_dates(q, "retention")),
    "rolling_30day": lambda l, r, q: activity.rolling_30day_active(l),
    "lifecycle": lambda l, r, q: users.lifecycle_states(l),
    "new_vs_returning": lambda l, r, q: users.new_vs_returning_daily(l, r),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_rollup_stands_in_for_the_log(spark, both, name):
    logins, rolled, registers, tables = both
    requests = read_run_requests(spark, tables)
    raw = CASES[name](logins, registers, requests).collect()
    from_rollup = CASES[name](rolled, registers, requests).collect()
    assert norm(raw) == norm(from_rollup)


def test_rollup_is_smaller_and_counts_every_dated_row(both):
    logins, rolled, _, _ = both
    assert rolled.count() < logins.count()
    dated = logins.where("created_dt is not null").count()
    assert rolled.agg({"login_rows": "sum"}).first()[0] == dated


def test_refreshing_a_day_replaces_only_that_day(spark, both):
    logins, _, _, _ = both
    target = f"{run_folder(spark, 'test-rollup-refresh')}/user_day"
    refresh_user_day_rollup(logins, target)
    before = norm(read_back(spark, target, rollup.ROLLUP_SCHEMA).collect())
    refresh_user_day_rollup(logins, target, "2024-01-20", "2024-01-20")
    assert norm(read_back(spark, target, rollup.ROLLUP_SCHEMA).collect()) == before
