"""Each query returns the same rows as its SQL definition, on two table sets.

``sf0.01`` is the regular sample; ``odd`` holds nulls, repeated rows and
repeated keys. The SQL runs on DuckDB over the same Parquet files.
"""

import os

import pytest

from helpers import duck, norm
from playerpulse.jobs import backfill_jobs, catalog_jobs, erasure, incremental, log_views, metric_jobs, reports, table_jobs
from playerpulse.plans import activity, audience, backfill, metrics, players, quality, rollup, users


def _metric(name, run_date):
    return metrics.metric_sql(name, run_date)


CASES = {
    "dau_job": (metric_jobs.dau_job, _metric("dau", "2024-01-21")),
    "wau_job": (metric_jobs.wau_job, _metric("wau", "2024-01-21")),
    "mau_job": (metric_jobs.mau_job, _metric("mau", "2024-02-01")),
    "nru_job": (metric_jobs.nru_job, _metric("nru", "2024-01-21")),
    "retention_job": (metric_jobs.retention_job, _metric("retention", "2024-01-21")),
    "daily_metrics_run": (metric_jobs.daily_metrics_run, metric_jobs.daily_metrics_run_sql("2024-01-21")),
    "dau_backfill": (backfill_jobs.dau_backfill, backfill.DAU_BACKFILL_SQL),
    "wau_backfill": (backfill_jobs.wau_backfill, backfill.WAU_BACKFILL_SQL),
    "mau_backfill": (backfill_jobs.mau_backfill, backfill.MAU_BACKFILL_SQL),
    "nru_backfill": (backfill_jobs.nru_backfill, backfill.NRU_BACKFILL_SQL),
    "retention_backfill": (backfill_jobs.retention_backfill, backfill.RETENTION_BACKFILL_SQL),
    "backfill_resume_after_stop": (incremental.backfill_resume_after_stop, incremental.requested_units_sql()),
    "dau_incremental_bookmark": (incremental.dau_incremental_bookmark, incremental.DAU_INCREMENTAL_BOOKMARK_SQL),
    "user_registry_upsert": (incremental.user_registry_upsert, incremental.USER_REGISTRY_UPSERT_SQL),
    "sink_append": (
        table_jobs.sink_append,
        " UNION ALL ".join(f"({_metric('dau', r)})" for r in ("2024-01-21", "2024-01-22", "2024-01-21")),
    ),
    "sink_skip_empty": (table_jobs.sink_skip_empty, _metric("dau", "2024-01-21")),
    "dau_replace_by_period": (
        table_jobs.dau_replace_by_period,
        " UNION ALL ".join(f"({_metric('dau', r)})" for r in ("2024-01-21", "2024-02-10")),
    ),
    "retention_replace_by_period": (
        table_jobs.retention_replace_by_period,
        " UNION ALL ".join(f"({_metric('retention', r)})" for r in ("2024-01-21", "2024-01-22")),
    ),
    "scan_catalog_table": (table_jobs.scan_catalog_table, "SELECT * FROM log_login"),
    "project_event_fields": (log_views.project_event_fields, log_views.PROJECT_EVENT_FIELDS_SQL),
    "stamp_period_bounds": (log_views.stamp_period_bounds, log_views.STAMP_PERIOD_BOUNDS_SQL),
    "drop_null_fields": (log_views.drop_null_fields, _metric("retention", "2024-01-21")),
    "preview_rows": (log_views.preview_rows, log_views.PREVIEW_ROWS_SQL),
    "count_period_rows": (log_views.count_period_rows, log_views.COUNT_PERIOD_ROWS_SQL),
    "filter_on_day": (log_views.filter_on_day, log_views.FILTER_ON_DAY_SQL),
    "filter_in_days": (log_views.filter_in_days, log_views.FILTER_IN_DAYS_SQL),
    "filter_between_days": (log_views.filter_between_days, log_views.FILTER_BETWEEN_DAYS_SQL),
    "filter_through_day": (log_views.filter_through_day, log_views.FILTER_THROUGH_DAY_SQL),
    "join_left_registration": (log_views.join_left_registration, log_views.JOIN_LEFT_REGISTRATION_SQL),
    "join_inner_active": (log_views.join_inner_active, log_views.JOIN_INNER_ACTIVE_SQL),
    "dedupe_active_users": (log_views.dedupe_active_users, log_views.DEDUPE_ACTIVE_USERS_SQL),
    "agg_distinct_users": (log_views.agg_distinct_users, log_views.AGG_DISTINCT_USERS_SQL),
    "agg_count_rows": (log_views.agg_count_rows, log_views.AGG_COUNT_ROWS_SQL),
    "period_bounds": (log_views.period_bounds, log_views.PERIOD_BOUNDS_SQL),
}

for _name in [
    "daily_active_series", "rolling_7day_active", "rolling_30day_active", "stickiness_ratio",
    "calendar_month_active", "os_share_daily", "hourly_login_volume", "top_users_by_logins",
    "logins_per_user_percentiles", "user_activity_summary", "cumulative_registered_users",
]:
    CASES[_name] = (getattr(reports, _name), getattr(activity, _name.upper() + "_SQL"))
for _name in [
    "retention_by_day_offset", "new_vs_returning_daily", "unregistered_active_users",
    "multi_registration_users", "login_before_registration", "churned_users_monthly",
    "resurrected_users_monthly", "lifecycle_states",
]:
    CASES[_name] = (getattr(reports, _name), getattr(users, _name.upper() + "_SQL"))
CASES["activation_within_days"] = (reports.activation_within_days, users.ACTIVATION_WITHIN_DAYS_SQL)
CASES["dau_anomalies"] = (reports.dau_anomalies, activity.DAU_ANOMALIES_SQL)
CASES["user_day_rollup"] = (table_jobs.user_day_rollup, rollup.USER_DAY_ROLLUP_SQL)
for _name in ["login_log_validation", "registration_log_validation", "dedupe_login_log", "late_login_rows"]:
    CASES[_name] = (getattr(reports, _name), getattr(quality, _name.upper() + "_SQL"))
for _name in ["login_country_as_of", "player_lifetime_curves", "login_streaks"]:
    CASES[_name] = (getattr(reports, _name), getattr(players, _name.upper() + "_SQL"))
for _name in ["active_users_cube", "game_audience_overlap", "dau_completeness_by_delay"]:
    CASES[_name] = (getattr(reports, _name), getattr(audience, _name.upper() + "_SQL"))
CASES["erase_users"] = (erasure.erase_users, erasure.ERASE_USERS_SQL)
CASES["catalog_metrics_run"] = (catalog_jobs.catalog_metrics_run, catalog_jobs.catalog_metrics_run_sql())

TABLE_SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("table_set", TABLE_SETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, table_set, name):
    tables = f"{data_root}/{table_set}"
    if not os.path.exists(f"{tables}/log_login.parquet"):
        pytest.skip(f"no {table_set} tables")
    run, sql = CASES[name]
    got = run(spark, tables).collect()
    expected = duck(tables).sql(sql).fetchall()
    g, e = norm(got), norm(expected)
    assert g == e, f"missing {list((e - g).items())[:3]} extra {list((g - e).items())[:3]}"
