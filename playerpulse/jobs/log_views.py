"""Views of the logs built from the metric operators, one per building block.

Each runs one operator of the metrics over the whole logs in
``tables_dir`` with fixed example parameters (the reporting day
2024-01-20, run date 2024-01-21), so the operator can be checked and
timed on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.functions.dates import (
    event_date,
    in_days,
    on_day,
    previous_day,
    previous_month,
    through_day,
    trailing_week,
    within_days,
)
from playerpulse.jobs.metric_jobs import EXAMPLE_RUN_DATE
from playerpulse.operators.aggregates import dedupe_active_users as active_set
from playerpulse.operators.aggregates import distinct_users, rows_per_day
from playerpulse.operators.joins import join_inner_active as inner_active
from playerpulse.operators.joins import join_left_registration as left_registration
from playerpulse.operators.preview import preview_rows as ordered_preview
from playerpulse.operators.projections import (
    drop_null_fields as without_null_fields,
)
from playerpulse.operators.projections import (
    project_event_fields as event_fields,
)
from playerpulse.operators.projections import stamp_period_bounds as stamp_bounds
from playerpulse.operators.projections import with_null_field
from playerpulse.plans.metrics import DAU_KEYS, dau, retention
from playerpulse.sources.tables import read_logins, read_registers, read_run_requests

EXAMPLE_DAY = "2024-01-20"


def _id_and_date(df: DataFrame, name: str = "login_date") -> DataFrame:
    return df.select("id", event_date("created_dt").alias(name))


def project_event_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The login log with ``created_dt`` cut to its calendar date."""
    return event_fields(read_logins(spark, tables_dir))


def stamp_period_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins of the week 2024-01-14..2024-01-20, stamped with its bounds."""
    first, last = trailing_week(EXAMPLE_RUN_DATE)
    week = within_days(read_logins(spark, tables_dir), first, last)
    return stamp_bounds(
        week.select("id", "uid", event_date("created_dt").alias("login_date")), first, last
    )


def drop_null_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention for 2024-01-21 with a null-typed column added, then removed."""
    logins, registers = read_logins(spark, tables_dir), read_registers(spark, tables_dir)
    loose = with_null_field(retention(logins, registers, EXAMPLE_RUN_DATE), "note")
    return without_null_fields(loose)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 DAU rows for 2024-01-21, ordered by the key columns."""
    logins, registers = read_logins(spark, tables_dir), read_registers(spark, tables_dir)
    return ordered_preview(dau(logins, registers, EXAMPLE_RUN_DATE), DAU_KEYS, 20)


def count_period_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login rows per calendar day over the whole log, undated rows as null."""
    return rows_per_day(read_logins(spark, tables_dir))


def filter_on_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id and date of the logins dated 2024-01-20."""
    return _id_and_date(on_day(read_logins(spark, tables_dir), EXAMPLE_DAY))


def filter_in_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id and date of the logins dated 2023-12-31, 2024-01-20 or 2024-02-29."""
    days = ["2023-12-31", "2024-01-20", "2024-02-29"]
    return _id_and_date(in_days(read_logins(spark, tables_dir), days))


def filter_between_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id and date of the logins dated 2024-01-14 through 2024-01-20."""
    return _id_and_date(within_days(read_logins(spark, tables_dir), "2024-01-14", EXAMPLE_DAY))


def filter_through_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id and date of the registrations dated on or before 2024-01-20."""
    return _id_and_date(through_day(read_registers(spark, tables_dir), EXAMPLE_DAY), "reg_date")


def join_left_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins of 2024-01-20 with the country of every matching registration."""
    day_logins = on_day(read_logins(spark, tables_dir), EXAMPLE_DAY)
    joined = left_registration(day_logins, read_registers(spark, tables_dir))
    return joined.select("id", "uid", "country_code", "country_filled")


def join_inner_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations up to 2024-01-20 whose user was active in the game that day."""
    day_logins = on_day(read_logins(spark, tables_dir), EXAMPLE_DAY)
    kept = inner_active(read_registers(spark, tables_dir), day_logins, EXAMPLE_DAY)
    return kept.select("id", "game_id", "env_code", "uid", "reg_date", "curr_date")


def dedupe_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per game, day and user active on 2024-01-20."""
    return active_set(on_day(read_logins(spark, tables_dir), EXAMPLE_DAY))


def agg_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct users per game and platform over the whole login log."""
    return distinct_users(read_logins(spark, tables_dir), ["game_id", "os_code"])


def agg_count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration rows with a user per game, environment and date, repeats counted."""
    regs = read_registers(spark, tables_dir).withColumn("reg_date", event_date("created_dt"))
    return regs.groupBy("game_id", "env_code", "reg_date").agg(F.count("uid").alias("registrations"))


def period_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target day, trailing week and previous month of every requested run date."""
    runs = read_run_requests(spark, tables_dir).where(F.col("run_date").isNotNull())
    r = F.col("run_date")
    week_start, week_end = trailing_week(r)
    month_start, month_end = previous_month(r)
    return (
        runs.select("run_date")
        .distinct()
        .select(
            "run_date",
            previous_day(r).alias("target_day"),
            week_start.alias("week_start"),
            week_end.alias("week_end"),
            month_start.alias("month_start"),
            month_end.alias("month_end"),
        )
    )


# ---- definitions in SQL, used as independent checks ---------------------
# Each runs on DuckDB over views named after the tables.

PROJECT_EVENT_FIELDS_SQL = """
SELECT id, item_id, env_code, game_id, os_code, uid, CAST(created_dt AS DATE) AS created_dt
FROM log_login
"""

STAMP_PERIOD_BOUNDS_SQL = """
SELECT id, uid, CAST(created_dt AS DATE) AS login_date,
       DATE '2024-01-14' AS login_start_date, DATE '2024-01-20' AS login_end_date
FROM log_login
WHERE CAST(created_dt AS DATE) BETWEEN DATE '2024-01-14' AND DATE '2024-01-20'
"""

PREVIEW_ROWS_SQL = """
SELECT * FROM (
  SELECT l.env_code, l.game_id, CAST(l.created_dt AS DATE) AS login_date,
         COALESCE(r.country_code, 'XX') AS country_code, l.os_code,
         COUNT(DISTINCT l.uid) AS login_count
  FROM log_login l
  LEFT JOIN log_register r ON l.uid = r.uid AND l.env_code = r.env_code AND l.game_id = r.game_id
  WHERE CAST(l.created_dt AS DATE) = DATE '2024-01-20'
  GROUP BY 1, 2, 3, 4, 5) d
ORDER BY env_code NULLS FIRST, game_id NULLS FIRST, login_date NULLS FIRST,
         country_code NULLS FIRST, os_code NULLS FIRST
LIMIT 20
"""

COUNT_PERIOD_ROWS_SQL = """
SELECT CAST(created_dt AS DATE) AS login_date, COUNT(*) AS row_count
FROM log_login GROUP BY 1
"""

FILTER_ON_DAY_SQL = """
SELECT id, CAST(created_dt AS DATE) AS login_date FROM log_login
WHERE CAST(created_dt AS DATE) = DATE '2024-01-20'
"""

FILTER_IN_DAYS_SQL = """
SELECT id, CAST(created_dt AS DATE) AS login_date FROM log_login
WHERE CAST(created_dt AS DATE) IN (DATE '2023-12-31', DATE '2024-01-20', DATE '2024-02-29')
"""

FILTER_BETWEEN_DAYS_SQL = """
SELECT id, CAST(created_dt AS DATE) AS login_date FROM log_login
WHERE CAST(created_dt AS DATE) BETWEEN DATE '2024-01-14' AND DATE '2024-01-20'
"""

FILTER_THROUGH_DAY_SQL = """
SELECT id, CAST(created_dt AS DATE) AS reg_date FROM log_register
WHERE CAST(created_dt AS DATE) <= DATE '2024-01-20'
"""

JOIN_LEFT_REGISTRATION_SQL = """
SELECT l.id, l.uid, r.country_code, COALESCE(r.country_code, 'XX') AS country_filled
FROM log_login l
LEFT JOIN log_register r ON l.uid = r.uid AND l.env_code = r.env_code AND l.game_id = r.game_id
WHERE CAST(l.created_dt AS DATE) = DATE '2024-01-20'
"""

JOIN_INNER_ACTIVE_SQL = """
SELECT r.id, r.game_id, r.env_code, r.uid, CAST(r.created_dt AS DATE) AS reg_date,
       DATE '2024-01-20' AS curr_date
FROM log_register r
JOIN (SELECT DISTINCT game_id, uid FROM log_login
      WHERE CAST(created_dt AS DATE) = DATE '2024-01-20') a
  ON r.game_id = a.game_id AND r.uid = a.uid
WHERE CAST(r.created_dt AS DATE) <= DATE '2024-01-20'
"""

DEDUPE_ACTIVE_USERS_SQL = """
SELECT DISTINCT game_id, CAST(created_dt AS DATE) AS curr_date, uid FROM log_login
WHERE CAST(created_dt AS DATE) = DATE '2024-01-20'
"""

AGG_DISTINCT_USERS_SQL = """
SELECT game_id, os_code, COUNT(DISTINCT uid) AS users FROM log_login GROUP BY 1, 2
"""

AGG_COUNT_ROWS_SQL = """
SELECT game_id, env_code, CAST(created_dt AS DATE) AS reg_date, COUNT(uid) AS registrations
FROM log_register GROUP BY 1, 2, 3
"""

PERIOD_BOUNDS_SQL = """
SELECT run_date, run_date - 1 AS target_day, run_date - 7 AS week_start, run_date - 1 AS week_end,
       CAST(date_trunc('month', run_date) - INTERVAL 1 MONTH AS DATE) AS month_start,
       CAST(date_trunc('month', run_date) AS DATE) - 1 AS month_end
FROM (SELECT DISTINCT run_date FROM run_requests WHERE run_date IS NOT NULL) r
"""
