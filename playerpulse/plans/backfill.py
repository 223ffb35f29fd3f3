"""Metrics for many run dates at once, in one job over the whole logs.

Running a daily job once per requested date rescans the logs per date; a
backfill instead scans the span of all requested periods once and
attaches every active row to each requested period that contains it:

* daily metrics (``dau``, ``nru``, ``retention``): each dated row belongs
  to the single run date ``date + 1``;
* ``wau``: each active day ``d`` belongs to the run dates ``d + 1`` through
  ``d + 7``; a user's days are merged into runs and each run lists its
  covered run dates once -- an equi-join on generated candidates instead
  of a range join, with no duplicate (user, run date) pairs to remove;
* ``mau``: each active day belongs to one month, computed once per month
  and then attached to every run date of the following month.

Each run date's result is still computed on its own: distinct counts are
taken per period, never added up from daily counts. The requested dates
form a small table (at most one row per calendar day requested); it is
broadcast only after its size is checked. The overall date span is read
once on the driver (a one-row aggregate) so the scan gets literal bounds
and prunes row groups outside every period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.dates import event_date, previous_month, through_day, within_days
from playerpulse.operators.broadcast import broadcast_if_small
from playerpulse.operators.windows import covered_runs
from playerpulse.plans.metrics import DAU_KEYS, NRU_KEYS, PERIOD_KEYS, RETENTION_KEYS, attach_country


def requested_run_dates(run_requests: DataFrame, metric: str) -> DataFrame:
    """Distinct non-null run dates requested for ``metric``."""
    return (
        run_requests.where((F.col("metric") == metric) & F.col("run_date").isNotNull())
        .select("run_date")
        .distinct()
    )


def _span(df: DataFrame, first: str, last: str) -> tuple[dt.date, dt.date] | None:
    row = df.agg(F.min(first).alias("lo"), F.max(last).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], row["hi"]


def _empty_like(df: DataFrame) -> DataFrame:
    return df.where(F.lit(False))


def dau_backfill(logins: DataFrame, registers: DataFrame, run_dates: DataFrame) -> DataFrame:
    """DAU for every run date in ``run_dates``, with a ``run_date`` column.

    Across many days the logins are deduplicated per (user, platform, day)
    rather than grouped per user with a set of (platform, day) pairs: the
    sets would hold a pair per requested day, and measured slower.
    """
    days = run_dates.select(F.date_sub("run_date", 1).alias("login_date")).distinct()
    span = _span(days, "login_date", "login_date")
    period = logins if span is None else within_days(logins, *span)
    active = (
        period.select("env_code", "game_id", "os_code", "uid", event_date("created_dt").alias("login_date"))
        .distinct()
        .join(broadcast_if_small(days), "login_date", "left_semi")
    )
    counted = (
        attach_country(active, registers)
        .groupBy(*DAU_KEYS)
        .agg(F.count("uid").alias("login_count"))
    )
    result = counted.select(F.date_add("login_date", 1).alias("run_date"), *DAU_KEYS, "login_count")
    return _empty_like(result) if span is None else result


def wau_backfill(logins: DataFrame, registers: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Trailing-week active users for every run date in ``run_dates``.

    A user active on day ``d`` is in the weeks of run dates ``d + 1`` to
    ``d + 7``. Each (env, game, platform, user)'s days are gathered into one
    sorted array (one shuffle) and folded into runs whose covered run
    dates touch; each run's covered run dates are then listed once, so
    every (user, run date) pair appears exactly once and is counted
    without a second deduplication.
    """
    runs = run_dates.select("run_date").distinct()
    span = _span(runs.select(F.date_sub("run_date", 7).alias("a"), F.date_sub("run_date", 1).alias("b")), "a", "b")
    period = logins if span is None else within_days(logins, *span)
    days = period.select("env_code", "game_id", "os_code", "uid", event_date("created_dt").alias("d"))
    covered = covered_runs(days, ["env_code", "game_id", "os_code", "uid"], "d", 7)
    weekly = (
        attach_country(covered, registers)
        .select(
            "env_code", "game_id", "country_code", "os_code", "uid",
            F.explode(F.sequence(F.date_add("_start", 1), F.date_add("_end", 7))).alias("run_date"),
        )
        .join(broadcast_if_small(runs), "run_date", "left_semi")
    )
    counted = weekly.groupBy("run_date", "env_code", "game_id", "country_code", "os_code").agg(
        F.count("uid").alias("login_count")
    )
    result = counted.withColumns(
        {"login_start_date": F.date_sub("run_date", 7), "login_end_date": F.date_sub("run_date", 1)}
    ).select("run_date", *PERIOD_KEYS, "login_count")
    return _empty_like(result) if span is None else result


def mau_backfill(logins: DataFrame, registers: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Previous-calendar-month active users for every run date in ``run_dates``."""
    start, end = previous_month(F.col("run_date"))
    runs = run_dates.select("run_date").distinct().select(
        "run_date", start.alias("login_start_date"), end.alias("login_end_date")
    )
    months = runs.select("login_start_date").distinct()
    span = _span(runs, "login_start_date", "login_end_date")
    period = logins if span is None else within_days(logins, *span)
    monthly = (
        period.select(
            "env_code", "game_id", "os_code", "uid",
            F.trunc(event_date("created_dt"), "month").alias("login_start_date"),
        )
        .distinct()
        .join(broadcast_if_small(months), "login_start_date", "left_semi")
    )
    counted = (
        attach_country(monthly, registers)
        .groupBy("login_start_date", "env_code", "game_id", "country_code", "os_code")
        .agg(F.count("uid").alias("login_count"))
    )
    result = counted.join(broadcast_if_small(runs), "login_start_date").select(
        "run_date", *PERIOD_KEYS, "login_count"
    )
    return _empty_like(result) if span is None else result


def nru_backfill(registers: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Newly registered users for every run date in ``run_dates``."""
    days = run_dates.select(F.date_sub("run_date", 1).alias("register_date")).distinct()
    span = _span(days, "register_date", "register_date")
    period = registers if span is None else within_days(registers, *span)
    regs = (
        period.withColumn("register_date", event_date("created_dt"))
        .select(*NRU_KEYS, "uid")
        .distinct()
        .join(broadcast_if_small(days), "register_date", "left_semi")
    )
    counted = regs.groupBy(*NRU_KEYS).agg(F.count("uid").alias("register_count"))
    result = counted.select(F.date_add("register_date", 1).alias("run_date"), *NRU_KEYS, "register_count")
    return _empty_like(result) if span is None else result


def retention_backfill(logins: DataFrame, registers: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Retention for every run date: cohorts against activity days.

    Registrations are first counted per (game, user, environment, date) --
    exact repeats and same-day re-registrations fold into one weighted row
    -- then joined to the user's active days and kept where the cohort is
    not later than the activity day.
    """
    days = run_dates.select(F.date_sub("run_date", 1).alias("curr_date")).distinct()
    span = _span(days, "curr_date", "curr_date")
    period = logins if span is None else within_days(logins, *span)
    active = (
        period.select("game_id", "uid", event_date("created_dt").alias("curr_date"))
        .distinct()
        .join(broadcast_if_small(days), "curr_date", "left_semi")
    )
    regs = registers if span is None else through_day(registers, span[1])
    cohorts = (
        regs.where(F.col("uid").isNotNull() & F.col("game_id").isNotNull())
        .withColumn("reg_date", event_date("created_dt"))
        .groupBy("game_id", "uid", "env_code", "reg_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    kept = cohorts.join(active, ["game_id", "uid"]).where(F.col("reg_date") <= F.col("curr_date"))
    counted = kept.groupBy("curr_date", *RETENTION_KEYS).agg(F.sum("n").alias("ret_count"))
    result = counted.select(
        F.date_add("curr_date", 1).alias("run_date"), *RETENTION_KEYS, "ret_count", "curr_date"
    )
    return _empty_like(result) if span is None else result


BACKFILLS = {
    "dau": lambda logins, registers, runs: dau_backfill(logins, registers, runs),
    "wau": lambda logins, registers, runs: wau_backfill(logins, registers, runs),
    "mau": lambda logins, registers, runs: mau_backfill(logins, registers, runs),
    "nru": lambda logins, registers, runs: nru_backfill(registers, runs),
    "retention": lambda logins, registers, runs: retention_backfill(logins, registers, runs),
}


def backfill(metric: str, logins: DataFrame, registers: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Metric ``metric`` for every run date of ``run_dates``, with ``run_date``."""
    return BACKFILLS[metric](logins, registers, run_dates)


# ---- definitions in SQL, used as independent checks ---------------------
# DuckDB, over views log_login, log_register and run_requests.

_RUNS = """runs AS (SELECT DISTINCT run_date FROM run_requests
              WHERE metric = '{metric}' AND run_date IS NOT NULL)"""

_LOGIN_COUNTRY = """LEFT JOIN log_register r
  ON l.uid = r.uid AND l.env_code = r.env_code AND l.game_id = r.game_id"""

DAU_BACKFILL_SQL = f"""
WITH {_RUNS.format(metric='dau')}
SELECT p.run_date, l.env_code, l.game_id, CAST(l.created_dt AS DATE) AS login_date,
       COALESCE(r.country_code, 'XX') AS country_code, l.os_code, COUNT(DISTINCT l.uid) AS login_count
FROM log_login l JOIN runs p ON CAST(l.created_dt AS DATE) = p.run_date - 1
{_LOGIN_COUNTRY}
GROUP BY 1, 2, 3, 4, 5, 6
"""

WAU_BACKFILL_SQL = f"""
WITH {_RUNS.format(metric='wau')}
SELECT p.run_date, l.env_code, l.game_id, COALESCE(r.country_code, 'XX') AS country_code, l.os_code,
       p.run_date - 7 AS login_start_date, p.run_date - 1 AS login_end_date,
       COUNT(DISTINCT l.uid) AS login_count
FROM log_login l
JOIN runs p ON CAST(l.created_dt AS DATE) BETWEEN p.run_date - 7 AND p.run_date - 1
{_LOGIN_COUNTRY}
GROUP BY 1, 2, 3, 4, 5, 6, 7
"""

MAU_BACKFILL_SQL = f"""
WITH {_RUNS.format(metric='mau')},
periods AS (SELECT run_date,
                   CAST(date_trunc('month', run_date) - INTERVAL 1 MONTH AS DATE) AS login_start_date,
                   CAST(date_trunc('month', run_date) AS DATE) - 1 AS login_end_date
            FROM runs)
SELECT p.run_date, l.env_code, l.game_id, COALESCE(r.country_code, 'XX') AS country_code, l.os_code,
       p.login_start_date, p.login_end_date, COUNT(DISTINCT l.uid) AS login_count
FROM log_login l
JOIN periods p ON CAST(l.created_dt AS DATE) BETWEEN p.login_start_date AND p.login_end_date
{_LOGIN_COUNTRY}
GROUP BY 1, 2, 3, 4, 5, 6, 7
"""

NRU_BACKFILL_SQL = f"""
WITH {_RUNS.format(metric='nru')}
SELECT p.run_date, g.env_code, g.game_id, g.country_code, CAST(g.created_dt AS DATE) AS register_date,
       COUNT(DISTINCT g.uid) AS register_count
FROM log_register g JOIN runs p ON CAST(g.created_dt AS DATE) = p.run_date - 1
GROUP BY 1, 2, 3, 4, 5
"""

RETENTION_BACKFILL_SQL = f"""
WITH {_RUNS.format(metric='retention')},
active AS (SELECT DISTINCT l.game_id, l.uid, CAST(l.created_dt AS DATE) AS curr_date
           FROM log_login l JOIN runs p ON CAST(l.created_dt AS DATE) = p.run_date - 1)
SELECT a.curr_date + 1 AS run_date, g.game_id, g.env_code, CAST(g.created_dt AS DATE) AS reg_date,
       COUNT(g.uid) AS ret_count, a.curr_date
FROM log_register g JOIN active a ON g.game_id = a.game_id AND g.uid = a.uid
WHERE CAST(g.created_dt AS DATE) <= a.curr_date
GROUP BY a.curr_date, g.game_id, g.env_code, CAST(g.created_dt AS DATE)
"""
