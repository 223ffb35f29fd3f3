"""The five platform metrics, each one lazy Catalyst plan.

* ``dau`` -- distinct users who logged in on the day before the run date,
  per environment, game, registration country and platform.
* ``wau`` -- the same over the seven days before the run date.
* ``mau`` -- the same over the calendar month before the run date's month.
* ``nru`` -- distinct users registering on the day before the run date,
  per environment, game and stored country.
* ``retention`` -- registration rows, per game, environment and
  registration date, whose user logged in to that game on the day before
  the run date.

The active-user metrics share ``active_users``. Its plan:

1. Scan only the period's logins (date bounds pushed into Parquet) and
   group them by user (``uid, env_code, game_id``) with the set of
   (platform[, day]) pairs each was seen with. The partial aggregate folds
   a heavy user's rows in every map task, and the result is already
   partitioned by the join key, so the join below adds no shuffle on this
   side.
2. Keep the distinct (``uid, env_code, game_id``, filled country) of the
   registrations. Repeated registrations in one country never change a
   distinct count, and this keeps the join from fanning out.
3. Left-join the two, expand each user's pairs and count users per group.
   After steps 1-2 every row is unique in (group keys, ``uid``), so
   ``count(uid)`` is the distinct count without a second aggregation; a
   group holding only a null ``uid`` counts 0.

Nothing here runs an action; writing and emptiness checks live in jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.columns import fill_unknown_country
from playerpulse.functions.dates import (
    DateLike,
    event_date,
    on_day,
    previous_day,
    previous_month,
    through_day,
    trailing_week,
    within_days,
)
from playerpulse.operators.joins import ACTIVE_KEYS, USER_KEYS
from playerpulse.schemas import require_columns

DAU_KEYS = ["env_code", "game_id", "login_date", "country_code", "os_code"]
PERIOD_KEYS = ["env_code", "game_id", "country_code", "os_code", "login_start_date", "login_end_date"]
NRU_KEYS = ["env_code", "game_id", "country_code", "register_date"]
RETENTION_KEYS = ["game_id", "env_code", "reg_date"]


def registered_countries(registers: DataFrame) -> DataFrame:
    """Distinct (``uid, env_code, game_id``, filled country) of registrations.

    Rows with a null key part can never match a login and are dropped here.
    The country is filled before deduplicating, so a stored NULL and a
    stored ``'XX'`` for one user become one row.
    """
    return (
        registers.where(
            F.col("uid").isNotNull() & F.col("env_code").isNotNull() & F.col("game_id").isNotNull()
        )
        .select(*USER_KEYS, fill_unknown_country("country_code").alias("country_code"))
        .distinct()
    )


def attach_country(active: DataFrame, registers: DataFrame) -> DataFrame:
    """Active (user, ...) rows with every registration country, ``'XX'`` if none."""
    joined = active.join(registered_countries(registers), USER_KEYS, "left")
    return joined.withColumn("country_code", fill_unknown_country("country_code"))


def count_active(period_logins: DataFrame, registers: DataFrame, by_day: bool) -> DataFrame:
    """Distinct active users per env, game, country, OS (and day) of the given logins.

    Returns the group keys, ``login_date`` when ``by_day``, and ``login_count``.
    """
    seen = F.struct("os_code", *([event_date("created_dt").alias("login_date")] if by_day else []))
    per_user = period_logins.groupBy(*USER_KEYS).agg(F.collect_set(seen).alias("_seen"))
    keys = ["env_code", "game_id"] + (["login_date"] if by_day else []) + ["country_code", "os_code"]
    return (
        attach_country(per_user, registers)
        .select(*USER_KEYS, "country_code", F.explode("_seen").alias("_s"))
        .select(*USER_KEYS, "country_code", "_s.*")
        .groupBy(*keys)
        .agg(F.count("uid").alias("login_count"))
    )


def active_users(
    logins: DataFrame,
    registers: DataFrame,
    first: DateLike,
    last: DateLike,
    by_day: bool,
) -> DataFrame:
    """Distinct active users per env, game, country, OS (and day) in a period."""
    return count_active(within_days(logins, first, last), registers, by_day)


def dau_every_day(logins: DataFrame, registers: DataFrame) -> DataFrame:
    """DAU rows for every date that has a dated login among ``logins``."""
    dated = logins.where(F.col("created_dt").isNotNull())
    return count_active(dated, registers, by_day=True).select(*DAU_KEYS, "login_count")


def dau(logins: DataFrame, registers: DataFrame, run_date: DateLike) -> DataFrame:
    """Daily active users for the day before ``run_date``."""
    day = previous_day(run_date)
    return active_users(logins, registers, day, day, by_day=True).select(*DAU_KEYS, "login_count")


def _period_active(
    logins: DataFrame, registers: DataFrame, bounds: tuple[Column, Column]
) -> DataFrame:
    first, last = bounds
    counted = active_users(logins, registers, first, last, by_day=False)
    return counted.withColumns(
        {"login_start_date": first, "login_end_date": last}
    ).select(*PERIOD_KEYS, "login_count")


def wau(logins: DataFrame, registers: DataFrame, run_date: DateLike) -> DataFrame:
    """Active users over ``[R - 7, R - 1]``, stamped with those bounds."""
    return _period_active(logins, registers, trailing_week(run_date))


def mau(logins: DataFrame, registers: DataFrame, run_date: DateLike) -> DataFrame:
    """Active users over the calendar month before ``run_date``'s month."""
    return _period_active(logins, registers, previous_month(run_date))


def nru(registers: DataFrame, run_date: DateLike) -> DataFrame:
    """Distinct users registering on the day before ``run_date``.

    The country is kept as stored: NULL stays NULL. A user who had already
    registered on an earlier day still counts.
    """
    day = previous_day(run_date)
    regs = on_day(registers, day).withColumn("register_date", event_date("created_dt"))
    return (
        regs.select(*NRU_KEYS, "uid")
        .distinct()
        .groupBy(*NRU_KEYS)
        .agg(F.count("uid").alias("register_count"))
    )


def retention(logins: DataFrame, registers: DataFrame, run_date: DateLike) -> DataFrame:
    """Registration rows per cohort whose user was active on ``D = R - 1``.

    The active set is the distinct (``game_id, uid``) of the day's logins in
    any environment. Registration rows dated up to ``D`` are kept by a semi
    join -- each row as often as it occurs, repeats and re-registrations
    included -- and counted per (``game_id, env_code, reg_date``).
    """
    day = previous_day(run_date)
    active = on_day(logins, day).select(*ACTIVE_KEYS).distinct()
    kept = through_day(registers, day).join(active, ACTIVE_KEYS, "left_semi")
    return (
        kept.withColumn("reg_date", event_date("created_dt"))
        .groupBy(*RETENTION_KEYS)
        .agg(F.count("uid").alias("ret_count"))
        .withColumn("curr_date", day)
    )


def metric_frame(
    name: str, logins: DataFrame, registers: DataFrame, run_date: DateLike
) -> DataFrame:
    """The metric called ``name`` for ``run_date``."""
    require_columns(registers, "uid", "env_code", "game_id", "country_code", "created_dt")
    if name != "nru":
        require_columns(logins, "env_code", "game_id", "os_code", "uid", "created_dt")
    if name == "dau":
        return dau(logins, registers, run_date)
    if name == "wau":
        return wau(logins, registers, run_date)
    if name == "mau":
        return mau(logins, registers, run_date)
    if name == "nru":
        return nru(registers, run_date)
    if name == "retention":
        return retention(logins, registers, run_date)
    raise ValueError(f"unknown metric {name!r}")


METRIC_NAMES: Sequence[str] = ("dau", "wau", "mau", "nru", "retention")


# ---- definitions in SQL, used as independent checks ---------------------
# Each runs on DuckDB over views named log_login and log_register;
# ``{run_date}`` is an ISO date.

DAU_SQL = """
SELECT l.env_code, l.game_id, CAST(l.created_dt AS DATE) AS login_date,
       COALESCE(r.country_code, 'XX') AS country_code, l.os_code,
       COUNT(DISTINCT l.uid) AS login_count
FROM log_login l
LEFT JOIN log_register r ON l.uid = r.uid AND l.env_code = r.env_code AND l.game_id = r.game_id
WHERE CAST(l.created_dt AS DATE) = DATE '{run_date}' - 1
GROUP BY 1, 2, 3, 4, 5
"""

WAU_SQL = """
SELECT l.env_code, l.game_id, COALESCE(r.country_code, 'XX') AS country_code, l.os_code,
       p.login_start_date, p.login_end_date, COUNT(DISTINCT l.uid) AS login_count
FROM log_login l
JOIN (SELECT DATE '{run_date}' - 7 AS login_start_date, DATE '{run_date}' - 1 AS login_end_date) p
  ON CAST(l.created_dt AS DATE) BETWEEN p.login_start_date AND p.login_end_date
LEFT JOIN log_register r ON l.uid = r.uid AND l.env_code = r.env_code AND l.game_id = r.game_id
GROUP BY 1, 2, 3, 4, 5, 6
"""

MAU_SQL = """
SELECT l.env_code, l.game_id, COALESCE(r.country_code, 'XX') AS country_code, l.os_code,
       p.login_start_date, p.login_end_date, COUNT(DISTINCT l.uid) AS login_count
FROM log_login l
JOIN (SELECT CAST(date_trunc('month', DATE '{run_date}') - INTERVAL 1 MONTH AS DATE) AS login_start_date,
             CAST(date_trunc('month', DATE '{run_date}') AS DATE) - 1 AS login_end_date) p
  ON CAST(l.created_dt AS DATE) BETWEEN p.login_start_date AND p.login_end_date
LEFT JOIN log_register r ON l.uid = r.uid AND l.env_code = r.env_code AND l.game_id = r.game_id
GROUP BY 1, 2, 3, 4, 5, 6
"""

NRU_SQL = """
SELECT env_code, game_id, country_code, CAST(created_dt AS DATE) AS register_date,
       COUNT(DISTINCT uid) AS register_count
FROM log_register
WHERE CAST(created_dt AS DATE) = DATE '{run_date}' - 1
GROUP BY 1, 2, 3, 4
"""

RETENTION_SQL = """
SELECT r.game_id, r.env_code, CAST(r.created_dt AS DATE) AS reg_date,
       COUNT(r.uid) AS ret_count, MIN(a.curr_date) AS curr_date
FROM log_register r
JOIN (SELECT DISTINCT game_id, uid, CAST(created_dt AS DATE) AS curr_date
      FROM log_login
      WHERE CAST(created_dt AS DATE) = DATE '{run_date}' - 1) a
  ON r.game_id = a.game_id AND r.uid = a.uid
WHERE CAST(r.created_dt AS DATE) <= DATE '{run_date}' - 1
GROUP BY 1, 2, 3
"""

METRIC_SQL = {
    "dau": DAU_SQL,
    "wau": WAU_SQL,
    "mau": MAU_SQL,
    "nru": NRU_SQL,
    "retention": RETENTION_SQL,
}


def metric_sql(name: str, run_date: DateLike) -> str:
    """The SQL definition of metric ``name`` for an ISO ``run_date``."""
    return METRIC_SQL[name].format(run_date=str(run_date))


__all__ = [
    "DAU_KEYS",
    "METRIC_NAMES",
    "NRU_KEYS",
    "PERIOD_KEYS",
    "RETENTION_KEYS",
    "active_users",
    "attach_country",
    "count_active",
    "dau_every_day",
    "dau",
    "mau",
    "metric_frame",
    "metric_sql",
    "nru",
    "registered_countries",
    "retention",
    "wau",
]

DAU_EVERY_DAY_SQL = """
SELECT l.env_code, l.game_id, CAST(l.created_dt AS DATE) AS login_date,
       COALESCE(r.country_code, 'XX') AS country_code, l.os_code,
       COUNT(DISTINCT l.uid) AS login_count
FROM log_login l
LEFT JOIN log_register r ON l.uid = r.uid AND l.env_code = r.env_code AND l.game_id = r.game_id
WHERE l.created_dt IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
"""
