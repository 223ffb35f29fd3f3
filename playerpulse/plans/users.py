"""User-level analytics: cohorts, first activity, churn, resurrection, lifecycle.

A *user* here is a (``game_id, uid``) pair with both parts non-null, in
any environment. Every question is answered from small per-user tables --
first registration date, distinct active days or months -- built with
partial aggregation -- a user's days or months gathered into one sorted
array, never a whole game -- or joins on (``game_id, uid``).

Lifecycle states are counted without expanding every user over every day:
each user's login days are gathered into one sorted array (one shuffle),
each login day opens short intervals of a state (the login day itself,
then up to 13 dormant days, then churned days until the next login), the
intervals become ``+1`` / ``-1`` day deltas, and running sums per game
and state over the change days, expanded to every day, give the counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.dates import DateLike, event_date, to_date_value, within_days
from playerpulse.operators.joins import USER_KEYS
from playerpulse.operators.windows import expand_running_totals, user_days
from playerpulse.plans.activity import SPAN_END, SPAN_START, daily_active, possible_span

USER = ["game_id", "uid"]


def _known_users(df: DataFrame) -> DataFrame:
    return df.where(F.col("game_id").isNotNull() & F.col("uid").isNotNull())


def first_registration_day(registers: DataFrame) -> DataFrame:
    """Each user's earliest registration date in a game, any environment."""
    dated = _known_users(registers).where(F.col("created_dt").isNotNull())
    return dated.groupBy(*USER).agg(F.min(event_date("created_dt")).alias("first_reg"))


def user_active_days(logins: DataFrame) -> DataFrame:
    """Distinct (``game_id, uid, activity_date``) of known users."""
    return daily_active(_known_users(logins), keep_null_users=False)


def retention_by_day_offset(
    logins: DataFrame,
    registers: DataFrame,
    offsets: Sequence[int] = (1, 3, 7, 14, 30),
    last: DateLike = SPAN_END,
) -> DataFrame:
    """Share of each first-registration cohort that logs in exactly N days later.

    Each user has one cohort (its first registration date in the game) and
    counts once. Offsets whose day falls after ``last`` are left out.
    """
    last_d = to_date_value(last)
    cohorts = first_registration_day(registers).withColumnRenamed("first_reg", "cohort_date")
    targets = cohorts.select(
        *USER, "cohort_date", F.explode(F.array(*[F.lit(int(n)) for n in offsets])).alias("day_offset")
    ).withColumn("activity_date", F.date_add("cohort_date", F.col("day_offset")))
    targets = targets.where(F.col("activity_date") <= F.lit(last_d))
    hits = user_active_days(logins).withColumn("hit", F.lit(1))
    joined = targets.join(hits, [*USER, "activity_date"], "left")
    return (
        joined.groupBy("game_id", "cohort_date", "day_offset")
        .agg(F.count(F.lit(1)).alias("cohort_size"), F.count("hit").alias("retained"))
        .withColumn("retention_rate", F.col("retained") / F.col("cohort_size"))
        .select("game_id", "cohort_date", F.col("day_offset").cast("int"), "cohort_size", "retained", "retention_rate")
    )


def new_vs_returning_daily(logins: DataFrame, registers: DataFrame) -> DataFrame:
    """A game's daily active users split into new, returning and unregistered.

    New: first registration on that day; returning: earlier; unregistered:
    no dated registration in the game, or only later ones.
    """
    joined = user_active_days(logins).join(first_registration_day(registers), USER, "left")
    reg, day = F.col("first_reg"), F.col("activity_date")

    def flag(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return joined.groupBy("game_id", "activity_date").agg(
        flag(reg == day).alias("new_users"),
        flag(reg < day).alias("returning_users"),
        flag(reg.isNull() | (reg > day)).alias("unregistered_users"),
    )


def unregistered_active_users(logins: DataFrame, registers: DataFrame) -> DataFrame:
    """Users logging in to an environment and game with no registration there.

    These are the logins the active-user metrics report under ``'XX'``.
    Logins are reduced to one row per (environment, game, user) with its
    row count before the anti join, so a heavy user is one row.
    """
    per_user = (
        logins.where(F.col("uid").isNotNull())
        .groupBy(*USER_KEYS)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    known = registers.select(*USER_KEYS).where(
        F.col("uid").isNotNull() & F.col("env_code").isNotNull() & F.col("game_id").isNotNull()
    ).distinct()
    missing = per_user.join(known, USER_KEYS, "left_anti")
    return missing.groupBy("env_code", "game_id").agg(
        F.count("uid").alias("users"), F.sum("rows").alias("login_rows")
    )


def multi_registration_users(registers: DataFrame) -> DataFrame:
    """Users registered more than once (distinct ids) in one environment and game."""
    keyed = registers.where(
        F.col("env_code").isNotNull() & F.col("game_id").isNotNull() & F.col("uid").isNotNull()
    )
    return (
        keyed.groupBy(*["env_code", "game_id", "uid"])
        .agg(
            F.count_distinct("id").alias("registrations"),
            F.count_distinct("country_code").alias("countries"),
            F.min("created_dt").alias("first_registered_at"),
            F.max("created_dt").alias("last_registered_at"),
        )
        .where(F.col("registrations") > 1)
    )


def login_before_registration(logins: DataFrame, registers: DataFrame) -> DataFrame:
    """Users whose first login in a game is strictly before their first registration."""
    def first_time(df: DataFrame, name: str) -> DataFrame:
        return _known_users(df).groupBy(*USER).agg(F.min("created_dt").alias(name))

    joined = first_time(logins, "first_login").join(first_time(registers, "first_registration"), USER)
    early = joined.where(F.col("first_login") < F.col("first_registration"))
    return early.select(
        *USER,
        "first_login",
        "first_registration",
        F.timestamp_diff("SECOND", F.col("first_login"), F.col("first_registration")).alias("lead_seconds"),
    )


def monthly_active(logins: DataFrame) -> DataFrame:
    """Each known user's active months, with the previous and next active month.

    The months come from one sorted array per user (one partially
    aggregated shuffle; at most one entry per calendar month).
    """
    months = _known_users(logins.where(F.col("created_dt").isNotNull())).select(
        *USER, F.trunc(event_date("created_dt"), "month").alias("month")
    )
    i = F.col("i")
    return (
        user_days(months, USER, "month")
        .select(*USER, "_days", F.posexplode("_days").alias("i", "month"))
        .select(
            *USER,
            "month",
            F.when(i > 0, F.element_at("_days", i)).alias("prev_month"),
            F.when(i + 1 < F.size("_days"), F.element_at("_days", i + 2)).alias("next_month"),
        )
    )


def churned_users_monthly(
    logins: DataFrame, first_month: DateLike = "2023-10-01", last_month: DateLike = "2024-02-01"
) -> DataFrame:
    """Per game and month, active users with no login in the following month."""
    months = monthly_active(logins)
    churned = F.col("next_month").isNull() | (F.col("next_month") != F.add_months("month", 1))
    in_range = F.col("month").between(F.lit(to_date_value(first_month)), F.lit(to_date_value(last_month)))
    return (
        months.where(in_range)
        .groupBy("game_id", "month")
        .agg(
            F.count(F.lit(1)).alias("active_users"),
            F.sum(F.when(churned, 1).otherwise(0)).cast("long").alias("churned_users"),
        )
    )


def resurrected_users_monthly(
    logins: DataFrame,
    first_month: DateLike = "2023-12-01",
    last_month: DateLike = "2024-03-01",
    history_start: DateLike = "2023-10-01",
) -> DataFrame:
    """Per game and month, users back after skipping the previous month.

    The user's latest earlier active month must be at least two months
    back and not before ``history_start``.
    """
    months = monthly_active(logins)
    prev = F.col("prev_month")
    back = (
        prev.isNotNull()
        & (prev <= F.add_months("month", -2))
        & (prev >= F.lit(to_date_value(history_start)))
    )
    in_range = F.col("month").between(F.lit(to_date_value(first_month)), F.lit(to_date_value(last_month)))
    return (
        months.where(in_range)
        .groupBy("game_id", "month")
        .agg(
            F.count(F.lit(1)).alias("active_users"),
            F.sum(F.when(back, 1).otherwise(0)).cast("long").alias("resurrected_users"),
        )
    )



def activation_within_days(
    logins: DataFrame,
    registers: DataFrame,
    windows: Sequence[int] = (0, 1, 7, 30),
    last: DateLike | None = None,
) -> DataFrame:
    """Share of each first-registration cohort whose first login follows within N days.

    A user's days to activation run from its first registration date in the
    game to its first login of the game on or after that date (0 when it
    logs in the same day). For each N in ``windows`` whose end ``cohort +
    N`` is on or before ``last``, ``activated`` counts the cohort's users
    with days to activation at most N. Unlike day-N retention, a login on
    any day of the window counts. ``last`` is the log's last day unless given.
    """
    span = possible_span(logins) if last is None else None
    last_d = to_date_value(last or (span[1] if span else SPAN_END))
    cohorts = first_registration_day(registers).withColumnRenamed("first_reg", "cohort_date").alias("c")
    days = user_active_days(logins).alias("a")
    on_or_after = (
        (F.col("c.game_id") == F.col("a.game_id"))
        & (F.col("c.uid") == F.col("a.uid"))
        & (F.col("a.activity_date") >= F.col("c.cohort_date"))
    )
    users = (
        cohorts.join(days, on_or_after, "left")
        .groupBy(F.col("c.game_id").alias("game_id"), F.col("c.uid").alias("uid"), F.col("c.cohort_date").alias("cohort_date"))
        .agg(F.min("a.activity_date").alias("first_login"))
        .withColumn("wait", F.datediff("first_login", "cohort_date"))
    )
    per_window = users.select(
        "game_id", "cohort_date", "wait",
        F.explode(F.array(*[F.lit(int(n)) for n in windows])).alias("within_days"),
    ).where(F.date_add("cohort_date", F.col("within_days")) <= F.lit(last_d))
    return (
        per_window.groupBy("game_id", "cohort_date", "within_days")
        .agg(
            F.count(F.lit(1)).alias("cohort_size"),
            F.sum(F.when(F.col("wait") <= F.col("within_days"), 1).otherwise(0)).cast("long").alias("activated"),
        )
        .withColumn("activation_rate", F.col("activated") / F.col("cohort_size"))
        .select(
            "game_id", "cohort_date", F.col("within_days").cast("int"), "cohort_size", "activated", "activation_rate"
        )
    )


LIFECYCLE_STATES = ("new", "active", "resurrected", "dormant", "churned")


def lifecycle_states(
    logins: DataFrame,
    first: DateLike = SPAN_START,
    last: DateLike = SPAN_END,
    quiet_days: int = 13,
) -> DataFrame:
    """Daily counts of users per lifecycle state, per game.

    On its first login day a user is ``new``; on a later login day
    ``active`` when the previous login is at most ``quiet_days`` earlier,
    else ``resurrected``; on a day without login ``dormant`` when the last
    login is 1 to ``quiet_days`` days earlier, else ``churned``.
    """
    first_d, last_d = to_date_value(first), to_date_value(last)
    end = F.lit(last_d + dt.timedelta(days=1))
    dated = _known_users(within_days(logins, first_d, last_d)).select(
        *USER, event_date("created_dt").alias("activity_date")
    )
    per_user = user_days(dated, USER, "activity_date")
    a = F.col("activity_date")
    i = F.col("i")
    marked = per_user.select(*USER, "_days", F.posexplode("_days").alias("i", "activity_date")).select(
        *USER,
        "activity_date",
        F.when(i > 0, F.element_at("_days", i)).alias("prev"),
        F.coalesce(F.when(i + 1 < F.size("_days"), F.element_at("_days", i + 2)), end).alias("next"),
    )
    login_state = (
        F.when(F.col("prev").isNull(), "new")
        .when(F.datediff(a, F.col("prev")) <= quiet_days, "active")
        .otherwise("resurrected")
    )
    dormant_stop = F.least(F.date_add(a, quiet_days + 1), F.col("next"))
    churn_start = F.date_add(a, quiet_days + 1)
    spans = F.array(
        F.struct(login_state.alias("state"), a.alias("start"), F.date_add(a, 1).alias("stop")),
        F.struct(F.lit("dormant").alias("state"), F.date_add(a, 1).alias("start"), dormant_stop.alias("stop")),
        F.struct(F.lit("churned").alias("state"), churn_start.alias("start"), F.col("next").alias("stop")),
    )
    intervals = (
        marked.select("game_id", F.explode(spans).alias("s"))
        .select("game_id", "s.state", "s.start", "s.stop")
        .where(F.col("start") < F.col("stop"))
    )
    deltas = intervals.select(
        "game_id",
        "state",
        F.explode(
            F.array(
                F.struct(F.col("start").alias("day"), F.lit(1).alias("d")),
                F.struct(F.col("stop").alias("day"), F.lit(-1).alias("d")),
            )
        ).alias("e"),
    ).select("game_id", "state", "e.day", "e.d")
    per_day = (
        deltas.where(F.col("day") <= F.lit(last_d))
        .groupBy("game_id", "state", "day")
        .agg(F.sum("d").alias("d"))
    )
    counted = expand_running_totals(per_day, ["game_id", "state"], "day", {"d": "users"}, first_d, last_d)
    return counted.where(F.col("users") > 0).select(
        "game_id", F.col("day").alias("activity_date"), "state", F.col("users").cast("long").alias("users")
    )


# ---- definitions in SQL, used as independent checks ---------------------
# DuckDB, over views log_login and log_register.

_FIRST_REG = """f AS (SELECT game_id, uid, MIN(CAST(created_dt AS DATE)) AS first_day FROM log_register
           WHERE game_id IS NOT NULL AND uid IS NOT NULL AND created_dt IS NOT NULL GROUP BY 1, 2)"""

_ACTIVE_DAYS = """a AS (SELECT DISTINCT game_id, uid, CAST(created_dt AS DATE) AS day FROM log_login
           WHERE game_id IS NOT NULL AND uid IS NOT NULL AND created_dt IS NOT NULL)"""

_ACTIVE_MONTHS = """m AS (SELECT DISTINCT game_id, uid, CAST(date_trunc('month', created_dt) AS DATE) AS month
           FROM log_login WHERE game_id IS NOT NULL AND uid IS NOT NULL AND created_dt IS NOT NULL)"""

RETENTION_BY_DAY_OFFSET_SQL = f"""
WITH {_FIRST_REG}, {_ACTIVE_DAYS},
o AS (SELECT unnest([1, 3, 7, 14, 30]) AS day_offset)
SELECT f.game_id, f.first_day AS cohort_date, CAST(o.day_offset AS INTEGER) AS day_offset,
       COUNT(*) AS cohort_size, COUNT(a.uid) AS retained, COUNT(a.uid) / COUNT(*) AS retention_rate
FROM f CROSS JOIN o
LEFT JOIN a ON a.game_id = f.game_id AND a.uid = f.uid AND a.day = f.first_day + o.day_offset
WHERE f.first_day + o.day_offset <= DATE '2024-03-31'
GROUP BY 1, 2, 3
"""

NEW_VS_RETURNING_DAILY_SQL = f"""
WITH {_FIRST_REG}, {_ACTIVE_DAYS}
SELECT a.game_id, a.day AS activity_date,
       COUNT(*) FILTER (WHERE f.first_day = a.day) AS new_users,
       COUNT(*) FILTER (WHERE f.first_day < a.day) AS returning_users,
       COUNT(*) FILTER (WHERE f.first_day IS NULL OR f.first_day > a.day) AS unregistered_users
FROM a LEFT JOIN f ON f.game_id = a.game_id AND f.uid = a.uid
GROUP BY 1, 2
"""

UNREGISTERED_ACTIVE_USERS_SQL = """
SELECT l.env_code, l.game_id, COUNT(DISTINCT l.uid) AS users, COUNT(*) AS login_rows
FROM log_login l
WHERE l.uid IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM log_register r WHERE r.uid = l.uid AND r.env_code = l.env_code AND r.game_id = l.game_id)
GROUP BY 1, 2
"""

MULTI_REGISTRATION_USERS_SQL = """
SELECT env_code, game_id, uid, COUNT(DISTINCT id) AS registrations,
       COUNT(DISTINCT country_code) AS countries,
       MIN(created_dt) AS first_registered_at, MAX(created_dt) AS last_registered_at
FROM log_register WHERE env_code IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL
GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT id) > 1
"""

LOGIN_BEFORE_REGISTRATION_SQL = """
WITH l AS (SELECT game_id, uid, MIN(created_dt) AS first_login FROM log_login
           WHERE game_id IS NOT NULL AND uid IS NOT NULL GROUP BY 1, 2),
r AS (SELECT game_id, uid, MIN(created_dt) AS first_registration FROM log_register
      WHERE game_id IS NOT NULL AND uid IS NOT NULL GROUP BY 1, 2)
SELECT l.game_id, l.uid, l.first_login, r.first_registration,
       CAST(floor((epoch_us(r.first_registration) - epoch_us(l.first_login)) / 1000000.0) AS BIGINT) AS lead_seconds
FROM l JOIN r ON l.game_id = r.game_id AND l.uid = r.uid
WHERE l.first_login < r.first_registration
"""

CHURNED_USERS_MONTHLY_SQL = f"""
WITH {_ACTIVE_MONTHS}
SELECT c.game_id, c.month, COUNT(*) AS active_users, COUNT(*) FILTER (WHERE n.uid IS NULL) AS churned_users
FROM m c LEFT JOIN m n
  ON n.game_id = c.game_id AND n.uid = c.uid AND n.month = CAST(c.month + INTERVAL 1 MONTH AS DATE)
WHERE c.month BETWEEN DATE '2023-10-01' AND DATE '2024-02-01'
GROUP BY 1, 2
"""

RESURRECTED_USERS_MONTHLY_SQL = f"""
WITH {_ACTIVE_MONTHS},
flagged AS (
  SELECT c.game_id, c.month,
         CASE WHEN p.uid IS NULL AND (SELECT COUNT(*) FROM m e
                WHERE e.game_id = c.game_id AND e.uid = c.uid AND e.month >= DATE '2023-10-01'
                  AND e.month <= CAST(c.month - INTERVAL 2 MONTH AS DATE)) > 0
              THEN 1 ELSE 0 END AS back
  FROM m c LEFT JOIN m p
    ON p.game_id = c.game_id AND p.uid = c.uid AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
  WHERE c.month BETWEEN DATE '2023-12-01' AND DATE '2024-03-01')
SELECT game_id, month, COUNT(*) AS active_users, SUM(back) AS resurrected_users
FROM flagged GROUP BY 1, 2
"""

LIFECYCLE_STATES_SQL = """
WITH d AS (SELECT DISTINCT game_id, uid, CAST(created_dt AS DATE) AS day FROM log_login
           WHERE game_id IS NOT NULL AND uid IS NOT NULL
             AND CAST(created_dt AS DATE) BETWEEN DATE '2023-10-01' AND DATE '2024-03-31'),
f AS (SELECT game_id, uid, MIN(day) AS first_day FROM d GROUP BY 1, 2),
cal AS (SELECT CAST(t AS DATE) AS activity_date
        FROM generate_series(TIMESTAMP '2023-10-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) g(t)),
s AS (SELECT f.game_id, f.uid, cal.activity_date,
             MAX(d.day) FILTER (WHERE d.day < cal.activity_date) AS prev_day,
             BOOL_OR(d.day = cal.activity_date) AS on_day
      FROM f JOIN cal ON cal.activity_date >= f.first_day
      JOIN d ON d.game_id = f.game_id AND d.uid = f.uid AND d.day <= cal.activity_date
      GROUP BY 1, 2, 3)
SELECT game_id, activity_date,
       CASE WHEN on_day AND prev_day IS NULL THEN 'new'
            WHEN on_day AND activity_date - prev_day <= 13 THEN 'active'
            WHEN on_day THEN 'resurrected'
            WHEN activity_date - prev_day <= 13 THEN 'dormant'
            ELSE 'churned' END AS state,
       COUNT(*) AS users
FROM s GROUP BY 1, 2, 3
"""

ACTIVATION_WITHIN_DAYS_SQL = f"""
WITH {_FIRST_REG}, {_ACTIVE_DAYS},
fl AS (SELECT f.game_id, f.uid, f.first_day, MIN(a.day) AS first_login
       FROM f LEFT JOIN a ON a.game_id = f.game_id AND a.uid = f.uid AND a.day >= f.first_day
       GROUP BY 1, 2, 3),
w AS (SELECT unnest([0, 1, 7, 30]) AS n)
SELECT fl.game_id, fl.first_day AS cohort_date, CAST(w.n AS INTEGER) AS within_days,
       COUNT(*) AS cohort_size,
       COUNT(*) FILTER (WHERE fl.first_login - fl.first_day <= w.n) AS activated,
       COUNT(*) FILTER (WHERE fl.first_login - fl.first_day <= w.n) / COUNT(*) AS activation_rate
FROM fl CROSS JOIN w
WHERE fl.first_day + w.n <= DATE '2024-03-31'
GROUP BY 1, 2, 3
"""
