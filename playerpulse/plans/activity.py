"""Activity analytics over the login log: series, rolling windows, shares, ranks.

Most start from the *daily active set*, the distinct (``game_id, uid,
activity_date``) of dated logins. It is the natural unit of every
distinct-user question: a heavy user's thousands of rows on a day become
one row in the map-side partial aggregate, so no later shuffle sees them.

Rolling distinct counts (users active in the ``w`` days ending on ``d``)
come from ``operators.windows.trailing_distinct_counts``: covered
intervals per user and a running sum per game over the calendar, linear
in the active set for any ``w``.
"""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.functions.dates import DateLike, date_col, event_date, to_date_value, within_days
from playerpulse.operators.aggregates import distinct_users
from playerpulse.operators.windows import expand_running_totals, trailing_distinct_counts

SPAN_START = "2023-10-01"
SPAN_END = "2024-03-31"


def daily_active(logins: DataFrame, keep_null_users: bool = True) -> DataFrame:
    """Distinct (``game_id, uid, activity_date``) of dated logins.

    With ``keep_null_users`` a null ``uid`` stays as a row of its own, so a
    game-day holding only such rows still exists (and counts 0 users).
    """
    dated = logins.where(F.col("created_dt").isNotNull())
    if not keep_null_users:
        dated = dated.where(F.col("uid").isNotNull())
    return dated.select(
        "game_id", "uid", event_date("created_dt").alias("activity_date")
    ).distinct()


def daily_active_series(logins: DataFrame) -> DataFrame:
    """Distinct users per game and date, for every dated game-day in the log."""
    return (
        daily_active(logins)
        .groupBy("game_id", "activity_date")
        .agg(F.count("uid").alias("active_users"))
    )


def hour_start(ts: str | Column = "created_dt") -> Column:
    """Start of the clock hour of a ``timestamp_ntz``, computed from its fields."""
    t = ts if isinstance(ts, Column) else F.col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def calendar_days(first: DateLike, last: DateLike) -> Column:
    """An array of every day from ``first`` to ``last``, for ``explode``."""
    return F.sequence(date_col(first), date_col(last))


def rolling_active(
    logins: DataFrame,
    window_days: int,
    first: DateLike = SPAN_START,
    last: DateLike = SPAN_END,
) -> DataFrame:
    """Distinct users with a login in the ``window_days`` days ending on each day.

    One row per game and day of ``[first, last]`` whose window holds at
    least one dated row of the game; a window with rows but no non-null
    user counts 0. Exact, via covered intervals (see the module notes).
    """
    w = int(window_days)
    first_d, last_d = to_date_value(first), to_date_value(last)
    # Raw dated rows: the per-user day arrays deduplicate them.
    active = within_days(logins, first_d - dt.timedelta(days=w - 1), last_d).select(
        "game_id", "uid", event_date("created_dt").alias("activity_date")
    )
    return trailing_distinct_counts(
        active, ["game_id"], "uid", "activity_date", w, first_d, last_d, out="active_users"
    )


def rolling_7day_active(logins: DataFrame) -> DataFrame:
    """Trailing seven-day active users per game for every day of the span."""
    return rolling_active(logins, 7)


def rolling_30day_active(logins: DataFrame) -> DataFrame:
    """Trailing thirty-day active users per game for every day of the span."""
    return rolling_active(logins, 30)


def calendar_month_active(logins: DataFrame) -> DataFrame:
    """Distinct users per environment, game and calendar month, dirty months included."""
    dated = logins.where(F.col("created_dt").isNotNull()).withColumn(
        "month", F.trunc(event_date("created_dt"), "month")
    )
    return distinct_users(dated, ["env_code", "game_id", "month"], name="active_users")


def stickiness_ratio(
    logins: DataFrame, first: DateLike = SPAN_START, last: DateLike = SPAN_END
) -> DataFrame:
    """Average daily over monthly active users per game and month of the span.

    ``avg_dau`` divides the sum of the month's daily distinct users by the
    month's length, so days without logins count as 0.
    """
    first_d, last_d = to_date_value(first), to_date_value(last)
    span = within_days(logins, first_d.replace(day=1), last_d).where(
        F.col("game_id").isNotNull() & F.col("uid").isNotNull()
    )
    # The month's sum of daily distinct users equals the sum over its users
    # of their active days, so one chain gives both figures.
    per_user = (
        daily_active(span, keep_null_users=False)
        .groupBy("game_id", F.trunc("activity_date", "month").alias("month"), "uid")
        .agg(F.count(F.lit(1)).alias("days"))
    )
    days_in_month = F.dayofmonth(F.last_day("month"))
    return (
        per_user.groupBy("game_id", "month")
        .agg(F.sum("days").alias("dau_sum"), F.count(F.lit(1)).alias("mau"))
        .withColumn("avg_dau", F.col("dau_sum") / days_in_month)
        .withColumn("stickiness", F.col("avg_dau") / F.col("mau"))
        .select("game_id", "month", "avg_dau", "mau", "stickiness")
    )


def os_share_daily(logins: DataFrame) -> DataFrame:
    """Each platform's share of a game's daily active users.

    A user on two platforms counts on both, so shares can add above 1.
    Null keys form groups. One pass: each user-day's platform list gives
    both the per-platform and the per-day count, and the per-day total is a
    window over a game-day's few platform rows.
    """
    per_user_day = (
        logins.where(F.col("created_dt").isNotNull())
        .groupBy("game_id", event_date("created_dt").alias("activity_date"), "uid")
        .agg(F.array_sort(F.collect_set(F.struct("os_code"))).alias("oses"))
    )
    # Each user-day lists its platforms once (a null platform is a value);
    # the first entry of the list counts the user once for the whole day.
    per_os = (
        per_user_day.select("game_id", "activity_date", "uid", F.posexplode("oses").alias("pos", "o"))
        .groupBy("game_id", "activity_date", F.col("o.os_code").alias("os_code"))
        .agg(
            F.count("uid").alias("users"),
            F.count(F.when(F.col("pos") == 0, F.col("uid"))).alias("first_users"),
        )
    )
    day = Window.partitionBy("game_id", "activity_date")
    counted = per_os.withColumn("day_users", F.sum("first_users").over(day))
    share = F.when(F.col("day_users") > 0, F.col("users") / F.col("day_users"))
    return counted.select(
        "game_id", "activity_date", "os_code", "users", F.col("day_users").cast("long"), share.alias("share")
    )


def hourly_login_volume(logins: DataFrame) -> DataFrame:
    """Login rows and distinct users per game and clock hour.

    Rows are first counted per (game, hour, user); the partial aggregate
    folds a heavy user's rows before the shuffle, and the hour totals are
    then sums and counts over that small table.
    """
    per_user = (
        logins.where(F.col("created_dt").isNotNull())
        .select("game_id", hour_start().alias("login_hour"), "uid")
        .groupBy("game_id", "login_hour", "uid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_user.groupBy("game_id", "login_hour").agg(
        F.sum("n").alias("login_rows"), F.count("uid").alias("users")
    )


def top_users_by_logins(logins: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most login rows per game; ties to the smaller uid.

    Spark plans the rank filter as a per-partition top-k before the shuffle
    by game (``WindowGroupLimit``), so a game's full user list never lands
    in one task -- at most ``k`` rows per game per map task do.
    """
    counts = (
        logins.where(F.col("game_id").isNotNull() & F.col("uid").isNotNull())
        .groupBy("game_id", "uid")
        .agg(F.count(F.lit(1)).alias("login_rows"))
    )
    order = Window.partitionBy("game_id").orderBy(F.desc("login_rows"), F.asc("uid"))
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("game_id", "rank", "uid", "login_rows")


def possible_span(logins: DataFrame) -> tuple[dt.date, dt.date] | None:
    """First and last possible day of a log, however few rows they have.

    Left out are 1970-01-01, which an unset clock sends, and days that have
    not begun anywhere on earth yet. None without other dated rows.
    """
    day = event_date("created_dt")
    possible = logins.where((day > F.lit(dt.date(1970, 1, 1))) & (day <= F.date_add(F.current_date(), 1)))
    first, last = possible.agg(F.min(day), F.max(day)).first()
    return None if first is None else (first, last)


def dau_anomalies(
    logins: DataFrame,
    first: DateLike | None = None,
    last: DateLike | None = None,
    lookback_days: int = 28,
    threshold: float = 3.0,
) -> DataFrame:
    """Game-days whose DAU is more than ``threshold`` standard deviations off.

    Each game's daily distinct users, from its first active day in the span
    to ``last`` with quiet days as 0, is compared with the mean and sample
    standard deviation of its previous ``lookback_days`` days; days with a
    full lookback are flagged when ``|z|`` exceeds ``threshold``, and any
    change after a constant series is (its ``z_score`` is null). The span is
    the log's own unless given, with quiet days at either end, as an outage may
    be the newest thing in it. Flags outages, logging gaps and bursts of automated
    traffic. The series has one row per game and day, so the ordered
    window per game stays small.
    """
    span = possible_span(logins) if first is None or last is None else None
    first_d = to_date_value(first or (span[0] if span else SPAN_START))
    last_d = to_date_value(last or (span[1] if span else SPAN_END))
    active = daily_active(within_days(logins.where(F.col("game_id").isNotNull()), first_d, last_d))
    counted = active.groupBy("game_id", "activity_date").agg(F.count("uid").alias("dau"))
    by_game = counted.groupBy("game_id").agg(
        F.min("activity_date").alias("since"),
        F.map_from_entries(F.collect_list(F.struct("activity_date", "dau"))).alias("m"),
    )
    series = by_game.select(
        "game_id", "m", F.explode(F.sequence("since", F.lit(last_d))).alias("activity_date")
    ).select(
        "game_id", "activity_date", F.coalesce(F.element_at("m", F.col("activity_date")), F.lit(0)).alias("dau")
    )
    prior = Window.partitionBy("game_id").orderBy("activity_date").rowsBetween(-lookback_days, -1)
    scored = series.select(
        "game_id",
        "activity_date",
        "dau",
        F.avg("dau").over(prior).alias("mean"),
        F.stddev_samp("dau").over(prior).alias("sd"),
        F.count("dau").over(prior).alias("n"),
    )
    off = F.col("dau") - F.col("mean")
    z = off / F.nullif("sd", F.lit(0.0))
    return scored.where((F.col("n") == lookback_days) & (F.abs(off) > threshold * F.col("sd"))).select(
        "game_id",
        "activity_date",
        F.col("dau").alias("active_users"),
        F.col("mean").alias("expected_users"),
        z.alias("z_score"),
    )


def exact_quantile(value: str, count: str, total: str, q: float) -> Column:
    """Aggregate: the smallest ``value`` whose cumulative ``count`` reaches ``ceil(q * total)``.

    Used over a histogram sorted by ``value`` with its running count in
    ``count``; this is the value at 1-based position ``ceil(q * n)``.
    """
    position = F.ceil(F.lit(decimal.Decimal(str(q))) * F.col(total))
    return F.min(F.when(F.col(count) >= position, F.col(value)))


def logins_per_user_percentiles(logins: DataFrame) -> DataFrame:
    """Exact median, 90th percentile and max of active days per user, per game-month.

    Active days per user lie in 1..31, so each game-month is reduced to a
    histogram of at most 31 rows; the order statistics are read off its
    running counts. No group's users are ever sorted or collected.
    """
    active = daily_active(
        logins.where(F.col("game_id").isNotNull()), keep_null_users=False
    ).withColumn("month", F.trunc("activity_date", "month"))
    per_user = active.groupBy("game_id", "month", "uid").agg(F.count(F.lit(1)).alias("days"))
    hist = per_user.groupBy("game_id", "month", "days").agg(F.count(F.lit(1)).alias("n"))
    cum = Window.partitionBy("game_id", "month").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("game_id", "month")
    hist = hist.withColumns({"cum": F.sum("n").over(cum), "users": F.sum("n").over(whole)})
    return hist.groupBy("game_id", "month").agg(
        F.first("users").alias("users"),
        exact_quantile("days", "cum", "users", 0.5).cast("int").alias("p50_days"),
        exact_quantile("days", "cum", "users", 0.9).cast("int").alias("p90_days"),
        F.max("days").cast("int").alias("max_days"),
    )


def user_activity_summary(logins: DataFrame) -> DataFrame:
    """First and last login day, active days and login rows per game and user."""
    per_day = (
        logins.where(
            F.col("game_id").isNotNull() & F.col("uid").isNotNull() & F.col("created_dt").isNotNull()
        )
        .select("game_id", "uid", event_date("created_dt").alias("d"))
        .groupBy("game_id", "uid", "d")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_day.groupBy("game_id", "uid").agg(
        F.min("d").alias("first_login_date"),
        F.max("d").alias("last_login_date"),
        F.count("d").alias("active_days"),
        F.sum("n").alias("login_rows"),
    )


def cumulative_registered_users(
    registers: DataFrame, first: DateLike = SPAN_START, last: DateLike = SPAN_END
) -> DataFrame:
    """Users registered so far, and first-time registrants, per game and day.

    Each user's first registration date is found once; first dates before
    the span are gathered on the day before it so the running total on the
    span's first day includes them. Totals are running sums over the days
    with new registrants, expanded to every day of the span.
    """
    first_d, last_d = to_date_value(first), to_date_value(last)
    users = (
        registers.where(
            F.col("game_id").isNotNull() & F.col("uid").isNotNull() & F.col("created_dt").isNotNull()
        )
        .groupBy("game_id", "uid")
        .agg(F.min(event_date("created_dt")).alias("first_day"))
    )
    before = F.lit(first_d - dt.timedelta(days=1))
    # Each user adds 1 on its first day and 0 on the day before the span,
    # so every game has a change row there and its totals start with the span.
    new = (
        users.select(
            "game_id",
            F.explode(
                F.array(
                    F.struct(F.greatest("first_day", before).alias("reg_day"), F.lit(1).alias("n")),
                    F.struct(before.alias("reg_day"), F.lit(0).alias("n")),
                )
            ).alias("e"),
        )
        .where(F.col("e.reg_day") <= F.lit(last_d))
        .groupBy("game_id", "e.reg_day")
        .agg(F.sum("e.n").alias("n"))
    )
    days = expand_running_totals(
        new, ["game_id"], "reg_day", {"n": "registered_users"}, first_d, last_d, on_change={"n": "new_users"}
    )
    return days.select(
        "game_id",
        "reg_day",
        F.col("registered_users").cast("long").alias("registered_users"),
        F.col("new_users").cast("long").alias("new_users"),
    )


# ---- definitions in SQL, used as independent checks ---------------------
# DuckDB, over a view named log_login (log_register where used).

_SPAN_DAYS = """SELECT CAST(t AS DATE) AS {name}
  FROM generate_series(TIMESTAMP '2023-10-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) g(t)"""

DAILY_ACTIVE_SERIES_SQL = """
SELECT game_id, CAST(created_dt AS DATE) AS activity_date, COUNT(DISTINCT uid) AS active_users
FROM log_login WHERE created_dt IS NOT NULL GROUP BY 1, 2
"""

_ROLLING_SQL = """
WITH d AS (SELECT DISTINCT game_id, uid, CAST(created_dt AS DATE) AS day
           FROM log_login WHERE created_dt IS NOT NULL),
cal AS ({span})
SELECT d.game_id, cal.activity_date, COUNT(DISTINCT d.uid) AS active_users
FROM cal JOIN d ON d.day BETWEEN cal.activity_date - {back} AND cal.activity_date
GROUP BY 1, 2
"""

ROLLING_7DAY_ACTIVE_SQL = _ROLLING_SQL.format(span=_SPAN_DAYS.format(name="activity_date"), back=6)
ROLLING_30DAY_ACTIVE_SQL = _ROLLING_SQL.format(span=_SPAN_DAYS.format(name="activity_date"), back=29)

STICKINESS_RATIO_SQL = """
WITH d AS (SELECT DISTINCT game_id, uid, CAST(created_dt AS DATE) AS day FROM log_login
           WHERE game_id IS NOT NULL AND uid IS NOT NULL
             AND CAST(created_dt AS DATE) BETWEEN DATE '2023-10-01' AND DATE '2024-03-31'),
daily AS (SELECT game_id, CAST(date_trunc('month', day) AS DATE) AS month, day, COUNT(*) AS dau
          FROM d GROUP BY 1, 2, 3),
s AS (SELECT game_id, month, SUM(dau) AS dau_sum FROM daily GROUP BY 1, 2),
m AS (SELECT game_id, CAST(date_trunc('month', day) AS DATE) AS month, COUNT(DISTINCT uid) AS mau
      FROM d GROUP BY 1, 2)
SELECT s.game_id, s.month, s.dau_sum / dayofmonth(last_day(s.month)) AS avg_dau, m.mau,
       s.dau_sum / dayofmonth(last_day(s.month)) / m.mau AS stickiness
FROM s JOIN m USING (game_id, month)
"""

CALENDAR_MONTH_ACTIVE_SQL = """
SELECT env_code, game_id, CAST(date_trunc('month', CAST(created_dt AS DATE)) AS DATE) AS month,
       COUNT(DISTINCT uid) AS active_users
FROM log_login WHERE created_dt IS NOT NULL GROUP BY 1, 2, 3
"""

OS_SHARE_DAILY_SQL = """
WITH o AS (SELECT game_id, CAST(created_dt AS DATE) AS activity_date, os_code, COUNT(DISTINCT uid) AS users
           FROM log_login WHERE created_dt IS NOT NULL GROUP BY 1, 2, 3),
t AS (SELECT game_id, CAST(created_dt AS DATE) AS activity_date, COUNT(DISTINCT uid) AS day_users
      FROM log_login WHERE created_dt IS NOT NULL GROUP BY 1, 2)
SELECT o.game_id, o.activity_date, o.os_code, o.users, t.day_users,
       CASE WHEN t.day_users > 0 THEN o.users / t.day_users END AS share
FROM o JOIN t ON o.game_id IS NOT DISTINCT FROM t.game_id AND o.activity_date = t.activity_date
"""

HOURLY_LOGIN_VOLUME_SQL = """
SELECT game_id, date_trunc('hour', created_dt) AS login_hour, COUNT(*) AS login_rows,
       COUNT(DISTINCT uid) AS users
FROM log_login WHERE created_dt IS NOT NULL GROUP BY 1, 2
"""

TOP_USERS_BY_LOGINS_SQL = """
SELECT game_id, rank, uid, login_rows FROM (
  SELECT game_id, uid, COUNT(*) AS login_rows,
         CAST(row_number() OVER (PARTITION BY game_id ORDER BY COUNT(*) DESC, uid ASC) AS INTEGER) AS rank
  FROM log_login WHERE game_id IS NOT NULL AND uid IS NOT NULL GROUP BY 1, 2) r
WHERE rank <= 10
"""

LOGINS_PER_USER_PERCENTILES_SQL = """
WITH u AS (SELECT game_id, CAST(date_trunc('month', CAST(created_dt AS DATE)) AS DATE) AS month, uid,
                  COUNT(DISTINCT CAST(created_dt AS DATE)) AS days
           FROM log_login WHERE game_id IS NOT NULL AND uid IS NOT NULL AND created_dt IS NOT NULL
           GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY game_id, month ORDER BY days) AS pos,
             COUNT(*) OVER (PARTITION BY game_id, month) AS n FROM u)
SELECT game_id, month, MAX(n) AS users,
       CAST(MAX(CASE WHEN pos = CAST(ceil(0.5 * n) AS BIGINT) THEN days END) AS INTEGER) AS p50_days,
       CAST(MAX(CASE WHEN pos = CAST(ceil(0.9 * n) AS BIGINT) THEN days END) AS INTEGER) AS p90_days,
       CAST(MAX(days) AS INTEGER) AS max_days
FROM r GROUP BY 1, 2
"""

USER_ACTIVITY_SUMMARY_SQL = """
SELECT game_id, uid, MIN(CAST(created_dt AS DATE)) AS first_login_date,
       MAX(CAST(created_dt AS DATE)) AS last_login_date,
       COUNT(DISTINCT CAST(created_dt AS DATE)) AS active_days, COUNT(*) AS login_rows
FROM log_login WHERE game_id IS NOT NULL AND uid IS NOT NULL AND created_dt IS NOT NULL
GROUP BY 1, 2
"""

CUMULATIVE_REGISTERED_USERS_SQL = f"""
WITH f AS (SELECT game_id, uid, MIN(CAST(created_dt AS DATE)) AS first_day FROM log_register
           WHERE game_id IS NOT NULL AND uid IS NOT NULL AND created_dt IS NOT NULL GROUP BY 1, 2),
cal AS ({_SPAN_DAYS.format(name="reg_day")}),
g AS (SELECT DISTINCT game_id FROM f)
SELECT g.game_id, cal.reg_day,
       (SELECT COUNT(*) FROM f WHERE f.game_id = g.game_id AND f.first_day <= cal.reg_day) AS registered_users,
       (SELECT COUNT(*) FROM f WHERE f.game_id = g.game_id AND f.first_day = cal.reg_day) AS new_users
FROM g CROSS JOIN cal
"""

DAU_ANOMALIES_SQL = f"""
WITH d AS (SELECT game_id, CAST(created_dt AS DATE) AS day, COUNT(DISTINCT uid) AS dau FROM log_login
           WHERE game_id IS NOT NULL
             AND CAST(created_dt AS DATE) BETWEEN DATE '2023-10-01' AND DATE '2024-03-31'
           GROUP BY 1, 2),
g AS (SELECT game_id, MIN(day) AS since FROM d GROUP BY 1),
cal AS ({_SPAN_DAYS.format(name="day")}),
s AS (SELECT g.game_id, cal.day, COALESCE(d.dau, 0) AS dau
      FROM g JOIN cal ON cal.day >= g.since
      LEFT JOIN d ON d.game_id = g.game_id AND d.day = cal.day),
w AS (SELECT *,
             AVG(dau) OVER p AS mean, STDDEV_SAMP(dau) OVER p AS sd, COUNT(dau) OVER p AS n
      FROM s WINDOW p AS (PARTITION BY game_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT game_id, day AS activity_date, dau AS active_users, mean AS expected_users, (dau - mean) / nullif(sd, 0) AS z_score
FROM w WHERE n = 28 AND abs(dau - mean) > 3 * sd
"""
