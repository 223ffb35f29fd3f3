"""Estimated distinct counts and quantiles from mergeable sketches.

Distinct users per period are computed from *daily HLL sketches*: one
small binary sketch of the users of each (environment, game, day,
country, platform) group. A day's sketches are built once; a week's or a
month's estimate is the union of its daily sketches (``hll_union_agg``),
so a trailing-window metric never rereads the period's logins and the
sketch table stays tiny (one row per group and day). Sketches ignore
repeated users, so duplicate rows never move an estimate.

With ``lg_k = 14`` the relative standard error is about 0.8%, and small
groups are counted almost exactly (the sketch keeps its coupons as a list
until it grows).

Quantiles of per-user login counts use ``percentile_approx`` (a
Greenwald-Khanna summary merged across partitions) with a rank error of
``1 / accuracy``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.dates import (
    DateLike,
    event_date,
    previous_day_value,
    previous_month_value,
    to_date_value,
    trailing_week_value,
    within_days,
)
from playerpulse.plans.activity import SPAN_END, SPAN_START
from playerpulse.plans.metrics import DAU_KEYS, PERIOD_KEYS, attach_country

LG_K = 14
GROUP_KEYS = ["env_code", "game_id", "country_code", "os_code"]


def daily_sketches(
    logins: DataFrame, registers: DataFrame, first: DateLike, last: DateLike, lg_k: int = LG_K
) -> DataFrame:
    """One HLL sketch of users per (env, game, login_date, country, os) and day.

    Users are attached to every registration country first (as in the
    exact metrics), after folding each user's rows of a day into one.
    """
    period = within_days(logins, first, last).withColumn("login_date", event_date("created_dt"))
    active = period.select("env_code", "game_id", "os_code", "uid", "login_date").distinct()
    return (
        attach_country(active, registers)
        .groupBy(*DAU_KEYS)
        .agg(F.hll_sketch_agg("uid", lg_k).alias("sketch"))
    )


def _union_estimate(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    merged = sketches.groupBy(*GROUP_KEYS).agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(
        *GROUP_KEYS,
        F.lit(first).alias("login_start_date"),
        F.lit(last).alias("login_end_date"),
        F.hll_sketch_estimate("sketch").cast("double").alias("login_count_approx"),
    ).select(*PERIOD_KEYS, "login_count_approx")


def approx_dau(logins: DataFrame, registers: DataFrame, run_date: DateLike) -> DataFrame:
    """Estimated DAU for the day before ``run_date``; same groups as the exact DAU."""
    day = previous_day_value(run_date)
    sketches = daily_sketches(logins, registers, day, day)
    return sketches.select(
        *DAU_KEYS, F.hll_sketch_estimate("sketch").cast("double").alias("login_count_approx")
    )


def approx_wau(logins: DataFrame, registers: DataFrame, run_date: DateLike) -> DataFrame:
    """Estimated trailing-week active users, as the union of seven daily sketches."""
    first, last = trailing_week_value(run_date)
    return _union_estimate(daily_sketches(logins, registers, first, last), first, last)


def approx_mau(logins: DataFrame, registers: DataFrame, run_date: DateLike) -> DataFrame:
    """Estimated previous-month active users, as the union of the month's daily sketches."""
    first, last = previous_month_value(run_date)
    return _union_estimate(daily_sketches(logins, registers, first, last), first, last)


def approx_rolling_active(
    logins: DataFrame,
    window_days: int = 7,
    first: DateLike = SPAN_START,
    last: DateLike = SPAN_END,
    lg_k: int = LG_K,
) -> DataFrame:
    """Estimated users active in the ``window_days`` days ending on each day, per game.

    One sketch per game and day; each is copied to the ``window_days``
    window ends it belongs to and the copies are unioned. The copies are
    sketches (a few KB per game-day), not user rows.
    """
    first_d, last_d = to_date_value(first), to_date_value(last)
    w = int(window_days)
    dated = within_days(logins, first_d - dt.timedelta(days=w - 1), last_d)
    per_day = dated.groupBy("game_id", event_date("created_dt").alias("d")).agg(
        F.hll_sketch_agg("uid", lg_k).alias("sketch")
    )
    spread = per_day.select(
        "game_id", "sketch", F.explode(F.sequence("d", F.date_add("d", w - 1))).alias("activity_date")
    ).where(F.col("activity_date").between(F.lit(first_d), F.lit(last_d)))
    return spread.groupBy("game_id", "activity_date").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("active_users_approx")
    )


def approx_logins_per_user_quantiles(logins: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and p90 of login rows per active user, per game and month."""
    per_user = (
        logins.where(F.col("game_id").isNotNull() & F.col("uid").isNotNull() & F.col("created_dt").isNotNull())
        .select("game_id", "uid", F.trunc(event_date("created_dt"), "month").alias("month"))
        .groupBy("game_id", "month", "uid")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    q = per_user.groupBy("game_id", "month").agg(
        F.count(F.lit(1)).alias("users"),
        F.percentile_approx("rows", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select(
        "game_id", "month", "users",
        F.col("q")[0].cast("long").alias("p50_rows"),
        F.col("q")[1].cast("long").alias("p90_rows"),
    )
