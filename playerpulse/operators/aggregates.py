"""Aggregates of the metrics, written so hot keys collapse before a shuffle.

Spark's hash aggregate is two-phase: a partial aggregate in each map task
and a final one after the shuffle. Grouping first by the group keys plus
the user makes that partial step fold the repeated rows of a heavy user
(one account holds a tenth of all logins) into one row per task, so no
reducer receives a hot user's raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.dates import event_date


def distinct_users(
    df: DataFrame, keys: Sequence[str], user: str = "uid", name: str = "users"
) -> DataFrame:
    """Exact number of distinct non-null users per group, possibly 0.

    Deduplicates (keys, user) first, then counts, so a group's users are
    counted after one partial-aggregated shuffle instead of a distinct
    aggregate's two.
    """
    return (
        df.select(*keys, user)
        .distinct()
        .groupBy(*keys)
        .agg(F.count(user).alias(name))
    )


def dedupe_active_users(logins_on_day: DataFrame, day_col: str = "curr_date") -> DataFrame:
    """One row per game, day and user among the given logins."""
    return logins_on_day.select(
        "game_id", event_date("created_dt").alias(day_col), "uid"
    ).distinct()


def rows_per_day(logins: DataFrame, name: str = "row_count") -> DataFrame:
    """Rows per calendar date of the event time; undated rows form a null date."""
    return (
        logins.select(event_date("created_dt").alias("login_date"))
        .groupBy("login_date")
        .agg(F.count(F.lit(1)).alias(name))
    )
