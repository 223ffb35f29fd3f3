"""A user-day rollup of the login log, usable wherever the log is.

Every distinct-user figure -- DAU, WAU, MAU, retention, their backfills,
rolling windows, lifecycle states, cohorts -- depends on the login log
only through which (``env_code, game_id, os_code, uid``) were active on
which day. The rollup keeps exactly that: one row per such key and day,
in the log's own column layout, with ``created_dt`` at the day's
midnight, ``id`` the smallest id folded in and ``login_rows`` the number
of rows folded. Passed in place of the log, it gives those metrics the
same rows while they read a fraction of the data: a heavy account's
thousands of rows a day become one row per platform. Row-count and
clock-hour figures need the raw log; undated rows are not in the rollup.

Stored partitioned by ``created_dt`` (one partition per day), a day-range
filter on the event time prunes whole partitions, and a day's partition
can be rebuilt on its own when late rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from playerpulse.functions.dates import event_date
from playerpulse.schemas import LOGIN_SCHEMA

ROLLUP_SCHEMA = StructType(LOGIN_SCHEMA.fields + [StructField("login_rows", LongType())])
ROLLUP_KEYS = ["env_code", "game_id", "os_code", "uid"]


def user_day_rollup(logins: DataFrame) -> DataFrame:
    """One row per (env, game, platform, user, day) of the dated logins."""
    ts_type = logins.schema["created_dt"].dataType
    return (
        logins.where(F.col("created_dt").isNotNull())
        .groupBy(*ROLLUP_KEYS, event_date("created_dt").alias("_day"))
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("login_rows"))
        .select(
            "id",
            F.lit(None).cast("string").alias("item_id"),
            *ROLLUP_KEYS,
            F.col("_day").cast(ts_type).alias("created_dt"),
            "login_rows",
        )
    )


USER_DAY_ROLLUP_SQL = """
SELECT MIN(id) AS id, CAST(NULL AS VARCHAR) AS item_id, env_code, game_id, os_code, uid,
       CAST(CAST(created_dt AS DATE) AS TIMESTAMP) AS created_dt, COUNT(*) AS login_rows
FROM log_login WHERE created_dt IS NOT NULL
GROUP BY env_code, game_id, os_code, uid, CAST(created_dt AS DATE)
"""
