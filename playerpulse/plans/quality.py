"""Data quality of the logs: validation with quarantine, deduplication, lateness.

Validation gives each row the first rule it breaks, in a fixed order;
clean rows pass on unchanged and the others are quarantined with their
reason, so clean and quarantined counts add up to the input.

Lateness is judged by arrival order (``id``): a row is late when its time
is more than an hour before the latest time among all rows with a
smaller id. That is a running maximum over the whole log, computed in
parallel: the ids are cut into fixed-size blocks, each block's maximum
time is taken (one small row per block), a running maximum over those
block rows gives the maximum of all earlier blocks, and a window inside
each block -- ordered by id, excluding the row's own id so that copies
are judged alike -- supplies the rest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.functions.dates import event_date

EARLIEST_VALID = dt.datetime(2000, 1, 1)


def first_failed_rule(df: DataFrame, earliest: dt.datetime = EARLIEST_VALID) -> Column:
    """The first failing check of a log row, or null when it passes.

    Order: null uid, null game_id, null env_code, null created_dt, then a
    created_dt earlier than ``earliest`` (an unset device clock).
    """
    ts_type = df.schema["created_dt"].dataType
    return (
        F.when(F.col("uid").isNull(), "null_uid")
        .when(F.col("game_id").isNull(), "null_game_id")
        .when(F.col("env_code").isNull(), "null_env_code")
        .when(F.col("created_dt").isNull(), "null_created_dt")
        .when(F.col("created_dt") < F.lit(earliest).cast(ts_type), "created_dt_before_2000")
    )


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, quarantined rows with ``id`` and ``reason``)."""
    checked = df.withColumn("reason", first_failed_rule(df))
    clean = checked.where(F.col("reason").isNull()).drop("reason")
    quarantined = checked.where(F.col("reason").isNotNull()).select("id", "reason")
    return clean, quarantined


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row, comparing every column; nulls equal nulls.

    Copies are rare in a log, so rows are dealt out before they are compared:
    looking for copies within each part of the input would only hold that part
    in memory.
    """
    return df.repartition(*df.columns).distinct()


def late_rows_per_day(logins: DataFrame, block_ids: int = 1 << 20, lateness_hours: int = 1) -> DataFrame:
    """Per login day: dated rows and rows that arrived late (see module notes).

    ``block_ids`` is the id range per block: large enough that a block is a
    reasonable task, small enough that the table of block maxima (one row
    per block) stays small; adaptive execution broadcasts it at run time.
    """
    rows = logins.select("id", "created_dt").withColumn("block", F.floor(F.col("id") / F.lit(block_ids)))
    in_block = Window.partitionBy("block").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    whole_block = Window.partitionBy("block")
    windowed = rows.withColumns(
        {
            "before_row": F.max("created_dt").over(in_block),
            "block_max": F.max("created_dt").over(whole_block),
        }
    )
    # One small row per block, ordered by the block's first id (the blocks
    # are id ranges); both branches read the same columns and so share one
    # scan and one shuffle by block.
    earlier_blocks = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    prefix = (
        windowed.groupBy("block")
        .agg(F.max("block_max").alias("block_max"), F.min("id").alias("first_id"))
        .select("block", F.max("block_max").over(earlier_blocks).alias("before_block"))
    )
    judged = windowed.join(prefix, "block", "left").withColumn(
        "latest_before", F.greatest("before_block", "before_row")
    )
    late = F.col("created_dt") < F.col("latest_before") - F.make_dt_interval(hours=F.lit(lateness_hours))
    return (
        judged.where(F.col("created_dt").isNotNull())
        .groupBy(event_date("created_dt").alias("login_date"))
        .agg(
            F.count(F.lit(1)).alias("login_rows"),
            F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("late_rows"),
        )
    )


# ---- definitions in SQL, used as independent checks ---------------------
# DuckDB, over views log_login and log_register.

_REASON = """CASE WHEN uid IS NULL THEN 'null_uid'
            WHEN game_id IS NULL THEN 'null_game_id'
            WHEN env_code IS NULL THEN 'null_env_code'
            WHEN created_dt IS NULL THEN 'null_created_dt'
            WHEN created_dt < TIMESTAMP '2000-01-01 00:00:00' THEN 'created_dt_before_2000' END"""

LOGIN_LOG_VALIDATION_SQL = f"""
SELECT id, reason FROM (SELECT id, {_REASON} AS reason FROM log_login) v WHERE reason IS NOT NULL
"""

REGISTRATION_LOG_VALIDATION_SQL = f"""
SELECT id, reason FROM (SELECT id, {_REASON} AS reason FROM log_register) v WHERE reason IS NOT NULL
"""

DEDUPE_LOGIN_LOG_SQL = "SELECT DISTINCT * FROM log_login"

LATE_LOGIN_ROWS_SQL = """
WITH m AS (SELECT id, created_dt,
                  MAX(created_dt) OVER (ORDER BY id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
           FROM log_login)
SELECT CAST(created_dt AS DATE) AS login_date, COUNT(*) AS login_rows,
       COUNT(*) FILTER (WHERE created_dt < latest_before - INTERVAL 1 HOUR) AS late_rows
FROM m WHERE created_dt IS NOT NULL GROUP BY 1
"""
