"""Metrics kept current from the logs read as a stream of Parquet files.

The log arrives as files in a folder; each query reads it with a declared
schema, keeps its progress in a checkpoint folder, and can be stopped and
restarted at any point: a restart resumes from the checkpoint without
losing or double-counting a row.

Late rows are never dropped, so there is no watermark: a row arriving long
after later-dated rows still updates its own day.

Metrics that count users (DAU, NRU and retention) keep the users of each day
as a table beside the checkpoint, one folder for each micro-batch, which a
rerun of the batch replaces. After every batch they recompute the days that
the batch touched. DAU and retention also recompute the days on which newly
registered users were active, with the registrations of that moment. So
their rows equal the batch metric even if a user registers after logging
in. Registrations that arrive while no login does wait for the next batch.

Login volume is a streaming aggregate whose state grows with the hours
kept; for large state run the session with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).

Output tables are partitioned by day. A write replaces the days it has rows
for, so readers never find the whole table missing.

All functions start the query with an ``availableNow`` trigger by default
(process everything present, then stop) and return the StreamingQuery.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from playerpulse.functions.dates import event_date
from playerpulse.plans.metrics import DAU_KEYS, NRU_KEYS, RETENTION_KEYS, USER_KEYS, attach_country
from playerpulse.sinks.tables import read_back, replace_partitions

#: The registration log, or a function that reads it anew for every micro-batch.
Registers = DataFrame | Callable[[], DataFrame]


def read_log_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_trigger: int | None = None
) -> DataFrame:
    """The Parquet files arriving in ``folder`` as a stream with ``schema``."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _start(result: DataFrame, mode: str, write, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = (
        result.writeStream.queryName(name)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def in_days(day: str, days: list[dt.date]) -> Column:
    """Whether ``day`` is one of ``days``, written as ranges of successive days.

    A Parquet reader takes a long list for all days from its first to its
    last, so one stray date would make it read every day between.
    """
    ranges: list[list[dt.date]] = []
    for one in sorted(days):
        if ranges and one - ranges[-1][1] <= dt.timedelta(1):
            ranges[-1][1] = one
        else:
            ranges.append([one, one])
    return reduce(or_, (F.col(day).between(*ends) for ends in ranges), F.lit(False))


def _recompute_days(
    output: str, store: str, day: str, keys: list[str], metric: Callable[..., DataFrame], registers: Registers | None = None
) -> Callable[[DataFrame, int], None]:
    """Writer of micro-batches of users that keeps ``metric`` current by day.

    ``metric`` gets the distinct users of the days to recompute, with all rows
    of each ``keys`` together, and the registrations if there are any. The users of a
    batch are stored in the order of their days, so that reading some days skips the others.
    """
    compared = False

    def new_registrations(current: DataFrame, batch_id: int) -> DataFrame | None:
        """Registrations that no earlier batch has seen, if there was an earlier batch."""
        current.agg(F.max("id").alias("id")).write.mode("overwrite").parquet(f"{store}/registered/batch={batch_id}")
        noted = current.sparkSession.read.parquet(f"{store}/registered").where(F.col("batch") < batch_id)
        seen = noted.agg(F.max("id")).first()[0]
        return None if seen is None else current.where(F.col("id") > seen).select(*keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        nonlocal compared
        batch.distinct().sortWithinPartitions(day).write.mode("overwrite").parquet(f"{store}/users/batch={batch_id}")
        schema = StructType([*batch.schema.fields, StructField("batch", LongType())])
        active = batch.sparkSession.read.schema(schema).parquet(f"{store}/users")
        touched = active.where(F.col("batch") == batch_id).select(day)
        current = registers() if callable(registers) else registers
        # A table that is not read anew has nothing new after the first batch of a run.
        if current is not None and (callable(registers) or not compared):
            new = new_registrations(current, batch_id)
            if new is not None:
                touched = touched.unionByName(active.join(new, keys, "left_semi").select(day))
        days = [row[0] for row in touched.distinct().collect()]  # at most the days of the calendar
        users = active.where(in_days(day, days)).select(*batch.columns).repartition(*keys).distinct()
        replace_partitions(metric(users) if current is None else metric(users, current), output, [day], small=True)
        compared = True

    return write


def _replace_days(output: str, day: str) -> Callable[[DataFrame, int], None]:
    """Writer of complete results that replaces the table day by day."""

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(batch, output, [day])

    return write


def dau_of_user_days(active: DataFrame, registers: DataFrame) -> DataFrame:
    """DAU rows from distinct users by environment, game, platform and ``login_date``."""
    return attach_country(active, registers).groupBy(*DAU_KEYS).agg(F.count("uid").alias("login_count"))


def retention_of_user_days(active: DataFrame, registers: DataFrame) -> DataFrame:
    """Retention rows from distinct users by game and ``curr_date``.

    Registrations are counted per (game, user, environment, date) before the
    join, so every registration row counts, repeats included.
    """
    cohorts = (
        registers.where(F.col("created_dt").isNotNull() & F.col("uid").isNotNull() & F.col("game_id").isNotNull())
        .withColumn("reg_date", event_date("created_dt"))
        .groupBy("game_id", "uid", "env_code", "reg_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    kept = active.join(cohorts, ["game_id", "uid"]).where(F.col("reg_date") <= F.col("curr_date"))
    return kept.groupBy(*RETENTION_KEYS, "curr_date").agg(F.sum("n").alias("ret_count"))


def nru_of_user_days(registered: DataFrame) -> DataFrame:
    """NRU rows from distinct users by environment, game, country and ``register_date``."""
    return registered.groupBy(*NRU_KEYS).agg(F.count("uid").alias("register_count"))


def login_volume_current(logins: DataFrame) -> DataFrame:
    """Streaming plan: login rows per game and clock-hour event-time window."""
    counted = (
        logins.where(F.col("created_dt").isNotNull())
        .groupBy("game_id", F.window("created_dt", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("login_rows"))
    )
    return counted.select(
        "game_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "login_rows",
        F.to_date("w.start").alias("window_date"),
    )


def keep_dau_current(
    logins: DataFrame, registers: Registers, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the DAU table at ``output`` current from a login stream."""
    active = logins.where(F.col("created_dt").isNotNull()).select(
        "env_code", "game_id", "os_code", "uid", event_date("created_dt").alias("login_date")
    )
    write = _recompute_days(output, f"{checkpoint}-users", "login_date", USER_KEYS, dau_of_user_days, registers)
    return _start(active, "append", write, checkpoint, available_now, "dau_current")


def keep_nru_current(registers: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the NRU table at ``output`` current from a registration stream."""
    registered = registers.where(F.col("created_dt").isNotNull()).select(
        "env_code", "game_id", "country_code", event_date("created_dt").alias("register_date"), "uid"
    )
    write = _recompute_days(output, f"{checkpoint}-users", "register_date", USER_KEYS, nru_of_user_days)
    return _start(registered, "append", write, checkpoint, available_now, "nru_current")


def keep_retention_current(
    logins: DataFrame, registers: Registers, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the retention table at ``output`` current from a login stream."""
    active = logins.where(F.col("created_dt").isNotNull()).select("game_id", "uid", event_date("created_dt").alias("curr_date"))
    write = _recompute_days(output, f"{checkpoint}-users", "curr_date", ["game_id", "uid"], retention_of_user_days, registers)
    return _start(active, "append", write, checkpoint, available_now, "retention_current")


def keep_login_volume_current(
    logins: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep hourly login volume at ``output`` current from a login stream.

    The table is partitioned by ``window_date``, the date of the hour.
    """
    write = _replace_days(output, "window_date")
    return _start(login_volume_current(logins), "complete", write, checkpoint, available_now, "login_volume")


def stream_active_set(logins: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each new (game, day, user) to the Parquet folder ``output`` once.

    What was appended before is all that a batch is compared with, and only
    its own days are read, so no state is kept in memory. Each micro-batch has a
    folder of its own, which a rerun of the batch replaces, so a restarted
    query neither loses nor repeats a triple.
    """
    triples = logins.where(F.col("created_dt").isNotNull() & F.col("game_id").isNotNull() & F.col("uid").isNotNull()).select(
        "game_id", event_date("created_dt").alias("activity_date"), "uid"
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        days = [row[0] for row in batch.select("activity_date").distinct().collect()]  # at most the days of the calendar
        stored = read_back(batch.sparkSession, output, StructType([*batch.schema.fields, StructField("batch", LongType())]))
        seen = stored.where((F.col("batch") < batch_id) & F.col("activity_date").isin(days))
        new = batch.distinct().join(seen, batch.columns, "left_anti")
        new.hint("rebalance", "activity_date").write.mode("overwrite").partitionBy("activity_date").parquet(f"{output}/batch={batch_id}")

    return _start(triples, "append", write, checkpoint, available_now, "active_set")
