"""Metric results as their runs saw the logs.

Log ids follow arrival, so a run that started on a date saw the rows with
smaller ids than any row dated that day or later. Whether a run saw a user's
day follows from the smallest id of that day; so all runs are computed
together from one row per user and day, and no past state of a log is copied.
"""

from __future__ import annotations

import datetime as dt
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.columns import UNKNOWN_COUNTRY, fill_unknown_country
from playerpulse.functions.dates import event_date, previous_month
from playerpulse.operators.broadcast import broadcast_if_small
from playerpulse.operators.joins import ACTIVE_KEYS, USER_KEYS
from playerpulse.schemas import METRIC_SCHEMAS

#: The cut-off of a run that started after the last dated row: it saw every row.
WHOLE_LOG = 2**63 - 1


def cutoffs(log: DataFrame, run_dates: list[dt.date]) -> list[int]:
    """For each run date the smallest id that its run did not see."""
    dated = log.where(F.col("created_dt").isNotNull()).groupBy(event_date("created_dt").alias("day"))
    first = sorted(dated.agg(F.min("id")).collect(), reverse=True)  # one row per calendar day
    lowest = list(accumulate((row[1] for row in first), min))
    known = [WHOLE_LOG, *lowest]
    return [known[sum(row["day"] >= run for row in first)] for run in run_dates]


def run_table(logins: DataFrame, registers: DataFrame, run_dates: list[dt.date]) -> DataFrame:
    """One row per run date with its cut-off in each log."""
    rows = zip(run_dates, cutoffs(logins, run_dates), cutoffs(registers, run_dates))
    return logins.sparkSession.createDataFrame(list(rows), "run_date date, login_cut long, register_cut long")


def user_days(logins: DataFrame) -> DataFrame:
    """Each user's login days with the smallest id of the day; read by every metric of logins."""
    day = event_date("created_dt").alias("login_date")
    return logins.where(F.col("created_dt").isNotNull()).groupBy(*USER_KEYS, "os_code", day).agg(F.min("id").alias("first_id"))


def _published_active(metric: str, days: DataFrame, registers: DataFrame, runs: DataFrame) -> DataFrame:
    first, last = {
        "dau": (F.date_sub("run_date", 1), F.date_sub("run_date", 1)),
        "wau": (F.date_sub("run_date", 7), F.date_sub("run_date", 1)),
        "mau": previous_month(F.col("run_date")),
    }[metric]
    runs = runs.withColumns({"login_start_date": first, "login_end_date": last})
    periods = runs.select("*", F.explode(F.sequence("login_start_date", "login_end_date")).alias("login_date"))
    # Dealt by user once: listing a user's runs and adding the countries shuffles no more.
    seen = days.repartition(*USER_KEYS).join(broadcast_if_small(periods), "login_date").where("first_id < login_cut")
    period = ["run_date", "login_start_date", "login_end_date", "register_cut"]
    seen = seen.select(*USER_KEYS, "os_code", *period).distinct()
    country = fill_unknown_country("country_code").alias("country")
    countries = registers.groupBy(*USER_KEYS, country).agg(F.min("id").alias("first_id"))
    countries = countries.groupBy(*USER_KEYS).agg(F.collect_list(F.struct("country", "first_id")).alias("_countries"))
    known = F.filter("_countries", lambda c: c["first_id"] < F.col("register_cut"))["country"]
    held = F.when(F.size(known) > 0, known).otherwise(F.array(F.lit(UNKNOWN_COUNTRY)))
    listed = seen.join(countries, USER_KEYS, "left").withColumn("country_code", F.explode(held))
    counted = listed.groupBy(*period[:3], "env_code", "game_id", "country_code", "os_code").agg(F.count("uid").alias("login_count"))
    return counted.withColumn("login_date", F.col("login_end_date"))


def _published_nru(registers: DataFrame, runs: DataFrame) -> DataFrame:
    day = event_date("created_dt").alias("register_date")
    new = registers.groupBy("env_code", "game_id", "country_code", day, "uid").agg(F.min("id").alias("first_id"))
    runs = runs.withColumn("register_date", F.date_sub("run_date", 1))
    seen = new.join(broadcast_if_small(runs), "register_date").where("first_id < register_cut")
    return seen.groupBy("run_date", "env_code", "game_id", "country_code", "register_date").agg(F.count("uid").alias("register_count"))


def _published_retention(days: DataFrame, registers: DataFrame, runs: DataFrame) -> DataFrame:
    # Each registration was first seen by one of the runs, so repeats fold by that run.
    listed = runs.select("run_date", "register_cut").orderBy("run_date").collect()
    steps = F.array(*[F.struct(F.lit(day).alias("run_date"), F.lit(cut).cast("long").alias("cut")) for day, cut in listed])
    seen_from = F.try_element_at(F.filter(steps, lambda step: step["cut"] > F.col("id")), F.lit(1))["run_date"].alias("seen_from")
    cohorts = registers.groupBy(*ACTIVE_KEYS, "env_code", event_date("created_dt").alias("reg_date"), seen_from).agg(F.count("uid").alias("n"))
    active = days.groupBy(*ACTIVE_KEYS, F.col("login_date").alias("curr_date")).agg(F.min("first_id").alias("first_id"))
    runs = runs.withColumn("curr_date", F.date_sub("run_date", 1))
    active = active.join(broadcast_if_small(runs), "curr_date").where("first_id < login_cut")
    kept = active.join(cohorts, ACTIVE_KEYS).where("reg_date <= curr_date AND seen_from <= run_date")
    return kept.groupBy("run_date", "curr_date", "game_id", "env_code", "reg_date").agg(F.sum("n").alias("ret_count"))


def published(metric: str, days: DataFrame, registers: DataFrame, runs: DataFrame) -> DataFrame:
    """What each run of ``runs`` (see ``run_table``) found for ``metric``, with its ``run_date``.

    ``days`` are the ``user_days`` of the login log.
    """
    if metric == "nru":
        found = _published_nru(registers, runs)
    elif metric == "retention":
        found = _published_retention(days, registers, runs)
    else:
        found = _published_active(metric, days, registers, runs)
    return found.select("run_date", *METRIC_SCHEMAS[metric].fieldNames())
