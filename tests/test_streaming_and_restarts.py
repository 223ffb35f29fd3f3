"""Streams and restartable jobs: a stop and restart loses and repeats nothing."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import duck, logins_df, norm, registers_df
from playerpulse.jobs import incremental
from playerpulse.plans import churn, metrics
from playerpulse.schemas import LOGIN_SCHEMA
from playerpulse.session import run_folder
from playerpulse.sources.tables import read_logins, read_registers, read_run_requests
from playerpulse.streaming import metrics as stream

LOGINS = [
    (1, "prod", 1, "aos", 1, "2024-03-10 00:00:00"),
    (2, "prod", 1, "aos", 1, "2024-03-10 12:00:00"),
    (3, "prod", 1, "ios", 2, "2024-03-10 13:00:00"),
    (4, "stg", 1, "aos", 3, "2024-03-11 09:00:00"),
    (5, "prod", 2, "web", None, "2024-03-11 09:00:00"),
    (6, "prod", 1, "aos", 2, "2024-03-09 08:00:00"),
    (6, "prod", 1, "aos", 2, "2024-03-09 08:00:00"),
    (7, "prod", 1, "aos", 4, None),
    (8, "prod", 1, "aos", 1, "2024-03-08 23:59:59.999999"),
]
REGISTERS = [
    (1, "prod", 1, "KR", 1, "2024-03-01 00:00:00"),
    (2, "prod", 1, None, 2, "2024-03-09 00:00:00"),
    (3, "prod", 1, "US", 2, "2024-03-09 05:00:00"),
    (3, "prod", 1, "US", 2, "2024-03-09 05:00:00"),
]


def _stage(spark, rows, folder):
    logins_df(spark, rows).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("kind", ["dau", "retention", "active_set", "volume"])
def test_stream_restart_matches_batch(spark, kind):
    root = run_folder(spark, f"test-stream-{kind}")
    src, out, ck = f"{root}/src", f"{root}/out", f"{root}/ck"
    registers = registers_df(spark, REGISTERS)
    starts = {
        "dau": lambda s: stream.keep_dau_current(s, registers, out, ck),
        "retention": lambda s: stream.keep_retention_current(s, registers, out, ck),
        "active_set": lambda s: stream.stream_active_set(s, out, ck),
        "volume": lambda s: stream.keep_login_volume_current(s, out, ck),
    }
    for part in (LOGINS[:4], LOGINS[4:]):
        _stage(spark, part, src)
        starts[kind](stream.read_log_stream(spark, src, LOGIN_SCHEMA, files_per_trigger=1)).awaitTermination()
    got = spark.read.parquet(out)
    batch = logins_df(spark, LOGINS)
    if kind == "dau":
        expected = metrics.dau_every_day(batch, registers)
    elif kind == "retention":
        days = [r[0] for r in batch.where("created_dt is not null").select(F.to_date("created_dt")).distinct().collect()]
        expected = None
        for d in days:
            part = metrics.retention(batch, registers, d + dt.timedelta(days=1))
            expected = part if expected is None else expected.unionByName(part)
    elif kind == "active_set":
        expected = (
            batch.where("created_dt is not null and game_id is not null and uid is not null")
            .select("game_id", F.to_date("created_dt").alias("activity_date"), "uid").distinct()
        )
    else:
        expected = (
            batch.where("created_dt is not null")
            .groupBy("game_id", F.window("created_dt", "1 hour").alias("w")).count()
            .select("game_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), F.col("count").alias("login_rows"))
        )
    assert norm(got.select(*expected.columns).collect()) == norm(expected.collect())


def test_stream_with_state_writes_each_day_as_one_file(spark):
    root = run_folder(spark, "test-stream-files")
    _stage(spark, LOGINS, f"{root}/src")
    logins = stream.read_log_stream(spark, f"{root}/src", LOGIN_SCHEMA)
    stream.keep_login_volume_current(logins, f"{root}/out", f"{root}/ck").awaitTermination()
    days = {row.created_dt.date() for row in logins_df(spark, LOGINS).collect() if row.created_dt}
    assert len(spark.read.parquet(f"{root}/out").inputFiles()) == len(days)


def test_active_set_is_compared_with_its_own_output_not_with_state_in_memory(spark):
    root = run_folder(spark, "test-stream-active")
    for part in (LOGINS, LOGINS[:3]):  # the second part has nothing new
        _stage(spark, part, f"{root}/src")
        logins = stream.read_log_stream(spark, f"{root}/src", LOGIN_SCHEMA)
        query = stream.stream_active_set(logins, f"{root}/out", f"{root}/ck")
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    assert spark.read.parquet(f"{root}/out").count() == 5


def test_users_of_a_batch_are_stored_as_few_files_in_the_order_of_days(spark):
    root = run_folder(spark, "test-stream-users")
    _stage(spark, [(i, "prod", 1, "ios", i, f"2024-03-{1 + i % 28:02d} 10:00:00") for i in range(280)], f"{root}/src")
    logins = stream.read_log_stream(spark, f"{root}/src", LOGIN_SCHEMA)
    registers = registers_df(spark, REGISTERS)
    stream.keep_retention_current(logins, registers, f"{root}/out", f"{root}/ck").awaitTermination()
    users = spark.read.parquet(f"{root}/ck-users/users")
    assert len(users.inputFiles()) < 28
    days = users.select(F.spark_partition_id(), "curr_date").collect()
    assert len(days) == 280 and days == sorted(days)


def test_a_stray_date_does_not_widen_the_days_that_are_read(spark, tmp_path):
    first = dt.date(2024, 3, 1)
    stored = spark.range(1000).select(F.date_add(F.lit(first), F.col("id").cast("int") - 500).alias("day"))
    stored.write.parquet(str(tmp_path / "days"))
    days = [first - dt.timedelta(400), *(first + dt.timedelta(i) for i in range(12))]
    found = spark.read.parquet(str(tmp_path / "days")).where(stream.in_days("day", days))
    assert sorted(row.day for row in found.collect()) == days
    assert ">= 2024-03-01)" in found._jdf.queryExecution().executedPlan().toString()
    assert found.where(stream.in_days("day", [])).count() == 0


def test_streamed_dau_follows_registrations_that_arrive_after_logins(spark):
    root = run_folder(spark, "test-stream-late-registration")
    src, out, ck = f"{root}/src", f"{root}/out", f"{root}/ck"
    for registrations, logins in ((REGISTERS[:1], LOGINS[:3]), (REGISTERS, LOGINS[3:4])):
        registers = registers_df(spark, registrations)
        _stage(spark, logins, src)
        stream.keep_dau_current(stream.read_log_stream(spark, src, LOGIN_SCHEMA), lambda: registers, out, ck).awaitTermination()
        first = spark.read.parquet(out).where("login_date = '2024-03-10' and os_code = 'ios'").first()
        assert first.country_code == ("XX" if len(registrations) == 1 else "US")
    expected = metrics.dau_every_day(logins_df(spark, LOGINS[:4]), registers)
    assert norm(spark.read.parquet(out).select(*expected.columns).collect()) == norm(expected.collect())


def test_requested_runs_resume_without_duplicates(spark, sf001):
    logins, registers = read_logins(spark, sf001), read_registers(spark, sf001)
    requests = read_run_requests(spark, sf001).where(F.col("run_date") < F.lit("2023-11-01").cast("date"))
    root = run_folder(spark, "test-resume")
    incremental.run_requested_units(spark, logins, registers, requests, root, chunk_size=5, max_steps=3)
    incremental.run_requested_units(spark, logins, registers, requests, root, chunk_size=5, max_steps=2)
    ledger = incremental.run_requested_units(spark, logins, registers, requests, root, chunk_size=5)
    once = incremental.run_requested_units(
        spark, logins, registers, requests, run_folder(spark, "test-resume-once"), chunk_size=500
    )
    assert norm(ledger.collect()) == norm(once.collect())
    dau = spark.read.parquet(f"{root}/dau")
    assert dau.count() == dau.distinct().count()
    assert dau.count() == ledger.where("metric = 'dau'").agg(F.sum("rows_written")).first()[0]


@pytest.mark.parametrize("batch_ids", [7_000, 25_000])
def test_bookmark_refresh_is_independent_of_batches(spark, sf001, batch_ids):
    logins, registers = read_logins(spark, sf001), read_registers(spark, sf001)
    root = run_folder(spark, "test-bookmark")
    incremental.refresh_dau_by_bookmark(spark, logins, registers, root, batch_ids, max_steps=1)
    got = incremental.refresh_dau_by_bookmark(spark, logins, registers, root, batch_ids)
    expected = metrics.dau_every_day(logins, registers)
    assert norm(got.collect()) == norm(expected.collect())


def test_registry_merge_is_idempotent_and_split_free(spark, sf001):
    registers = read_registers(spark, sf001)
    high = registers.agg(F.max("id")).first()[0]
    results = []
    for cuts in ([high], [500, 1200, high]):
        root = run_folder(spark, "test-registry")
        low = 0
        for upper in cuts:
            batch = registers.where((F.col("id") > low) & (F.col("id") <= upper))
            registry = incremental.merge_batch(spark, batch, root, upper)
            again = incremental.merge_batch(spark, batch, root, upper)
            assert norm(registry.collect()) == norm(again.collect())
            low = upper
        results.append(norm(registry.select(*incremental.REGISTRY_COLUMNS).collect()))
    assert results[0] == results[1]
    expected = duck(sf001).sql(incremental.USER_REGISTRY_UPSERT_SQL).fetchall()
    assert results[0] == norm(expected)


def test_churn_scores_rank_held_out_churners(spark, sf001):
    logins, registers = read_logins(spark, sf001), read_registers(spark, sf001)
    scores = churn.churn_propensity(logins, registers, "2024-02-15").toPandas()
    assert scores["churn_score"].between(0, 1).all()
    back = duck(sf001).sql(
        "SELECT DISTINCT game_id, uid FROM log_login "
        "WHERE CAST(created_dt AS DATE) BETWEEN DATE '2024-02-16' AND DATE '2024-03-16'"
    ).df()
    back["returned"] = 1
    joined = scores.merge(back, on=["game_id", "uid"], how="left")
    y = joined["returned"].isna().astype(int).to_numpy()
    ranks = pd.Series(joined["churn_score"]).rank().to_numpy()
    pos, neg = y.sum(), len(y) - y.sum()
    auc = (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)
    assert auc >= 0.75


def test_churn_reads_nothing_after_the_cutoff(spark):
    rnd = random.Random(1)
    rows = [(i, "prod", 1, "aos", rnd.randrange(30), f"2024-01-{1 + i % 28:02d} 10:00:00") for i in range(600)]
    early = logins_df(spark, rows)
    late = logins_df(spark, rows + [(10_000 + i, "prod", 1, "aos", i, "2024-03-01 10:00:00") for i in range(30)])
    regs = registers_df(spark, [])
    a = churn.churn_propensity(early, regs, "2024-02-15", training_cutoffs=1, step_days=1).toPandas()
    b = churn.churn_propensity(late, regs, "2024-02-15", training_cutoffs=1, step_days=1).toPandas()
    pd.testing.assert_frame_equal(
        a.sort_values(["game_id", "uid"]).reset_index(drop=True),
        b.sort_values(["game_id", "uid"]).reset_index(drop=True),
    )
    assert np.isfinite(a["churn_score"]).all()


def test_registration_stream_restart_matches_batch(spark):
    from playerpulse.schemas import REGISTER_SCHEMA

    root = run_folder(spark, "test-stream-nru")
    src, out, ck = f"{root}/src", f"{root}/out", f"{root}/ck"
    rows = REGISTERS + [(4, "stg", 2, None, 9, "2024-03-10 07:00:00"), (5, None, 2, "KR", 9, None)]
    for part in (rows[:3], rows[3:]):
        registers_df(spark, part).coalesce(1).write.mode("append").parquet(src)
        query = stream.keep_nru_current(stream.read_log_stream(spark, src, REGISTER_SCHEMA, 1), out, ck)
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    got = spark.read.parquet(out)
    batch = registers_df(spark, rows)
    days = [r[0] for r in batch.where("created_dt is not null").select(F.to_date("created_dt")).distinct().collect()]
    expected = None
    for d in days:
        part = metrics.nru(batch, d + dt.timedelta(days=1))
        expected = part if expected is None else expected.unionByName(part)
    assert norm(got.select(*expected.columns).collect()) == norm(expected.collect())
