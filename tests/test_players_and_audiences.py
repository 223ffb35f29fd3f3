"""Hand-worked rows for player histories, segments, subtotals and late counts."""

import datetime as dt
import itertools
import random
import uuid
from fractions import Fraction

import numpy as np
import pytest

from helpers import logins_df, norm, registers_df, ts
from playerpulse.__main__ import main
from playerpulse.jobs import catalog_jobs
from playerpulse.jobs.erasure import erase_from_logs, read_erased_log
from playerpulse.operators.joins import join_left_registration
from playerpulse.plans import audience, players
from playerpulse.plans.shifts import best_shifts, dau_lasting_shifts
from playerpulse.schemas import LOGIN_SCHEMA
from playerpulse.session import run_folder
from playerpulse.sources.catalog import ensure_database, read_table, save_table
from playerpulse.sources.tables import read_logins, read_registers

day = dt.date.fromisoformat


def test_country_is_the_one_held_at_the_login(spark):
    registers = [
        (1, "prod", 1, "KR", 7, "2024-01-01 10:00:00"), (2, "prod", 1, None, 7, "2024-01-03 10:00:00"),
        (4, "prod", 1, "SG", 7, "2024-01-05 10:00:00"), (3, "prod", 1, "JP", 7, "2024-01-05 10:00:00"),
        (5, "prod", 1, "US", 7, None), (6, "stg", 1, "", 7, "2024-01-01 00:00:00"), (7, "prod", None, "VN", 7, "2024-01-01 00:00:00"),
    ]
    logins = [
        (1, "prod", 1, "ios", 7, "2024-01-01 09:59:59"), (2, "prod", 1, "ios", 7, "2024-01-01 10:00:00"),
        (2, "prod", 1, "ios", 7, "2024-01-01 10:00:00"), (3, "prod", 1, None, 7, "2024-01-04 00:00:00"),
        (4, "prod", 1, "ios", 7, "2024-01-09 00:00:00"), (5, "stg", 1, "ios", 7, "2024-01-09 00:00:00"),
        (6, "prod", 1, "ios", 7, None), (7, "prod", None, "ios", 7, "2024-01-09 00:00:00"), (8, "prod", 1, "ios", None, "2024-01-09 00:00:00"),
    ]
    result = players.login_country_as_of(logins_df(spark, logins), registers_df(spark, registers))
    got = {r.id: (r.country_code, r.registered_at) for r in result.collect()}
    assert result.count() == 8 and got == {
        1: ("XX", None), 2: ("KR", ts("2024-01-01 10:00:00")), 3: ("XX", ts("2024-01-03 10:00:00")), 4: ("SG", ts("2024-01-05 10:00:00")),
        5: ("", ts("2024-01-01 00:00:00")), 6: ("XX", None), 7: ("XX", None), 8: ("XX", None),
    }
    later = registers + [(9, "prod", 1, "DE", 7, "2024-02-01 00:00:00")]
    again = players.login_country_as_of(logins_df(spark, logins), registers_df(spark, later))
    assert norm(again.collect()) == norm(result.collect())


@pytest.mark.parametrize("join", [players.login_country_as_of, join_left_registration])
def test_a_hot_account_is_split_in_the_country_join(spark, join):
    """A third of the logins belong to one account; its join partition is read in parts."""
    rows = spark.range(60_000).selectExpr(
        "id", "CAST(NULL AS STRING) item_id", "'prod' env_code", "1L game_id", "'web' os_code", "IF(id % 3 = 0, 7L, -id) uid",
        "TIMESTAMP_NTZ '2024-01-02 00:00:00' created_dt",
    )
    registers = registers_df(spark, [(1, "prod", 1, "KR", 7, "2024-01-01 00:00:00")])
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1", "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        result = join(rows, registers)
        assert sum(r.country_code == "KR" for r in result.collect()) == 20_000
        assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_streaks_run_across_months_and_break_on_a_missed_day(spark):
    dates = ["2024-01-30", "2024-01-31", "2024-02-01", "2024-02-01", "2024-02-03", "2023-12-31"]
    rows = [(i, "prod" if i % 2 else "qa", 1, "ios", 7, f"{d} 23:00:00") for i, d in enumerate(dates)]
    rows += [(90, "prod", 1, "ios", None, "2024-01-01 00:00:00"), (91, "prod", None, "ios", 7, "2024-01-01 00:00:00"), (92, "prod", 1, "ios", 7, None)]
    got = sorted(tuple(r)[2:] for r in players.login_streaks(logins_df(spark, rows)).collect())
    assert got == [
        (day("2023-12-31"), day("2023-12-31"), 1), (day("2024-01-30"), day("2024-02-01"), 3), (day("2024-02-03"), day("2024-02-03"), 1),
    ]


def test_lifetime_curve_counts_players_who_may_still_play(spark):
    """Four players register on 1 October: gone after 0, 2 and 2 days, one still seen at the end."""
    registers = [(i, "prod", 1, "KR", i, "2023-10-01 08:00:00") for i in range(1, 5)] + [(9, "qa", 1, "KR", 1, "2023-12-01 08:00:00")]
    logins = [(1, "prod", 1, "ios", 2, "2023-10-03 00:00:00"), (2, "qa", 1, "ios", 3, "2023-10-03 09:00:00"),
              (3, "prod", 1, "ios", 4, "2024-03-20 00:00:00"), (4, "prod", 1, "ios", 1, "2023-09-01 00:00:00")]
    rows = players.player_lifetime_curves(logins_df(spark, logins), registers_df(spark, registers)).orderBy("day").collect()
    assert [tuple(r)[2:] for r in rows[:4]] == [(0, 4, 1, 0.75), (1, 3, 0, 0.75), (2, 3, 2, 0.25), (3, 1, 0, 0.25)]
    assert len(rows) == 172 and tuple(rows[-1])[2:] == (171, 1, 0, 0.25)


def test_segments_are_as_tight_as_many_random_starts(spark):
    rng = random.Random(1)
    rows, start = [], dt.datetime(2024, 1, 1)
    for uid in range(400):
        kind = uid % 6
        for d in rng.sample(range(40 if kind % 2 else 90), 1 + kind * 5):
            for _ in range(rng.randrange(1, 2 + kind)):
                rows.append((len(rows), "prod", 1 + uid % 3, "ios", uid, str(start + dt.timedelta(days=d, hours=rng.randrange(24)))))
    found = players.player_segments(logins_df(spark, rows + rows[:50])).toPandas()
    assert len(found) == 400 and set(found["segment"]) == {1, 2, 3, 4, 5}
    means = found.groupby("segment")["active_days"].mean()
    assert list(means.sort_index()) == sorted(means, reverse=True)
    x = np.column_stack([np.log(found["active_days"]), np.log(found["logins"] / found["active_days"]), np.log1p(found["idle_days"])]).astype(float)
    x = (x - x.mean(0)) / x.std(0)
    cost = lambda labels: sum(((x[labels == g] - x[labels == g].mean(0)) ** 2).sum() for g in set(labels))
    seeds, best = np.random.default_rng(0), np.inf
    for _ in range(20):
        centres = x[seeds.choice(len(x), 5, replace=False)]
        for _ in range(60):
            labels = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([x[labels == g].mean(0) if (labels == g).any() else x[seeds.integers(len(x))] for g in range(5)])
        best = min(best, cost(labels))
    assert cost(found["segment"].to_numpy()) <= 1.05 * best
    few = players.player_segments(logins_df(spark, rows[:1])).collect()
    assert [r.segment for r in few] == [1] and players.player_segments(logins_df(spark, [])).count() == 0


def test_a_null_group_and_a_subtotal_stay_apart(spark):
    logins = [(1, None, 1, "ios", 7, "2024-01-05 00:00:00"), (2, "prod", 1, "ios", 7, "2024-01-06 00:00:00"),
              (3, "prod", 2, "ios", 8, "2024-01-06 00:00:00"), (4, "prod", 1, "web", None, "2024-01-06 00:00:00")]
    registers = [(1, "prod", 1, "KR", 7, None), (2, "prod", 1, "SG", 7, None)]
    got = {tuple(r)[1:6]: r.active_users for r in audience.active_users_cube(logins_df(spark, logins), registers_df(spark, registers)).collect()}
    assert got["", None, None, None, None] == 2
    assert got["env_code", None, None, None, None] == 1 and got["env_code", "prod", None, None, None] == 2
    assert got["game_id", None, 1, None, None] == 1 and got["os_code", None, None, None, "web"] == 0
    assert {k[3]: n for k, n in got.items() if k[0] == "country_code"} == {"KR": 1, "SG": 1, "XX": 2}


def test_shared_players_and_users_seen_by_early_runs(spark):
    logins = [(1, "prod", 1, "ios", 7, "2024-01-05 00:00:00"), (2, "qa", 2, "ios", 7, "2024-01-30 00:00:00"), (3, "qa", 2, "ios", 8, "2024-01-06 00:00:00"),
              (4, "qa", 3, "ios", 7, "2024-02-01 00:00:00"), (5, "prod", 1, "ios", 9, "2024-01-05 12:00:00"), (5, "prod", 1, "ios", 9, "2024-01-05 12:00:00")]
    shared = audience.game_audience_overlap(logins_df(spark, logins)).collect()
    assert [tuple(r) for r in shared] == [(day("2024-01-01"), 1, 2, 2, 2, 1)]
    seen = audience.dau_completeness_by_delay(logins_df(spark, logins)).collect()
    # The row of user 9 arrived after the first row of the next day.
    assert {r.run_delay: (r.seen_users, r.final_users) for r in seen if r.login_date == day("2024-01-05")} == {1: (1, 2), 2: (2, 2), 3: (2, 2), 7: (2, 2)}


def slow_shifts(values, shortest):
    """Every split of a short series, in exact fractions except for the penalty."""
    n = len(values)

    def cost(a, b):
        y, x, m = values[a:b], range(b - a), b - a
        sxx = Fraction(m * (m * m - 1), 12)
        sxy = sum(i * v for i, v in zip(x, y)) - Fraction(sum(x) * sum(y), m)
        return sum(v * v for v in y) - Fraction(sum(y) ** 2, m) - (sxy**2 / sxx if sxx else 0)

    noise = sum((a - b) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2
    splits = []
    for count in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), count):
            edges = (0, *cuts, n)
            if all(b - a >= shortest for a, b in zip(edges, edges[1:])):
                total = sum(cost(a, b) for a, b in zip(edges, edges[1:]))
                splits.append((round(float(total) + count * 4 * noise * np.log(n), 6), count, cuts))
    return list(min(splits)[2])


def test_shifts_are_the_cheapest_split():
    rng = random.Random(3)
    for _ in range(150):
        level = [rng.randrange(30) for _ in range(3)]
        values = [level[i * 3 // 16] + rng.randrange(3) for i in range(16)]
        assert best_shifts(np.array(values), 4) == slow_shifts(values, 4)
    for flat in ([5] * 16, list(range(16)), [0] * 8 + [9] * 8):
        assert best_shifts(np.array(flat), 4) == slow_shifts(flat, 4)
    assert best_shifts(np.random.default_rng(1).normal(100, 3, 183)) == []


def test_a_planted_shift_is_dated(spark):
    rows = [(i, "prod", 1, "ios", u, f"{day('2023-10-01') + dt.timedelta(days=i)} 00:00:00") for i in range(183) for u in range(9 + i % 2 + 20 * (i >= 90))]
    (found,) = dau_lasting_shifts(logins_df(spark, rows)).collect()
    assert (found.game_id, found.shift_date, found.users_before) == (1, day("2023-12-30"), 9.5) and 29 < found.users_after < 30


def test_erased_users_are_gone_and_other_files_stay(spark):
    """Two files, one with the listed user; the other is taken over, not rewritten."""
    root = run_folder(spark, "erase test")  # a path with a space
    rows = [(1, "prod", 1, "ios", 7, None), (2, "prod", 1, "ios", 8, None), (2, "prod", 1, "ios", 8, None), (3, "qa", 2, "ios", None, None)]
    logins_df(spark, rows).coalesce(1).write.parquet(f"{root}/log")
    logins_df(spark, rows[1:]).coalesce(1).write.mode("append").parquet(f"{root}/log")
    log = spark.read.schema(LOGIN_SCHEMA).parquet(f"{root}/log")
    listed = spark.createDataFrame([(7,), (7,), (99,), (None,)], "uid long")
    assert [tuple(r) for r in erase_from_logs({"log": log}, listed, f"{root}/first").collect()] == [("log", 7, 1, 1)]
    left = read_erased_log(spark, f"{root}/first/log", LOGIN_SCHEMA)
    assert norm(left.collect()) == norm(logins_df(spark, 2 * rows[1:]).collect())
    states = spark.read.parquet(f"{root}/first/log/files").groupBy("state").count()
    assert {r["state"]: r["count"] for r in states.collect()} == {"current": 2, "replaced": 1} and log.count() == 7
    assert [tuple(r) for r in erase_from_logs({"log": left}, listed, f"{root}/second").collect()] == [("log", 6, 0, 0)]
    assert norm(read_erased_log(spark, f"{root}/second/log", LOGIN_SCHEMA).collect()) == norm(left.collect())


def test_named_logs_are_used_as_they_are(spark, data_root, capsys):
    """A table that the catalog holds keeps its rows, and the run counts those."""
    database = f"kept_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, database)
    save_table(logins_df(spark, [(1, "prod", 1, "ios", 7, "2024-01-20 10:00:00")]), database, "log_login")
    report = catalog_jobs.catalog_metrics_run(spark, f"{data_root}/sf0.001", "2024-01-21", database)
    counts = {r.metric: (r.source_rows, r.result_rows) for r in report.collect()}
    assert counts["dau"] == counts["wau"] == (1, 1) and counts["mau"] == (0, 0)
    assert "dau for 2024-01-21: 1 source rows" in capsys.readouterr().out
    assert read_table(spark, database, "log_login").count() == 1


def test_command_line_reads_both_logs_by_name(spark, data_root):
    root, tables = run_folder(spark, "cli-names"), f"{data_root}/sf0.001"
    read_logins(spark, tables).createOrReplaceTempView("named_logins")
    read_registers(spark, tables).createOrReplaceTempView("named_registrations")
    named = ["--logins-table", "named_logins", "--registrations-table", "named_registrations"]
    main(["daily", *named, "--run-date", "2024-01-21", "--target", root])
    assert spark.read.parquet(f"{root}/dau").count() > 0
