"""Queries without a simple SQL form, checked against direct Python computations.

Inputs are small rows built here, including odd ones: null users and
games, repeated rows, undated rows and gaps.
"""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from helpers import logins_df, registers_df
from playerpulse.plans import activity, approx, forecast, quality


def _random_logins(seed, n=1500, users=60, days=40):
    rnd = random.Random(seed)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        uid = None if rnd.random() < 0.03 else rnd.randrange(users)
        game = None if rnd.random() < 0.02 else rnd.choice([1, 2, 3])
        when = None if rnd.random() < 0.02 else start + dt.timedelta(minutes=rnd.randrange(days * 24 * 60))
        rows.append((i + 1, "prod", game, rnd.choice(["aos", "ios", "web"]), uid,
                     when.isoformat(sep=" ") if when else None))
        if rnd.random() < 0.05:
            rows.append(rows[-1])
    return rows


def _rolling_by_hand(rows, w, first, last):
    by_game_day = defaultdict(set)
    present = defaultdict(bool)
    for (_, _, g, _, u, t) in rows:
        if t is None:
            continue
        d = dt.datetime.fromisoformat(t).date()
        present[(g, d)] = True
        if u is not None:
            by_game_day[(g, d)].add(u)
    games = {g for (g, _) in present}
    out = {}
    day = first
    while day <= last:
        for g in games:
            window = [day - dt.timedelta(days=k) for k in range(w)]
            if any(present.get((g, x)) for x in window):
                out[(g, day)] = len(set().union(*[by_game_day.get((g, x), set()) for x in window]))
        day += dt.timedelta(days=1)
    return out


@pytest.mark.parametrize("w", [1, 3, 7, 30])
def test_rolling_active_matches_brute_force(spark, w):
    rows = _random_logins(seed=w)
    first, last = dt.date(2024, 1, 5), dt.date(2024, 2, 20)
    got = activity.rolling_active(logins_df(spark, rows), w, first, last).collect()
    assert {(r[0], r[1]): r[2] for r in got} == _rolling_by_hand(rows, w, first, last)


def test_rolling_sketch_estimate_within_bound(spark):
    rows = _random_logins(seed=11, n=4000, users=400)
    first, last = dt.date(2024, 1, 5), dt.date(2024, 2, 20)
    exact = _rolling_by_hand(rows, 7, first, last)
    got = approx.approx_rolling_active(logins_df(spark, rows), 7, first, last).collect()
    est = {(r[0], r[1]): r[2] for r in got}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= max(0.05 * exact[k], 1) for k in exact)


def test_late_rows_match_brute_force_across_blocks(spark):
    rnd = random.Random(5)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(1, 400):
        shift = -rnd.randrange(1, 300) * 60 if rnd.random() < 0.1 else rnd.randrange(0, 120)
        when = base + dt.timedelta(hours=i // 4, minutes=shift)
        rows.append((i, "prod", 1, "aos", i % 17, None if i % 37 == 0 else when.isoformat(sep=" ")))
    rows.append(rows[50])
    df = logins_df(spark, rows)
    got = {r[0]: (r[1], r[2]) for r in quality.late_rows_per_day(df, block_ids=32).collect()}
    expected = defaultdict(lambda: [0, 0])
    for (i, _, _, _, _, t) in rows:
        if t is None:
            continue
        when = dt.datetime.fromisoformat(t)
        prior = [dt.datetime.fromisoformat(r[5]) for r in rows if r[0] < i and r[5] is not None]
        late = bool(prior) and when < max(prior) - dt.timedelta(hours=1)
        expected[when.date()][0] += 1
        expected[when.date()][1] += int(late)
    assert got == {d: tuple(v) for d, v in expected.items()}


def test_percentiles_match_sorted_positions(spark):
    rows = _random_logins(seed=3, n=3000, users=200, days=60)
    got = {(r[0], r[1]): tuple(r[2:]) for r in activity.logins_per_user_percentiles(logins_df(spark, rows)).collect()}
    days = defaultdict(set)
    for (_, _, g, _, u, t) in rows:
        if t is None or g is None or u is None:
            continue
        d = dt.datetime.fromisoformat(t).date()
        days[(g, d.replace(day=1), u)].add(d)
    groups = defaultdict(list)
    for (g, m, _), ds in days.items():
        groups[(g, m)].append(len(ds))
    expected = {}
    for k, v in groups.items():
        v.sort()
        n = len(v)
        expected[k] = (n, v[math.ceil(0.5 * n) - 1], v[math.ceil(9 * n / 10) - 1], v[-1])
    assert got == expected


def test_approx_quantiles_are_within_rank_error(spark):
    rows = _random_logins(seed=8, n=5000, users=300, days=30)
    got = approx.approx_logins_per_user_quantiles(logins_df(spark, rows)).collect()
    counts = defaultdict(int)
    for (_, _, g, _, u, t) in rows:
        if t is not None and g is not None and u is not None:
            counts[(g, dt.datetime.fromisoformat(t).date().replace(day=1), u)] += 1
    per_group = defaultdict(list)
    for (g, m, _), c in counts.items():
        per_group[(g, m)].append(c)
    for r in got:
        vals = per_group[(r["game_id"], r["month"])]
        assert r["users"] == len(vals)
        for q, v in ((0.5, r["p50_rows"]), (0.9, r["p90_rows"])):
            below = sum(x < v for x in vals) / len(vals)
            at_or_below = sum(x <= v for x in vals) / len(vals)
            assert v in vals and below <= q + 0.01 and at_or_below >= q - 0.01


def test_forecast_recovers_a_trend_with_weekly_pattern(spark):
    start = dt.date(2024, 1, 1)
    weekly = [1.0, 1.2, 0.8, 1.0, 1.1, 0.9, 1.0]
    rows, i = [], 0
    for k in range(56):
        d = start + dt.timedelta(days=k)
        for u in range(round((100 + 2 * k) * weekly[d.weekday()])):
            i += 1
            rows.append((i, "prod", 7, "aos", u, f"{d.isoformat()} 10:00:00"))
    out = forecast.dau_forecast(logins_df(spark, rows), last=start + dt.timedelta(days=55), horizon_days=7)
    got = {r["forecast_date"]: r["predicted_dau"] for r in out.collect()}
    assert len(got) == 7
    for d, p in got.items():
        k = (d - start).days
        assert abs(p - (100 + 2 * k) * weekly[d.weekday()]) / p < 0.05


def test_sketches_count_small_groups_exactly(spark):
    logins = logins_df(spark, [
        (1, "prod", 1, "aos", 5, "2024-01-20 10:00:00"),
        (2, "prod", 1, "aos", 5, "2024-01-20 11:00:00"),
        (3, "prod", 1, "aos", 6, "2024-01-20 12:00:00"),
        (4, "prod", 1, "web", None, "2024-01-20 12:00:00"),
    ])
    registers = registers_df(spark, [(1, "prod", 1, "KR", 5, "2024-01-01 00:00:00")])
    got = {(r["country_code"], r["os_code"]): r["login_count_approx"]
           for r in approx.approx_dau(logins, registers, "2024-01-21").collect()}
    assert got == {("KR", "aos"): 1.0, ("XX", "aos"): 1.0, ("XX", "web"): 0.0}


@pytest.mark.parametrize("name,run_date", [("dau", "2024-01-21"), ("wau", "2024-01-21"), ("mau", "2024-02-01")])
def test_sketch_metrics_match_exact_rows_within_bound(spark, sf001, name, run_date):
    from playerpulse.plans import metrics
    from playerpulse.sources.tables import read_logins, read_registers

    logins, registers = read_logins(spark, sf001), read_registers(spark, sf001)
    exact_df = metrics.metric_frame(name, logins, registers, run_date)
    keys = [c for c in exact_df.columns if c != "login_count"]
    exact = {tuple(r[k] for k in keys): r["login_count"] for r in exact_df.collect()}
    estimate_df = getattr(approx, f"approx_{name}")(logins, registers, run_date)
    estimate = {tuple(r[k] for k in keys): r["login_count_approx"] for r in estimate_df.collect()}
    assert set(estimate) == set(exact)
    assert all(abs(estimate[k] - exact[k]) <= max(0.05 * exact[k], 1) for k in exact)
