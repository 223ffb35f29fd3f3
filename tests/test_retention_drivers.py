"""Effects on second-week retention against a Newton solution in numpy."""

import datetime as dt
import random

import numpy as np

from helpers import logins_df, registers_df
from playerpulse.plans.drivers import ATTRIBUTES, new_players, retention_drivers


def made_up_logs(players=300):
    rng, registers, logins, truth = random.Random(4), [], [], {}
    for uid in range(players):
        game, country, os_code = rng.choice([1, 2]), rng.choice(["KR", None, ""]), rng.choice(["ios", "aos"])
        start = dt.datetime(2023, 10, 1) + dt.timedelta(days=rng.randrange(169), hours=9)
        registers += [(3 * uid, "prod", game, country, uid, str(start)), (3 * uid + 1, "qa", game, "DE", uid, str(start + dt.timedelta(days=1)))]
        early = rng.randrange(4)
        stayed = rng.random() < 0.2 + 0.2 * early
        days = list(range(early)) + ([rng.choice([7, 13])] if stayed else [rng.choice([6, 14])])
        for d in days:
            logins.append((len(logins), "prod", game, os_code, uid, str(start + dt.timedelta(days=d))))
        truth[game, uid] = (str(game), "XX" if country is None else country, os_code if early else "none", str(early), stayed)
    return logins + logins[:20], registers + registers[:20], truth


def test_effects_minimise_the_penalised_likelihood(spark):
    logins, registers, truth = made_up_logs()
    logs = logins_df(spark, logins), registers_df(spark, registers)
    found = {(r.game_id, r.uid): (str(r.game_id), r.country_code, r.os_code, str(r.early_days), r.stayed) for r in new_players(*logs).collect()}
    assert found == truth
    names = sorted({(a, row[i]) for row in truth.values() for i, a in enumerate(ATTRIBUTES)})
    x = np.array([[1.0] + [float(row[ATTRIBUTES.index(a)] == v) for a, v in names] for row in truth.values()])
    y = np.array([float(row[4]) for row in truth.values()])
    ridge, beta = np.diag([0.0] + [1.0] * len(names)), np.zeros(len(names) + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (p - y) + ridge @ beta)
    got = {(r.attribute, r.value): r for r in retention_drivers(*logs).collect()}
    assert sorted(got) == names
    for at, name in enumerate(names):
        assert abs(got[name].odds_factor - np.exp(beta[at + 1])) < 1e-4
        chosen = x[:, at + 1] == 1
        assert (got[name].players, got[name].stayed_players) == (chosen.sum(), y[chosen].sum())


def test_no_players_and_no_one_who_stayed(spark):
    registers = [(1, "prod", 1, "KR", 7, "2023-11-01 00:00:00")]
    assert retention_drivers(logins_df(spark, []), registers_df(spark, [])).count() == 0
    assert {r.odds_factor for r in retention_drivers(logins_df(spark, []), registers_df(spark, registers)).collect()} == {1.0}
