"""DAU and retention on generated logs match a direct Python computation.

The logs are small and random, with null keys, null times, exact repeats,
repeated registrations and registrations in several countries.
"""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import logins_df, norm, registers_df
from playerpulse.plans import metrics

DAY = dt.date(2024, 1, 20)
RUN = "2024-01-21"



def maybe(values):
    return st.one_of(st.none(), st.sampled_from(values))


when = st.one_of(
    st.none(),
    st.sampled_from(["2024-01-19 23:59:59.999999", "2024-01-20 00:00:00", "2024-01-20 13:30:00",
                     "2024-01-20 23:59:59.999999", "2024-01-21 00:00:00", "2023-12-31 10:00:00"]),
)
login_row = st.tuples(maybe(["prod", "stg"]), maybe([1, 2]), maybe(["aos", "ios", "ios "]), maybe([1, 2, 3, 4]), when)
register_row = st.tuples(maybe(["prod", "stg"]), maybe([1, 2]), maybe(["KR", "US", "", "XX"]), maybe([1, 2, 3, 4]), when)


def _day(t):
    return None if t is None else dt.datetime.fromisoformat(t).date()


def dau_by_hand(logins, registers):
    countries = defaultdict(set)
    for (env, game, country, uid, _) in registers:
        if None not in (env, game, uid):
            countries[(uid, env, game)].add("XX" if country is None else country)
    groups = defaultdict(set)
    for (env, game, os_code, uid, t) in logins:
        if _day(t) != DAY:
            continue
        matched = countries.get((uid, env, game)) if None not in (env, game, uid) else None
        for country in matched or {"XX"}:
            groups[(env, game, DAY, country, os_code)].add(uid)
    return [(*k, len(v - {None})) for k, v in groups.items()]


def retention_by_hand(logins, registers):
    active = {(game, uid) for (_, game, _, uid, t) in logins if _day(t) == DAY and None not in (game, uid)}
    counts = defaultdict(int)
    for (env, game, _, uid, t) in registers:
        d = _day(t)
        if d is not None and d <= DAY and (game, uid) in active:
            counts[(game, env, d)] += 1
    return [(*k, n, DAY) for k, n in counts.items()]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(login_row, max_size=25), st.lists(register_row, max_size=12), st.data())
def test_generated_logs(spark, logins, registers, data):
    repeats = data.draw(st.lists(st.integers(0, max(len(logins) - 1, 0)), max_size=3)) if logins else []
    logins = logins + [logins[i] for i in repeats]
    lf = logins_df(spark, [(i, e, g, o, u, t) for i, (e, g, o, u, t) in enumerate(logins)])
    rf = registers_df(spark, [(i, e, g, c, u, t) for i, (e, g, c, u, t) in enumerate(registers)])
    assert norm(metrics.dau(lf, rf, RUN).collect()) == norm(dau_by_hand(logins, registers))
    assert norm(metrics.retention(lf, rf, RUN).collect()) == norm(retention_by_hand(logins, registers))
