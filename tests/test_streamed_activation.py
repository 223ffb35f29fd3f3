"""Streamed activation on rows that arrive in any order, across a restart."""

import random

import pytest

from helpers import logins_df, registers_df, ts
from playerpulse.schemas import LOGIN_SCHEMA, REGISTER_SCHEMA
from playerpulse.session import run_folder
from playerpulse.streaming.activation import activated_players, keep_activation_current
from playerpulse.streaming.metrics import read_log_stream

REGISTERS = [(1, "prod", 1, "KR", 7, "2024-01-05 00:00:00"), (2, "qa", 1, "KR", 7, "2024-01-03 00:00:00"), (3, "prod", 1, "KR", 8, "2024-01-01 00:00:00"),
             (4, "prod", 1, "KR", 9, "1970-01-01 00:00:00"), (5, "prod", None, "KR", 9, "2024-01-01 00:00:00"), (6, "prod", 2, "KR", 7, "2024-01-09 00:00:00")]
LOGINS = [(1, "prod", 1, "ios", 7, "2024-01-02 00:00:00"), (2, "prod", 1, "ios", 7, "2024-01-03 00:00:00"), (3, "prod", 1, "ios", 7, "2024-01-04 00:00:00"),
          (4, "prod", 1, "ios", 7, "2024-01-06 00:00:00"), (5, "prod", 1, "ios", 9, "2024-01-06 00:00:00"), (6, "prod", 2, "ios", 7, "2024-01-08 23:59:59.999999")]
EXPECTED = {
    (1, 7): (ts("2024-01-03 00:00:00"), ts("2024-01-03 00:00:00")), (1, 8): (ts("2024-01-01 00:00:00"), None), (2, 7): (ts("2024-01-09 00:00:00"), None),
}


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_arrival_gives_the_same_players(spark, seed):
    rng, root = random.Random(seed), run_folder(spark, "activation-test")
    logins, registers = LOGINS + LOGINS[:2], REGISTERS + REGISTERS[:1]
    rng.shuffle(logins)
    rng.shuffle(registers)
    cut = rng.randrange(1, 6)
    for part in (slice(0, cut), slice(cut, None)):
        logins_df(spark, logins[part]).coalesce(1).write.mode("append").parquet(f"{root}/logins")
        registers_df(spark, registers[part]).coalesce(1).write.mode("append").parquet(f"{root}/registers")
        streams = read_log_stream(spark, f"{root}/logins", LOGIN_SCHEMA), read_log_stream(spark, f"{root}/registers", REGISTER_SCHEMA)
        keep_activation_current(*streams, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    found = activated_players(spark, f"{root}/out").collect()
    assert {(r.game_id, r.uid): (r.registered_at, r.first_login_at) for r in found} == EXPECTED and len(found) == 3
