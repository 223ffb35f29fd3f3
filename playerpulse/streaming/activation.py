"""New players matched to their first login while both logs stream in.

Either log may run ahead, and rows may be late by any time, so a plain
stream-stream join would have to drop some at its watermark. Instead both
streams are one stream of times, and the state holds what can still matter
of each player: the earliest registration, the first login since, and the
logins before it, of which one becomes the first login if an earlier
registration turns up. Later logins are forgotten at once, so a heavy
account needs no more state than any other once it has registered.

Players are dealt to groups, and a group's players are followed together:
one call for each player would take far longer than the work in it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

EPOCH = "1970-01-01 00:00:00"
#: Times before this come from unset clocks.
EARLIEST = "2000-01-01"
CHANGES = "game_id long, uid long, registered long, first_login long"
#: Groups of players; part of the state, so a checkpoint works only with the number it began with.
GROUPS = 1024
#: Rows taken in together.
MERGED_ROWS = 500_000
NEVER = np.iinfo(np.int64).max


def _times(log: DataFrame, registration: bool) -> DataFrame:
    """Players' event times in microseconds, without unusable rows."""
    usable = F.col("game_id").isNotNull() & F.col("uid").isNotNull() & (F.col("created_dt") >= F.lit(EARLIEST).cast("timestamp_ntz"))
    at = F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit(EPOCH)), F.col("created_dt"))
    group = F.pmod(F.xxhash64("game_id", "uid"), F.lit(GROUPS)).alias("players")
    return log.where(usable).select(group, "game_id", "uid", at.alias("at"), F.lit(registration).cast("long").alias("registration"))


def still_matter(times: np.ndarray) -> tuple[np.ndarray, pd.DataFrame]:
    """The times that can still matter, and each registered player's registration and first login.

    ``times`` has the columns game, user, time and whether it is a registration.
    """
    game, uid, at, registration = times = times[np.lexsort((times[:, 3], times[:, 2], times[:, 1], times[:, 0]))].T
    if not len(game):
        return times.T, pd.DataFrame({name: np.zeros(0, np.int64) for name in ("game_id", "uid", "registered", "first_login")})
    first = np.r_[True, (game[1:] != game[:-1]) | (uid[1:] != uid[:-1])]
    player = np.cumsum(first) - 1
    registered, first_login = np.full((2, player[-1] + 1), NEVER)
    np.minimum.at(registered, player[registration == 1], at[registration == 1])
    since = (registration == 0) & (at >= registered[player])
    np.minimum.at(first_login, player[since], at[since])
    last = np.where(registration == 1, registered[player], first_login[player])
    repeated = np.r_[False, (times[:, 1:] == times[:, :-1]).all(axis=0)]
    known = registered < NEVER
    players = {"game_id": game[first][known], "uid": uid[first][known], "registered": registered[known], "first_login": first_login[known]}
    return times.T[(at <= last) & ~repeated], pd.DataFrame(players)


def follow_players(key: tuple[int], chunks: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in new times of a group of players; returns the rows of players that changed.

    The state is the times that still matter, as bytes.
    """
    times = np.frombuffer(state.get[0] if state.exists else b"", np.int64).reshape(-1, 4)
    before = after = still_matter(times)[1]
    held, size = [], 0
    for chunk in chain(chunks, [None]):
        if chunk is not None:
            held.append(chunk[["game_id", "uid", "at", "registration"]].to_numpy(np.int64))
            size += len(chunk)
        if chunk is None or size >= MERGED_ROWS:
            times, after = still_matter(np.concatenate((times, *held)))
            held, size = [], 0
    state.update((times.tobytes(),))
    changed = pd.concat((before, before, after)).drop_duplicates(keep=False)  # rows of ``after`` alone
    if len(changed):
        changed["first_login"] = changed["first_login"].astype("Int64").mask(changed["first_login"] == NEVER)
        yield changed


def keep_activation_current(
    logins: DataFrame, registers: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Follow both log streams; each batch's changed players go to a folder of its own.

    A batch that runs again after a restart replaces its folder, so no
    change is lost or repeated. ``activated_players`` reads the outcome.
    """
    changes = (
        _times(logins, False).unionByName(_times(registers, True)).groupBy("players")
        .applyInPandasWithState(follow_players, CHANGES, "times binary", "update", GroupStateTimeout.NoTimeout)
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    writer = changes.writeStream.queryName("activation").outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def activated_players(spark: SparkSession, output: str) -> DataFrame:
    """One row per registered player; ``first_login_at`` is null until the first login."""
    changes = spark.read.schema(f"{CHANGES}, batch long").parquet(output)
    latest = changes.groupBy("game_id", "uid").agg(F.max_by(F.struct("registered", "first_login"), "batch").alias("last"))
    time = lambda micros: F.timestamp_add("MICROSECOND", micros, F.to_timestamp_ntz(F.lit(EPOCH)))
    return latest.select(
        "game_id", "uid", time(F.col("last.registered")).alias("registered_at"), time(F.col("last.first_login")).alias("first_login_at")
    )
