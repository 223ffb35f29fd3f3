"""The two joins of the metrics.

``join_left_registration`` pairs logins with registrations of the same
user, environment and game (``uid, env_code, game_id``); it keeps
unmatched logins and fans out over repeated registrations.
``join_inner_active`` keeps registrations whose (``game_id, uid``) was
active on a day, in any environment.

Neither join forces a broadcast: registrations grow with the user base.
Spark plans a sort-merge join and adaptive execution switches to a
broadcast at run time when one side turns out small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from playerpulse.functions.columns import fill_unknown_country
from playerpulse.functions.dates import DateLike, date_col, event_date, through_day

USER_KEYS = ["uid", "env_code", "game_id"]
ACTIVE_KEYS = ["game_id", "uid"]


def registration_countries(registers: DataFrame) -> DataFrame:
    """Each registration's key and stored country, nothing else.

    Selecting only these columns keeps the join independent of any other
    column the registration log may carry.
    """
    return registers.select(*USER_KEYS, "country_code")


def join_left_registration(logins: DataFrame, registers: DataFrame) -> DataFrame:
    """Every login with the country of every matching registration.

    An unmatched login is kept once with a null ``country_code``; nulls in a
    key never match. ``country_filled`` is the country with null as ``'XX'``.
    """
    joined = logins.join(registration_countries(registers), USER_KEYS, "left")
    return joined.withColumn("country_filled", fill_unknown_country("country_code"))


def active_pairs(logins: DataFrame) -> DataFrame:
    """Distinct (``game_id, uid``) of the given logins, in any environment."""
    return logins.select(*ACTIVE_KEYS).distinct()


def join_inner_active(
    registers: DataFrame, logins_on_day: DataFrame, day: DateLike
) -> DataFrame:
    """Registrations dated up to ``day`` whose user was active that day.

    The active side is distinct on (``game_id, uid``), so the inner join is
    a semi join: each registration row appears as often as it occurs.
    """
    regs = through_day(registers, day)
    kept = regs.join(active_pairs(logins_on_day), ACTIVE_KEYS, "left_semi")
    return kept.withColumns(
        {"reg_date": event_date("created_dt"), "curr_date": date_col(day)}
    ).drop("created_dt")
