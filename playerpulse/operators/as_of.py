"""The as-of join: each event with the fact that held at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.session import written_once


def join_as_of(
    events: DataFrame, facts: DataFrame, keys: Sequence[str], at: str, tie: str, values: Sequence[str], name: str = "fact"
) -> DataFrame:
    """Add to each event the latest fact of its keys at or before its time.

    ``facts`` change rarely: those of one key are gathered into an array
    sorted by time (ties by ``tie``, the larger wins) and each event searches
    its own array. Events are never sorted or gathered, so a key with a
    tenth of all events is only a large join partition, which adaptive
    execution splits. The fact is the struct column ``name`` with ``at``,
    ``tie`` and ``values``; it is null when a key or the time is null, or
    when no fact is old enough.
    """
    fact = F.struct(at, tie, *values)
    known = facts.where(F.col(at).isNotNull()).groupBy(*keys).agg(F.array_sort(F.collect_set(fact)).alias("_facts"))
    joined = events.join(written_once(known, "facts"), list(keys), "left")
    held = F.filter("_facts", lambda f: f[at] <= F.col(at))
    return joined.select(*[events[c] for c in events.columns], F.try_element_at(held, F.lit(-1)).alias(name))
