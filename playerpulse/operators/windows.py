"""Exact distinct counts over trailing day windows, for every day of a span.

"Users active in the ``w`` days ending on day ``e``" for every ``e`` is
usually computed by copying each active day into the ``w`` windows it
belongs to and deduplicating -- ``w`` times the data through a shuffle.
Here the work stays linear in the active set for any ``w``:

1. A user active on day ``a`` counts for window ends ``a .. a + w - 1``.
   Each (group, user)'s days are gathered into one sorted array (a single
   partially-aggregated shuffle) and folded into covered intervals:
   consecutive days whose coverages touch (gap <= ``w``) merge.
2. Each interval adds ``+1`` at its first covered end and ``-1`` after
   its last.
3. Per group, a running sum of the deltas over its change days gives the
   number of users covering each day; each constant stretch between
   changes is expanded to its days.

The per-user arrays hold one entry per active day, and the only ordered
window is per group over its change days -- at most one row per day -- so
no task holds an unbounded set. A second delta stream counts rows of any user, null
included, so a window that has rows but no known user still appears with
a count of 0.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trailing_distinct_counts(
    active: DataFrame,
    keys: Sequence[str],
    user: str,
    day: str,
    window_days: int,
    first: dt.date,
    last: dt.date,
    out: str = "users",
) -> DataFrame:
    """Distinct users per group in the ``window_days`` days ending on each day.

    ``active`` holds (``keys``, ``user``, ``day``) rows, repeats allowed; a
    null user marks activity without a known user. Returns (``keys``, ``day``, ``out``)
    for each day of ``[first, last]`` whose window holds a row of the group.
    """
    w = int(window_days)
    keys = list(keys)
    intervals = covered_runs(active, [*keys, user], day, w).withColumn("_stop", F.date_add("_end", w))
    before = F.lit(first - dt.timedelta(days=1))
    known = F.when(F.col(user).isNotNull(), 1).otherwise(0)
    deltas = intervals.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.greatest("_start", before).alias(day), known.alias("_u"), F.lit(1).alias("_p")),
                F.struct(F.greatest("_stop", before).alias(day), (-known).alias("_u"), F.lit(-1).alias("_p")),
            )
        ).alias("_e"),
    ).select(*keys, f"_e.{day}", "_e._u", "_e._p")
    per_day = (
        deltas.where(F.col(day) <= F.lit(last))
        .groupBy(*keys, day)
        .agg(F.sum("_u").alias("_u"), F.sum("_p").alias("_p"))
    )
    return expand_running_totals(per_day, keys, day, {"_u": out, "_p": "_present"}, first, last).where(
        F.col("_present") > 0
    ).select(*keys, day, F.col(out).cast("long").alias(out))


def expand_running_totals(
    changes: DataFrame,
    keys: Sequence[str],
    day: str,
    totals: dict[str, str],
    first: dt.date,
    last: dt.date,
    on_change: dict[str, str] | None = None,
) -> DataFrame:
    """Running sums of per-day changes, one row per day of ``[first, last]``.

    ``changes`` has a row only on days where something changes (columns
    ``totals`` keys); the running sums are taken on those rows (a window
    per group over its change days) and each constant stretch up to the
    next change is expanded to its days with ``explode(sequence)`` --
    no calendar grid is joined in and nothing is scanned twice. Days
    before a group's first change are not emitted. Columns named in
    ``on_change`` keep their value on the change day itself and are 0 on
    the other days of the stretch.
    """
    keys = list(keys)
    order = Window.partitionBy(*keys).orderBy(day)
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    on_change = on_change or {}
    stretches = changes.select(
        *keys,
        day,
        *[F.sum(c).over(running).alias(name) for c, name in totals.items()],
        *[F.col(c).alias(f"_point_{name}") for c, name in on_change.items()],
        F.lead(day).over(order).alias("_next"),
    )
    lo = F.greatest(F.col(day), F.lit(first))
    hi = F.least(F.date_sub(F.coalesce("_next", F.lit(last + dt.timedelta(days=1))), 1), F.lit(last))
    expanded = stretches.where(lo <= hi).select(
        *keys,
        F.col(day).alias("_changed"),
        F.explode(F.sequence(lo, hi)).alias(day),
        *totals.values(),
        *[f"_point_{name}" for name in on_change.values()],
    )
    return expanded.select(
        *keys,
        day,
        *totals.values(),
        *[
            F.when(F.col(day) == F.col("_changed"), F.col(f"_point_{name}")).otherwise(F.lit(0)).alias(name)
            for name in on_change.values()
        ],
    )


def user_days(active: DataFrame, owner: Sequence[str], day: str) -> DataFrame:
    """Each owner's distinct days as one sorted array (``_days``).

    ``collect_set`` aggregates partially in every map task, so a heavy
    owner's rows are folded before the single shuffle by owner; an array
    holds at most one entry per calendar day.
    """
    return active.groupBy(*owner).agg(F.array_sort(F.collect_set(day)).alias("_days"))


def covered_runs(active: DataFrame, owner: Sequence[str], day: str, max_gap: int) -> DataFrame:
    """Maximal runs of an owner's days where consecutive days are at most ``max_gap`` apart.

    Returns (``owner``, ``_start``, ``_end``) per run, folded from the sorted
    day array with ``aggregate`` -- one shuffle, no window sort.
    """
    runs_type = "array<struct<s:date,e:date>>"

    def merge(acc, d):
        last = F.try_element_at(acc, F.lit(-1))
        extend = F.coalesce(F.datediff(d, last["e"]) <= max_gap, F.lit(False))
        grown = F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(F.struct(last["s"].alias("s"), d.alias("e"))))
        return F.when(extend, grown).otherwise(F.concat(acc, F.array(F.struct(d.alias("s"), d.alias("e")))))

    folded = user_days(active, owner, day).select(
        *owner, F.aggregate("_days", F.array().cast(runs_type), merge).alias("_runs")
    )
    return folded.select(*owner, F.explode("_runs").alias("_r")).select(
        *owner, F.col("_r.s").alias("_start"), F.col("_r.e").alias("_end")
    )
