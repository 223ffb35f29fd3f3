"""Lasting shifts in daily active users, found by optimal segmentation."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.dates import DateLike, to_date_value, within_days
from playerpulse.plans.activity import SPAN_END, SPAN_START, daily_active_series


def line_costs(values: np.ndarray) -> np.ndarray:
    """Squared distance from the least-squares line for every stretch ``[i, j)``."""
    n = len(values)
    costs = np.full((n + 1, n + 1), np.inf)
    for start in range(n):
        y = values[start:]
        count = np.arange(1, len(y) + 1, dtype=float)
        x = count - 1
        mean = np.cumsum(y) / count
        square = np.cumsum(y * y) - count * mean**2
        slope_part = np.cumsum(x * y) - count * mean * x / 2  # x / 2 is the mean of 0..x
        spread = count * (count**2 - 1) / 12
        costs[start, start + 1 :] = square - np.divide(slope_part**2, spread, out=np.zeros_like(spread), where=spread > 0)
    return np.maximum(costs, 0.0)


def best_shifts(values: np.ndarray, shortest: int = 14) -> list[int]:
    """First days of the new stretches in the cheapest split of a series.

    A split costs the squared distances of the values from their stretch's
    line, plus ``4 v ln(n)`` per shift, where ``v`` is half the mean squared
    difference of neighbours, the noise of the series. Dynamic programming
    from the end finds the best split for each number of shifts; equal
    costs go to fewer shifts, then to earlier ones.
    """
    n = len(values)
    if n < 2 * shortest:
        return []
    centred = np.asarray(values, float) - np.mean(values)
    costs = line_costs(centred)
    near = 1e-9 * (1.0 + float(np.sum(centred**2)))  # what rounding can make of equal costs
    penalty = 4 * float(np.mean(np.diff(centred) ** 2)) / 2 * math.log(n)
    best = np.where(n - np.arange(n + 1) >= shortest, costs[:, n], np.inf)
    following: list[np.ndarray] = []
    lowest, chosen = best[0], 0
    for shifts in range(1, n // shortest):
        rest, best, step = best, np.full(n + 1, np.inf), np.zeros(n + 1, int)
        for start in range(n - (shifts + 1) * shortest + 1):
            split = costs[start, start + shortest :] + rest[start + shortest :]
            best[start] = split.min()
            step[start] = start + shortest + int(np.argmax(split <= best[start] + near))
        following.append(step)
        if best[0] + shifts * penalty < lowest - near:
            lowest, chosen = best[0] + shifts * penalty, shifts
    found, at = [], 0
    for shifts in range(chosen, 0, -1):
        at = int(following[shifts - 1][at])
        found.append(at)
    return found


def dau_lasting_shifts(logins: DataFrame, first: DateLike = SPAN_START, last: DateLike = SPAN_END, shortest: int = 14) -> DataFrame:
    """Dates on which a game's daily active users change level or trend for good.

    Each game's days from ``first`` to ``last``, quiet days as 0, are split
    into stretches of at least ``shortest`` days with a straight line each,
    so steady growth is no shift. One row per shift, with the mean of the
    stretch before and after it. Only the daily series, one number per game
    and day, reaches Python.
    """
    start, days = to_date_value(first), (to_date_value(last) - to_date_value(first)).days + 1
    series = daily_active_series(within_days(logins.where("game_id IS NOT NULL"), first, last))

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.zeros(days)
        values[[(day - start).days for day in rows["activity_date"]]] = rows["active_users"]
        shifts = best_shifts(values, shortest)
        edges = [0, *shifts, days]
        means = [values[a:b].mean() for a, b in zip(edges, edges[1:])]
        dates = [start + pd.Timedelta(days=at) for at in shifts]
        return pd.DataFrame(
            {"game_id": rows["game_id"].iloc[0], "shift_date": dates, "users_before": means[:-1], "users_after": means[1:]},
            columns=["game_id", "shift_date", "users_before", "users_after"],
        )

    return series.groupBy("game_id").applyInPandas(find, "game_id long, shift_date date, users_before double, users_after double")
