"""A per-game forecast of daily active users for the weeks after the log ends.

Model: over the last ``history_days`` of the series, a straight-line trend
fitted by least squares (``regr_slope`` / ``regr_intercept``, ordinary
aggregates) times a day-of-week factor (the mean ratio of actual to trend
on that weekday). The forecast for each of the next ``horizon_days`` days
is trend times factor, with a band of two residual standard deviations.
Days without logins count as 0 in the history. Every step is a grouped
aggregate or a join on (game, weekday); the series has one row per game
and day, so it stays small however large the log is. Days without logins
are filled from a per-game map of at most ``history_days`` entries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.dates import DateLike, to_date_value, within_days
from playerpulse.plans.activity import SPAN_END, calendar_days, daily_active, possible_span
from playerpulse.session import materialize


def dau_forecast(
    logins: DataFrame,
    last: DateLike | None = None,
    history_days: int = 56,
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast DAU per game for the ``horizon_days`` days after ``last``.

    Without ``last`` the forecast starts where the log ends. The trend is
    taken from the ``history_days`` before.
    """
    span = possible_span(logins) if last is None else None
    last_d = to_date_value(last or (span[1] if span else SPAN_END))
    first_d = last_d - dt.timedelta(days=history_days - 1)
    window = within_days(logins.where(F.col("game_id").isNotNull()), first_d, last_d)
    counted = (
        daily_active(window, keep_null_users=False)
        .groupBy("game_id", "activity_date")
        .agg(F.count(F.lit(1)).alias("dau"))
    )
    # One map of day -> DAU per game (at most history_days entries), read
    # back for every day of the history so missing days count as 0.
    by_game = counted.groupBy("game_id").agg(
        F.map_from_entries(F.collect_list(F.struct("activity_date", "dau"))).alias("m")
    )
    series = (
        by_game.select("game_id", "m", F.explode(calendar_days(first_d, last_d)).alias("activity_date"))
        .withColumn("dau", F.coalesce(F.element_at("m", F.col("activity_date")), F.lit(0)).cast("double"))
        .drop("m")
        .withColumns(
            {"t": F.datediff("activity_date", F.lit(first_d)).cast("double"), "dow": F.dayofweek("activity_date")}
        )
    )
    # The series is one row per game and history day; it is computed once
    # into the checkpoint folder instead of once per use below.
    series = materialize(series)
    trend = series.groupBy("game_id").agg(
        F.regr_slope("dau", "t").alias("slope"), F.regr_intercept("dau", "t").alias("intercept")
    )
    fitted = series.join(trend, "game_id").withColumn(
        "base", F.greatest(F.col("intercept") + F.col("slope") * F.col("t"), F.lit(1e-9))
    )
    season = fitted.groupBy("game_id", "dow").agg(F.avg(F.col("dau") / F.col("base")).alias("factor"))
    resid = (
        fitted.join(season, ["game_id", "dow"])
        .groupBy("game_id")
        .agg(F.stddev_pop(F.col("dau") - F.col("base") * F.col("factor")).alias("resid_sd"))
    )
    future = trend.select(
        "game_id", "slope", "intercept",
        F.explode(calendar_days(last_d + dt.timedelta(days=1), last_d + dt.timedelta(days=horizon_days))).alias(
            "forecast_date"
        ),
    ).withColumns(
        {"t": F.datediff("forecast_date", F.lit(first_d)).cast("double"), "dow": F.dayofweek("forecast_date")}
    )
    predicted = (
        future.join(season, ["game_id", "dow"], "left")
        .join(resid, "game_id")
        .withColumn(
            "predicted_dau",
            F.greatest(
                (F.col("intercept") + F.col("slope") * F.col("t")) * F.coalesce("factor", F.lit(1.0)), F.lit(0.0)
            ),
        )
    )
    band = 2 * F.coalesce(F.col("resid_sd"), F.lit(0.0))
    return predicted.select(
        "game_id",
        "forecast_date",
        "predicted_dau",
        F.greatest(F.col("predicted_dau") - band, F.lit(0.0)).alias("lower_dau"),
        (F.col("predicted_dau") + band).alias("upper_dau"),
    )
