"""What goes with a new player's return in the second week, all else held equal."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.columns import fill_unknown_country
from playerpulse.functions.dates import DateLike, event_date, to_date_value, within_days
from playerpulse.plans.activity import SPAN_END, SPAN_START
from playerpulse.plans.users import USER
from playerpulse.session import materialize

ATTRIBUTES = ("game_id", "country_code", "os_code", "early_days")


def new_players(logins: DataFrame, registers: DataFrame, first: DateLike = SPAN_START, last: DateLike = SPAN_END) -> DataFrame:
    """Players whose days 0 to 13 lie in the span, with their attributes and whether they stayed.

    Attributes describe the registration and days 0 to 2; a player stayed
    with a login on day 7 to 13.
    """
    final = to_date_value(last) - dt.timedelta(days=13)
    earliest = F.min(F.struct("created_dt", "id", "country_code")).alias("_r")
    known = within_days(registers, first, final).where("game_id IS NOT NULL AND uid IS NOT NULL")
    cohort = known.groupBy(*USER).agg(earliest).select(
        *USER, event_date(F.col("_r.created_dt")).alias("day0"), fill_unknown_country(F.col("_r.country_code")).alias("country_code")
    )
    # One row per player and day before the join: the first login of the day is all that counts.
    active = within_days(logins, first, last).where("game_id IS NOT NULL AND uid IS NOT NULL")
    active = active.groupBy(*USER, event_date("created_dt").alias("day")).agg(F.min(F.struct("created_dt", "id", "os_code")).alias("login"))
    offset = F.datediff("day", "day0")
    early = offset.between(0, 2)
    return cohort.join(active, USER, "left").groupBy(*USER, "country_code").agg(
        F.min(F.when(early, F.col("login")))["os_code"].alias("os_code"), F.count_if(early).alias("early_days"),
        F.coalesce(F.bool_or(offset.between(7, 13)), F.lit(False)).alias("stayed"),
    ).withColumn("os_code", F.coalesce("os_code", F.lit("none")))


def retention_drivers(logins: DataFrame, registers: DataFrame, first: DateLike = SPAN_START, last: DateLike = SPAN_END) -> DataFrame:
    """How strongly each attribute value goes with staying, the others held equal.

    A logistic model with one effect per value and a ridge penalty (half
    the sum of squared effects); ``odds_factor`` is what the value
    multiplies the odds of staying by. Players with the same attributes are
    one weighted row, so the model is fitted on a table that does not grow
    with the players. Without any player there are no rows.
    """
    players = new_players(logins, registers, first, last)
    attributes = [F.col(name).cast("string").alias(name) for name in ATTRIBUTES]
    groups = materialize(players.groupBy(*attributes).agg(F.count(F.lit(1)).alias("players"), F.count_if("stayed").alias("stayed_players")))
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("attribute"), F.col(name).alias("value")) for name in ATTRIBUTES]))
    counts = groups.select(pairs.alias("_p"), "players", "stayed_players").groupBy("_p.attribute", "_p.value").agg(
        F.sum("players").alias("players"), F.sum("stayed_players").alias("stayed_players")
    )
    rows = counts.orderBy("attribute", "value").collect()  # the values of four attributes
    if not rows:
        return counts.withColumn("odds_factor", F.lit(None).cast("double"))
    total = sum(row["players"] for row in rows) / len(ATTRIBUTES)
    shown = F.array(*[(F.col(row["attribute"]) == row["value"]).cast("double") for row in rows])
    outcomes = F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("stayed_players").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("players") - F.col("stayed_players")).alias("weight")),
    ))
    training = materialize(groups.select(array_to_vector(shown).alias("features"), outcomes.alias("_o")).select("features", "_o.*").where("weight > 0"))
    if training.select("label").distinct().count() < 2:  # all stayed or none did: no value matters
        effects = [0.0] * len(rows)
    else:
        model = LogisticRegression(weightCol="weight", regParam=1.0 / total, standardization=False, maxIter=500, tol=1e-12).fit(training)
        effects = model.coefficients.toArray().tolist()
    table = [(row["attribute"], row["value"], row["players"], row["stayed_players"], effect) for row, effect in zip(rows, effects)]
    fitted = groups.sparkSession.createDataFrame(table, "attribute string, value string, players long, stayed_players long, effect double")
    return fitted.select("attribute", "value", "players", "stayed_players", F.exp("effect").alias("odds_factor"))
