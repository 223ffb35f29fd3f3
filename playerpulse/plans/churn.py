"""Churn propensity: how likely each recently active user is to stop playing.

The model learns from the log's own history. At a cutoff day ``c`` a
user (``game_id, uid``) is *in scope* when it logged in during the 14
days ending on ``c``, and has *churned* when it has no login in the 30
days after ``c``. Training rows come from earlier cutoffs whose 30-day
outcome lies wholly on or before the scoring cutoff, so no row dated
after the scoring cutoff is ever read; the input is cut at the scoring
cutoff before anything else.

Features per user and cutoff, from rows dated on or before the cutoff:
days since the last login, active days in the last 7, 14 and 28 days,
login rows in the last 28 days (log-scaled), days since the first login,
and whether the user has a registration in the game. All come from the
daily active set in one aggregation over (user, cutoff); each active day
is attached to the handful of cutoffs it precedes by an ``explode``, not
a join.

The classifier is Spark ML logistic regression, trained in parallel;
``churn_score`` is its probability of churn.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.dates import DateLike, event_date, through_day, to_date_value

SCOPE_DAYS = 14
OUTCOME_DAYS = 30
FEATURES = ["recency", "days7", "days14", "days28", "log_rows28", "tenure", "registered"]


def _daily_rows(logins: DataFrame) -> DataFrame:
    return (
        logins.where(F.col("game_id").isNotNull() & F.col("uid").isNotNull() & F.col("created_dt").isNotNull())
        .groupBy("game_id", "uid", event_date("created_dt").alias("d"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def user_features(logins: DataFrame, registers: DataFrame, cutoffs: list[dt.date]) -> DataFrame:
    """Features (and the churn label where the data holds it) per user and cutoff."""
    days = _daily_rows(logins)
    at = days.select(
        "game_id", "uid", "d", "rows", F.explode(F.array(*[F.lit(c) for c in cutoffs])).alias("cutoff")
    ).where(F.col("d") <= F.date_add("cutoff", OUTCOME_DAYS))
    past = F.col("d") <= F.col("cutoff")
    age = F.datediff("cutoff", "d")

    def days_within(n: int):
        return F.sum(F.when(past & (age < n), 1).otherwise(0))

    agg = at.groupBy("game_id", "uid", "cutoff").agg(
        F.max(F.when(past, F.col("d"))).alias("last_day"),
        F.min(F.when(past, F.col("d"))).alias("first_day"),
        days_within(7).alias("days7"),
        days_within(14).alias("days14"),
        days_within(28).alias("days28"),
        F.sum(F.when(past & (age < 28), F.col("rows")).otherwise(0)).alias("rows28"),
        F.max(F.when(~past, 1).otherwise(0)).alias("came_back"),
    )
    scoped = agg.where(F.col("last_day").isNotNull() & (F.datediff("cutoff", "last_day") < SCOPE_DAYS))
    registered = (
        registers.where(F.col("game_id").isNotNull() & F.col("uid").isNotNull() & F.col("created_dt").isNotNull())
        .groupBy("game_id", "uid")
        .agg(F.min(event_date("created_dt")).alias("first_reg"))
    )
    withreg = scoped.join(registered, ["game_id", "uid"], "left")
    return withreg.select(
        "game_id", "uid", "cutoff",
        F.datediff("cutoff", "last_day").cast("double").alias("recency"),
        F.col("days7").cast("double"), F.col("days14").cast("double"), F.col("days28").cast("double"),
        F.log1p("rows28").alias("log_rows28"),
        F.datediff("cutoff", "first_day").cast("double").alias("tenure"),
        F.when(F.col("first_reg") <= F.col("cutoff"), 1.0).otherwise(0.0).alias("registered"),
        (1 - F.col("came_back")).cast("double").alias("label"),
    )


def churn_propensity(
    logins: DataFrame,
    registers: DataFrame,
    cutoff: DateLike = "2024-02-15",
    training_cutoffs: int = 4,
    step_days: int = 7,
) -> DataFrame:
    """``churn_score`` in [0, 1] for every user active in the 14 days to ``cutoff``."""
    c = to_date_value(cutoff)
    logins, registers = through_day(logins, c), through_day(registers, c)
    train_at = [c - dt.timedelta(days=OUTCOME_DAYS + step_days * k) for k in range(training_cutoffs)]
    features = user_features(logins, registers, [*train_at, c])
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train = assembler.transform(features.where(F.col("cutoff") != F.lit(c)))
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01).fit(train)
    scored = model.transform(assembler.transform(features.where(F.col("cutoff") == F.lit(c))))
    return scored.select("game_id", "uid", vector_to_array("probability")[1].alias("churn_score"))
