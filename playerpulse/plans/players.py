"""Players over time: country history, streaks, lifetimes and segments.

A *player* is a (``game_id, uid``) pair with both parts non-null, in any
environment. Repeated log rows change none of the results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.functions.columns import fill_unknown_country
from playerpulse.functions.dates import DateLike, event_date, month_start, to_date_value, within_days
from playerpulse.operators.as_of import join_as_of
from playerpulse.operators.joins import USER_KEYS
from playerpulse.operators.windows import covered_runs
from playerpulse.plans.activity import SPAN_END, SPAN_START
from playerpulse.plans.users import USER, first_registration_day, user_active_days
from playerpulse.session import materialize


def login_country_as_of(logins: DataFrame, registers: DataFrame) -> DataFrame:
    """Every login with the country its user was registered in at that moment.

    The metrics pair a login with all registrations of its user, later ones
    too, so their past changes when a user registers again; here it does
    not. One row per login ``id``; ``country_code`` is ``'XX'`` without an
    earlier registration or where that one has no country.
    """
    once = logins.select("id", "env_code", "game_id", "os_code", "uid", "created_dt").dropDuplicates(["id"])
    joined = join_as_of(once, registers, USER_KEYS, "created_dt", "id", ["country_code"], "registration")
    return joined.select(
        *once.columns,
        fill_unknown_country(F.col("registration.country_code")).alias("country_code"),
        F.col("registration.created_dt").alias("registered_at"),
    )


def login_streaks(logins: DataFrame) -> DataFrame:
    """Every unbroken run of daily logins per player."""
    runs = covered_runs(user_active_days(logins.where("game_id IS NOT NULL")), USER, "activity_date", 1)
    days = F.datediff("_end", "_start") + 1
    return runs.select(*USER, F.col("_start").alias("streak_start"), F.col("_end").alias("streak_end"), days.alias("streak_days"))


def player_lifetime_curves(
    logins: DataFrame, registers: DataFrame, first: DateLike = SPAN_START, last: DateLike = SPAN_END, quiet_days: int = 14
) -> DataFrame:
    """Share of each monthly registration cohort still playing after N days.

    A Kaplan-Meier estimate: players last seen within ``quiet_days`` of
    ``last`` may still play, so they count as at risk up to that day and
    never as having left. Leaving them out, or taking them as gone, would
    make recent cohorts look worse than they are. One row per game, cohort
    and day from 0 to the cohort's longest lifetime.
    """
    cohorts = first_registration_day(within_days(registers, first, last))
    seen = user_active_days(within_days(logins, first, last)).groupBy(*USER).agg(F.max("activity_date").alias("last_login"))
    last_seen = F.greatest("first_reg", "last_login")  # skips a null: never logged in
    gone = last_seen <= F.lit(to_date_value(last) - dt.timedelta(days=quiet_days))
    ended = cohorts.join(seen, USER, "left").select(
        "game_id", month_start(F.col("first_reg")).alias("cohort_month"), F.datediff(last_seen, "first_reg").alias("day"), gone.alias("gone")
    )
    cohort = ["game_id", "cohort_month"]
    per_day = ended.groupBy(*cohort, "day").agg(F.count(F.lit(1)).alias("ended"), F.count_if("gone").alias("left_players"))
    by_cohort = per_day.groupBy(*cohort).agg(
        F.max("day").alias("longest"), F.map_from_entries(F.collect_list(F.struct("day", F.struct("ended", "left_players")))).alias("_on")
    )
    days = by_cohort.select(*cohort, "_on", F.explode(F.sequence(F.lit(0), "longest")).alias("day")).select(
        *cohort, "day", *[F.coalesce(F.col("_on")[F.col("day")][c], F.lit(0)).alias(c) for c in ("ended", "left_players")]
    )
    order = Window.partitionBy(*cohort).orderBy("day")
    at_risk = F.sum("ended").over(order.rowsBetween(0, Window.unboundedFollowing))
    staying = 1 - F.col("left_players") / F.col("at_risk")
    return days.withColumn("at_risk", at_risk).select(
        *cohort, "day", "at_risk", "left_players", F.product(staying).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("survival")
    )


def player_segments(logins: DataFrame, segments: int = 5, starts: int = 5, seed: int = 1) -> DataFrame:
    """Players in groups by how often, how intensely and how recently they log in.

    K-means over the logarithms of active days, logins per active day and
    idle days, each scaled to mean 0 and standard deviation 1 over all
    players; the best of ``starts`` starts is kept. Segment 1 has the most
    active days on average. Players with the same three figures are one
    weighted point, so training touches far fewer rows than there are
    players. With fewer different players than ``segments`` there are
    fewer groups.
    """
    known = logins.where("game_id IS NOT NULL AND uid IS NOT NULL AND created_dt IS NOT NULL")
    latest = logins.agg(F.max(event_date("created_dt"))).first()[0]
    day = event_date("created_dt")
    # Copies share their id and day, so a day's rows are deduplicated within the player.
    daily = known.groupBy(*USER, day.alias("day"), "id").agg(F.lit(1).alias("one")).groupBy(*USER, "day").agg(F.count("one").alias("rows"))
    players = daily.groupBy(*USER).agg(
        F.count(F.lit(1)).alias("active_days"), F.sum("rows").alias("logins"), F.datediff(F.lit(latest), F.max("day")).alias("idle_days")
    )
    players = materialize(players)
    figures = ["active_days", "logins", "idle_days"]
    points = materialize(players.groupBy(*figures).agg(F.count(F.lit(1)).alias("players")))
    measures = {
        "frequency": F.ln("active_days"), "intensity": F.ln(F.col("logins") / F.col("active_days")), "idleness": F.ln(1 + F.col("idle_days")),
    }
    weight = F.col("players")
    mean = lambda column: F.sum(column * weight) / F.sum(weight)
    spread = lambda m: F.sqrt(F.greatest(mean(m * m) - mean(m) * mean(m), F.lit(0.0)))
    total = points.agg(
        F.count(F.lit(1)).alias("points"), *[mean(m).alias(name) for name, m in measures.items()],
        *[spread(m).alias(f"{name}_spread") for name, m in measures.items()],
    ).first()
    if total["points"] <= segments:  # every point is a group of its own
        assigned = points.withColumn("prediction", F.row_number().over(Window.orderBy(*figures)))
    else:
        scaled = {name: (m - total[name]) / (total[f"{name}_spread"] or 1.0) for name, m in measures.items()}
        vectors = materialize(VectorAssembler(inputCols=list(scaled), outputCol="features").transform(points.withColumns(scaled)))
        fitted = [KMeans(k=segments, seed=seed + n, weightCol="players", maxIter=50, tol=1e-6).fit(vectors) for n in range(starts)]
        assigned = min(fitted, key=lambda model: model.summary.trainingCost).transform(vectors)
    assigned = materialize(assigned.select(*figures, "players", "prediction"))
    means = assigned.groupBy("prediction").agg(mean(F.col("active_days")).alias("mean"))
    order = Window.orderBy(F.desc("mean"), "prediction")  # one row per segment
    ranks = means.select("prediction", F.row_number().over(order).alias("segment"))
    return players.join(assigned.join(ranks, "prediction"), figures).select(*USER, *figures, "segment")


LOGIN_COUNTRY_AS_OF_SQL = """
WITH l AS (SELECT DISTINCT id, env_code, game_id, os_code, uid, created_dt FROM log_login)
SELECT l.*, COALESCE(r.country_code, 'XX') AS country_code, r.created_dt AS registered_at
FROM l LEFT JOIN (SELECT DISTINCT * FROM log_register) r
  ON r.uid = l.uid AND r.env_code = l.env_code AND r.game_id = l.game_id AND r.created_dt <= l.created_dt
QUALIFY ROW_NUMBER() OVER (PARTITION BY l.id ORDER BY r.created_dt DESC NULLS LAST, r.id DESC) = 1
"""

LOGIN_STREAKS_SQL = """
WITH days AS (
  SELECT DISTINCT game_id, uid, CAST(created_dt AS DATE) AS d FROM log_login
  WHERE game_id IS NOT NULL AND uid IS NOT NULL AND created_dt IS NOT NULL
), numbered AS (
  SELECT *, d - CAST(ROW_NUMBER() OVER (PARTITION BY game_id, uid ORDER BY d) AS INTEGER) AS streak FROM days
)
SELECT game_id, uid, MIN(d) AS streak_start, MAX(d) AS streak_end, CAST(COUNT(*) AS INTEGER) AS streak_days
FROM numbered GROUP BY game_id, uid, streak
"""

PLAYER_LIFETIME_CURVES_SQL = """
WITH cohort AS (
  SELECT game_id, uid, MIN(CAST(created_dt AS DATE)) AS d0 FROM log_register
  WHERE game_id IS NOT NULL AND uid IS NOT NULL AND CAST(created_dt AS DATE) BETWEEN '2023-10-01' AND '2024-03-31'
  GROUP BY ALL
), seen AS (
  SELECT c.game_id, MIN(d0) AS d0, COALESCE(MAX(CAST(l.created_dt AS DATE)), MIN(d0)) AS last_seen
  FROM cohort c LEFT JOIN log_login l ON l.game_id = c.game_id AND l.uid = c.uid
    AND CAST(l.created_dt AS DATE) BETWEEN d0 AND '2024-03-31'
  GROUP BY c.game_id, c.uid
), lives AS (
  SELECT game_id, CAST(DATE_TRUNC('month', d0) AS DATE) AS cohort_month, last_seen - d0 AS lifetime,
    last_seen <= '2024-03-17' AS gone FROM seen
), days AS (
  SELECT game_id, cohort_month, UNNEST(RANGE(longest + 1)) AS day
  FROM (SELECT game_id, cohort_month, CAST(MAX(lifetime) AS BIGINT) AS longest FROM lives GROUP BY game_id, cohort_month)
), counted AS (
  SELECT d.game_id, d.cohort_month, d.day, COUNT(*) FILTER (lifetime >= d.day) AS at_risk,
    COUNT(*) FILTER (lifetime = d.day AND gone) AS left_players
  FROM days d JOIN lives USING (game_id, cohort_month) GROUP BY ALL
)
SELECT game_id, cohort_month, CAST(day AS INTEGER) AS day, at_risk, left_players,
  PRODUCT(1 - left_players / at_risk) OVER (PARTITION BY game_id, cohort_month ORDER BY day) AS survival
FROM counted
"""
