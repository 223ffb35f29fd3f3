"""Distinct users that cannot be added up: subtotals, shared audiences, late counts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.dates import event_date, month_start
from playerpulse.operators.joins import USER_KEYS
from playerpulse.plans.metrics import attach_country
from playerpulse.session import materialize

CUBE_COLUMNS = ("env_code", "game_id", "country_code", "os_code")


def active_users_cube(logins: DataFrame, registers: DataFrame) -> DataFrame:
    """Monthly active users with every subtotal over ``CUBE_COLUMNS``.

    A user of two games is one user in their total, so no count follows
    from finer ones. Instead of counting distinct users once for each of the
    16 groupings, every user's groups of a month are gathered first (a
    handful) and turned into the groups of all groupings, each named once;
    what remains is a plain count that combines before its shuffle.
    ``grouped_by`` names the grouping's columns, which tells a subtotal
    from a group of null values.
    """
    seen = F.struct(month_start(event_date("created_dt")).alias("month"), "os_code")
    per_key = logins.where(F.col("created_dt").isNotNull()).groupBy(*USER_KEYS).agg(F.collect_set(seen).alias("_seen"))
    finest = attach_country(per_key, registers).select(*USER_KEYS, "country_code", F.explode("_seen").alias("_s")).select("*", "_s.*")
    per_user = finest.groupBy("month", "uid").agg(F.collect_set(F.struct(*CUBE_COLUMNS)).alias("_groups"))
    types = dict(finest.dtypes)

    def masked(columns: Sequence[str]):
        def only(group):
            parts = [(group[c] if c in columns else F.lit(None).cast(types[c])).alias(c) for c in CUBE_COLUMNS]
            return F.struct(F.lit(",".join(columns)).alias("grouped_by"), *parts)

        return F.array_distinct(F.transform("_groups", only))

    groupings = [masked(c) for size in range(len(CUBE_COLUMNS) + 1) for c in combinations(CUBE_COLUMNS, size)]
    every = per_user.select("month", "uid", F.explode(F.flatten(F.array(*groupings))).alias("_g")).select("month", "uid", "_g.*")
    return every.groupBy("month", "grouped_by", *CUBE_COLUMNS).agg(F.count("uid").alias("active_users"))


def game_audience_overlap(logins: DataFrame) -> DataFrame:
    """Players that each pair of games shares per calendar month.

    Pairs come from each player's own set of games, so games are never
    joined with each other; a game paired with itself gives its own players.
    """
    known = logins.where("created_dt IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL")
    month = month_start(event_date("created_dt")).alias("month")
    games = known.groupBy(month, "uid").agg(F.array_sort(F.collect_set("game_id")).alias("games"))
    second = games.select("month", "games", F.explode("games").alias("game_b"))
    pairs = second.select("month", "game_b", F.explode(F.filter("games", lambda g: g <= F.col("game_b"))).alias("game_a"))
    counts = materialize(pairs.groupBy("month", "game_a", "game_b").agg(F.count(F.lit(1)).alias("players")))
    own = counts.where("game_a = game_b")
    a = own.select("month", "game_a", F.col("players").alias("players_a"))
    b = own.select("month", "game_b", F.col("players").alias("players_b"))
    shared = counts.where("game_a < game_b").join(a, ["month", "game_a"]).join(b, ["month", "game_b"])
    return shared.select("month", "game_a", "game_b", "players_a", "players_b", F.col("players").alias("shared_players"))


def dau_completeness_by_delay(logins: DataFrame, delays: Sequence[int] = (1, 2, 3, 7)) -> DataFrame:
    """How many of a day's users a run sees when it starts ``delays`` days later.

    Log ids follow arrival, so a run that starts on a date sees the rows
    with smaller ids than any row of that date. A user is seen when the
    first row of the user's day is, so past states of the log come from one
    id per user and day and one cut-off per date, with no copy of the log.
    """
    day = event_date("created_dt").alias("login_date")
    arrived = logins.where(F.col("created_dt").isNotNull()).groupBy("game_id", day, "uid").agg(F.min("id").alias("first_id"))
    begins = arrived.groupBy("login_date").agg(F.min("first_id").alias("cut"))
    shifted = begins.select(F.explode(F.array(*[F.lit(n) for n in delays])).alias("n"), "login_date", "cut")
    cuts = shifted.groupBy(F.date_sub("login_date", F.col("n")).alias("login_date")).agg(
        *[F.min(F.when(F.col("n") == n, F.col("cut"))).alias(f"_cut{n}") for n in delays]
    )
    seen = [F.count(F.when(F.coalesce(F.col("first_id") < F.col(f"_cut{n}"), F.lit(True)), F.col("uid"))).alias(f"_seen{n}") for n in delays]
    counted = arrived.join(cuts, "login_date", "left").groupBy("game_id", "login_date").agg(F.count("uid").alias("final_users"), *seen)
    rows = F.array(*[F.struct(F.lit(n).alias("run_delay"), F.col(f"_seen{n}").alias("seen_users")) for n in delays])
    return counted.select("game_id", "login_date", "final_users", F.explode(rows).alias("_r")).select(
        "game_id", "login_date", "_r.run_delay", "_r.seen_users", "final_users"
    )


ACTIVE_USERS_CUBE_SQL = """
WITH seen AS (
  SELECT DISTINCT CAST(DATE_TRUNC('month', l.created_dt) AS DATE) AS month, l.env_code, l.game_id,
    COALESCE(r.country_code, 'XX') AS country_code, l.os_code, l.uid
  FROM log_login l LEFT JOIN (SELECT DISTINCT uid, env_code, game_id, country_code FROM log_register) r
    ON r.uid = l.uid AND r.env_code = l.env_code AND r.game_id = l.game_id
  WHERE l.created_dt IS NOT NULL
)
SELECT month, CONCAT_WS(',', CASE WHEN GROUPING(env_code) = 0 THEN 'env_code' END, CASE WHEN GROUPING(game_id) = 0 THEN 'game_id' END,
    CASE WHEN GROUPING(country_code) = 0 THEN 'country_code' END, CASE WHEN GROUPING(os_code) = 0 THEN 'os_code' END) AS grouped_by,
  env_code, game_id, country_code, os_code, COUNT(DISTINCT uid) AS active_users
FROM seen GROUP BY month, CUBE (env_code, game_id, country_code, os_code)
"""

GAME_AUDIENCE_OVERLAP_SQL = """
WITH seen AS (
  SELECT DISTINCT CAST(DATE_TRUNC('month', created_dt) AS DATE) AS month, game_id, uid FROM log_login
  WHERE created_dt IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL
), players AS (SELECT month, game_id, COUNT(*) AS n FROM seen GROUP BY ALL)
SELECT a.month, a.game_id AS game_a, b.game_id AS game_b, ANY_VALUE(pa.n) AS players_a, ANY_VALUE(pb.n) AS players_b,
  COUNT(*) AS shared_players
FROM seen a JOIN seen b ON a.month = b.month AND a.uid = b.uid AND a.game_id < b.game_id
JOIN players pa ON pa.month = a.month AND pa.game_id = a.game_id
JOIN players pb ON pb.month = b.month AND pb.game_id = b.game_id
GROUP BY a.month, a.game_id, b.game_id
"""

DAU_COMPLETENESS_BY_DELAY_SQL = """
WITH l AS (SELECT id, game_id, uid, CAST(created_dt AS DATE) AS d FROM log_login WHERE created_dt IS NOT NULL),
cuts AS (SELECT d, MIN(id) AS cut FROM l GROUP BY d)
SELECT l.game_id, l.d AS login_date, CAST(n AS INTEGER) AS run_delay,
  COUNT(DISTINCT uid) FILTER (cut IS NULL OR id < cut) AS seen_users, COUNT(DISTINCT uid) AS final_users
FROM l CROSS JOIN (VALUES (1), (2), (3), (7)) delays(n) LEFT JOIN cuts ON cuts.d = l.d + CAST(n AS INTEGER)
GROUP BY l.game_id, l.d, n
"""
