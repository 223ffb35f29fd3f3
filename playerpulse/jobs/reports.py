"""Analytics, user and data-quality jobs over a folder of log tables.

Each function reads the logs in ``tables_dir`` (``<table>.parquet``) and
returns its result lazily; the data-quality jobs also write their clean,
quarantined or deduplicated tables, into ``target`` or a new folder under
the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playerpulse.plans import activity, approx, audience, churn, drivers, forecast, players, quality, shifts, users
from playerpulse.schemas import LOGIN_SCHEMA
from playerpulse.session import run_folder
from playerpulse.sinks.tables import read_back
from playerpulse.sources.tables import read_logins, read_registers


def daily_active_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per game and date for every dated day of the log."""
    return activity.daily_active_series(read_logins(spark, tables_dir))


def rolling_7day_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day active users per game for each day of the span."""
    return activity.rolling_7day_active(read_logins(spark, tables_dir))


def rolling_30day_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing thirty-day active users per game for each day of the span."""
    return activity.rolling_30day_active(read_logins(spark, tables_dir))


def stickiness_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average DAU over MAU per game and calendar month."""
    return activity.stickiness_ratio(read_logins(spark, tables_dir))


def calendar_month_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per environment, game and calendar month."""
    return activity.calendar_month_active(read_logins(spark, tables_dir))


def os_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each platform's share of a game's daily active users."""
    return activity.os_share_daily(read_logins(spark, tables_dir))


def hourly_login_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login rows and distinct users per game and clock hour."""
    return activity.hourly_login_volume(read_logins(spark, tables_dir))


def top_users_by_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten users with the most login rows in each game."""
    return activity.top_users_by_logins(read_logins(spark, tables_dir), 10)


def logins_per_user_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median, p90 and max of active days per user, per game and month."""
    return activity.logins_per_user_percentiles(read_logins(spark, tables_dir))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last login day, active days and login rows per game and user."""
    return activity.user_activity_summary(read_logins(spark, tables_dir))


def cumulative_registered_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users registered so far and first-time registrants per game and day."""
    return activity.cumulative_registered_users(read_registers(spark, tables_dir))


def retention_by_day_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-N retention of first-registration cohorts, N in 1, 3, 7, 14, 30."""
    return users.retention_by_day_offset(read_logins(spark, tables_dir), read_registers(spark, tables_dir))


def new_vs_returning_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily active users split into new, returning and unregistered."""
    return users.new_vs_returning_daily(read_logins(spark, tables_dir), read_registers(spark, tables_dir))


def unregistered_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users logging in where they never registered, per environment and game."""
    return users.unregistered_active_users(read_logins(spark, tables_dir), read_registers(spark, tables_dir))


def multi_registration_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users registered more than once in one environment and game."""
    return users.multi_registration_users(read_registers(spark, tables_dir))


def login_before_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose first login comes before their first registration."""
    return users.login_before_registration(read_logins(spark, tables_dir), read_registers(spark, tables_dir))


def churned_users_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game and month, active users not back the following month."""
    return users.churned_users_monthly(read_logins(spark, tables_dir))


def resurrected_users_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game and month, users back after skipping the previous month."""
    return users.resurrected_users_monthly(read_logins(spark, tables_dir))


def lifecycle_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of new, active, resurrected, dormant and churned users."""
    return users.lifecycle_states(read_logins(spark, tables_dir))


def _validate(spark: SparkSession, df: DataFrame, label: str, target: str | None) -> DataFrame:
    root = target or run_folder(spark, label)
    clean, quarantined = quality.split_valid(df)
    clean.write.mode("overwrite").parquet(f"{root}/clean")
    quarantined.write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def login_log_validation(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Writes clean and quarantined login rows; returns the quarantine (id, reason)."""
    return _validate(spark, read_logins(spark, tables_dir), "login-validation", target)


def registration_log_validation(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Writes clean and quarantined registration rows; returns the quarantine."""
    return _validate(spark, read_registers(spark, tables_dir), "registration-validation", target)


def dedupe_login_log(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Writes the login log without exact repeated rows; returns it read back."""
    path = target or f"{run_folder(spark, 'dedupe')}/log_login"
    quality.dedupe_rows(read_logins(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return read_back(spark, path, LOGIN_SCHEMA)


def late_login_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per login day, dated rows and rows that arrived late."""
    return quality.late_rows_per_day(read_logins(spark, tables_dir))


def approx_dau(spark: SparkSession, tables_dir: str, run_date: str = "2024-01-21") -> DataFrame:
    """Estimated DAU per environment, game, country and platform."""
    return approx.approx_dau(read_logins(spark, tables_dir), read_registers(spark, tables_dir), run_date)


def approx_wau(spark: SparkSession, tables_dir: str, run_date: str = "2024-01-21") -> DataFrame:
    """Estimated trailing-week active users from daily sketches."""
    return approx.approx_wau(read_logins(spark, tables_dir), read_registers(spark, tables_dir), run_date)


def approx_mau(spark: SparkSession, tables_dir: str, run_date: str = "2024-02-01") -> DataFrame:
    """Estimated previous-month active users from daily sketches."""
    return approx.approx_mau(read_logins(spark, tables_dir), read_registers(spark, tables_dir), run_date)


def approx_rolling_7day_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated trailing seven-day active users per game and day."""
    return approx.approx_rolling_active(read_logins(spark, tables_dir), 7)


def approx_logins_per_user_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and p90 of login rows per user, per game and month."""
    return approx.approx_logins_per_user_quantiles(read_logins(spark, tables_dir))


def churn_propensity(spark: SparkSession, tables_dir: str, cutoff: str = "2024-02-15") -> DataFrame:
    """Churn score of every user active in the two weeks up to ``cutoff``."""
    return churn.churn_propensity(read_logins(spark, tables_dir), read_registers(spark, tables_dir), cutoff)


def dau_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-game DAU forecast for the four weeks after the log ends."""
    return forecast.dau_forecast(read_logins(spark, tables_dir))


def activation_within_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each registration cohort whose first login follows within 0, 1, 7, 30 days."""
    return users.activation_within_days(read_logins(spark, tables_dir), read_registers(spark, tables_dir))


def dau_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game-days whose DAU departs more than three deviations from the previous four weeks."""
    return activity.dau_anomalies(read_logins(spark, tables_dir))


def login_country_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every login with the country its user was registered in at that moment."""
    return players.login_country_as_of(read_logins(spark, tables_dir), read_registers(spark, tables_dir))


def player_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players in five groups by how often, how intensely and how recently they log in."""
    return players.player_segments(read_logins(spark, tables_dir), 5)


def player_lifetime_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each monthly registration cohort still playing after N days."""
    return players.player_lifetime_curves(read_logins(spark, tables_dir), read_registers(spark, tables_dir))


def login_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unbroken run of daily logins per player."""
    return players.login_streaks(read_logins(spark, tables_dir))


def active_users_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly active users with every subtotal over environment, game, country and platform."""
    return audience.active_users_cube(read_logins(spark, tables_dir), read_registers(spark, tables_dir))


def game_audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players that each pair of games shares per calendar month."""
    return audience.game_audience_overlap(read_logins(spark, tables_dir))


def dau_completeness_by_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of a day's users a run sees one, two, three or seven days later."""
    return audience.dau_completeness_by_delay(read_logins(spark, tables_dir))


def dau_lasting_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates on which a game's daily active users change level or trend for good."""
    return shifts.dau_lasting_shifts(read_logins(spark, tables_dir))


def retention_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly game, country, platform and early play each go with a return in week two."""
    return drivers.retention_drivers(read_logins(spark, tables_dir), read_registers(spark, tables_dir))
