"""Record callbacks agree with column expressions; periods agree with calendar arithmetic."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from helpers import logins_df, norm
from playerpulse.functions.dates import (
    event_date,
    on_day,
    previous_day,
    previous_month,
    previous_month_value,
    trailing_week,
)
from playerpulse.operators.projections import project_event_fields
from playerpulse.operators.records import filter_records, map_records

ROWS = [
    (1, "prod", 1, "aos", 5, "2024-01-20 00:00:00"),
    (2, "prod", None, "ios ", None, "2024-01-20 23:59:59.999999"),
    (3, "stg", 2, None, 6, None),
    (3, "stg", 2, None, 6, None),
    (4, "qa", 3, "web", 7, "1970-01-01 00:00:00"),
]


def test_map_records_equals_projection(spark):
    logins = logins_df(spark, ROWS)
    schema = StructType(
        [StructField(n, t) for n, t in [
            ("id", LongType()), ("item_id", StringType()), ("env_code", StringType()),
            ("game_id", LongType()), ("os_code", StringType()), ("uid", LongType()),
            ("created_dt", DateType()),
        ]]
    )

    def to_day(rec):
        out = dict(rec)
        out["created_dt"] = rec["created_dt"].date() if rec["created_dt"] else None
        return out

    assert norm(map_records(logins, to_day, schema).collect()) == norm(project_event_fields(logins).collect())


def test_filter_records_equals_where(spark):
    logins = logins_df(spark, ROWS)
    day = dt.date(2024, 1, 20)
    kept = filter_records(logins, lambda rec: rec["created_dt"] is not None and rec["created_dt"].date() == day)
    assert norm(kept.collect()) == norm(on_day(logins, day).collect())


def test_period_functions_match_calendar_arithmetic(spark):
    days = spark.sql(
        "SELECT explode(sequence(DATE'1995-01-01', DATE'2001-12-31')) AS run_date"
    )
    week_start, week_end = trailing_week(F.col("run_date"))
    month_start, month_end = previous_month(F.col("run_date"))
    rows = days.select(
        "run_date", previous_day(F.col("run_date")), week_start, week_end, month_start, month_end
    ).collect()
    assert len(rows) == 2557
    for r in rows:
        run = r[0]
        first, last = previous_month_value(run)
        assert r[1] == run - dt.timedelta(days=1)
        assert (r[2], r[3]) == (run - dt.timedelta(days=7), run - dt.timedelta(days=1))
        assert (r[4], r[5]) == (first, last)
        assert last + dt.timedelta(days=1) == run.replace(day=1) and first.day == 1


def test_event_date_has_no_zone_shift(spark):
    logins = logins_df(spark, ROWS)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        dates = [r[0] for r in logins.select(event_date("created_dt")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert dates == [dt.date(2024, 1, 20), dt.date(2024, 1, 20), None, None, dt.date(1970, 1, 1)]
