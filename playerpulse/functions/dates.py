"""Event dates and reporting periods as Column expressions.

A row's date is the calendar date of its event time as stored. For the
logs' ``timestamp_ntz`` times that needs no zone; for zoned timestamps the
session time zone decides the day and should be UTC.

Filters on a day range are written against the raw event time
(``start <= ts < end + 1 day``) rather than against its date, so the
bounds fold to literals and reach the Parquet scan as ``PushedFilters``.
A null time fails every comparison and so is in no period.

Periods take a run date ``R``, either a Python date, an ISO string or a
date Column. With a literal ``R`` Catalyst folds the bounds to constants;
with a Column they apply to a whole table of run dates (backfills).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

DateLike = dt.date | str | Column


def to_date_value(value: dt.date | str) -> dt.date:
    """A Python date from a date, datetime or ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_col(value: DateLike) -> Column:
    """A date Column from a Python date, ISO string or Column."""
    if isinstance(value, Column):
        return value
    return F.lit(to_date_value(value))


def event_date(ts: str | Column = "created_dt") -> Column:
    """The calendar date of an event time, with no zone shift for ntz times."""
    return F.to_date(ts if isinstance(ts, Column) else F.col(ts))


def _ts_type(df: DataFrame, ts: str) -> DataType:
    return df.schema[ts].dataType if ts in df.columns else TimestampNTZType()


def within_days(
    df: DataFrame, first: DateLike, last: DateLike, ts: str = "created_dt"
) -> DataFrame:
    """Rows whose event date lies in ``[first, last]``, both included.

    Expressed as ``first 00:00 <= ts < (last + 1) 00:00`` on the raw time,
    which is exact for every timestamp precision and prunes row groups.
    """
    kind = _ts_type(df, ts)
    lo = date_col(first).cast(kind)
    hi = F.date_add(date_col(last), 1).cast(kind)
    return df.where((F.col(ts) >= lo) & (F.col(ts) < hi))


def on_day(df: DataFrame, day: DateLike, ts: str = "created_dt") -> DataFrame:
    """Rows dated exactly ``day``, 00:00:00 through 23:59:59.999999."""
    return within_days(df, day, day, ts)


def through_day(df: DataFrame, day: DateLike, ts: str = "created_dt") -> DataFrame:
    """Rows dated on or before ``day``, with no lower bound."""
    kind = _ts_type(df, ts)
    return df.where(F.col(ts) < F.date_add(date_col(day), 1).cast(kind))


def in_days(
    df: DataFrame, days: Iterable[dt.date | str], ts: str = "created_dt"
) -> DataFrame:
    """Rows dated on any of ``days``; order and repeats do not matter.

    The membership test alone is not pushed to Parquet, so the range of each
    stretch of neighbouring days is: one odd day far from the others does
    not widen the scan.
    """
    wanted = sorted({to_date_value(d) for d in days})
    if not wanted:
        return df.where(F.lit(False))
    stretches = [[wanted[0], wanted[0]]]
    for day in wanted[1:]:
        if day - stretches[-1][1] > dt.timedelta(days=1):
            stretches.append([day, day])
        stretches[-1][1] = day
    kind = df.schema[ts].dataType
    inside = [
        (F.col(ts) >= date_col(first).cast(kind)) & (F.col(ts) < F.date_add(date_col(last), 1).cast(kind))
        for first, last in stretches
    ]
    return df.where(reduce(or_, inside))


# ---- reporting periods -------------------------------------------------


def previous_day(run_date: DateLike) -> Column:
    """The target day ``D = R - 1`` of the daily metrics."""
    return F.date_sub(date_col(run_date), 1)


def trailing_week(run_date: DateLike) -> tuple[Column, Column]:
    """``[R - 7, R - 1]``: seven whole days before the run date."""
    r = date_col(run_date)
    return F.date_sub(r, 7), F.date_sub(r, 1)


def previous_month(run_date: DateLike) -> tuple[Column, Column]:
    """First and last day of the calendar month before the run date's month.

    A January run date gives December of the previous year.
    """
    month_start = F.trunc(date_col(run_date), "month")
    return F.add_months(month_start, -1), F.date_sub(month_start, 1)


def previous_month_value(run_date: dt.date | str) -> tuple[dt.date, dt.date]:
    """The previous calendar month as Python dates, for driver-side bounds."""
    r = to_date_value(run_date)
    end = r.replace(day=1) - dt.timedelta(days=1)
    return end.replace(day=1), end


def trailing_week_value(run_date: dt.date | str) -> tuple[dt.date, dt.date]:
    """The trailing week as Python dates."""
    r = to_date_value(run_date)
    return r - dt.timedelta(days=7), r - dt.timedelta(days=1)


def previous_day_value(run_date: dt.date | str) -> dt.date:
    """The target day as a Python date."""
    return to_date_value(run_date) - dt.timedelta(days=1)


def month_start(day: Column) -> Column:
    """First day of the calendar month of a date Column."""
    return F.trunc(day, "month")
