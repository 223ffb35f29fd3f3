"""Projections: event fields, period stamps, null-typed column removal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NullType

from playerpulse.functions.dates import DateLike, date_col, event_date

LOGIN_FIELDS = ("id", "item_id", "env_code", "game_id", "os_code", "uid")


def project_event_fields(logins: DataFrame, ts: str = "created_dt") -> DataFrame:
    """The log's fields with the event time replaced by its calendar date."""
    keep = [c for c in logins.columns if c != ts]
    return logins.select(*keep, event_date(ts).alias(ts))


def stamp_period_bounds(
    df: DataFrame,
    first: DateLike,
    last: DateLike,
    names: tuple[str, str] = ("login_start_date", "login_end_date"),
) -> DataFrame:
    """Add the requested period bounds as constant columns.

    They are the bounds asked for, not the observed min and max dates.
    """
    return df.withColumns({names[0]: date_col(first), names[1]: date_col(last)})


def drop_null_fields(df: DataFrame) -> DataFrame:
    """Drop columns of null type; typed columns stay even when all values are null.

    Decided by the schema alone, so the output columns never depend on data.
    """
    null_typed = [f.name for f in df.schema.fields if isinstance(f.dataType, NullType)]
    return df.drop(*null_typed) if null_typed else df


def with_null_field(df: DataFrame, name: str) -> DataFrame:
    """Add a column of null type (an untyped ``NULL``), as loose writers produce."""
    return df.withColumn(name, F.lit(None))
