"""Column expressions shared by the metrics."""

from playerpulse.functions.columns import UNKNOWN_COUNTRY, fill_unknown_country
from playerpulse.functions.dates import (
    date_col,
    event_date,
    in_days,
    on_day,
    previous_day,
    previous_month,
    through_day,
    to_date_value,
    trailing_week,
    within_days,
)

__all__ = [
    "UNKNOWN_COUNTRY",
    "date_col",
    "event_date",
    "fill_unknown_country",
    "in_days",
    "on_day",
    "previous_day",
    "previous_month",
    "through_day",
    "to_date_value",
    "trailing_week",
    "within_days",
]
