"""Value rules for columns of the logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country reported for a login with no registration, or a registration
# stored without a country. An empty string is a value and is kept.
UNKNOWN_COUNTRY = "XX"


def fill_unknown_country(country: str | Column = "country_code") -> Column:
    """NULL country becomes ``'XX'``; every other value, ``''`` included, stays."""
    c = country if isinstance(country, Column) else F.col(country)
    return F.coalesce(c, F.lit(UNKNOWN_COUNTRY))
