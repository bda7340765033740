"""Calendar expressions used by the panel, the features and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The retailer's closed weekday, numbered Monday = 0.
CLOSED_WEEKDAY = 5


def _c(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def weekday(date: str | Column = "date") -> Column:
    """Weekday numbered Monday = 0 to Sunday = 6."""
    return F.weekday(_c(date))


def weekday_name(date: str | Column = "date") -> Column:
    """Full English weekday name, 'Monday' to 'Sunday'."""
    return F.date_format(_c(date), "EEEE")


def week_start(date: str | Column = "date") -> Column:
    """The Monday on or before the date."""
    return F.trunc(_c(date), "week")


def month_start(date: str | Column = "date") -> Column:
    return F.trunc(_c(date), "month")


def day_number(date: str | Column = "date") -> Column:
    """Days since 1970-01-01; a numeric key for day-exact range frames."""
    return F.unix_date(_c(date))
