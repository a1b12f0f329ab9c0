"""Date and time expressions, all independent of the session time zone."""

import re
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    date_add,
    date_from_unix_date,
    datediff,
    floor,
    least,
    lit,
    timestamp_seconds,
    trunc,
    unix_seconds,
    weekday,
    when,
)

_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_REFERENCE_MONDAY = date(1970, 1, 5)
_HOUR_SECONDS = 3600
_DAY_SECONDS = 24 * _HOUR_SECONDS


def as_date(day: date | str) -> date:
    """Convert a date, datetime or `YYYY-MM-DD` string to a date. Raise `ValueError` for any other format."""
    if isinstance(day, datetime):
        return day.date()
    if isinstance(day, date):
        return day
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", day):
        raise ValueError(f"expected a date written YYYY-MM-DD, got {day!r}")
    return date.fromisoformat(day)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _DAY_SECONDS).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / _HOUR_SECONDS) * _HOUR_SECONDS
    )


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def weekdays_between(start_date: Column, end_date: Column) -> Column:
    """Count the weekdays (Monday to Friday) strictly between two dates, without generating a date sequence."""

    def count_weekdays_before(day: Column) -> Column:
        return 5 * floor(datediff(day, lit(_REFERENCE_MONDAY)) / 7) + least(
            weekday(day), lit(5)
        )

    return (
        count_weekdays_before(end_date) - count_weekdays_before(date_add(start_date, 1))
    ).cast("int")


def parse_maturity_date(column: str = "maturity") -> Column:
    """Parse a valid date formatted exactly like `Jan 05, 2030` or `2030-01-05`; return null otherwise."""
    text = col(column)
    month = array_position(lit(list(_MONTHS)), text.substr(1, 3))
    iso_text = when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text).when(
        text.rlike(r"\A[A-Z][a-z]{2} \d\d, (?!0000)\d{4}\z"),
        concat_ws("-", text.substr(9, 4), month.cast("string"), text.substr(5, 2)),
    )
    return iso_text.try_cast("date")
