"""Calendar fields for timezone-naive timestamps.

Timestamps are never converted to instants, so results do not depend on the session time zone,
daylight-saving gaps or locale.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    extract,
    floor,
    get,
    hour,
    lit,
    minute,
    month,
    second,
    to_date,
    weekday,
    weekofyear,
    when,
)

from panelspark.functions.columns import ColumnOrName, as_column

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def datetime_fields(timestamp: ColumnOrName) -> dict[str, Column]:
    """Extract the month, day of month, hour, minute and whole second."""
    timestamp = as_column(timestamp)
    return {
        "month": month(timestamp),
        "day": dayofmonth(timestamp),
        "hour": hour(timestamp),
        "minute": minute(timestamp),
        "second": second(timestamp),
    }


def day_of_week(timestamp: ColumnOrName) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(as_column(timestamp)) + 1


def day_name(day: ColumnOrName) -> Column:
    """Return the English name for a :func:`day_of_week` number."""
    return get(lit(list(DAY_NAMES)), as_column(day) - 1)


def time_of_day(timestamp: ColumnOrName) -> Column:
    """Return the six-hour bucket: 1 morning (from 06:00), 2 afternoon, 3 evening, 4 night."""
    bucket = (hour(as_column(timestamp)) / 6).cast("int")
    return when(bucket == 0, 4).otherwise(bucket)


def is_weekend(timestamp: ColumnOrName) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (weekday(as_column(timestamp)) >= 5).cast("int")


def cyclical_time_fields(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return the day-of-week, time-of-day and weekend features of a timestamp."""
    return {
        "day_of_week": day_of_week(timestamp),
        "time_of_day": time_of_day(timestamp),
        "is_weekend": is_weekend(timestamp),
    }


def iso_week_fields(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return the ISO 8601 week number and week-based year (the year of the week's Thursday)."""
    date = to_date(as_column(timestamp))
    return {"iso_year": extract(lit("YEAROFWEEK"), date), "iso_week": weekofyear(date)}


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, rounded down."""
    elapsed = (as_column(end) - as_column(start)).cast("interval second")
    return floor(elapsed.cast("decimal(24, 6)")).cast("long")


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the full 24-hour periods elapsed, which can be one less than the date difference."""
    return extract(lit("DAY"), as_column(end) - as_column(start))
