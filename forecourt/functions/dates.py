"""Date arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_from_unix_date,
    explode,
    floor,
    last_day,
    lit,
    sequence,
    timestamp_seconds,
    trunc,
    unix_seconds,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def utc_date(instant: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    epoch_hours = floor(unix_seconds(instant) / SECONDS_PER_HOUR)
    return timestamp_seconds(epoch_hours * SECONDS_PER_HOUR)


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def in_month_of(day: Column, today: date) -> Column:
    """Check whether `day` is in the month of `today`, using a range for Parquet data skipping."""
    return day.between(lit(today.replace(day=1)), last_day(lit(today)))


def explode_days(start: date, end: date) -> Column:
    """Generate one row per day from `start` to `end`, inclusive."""
    return explode(sequence(lit(start), lit(end)))


def explode_months(start: date, num_months: int) -> Column:
    """Generate `num_months` rows of month start dates, beginning with the month of `start`."""
    return explode(
        array(*[lit(month_start_after(start, i)) for i in range(num_months)])
    )


def month_start_after(day: date, num_months: int) -> date:
    """Return the first day of the month that is `num_months` months after `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + num_months, 12)
    return date(year, month + 1, 1)


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


def end_of_day(day: date) -> datetime:
    """Return the last second of `day`, used as the load timestamp to keep reruns deterministic."""
    return datetime.combine(day, time(23, 59, 59), UTC)
