"""Date keys and month arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockstrata.settings import CALENDAR_END, CALENDAR_START

_SECONDS_PER_DAY = 86_400
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def date_key(date_col: Column | str) -> Column:
    """Convert a date column to a yyyyMMdd integer key."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def date_to_key(value: date) -> int:
    """Convert a Python date to a yyyyMMdd integer key."""
    return value.year * 10_000 + value.month * 100 + value.day


def _extract_year_and_month(key: str) -> tuple[Column, Column]:
    year_month = (F.col(key) / 100).cast("int")
    return (year_month / 100).cast("int"), year_month % 100


def key_to_date(key: str) -> Column:
    """Convert a date key column to a date."""
    return F.make_date(*_extract_year_and_month(key), F.col(key) % 100)


def key_to_month_start(key: str) -> Column:
    """Convert a date key column to the first day of its month."""
    return F.make_date(*_extract_year_and_month(key), F.lit(1))


def months_between_keys(end: str, start: str) -> Column:
    """Return the number of calendar months between two date key columns (``end`` - ``start``)."""
    (end_year, end_month), (start_year, start_month) = map(
        _extract_year_and_month, (end, start)
    )
    return (end_year - start_year) * 12 + end_month - start_month


def calendar_attributes(date_col: Column) -> dict[str, Column]:
    """Return the date dimension attributes for a date column."""
    return {
        "calendar_date": date_col,
        "year": F.year(date_col),
        "month_number": F.month(date_col),
        "month_name": F.date_format(date_col, "MMMM"),
        "quarter": F.quarter(date_col),
        "day_of_month": F.dayofmonth(date_col),
        "week_of_year": F.weekofyear(date_col),
        "is_month_end": date_col == F.last_day(date_col),
    }


def key_in_calendar(key: str) -> Column:
    """Check whether a date key is within the calendar range. Supports partition pruning."""
    return F.col(key).between(date_to_key(CALENDAR_START), date_to_key(CALENDAR_END))


def in_calendar(date_col: str, end_date: date = CALENDAR_END) -> Column:
    """Check whether a date is between the calendar start and ``end_date``, inclusive."""
    return F.col(date_col).between(date_literal(CALENDAR_START), date_literal(end_date))


def in_last_months(date_col: str, months: int, end_date: date) -> Column:
    """Check whether a date is in the ``months`` calendar months ending with that of ``end_date``."""
    end = date_literal(end_date)
    return F.col(date_col).between(
        F.add_months(F.trunc(end, "month"), 1 - months), F.last_day(end)
    )


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)


def fiscal_month_start(year: str, period: str) -> Column:
    """Return the first day of a fiscal period's month, or null for special periods."""
    is_valid_month = F.col(year).between(1000, 9999) & F.col(period).between(1, 12)
    return F.when(is_valid_month, F.make_date(F.col(year), F.col(period), F.lit(1)))


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def date_literal(value: date) -> Column:
    """Convert a Python date to a literal date column."""
    return F.lit(value.isoformat()).cast("date")


def to_epoch_micros(timestamp: datetime) -> int:
    """Convert a datetime to epoch microseconds, treating naive datetimes as UTC."""
    aware = timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    return (aware - _EPOCH) // timedelta(microseconds=1)


def from_epoch_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a Python datetime to a literal timestamp column."""
    return F.timestamp_micros(F.lit(to_epoch_micros(timestamp)))
