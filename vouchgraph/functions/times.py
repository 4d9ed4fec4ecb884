"""Timestamp parsing and the month, year and compact text keys used by reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shape of an accepted timestamp text: 'YYYY-MM-DD hh:mm:ss', nothing around it.
TIMESTAMP_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# The project's first day; statistics and per-day averages start here.
PROJECT_START = dt.date(2008, 2, 8)
# First month of the statistics spine.
FIRST_MONTH = "2008-02"
# Reporting instant used when a job is not given one.
DEFAULT_AS_OF = dt.datetime(2027, 1, 1, 0, 0, 0)


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_strict_timestamp(col) -> Column:
    """Parse 'YYYY-MM-DD hh:mm:ss' text into ``timestamp_ntz``, null unless it is a real time.

    The whole text must have the shape (no blanks, zone or trailing text), and
    the fields must form a real calendar date and time of day.
    """
    text = _c(col)

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    made = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2),
                                    part(12, 2), part(15, 2), part(18, 2))
    shaped = text.rlike(TIMESTAMP_TEXT) & (part(18, 2) < 60) & (part(1, 4) >= 1)
    return F.when(shaped, made)


def month_key(col) -> Column:
    """Zero-padded 'yyyy-MM' of a timestamp, the key of the monthly statistics."""
    return F.date_format(_c(col), "yyyy-MM")


def compact_timestamp(col) -> Column:
    """'yyyyMMddHHmmss' text of a timestamp, the directory log's time format."""
    return F.date_format(_c(col), "yyyyMMddHHmmss")


def ts_literal(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal from a datetime or 'yyyy-MM-dd HH:mm:ss' text.

    Built from its fields, so neither the Python process's nor the session's
    time zone can shift it.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.make_timestamp_ntz(F.lit(value.year), F.lit(value.month), F.lit(value.day),
                                F.lit(value.hour), F.lit(value.minute),
                                F.lit(value.second + value.microsecond / 1e6).cast("decimal(16,6)"))


def date_literal(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def as_datetime(value: dt.datetime | dt.date | str | None) -> dt.datetime:
    """Normalise an ``as_of`` parameter to a datetime (default: the reporting instant)."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime(value.year, value.month, value.day)


def as_date(value: dt.date | str | None, default: dt.date = PROJECT_START) -> dt.date:
    if value is None:
        return default
    if isinstance(value, str):
        return dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        return value.date()
    return value
