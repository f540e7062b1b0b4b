"""Date parsing and arithmetic. All parsers return null for unparseable input, regardless of session settings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    last_day,
    lit,
    make_date,
    octet_length,
    trunc,
    when,
)

_BEFORE_YEAR_ZERO = "-0001-12-01"


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts. Return null if the month or day is out of range."""
    is_within_month = (day <= 28) | (
        day <= F.day(last_day(make_date(year, month, lit(1))))
    )
    return when(
        month.between(1, 12) & (day >= 1),
        when(is_within_month, make_date(year, month, day)),
    )


def iso_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_compact_date(text: Column, number: Column) -> Column:
    """Parse an integer string as ``yyyyMMdd``. Return null if it is zero or not eight characters long.

    Out-of-range months and days roll over. Use ``is_exact_compact_date`` to check that the input was a valid date.
    """
    months = (number / 10_000).cast("int") * 12 + (number / 100).cast("int") % 100
    date = date_add(
        add_months(lit(_BEFORE_YEAR_ZERO).cast("date"), months), number % 100 - 1
    )
    return when((number != 0) & (octet_length(text) == 8), date)


def is_exact_compact_date(text: Column, number: Column, date: Column) -> Column:
    """Check whether an eight-character integer string is exactly ``date`` as ``yyyyMMdd``, in year 1 or later."""
    has_eight_digits = (number >= 10_000_000) | text.rlike(r"(?!0000)\d{8}")
    return (
        F.year(date) * 10_000 + F.month(date) * 100 + F.day(date) == number
    ) & has_eight_digits


def null_outside_range(date: Column, min_date: dt.date, max_date: dt.date) -> Column:
    """Return the date if it is between ``min_date`` and ``max_date`` inclusive, otherwise null."""
    return when(date.between(day_literal(min_date), day_literal(max_date)), date)


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def calendar_months_between(end_date: Column, start_date: Column) -> Column:
    """Count calendar months from ``start_date`` to ``end_date``, ignoring the day of the month."""
    return (
        (F.year(end_date) - F.year(start_date)) * 12
        + F.month(end_date)
        - F.month(start_date)
    )


def age_on(birth_date: Column, as_of_date: dt.date) -> Column:
    """Return the age in completed years on ``as_of_date``."""
    is_before_birthday = (
        F.month(birth_date) * 100 + F.day(birth_date)
        > as_of_date.month * 100 + as_of_date.day
    )
    return as_of_date.year - F.year(birth_date) - is_before_birthday.cast("int")


def day_literal(date: dt.date) -> Column:
    return lit(date.isoformat()).cast("date")


def timestamp_literal(timestamp: dt.datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, which is unaffected by time zone settings."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
