"""Day arithmetic on ``yyyyMMdd`` strings (strict format, UTC)."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FORMAT = "yyyyMMdd"


def to_day(c) -> Column:
    """``yyyyMMdd`` string column to a date (strict: a malformed day fails under ANSI mode)."""
    return F.to_date(F.col(c) if isinstance(c, str) else c, DAY_FORMAT)


def day_string(c) -> Column:
    return F.date_format(c, DAY_FORMAT)


def check_day(day: str) -> date:
    """Parse a day given by a caller, rejecting anything but ``yyyyMMdd``."""
    if len(day) != 8 or not day.isdigit():
        raise ValueError(f"day {day!r} is not yyyyMMdd")
    return datetime.strptime(day, "%Y%m%d").date()


def days_between(start: str, end: str) -> list[str]:
    """Every day of an inclusive range given by the caller; a reversed range is an error."""
    a, b = check_day(start), check_day(end)
    if a > b:
        raise ValueError(f"reversed day range {start} > {end}")
    return [(a + timedelta(days=i)).strftime("%Y%m%d") for i in range((b - a).days + 1)]


def day_array(start: str, end: str) -> Column:
    """The calendar of an inclusive range as a literal array of day strings.

    Its size is the length of the range, fixed by the caller and independent
    of the data, so exploding it against keys never needs a join.
    """
    return F.array(*[F.lit(d) for d in days_between(start, end)])


def previous_day(c) -> Column:
    return day_string(F.date_sub(to_day(c), 1))


def next_day(c) -> Column:
    return day_string(F.date_add(to_day(c), 1))


def epoch_day(seconds) -> Column:
    """UTC calendar day (``yyyyMMdd``) of seconds since 1970-01-01."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_format(F.date_from_unix_date(F.floor(s / 86400).cast("int")), DAY_FORMAT)
