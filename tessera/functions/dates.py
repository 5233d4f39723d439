"""Date parsing and calendar helpers as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import col_of

# Weekday labels in calendar order, Monday first.
WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]

_SLASH = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_slash_date(c: str | Column) -> Column:
    """Read ``yyyy/M/d`` text (one- or two-digit month and day).

    Anything else, or a day that is not on the calendar, gives null rather
    than an error.
    """
    s = col_of(c)
    return F.when(s.rlike(_SLASH), F.try_to_date(s, "yyyy/M/d"))


def parse_order_date(c: str | Column) -> Column:
    """Read ``yyyy/M/d`` or ``yyyy-MM-dd`` text; null when unreadable."""
    s = col_of(c)
    return (F.when(s.rlike(_SLASH), F.try_to_date(s, "yyyy/M/d"))
             .when(s.rlike(_ISO), F.try_to_date(s, "yyyy-MM-dd")))


def weekday_label(c: str | Column) -> Column:
    """Calendar weekday of a date as 'mon' .. 'sun'."""
    # dayofweek is 1 for Sunday through 7 for Saturday.
    idx = (F.dayofweek(col_of(c)) + 5) % 7
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), idx + 1)


def month_start(c: str | Column) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(F.to_date(col_of(c)), "month")
