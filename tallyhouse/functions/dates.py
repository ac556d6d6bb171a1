"""Date arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.money import ratio

DAYS_PER_YEAR = Decimal("365.25")


def date_of_key(key: Column) -> Column:
    """Convert an integer yyyyMMdd date key to a date."""
    return F.make_date(F.floor(key / 10000), F.floor(key / 100) % 100, key % 100)


def month_number(date_col: Column) -> Column:
    """Return the months since year 0, as an integer index for grouping and month arithmetic."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def format_month(month_index: Column) -> Column:
    """Format a :func:`month_number` as yyyy-MM."""
    first_day = F.make_date(
        F.floor(month_index / 12), F.pmod(month_index, 12) + 1, F.lit(1)
    )
    return F.date_format(first_day, "yyyy-MM")


def years_until(start_date: Column, as_of: date) -> Column:
    """Return the years from ``start_date`` to ``as_of``, rounded to 2 decimal places.

    The result is negative if ``start_date`` is after ``as_of``.
    """
    return ratio(
        F.datediff(F.lit(as_of), start_date).cast("bigint"), F.lit(DAYS_PER_YEAR), 2
    )
