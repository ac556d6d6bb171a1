"""Exact arithmetic on monetary amounts.

Amounts stay decimals until the final output, so totals do not depend on how Spark partitions the
rows and a half cent always rounds away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# MONEY is the type of booked and stored amounts. TOTAL fits any converted amount or cost.
MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"

_LOW_BITS = 18


def to_usd(amount: Column, rate: Column) -> Column:
    """Convert ``amount`` to USD at ``rate`` local units per USD, rounded to the cent.

    Return null if the rate is null.
    """
    return (amount / rate).cast(TOTAL)


def to_cents(amount: Column) -> Column:
    """Convert a ``MONEY`` amount to integer cents."""
    return (amount * 100).cast("bigint")


def sum_cents(cents: Column) -> Column:
    """Sum integer ``cents`` exactly and return the total as a decimal amount.

    Spark sums high-precision decimals much more slowly than integers. The high and low bits are
    summed separately, so 64-bit integers can handle trillions of rows without overflow.
    """
    high_sum = F.sum(F.shiftright(cents, _LOW_BITS)).cast("decimal(19,0)")
    low_sum = F.sum(cents.bitwiseAND(2**_LOW_BITS - 1))
    return ((high_sum * 2**_LOW_BITS + low_sum) * Decimal("0.01")).cast(TOTAL)


def sum_stored(amount: Column) -> Column:
    """Sum amounts as exact decimals, even if they were stored as doubles."""
    return F.sum(amount.cast(TOTAL))


def ratio(dividend: Column, divisor: Column, places: int) -> Column:
    """Divide and round to ``places`` decimals. Return null for a zero divisor or null operand."""
    return _divide_and_round(dividend, divisor, places)


def ratio_or_zero(dividend: Column, divisor: Column, places: int) -> Column:
    """Like :func:`ratio`, but return 0 if the divisor is 0 or null."""
    return _divide_and_round(dividend, divisor, places).otherwise(0)


def growth(current: Column, prior: Column) -> Column:
    """Return the growth rate from ``prior`` to 4 decimal places, or null if ``prior`` is 0."""
    return ratio(current - prior, prior, 4)


def fraction(dividend: Column, divisor: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the divisor is 0."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def _divide_and_round(dividend: Column, divisor: Column, places: int) -> Column:
    # Spark rounds the quotient of two high-precision decimals to 6 places, and rounding again can
    # turn 0.1234499 into 0.1235. Truncating after one extra digit avoids this double rounding.
    scale = places + 1
    truncated = F.call_function("div", dividend * 10**scale, divisor)
    return F.when(divisor != 0, F.round(truncated * Decimal(1).scaleb(-scale), places))
