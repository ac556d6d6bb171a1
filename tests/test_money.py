"""Test that monetary arithmetic is exact and rounds half away from zero."""

import math
import random
from decimal import Decimal
from fractions import Fraction
from functools import partial

import pytest

from tallyhouse.functions import money


def rounded_quotient(dividend, divisor, places):
    scaled_quotient = Fraction(dividend) / Fraction(divisor) * 10**places
    magnitude = math.floor(abs(scaled_quotient) + Fraction(1, 2))
    return Decimal(magnitude if scaled_quotient >= 0 else -magnitude).scaleb(-places)


def evaluate(spark, function, rows, schema="a decimal(18,2), b decimal(18,2)"):
    rows = [
        tuple(None if value is None else Decimal(value) for value in row)
        for row in rows
    ]
    df = spark.createDataFrame(rows, schema)
    return [value for (value,) in df.select(function(df.a, df.b)).collect()]


def random_amounts(seed, max_digits, places):
    rng = random.Random(seed)
    magnitudes = (rng.randint(1, 10 ** rng.randint(1, max_digits)) for _ in range(2000))
    return [
        Decimal(magnitude * rng.choice([1, 1, -1])).scaleb(-places)
        for magnitude in magnitudes
    ]


def test_currency_conversion_rounds_exact_quotient(spark):
    rows = [
        ("23", "40"),
        ("-23", "40"),
        ("41", "40"),
        ("0.01", "2"),
        ("9999999999999999.99", "3"),
    ]
    rows += zip(random_amounts(1, 11, 2), map(abs, random_amounts(2, 10, 6)))
    converted = evaluate(spark, money.to_usd, rows, "a decimal(18,2), b decimal(18,6)")
    assert converted == [rounded_quotient(amount, rate, 2) for amount, rate in rows]


@pytest.mark.parametrize("width", [18, 38])
def test_ratio_is_rounded_only_once(spark, width):
    rows = [
        ("12344.99", "100000"),
        ("12345", "100000"),
        ("-12345", "100000"),
        ("1", "-20000"),
    ]
    rows += zip(random_amounts(3, 13, 2), random_amounts(4, 13, 2))
    schema = f"a decimal({width},2), b decimal({width},2)"
    ratios = evaluate(spark, partial(money.ratio, places=4), rows, schema)
    assert ratios == [
        rounded_quotient(dividend, divisor, 4) for dividend, divisor in rows
    ]


def test_zero_and_null_operands(spark):
    rows = [("1", "0"), ("1", None), (None, "0"), (None, "2")]
    assert evaluate(spark, partial(money.ratio, places=2), rows) == [None] * 4
    assert evaluate(spark, money.growth, rows) == [None] * 4
    assert evaluate(spark, money.fraction, rows) == [None] * 4
    assert evaluate(spark, partial(money.ratio_or_zero, places=2), rows) == [
        0,
        0,
        0,
        None,
    ]


def test_totals_are_exact_beyond_64_bits(spark):
    amounts = [Decimal("9999999999999999.99")] * 50 + random_amounts(5, 17, 2)

    def sum_amounts(amount, _):
        return money.sum_cents(money.to_cents(amount))

    assert evaluate(spark, sum_amounts, [(amount, None) for amount in amounts]) == [
        sum(amounts)
    ]
    assert evaluate(spark, sum_amounts, [(None, None)]) == [None]
