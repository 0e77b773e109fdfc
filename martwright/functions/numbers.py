"""Exact monetary arithmetic and floating-point checks."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(38,2)"


def money_sum(amount: Column | str) -> Column:
    """Sum amounts with two decimal places exactly, using enough precision to avoid overflow."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.sum(amount.cast("decimal(28,2)"))


def money_or_zero(total: Column | str) -> Column:
    """Coalesce a null monetary total to 0.00."""
    return F.coalesce(total, F.lit(0).cast(MONEY_TOTAL_TYPE))


def money_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide to two decimal places, rounding half away from zero; null if the denominator is 0.

    Spark's decimal division and ``avg`` may keep as few as six decimal places. Double rounding
    would turn 0.0049996 into 0.01, so the quotient is computed in whole cents using the remainder.
    """
    dividend = numerator.cast("decimal(30,2)")
    divisor = denominator.cast("decimal(30,2)")
    adjusted_dividend = F.abs(dividend) * 200 + F.abs(divisor)
    scaled_divisor = F.when(divisor != 0, F.abs(divisor) * 2)
    magnitude = (
        (adjusted_dividend - adjusted_dividend % scaled_divisor) / scaled_divisor / 100
    ).cast(MONEY_TOTAL_TYPE)
    return F.when((dividend < 0) != (divisor < 0), -magnitude).otherwise(magnitude)


def effective_price(amount: Column, discount_percent: Column) -> Column:
    """Apply a percentage discount and round half up to whole currency units."""
    hundredths = amount.cast("decimal(19,0)") * (
        100 - discount_percent.cast("decimal(3,0)")
    )
    return F.round(hundredths / 100).cast("bigint")


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Null input returns null."""
    # Spark orders NaN above infinity.
    return (value > -math.inf) & (value < math.inf)
