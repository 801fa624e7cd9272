"""Exact monetary arithmetic. Results are rounded once, to two decimal places, half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

_CENT = Decimal("0.01")


def line_revenue(price: Column, units: Column, discount_pct: Column) -> Column:
    """Return a sale's revenue net of its percentage discount, or null if the discount is null."""
    # Computing in cents keeps the product within 38 digits of precision, so Spark doesn't round implicitly.
    cents = F.round(price * units * (100 - discount_pct))
    return (cents * _CENT).cast("decimal(26,2)")


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient rounded to two decimal places, or null if the denominator isn't positive.

    Decimal division would round to six places first, which can cause double rounding, so the
    quotient is computed in integer hundredths.
    """
    dividend = numerator.cast("decimal(34,4)")
    divisor = denominator.cast("decimal(34,4)")
    scaled_dividend = F.abs(dividend) * 200 + divisor
    scaled_divisor = divisor * 2
    hundredths = (
        (scaled_dividend - scaled_dividend % scaled_divisor) / scaled_divisor
    ).cast("decimal(32,0)")
    return when(divisor > 0, hundredths * when(dividend < 0, -_CENT).otherwise(_CENT))


def rounded_mean(column: str) -> Column:
    """Return an aggregate expression for the mean of the non-null values, rounded to two decimal places."""
    return rounded_ratio(F.sum(column), count(column))


def rounded_percent(part: Column, total: Column) -> Column:
    """Return `100 * part / total` rounded to two decimal places, or null if `total` isn't positive."""
    return rounded_ratio(part.cast("decimal(32,4)") * 100, total)
