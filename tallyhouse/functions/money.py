"""Exact decimal arithmetic for amounts and exchange rates.

Spark silently reduces the scale when a decimal result would exceed 38 digits of precision. The types here are narrow
enough that products, sums and differences keep all eight decimal places, so totals do not depend on row order.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(23,8)"
RATE = "decimal(14,8)"
SUBTOTAL = "decimal(35,8)"
TOTAL = "decimal(38,8)"


def or_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0))


def subtotal(amount: Column | str) -> Column:
    """Compute an intermediate sum, defaulting to 0, with enough spare precision for further exact addition."""
    return or_zero(F.sum(amount)).cast(SUBTOTAL)


def total(amount: Column | str) -> Column:
    """Compute a final sum, defaulting to 0 if there are no values."""
    return or_zero(F.sum(amount)).cast(TOTAL)


def rate_or_par(rate: Column | str) -> Column:
    """Return the exchange rate, defaulting to 1 for an unquoted currency such as the ruble itself."""
    return F.coalesce(rate, F.lit(1)).cast(RATE)


def to_rubles(amount: str, rate: str, result_type: str = MONEY) -> Column:
    """Convert an amount to rubles, rounding the exact product once, half away from zero. A null rate counts as 1."""
    decimal_amount = F.col(amount).cast(MONEY)
    return F.when(F.isnull(rate), decimal_amount.cast(result_type)).otherwise(
        (decimal_amount * F.col(rate).cast(RATE)).cast(result_type)
    )


def in_thousands(amount: Column) -> Column:
    return (amount.cast(MONEY) * F.lit(Decimal("0.001"))).cast(MONEY)
