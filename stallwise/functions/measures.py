"""Money and quantity expressions. Sums use decimals so they don't depend on row order."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

MONEY_TYPE = "decimal(38,6)"
CENTS_TYPE = "decimal(38,2)"
ITEMS_TYPE = "decimal(38,2)"
ORDERS_TYPE = "decimal(38,4)"
INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_reporting_currency(amount: Column | str) -> Column:
    """Convert an order line amount to the reporting currency."""
    return as_column(amount) * col("exchange_rate")


def or_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(add, columns)


def total(value: Column | str, data_type: str | None = None) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    summed = or_zero(F.sum(value))
    return summed.cast(data_type) if data_type else summed


def sum_in_reporting_currency(amount: Column | str) -> Column:
    return total(to_reporting_currency(amount), MONEY_TYPE)


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles, returning null when the divisor is zero."""
    return try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def from_minor_units(price: Column | str) -> Column:
    """Convert a price in minor units (hundredths) to an amount with two decimal places."""
    return (as_column(price).cast("decimal(35,0)") * lit(Decimal("0.01"))).cast(
        CENTS_TYPE
    )


def to_scaled_integer(amount: Column | str, scale: int) -> Column:
    """Convert a decimal with at most ``scale`` places to an integer: 12.34 is 1234 at scale 2.

    Spark rounds products and quotients of high-precision decimals to six places, whereas integers
    stay exact.
    """
    return (as_column(amount) * lit(10**scale)).cast(INTEGER_DECIMAL_TYPE)


def divide_truncated(dividend: Column, divisor: Column) -> Column:
    """Divide two integer-valued decimals, truncating toward zero.

    Spark's ``div`` returns a long and silently overflows on larger results.
    """
    return ((dividend - dividend % divisor) / divisor).cast(INTEGER_DECIMAL_TYPE)


def divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide an integer-valued decimal by a positive one, rounding half away from zero."""
    magnitude = divide_truncated(F.abs(dividend) * 2 + divisor, divisor * 2)
    return when(dividend < 0, -magnitude).otherwise(magnitude)


def is_ratio_below(
    dividend: Column | str, divisor: Column | str, threshold: Column | Decimal
) -> Column:
    """Check ``dividend / divisor < threshold`` without dividing. Null when ``divisor`` is zero."""
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    limit = divisor * lit(threshold)
    return when(divisor > 0, dividend < limit).when(divisor < 0, dividend > limit)
