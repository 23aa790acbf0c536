"""Ratios of integers, such as counts and cents. Division by zero returns null instead of raising an error.

Values are rounded half away from zero using integer arithmetic, because floating-point error would round
some exact ties in the wrong direction.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    greatest,
    lit,
    log1p,
    nullifzero,
    try_divide,
)

from tillroll.functions import ColumnOrName, as_column


def to_wide_decimal(value: ColumnOrName) -> Column:
    """Cast an integer to ``decimal(38,0)`` to avoid 64-bit overflow in multiplication."""
    return as_column(value).cast("decimal(38,0)")


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` without rounding. Adding zero normalizes -0.0 to 0.0."""
    return (
        try_divide(
            as_column(numerator).cast("double"), as_column(denominator).cast("double")
        )
        + 0.0
    )


def rounded_quotient(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return ``dividend / divisor`` rounded to the nearest integer."""
    doubled_quotient = call_function(
        "div", to_wide_decimal(dividend) * 2, nullifzero(to_wide_decimal(divisor))
    )
    return doubled_quotient - call_function("div", doubled_quotient, lit(2))


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int
) -> Column:
    """Return ``numerator / denominator`` rounded to ``digits`` decimal places."""
    return (
        rounded_quotient(to_wide_decimal(numerator) * 10**digits, denominator)
        / 10**digits
    )


def mean_amount(total_cents: ColumnOrName, count: ColumnOrName) -> Column:
    """Return ``total_cents / count`` as a currency amount rounded to the nearest cent."""
    return rounded_quotient(total_cents, count) / 100


def percent_of(value: ColumnOrName, total: ColumnOrName, digits: int = 1) -> Column:
    """Return ``value`` as a percentage of ``total``."""
    return rounded_ratio(to_wide_decimal(value) * 100, total, digits)


def percent_change(
    current: ColumnOrName, previous: ColumnOrName, digits: int = 1
) -> Column:
    """Return the percentage change from ``previous`` to ``current``."""
    return percent_of(as_column(current) - as_column(previous), previous, digits)


def log_scale(value: ColumnOrName) -> Column:
    """Return ``ln(1 + value)``, clamping negative inputs to 0."""
    return log1p(greatest(as_column(value), lit(0)))
