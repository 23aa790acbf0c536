"""Exact arithmetic for monetary amounts.

Jobs represent amounts as integer cents, in columns with a ``_cents`` suffix. This keeps sums exact
regardless of partitioning and uses 64-bit arithmetic instead of wide decimals. Amounts are converted
to floating point only for output.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, when

from tillroll.functions import ColumnOrName, as_column
from tillroll.schema import MONEY


def parse_amount(raw: ColumnOrName) -> Column:
    """Cast a raw number to ``MONEY``, returning null if it is NaN, infinite or out of range.

    The number's shortest decimal representation is rounded half away from zero, so 1.005 becomes 1.01.
    """
    return as_column(raw).try_cast(MONEY)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert a stored amount to cents. A double preserves all 12 digits and is cheaper to scale than a decimal."""
    return rint(as_column(amount).cast("double") * 100).cast("long")


def line_cents() -> Column:
    """Return the order line total in cents: quantity times unit price."""
    return col("quantity") * to_cents("unit_price")


def cents_to_amount(cents: ColumnOrName) -> Column:
    """Convert cents to a currency amount."""
    return as_column(cents) / 100


def cents_to_amounts(*names: str) -> list[Column]:
    """Convert each ``<name>_cents`` column to a currency amount aliased as ``<name>``."""
    return [cents_to_amount(f"{name}_cents").alias(name) for name in names]


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, as_column(value))), lit(0))
