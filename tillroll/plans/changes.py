"""Validation and deduplication of staged changes.

A *change* is identified by its ``change_id`` and may be delivered more than once. It is valid if no column is
null, its date is a valid date in exactly ``YYYY-MM-DD`` format and its amounts fit the money type. Categorical values
and foreign keys are not checked. The *latest* change has the greatest ``changed_at``, then the greatest ``change_id``.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when

from tillroll.functions.dates import iso_date
from tillroll.functions.money import parse_amount
from tillroll.operators.groups import latest_per_key
from tillroll.schema import DATE, MONEY, CHANGE_ORDER_COLUMNS, Table


class Conversion(NamedTuple):
    """The parser for a declared type and the error code to report when parsing fails."""

    parse: Callable[[str], Column]
    fault: str


CONVERSIONS = {
    DATE: Conversion(iso_date, "bad_date"),
    MONEY: Conversion(parse_amount, "bad_amount"),
}


def convert_column(table: Table, name: str) -> Column:
    """Convert a raw column to its declared type, returning null where conversion fails."""
    conversion = CONVERSIONS.get(table.types[name])
    return conversion.parse(name) if conversion else col(name)


def fails_conversion(table: Table, name: str) -> Column:
    return col(name).isNotNull() & convert_column(table, name).isNull()


def validation_errors(table: Table) -> Column:
    """All that is wrong with a raw row, as in ``order_date: bad_date; status: missing_value``; empty if valid."""
    errors = []
    for name, data_type in table.types.items():
        errors.append(when(col(name).isNull(), f"{name}: missing_value"))
        if data_type in CONVERSIONS:
            errors.append(
                when(
                    fails_conversion(table, name),
                    f"{name}: {CONVERSIONS[data_type].fault}",
                )
            )
    return concat_ws("; ", *errors)


def conform_to_schema(staged: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns converted to their declared types, followed by ``changed_at`` and ``change_id``."""
    return staged.select(
        *(convert_column(table, name).alias(name) for name in table.columns),
        *CHANGE_ORDER_COLUMNS,
    )


def valid_changes(staged: DataFrame, table: Table) -> DataFrame:
    """Return the valid rows, conformed to the schema. Duplicate deliveries are not removed."""
    return conform_to_schema(staged, table).dropna()


def latest_changes(staged: DataFrame, table: Table) -> DataFrame:
    """Return the latest valid change for each key, conformed to the schema."""
    return latest_per_key(
        valid_changes(staged, table), [table.key], CHANGE_ORDER_COLUMNS
    )


def filter_newer_changes(
    changes: DataFrame, applied: DataFrame | None, key: str
) -> DataFrame:
    """Keep the ``changes`` that are newer than their key's ``applied`` change, or whose key has none."""
    if applied is None:
        return changes
    return (
        changes.join(
            applied.select(key, struct(*CHANGE_ORDER_COLUMNS).alias("applied")),
            key,
            "left",
        )
        .filter(
            col("applied.change_id").isNull()
            | (struct(*CHANGE_ORDER_COLUMNS) > col("applied"))
        )
        .drop("applied")
    )


def rejected_changes(staged: DataFrame, table: Table) -> DataFrame:
    """Return the deduplicated invalid changes in raw form, with their validation errors in ``faults``."""
    return (
        staged.withColumn("faults", validation_errors(table))
        .filter(col("faults") != "")
        .distinct()
    )
