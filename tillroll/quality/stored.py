"""Data quality checks for the stored tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    datediff,
    explode,
    lit,
    map_from_arrays,
    try_element_at,
    when,
    zeroifnull,
)

from tillroll.functions.text import normalize_ascii
from tillroll.operators.groups import union_all
from tillroll.operators.joins import join_parent
from tillroll.schema import (
    COMPLETED,
    FOREIGN_KEYS,
    CATEGORICAL_COLUMNS,
    RETURN_PERIOD_DAYS,
    TABLES,
    Table,
)
from tillroll.sources.shop import Source, open_shop


def table_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows of each of the five stored tables."""
    shop = open_shop(spark, source)
    return union_all(
        shop.stored(table).select(
            lit(table.name).alias("table_name"), count("*").alias("row_count")
        )
        for table in TABLES
    )


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count the orphaned rows and the distinct missing parent keys for each foreign key.

    Rows are counted per key before the join, so a hot key is looked up only once.
    """
    shop = open_shop(spark, source)
    return union_all(
        shop.stored(child)
        .groupBy(parent.key)
        .count()
        .join(shop.stored(parent), parent.key, "left_anti")
        .select(
            lit(child.stored_name).alias("table_name"),
            lit(parent.key).alias("column_name"),
            zeroifnull(F.sum("count")).alias("violations"),
            count("*").alias("missing_keys"),
        )
        for child, parent in FOREIGN_KEYS
    )


def check_value_domains(spark: SparkSession, source: Source) -> DataFrame:
    """List the stored labels that are not among their column's allowed values, with a suggested correction.

    ``suggestion`` is the allowed value that differs only in leading or trailing spaces and ASCII case, if any.
    """
    shop = open_shop(spark, source)
    invalid_df = union_all(
        _find_invalid_labels(shop.stored(table), table, domains)
        for table, domains in CATEGORICAL_COLUMNS.items()
    )
    return (
        invalid_df.groupBy("table_name", "column_name", "label", "suggestion")
        .agg(count("*").alias("row_count"))
        .select("table_name", "column_name", "label", "row_count", "suggestion")
    )


def _find_invalid_labels(
    df: DataFrame, table: Table, domains: Mapping[str, Sequence[str]]
) -> DataFrame:
    return union_all(
        df.filter(~col(name).isin(*labels)).select(
            lit(table.stored_name).alias("table_name"),
            lit(name).alias("column_name"),
            col(name).alias("label"),
            match_canonical_label(name, labels).alias("suggestion"),
        )
        for name, labels in domains.items()
    )


def match_canonical_label(column: str, labels: Sequence[str]) -> Column:
    """Return the entry in ``labels`` that matches ``column``, ignoring surrounding spaces and ASCII case, or null."""
    label_lookup = map_from_arrays(
        lit([label.lower() for label in labels]), lit(list(labels))
    )
    return try_element_at(label_lookup, normalize_ascii(column))


def check_order_consistency(spark: SparkSession, source: Source) -> DataFrame:
    """List the orders that violate the data model's rules on lines, dates and returns.

    Returns one row per order and violated rule. A comparison with a missing date or customer is not a violation.
    """
    shop = open_shop(spark, source)
    lines = shop.order_items.groupBy("order_id").agg(
        bool_or((col("quantity") < 1) | (col("unit_price") < 0)).alias("has_bad_line")
    )
    returns = shop.returns.groupBy("order_id").agg(
        count("*").alias("return_count"),
        F.min("return_date").alias("first_return"),
        F.max("return_date").alias("last_return"),
    )
    violation_conditions = {
        "no_lines": col("has_bad_line").isNull(),
        "bad_line": col("has_bad_line"),
        "no_date": col("order_date").isNull(),
        "before_signup": col("order_date") < col("signup_date"),
        "several_returns": col("return_count") > 1,
        "return_not_completed": (col("return_count") > 0)
        & (col("status") != COMPLETED),
        "return_before_order": col("first_return") < col("order_date"),
        "late_return": datediff("last_return", "order_date") > RETURN_PERIOD_DAYS,
    }
    violated_rules = array(
        *(when(condition, rule) for rule, condition in violation_conditions.items())
    )
    return (
        join_parent(shop.orders, shop.customers, "customer_id", "left")
        .join(lines, "order_id", "left")
        .join(returns, "order_id", "left")
        .select("order_id", explode(violated_rules).alias("rule"), "customer_id")
        .filter(col("rule").isNotNull())
    )
