"""Exact cumulative distributions for computing order statistics on groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillroll.operators.windows import GroupSum, RunningSum, sliced_window


def cumulative_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct value, with its count, cumulative count and group total.

    ``equal`` counts the rows with that value, ``at_most`` the rows with that value or a smaller one, and
    ``total`` all rows in the group. Only distinct values are sorted, and no task has to sort an entire group.
    """
    return sliced_window(
        df.groupBy(*group_cols, value_col).agg(count("*").alias("equal")),
        partition_by=group_cols,
        order_by=[value_col],
        at_most=RunningSum("equal"),
        total=GroupSum("equal"),
    )


def quantile(value_col: str, numerator: int, denominator: int) -> Column:
    """Return the nearest-rank quantile at ``numerator / denominator``, as an aggregate over ``cumulative_counts``."""
    reaches_quantile = col("at_most") * denominator >= col("total") * numerator
    return F.min(when(reaches_quantile, col(value_col)))
