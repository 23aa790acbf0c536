"""Skew-resistant per-group operations that avoid sending a large group to a single task."""

from collections.abc import Iterable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    dense_rank,
    desc,
    max_by,
    row_number,
    struct,
    when,
)

from tillroll.functions import ColumnOrName

HOT_GROUP_ROWS = 10_000
MAX_HOT_GROUPS = 10_000


def alias_columns(**expressions: Column) -> list[Column]:
    """Alias each expression with its keyword name."""
    return [expression.alias(name) for name, expression in expressions.items()]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def repartition_by_key(df: DataFrame, num_tasks: float, *key: str) -> DataFrame:
    """Repartition ``df`` by ``key`` into at least ``num_tasks`` partitions. The key must not be heavily skewed.

    Spark sizes tasks by compressed input bytes, which makes them far too large for a step that multiplies its
    rows. Downstream aggregations and windows whose keys include ``key`` need no further shuffle.
    """
    if num_tasks <= 1:
        return df.repartition(*key)
    return df.repartition(
        max(ceil(num_tasks), df.sparkSession.sparkContext.defaultParallelism), *key
    )


def upsert_rows(df: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``updates``, which must have one row per key, into ``df``. Missing columns are filled with nulls.

    Unlike a full outer join, this can avoid shuffling ``df`` when only a few keys change.
    """
    unchanged = df.join(updates, list(key), "left_anti").select(*df.columns)
    return unchanged.unionByName(updates, allowMissingColumns=True)


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, meaning the one with the greatest ``order_by`` values.

    Uses an aggregate instead of a window, so a hot key is reduced to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key]
    latest = df.groupBy(*key).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_newest")
    )
    return latest.select(*key, "_newest.*").select(*df.columns)


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], value_col: str, n: int, rank: str
) -> DataFrame:
    """Return the rows with each group's top ``n`` distinct values, adding the dense rank as column ``rank``.

    Spark applies the limit in each task before the shuffle, so only candidate rows reach the final window.
    """
    return _filter_by_rank(
        df,
        dense_rank().over(Window.partitionBy(*group_cols).orderBy(desc(value_col))),
        n,
        rank,
    )


def first_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    position: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, adding the row number as column ``position``.

    ``order_by`` must have no ties. As in ``top_per_group``, Spark applies the limit before the shuffle.
    """
    return _filter_by_rank(
        df,
        row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        n,
        position,
    )


def _filter_by_rank(
    df: DataFrame, rank_expr: Column, limit: int, rank_col: str
) -> DataFrame:
    top_rows = df.withColumn(rank_col, rank_expr).filter(col(rank_col) <= limit)
    return top_rows.withColumn(rank_col, col(rank_col).cast("long"))


def with_group_totals(
    df: DataFrame, group_cols: Sequence[str], **totals: Column
) -> DataFrame:
    """Add group-level aggregates to each row, like ``sum(x) OVER (PARTITION BY group_cols)``.

    Up to ``MAX_HOT_GROUPS`` of the largest groups are aggregated separately and broadcast, and their rows are
    salted across all tasks. Each remaining group holds a small share of the rows and uses a regular window.
    ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    df = df.withColumn("_group", struct(*group_cols))
    hot_totals = (
        df.groupBy(*group_cols)
        .agg(count("*").alias("_rows"), struct(*alias_columns(**totals)).alias("_hot"))
        .filter(col("_rows") > HOT_GROUP_ROWS)
        .orderBy(desc("_rows"), *group_cols)
        .limit(MAX_HOT_GROUPS)
        .select(struct(*group_cols).alias("_group"), "_hot")
    )
    is_hot = col("_hot").isNotNull()
    salted = df.join(broadcast(hot_totals), "_group", "left").drop("_group")
    salted = salted.withColumn("_salt", when(is_hot, F.hash(*salted.columns)))
    window = Window.partitionBy(*group_cols, "_salt")
    return salted.withColumns(
        {
            name: when(is_hot, col("_hot")[name]).otherwise(total.over(window))
            for name, total in totals.items()
        }
    ).drop("_hot", "_salt")
