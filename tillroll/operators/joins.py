"""Helpers for skewed joins and broadcast joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillroll.operators.groups import repartition_by_key
from tillroll.sources.scratch import materialize

#: Maximum rows to broadcast. At a few integers per row, the hash table takes tens of megabytes.
BROADCAST_ROWS = 500_000
#: Approximate number of rows per salted block of a key. Each block is joined in one task.
BLOCK_ROWS = 256

_JOIN_KEY = "_join_key"


def join_parent(
    rows: DataFrame, parents: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``parents``, which has one row per integer ``key``, allowing Spark to split hot keys.

    Spark broadcasts ``parents`` if it is small, and otherwise splits skewed partitions across several tasks.
    However, it skips this skew join optimisation when the previous or next step shares the join's partitioning,
    as a ``groupBy`` on the same key would. Joining on the key's bitwise complement matches the same rows with
    a partitioning that no other step shares. ``how`` must be an inner join or any kind of left join.
    """
    complement = bitwise_not(key)
    keyed_parents = parents.withColumn(_JOIN_KEY, complement).drop(key)
    return (
        rows.withColumn(_JOIN_KEY, complement)
        .join(keyed_parents, _JOIN_KEY, how)
        .drop(_JOIN_KEY)
    )


def join_many_to_many(
    rows: DataFrame, other_rows: DataFrame, key: str, num_tasks: float = 1
) -> DataFrame:
    """Perform a salted inner join on an integer ``key`` that may have many rows on both sides.

    Spark splits partitions by input size, not output size. Each key's ``rows`` are therefore hashed into small
    blocks, and its ``other_rows`` are replicated to every block. Set ``num_tasks`` if the output size is known.
    ``rows`` is read twice, so materialize it if it is expensive to compute.
    """
    blocks_per_key = rows.groupBy(key).agg(
        ceil(count("*") / BLOCK_ROWS).alias("_blocks")
    )
    # Few keys have multiple blocks, so this lookup rarely needs a shuffle.
    hot_keys = materialize(blocks_per_key.filter(col("_blocks") > 1))
    blocks = coalesce("_blocks", lit(1))
    salted = join_parent(rows, hot_keys, key, "left").withColumn(
        "_block", pmod(xxhash64(*rows.columns), blocks)
    )
    replicated = join_parent(other_rows, hot_keys, key, "left")
    replicated = replicated.withColumn("_block", explode(sequence(lit(0), blocks - 1)))
    if num_tasks > 1:
        salted = repartition_by_key(salted, num_tasks, key, "_block")
    return salted.join(replicated, [key, "_block"]).drop("_blocks", "_block")


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to ``rows`` if ``row_count`` is at most ``BROADCAST_ROWS``, to avoid a shuffle join."""
    return broadcast(rows) if row_count <= BROADCAST_ROWS else rows
