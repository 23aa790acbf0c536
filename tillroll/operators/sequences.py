"""Exact sequential pattern mining for items on strictly increasing days.

A group's full history is never collected. Sequences are matched as early as possible, so each match only
stores ``reached``, the day on which its last item matched. Only frequent sequences are extended, and only
with frequent items, so the support threshold bounds the rows per group regardless of history length. Rows
from long histories are distributed across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    element_at,
)

from tillroll.operators.groups import union_all
from tillroll.operators.joins import join_many_to_many, join_parent
from tillroll.sources.scratch import materialize


def item_days(events: DataFrame) -> DataFrame:
    """Aggregate ``(group, item, day)`` rows into distinct ``days`` per group and item, bounded by the date range."""
    return events.groupBy("group", "item").agg(collect_set("day").alias("days"))


def frequent_sequences(
    histories: DataFrame, min_count: int, max_length: int
) -> DataFrame:
    """Find all sequences of 2 to ``max_length`` items that occur in at least ``min_count`` groups.

    ``histories`` comes from ``item_days`` and is read twice, so materialize it. Items may repeat within a
    sequence and need not be consecutive. Returns ``items``, in order, and the support count as ``groups``.
    """
    frequent_items = histories.groupBy("item").count().filter(col("count") >= min_count)
    histories = materialize(join_parent(histories, frequent_items, "item", "left_semi"))
    matches = histories.select(
        "group", array("item").alias("items"), array_min("days").alias("reached")
    )
    results = []
    for length in range(2, max_length + 1):
        candidates = _extend_matches(
            matches if length == 2 else materialize(matches), histories
        )
        frequent = materialize(
            candidates.groupBy("items")
            .agg(count("*").alias("groups"))
            .filter(col("groups") >= min_count)
        )
        results.append(frequent)
        matches = candidates.join(frequent, "items", "left_semi")
        # Apriori pruning: a frequent sequence has a frequent suffix, so keep only items that end a frequent sequence.
        histories = histories.join(
            frequent.select(element_at("items", -1).alias("item")), "item", "left_semi"
        )
    return union_all(results)


def _extend_matches(matches: DataFrame, histories: DataFrame) -> DataFrame:
    later_days = F.filter("days", lambda day: day > col("reached"))
    return (
        join_many_to_many(matches, histories, "group")
        .filter(array_max("days") > col("reached"))
        .select(
            "group",
            array_append("items", col("item")).alias("items"),
            array_min(later_days).alias("reached"),
        )
    )
