"""Exact frequent itemset mining up to a maximum size.

MLlib's FP-growth has no size limit, so a few large, overlapping baskets make it emit an exponential number
of itemsets. This module grows itemsets one item at a time. A row ``(prefix, tail, weight)`` represents
``weight`` groups that contain ``prefix`` and could extend it with the items in ``tail``. Items are added in
ascending order of frequency, so the most frequent items have the shortest tails. Except for small groups,
arrays hold only frequent items, so the support threshold bounds their length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tillroll.operators.cooccurrence import co_occurrences, find_large_groups
from tillroll.operators.groups import union_all
from tillroll.operators.joins import join_parent
from tillroll.sources.scratch import materialize


def frequent_itemsets(members: DataFrame, min_count: int, max_size: int) -> DataFrame:
    """Find all itemsets of 2 to ``max_size`` items that occur in at least ``min_count`` groups.

    ``members`` holds distinct ``(group, item)`` rows and is read several times, so materialize it.
    Returns ``items``, in ascending order, and ``groups``, the number of groups that contain them.
    """
    large_groups = find_large_groups(members)
    pairs = materialize(
        co_occurrences(members, min_shared=min_count, large=large_groups)
    )
    partners = materialize(_find_frequent_partners(pairs))
    results = [
        pairs.select(
            array("item_a", "item_b").alias("items"), col("shared").alias("groups")
        )
    ]
    tails = _initial_tails(members, large_groups, partners)
    for _ in range(3, max_size + 1):
        candidates = materialize(_extend_prefixes(tails, partners))
        frequent = materialize(_frequent_extensions(candidates, min_count))
        itemsets = frequent.select("prefix", inline("extensions"))
        results.append(
            itemsets.select(
                sort_array(array_append("prefix", col("item"))).alias("items"), "groups"
            )
        )
        tails = candidates.join(frequent, "prefix").withColumn(
            "tail", array_intersect("tail", "extensions.item")
        )
    return union_all(results)


def _find_frequent_partners(pairs: DataFrame) -> DataFrame:
    """Collect each item's ``partners``: the more frequent items that it forms a frequent pair with."""
    a_is_rarer = col("groups_a") <= col("groups_b")
    less_frequent = when(a_is_rarer, col("item_a")).otherwise(col("item_b"))
    more_frequent = when(a_is_rarer, col("item_b")).otherwise(col("item_a"))
    return pairs.groupBy(less_frequent.alias("item")).agg(
        collect_list(more_frequent).alias("partners")
    )


def _initial_tails(
    members: DataFrame, large_groups: DataFrame, partners: DataFrame
) -> DataFrame:
    """Build a single-item prefix for each member, with its partners in the same group as the tail.

    Small groups are collected into arrays. Large groups are never collected in full; a semi join finds the partners.
    """
    small_group_tails = (
        join_parent(members, large_groups, "group", "left_anti")
        .groupBy("group")
        .agg(collect_list("item").alias("items"))
        .filter(size("items") > 2)
        .withColumn("item", explode("items"))
        .transform(join_parent, partners, "item")
        .select("item", array_intersect("partners", "items").alias("tail"))
    )
    large_members = join_parent(members, large_groups, "group", "left_semi")
    large_group_tails = (
        join_parent(large_members, partners, "item")
        .withColumn("partner", explode("partners"))
        .join(
            large_members.withColumnRenamed("item", "partner"),
            ["group", "partner"],
            "left_semi",
        )
        .groupBy("group", "item")
        .agg(collect_list("partner").alias("tail"))
        .drop("group")
    )
    return small_group_tails.unionByName(large_group_tails).select(
        array("item").alias("prefix"),
        sort_array("tail").alias("tail"),
        lit(1).alias("weight"),
    )


def _extend_prefixes(tails: DataFrame, partners: DataFrame) -> DataFrame:
    """Extend the prefix with each tail item, restrict the tail to its partners, and sum the weights of duplicates."""
    return (
        tails.filter(size("tail") > 1)
        .withColumn("item", explode("tail"))
        .transform(join_parent, partners, "item")
        .select(
            array_append("prefix", col("item")).alias("prefix"),
            array_intersect("tail", "partners").alias("tail"),
            "weight",
        )
        .filter(size("tail") > 0)
        .groupBy("prefix", "tail")
        .agg(F.sum("weight").alias("weight"))
    )


def _frequent_extensions(tails: DataFrame, min_count: int) -> DataFrame:
    """For each prefix, collect the items that extend it to a frequent itemset, with each itemset's support count."""
    return (
        tails.select("prefix", explode("tail").alias("item"), "weight")
        .groupBy("prefix", "item")
        .agg(F.sum("weight").alias("groups"))
        .filter(col("groups") >= min_count)
        .groupBy("prefix")
        .agg(collect_list(struct("item", "groups")).alias("extensions"))
    )
