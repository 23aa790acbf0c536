"""Size-balanced sharding that keeps groups together, using the differencing method (Karmarkar and Karp, 1982).

Like the sequential algorithm, this distributed version handles the largest groups first. Groups are processed in
size tiers, in descending order. Each tier is hashed into bounded buckets that are balanced in parallel. Each
bucket starts with its share of the imbalance from earlier tiers, so that smaller groups compensate for it.
"""

from collections.abc import Sequence
from functools import reduce
from heapq import heapify, heappop, heappush
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    lit,
    log,
    pmod,
    struct,
    xxhash64,
)

from tillroll.llm.tasks import ship_library
from tillroll.operators.joins import join_parent
from tillroll.sources.scratch import materialize

#: Sizes within a tier differ by less than this factor.
_TIER_RATIO = 128
_STRIPE_ROWS = 100_000


def assign_shards(
    df: DataFrame,
    size: Column,
    group_key: Column,
    order_key: Column,
    shards: int,
    bucket_groups: int = 32_768,
) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot``, a contiguous zero-based row index within the shard.

    Rows with the same ``group_key`` share a shard, and total ``size`` is balanced subject to that constraint.
    Slots follow a deterministic pseudorandom ordering of ``order_key``, which should be unique per row.
    ``bucket_groups`` is the number of groups balanced per task and should be a few hundred times ``shards``.
    ``df`` is scanned three times.

    Null group keys form one group, and null or negative sizes count as zero. A group larger than the average shard
    gets its own shard, and its slots are still assigned in parallel. Ties in group size are broken by hash.
    Duplicate rows each get a slot. Empty input returns an empty result. Input columns named ``shard`` or ``slot``
    are overwritten, and all others are preserved.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    ship_library(df.sparkSession)
    keyed = df.select(
        struct("*").alias("row"),
        xxhash64(group_key).alias("group"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        order_key.alias("order"),
    )
    groups = keyed.groupBy("group").agg(
        F.sum("size").alias("size"), count("*").alias("members")
    )
    groups = materialize(
        groups.withColumn("tier", floor(log(float(_TIER_RATIO), col("size") + 1)))
    )
    tiers = (
        groups.groupBy("tier")
        .agg(count("*").alias("groups"), F.sum("members").alias("members"))
        .collect()
    )

    loads = [0] * shards
    assignments = [groups.select("group", lit(0).alias("shard")).limit(0)]
    for tier in sorted(tiers, reverse=True):
        num_buckets = ceil(tier.groups / bucket_groups)
        tier_assignments = materialize(
            _assign_groups_to_shards(
                groups.filter(col("tier") == tier.tier), loads, num_buckets
            )
        )
        for shard, load in tier_assignments.groupBy("shard").sum("size").collect():
            loads[shard] += load
        assignments.append(tier_assignments.select("group", "shard"))

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_stripes = max(
        num_partitions, ceil(sum(tier.members for tier in tiers) / _STRIPE_ROWS)
    )
    numbered = _with_slots(
        join_parent(keyed, reduce(DataFrame.union, assignments), "group"), num_stripes
    )
    output_row = (
        col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    )
    return numbered.select(output_row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` as Parquet to a new ``output_dir``, partitioned by shard.

    Multiple tasks can write to each shard. Reading a shard's files in filename order yields its rows in slot order.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def partition_by_differencing(sizes: Sequence[int], loads: Sequence[int]) -> list[int]:
    """Return the shard index for each item in ``sizes``, given the existing shard ``loads``.

    Each size starts as a partial partition with one non-empty subset, and ``loads`` forms one more. The two partial
    partitions with the largest spreads are merged, pairing the largest subset with the smallest, until one remains.
    A partial partition stores only its non-empty subsets, as (load, representative) pairs in descending order.
    """
    shards = len(loads)

    def make_heap_entry(
        subsets: list[tuple[int, int]],
    ) -> tuple[int, list[tuple[int, int]]]:
        subsets.sort(reverse=True)
        return (subsets[-1][0] if len(subsets) == shards else 0) - subsets[0][
            0
        ], subsets

    parents = list(range(shards + len(sizes)))
    heap = [
        make_heap_entry([(size, member)]) for member, size in enumerate(sizes, shards)
    ]
    heap.append(make_heap_entry([(load, shard) for shard, load in enumerate(loads)]))
    heapify(heap)
    while len(heap) > 1:
        (_, first), (_, second) = heappop(heap), heappop(heap)
        first_unpaired = shards - len(second)
        second_unpaired = shards - len(first)
        subsets = first[:first_unpaired] + second[:second_unpaired]
        for (load, member), (other_load, other) in zip(
            first[first_unpaired:], reversed(second[second_unpaired:])
        ):
            parents[max(member, other)] = min(member, other)
            subsets.append((load + other_load, min(member, other)))
        heappush(heap, make_heap_entry(subsets))

    for member, parent in enumerate(parents):
        parents[member] = parents[parent]
    return parents[shards:]


def _assign_groups_to_shards(
    groups: DataFrame, loads: list[int], num_buckets: int
) -> DataFrame:
    min_load = min(loads)
    excess_loads = [load - min_load for load in loads]

    def balance_bucket(key: tuple[pa.Scalar], bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("group")
        # Adding the bucket index before floor division makes the per-bucket loads sum exactly to the excess.
        initial_loads = [
            (load + key[0].as_py()) // num_buckets for load in excess_loads
        ]
        shard_ids = pa.array(
            partition_by_differencing(bucket["size"].to_pylist(), initial_loads),
            pa.int32(),
        )
        return pa.table(
            {"group": bucket["group"], "size": bucket["size"], "shard": shard_ids}
        )

    bucketed = groups.select(
        "group", "size", pmod("group", lit(num_buckets)).alias("bucket")
    )
    return bucketed.groupBy("bucket").applyInArrow(
        balance_bucket, "group long, size long, shard int"
    )


def _with_slots(df: DataFrame, num_stripes: int) -> DataFrame:
    """Number each shard's rows in hash subpartitions (stripes), so that no task has to hold a whole shard."""
    striped = df.withColumn("stripe", pmod(xxhash64("order"), lit(num_stripes)))
    stripe_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("stripe")
    ) - col("count")
    offsets = (
        striped.groupBy("shard", "stripe")
        .count()
        .select("shard", "stripe", stripe_offset.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "stripe").orderBy("order", "group")
    )
    return striped.join(offsets, ["shard", "stripe"]).withColumn(
        "slot", col("before") + row_number - 1
    )
