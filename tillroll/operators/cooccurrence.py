"""Exact co-occurrence counts for items that share many groups, such as products that share baskets.

Generating all pairs in a group is quadratic in its size, which is prohibitive for a wholesale basket or a
marketplace account. Four optimisations avoid that cost without losing any pairs. The two filters are from
Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007.

* Equivalence classes. The largest ("giant") groups never generate item pairs directly. Each item's giant groups
  are stored as a bitmask, and items with the same bitmask and group count form a class. Only classes are
  compared, and a class pair is expanded only if all its item pairs qualify.
* Prefix filtering. Two items that share ``n`` groups still co-occur when each defers its ``n - 1`` largest
  groups. Deferred groups are only probed to complete the counts of candidate pairs from smaller groups.
* Size filtering. A pair is pruned if the items' frequencies differ too much to reach the required overlap.
* Tiling. Candidate generation is split into fixed-size tiles that are distributed across the cluster.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    bit_count,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    getbit,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.operators.groups import first_per_group, repartition_by_key
from tillroll.operators.joins import join_many_to_many, join_parent
from tillroll.sources.scratch import materialize, collect_aggregates

TILE_ITEMS = 64
# Bounds the probes per candidate pair. Deferring fewer groups than allowed prunes less but is still correct.
MAX_HELD_BACK = 16
# Limited by the bits in a positive long. Any further large groups are deferred or tiled instead.
MAX_GIANTS = 63
# Up to this many blocks, pairing a group is cheaper than probing the extra candidates that deferring it would leave.
ALWAYS_PAIRED_BLOCKS = 4
# An item in more groups than this is considered common: it has too many pairs to count in one task.
COMMON_GROUPS = 10_000
MEMBERS_PER_TASK = 200_000

Threshold = Callable[[Column, Column], Column]


def find_large_groups(members: DataFrame) -> DataFrame:
    """Return the ``group`` and ``size`` of each group that exceeds one tile. The result is materialized eagerly."""
    sizes = members.groupBy("group").agg(count("*").alias("size"))
    return materialize(sizes.filter(col("size") > TILE_ITEMS))


def co_occurrences(
    members: DataFrame,
    min_shared: int = 1,
    min_jaccard: Fraction = Fraction(0),
    min_groups: int = 1,
    large: DataFrame | None = None,
) -> DataFrame:
    """Find all item pairs that meet the overlap and Jaccard similarity thresholds.

    ``members`` holds distinct ``(group, item)`` ids and is read several times, so materialize it. A pair must
    share at least ``min_shared`` groups and have a Jaccard similarity of at least ``min_jaccard``. Items in fewer
    than ``min_groups`` groups are ignored. Pass ``large`` to reuse the result of ``find_large_groups``.

    Returns ``item_a`` < ``item_b``, their group counts ``groups_a`` and ``groups_b``, and ``shared``, the
    number of groups that contain both.
    """
    numer, denom = min_jaccard.as_integer_ratio()

    def min_overlap(groups_a: Column, groups_b: Column) -> Column:
        return greatest(
            lit(min_shared), ceil((groups_a + groups_b) * numer / (numer + denom))
        )

    large = find_large_groups(members) if large is None else large
    giant_groups = [
        row.group for row in large.orderBy(desc("size"), "group").take(MAX_GIANTS)
    ]
    bit = _giant_group_bit(giant_groups)
    counts = members.groupBy("item").agg(
        count("*").alias("groups"), bit_or(bit).alias("giants")
    )
    counts = materialize(counts.filter(col("groups") >= max(min_shared, min_groups)))
    stats = collect_aggregates(
        counts, fewest=F.min("groups"), most=F.max("groups"), total=F.sum("groups")
    )
    min_count, max_count, total_count = (value or 1 for value in stats)
    lower_bound = greatest(
        min_overlap(col("groups"), lit(min_count)), ceil(col("groups") * numer / denom)
    )
    counts = counts.withColumn("least_shared", lower_bound)

    num_tasks = total_count / MEMBERS_PER_TASK
    any_common = max_count > COMMON_GROUPS
    pairs = _find_regular_group_pairs(
        members.filter(bit == 0), counts, large, min_overlap, num_tasks, any_common
    )
    giant_candidates = counts.filter(bit_count("giants") >= col("least_shared"))
    if giant_candidates.isEmpty():
        return pairs
    all_pairs = pairs.unionByName(
        _find_giant_group_pairs(giant_candidates, min_overlap)
    )
    return all_pairs.groupBy("item_a", "item_b", "groups_a", "groups_b").agg(
        F.max("shared").alias("shared")
    )


def _giant_group_bit(giant_groups: list[int]) -> Column:
    """Return the bit flag for a row's group, or 0 if it is not a giant group. The largest group has the lowest bit."""
    bits = lit([1 << position for position in range(len(giant_groups))]).cast(
        "array<long>"
    )
    return zeroifnull(
        map_from_arrays(lit(giant_groups).cast("array<long>"), bits)[col("group")]
    )


def _shared_giant_mask() -> Column:
    return col("one.giants").bitwiseAND(col("other.giants"))


def _find_regular_group_pairs(
    members: DataFrame,
    counts: DataFrame,
    large: DataFrame,
    min_overlap: Threshold,
    num_tasks: float,
    any_common: bool,
) -> DataFrame:
    """Find the qualifying pairs that share at least one group in ``members``, which must exclude giant groups."""
    large_members = join_parent(
        members, large.filter(col("size") > ALWAYS_PAIRED_BLOCKS * TILE_ITEMS), "group"
    )
    min_regular_overlap = greatest(col("least_shared") - bit_count("giants"), lit(1))
    items = materialize(
        _with_deferred_groups(counts, large_members, min_regular_overlap)
    )
    prefix_members = join_parent(members, items, "item").filter(
        ~array_contains("held", col("group"))
    )

    left, right = col("one"), col("other")
    required_overlap = min_overlap(left["groups"], right["groups"]) - bit_count(
        _shared_giant_mask()
    )
    same_frequency = left["groups"] == right["groups"]
    left_is_rarer = when(same_frequency, left["item"] < right["item"]).otherwise(
        left["groups"] < right["groups"]
    )
    tile_pairs = (
        _pairs_by_tile(
            join_parent(prefix_members, large, "group", "left"),
            size("held").alias("held"),
            num_tasks,
        )
        .filter(
            required_overlap
            <= least(
                *(side["groups"] - bit_count(side["giants"]) for side in (left, right))
            )
        )
        .select(
            when(left_is_rarer, left["item"]).otherwise(right["item"]).alias("rarer"),
            when(left_is_rarer, right["item"])
            .otherwise(left["item"])
            .alias("commoner"),
            (required_overlap - greatest(left["held"], right["held"])).alias(
                "needed_in_tiles"
            ),
            (least(left["groups"], right["groups"]) > COMMON_GROUPS).alias(
                "both_common"
            ),
        )
    )
    candidates = _count_tile_pairs(tile_pairs, num_tasks, any_common)
    for side in "ab":
        candidates = join_parent(
            candidates,
            items.toDF(*(f"{name}_{side}" for name in items.columns)),
            f"item_{side}",
        )
    shared_with_giants = col("shared") + bit_count(
        col("giants_a").bitwiseAND(col("giants_b"))
    )
    pair_counts = _count_deferred_groups(
        candidates.withColumn("shared", shared_with_giants), large_members
    )
    return pair_counts.filter(
        col("shared") >= min_overlap(col("groups_a"), col("groups_b"))
    )


def _count_tile_pairs(
    tile_pairs: DataFrame, num_tasks: float, any_common: bool
) -> DataFrame:
    """Return the pairs that occur in enough tiles, with the tile count as ``shared``.

    Most pairs occur once, so map-side aggregation would only waste memory. They are partitioned by their less
    frequent item, in runs that compress well. Pairs of common items do repeat, so they are aggregated map-side.
    """

    def count_pairs(df: DataFrame) -> DataFrame:
        return df.groupBy("rarer", "commoner", "needed_in_tiles").agg(
            count("*").alias("shared")
        )

    pairs = count_pairs(
        repartition_by_key(tile_pairs.filter(~col("both_common")), num_tasks, "rarer")
    )
    if any_common:
        pairs = pairs.unionByName(count_pairs(tile_pairs.filter("both_common")))
    return pairs.filter(col("shared") >= col("needed_in_tiles")).select(
        least("rarer", "commoner").alias("item_a"),
        greatest("rarer", "commoner").alias("item_b"),
        "shared",
    )


def _find_giant_group_pairs(items: DataFrame, min_overlap: Threshold) -> DataFrame:
    """Find the pairs that qualify on giant groups alone, counting only those groups in ``shared``.

    Each equivalence class is identified by its smallest item id. Two classes are paired only in their smallest
    shared giant group, which is their highest shared bit. A class skips any group where it has too few bits set
    at or below that position for it to be the highest shared bit of a qualifying pair.
    """
    classes = materialize(
        items.groupBy("giants", "groups", "least_shared").agg(
            F.min("item").alias("item")
        )
    )
    bit_position = col("group")
    cumulative_bits = bit_count(
        call_function("shiftleft", col("giants"), 63 - bit_position)
    )
    class_groups = classes.withColumn(
        "group", explode(sequence(lit(0), lit(MAX_GIANTS - 1)))
    ).filter(
        (getbit("giants", bit_position) == 1) & (cumulative_bits >= col("least_shared"))
    )
    sizes = class_groups.groupBy("group").agg(count("*").alias("size"))
    left = col("one")
    right = col("other")
    shared = bit_count(_shared_giant_mask())
    cross_pairs = _pairs_by_tile(
        join_parent(class_groups, sizes, "group"), bit_position
    )
    cross_pairs = cross_pairs.filter(
        call_function("shiftright", _shared_giant_mask(), left["group"]) == 1
    )
    class_struct = struct("item", "groups", "giants", lit(0).alias("group"))
    class_pairs = (
        cross_pairs.union(classes.select(class_struct, class_struct))
        .filter(shared >= min_overlap(left["groups"], right["groups"]))
        .select(
            left["item"].alias("class_a"),
            right["item"].alias("class_b"),
            shared.cast("long").alias("shared"),
        )
    )

    class_members = items.join(
        classes.select("giants", "groups", col("item").alias("class")),
        ["giants", "groups"],
    )
    class_members = materialize(
        class_members.select("class", struct("item", "groups").alias("member"))
    )
    left_expanded = join_many_to_many(
        class_members.toDF("class_a", "a"), materialize(class_pairs), "class_a"
    )
    pairs = join_many_to_many(
        class_members.toDF("class_b", "b"), left_expanded, "class_b"
    )
    first = least("a", "b")
    second = greatest("a", "b")
    return pairs.filter(
        (col("class_a") != col("class_b")) | (col("a.item") < col("b.item"))
    ).select(
        first["item"].alias("item_a"),
        second["item"].alias("item_b"),
        first["groups"].alias("groups_a"),
        second["groups"].alias("groups_b"),
        "shared",
    )


def _with_deferred_groups(
    items: DataFrame, large_members: DataFrame, min_overlap: Column
) -> DataFrame:
    """Add a ``held`` column with each item's deferred groups: at most ``min_overlap - 1`` of its largest groups.

    All items rank groups in the same order. For any pair, one item therefore defers every shared group that
    either item defers, and the length of the longer ``held`` array bounds the number of such groups.
    """
    largest_groups = (
        first_per_group(
            large_members,
            ["item"],
            [desc("size"), "group"],
            MAX_HELD_BACK,
            position="place",
        )
        .groupBy("item")
        .agg(
            sort_array(collect_list(struct("place", "group")))["group"].alias("largest")
        )
    )
    max_deferred = least(min_overlap - 1, lit(MAX_HELD_BACK)).cast("int")
    deferred = F.slice(coalesce("largest", array()), 1, max_deferred)
    return items.join(largest_groups, "item", "left").select(
        "item", "groups", "giants", deferred.alias("held")
    )


def _pairs_by_tile(
    members: DataFrame, extra_field: Column, num_tasks: float = 1
) -> DataFrame:
    """Generate each group's item pairs by hashing items into blocks. A tile pairs a block with itself or one other."""
    num_blocks = coalesce(ceil(col("size") / TILE_ITEMS), lit(1)).cast("int")
    replicated = members.select(
        "group",
        struct("item", "groups", "giants", extra_field).alias("member"),
        pmod(xxhash64("item"), num_blocks).cast("int").alias("block"),
        explode(sequence(lit(0), num_blocks - 1)).alias("facing"),
    )
    replicated = replicated.withColumns(
        {"low": least("block", "facing"), "high": greatest("block", "facing")}
    )
    tile_key = ["group", "low", "high"]
    tiles = (
        repartition_by_key(replicated, num_tasks, *tile_key)
        .groupBy(*tile_key)
        .agg(
            collect_list(when(col("block") <= col("facing"), col("member"))).alias(
                "low_members"
            ),
            collect_list(when(col("block") > col("facing"), col("member"))).alias(
                "high_members"
            ),
        )
    )
    same_block = col("low") == col("high")
    return (
        tiles.withColumn("one", explode("low_members"))
        .withColumn(
            "other",
            explode(
                when(same_block, col("low_members")).otherwise(col("high_members"))
            ),
        )
        .filter(~same_block | (col("one.item") < col("other.item")))
        .select("one", "other")
    )


def _count_deferred_groups(pairs: DataFrame, large_members: DataFrame) -> DataFrame:
    """Increment ``shared`` for each group that one item deferred and that also contains the other item."""
    other_item = when(array_contains("held_a", col("group")), col("item_b")).otherwise(
        col("item_a")
    )
    return (
        pairs.withColumn("group", explode_outer(array_union("held_a", "held_b")))
        .withColumn("item", other_item)
        .join(large_members.withColumn("found", lit(True)), ["group", "item"], "left")
        .groupBy("item_a", "item_b", "groups_a", "groups_b")
        .agg((F.max("shared") + count("found")).alias("shared"))
    )
