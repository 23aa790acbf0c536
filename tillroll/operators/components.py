"""Connected components by randomised contraction.

Each iteration merges every node into the lowest-hashing node among itself and its neighbours. This shrinks any
graph, including chains, by a constant factor, so the number of iterations is logarithmic and each is cheaper
than the last (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Neighbours are
aggregated and never collected into an array, so high-degree nodes need no special handling.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillroll.operators.joins import join_parent
from tillroll.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given undirected ``edges`` as two columns of node ids.

    The label is the id of one of the component's nodes and is deterministic across runs.
    """
    edges = materialize(edges.toDF("a", "b"))
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_merge_targets(edges, seed=len(mappings))))
        edges = materialize(_contract_edges(edges, mappings[-1]))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = join_parent(
            mapping, labels.toDF("component", "merged_into"), "component", "left"
        ).select("node", coalesce("merged_into", "component").alias("component"))
    return labels


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours.

    The first iteration ranks by id instead of hash, which immediately resolves any star centred on its smallest id.
    """
    rank_a, rank_b = (
        xxhash64(lit(seed), endpoint) if seed else col(endpoint) for endpoint in "ab"
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(rank_a <= rank_b, col("a")).otherwise(col("b")).alias("target"),
        least(rank_a, rank_b).alias("draw"),
    )
    return candidates.groupBy("node").agg(min_by("target", "draw").alias("component"))


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    return (
        edges.transform(join_parent, targets.toDF("a", "new_a"), "a")
        .transform(join_parent, targets.toDF("b", "new_b"), "b")
        .filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
