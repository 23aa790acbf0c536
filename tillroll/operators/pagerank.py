"""Weighted PageRank for undirected graphs, with a guaranteed relative error bound.

An undirected graph has real eigenvalues, so Chebyshev acceleration applies (Golub and Varga, 1961). With a
damping factor of 0.85, the error shrinks by a factor of 0.56 per iteration instead of 0.85, on any graph.
"""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, lit, pmod, sequence, when

from tillroll.operators.joins import join_parent
from tillroll.sources.scratch import materialize, collect_aggregates

LINKS_PER_SHARD = 100_000
STEPS_PER_WRITE = 6
MAX_WRITES = 100


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute PageRank over ``edges``, whose three columns are two distinct node ids and a positive weight.

    Each edge is listed once and counts in both directions. Returns each ``node`` with its ``degree``, its
    ``strength`` (the sum of its edge weights) and a ``score`` with a relative error of at most ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")
    edges = materialize(edges.toDF("node", "target", "weight"))
    edges = edges.unionByName(edges.toDF("target", "node", "weight"))
    nodes = materialize(
        edges.groupBy("node")
        .agg(count("*").alias("degree"), F.sum("weight").alias("strength"))
        .withColumn("shards", ceil(col("degree") / LINKS_PER_SHARD).cast("int"))
    )
    graph_stats = collect_aggregates(
        nodes, nodes=count("*"), strength=F.sum("strength")
    )
    if not graph_stats.nodes:
        return nodes.select("node", "degree", "strength", lit(0.0).alias("score"))

    restart = (1 - damping) / graph_stats.nodes
    transitions = materialize(_build_transitions(edges, nodes))
    initial_score = restart + damping * col("strength") / graph_stats.strength
    state = nodes.withColumns({"estimate": initial_score, "previous": initial_score})
    omegas = _chebyshev_weights(damping)
    for _ in range(MAX_WRITES):
        for omega in islice(omegas, STEPS_PER_WRITE):
            state = _run_iteration(state, transitions, restart, damping, omega)
        state = materialize(state)
        if _error_bound(state, restart, damping) <= tolerance:
            return state.select("node", "degree", "strength", "score")
    raise RuntimeError(f"PageRank did not reach a tolerance of {tolerance}")


def _build_transitions(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the transition probability (``share``) from each node to each ``target``.

    The edges of high-degree nodes are salted into shards. Each node also gets a zero-weight self-loop, which
    carries its state through an iteration without a second join.
    """
    outgoing = join_parent(edges, nodes, "node").select(
        "node",
        pmod(F.hash("target"), col("shards")).alias("shard"),
        "target",
        (col("weight") / col("strength")).alias("share"),
    )
    return outgoing.union(nodes.select("node", lit(0), "node", lit(0.0)))


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    omega = 2.0
    while True:
        omega = 1 / (1 - damping**2 * omega / 4)
        yield omega


def _run_iteration(
    state: DataFrame,
    transitions: DataFrame,
    restart: float,
    damping: float,
    omega: float,
) -> DataFrame:
    """Propagate each ``estimate`` to compute ``score``, then extrapolate the next with Chebyshev weight ``omega``."""
    is_self_loop = col("node") == col("target")
    state_cols = ["degree", "strength", "shards", "estimate", "previous"]
    return (
        state.withColumn("shard", explode(sequence(lit(0), col("shards") - 1)))
        .join(transitions, ["node", "shard"])
        .groupBy("target")
        .agg(
            (restart + damping * F.sum(col("estimate") * col("share"))).alias("score"),
            *(F.max(when(is_self_loop, col(name))).alias(name) for name in state_cols),
        )
        .withColumnRenamed("target", "node")
        .withColumns(
            {
                "estimate": omega * col("score") + (1 - omega) * col("previous"),
                "previous": col("estimate"),
            }
        )
    )


def _error_bound(state: DataFrame, restart: float, damping: float) -> float:
    """Return an upper bound on the relative error of every score, based on the last iteration's residuals.

    If no residual exceeds a fraction of the restart term, no error exceeds that fraction of the score. This
    bound converges slowly with high-degree nodes, so a second one is also used: normalised by strength, an
    iteration averages the neighbours' errors, so the largest error is at most ``damping / (1 - damping)``
    times the largest residual.
    """
    residual = F.abs(col("score") - col("previous"))
    stats = collect_aggregates(
        state,
        move=F.max(residual),
        unit_move=F.max(residual / col("strength")),
        unit_score=F.min(col("score") / col("strength")),
    )
    unit_error = stats.unit_move * damping / (1 - damping)
    if unit_error >= stats.unit_score:
        return stats.move / restart
    return min(stats.move / restart, unit_error / (stats.unit_score - unit_error))
