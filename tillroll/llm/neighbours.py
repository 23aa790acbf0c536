"""Approximate nearest neighbour search by Euclidean distance, using learned partitions.

The k-NN graph of a bounded sample is split into balanced partitions, and a small classifier is trained to predict
them. It assigns each row to one partition and routes each query to its most probable partitions, where candidates
are ranked by exact distance. Oversized partitions are subdivided the same way, in parallel tasks. The number of
partitions probed per query is calibrated against a brute-force search of the indexed data.

Inputs are tables of ``vec_id`` and ``embedding``. A row is excluded, as both query and candidate, if its id is null
or its vector is null, empty, all zero, has a null or non-finite component, or does not have the most common
dimension. Rows are deduplicated by id, keeping the smallest vector. Other columns are ignored.
"""

import json
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    forall,
    from_json,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tillroll.llm.router import Router, RouterTree, partition_graph
from tillroll.llm.rows import bounded_sample
from tillroll.llm.tasks import to_matrix, ship_library
from tillroll.operators.groups import first_per_group
from tillroll.operators.joins import broadcast_if_small, join_parent
from tillroll.sources.scratch import materialize

_GRAPH_NEIGHBOURS = 10
_SAMPLE_ROWS_PER_PARTITION = 32
_QUERY_BATCH_SIZE = 256
_MATCH_SCHEMA = "query_id long, vec_id long, score double, partition long"
_ROUTER_SCHEMA = "partition long, router binary"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """Valid vectors with their assigned ``partition``, and the ``recall`` measured at ``probes`` partitions."""

    rows: DataFrame
    router: RouterTree | None
    sizes: dict[int, int]
    tile_rows: int
    probes: int = 1
    recall: float = 1.0


def build_index(
    vectors: DataFrame,
    count: int = 10,
    target_recall: float = 0.97,
    sample_size: int = 8192,
    trial_queries: int = 512,
    tile_rows: int = 4096,
) -> VectorIndex:
    """Build an index that finds about ``target_recall`` of the true ``count`` nearest neighbours.

    The target partition size is the square root of the row count. Each classifier is trained on at most
    ``sample_size`` rows and predicts up to one partition per 32 of them, so the two levels give up to 65,536
    partitions by default. Recall is measured for ``trial_queries`` rows against all rows. A task compares about
    ``tile_rows`` queries with as many candidates, regardless of partition size. With no valid rows the index is empty.
    """
    ship_library(vectors.sparkSession)
    rows = materialize(get_valid_vectors(vectors))
    dim_counts = rows.groupBy(F.size("embedding").alias("length")).count()
    most_common_dim = dim_counts.orderBy(desc("count"), "length").first()
    if most_common_dim is None:
        return VectorIndex(rows, None, {}, tile_rows)
    rows = rows.filter(F.size("embedding") == most_common_dim.length)
    num_rows = most_common_dim["count"]

    root_router = _train_root_router(
        materialize(bounded_sample(rows, "vec_id", sample_size, num_rows)),
        isqrt(num_rows),
        tile_rows,
    )
    rows = rows.withColumn("vector_hash", xxhash64("embedding"))
    router = RouterTree(
        root_router,
        _train_child_routers(
            _assign_partitions(rows, RouterTree(root_router, {})),
            isqrt(num_rows),
            sample_size,
            tile_rows,
        ),
    )
    rows = materialize(_assign_partitions(rows, router))
    index = VectorIndex(rows, router, _partition_sizes(rows), tile_rows)
    calibration_queries = materialize(
        bounded_sample(rows, "vec_id", trial_queries, num_rows, seed=1)
    )
    return _calibrate_probes(index, calibration_queries, count, target_recall)


def search_index(index: VectorIndex, queries: DataFrame, count: int = 10) -> DataFrame:
    """Return each query's top ``count`` neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the exact distance in double precision, and ties go to the smaller id. The row with the query's
    own id is excluded. Extra partitions are probed until there are enough candidates, so a query gets fewer than
    ``count`` results only if the index is too small. Empty ``queries`` or an empty index gives an empty result.
    """
    router, num_probes = index.router, index.probes
    if router is None:
        return queries.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    sizes = np.array(
        [index.sizes.get(partition, 0) for partition in range(router.partitions)]
    )

    def select_probes(ranking: np.ndarray) -> pa.Array:
        preceding_rows = np.cumsum(sizes[ranking], axis=1) - sizes[ranking]
        probe_mask = (np.arange(len(sizes)) < num_probes) | (preceding_rows <= count)
        return pa.ListArray.from_arrays(
            np.r_[0, np.cumsum(probe_mask.sum(axis=1))].astype(np.int32),
            ranking[probe_mask],
        )

    @arrow_udf("array<long>")
    def route_queries(embeddings: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                select_probes(ranking)
                for ranking in router.rankings(to_matrix(embeddings))
            ]
        )

    valid_queries = get_valid_vectors(queries).filter(
        F.size("embedding") == len(router.top.centre)
    )
    routed_queries = materialize(
        valid_queries.withColumn("partition", route_queries("embedding"))
    )
    return _search_partitions(
        index, routed_queries.withColumn("partition", explode("partition")), count
    ).drop("partition")


def get_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    by_id = vectors.filter(is_valid).groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


def _assign_partitions(rows: DataFrame, router: RouterTree) -> DataFrame:
    @arrow_udf("long")
    def predict_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(router.homes(to_matrix(embeddings)))

    return rows.withColumn("partition", predict_partition("embedding"))


def _train_root_router(
    sample: DataFrame, target_partitions: int, tile_rows: int
) -> Router:
    """Train the root router. There is only one, so its k-NN graph computation is distributed across tasks."""
    distinct_vectors = materialize(
        sample.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
    )
    nodes = distinct_vectors.toArrow().sort_by("vec_id")
    num_tasks = ceil(4 * len(nodes) / tile_rows)
    repartitioned = distinct_vectors.withColumn(
        "partition", lit(0).cast("long")
    ).repartition(num_tasks, "vec_id")
    return _fit_router(
        nodes,
        _brute_force_knn(repartitioned, nodes, _GRAPH_NEIGHBOURS, tile_rows).toArrow(),
        target_partitions,
    )


def _train_child_routers(
    rows: DataFrame, target_size: int, sample_size: int, tile_rows: int
) -> dict[int, Router]:
    """Train a router for each partition larger than both ``tile_rows`` and twice ``target_size``.

    Each router is trained in a single task, on at most ``sample_size`` distinct vectors from its partition.
    """
    max_size = max(tile_rows, 2 * target_size)
    oversized = {
        partition: size
        for partition, size in _partition_sizes(rows).items()
        if size > max_size
    }
    if not oversized:
        return {}

    def train_child(key: tuple[pa.Scalar], sample: pa.Table) -> pa.Table:
        partition = key[0].as_py()
        nodes = sample.sort_by("vec_id")
        nodes = nodes.take(
            np.sort(
                np.unique(nodes["vector_hash"].to_numpy(), return_index=True)[1][
                    :sample_size
                ]
            )
        )
        child = _fit_router(
            nodes,
            _rerank(nodes, nodes, _GRAPH_NEIGHBOURS),
            oversized[partition] // target_size,
        )
        return pa.table({"partition": [partition], "router": [pickle.dumps(child)]})

    size = _lookup_by_partition(
        [oversized.get(partition, 1) for partition in range(max(oversized) + 1)]
    )
    is_sampled = col("partition").isin(*oversized) & (
        pmod(xxhash64("vec_id", "partition"), size) < sample_size
    )
    grouped_samples = (
        rows.filter(is_sampled)
        .repartition(len(oversized), "partition")
        .groupBy("partition")
    )
    return {
        partition: pickle.loads(child)
        for partition, child in grouped_samples.applyInArrow(
            train_child, _ROUTER_SCHEMA
        ).collect()
    }


def _fit_router(nodes: pa.Table, graph: pa.Table, target_partitions: int) -> Router:
    """Partition the k-NN graph and train a router on soft labels. ``nodes`` must be sorted by id.

    Each node's label averages its own partition assignment and those of its neighbours, with equal weights.
    """
    endpoints = graph.select(["query_id", "vec_id"]).sort_by(
        [("query_id", "ascending"), ("vec_id", "ascending")]
    )
    edges = np.searchsorted(
        nodes["vec_id"].to_numpy(),
        np.column_stack([column.to_numpy() for column in endpoints.columns]),
    )
    num_partitions = max(
        1, min(target_partitions, len(nodes) // _SAMPLE_ROWS_PER_PARTITION)
    )
    assignments = partition_graph(len(nodes), edges, num_partitions)
    targets = np.eye(num_partitions)[assignments]
    np.add.at(targets, (edges[:, 0], assignments[edges[:, 1]]), 1)
    return Router.train(
        to_matrix(nodes["embedding"]).astype(np.float64),
        targets / targets.sum(axis=1, keepdims=True),
    )


def _calibrate_probes(
    index: VectorIndex, calibration_queries: DataFrame, count: int, target_recall: float
) -> VectorIndex:
    """Return the index with the smallest probe count that reaches ``target_recall`` on the calibration queries."""
    queries = calibration_queries.toArrow().sort_by("vec_id")
    ground_truth = _brute_force_knn(
        _prune_duplicate_vectors(index.rows, count), queries, count, index.tile_rows
    ).toArrow()
    if not len(ground_truth):
        return index
    rankings = index.router.rankings(to_matrix(queries["embedding"]))
    partition_ranks = np.concatenate(
        [np.argsort(ranking, axis=1).astype(np.int32) for ranking in rankings]
    )
    query_indices = np.searchsorted(
        queries["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    true_partition_ranks = partition_ranks[
        query_indices, ground_truth["partition"].to_numpy()
    ]
    recalls = np.cumsum(np.bincount(true_partition_ranks)) / len(true_partition_ranks)
    cutoff_rank = min(int(np.searchsorted(recalls, target_recall)), len(recalls) - 1)
    return replace(index, probes=cutoff_rank + 1, recall=float(recalls[cutoff_rank]))


def _partition_sizes(rows: DataFrame) -> dict[int, int]:
    return dict(rows.groupBy("partition").count().collect())


def _lookup_by_partition(values: list[int]) -> Column:
    """Index ``values`` by each row's partition. One JSON literal plans far faster than thousands of numeric ones."""
    return get(
        from_json(lit(json.dumps(values)), "array<long>"), col("partition").cast("int")
    )


def _prune_duplicate_vectors(rows: DataFrame, count: int) -> DataFrame:
    """Drop duplicate vectors that cannot be among any query's ``count`` nearest neighbours.

    Duplicates tie and ties go to the smaller id, so keep the first ``count``, plus one for the query's own row.
    """
    ranked = first_per_group(
        rows.select("vector_hash", "vec_id"),
        ["vector_hash"],
        ["vec_id"],
        count + 2,
        "place",
    )
    cutoffs = materialize(
        ranked.filter(col("place") == count + 2).selectExpr(
            "vector_hash", "vec_id AS cutoff"
        )
    )
    with_cutoffs = join_parent(
        rows, broadcast_if_small(cutoffs, cutoffs.count()), "vector_hash", "left"
    )
    return with_cutoffs.filter("cutoff IS NULL OR vec_id < cutoff").select(
        "partition", "vec_id", "embedding"
    )


def _brute_force_knn(
    rows: DataFrame, queries: pa.Table, count: int, tile_rows: int
) -> DataFrame:
    """Find exact nearest neighbours, broadcasting the bounded sample of ``queries`` to avoid shuffling ``rows``."""
    broadcast_queries = rows.sparkSession.sparkContext.broadcast(queries)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), tile_rows):
                yield from _rerank(
                    pa.table(batch.slice(start, tile_rows)),
                    broadcast_queries.value,
                    count,
                ).to_batches()

    return _rank_top_k(rows.mapInArrow(search_batches, _MATCH_SCHEMA), count)


def _search_partitions(
    index: VectorIndex, routed_queries: DataFrame, count: int
) -> DataFrame:
    """Rank the candidates in each query's partitions. Both sides are split into tiles and cogrouped by tile pair."""

    def count_tiles(sizes: dict[int, int]) -> Column:
        counts = [
            max(1, ceil(sizes.get(partition, 0) / index.tile_rows))
            for partition in range(index.router.partitions)
        ]
        return _lookup_by_partition(counts)

    candidates = _prune_duplicate_vectors(index.rows, count)
    tile_counts = {
        "row_tile": count_tiles(_partition_sizes(candidates)),
        "query_tile": count_tiles(_partition_sizes(routed_queries)),
    }

    def group_by_tile(
        df: DataFrame, hashed_col: str, replicated_col: str
    ) -> GroupedData:
        return df.select(
            *(col(name).alias(name) for name in ("partition", "vec_id", "embedding")),
            pmod(F.hash("vec_id"), tile_counts[hashed_col]).alias(hashed_col),
            explode(sequence(lit(0), tile_counts[replicated_col] - 1)).alias(
                replicated_col
            ),
        ).groupBy("partition", *tile_counts)

    tile_pairs = group_by_tile(candidates, "row_tile", "query_tile").cogroup(
        group_by_tile(routed_queries, "query_tile", "row_tile")
    )
    return _rank_top_k(
        tile_pairs.applyInArrow(
            lambda rows, queries: _rerank(rows, queries, count), _MATCH_SCHEMA
        ),
        count,
    )


def _rank_top_k(matches: DataFrame, count: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return matches.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "partition"
    ).filter(col("rank") <= count)


def _rerank(candidates: pa.Table, queries: pa.Table, count: int) -> pa.Table:
    """Return each query's ``count`` nearest neighbours within one tile of candidates."""
    batch_results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(candidates):
        ids, points = _extract_ids_and_vectors(candidates)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch_results.append(
                _find_nearest_points(
                    ids,
                    points,
                    *_extract_ids_and_vectors(queries.slice(start, _QUERY_BATCH_SIZE)),
                    count,
                )
            )
    query_ids, candidate_indices, distances = map(np.concatenate, zip(*batch_results))
    neighbours = {
        name: candidates[name].take(candidate_indices)
        for name in ("vec_id", "partition")
    }
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": neighbours["vec_id"],
            "score": distances,
            **neighbours,
        }
    )


def _extract_ids_and_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return rows["vec_id"].to_numpy(), to_matrix(rows["embedding"]).astype(np.float64)


def _find_nearest_points(
    ids: np.ndarray,
    points: np.ndarray,
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    count: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return aligned arrays of query ids, nearest point indices and distances.

    A single matrix product shortlists every point that could be among the nearest, allowing for rounding error.
    Exact distances are computed only for the shortlist, in tile-sized chunks, since duplicates can make it large.
    """
    squared_norms = np.einsum("ij,ij->i", points, points)
    approx_scores = squared_norms - 2 * query_vectors @ points.T
    error_bound = 1e-12 * (
        squared_norms + np.einsum("ij,ij->i", query_vectors, query_vectors)[:, None]
    )
    kth = min(count, len(ids) - 1)
    is_pruned = (
        approx_scores - error_bound
        > np.partition(approx_scores + error_bound, kth, axis=1)[:, kth, None]
    )
    query_indices, point_indices = np.nonzero(~is_pruned & (query_ids[:, None] != ids))

    split_offsets = range(len(ids), len(query_indices), len(ids))
    chunks = zip(
        np.split(query_indices, split_offsets), np.split(point_indices, split_offsets)
    )
    distances = np.concatenate(
        [
            np.linalg.norm(points[point_chunk] - query_vectors[query_chunk], axis=1)
            for query_chunk, point_chunk in chunks
        ]
    )
    top_k = np.lexsort((ids[point_indices], distances, query_indices))[
        np.arange(len(query_indices)) - np.searchsorted(query_indices, query_indices)
        < count
    ]
    return query_ids[query_indices[top_k]], point_indices[top_k], distances[top_k]
