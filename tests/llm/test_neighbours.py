"""Test approximate nearest-neighbour search against brute-force k-NN."""

from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, collect_rows
from tillroll.llm.neighbours import build_index, search_index
from tillroll.llm.queries import nearest_embeddings
from tillroll.llm.router import partition_graph

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0] * 8,
    [1.0] * 7 + [None],
    [1.0] * 7 + [float("nan")],
    [float("-inf")] * 8,
    [1.0] * 3,
]


def create_vectors_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<float>"
    ).coalesce(3)


def brute_force_knn(points, query_ids, k=10):
    results = []
    for query_id in query_ids:
        distances = np.linalg.norm(points.astype(float) - points[query_id], axis=1)
        neighbour_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, float(distances[vec_id]))
            for rank, vec_id in enumerate(neighbour_ids, 1)
        ]
    return results


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.fixture(scope="module")
def points():
    """Generate points in twelve clusters, with a third of the rows sharing the same vector."""
    rng = np.random.default_rng(1)
    vectors = 3 * rng.standard_normal((12, 8))[
        rng.integers(12, size=1500)
    ] + rng.standard_normal((1500, 8))
    vectors[::3] = vectors[0]
    return vectors.astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, points):
    rows = [
        *enumerate(points.tolist()),
        *enumerate(INVALID_EMBEDDINGS, 2000),
        (None, [1.0] * 8),
        (20, points[20].tolist()),
    ]
    return with_conflicting_columns(create_vectors_df(spark, rows))


@pytest.fixture(scope="module")
def index(table):
    return build_index(table, sample_size=1000, trial_queries=200, tile_rows=200)


def test_graph_partitions_are_balanced_with_low_edge_cut():
    clique_edges = [(a, b) for a in range(61) for b in range(a) if a % 3 == b % 3]
    partition_ids = partition_graph(61, np.array([*clique_edges, (0, 1), (1, 2)]), 3)
    assert sorted(np.bincount(partition_ids)) == [20, 20, 21]
    assert (
        np.mean([partition_ids[a] == partition_ids[b] for a, b in clique_edges]) > 0.9
    )


def test_probing_few_partitions_achieves_high_recall(table, index, points):
    assert (
        sum(index.sizes.values()) == len(points)
        and index.probes <= len(index.sizes) // 3
    )
    actual = collect_rows(search_index(index, table.filter("vec_id % 20 = 0")))
    assert (
        len(actual) == 750
        and recall(actual, brute_force_knn(points, range(0, 1500, 20))) >= 0.9
    )


def test_probing_all_partitions_matches_brute_force(table, index, points):
    result_df = search_index(
        replace(index, probes=1000),
        table.filter("vec_id % 20 = 0 OR vec_id >= 2000 OR vec_id IS NULL"),
    )
    assert_same_rows(
        collect_rows(result_df), brute_force_knn(points, range(0, 1500, 20))
    )


def test_probes_more_partitions_to_reach_requested_count(table, index):
    assert (
        search_index(
            replace(index, probes=1), table.filter("vec_id = 1"), count=900
        ).count()
        == 900
    )
    assert search_index(index, table.filter("vec_id < 0")).isEmpty()


def test_builds_two_level_index_when_table_far_exceeds_sample_size(spark):
    vectors = np.random.default_rng(2).standard_normal((12_000, 4)).astype(np.float32)
    vectors_df = create_vectors_df(spark, enumerate(vectors.tolist()))
    two_level_index = build_index(
        vectors_df, sample_size=320, trial_queries=200, tile_rows=300
    )
    assert (
        two_level_index.router.top.partitions == 10
        and len(two_level_index.sizes) > 70
        and sum(two_level_index.sizes.values()) == len(vectors)
    )
    assert two_level_index.probes <= len(two_level_index.sizes) // 8

    queries_df = vectors_df.filter("vec_id % 100 = 0")
    expected = brute_force_knn(vectors, range(0, len(vectors), 100))
    assert (
        recall(collect_rows(search_index(two_level_index, queries_df)), expected) >= 0.9
    )
    assert_same_rows(
        collect_rows(search_index(replace(two_level_index, probes=1000), queries_df)),
        expected,
    )


def test_search_handles_all_identical_vectors(spark):
    duplicates_df = create_vectors_df(
        spark, ((vec_id, [1.0, 2.0]) for vec_id in range(400))
    )
    result_df = search_index(
        build_index(duplicates_df, tile_rows=50),
        duplicates_df.filter("vec_id = 3"),
        count=4,
    )
    assert_same_rows(
        collect_rows(result_df),
        [(3, rank, vec_id, 0.0) for rank, vec_id in enumerate([0, 1, 2, 4], 1)],
    )


@pytest.mark.parametrize("size", [0, 1, 4])
def test_small_table_returns_all_candidates(spark, points, size):
    vectors_df = create_vectors_df(
        spark, [*enumerate(points[:size].tolist()), (99, None)]
    )
    assert_same_rows(
        collect_rows(search_index(build_index(vectors_df), vectors_df)),
        brute_force_knn(points[:size], range(size)),
    )


def test_recall_on_sample_data(spark, data_dir):
    embeddings = pq.read_table(data_dir / "sf0.1" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    expected = brute_force_knn(
        np.array(embeddings["embedding"].to_pylist()), range(0, len(embeddings), 100)
    )
    assert (
        recall(
            collect_rows(nearest_embeddings(spark, str(data_dir / "sf0.1"))), expected
        )
        >= 0.9
    )
