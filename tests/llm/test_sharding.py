"""Test Karmarkar-Karp differencing against a reference implementation and check shard balance."""

import zlib
from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    save_tables,
    with_conflicting_columns,
)
from tests.support import configured, collect_rows
from tillroll.llm.queries import balanced_shards
from tillroll.llm.sharding import assign_shards, partition_by_differencing, write_shards


def compute_shard_loads(sizes, shards, num_shards):
    loads = [0] * num_shards
    for size, shard in zip(sizes, shards, strict=True):
        loads[shard] += size
    return sorted(loads)


def reference_shard_loads(sizes, num_shards):
    partitions = [[0] * (num_shards - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        *partitions, second, first = sorted(
            partitions, key=lambda loads: loads[-1] - loads[0]
        )
        partitions.append(sorted(a + b for a, b in zip(first, reversed(second))))
    return partitions[0]


def assert_contiguous_and_colocated(assignments, group_column):
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_group[row[group_column]].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_group.values())


def collect_shard_assignments(spark, rows, partitions=3):
    input_df = with_conflicting_columns(
        spark.createDataFrame(rows, "id long, family long, bytes long").repartition(
            partitions
        )
    )
    sharded_df = assign_shards(
        input_df, col("bytes"), col("family"), col("id"), shards=5, bucket_groups=700
    )
    assert sharded_df.columns == input_df.columns
    return sharded_df.collect()


@pytest.mark.parametrize("count", [1, 2, 3, 7])
def test_differencing_matches_reference(count):
    rng = Random(count)
    for num_groups in (1, 2, 5, 60):
        sizes = rng.sample(range(1, 10**12), num_groups)
        assert compute_shard_loads(
            sizes, partition_by_differencing(sizes, [0] * count), count
        ) == reference_shard_loads(sizes, count)


def test_differencing_outperforms_greedy_and_accounts_for_initial_loads():
    assert compute_shard_loads(
        [8, 7, 6, 5, 4], partition_by_differencing([8, 7, 6, 5, 4], [0, 0]), 2
    ) == [14, 16]
    assert partition_by_differencing([4, 9], [9, 0, 5]) == [2, 1]


def test_balances_skewed_groups_regardless_of_input_partitioning(spark):
    rng = Random(6)
    rows = [(key, key, int(rng.lognormvariate(6, 1))) for key in range(4000)]
    rows += [(key, -(key % 3) - 1, 2000) for key in range(4000, 4600)] + [
        (None, None, None),
        (1, None, -5),
    ] * 2
    assignments = collect_shard_assignments(spark, rows)
    loads = compute_shard_loads(
        [max(row.bytes or 0, 0) for row in assignments],
        [row.shard for row in assignments],
        5,
    )
    assert (
        sort_rows(row[:3] for row in assignments) == sort_rows(rows)
        and loads[-1] - loads[0] <= 20
    )
    assert_contiguous_and_colocated(assignments, "family")
    assert sort_rows(assignments) == sort_rows(
        collect_shard_assignments(spark, rows[::-1], partitions=5)
    )


def test_oversized_group_gets_dedicated_shard(spark):
    assignments = collect_shard_assignments(
        spark, [(key, key if key % 3 else -1, 50) for key in range(900)]
    )
    assert sorted(Counter(row.shard for row in assignments).values()) == [
        150,
        150,
        150,
        150,
        300,
    ]
    assert_contiguous_and_colocated(assignments, "family")


def test_computes_document_sizes_and_colocates_duplicate_texts(spark, tmp_path):
    rows = [
        *((key, generate_text(key % 150)) for key in range(200)),
        *make_edge_case_rows(),
    ]
    sharded_df = balanced_shards(
        spark,
        save_tables(
            tmp_path,
            documents=with_conflicting_columns(create_documents_df(spark, rows)),
        ),
    )
    encoded = ((key, (text or "").encode()) for key, text in rows)
    expected = [
        (key, len(text) + 16, zlib.crc32(text), "bytes", None) for key, text in encoded
    ]
    assert sort_rows(collect_rows(sharded_df.drop("shard", "slot"))) == sort_rows(
        expected
    )
    assert_contiguous_and_colocated(sharded_df.collect(), "text_crc32")


def test_writes_shard_files_in_slot_order(spark, tmp_path):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_shards(
            assign_shards(spark.range(100), lit(1), col("id"), col("id"), 2),
            str(tmp_path / "out"),
        )
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    assert len(files) > 1 and pq.read_table(files)["slot"].to_pylist() == list(
        range(50)
    )


def test_empty_input(spark):
    assert collect_shard_assignments(spark, []) == []
