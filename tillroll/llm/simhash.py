"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and sharded BK-trees.

Grouping scans the texts once and never shuffles them. Fingerprints are deduplicated first, so exact copies add
no search cost. Distinct fingerprints are sharded so that any two within the Hamming radius share a shard. Each
shard is indexed as a BK-tree, and the trees are sent to the tasks that hold their probe fingerprints.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    map_from_arrays,
    min_by,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillroll.llm.bktree import BKTree
from tillroll.llm.rows import document_key, filter_documents_by_key
from tillroll.llm.tasks import ship_library, slice_text_batch
from tillroll.operators.components import connected_components
from tillroll.operators.joins import broadcast_if_small, join_parent
from tillroll.sources.scratch import materialize

SHINGLE_SEED = 42

_HASH_BATCH_SIZE = 1 << 15
_PROBE_BLOCKS = 4


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 4096,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` in its group.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``. The search is
    exact; ``shard_size``, the target number of fingerprints per tree, affects only performance.

    Null and blank texts have fingerprint zero and are matched like any other. Texts are never truncated.
    Duplicate rows are all returned. Null ids are ignored when taking the minimum, so ``component_id`` is null only
    if every ``doc_id`` in the group is null. Empty input returns an empty result.
    """
    grouped = _assign_duplicate_groups(
        documents, shingle_words, max_distance, shard_size
    )
    group_stats = grouped.groupBy("group").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("members")
    )
    return join_parent(
        grouped, group_stats.filter("members > 1"), "group", "left"
    ).select(
        "doc_id", "fingerprint", coalesce("first_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 4096,
) -> DataFrame:
    """Deduplicate each group from ``near_duplicate_groups``, keeping the row with the smallest ``doc_id``.

    Null ids sort last and ties are broken by text hash. Among rows with equal id and text, an arbitrary one is kept.
    """
    grouped = _assign_duplicate_groups(
        documents, shingle_words, max_distance, shard_size
    )
    sort_key = struct(isnull("doc_id"), "doc_id", "key")
    canonical_keys = grouped.groupBy("group").agg(
        min_by("key", sort_key).alias("keeper"), count("*").alias("members")
    )
    duplicate_keys = materialize(
        join_parent(grouped, canonical_keys.filter("members > 1"), "group")
        .groupBy("doc_id", "key", (col("key") == col("keeper")).alias("stays"))
        .agg(count("*").alias("repeats"))
        .filter("NOT stays OR repeats > 1")
    )
    unique_docs = filter_documents_by_key(documents, duplicate_keys, "anti")
    keys_to_restore = duplicate_keys.filter("stays")
    if keys_to_restore.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_documents_by_key(documents, keys_to_restore, "semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def compute_simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash of a UTF-8 text as a signed integer: the bits set in over half of its shingle hashes.

    Lowercasing and whitespace splitting are ASCII-only. A text shorter than ``shingle_words`` forms one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, shard_size: int = 4096
) -> DataFrame:
    """Return edges ``(a, b)`` over distinct fingerprints with the same connectivity as all pairs within ``radius``.

    Each search emits a spanning forest of its matches, so the edge count is linear in the size of a dense cluster.
    Searching costs far more than building, so each tree is built once and probed by several tasks. Trees are
    broadcast if the total node count is small enough, and shuffled otherwise.
    """
    if not 0 <= radius < shard_size.bit_length():
        raise ValueError(
            "radius must not be negative, and shard_size must be at least 2 ** radius"
        )
    ship_library(fingerprints.sparkSession)
    bucketed, row_count = _assign_buckets(fingerprints, radius, shard_size)
    shard = pmod("bucket", lit(max(1, ceil(row_count / shard_size)))).alias("shard")
    block = pmod(xxhash64("fingerprint"), lit(_PROBE_BLOCKS)).alias("block")
    fingerprint_set = collect_set("fingerprint").alias("fingerprints")
    trees = (
        bucketed.groupBy(shard)
        .agg(fingerprint_set)
        .mapInArrow(_build_bk_trees, "shard long, nodes binary, edges binary")
    )

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probes, nodes, edges in zip(
                batch["fingerprints"], batch["nodes"], batch["edges"]
            ):
                tree = BKTree(
                    np.frombuffer(nodes.as_py(), np.int64),
                    np.frombuffer(edges.as_py(), np.int64),
                )
                yield pa.record_batch(
                    _to_star_edges(*tree.search(probes.values.to_numpy(), radius)),
                    ["a", "b"],
                )

    probe_blocks = bucketed.groupBy(shard, block).agg(fingerprint_set)
    return probe_blocks.join(broadcast_if_small(trees, row_count), "shard").mapInArrow(
        search_trees, "a long, b long"
    )


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, radius: int, shard_size: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, ``fingerprint`` and ``group``, its component's representative fingerprint."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    ship_library(documents.sparkSession)

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        encoded = (
            text
            for chunk in slice_text_batch(texts)
            for text in chunk.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(
            [compute_simhash(text, shingle_words) for text in encoded], pa.int64()
        )

    fingerprints = materialize(
        documents.select(
            "doc_id", document_key().alias("key"), simhash("text").alias("fingerprint")
        )
    )
    edges = find_hamming_edges(
        fingerprints.select("fingerprint").distinct(), radius, shard_size
    )
    labels = connected_components(edges).toDF("fingerprint", "component")
    return join_parent(fingerprints, labels, "fingerprint", "left").select(
        *fingerprints.columns, coalesce("component", "fingerprint").alias("group")
    )


def _assign_buckets(
    fingerprints: DataFrame, radius: int, max_size: int
) -> tuple[DataFrame, int]:
    """Return ``(bucket, fingerprint)`` rows and their count, such that any pair within ``radius`` shares a bucket.

    Such a pair must agree on one of ``radius + 1`` bit blocks, so buckets are keyed by block mask and value.
    Buckets larger than ``max_size`` are split recursively on their unmasked bits. Splitting stops at the latest
    when those bits can represent no more than ``max_size`` values. Singleton buckets are dropped.
    """
    pending, masks = fingerprints.select(
        "fingerprint", lit(0).cast("long").alias("mask")
    ), [0]
    should_split = (col("members") > max_size) & (
        bit_count(bitwise_not("mask")) >= max_size.bit_length()
    )
    final_buckets, row_count = [], 0
    while masks:
        refined_masks = map_from_arrays(
            lit(masks).cast("array<long>"),
            array(
                *(
                    lit(_refine_mask(mask, radius + 1)).cast("array<long>")
                    for mask in masks
                )
            ),
        )
        keyed = pending.select(
            "fingerprint", explode(refined_masks[col("mask")]).alias("mask")
        )
        keyed = keyed.withColumn(
            "bucket", xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
        )
        bucket_sizes = (
            keyed.groupBy("bucket")
            .agg(count("*").alias("members"))
            .filter("members > 1")
        )
        flagged = materialize(
            join_parent(keyed, bucket_sizes, "bucket").withColumn(
                "crowded", should_split
            )
        )
        mask_counts = flagged.groupBy("mask", "crowded").count().collect()
        final_buckets.append(
            flagged.filter("NOT crowded").select("bucket", "fingerprint")
        )
        row_count += sum(row["count"] for row in mask_counts if not row.crowded)
        pending, masks = flagged.filter("crowded"), [
            row.mask for row in mask_counts if row.crowded
        ]
    return reduce(DataFrame.union, final_buckets), row_count


def _refine_mask(mask: int, num_blocks: int) -> list[int]:
    """Split the unset bits evenly into ``num_blocks`` and return ``mask`` ORed with each, as signed 64-bit integers."""
    unset_bits = [
        bit
        for bit in [*(1 << shift for shift in range(63)), -1 << 63]
        if not mask & bit
    ]
    return [mask | sum(unset_bits[block::num_blocks]) for block in range(num_blocks)]


def _build_bk_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = [
            BKTree.build(fingerprints.values.to_numpy())
            for fingerprints in batch["fingerprints"]
        ]
        nodes = pa.array([tree.nodes.tobytes() for tree in trees], pa.binary())
        edges = pa.array([tree.edges.tobytes() for tree in trees], pa.binary())
        yield pa.record_batch({"shard": batch["shard"], "nodes": nodes, "edges": edges})


def _to_star_edges(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Reduce an edge list to star graphs that connect each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (needs_merge := root[left] != root[right]).any():
        left = root[left[needs_merge]]
        right = root[right[needs_merge]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    is_leaf = nodes != nodes[root]
    return [nodes[root][is_leaf], nodes[is_leaf]]
