"""Test SimHash groups against bit-by-bit reference fingerprints and a brute-force pairwise comparison."""

from itertools import combinations
from random import Random
from re import findall, sub
from unittest.mock import patch

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    save_tables,
    with_conflicting_columns,
)
from tests.support import collect_rows
from tillroll.llm.bktree import BKTree
from tillroll.llm.queries import simhash_groups
from tillroll.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
)

UINT64_MASK = (1 << 64) - 1


def reference_fingerprint(text):
    words = findall(
        r"[^\x20\x09-\x0D]+", sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 3] for start in range(max(1, len(words) - 2)) if words
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= radius
    ]


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def generate_fingerprint_cluster(seed, size, max_bit_flips):
    """Generate signed fingerprints within Hamming distance ``max_bit_flips`` of a random centre."""
    rng = Random(seed)
    centre = rng.getrandbits(64)
    fingerprints = {
        centre
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_bit_flips)))
        for _ in range(size)
    }
    return np.array(sorted(fingerprints), np.uint64).view(np.int64)


@pytest.fixture(scope="module")
def rows():
    originals = [generate_text(seed, words=600) for seed in range(20)]
    near_duplicates = [
        f"{text} {'extra ' * count}" for text in originals[:8] for count in range(1, 4)
    ]
    return [
        *enumerate(
            [
                *near_duplicates,
                *originals,
                originals[0].upper(),
                originals[1].replace(" ", "\n\t"),
            ]
        ),
        *make_edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def expected(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = [fingerprint for _, fingerprint in doc_fingerprints]
    components = reference_components(
        fingerprints, find_pairs_within_radius(fingerprints, 2)
    )
    assert max(map(len, components.values())) > 1
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    i
                    for i, other in doc_fingerprints
                    if other in components[fingerprint] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.mark.parametrize("radius", [0, 2, 5, 64])
def test_bktree_radius_search_matches_brute_force(radius):
    indexed = np.r_[
        generate_fingerprint_cluster(1, 300, 6),
        generate_fingerprint_cluster(2, 100, 40),
        0,
        -1,
    ]
    probes = np.r_[generate_fingerprint_cluster(1, 400, 3), -1]
    actual = zip(
        *(side.tolist() for side in BKTree.build(indexed).search(probes, radius))
    )
    pairs = ((p, s) for p in probes.tolist() for s in indexed.tolist())
    assert sorted(actual) == sorted(
        (p, s) for p, s in pairs if ((p ^ s) & UINT64_MASK).bit_count() <= radius
    )


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_splitting_skewed_buckets_preserves_connected_components(spark, broadcast_rows):
    fingerprints = np.r_[
        generate_fingerprint_cluster(3, 700, 4),
        generate_fingerprint_cluster(4, 200, 30),
    ].tolist()
    with patch("tillroll.operators.joins.BROADCAST_ROWS", broadcast_rows):
        edges = collect_rows(
            find_hamming_edges(
                spark.createDataFrame(zip(fingerprints), "fingerprint long"),
                2,
                shard_size=64,
            )
        )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_pairs_within_radius(fingerprints, 2)
    )


def test_groups_match_brute_force(spark, tmp_path, rows, expected):
    folder = save_tables(
        tmp_path, documents=with_conflicting_columns(create_documents_df(spark, rows))
    )
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in expected
    ]
    assert sort_rows(collect_rows(simhash_groups(spark, folder))) == sort_rows(
        expected_hex
    )


def test_deduplication_keeps_one_row_per_group(spark, rows, expected):
    corpus = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(corpus)
    assert deduplicated_df.columns == corpus.columns
    canonical_rows = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, canonical_id in expected
        if doc_id == canonical_id
    }
    assert sort_rows(
        (doc_id, reference_fingerprint(text))
        for doc_id, text, *_ in collect_rows(deduplicated_df)
    ) == sort_rows(canonical_rows)


def test_empty_input(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
