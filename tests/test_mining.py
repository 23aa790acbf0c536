"""Test co-occurrence, itemset, sequence and graph operators against brute-force results."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    floor,
    lit,
    sequence,
    transform,
    when,
)

from tests.awkward import generate_edge_case_tables
from tests.support import (
    as_on_a_cluster,
    append_to_tables,
    collect_rows,
    run_sql,
    collect_stage_metrics,
)
from tillroll.analyses import product_centrality
from tillroll.operators.components import connected_components
from tillroll.operators.cooccurrence import co_occurrences
from tillroll.operators.itemsets import frequent_itemsets
from tillroll.operators.pagerank import pagerank
from tillroll.operators.sequences import frequent_sequences, item_days
from tillroll.sources.scratch import materialize


@pytest.fixture(scope="module")
def baskets():
    """Return many small baskets and a few large ones. Higher item IDs appear only in the large baskets."""
    rng = Random(3)
    small_baskets = [
        set(rng.choices(range(14), range(14, 0, -1), k=rng.randint(1, 6)))
        for _ in range(120)
    ]
    return small_baskets + [
        set(rng.sample(range(26), size)) for size in (26, 22, 22, 18, 15, 12, 12)
    ]


@pytest.fixture(scope="module")
def members(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return materialize(spark.createDataFrame(rows, "group long, item long"))


def count_itemsets(baskets, size):
    return Counter(
        itemset for basket in baskets for itemset in combinations(sorted(basket), size)
    )


def exact_pagerank(edges, damping=0.85):
    nodes = sorted({node for a, b, _ in edges for node in (a, b)})
    node_index = {node: position for position, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[node_index[a], node_index[b]] = weights[
            node_index[b], node_index[a]
        ] = weight
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * weights / weights.sum(axis=0), teleport
    )
    return list(zip(nodes, (weights > 0).sum(axis=0), weights.sum(axis=0), scores))


def assert_close_to_exact(actual, edges):
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.001)) for row in exact_pagerank(edges)
    ]
    assert sorted(actual) == expected
    assert sum(score for *_, score in actual) == pytest.approx(1, abs=1e-9)


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard", "min_groups"),
    [
        (1, Fraction(0), 1),
        (5, Fraction(0), 1),
        (3, Fraction(1, 10), 1),
        (1, Fraction(1, 5), 6),
    ],
)
@pytest.mark.parametrize("giants", [2, 63])
def test_co_occurrences_match_brute_force(
    spark, baskets, members, giants, min_shared, min_jaccard, min_groups
):
    item_counts = Counter(item for basket in baskets for item in basket)
    expected = [
        (a, b, item_counts[a], item_counts[b], pair_count)
        for (a, b), pair_count in count_itemsets(baskets, 2).items()
        if pair_count >= min_shared
        and Fraction(pair_count, item_counts[a] + item_counts[b] - pair_count)
        >= min_jaccard
        and min(item_counts[a], item_counts[b]) >= min_groups
    ]
    with as_on_a_cluster(spark), patch(
        "tillroll.operators.cooccurrence.MAX_GIANTS", giants
    ):
        pairs_df = co_occurrences(members, min_shared, min_jaccard, min_groups)
        assert sorted(
            collect_rows(
                pairs_df.select("item_a", "item_b", "groups_a", "groups_b", "shared")
            )
        ) == sorted(expected)


def test_skewed_group_is_counted_without_enumerating_pairs(spark):
    """Enumerating all pairs in the skewed group would produce 20 billion rows."""
    items_df = spark.range(200_000).select(col("id").alias("item"))
    two_item_groups_df = items_df.select(floor(col("item") / 2).alias("group"), "item")
    pairs_df = co_occurrences(
        two_item_groups_df.union(items_df.select(lit(-1), "item")), min_shared=2
    )
    assert collect_rows(
        pairs_df.groupBy("shared", col("item_b") - col("item_a")).count()
    ) == [(2, 1, 100_000)]


@pytest.mark.parametrize("accounts", [2, 5])
def test_shuffle_scales_linearly_when_accounts_buy_every_product(spark, accounts):
    """Only products 0 and 1 meet the Jaccard threshold as a pair, because they have few other buyers."""

    def count_shuffled_rows(num_products):
        items_df = spark.range(num_products).select(col("id").alias("item"))
        num_other_buyers = when(col("item") < 2, 1).otherwise(5 * accounts)
        other_buyers = transform(
            sequence(lit(1), num_other_buyers), lambda buyer: 100 * col("item") + buyer
        )
        buyers = concat(other_buyers, sequence(lit(-accounts), lit(-1)))
        purchases_df = materialize(
            items_df.select(explode(buyers).alias("group"), "item")
        )

        def check_pairs():
            pairs_df = co_occurrences(purchases_df, min_jaccard=Fraction(1, 5))
            assert collect_rows(pairs_df.select("item_a", "item_b", "shared")) == [
                (0, 1, accounts)
            ]

        return collect_stage_metrics(spark, check_pairs).rows_shuffled

    assert count_shuffled_rows(8_000) < 2.1 * count_shuffled_rows(4_000)


def test_frequent_itemsets_match_brute_force(spark, baskets, members):
    expected = {
        items: n
        for size in range(2, 6)
        for items, n in count_itemsets(baskets, size).items()
        if n >= 5
    }
    assert max(map(len, expected)) == 5
    with as_on_a_cluster(spark):
        actual = collect_rows(frequent_itemsets(members, min_count=5, max_size=5))
    assert sorted((tuple(items), n) for items, n in actual) == sorted(expected.items())


def test_frequent_sequences_match_brute_force(spark):
    rng = Random(4)
    events = [
        (rng.choice([0] * 5 + list(range(40))), rng.randrange(7), rng.randrange(6))
        for _ in range(420)
    ]
    histories = defaultdict(set)
    for group, item, day in events:
        histories[group].add((day, item))
    support_counts = Counter()
    for history in histories.values():
        candidates = (
            seq for length in (2, 3) for seq in combinations(sorted(history), length)
        )
        strictly_ordered = (
            seq for seq in candidates if all(a[0] < b[0] for a, b in pairwise(seq))
        )
        support_counts.update(
            {tuple(item for _, item in seq) for seq in strictly_ordered}
        )
    expected = {items: n for items, n in support_counts.items() if n >= 9}
    assert max(map(len, expected)) == 3 and len(expected) < len(support_counts)

    with as_on_a_cluster(spark):
        item_days_df = materialize(
            item_days(spark.createDataFrame(events, "group long, item long, day int"))
        )
        actual = collect_rows(
            frequent_sequences(item_days_df, min_count=9, max_length=3)
        )
    assert sorted((tuple(items), n) for items, n in actual) == sorted(expected.items())


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = Random(7).sample(range(-150, 150), 300)
    edges = [
        *pairwise(chain),
        *((1_000, leaf) for leaf in range(1_001, 1_400)),
        (5_000, 5_000),
        (7_001, 7_000),
    ]
    components = defaultdict(set)
    for node, label in collect_rows(
        connected_components(spark.createDataFrame(edges, "x long, y long"))
    ):
        components[label].add(node)
    assert sorted(components.values(), key=min) == [
        set(chain),
        set(range(1_000, 1_400)),
        {5_000},
        {7_000, 7_001},
    ]
    assert all(label in nodes for label, nodes in components.items())


def test_pagerank_is_within_tolerance_on_slow_mixing_graphs(spark):
    star = [(0, leaf, 1 + leaf % 3) for leaf in range(1, 120)]
    chain = [
        (node, node + 1, 1_000 if node % 7 == 0 else 1) for node in range(200, 260)
    ]
    edges = [*star, *chain, (300, 301, 2)]
    with as_on_a_cluster(spark):
        actual = collect_rows(
            pagerank(spark.createDataFrame(edges, "a long, b long, weight long"))
        )
    assert_close_to_exact(actual, edges)


def test_product_centrality_matches_exact_pagerank_on_co_purchase_graph(
    spark, tmp_path
):
    shop_dir = append_to_tables(tmp_path, **generate_edge_case_tables(seed=3))
    basket_query = "SELECT list(product_id) FROM shop_orders JOIN shop_order_items USING (order_id)"
    basket_rows = collect_rows(
        run_sql(
            f"{basket_query} WHERE status = 'completed' GROUP BY order_id", shop_dir
        )
    )
    edges = [
        (a, b, n)
        for (a, b), n in count_itemsets(
            [set(products) for products, in basket_rows], 2
        ).items()
        if n >= 2
    ]
    assert_close_to_exact(collect_rows(product_centrality(spark, shop_dir)), edges)
