"""Test that estimates meet their documented error bounds, even on inputs large enough to make the sketches lossy."""

from bisect import bisect_left, bisect_right
from itertools import combinations
from math import sqrt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from tests.awkward import generate_edge_case_tables
from tests.support import append_to_tables, collect_rows, run_sql
from tillroll import Shop, estimates, loading
from tillroll.estimates.sketches import estimate_active_buyers_from_sketches
from tillroll.loading.generate import SyntheticShop
from tillroll.sources.published import read_published
from tillroll.sources.versions import get_current_folder

LINE_ITEMS_SQL = "(FROM shop_orders JOIN shop_order_items USING (order_id) WHERE status = 'completed')"
SALES_SQL = f"""(
    SELECT order_id, customer_id, order_date, shipping_country, sum(quantity * unit_price)::DOUBLE AS worth
    FROM {LINE_ITEMS_SQL} GROUP BY ALL
)"""


@pytest.fixture(scope="module", params=["awkward", "large"])
def shop(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp(request.param)
    if request.param == "awkward":
        return append_to_tables(folder, **generate_edge_case_tables(seed=7))
    synthetic_shop = SyntheticShop(
        spark, customer_count=60_000, product_count=50_000
    ).as_shop()
    skewed_product_id = floor(F.pow(50_000, col("product_id") / 50_000))
    order_items_df = synthetic_shop.order_items.withColumn(
        "product_id", skewed_product_id
    )
    loading.write_tables(
        spark, synthetic_shop.with_tables(shop_order_items=order_items_df), str(folder)
    )
    return get_current_folder(spark, str(folder))


def assert_quantiles(estimated, percentiles, values):
    count = len(values)
    assert (
        values[0] <= estimated[0]
        and estimated == sorted(estimated)
        and estimated[-1] <= values[-1]
    )
    for value, percentile in zip(estimated, percentiles, strict=True):
        assert bisect_left(values, value) <= (percentile / 100 + 0.005) * count + 1
        assert bisect_right(values, value) >= (percentile / 100 - 0.005) * count - 1


def test_active_buyers_are_within_five_percent_and_reproducible_from_saved_sketches(
    spark, shop, output
):
    exact = run_sql(
        """
        SELECT period, country, count(*), count(DISTINCT customer_id)
        FROM shop_orders,
             unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) periods (period),
             unnest([shipping_country, NULL]) countries (country)
        WHERE status = 'completed' AND order_date IS NOT NULL
        GROUP BY ALL
        """,
        shop,
    )
    actual = collect_rows(estimates.approx_active_buyers(spark, shop, output))
    estimated = {row[:3]: row[3] for row in actual}
    assert len(actual) == exact.num_rows
    for *group_key, buyer_count in collect_rows(exact):
        assert estimated[tuple(group_key)] == pytest.approx(
            buyer_count, rel=0.05, abs=2
        )
    recomputed = collect_rows(
        estimate_active_buyers_from_sketches(
            read_published(spark, output, "buyer_sketches")
        )
    )
    assert {row[:3]: row[3] for row in recomputed} == pytest.approx(estimated, rel=0.02)


def test_order_value_quantile_rank_error_is_within_half_a_percent(spark, shop):
    statement = f"""
        SELECT shipping_country, segment, list(worth ORDER BY worth)
        FROM {SALES_SQL} JOIN shop_customers USING (customer_id) GROUP BY ALL HAVING count(*) >= 5
    """
    exact = {
        (country, segment): values
        for country, segment, values in collect_rows(run_sql(statement, shop))
    }
    actual = collect_rows(estimates.approx_order_value_quantiles(spark, shop))
    assert sorted(row[:3] for row in actual) == sorted(
        (*group_key, len(values)) for group_key, values in exact.items()
    )
    for country, segment, _, *quantiles in actual:
        assert_quantiles(quantiles, (50, 90, 99), exact[country, segment])


def test_ltv_cut_point_rank_error_is_within_half_a_percent(spark, shop):
    statement = f"""
        SELECT sum(quantity * unit_price)::DOUBLE
        FROM {LINE_ITEMS_SQL} JOIN shop_customers USING (customer_id) GROUP BY customer_id ORDER BY 1
    """
    values = [value for value, in collect_rows(run_sql(statement, shop))]
    percentiles, counts, cut_points = zip(
        *sorted(collect_rows(estimates.approx_ltv_cut_points(spark, shop)))
    )
    assert percentiles == (10, 25, 50, 75, 90, 95, 99) and set(counts) == {len(values)}
    assert_quantiles(list(cut_points), percentiles, values)


def test_best_sellers_include_frequent_and_exclude_rare_products(spark, shop):
    statement = f"""
        SELECT year(order_date) AS year, product_id, count(*), sum(count(*)) OVER (PARTITION BY year)::BIGINT
        FROM {LINE_ITEMS_SQL} WHERE order_date IS NOT NULL GROUP BY 1, 2
    """
    best_sellers = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_best_sellers(spark, shop))
    }
    assert best_sellers
    for year, product_id, line_count, yearly_line_count in collect_rows(
        run_sql(statement, shop)
    ):
        if (year, product_id) in best_sellers:
            assert line_count >= 0.004 * yearly_line_count
            assert best_sellers[year, product_id] == (
                yearly_line_count,
                pytest.approx(line_count, abs=0.0005 * yearly_line_count),
            )
        else:
            assert line_count < 0.005 * yearly_line_count


def test_buyer_overlap_error_is_within_five_percent_of_union_size(spark, shop):
    statement = f"SELECT category, list(customer_id) FROM {LINE_ITEMS_SQL} JOIN shop_products USING (product_id) GROUP BY 1"
    buyers = {
        category: set(customers)
        for category, customers in collect_rows(run_sql(statement, shop))
    }
    actual = sorted(collect_rows(estimates.approx_category_buyer_overlap(spark, shop)))
    assert [row[:2] for row in actual] == list(combinations(sorted(buyers), 2))
    for a, b, estimated_union, estimated_intersection in actual:
        union_size = len(buyers[a] | buyers[b])
        intersection_size = len(buyers[a] & buyers[b])
        assert 0 <= estimated_intersection <= estimated_union and (
            estimated_union,
            estimated_intersection,
        ) == pytest.approx(
            (union_size, intersection_size), abs=max(2, 0.05 * union_size)
        )


def test_sample_keeps_all_line_items_per_order_and_estimates_revenue(
    spark, shop, output
):
    actual = sorted(
        collect_rows(estimates.sampled_revenue_estimate(spark, shop, output))
    )
    yearly_stats_sql = f"""
        SELECT year(order_date), count(*), sum(worth), sum(worth ^ 2)
        FROM {SALES_SQL} WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
    """
    sample_folder = get_current_folder(spark, output)
    population_stats = collect_rows(run_sql(yearly_stats_sql, shop))
    sample_stats = collect_rows(run_sql(yearly_stats_sql, sample_folder))
    for row, (year, count, revenue, sum_of_squares), sample_row in zip(
        actual, population_stats, sample_stats, strict=True
    ):
        assert row == (year, count, sample_row[1], pytest.approx(10 * sample_row[2]))
        assert abs(row[2] - count / 10) <= 1 + 1.5 * sqrt(count) and abs(
            row[3] - revenue
        ) <= 18 * sqrt(sum_of_squares)

    sampled_order_ids = {
        order_id
        for order_id, in collect_rows(
            run_sql("SELECT order_id FROM shop_orders", sample_folder)
        )
    }
    order_items_sql = "SELECT item_id, order_id FROM shop_order_items ORDER BY 1"
    assert collect_rows(run_sql(order_items_sql, sample_folder)) == [
        row
        for row in collect_rows(run_sql(order_items_sql, shop))
        if row[1] in sampled_order_ids
    ]

    source_shop = Shop(spark, shop)
    repartitioned_shop = source_shop.with_tables(
        shop_orders=source_shop.orders.repartition(5)
    )
    assert (
        sorted(
            collect_rows(estimates.sampled_revenue_estimate(spark, repartitioned_shop))
        )
        == actual
    )
