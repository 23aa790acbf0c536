"""Reports that are published together find the sold lines without moving them."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import (
    as_on_a_cluster,
    assert_same_rows,
    append_to_tables,
    collect_rows,
    collect_stage_metrics,
)
from tillroll import Shop
from tillroll.plans.reuse import precompute
from tillroll.plans.sales import order_outcomes, sales, sold_lines
from tillroll.reports.publish import save_reports


def test_product_reports_do_not_shuffle_the_lines(spark, tmp_path):
    folder = append_to_tables(
        tmp_path,
        shop_products=[(1, "", "Books", "1.00", "0.50")],
        shop_orders=[
            (key, 1, "2023-01-01", "completed" if key % 4 else "cancelled", "US")
            for key in range(200)
        ],
        shop_order_items=[(key, key % 250, 1, 1, "1.00") for key in range(50_000)],
    )
    names = ["category_profitability", "monthly_revenue_growth"]
    saved = {}
    with as_on_a_cluster(spark):
        work = collect_stage_metrics(
            spark, lambda: saved.update(save_reports(Shop(spark, folder), None, names))
        )
    assert collect_rows(
        saved["category_profitability"].select(F.sum("gross_revenue"))
    ) == [(30_000.0,)]
    assert work.rows_shuffled < 10_000


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_sifted_lines_are_exactly_those_of_the_join(spark, tmp_path, broadcast_rows):
    """Orders repeat, are missing or have no id, and the crowded sieve holds back many sales."""
    orders = [
        (key, 1, None, "completed" if key % 3 else "cancelled", "US")
        for key in (*range(300), 1, 3)
    ]
    lines = [
        (number, key, 1, 2, "1.50")
        for number, key in enumerate([*range(5, 320), 1, 3, None] * 2)
    ]
    folder = append_to_tables(
        tmp_path,
        shop_orders=[*orders, (None, 1, None, "completed", "US")],
        shop_order_items=lines,
    )
    shop = Shop(spark, folder)
    with (
        patch("tillroll.operators.joins.BROADCAST_ROWS", broadcast_rows),
        patch.multiple(
            "tillroll.operators.sieve", PAGE_WORDS=1, _USUAL_KEYS_PER_WORD=32
        ),
    ):
        prepared = precompute(shop, order_outcomes)
        for dataset in (sales, sold_lines):
            assert_same_rows(
                collect_rows(dataset(prepared)), collect_rows(dataset(shop))
            )
