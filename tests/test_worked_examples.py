"""Check jobs on small synthetic inputs against results calculated by hand from their rules, without SQL."""

from datetime import date
from itertools import product
from math import log

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    assert_same_rows,
    utc_timestamp,
    run_checks_concurrently,
    append_to_tables,
    collect_rows,
)
from tillroll import analyses, loading, quality, reports, streaming
from tillroll.recipes import calculating
from tillroll.schema import TABLES

iso_date = date.fromisoformat
DAY = "2023-01-10"
NOON = utc_timestamp("2024-02-01 12:00")
CUSTOMERS = [
    (1, "A", "", "US", DAY, "retail"),
    (2, "B", "", "US", DAY, "retail"),
    (3, "C", "", "UK", None, "wholesale"),
]
PRODUCTS = [
    (1, "", "Books", "10.00", "4.00"),
    (2, "", "Books", "10.00", "4.00"),
    (3, "", "Beauty", "20.00", "15.00"),
]
MANY_CUSTOMERS = [(key, "", "", "US", None, "retail") for key in range(1, 6)]


def order(customer, day, *lines, status="completed", to="US"):
    """Build an order whose lines are ``(product, quantity, price)`` tuples."""
    return customer, day, status, to, lines


def make_sale(customer, day, amount, **order_kwargs):
    return order(customer, day, (1, 1, amount), **order_kwargs)


def make_basket_order(*product_ids, customer=1, day=DAY):
    return order(customer, day, *((product_id, 1, 1) for product_id in product_ids))


def shop(*orders, **overrides):
    """Build shop tables with order IDs starting at 1, defaulting to three customers and three products."""
    lines = [
        (order_id, *line)
        for order_id, (*_, order_lines) in enumerate(orders, 1)
        for line in order_lines
    ]
    return {
        "shop_customers": CUSTOMERS,
        "shop_products": PRODUCTS,
        "shop_orders": [
            (order_id, *header) for order_id, (*header, _) in enumerate(orders, 1)
        ],
        "shop_order_items": [
            (item_id, *line, f"{price:.2f}")
            for item_id, (*line, price) in enumerate(lines)
        ],
        **overrides,
    }


def make_completion_event(message_id, order_id, event_time, status="completed"):
    return message_id, NOON, utc_timestamp(event_time), order_id, 1, DAY, status, "US"


# The invalid values are synthetic test data.
RAW_TABLES = {
    "staged_orders": [
        *[(1, NOON, 7, 1, "2024-02-30", "completed", "US")] * 2,
        (2, NOON, 7, 1, "2024-02-29", None, ""),
        (3, NOON, None, 1, " 2024-01-01", "completed", "US"),
        (4, NOON, None, 1, None, "completed", "US"),
    ],
    "staged_products": [
        (1, NOON, 1, "", "", float("nan"), -0.001),
        (2, NOON, 2, "", "", 9_999_999_999.99, 1e10 - 0.004),
    ],
}
RAW_NULL_COUNTS = {
    ("orders", "order_id"): 2,
    ("orders", "order_date"): 1,
    ("orders", "status"): 1,
}

EXAMPLES = {
    analyses.cohort_value_curves: (
        shop(
            make_sale(1, DAY, 10),
            order(9, DAY),
            make_sale(1, "2023-03-01", 4),
            make_sale(2, "2023-03-31", 5),
        ),
        [
            ("2023-01", 0, 2, 2, 10.0, 5.0),
            ("2023-01", 1, 2, 0, 0.0, 5.0),
            ("2023-01", 2, 2, 1, 4.0, 7.0),
            ("2023-03", 0, 1, 1, 5.0, 5.0),
        ],
    ),
    analyses.cross_border_flows: (
        shop(
            make_sale(1, DAY, 10),
            make_sale(1, None, 20),
            make_sale(2, DAY, 10, to="us"),
            make_sale(3, DAY, 0),
            make_sale(9, DAY, 5),
        ),
        [
            ("US", "US", False, 2, 1, 30.0, 0.75),
            ("US", "us", True, 1, 1, 10.0, 0.25),
            ("UK", "US", True, 1, 1, 0.0, None),
        ],
    ),
    analyses.customer_category_pivot: (
        shop(
            order(1, None, (1, 2, 5), (3, 1, 7), (9, 1, 1)),
            make_sale(2, DAY, 5, status="cancelled"),
            make_sale(9, DAY, 5),
        ),
        [
            (1, 0.0, 0.0, 0.0, 0.0, 10.0, 7.0, 1.0, 18.0),
            (2, *[0.0] * 8),
            (3, *[0.0] * 8),
        ],
    ),
    analyses.customer_growth_accounting: (
        shop(
            make_sale(1, DAY, 1),
            make_sale(2, DAY, 2),
            make_sale(1, "2023-02-01", 4),
            make_sale(2, "2023-04-30", 8),
        ),
        [
            ("2023-01", 2, 0, 0, 0, 3.0, 0.0),
            ("2023-02", 0, 1, 0, 1, 0.0, 4.0),
            ("2023-03", 0, 0, 0, 1, 0.0, 0.0),
            ("2023-04", 0, 0, 1, 0, 0.0, 8.0),
        ],
    ),
    analyses.customer_identity_groups: (
        shop(
            make_sale(1, DAY, 1),
            make_sale(3, None, 2),
            shop_customers=[
                (1, "Ann", "a@mail.test", "US", DAY, "retail"),
                (2, "Bo", " A@MAIL.test", "UK", DAY, "retail"),
                (3, "bo ", "none", "UK", DAY, "retail"),
                (4, "Bo", "none", "UK", None, "retail"),
            ],
        ),
        [(1, 1, 3, 3.0), (2, 1, 3, 3.0), (3, 1, 3, 3.0), (4, 4, 1, 0.0)],
    ),
    analyses.customer_lifetime_value: (
        shop(
            make_sale(1, DAY, 5),
            make_sale(1, None, -7),
            order(2, DAY),
            make_sale(3, None, 1),
            make_sale(9, DAY, 1),
        ),
        [
            (1, "retail", "US", 2, -2.0, iso_date(DAY), iso_date(DAY), "repeat"),
            (3, "wholesale", "UK", 1, 1.0, None, None, "one-time"),
        ],
    ),
    analyses.customer_ltv_quartiles: (
        shop(
            *(
                make_sale(key, None, amount)
                for key, amount in enumerate([9, 5, 5, 1, 7], 1)
            ),
            shop_customers=MANY_CUSTOMERS,
        ),
        [
            (4, "retail", 1.0, 1, 1),
            (2, "retail", 5.0, 1, 2),
            (3, "retail", 5.0, 2, 3),
            (5, "retail", 7.0, 3, 4),
            (1, "retail", 9.0, 4, 5),
        ],
    ),
    analyses.customer_order_sequence: (
        shop(
            make_sale(1, "2023-01-15", 6),
            make_sale(1, DAY, 2),
            make_sale(1, DAY, 4),
            make_sale(9, DAY, 0),
            make_sale(1, None, 9),
        ),
        [
            (2, 1, iso_date(DAY), 2.0, 1, None, 2.0, 0.5),
            (3, 1, iso_date(DAY), 4.0, 2, 0, 6.0, 1.0),
            (1, 1, iso_date("2023-01-15"), 6.0, 3, 5, 12.0, 1.5),
            (4, 9, iso_date(DAY), 0.0, 1, None, 0.0, None),
        ],
    ),
    analyses.customer_top_products: (
        shop(order(9, None, (1, 2, 3), (2, 1, 6), (3, 1, 4), (4, 1, 3), (5, 1, 1))),
        [
            (9, 1, 1, 2, 6.0, 0.3),
            (9, 2, 1, 1, 6.0, 0.3),
            (9, 3, 2, 1, 4.0, 0.2),
            (9, 4, 3, 1, 3.0, 0.15),
        ],
    ),
    analyses.daily_revenue_trend: (
        shop(
            make_sale(1, "2022-12-31", 3),
            make_sale(1, "2023-01-02", 4, to="UK"),
            make_sale(1, None, 9),
        ),
        [
            ("US", iso_date("2022-12-31"), 3.0, 3.0, 3.0, 3.0, None),
            ("US", iso_date("2023-01-01"), 0.0, 3.0, 3.0, 0.0, None),
            ("US", iso_date("2023-01-02"), 0.0, 3.0, 3.0, 0.0, None),
            ("UK", iso_date("2022-12-31"), 0.0, 0.0, 0.0, 0.0, None),
            ("UK", iso_date("2023-01-01"), 0.0, 0.0, 0.0, 0.0, None),
            ("UK", iso_date("2023-01-02"), 4.0, 4.0, 4.0, 4.0, None),
        ],
    ),
    analyses.frequent_product_sets: (
        shop(
            *[make_basket_order(10, 2, 2, 3)] * 5,
            *[make_basket_order(2, 4)] * 4,
            make_basket_order(2, 3),
        ),
        [
            ("2,3", 2, 6, 0.6),
            ("2,10", 2, 5, 0.5),
            ("3,10", 2, 5, 0.5),
            ("2,3,10", 3, 5, 0.5),
        ],
    ),
    analyses.frequent_purchase_sequences: (
        shop(
            *(make_basket_order(1, 2, customer=key) for key in range(25)),
            *(
                make_basket_order(1, customer=key, day="2023-01-11")
                for key in range(20)
            ),
            *(
                make_basket_order(3, customer=key, day="2023-01-12")
                for key in range(19)
            ),
        ),
        [("1,1", 2, 20, 0.8), ("2,1", 2, 20, 0.8)],
    ),
    analyses.ltv_quartile_migration: (
        shop(
            make_sale(1, "2022-12-31", 1),
            make_sale(2, "2022-01-01", 5),
            make_sale(1, DAY, 9),
            make_sale(3, DAY, 2),
            make_sale(3, "2024-01-01", 99),
        ),
        [
            ("retail", 1, 3, 1, 9.0),
            ("retail", 2, 2, 1, 0.0),
            ("wholesale", 0, 1, 1, 2.0),
        ],
    ),
    analyses.net_revenue_after_returns: (
        shop(
            order(1, DAY, (1, 1, 2), (3, 1, 0), (9, 1, 5)),
            make_sale(1, DAY, 6),
            shop_returns=[(1, 1, "", None), (2, 1, "", DAY)],
        ),
        [
            ("2023-01", "Books", 8.0, 2.0, 6.0, 0.25),
            ("2023-01", "Beauty", 0.0, 0.0, 0.0, None),
        ],
    ),
    analyses.order_baskets: (
        shop(
            order(3, None, (1, 2, 5), (1, 2, 5), (9, -1, 3)),
            order(1, DAY),
            make_sale(9, DAY, 1),
        ),
        [(1, "US", "wholesale", 3, 3, 17.0)],
    ),
    analyses.order_status_mix: (
        shop(
            *(
                make_sale(9, DAY, 3, status=status)
                for status in ("completed", "cancelled", "Completed")
            ),
            order(1, DAY, status="processing"),
        ),
        [("2023-01", "US", 1, 1, 1, 1, 3.0, 0.0, 0.25)],
    ),
    analyses.order_value_outliers: (
        shop(
            *(make_sale(1, None, amount) for amount in (1, 2, 3, 3, 3, 4, 10, 10.01)),
            *(make_sale(3, DAY, amount) for amount in (1, 1, 1, 99)),
        ),
        [(8, "US", "retail", 10.01, 2.0, 4.0)],
    ),
    analyses.price_elasticity: (
        shop(
            order(
                1,
                None,
                *[(1, 2, 10), (2, 8, 5), (3, 1, 20), (3, 2, 20)] * 15,
                (1, 1, 0),
            )
        ),
        [("Books", 30, -2.0, log(2), 1.0), ("Beauty", 30, None, None, None)],
    ),
    analyses.price_realization: (
        shop(order(1, DAY, (1, 1, 10), (1, 2, 4), (2, 1, 0), (1, 0, 1), (9, 1, 1))),
        [("Books", "2023-01", 3, 2, 1, 18.0, 40.0, 0.45)],
    ),
    analyses.price_volume_bridge: (
        shop(
            order(1, "2022-05-01", (1, 1, 1), (1, 1, 0.01), (3, 1, 7)),
            order(1, DAY, (1, 1, 2), (2, 1, 5)),
        ),
        [("Books", 1.01, 7.0, -0.51, 1.5, 5.0), ("Beauty", 7.0, 0.0, 0.0, 0.0, -7.0)],
    ),
    analyses.product_bundle_groups: (
        shop(
            *[
                make_basket_order(2, 1),
                make_basket_order(2, 3),
                make_basket_order(4, 5),
                make_basket_order(6, 7),
            ]
            * 3,
            *[make_basket_order(4), make_basket_order(6)] * 27,
            make_basket_order(6),
        ),
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 2), (5, 4, 2)],
    ),
    analyses.product_pair_affinity: (
        shop(
            *[make_basket_order(1, 2, 2)] * 5,
            *[make_basket_order(1, 3)] * 3,
            make_basket_order(4),
            make_basket_order(4),
        ),
        [(1, 2, 5, 0.625, 1.0, 1.25)],
    ),
    analyses.product_performance: (
        shop(order(1, DAY, (1, 2, 5), (9, 1, 1)), order(9, None, (1, 1, 5), (2, 1, 5))),
        [
            (1, "Books", 3, 15.0, 3.0, 2, 0.75, iso_date(DAY)),
            (2, "Books", 1, 5.0, 1.0, 1, 0.25, None),
            (3, "Beauty", 0, 0.0, 0.0, 0, None, None),
        ],
    ),
    analyses.product_rank_movers: (
        shop(
            order(1, DAY, (1, 1, 1), (2, 1, 2)),
            make_sale(1, "2023-02-01", 1),
            order(1, "2023-03-01", (2, 1, 2)),
        ),
        [
            (1, "2023-01", "Books", 1.0, 2, None, None),
            (2, "2023-01", "Books", 2.0, 1, None, None),
            (1, "2023-02", "Books", 1.0, 1, 2, 1),
            (2, "2023-03", "Books", 2.0, 1, None, None),
        ],
    ),
    analyses.product_return_rates: (
        shop(
            make_basket_order(1, 1, 2),
            make_basket_order(1),
            make_basket_order(1, 3),
            shop_returns=[(1, 1, "", None), (2, 1, "", None)],
        ),
        [
            (1, "Books", 3, 1, 1 / 3, 0.5, 2),
            (2, "Books", 1, 1, 1.0, 0.5, 1),
            (3, "Beauty", 1, 0, 0.0, 0.0, 1),
        ],
    ),
    analyses.return_reasons_by_category: (
        shop(
            make_basket_order(1, 2, 9),
            shop_returns=[
                *(
                    (key, 1, "Damaged", day)
                    for key, day in enumerate([DAY, "2023-01-13", "2023-01-09"])
                ),
                (3, 1, "damaged", None),
                (4, 9, "Damaged", DAY),
            ],
        ),
        [
            ("Books", "Damaged", 3, 0.75, 1.5, 3),
            ("Books", "damaged", 1, 0.25, None, None),
        ],
    ),
    analyses.revenue_concentration: (
        shop(
            *(
                make_sale(key, DAY, amount)
                for key, amount in enumerate([1, 1, 2, 6, -3, 50], 1)
            ),
            shop_customers=MANY_CUSTOMERS,
        ),
        [(2023, "retail", 4, 10.0, 0.6, 2, 0.4)],
    ),
    analyses.revenue_cube: (
        shop(
            order(1, DAY, (1, 1, 5), (3, 1, 20)),
            make_sale(1, DAY, 5),
            make_sale(9, DAY, 1),
            make_sale(1, None, 1),
        ),
        [
            (*dimensions, *totals)
            for dimensions in product([2023, None], ["US", None], ["retail", None])
            for totals in [
                ("Books", 10.0, 2.0, 2, 1),
                ("Beauty", 20.0, 5.0, 1, 1),
                (None, 30.0, 7.0, 2, 1),
            ]
        ],
    ),
    analyses.rolling_active_customers: (
        shop(
            order(1, "2023-01-01"),
            order(1, "2023-01-01"),
            order(9, "2023-01-31"),
            order(2, DAY, status="cancelled"),
        ),
        [
            (iso_date("2023-01-01"), 1, 1, 1, 1),
            *((date(2023, 1, day), 0, 1, 1, 1) for day in range(2, 31)),
            (iso_date("2023-01-31"), 1, 1, 2, 2),
        ],
    ),
    analyses.second_order_survival: (
        shop(
            *(
                order(key, f"2023-01-{day:02}")
                for key, day in [
                    (1, 1),
                    (1, 1),
                    (2, 1),
                    (2, 6),
                    (2, 20),
                    (3, 15),
                    (4, 16),
                ]
            ),
            order(9, "2023-12-31"),
            shop_customers=MANY_CUSTOMERS,
        ),
        [("retail", 0, 4, 1, 0.75), ("retail", 5, 2, 1, 0.375)],
    ),
    analyses.signup_conversion: (
        shop(
            order(1, "2023-01-09"),
            order(1, "2023-02-09"),
            order(2, "2023-02-10"),
            order(2, None),
            order(3, DAY),
        ),
        [("2023-01", "retail", 2, 2, 1, 30.5)],
    ),
    analyses.similar_products: (
        shop(
            *(
                make_basket_order(product_id, customer=customer_id)
                for product_id, buyer_count in [(1, 50), (2, 10), (3, 9), (4, 51)]
                for customer_id in range(buyer_count)
            )
        ),
        [(1, 2, 10, 0.2), (1, 4, 50, 50 / 51)],
    ),
    calculating.return_deadlines: (
        shop(order(1, DAY), order(1, "2023-12-31"), order(1, "2024-02-10")),
        [
            (1, iso_date(DAY), iso_date("2023-02-09")),
            (2, iso_date("2023-12-31"), iso_date("2023-12-31")),
            (3, iso_date("2024-02-10"), None),
        ],
    ),
    quality.check_column_types: (
        RAW_TABLES,
        [
            ("staged_orders", 1, "order_date", "bad_date", "2024-02-30"),
            ("staged_orders", 3, "order_date", "bad_date", " 2024-01-01"),
            ("staged_products", 1, "price", "bad_amount", None),
            ("staged_products", 2, "cost", "bad_amount", None),
        ],
    ),
    quality.check_primary_keys: (
        RAW_TABLES,
        [
            (
                table.staged_name,
                table.key,
                *((1, 2) if table.name == "orders" else (0, 0)),
            )
            for table in TABLES
        ],
    ),
    quality.check_not_null: (
        RAW_TABLES,
        [
            (
                table.staged_name,
                name,
                RAW_NULL_COUNTS.get((table.name, name), 0),
                len(RAW_TABLES.get(table.staged_name, ())),
            )
            for table in TABLES
            for name in table.columns
        ],
    ),
    quality.check_foreign_keys: (
        shop(
            make_basket_order(8, 9, 9, customer=9),
            make_basket_order(1),
            shop_returns=[(1, 7, "", None), (2, 7, "", None)],
        ),
        [
            ("shop_orders", "customer_id", 1, 1),
            ("shop_order_items", "order_id", 0, 0),
            ("shop_order_items", "product_id", 3, 2),
            ("shop_returns", "order_id", 2, 1),
        ],
    ),
    quality.check_value_domains: (
        shop(
            order(1, DAY, to=" us"),
            order(1, DAY, to=" us", status=""),
            order(1, DAY, to="US\N{NO-BREAK SPACE}"),
        ),
        [
            ("shop_orders", "shipping_country", " us", 2, "US"),
            ("shop_orders", "shipping_country", "US\N{NO-BREAK SPACE}", 1, None),
            ("shop_orders", "status", "", 1, None),
        ],
    ),
    quality.check_order_consistency: (
        shop(
            order(1, None),
            order(1, "2023-01-09", (1, 0, 1), (1, 1, -1)),
            make_sale(2, DAY, 0, status="cancelled"),
            make_sale(9, DAY, 1),
            shop_returns=[
                (1, 3, "", "2023-01-09"),
                (2, 3, "", "2023-02-10"),
                (3, 4, "", "2023-02-09"),
            ],
        ),
        [
            *((1, rule, 1) for rule in ("no_lines", "no_date")),
            *((2, rule, 1) for rule in ("bad_line", "before_signup")),
            *(
                (3, rule, 2)
                for rule in (
                    "several_returns",
                    "return_not_completed",
                    "return_before_order",
                    "late_return",
                )
            ),
        ],
    ),
    quality.duplicate_orders: (
        shop(
            make_basket_order(1, 1, 2),
            make_basket_order(1, 2, 2),
            order(1, DAY, (2, 1, 1), (1, 1, 1), (1, 1, 1), status="cancelled"),
            make_basket_order(1, 2, 1),
            make_basket_order(1, 1, 2, customer=2),
            *[make_basket_order(1, day=None), order(1, DAY)] * 2,
        ),
        [(3, 1, 1, 3.0), (4, 1, 1, 3.0)],
    ),
    loading.margin_at_historical_cost: (
        shop(
            staged_products=[
                (key, NOON, 1, None, None, None, cost)
                for key, cost in enumerate([9.0, 6.005, float("nan")])
            ],
            order_item_feed=[
                (1, NOON, utc_timestamp("2024-02-01 11:59"), None, 1, 1, "10.00"),
                *[(2, NOON, NOON, 7, 1, 2, "10.00")] * 2,
            ],
        ),
        [(1, 2, 30.0, 18.0, 13.98)],
    ),
    streaming.stream_return_matching: (
        {
            "staged_returns": [
                (key, NOON, key, key or None, "", "") for key in (0, 1, 1, 2, 3)
            ],
            "order_feed": [
                make_completion_event(1, 1, "2024-01-02 12:00"),
                make_completion_event(2, 1, "2024-01-20", "cancelled"),
                make_completion_event(3, 2, "2024-02-01 12:00"),
                make_completion_event(4, 2, "2024-01-20"),
                make_completion_event(5, 3, "2024-01-02 11:59:59.999999"),
                make_completion_event(6, 3, "2024-02-01 12:00:00.000001"),
                make_completion_event(7, None, "2024-01-20"),
            ],
        },
        [
            (0, 0, None, NOON, None, False),
            (1, 1, 1, NOON, utc_timestamp("2024-01-02 12:00"), True),
            (2, 2, 2, NOON, NOON, True),
            (3, 3, 3, NOON, None, False),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")
    return run_checks_concurrently(
        EXAMPLES,
        lambda job: collect_rows(
            job(spark, append_to_tables(root / job.__name__, **EXAMPLES[job][0]))
        ),
    )


@pytest.mark.parametrize("job", EXAMPLES, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(results, job):
    assert_same_rows(results[job].result(), EXAMPLES[job][1])


def test_int64_amount_overflow_raises_only_for_completed_orders(spark, tmp_path):
    def compute_revenue(status):
        overflow_orders = [
            order(1, DAY, (1, 2**62, 9), status=status),
            order(1, DAY, *[(1, 2**62, 0.01)] * 2, status=status),
        ]
        source = append_to_tables(
            tmp_path / status, **shop(make_sale(1, DAY, 5), *overflow_orders)
        )
        return collect_rows(
            reports.monthly_revenue_growth(spark, source).select("revenue")
        )

    assert compute_revenue("cancelled") == [(5.0,)]
    with pytest.raises(PySparkException, match="cannot be totalled"):
        compute_revenue("completed")
