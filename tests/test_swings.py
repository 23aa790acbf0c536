"""Injected revenue anomalies are attributed to the slices they were injected into."""

from calendar import monthrange
from datetime import date
from itertools import product
from random import Random

import pytest

from tests.support import append_to_tables
from tillroll import Shop
from tillroll.analyses import revenue_change_drivers
from tillroll.analyses.swings import _find_anomalous_months
from tillroll.plans.sales import monthly_totals


@pytest.fixture(scope="module")
def explained(spark, tmp_path_factory):
    """Return revenue change drivers by ``(month, rank)`` for steady daily sales with three injected anomalies.

    From May on, sales rise for one product among UK wholesalers and for all Beauty shipped to France. In
    September only, nothing ships to the US.
    """
    rng = Random(9)
    customers = {1: "retail", 2: "wholesale"}
    products = {
        1: "Books",
        2: "Books",
        3: "Books",
        4: "Beauty",
        5: "Beauty",
        6: "Beauty",
    }
    orders, lines = [], []
    combinations = product(range(1, 13), ["US", "UK", "France"], customers, products)
    for key, (month, country, customer_id, product_id) in enumerate(combinations):
        quantity = 100 + month % 3 + rng.randrange(2)
        if month >= 5 and (country, customer_id, product_id) == ("UK", 2, 3):
            quantity += 900
        if month >= 5 and country == "France" and products[product_id] == "Beauty":
            quantity += 100
        if (month, country) != (9, "US"):
            orders.append(
                (key, customer_id, date(2023, month, 15), "completed", country)
            )
            lines.append(
                (key, key, product_id, quantity * monthrange(2023, month)[1], "1.00")
            )
    source = append_to_tables(
        tmp_path_factory.mktemp("swings"),
        shop_customers=[
            (key, "", "", "US", None, segment) for key, segment in customers.items()
        ],
        shop_products=[
            (key, "", category, "1.00", "0.50") for key, category in products.items()
        ],
        shop_orders=[
            *orders,
            (-1, 1, None, "completed", "US"),
            (-2, 1, date(2023, 3, 1), "cancelled", "US"),
        ],
        shop_order_items=[
            *lines,
            (-1, -1, 1, 9_999, "1.00"),
            (-2, -2, 1, 9_999, "1.00"),
        ],
    )
    return {
        (row.month, row.rank): row
        for row in revenue_change_drivers(spark, source).collect()
    }


def get_slice_key(row):
    return row.country, row.segment, row.category, row.product_id


def test_only_injected_anomalies_are_flagged(explained):
    assert {month for month, _ in explained} == {"2023-05", "2023-09", "2023-10"}


def test_two_drivers_in_one_month_are_each_reported_at_their_own_grain(explained):
    first = explained["2023-05", 1]
    second = explained["2023-05", 2]
    assert [get_slice_key(first), get_slice_key(second)] == [
        ("UK", "wholesale", "Books", 3),
        ("France", None, "Beauty", None),
    ]
    assert first.share_of_change + second.share_of_change == pytest.approx(1, abs=0.05)


def test_drop_and_recovery_are_attributed_to_same_country(explained):
    drop = explained["2023-09", 1]
    recovery = explained["2023-10", 1]
    assert get_slice_key(drop) == get_slice_key(recovery) == ("US", None, None, None)
    assert (
        drop.surprise < 0 < recovery.surprise
        and drop.revenue_after == recovery.revenue_before == 0
    )


def test_annual_seasonality_is_not_flagged_as_anomalous(spark, tmp_path):
    """Revenue doubles every November and in a single April."""
    rng = Random(2)
    months = list(product((2021, 2022, 2023), range(1, 13)))
    peak_months = {(2021, 11), (2022, 11), (2023, 11), (2022, 4)}
    daily_units = [
        (1_000 + 9 * (key % 3) + rng.randrange(2)) * (1 + (month in peak_months))
        for key, month in enumerate(months)
    ]
    source = append_to_tables(
        tmp_path,
        shop_orders=[
            (key, 1, date(*month, 15), "completed", "US")
            for key, month in enumerate(months)
        ],
        shop_order_items=[
            (key, key, 1, daily_units[key] * monthrange(*month)[1], "1.00")
            for key, month in enumerate(months)
        ],
    )
    anomalies_df = _find_anomalous_months(
        monthly_totals(Shop(spark, source)), min_surprise=2.0
    )
    assert {divmod(row.month, 12) for row in anomalies_df.collect()} == {
        (2022, 3),
        (2022, 4),
    }
