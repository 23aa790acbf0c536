"""Test that synthetic shop data matches the data model and its specified distributions."""

from datetime import date
from math import sqrt

import pandas as pd
import pytest

from tests.support import collect_rows
from tillroll import Shop, loading, quality
from tillroll.schema import CATEGORIES, COUNTRIES, RETURN_REASONS, SEGMENTS, TABLES
from tillroll.sources.published import read_published


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("synthetic"))
    loading.write_synthetic_shop(spark, output, customers=4_000, products=1_500)
    return output


@pytest.fixture(scope="module")
def tables(spark, folder):
    return {
        table.name: Shop(spark, folder).stored(table).toArrow().to_pandas()
        for table in TABLES
    }


def assert_proportions(values, expected):
    actual = values.value_counts(normalize=True)
    assert set(actual.index) == set(expected)
    for value, proportion in expected.items():
        assert abs(actual[value] - proportion) <= 5 * sqrt(
            proportion * (1 - proportion) / len(values)
        )


def assert_equal_proportions(values, choices):
    assert_proportions(values, dict.fromkeys(choices, 1 / len(choices)))


def assert_uniform(values, low, high, slack=0.0):
    assert low - slack <= values.min() and values.max() <= high + slack
    assert abs(values.mean() - (low + high) / 2) <= 5 * (high - low) / sqrt(
        12 * len(values)
    )


def days_between(start, end):
    return (pd.to_datetime(end) - pd.to_datetime(start)).dt.days


def test_tables_have_valid_schemas_keys_and_row_counts_without_nulls(
    spark, folder, tables
):
    for table in TABLES:
        assert read_published(spark, folder, table.stored_name).schema == table.schema
        assert tables[table.name][table.key].is_unique and tables[
            table.name
        ].notna().all(axis=None)
    assert sorted(tables["customers"].customer_id) == list(range(1, 4_001))
    reported_counts = dict(collect_rows(read_published(spark, folder, "load_report")))
    assert reported_counts == {name: len(pdf) for name, pdf in tables.items()}
    assert set(
        collect_rows(quality.check_foreign_keys(spark, folder).select("violations"))
    ) == {(0,)}


def test_products_and_customers_match_expected_distributions(tables):
    products = tables["products"]
    customers = tables["customers"]
    assert_equal_proportions(products.category, CATEGORIES)
    assert_uniform(products.price.astype(float), 10, 500)
    assert_uniform(
        (products.cost / products.price).astype(float), 0.3, 0.7, slack=0.0005
    )
    assert_equal_proportions(customers.country, COUNTRIES)
    assert_equal_proportions(customers.segment, SEGMENTS)
    assert_uniform(days_between("2021-01-01", customers.signup_date), 0, 1_095)


def test_orders_match_customers_and_expected_distributions(tables):
    orders = tables["orders"].merge(tables["customers"], on="customer_id")
    order_counts = orders.customer_id.value_counts().reindex(
        tables["customers"].customer_id, fill_value=0
    )
    assert_equal_proportions(order_counts, range(13))
    assert_proportions(
        orders.status, {"completed": 0.6, "cancelled": 0.2, "processing": 0.2}
    )
    assert (
        orders.shipping_country == orders.country
    ).all() and orders.order_date.max() == date(2023, 12, 31)
    uncapped_orders = orders[orders.signup_date <= date(2021, 7, 1)]
    assert_uniform(
        days_between(uncapped_orders.signup_date, uncapped_orders.order_date), 1, 900
    )


def test_order_items_and_returns_match_orders_and_expected_distributions(tables):
    items = tables["order_items"].merge(tables["products"], on="product_id")
    assert_equal_proportions(
        items.order_id.value_counts().reindex(tables["orders"].order_id, fill_value=0),
        range(1, 6),
    )
    assert_equal_proportions(items.quantity, range(1, 5))
    assert_uniform(items.product_id, 1, 1_500)
    assert (items.unit_price == items.price).all()

    completed_orders = tables["orders"].query("status == 'completed'")
    returns = tables["returns"].merge(
        completed_orders, on="order_id", validate="one_to_one"
    )
    assert len(returns) == len(tables["returns"])
    assert_proportions(
        completed_orders.order_id.isin(returns.order_id), {True: 0.12, False: 0.88}
    )
    assert_equal_proportions(
        days_between(returns.order_date, returns.return_date), range(2, 31)
    )
    assert_equal_proportions(returns.reason, RETURN_REASONS)


def test_table_generators_reproduce_written_tables(spark, folder):
    shop = Shop(spark, folder)
    for table in TABLES:
        generate = getattr(loading, f"generate_{table.name}")
        assert sorted(collect_rows(generate(spark, folder))) == sorted(
            collect_rows(shop.stored(table))
        )
    assert sorted(
        collect_rows(loading.generate_products(spark, folder, seed=7))
    ) != sorted(collect_rows(shop.products))


def test_generate_shop_dataset_returns_all_order_items_denormalized(
    spark, folder, tables
):
    actual = loading.generate_shop_dataset(spark, folder).toArrow().to_pandas()
    expected = (
        tables["order_items"]
        .merge(tables["orders"])
        .merge(tables["customers"].drop(columns="name"))
    )
    expected = expected.merge(tables["products"]).merge(tables["returns"], how="left")[
        actual.columns
    ]
    actual, expected = (
        pdf.sort_values("item_id", ignore_index=True).fillna(date.min)
        for pdf in (actual, expected)
    )
    pd.testing.assert_frame_equal(actual, expected)
