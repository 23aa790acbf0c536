"""Tests for the ten reports against hand-calculated results, and for report publishing."""

import json
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    Stopped,
    assert_same_rows,
    append_to_tables,
    collect_rows,
    run_sql,
    fail_before_commit,
)
from tillroll import reports
from tillroll.plain_sql import get_plain_sql
from tillroll.reports.publish import REPORTS, published_report_path

# Synthetic data: prices paid differ from catalogue prices, and order 7 ships outside the customer's country.
SMALL_SHOP = {
    "shop_customers": [
        (1, "C1", "c1@example.com", "US", "2021-06-01", "retail"),
        (2, "C2", "c2@example.com", "US", "2021-07-01", "retail"),
        (3, "C3", "c3@example.com", "UK", "2021-08-01", "wholesale"),
        (4, "C4", "c4@example.com", "Germany", "2021-09-01", "wholesale"),
        (5, "C5", "c5@example.com", "France", "2021-10-01", "retail"),
        (6, "C6", "c6@example.com", "Canada", "2021-11-01", "enterprise"),
    ],
    "shop_products": [
        (1, "P1", "Books", "10.00", "4.00"),
        (2, "P2", "Books", "20.00", "10.00"),
        (3, "P3", "Books", "50.00", "30.00"),
        (4, "P4", "Books", "5.00", "2.00"),
        (5, "P5", "Books", "25.00", "10.00"),
        (6, "P6", "Beauty", "100.00", "70.00"),
        (7, "P7", "Sports", "40.00", "20.00"),
        (8, "P8", "Apparel", "30.00", "15.00"),
    ],
    "shop_orders": [
        (1, 1, "2022-01-10", "completed", "US"),
        (2, 1, "2022-01-31", "completed", "US"),
        (3, 1, "2022-03-05", "completed", "US"),
        (4, 2, "2022-01-20", "completed", "US"),
        (5, 2, "2023-02-01", "completed", "US"),
        (6, 3, "2022-06-30", "completed", "UK"),
        (7, 4, "2022-07-01", "completed", "UK"),
        (8, 5, "2023-02-15", "completed", "France"),
        (9, 3, "2022-02-01", "cancelled", "UK"),
        (10, 3, "2022-08-01", "completed", "UK"),
        (11, 1, "2021-12-01", "processing", "US"),
    ],
    "shop_order_items": [
        (1, 1, 1, 2, "10.00"),
        (2, 1, 1, 1, "10.00"),
        (3, 1, 6, 1, "100.00"),
        (4, 2, 2, 3, "20.00"),
        (5, 3, 4, 1, "5.00"),
        (6, 4, 3, 2, "50.00"),
        (7, 5, 2, 2, "20.00"),
        (8, 6, 6, 1, "90.00"),
        (9, 7, 6, 1, "80.00"),
        (10, 7, 4, 2, "5.00"),
        (11, 8, 7, 1, "40.00"),
        (12, 8, 5, 1, "25.00"),
        (13, 9, 8, 1, "30.00"),
        (14, 9, 1, 1, "10.00"),
        (15, 11, 7, 1, "40.00"),
    ],
    "shop_returns": [
        (1, 1, "Damaged", "2022-01-15"),
        (2, 1, "Wrong item", "2022-01-20"),
        (3, 6, "Changed mind", "2022-07-10"),
        (4, 9, "Not as described", "2022-02-10"),
    ],
}

EXPECTED_REPORTS = {
    "category_profitability": [
        ("Beauty", 3, 270.0, 210.0, 60.0, 22.2, 1, 2),
        ("Books", 8, 270.0, 138.0, 132.0, 48.9, 1, 1),
        ("Sports", 1, 40.0, 20.0, 20.0, 50.0, 3, 3),
    ],
    "monthly_revenue_growth": [
        ("2022-01", 290.0, None, None),
        ("2022-03", 5.0, 290.0, -98.3),
        ("2022-06", 90.0, 5.0, 1700.0),
        ("2022-07", 90.0, 90.0, 0.0),
        ("2023-02", 105.0, 90.0, 16.7),
    ],
    "ltv_distribution": [
        ("retail", 1, 1, 65.0, 65.0, 65.0, 1.0),
        ("retail", 3, 1, 140.0, 140.0, 140.0, 2.0),
        ("retail", 4, 1, 195.0, 195.0, 195.0, 3.0),
        ("wholesale", 1, 1, 90.0, 90.0, 90.0, 1.0),
        ("wholesale", 2, 1, 90.0, 90.0, 90.0, 1.0),
    ],
    "top_customers": [
        (1, "C1", "retail", "US", 195.0, 33.6, 33.6),
        (2, "C2", "retail", "US", 140.0, 24.1, 57.8),
        (3, "C3", "wholesale", "UK", 90.0, 15.5, 73.3),
        (4, "C4", "wholesale", "Germany", 90.0, 15.5, 88.8),
        (5, "C5", "retail", "France", 65.0, 11.2, 100.0),
    ],
    "category_return_rates": [
        ("Beauty", 3, 2, 66.67, 1),
        ("Books", 7, 2, 28.57, 2),
        ("Sports", 1, 0, 0.0, 3),
    ],
    "country_yoy_growth": [
        ("US", 295.0, 40.0, -255.0, -86.4),
        ("UK", 180.0, 0.0, -180.0, -100.0),
    ],
    "repeat_buyer_share": [
        ("retail", "one-time", 1, 65.0, 65.0, 16.3),
        ("retail", "repeat", 2, 335.0, 167.5, 83.8),
        ("wholesale", "one-time", 2, 180.0, 90.0, 100.0),
    ],
    "basket_metrics": [("US", "retail", 5, 1.4, 2.4, 67.0, 130.0)],
    "cohort_retention": [
        ("2022-01", 2, "2022-01", 2, 100.0),
        ("2022-01", 2, "2022-03", 1, 50.0),
        ("2022-01", 2, "2023-02", 1, 50.0),
        ("2022-06", 1, "2022-06", 1, 100.0),
        ("2022-06", 1, "2022-08", 1, 100.0),
    ],
    "top_products_by_category": [
        ("Beauty", 1, "P6", 100.0, 3, 270.0, 60.0, 22.2),
        ("Books", 1, "P2", 20.0, 5, 100.0, 50.0, 50.0),
        ("Books", 1, "P3", 50.0, 2, 100.0, 40.0, 40.0),
        ("Books", 2, "P1", 10.0, 3, 30.0, 18.0, 60.0),
        ("Books", 3, "P5", 25.0, 1, 25.0, 15.0, 60.0),
        ("Sports", 1, "P7", 40.0, 1, 40.0, 20.0, 50.0),
    ],
}


@pytest.fixture(scope="module")
def small_shop(tmp_path_factory):
    return append_to_tables(tmp_path_factory.mktemp("small"), **SMALL_SHOP)


def write_modified_small_shop(folder, table, changed_row):
    rows = [
        changed_row if row[0] == changed_row[0] else row for row in SMALL_SHOP[table]
    ]
    return append_to_tables(folder, **{**SMALL_SHOP, table: rows})


def read_report_rows(spark, output, name):
    files = sorted(Path(published_report_path(spark, output, name)).glob("part-*"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_returns_expected_rows_in_order(spark, small_shop, name):
    assert (
        collect_rows(REPORTS[name].build(spark, small_shop)) == EXPECTED_REPORTS[name]
    )


def test_top_customers_limit_does_not_change_revenue_shares(spark, small_shop):
    assert (
        collect_rows(reports.top_customers(spark, small_shop, count=3))
        == EXPECTED_REPORTS["top_customers"][:3]
    )


def test_growth_columns_match_requested_years(spark, small_shop):
    growth_df = reports.country_yoy_growth(
        spark, small_shop, base_year=2023, next_year=2024
    )
    assert growth_df.columns[1:3] == ["rev_2023", "rev_2024"]
    assert collect_rows(growth_df) == [
        ("France", 65.0, 0.0, -65.0, -100.0),
        ("US", 40.0, 0.0, -40.0, -100.0),
    ]


def test_growth_after_a_month_of_zero_revenue_is_null(spark, tmp_path):
    shop = write_modified_small_shop(tmp_path, "shop_order_items", (5, 3, 4, 1, "0.00"))
    assert [
        row[3] for row in collect_rows(reports.monthly_revenue_growth(spark, shop))
    ][1:3] == [-100.0, None]


def test_margin_of_zero_revenue_is_null(spark, tmp_path):
    shop = write_modified_small_shop(
        tmp_path, "shop_order_items", (11, 8, 7, 1, "0.00")
    )
    for report in (reports.category_profitability, reports.top_products_by_category):
        assert collect_rows(
            report(spark, shop).filter("category = 'Sports'").select("margin_pct")
        ) == [(None,)]


def test_earlier_first_order_excludes_customer_from_cohort(spark, tmp_path):
    shop = write_modified_small_shop(
        tmp_path, "shop_orders", (11, 1, "2021-12-01", "completed", "US")
    )
    assert collect_rows(reports.cohort_retention(spark, shop))[0] == (
        "2022-01",
        1,
        "2022-01",
        1,
        100.0,
    )


def test_published_json_contains_all_rows_in_order(spark, tmp_path, output):
    shop = append_to_tables(tmp_path / "shop", **generate_edge_case_tables(seed=2))
    summary = {
        name: totals
        for name, *totals in collect_rows(
            reports.publish_business_reports(spark, shop, output)
        )
    }
    assert list(summary) == list(REPORTS)
    for name, report in REPORTS.items():
        expected = run_sql(get_plain_sql(report.build), shop)
        actual = read_report_rows(spark, output, name)
        assert all(list(row) == expected.column_names for row in actual)
        assert_same_rows(
            [tuple(row.values()) for row in actual],
            collect_rows(expected),
            ordered=True,
        )
        assert summary[name] == [
            len(actual),
            pytest.approx(sum(row[report.control_column] for row in actual)),
        ]


def test_republishing_replaces_only_the_selected_report(
    spark, small_shop, tmp_path, output
):
    empty_summary_df = reports.publish_business_reports(
        spark, append_to_tables(tmp_path / "empty"), output
    )
    assert collect_rows(empty_summary_df) == [(name, 0, 0.0) for name in REPORTS]

    with fail_before_commit(output), pytest.raises(Stopped):
        reports.publish_business_reports(
            spark, small_shop, output, report="top_customers"
        )
    assert read_report_rows(spark, output, "top_customers") == []

    for _ in range(2):
        summary_df = reports.publish_business_reports(
            spark, small_shop, output, report="top_customers"
        )
        assert collect_rows(summary_df) == [("top_customers", 5, 580.0)]
    assert len(read_report_rows(spark, output, "top_customers")) == 5
    assert read_report_rows(spark, output, "basket_metrics") == []


def test_rejects_unknown_report(spark, small_shop):
    with pytest.raises(ValueError, match="Unknown report"):
        reports.publish_business_reports(spark, small_shop, report="best_days")
