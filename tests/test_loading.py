"""Test loading job outputs, including split, replayed and interrupted deliveries."""

import shutil
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    Stopped,
    as_on_a_cluster,
    assert_matches_sql,
    assert_same_rows,
    utc_timestamp,
    run_checks_concurrently,
    configured,
    append_to_tables,
    collect_rows,
    run_sql,
    fail_before_commit,
    collect_stage_metrics,
)
from tillroll import Shop, loading, reports
from tillroll.plain_sql import get_plain_sql
from tillroll.reports.publish import REPORTS, published_report_path
from tillroll.schema import TABLES
from tillroll.sources import keyed
from tillroll.sources.published import read_published
from tillroll.sources.versions import get_current_folder, table_path

INCREMENTAL_JOBS = [
    "upsert_orders",
    "upsert_order_items",
    "refresh_monthly_revenue",
    "customer_history",
]
MONDAY = utc_timestamp("2024-01-01")
TUESDAY = utc_timestamp("2024-01-02")
WEDNESDAY = utc_timestamp("2024-01-03")


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return append_to_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=4)
    )


@pytest.fixture(scope="module")
def split_deliveries(spark, awkward, tmp_path_factory):
    tables = generate_edge_case_tables(seed=4)
    batches = [
        append_to_tables(
            tmp_path_factory.mktemp("delivery"),
            **{
                name: rows[offset::3] if name.startswith("staged_") else rows
                for name, rows in tables.items()
            },
        )
        for offset in range(3)
    ]
    output_root = tmp_path_factory.mktemp("outputs")

    def check_job(name):
        job = getattr(loading, name)
        output = str(output_root / name)
        job(spark, batches[0], output)
        with fail_before_commit(output), pytest.raises(Stopped):
            job(spark, batches[1], output)
        for batch in (batches[1], batches[2], batches[0]):
            result_df = job(spark, batch, output)
        assert_matches_sql(result_df, job, awkward)

    with patch.object(keyed, "FOLD_EVERY", 3):
        return run_checks_concurrently(INCREMENTAL_JOBS, check_job)


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    """Return a shop with 5,000 orders and ten items per order."""
    orders = [
        (key, 1, f"2023-{1 + key % 12:02}-01", "completed", "US")
        for key in range(5_000)
    ]
    items = [(key, key // 10, 1, 1, "1.00") for key in range(50_000)]
    return Shop(
        spark,
        append_to_tables(
            tmp_path_factory.mktemp("large"), shop_orders=orders, shop_order_items=items
        ),
    )


def with_corrections(shop, folder, when, orders=(), lines=()):
    staged_shop = Shop(
        shop.spark,
        append_to_tables(
            folder,
            staged_orders=[
                (key, when, key, 1, "2022-01-01", "completed", "US") for key in orders
            ],
            staged_order_items=[
                (key, when, key, key // 10, 1, when.day, 1.0) for key in lines
            ],
        ),
    )
    return shop.with_tables(
        **{
            name: staged_shop.table(name)
            for name in ("staged_orders", "staged_order_items")
        }
    )


def snapshot_tables(spark, folder):
    shop = Shop(spark, folder)
    return {table.name: sorted(collect_rows(shop.stored(table))) for table in TABLES}


@pytest.mark.parametrize("name", INCREMENTAL_JOBS)
def test_split_replayed_and_interrupted_deliveries_match_single_load(
    split_deliveries, name
):
    split_deliveries[name].result()


def test_write_tables_round_trip(spark, awkward, output):
    loading.write_tables(spark, awkward, output)
    assert snapshot_tables(spark, output) == snapshot_tables(spark, awkward)


def test_rebuild_is_atomic_and_quarantines_invalid_rows_with_reasons(
    spark, awkward, tmp_path, output
):
    loading.write_tables(spark, awkward, output)
    # The invalid values are synthetic test data.
    raw_dir = append_to_tables(
        tmp_path / "raw",
        staged_orders=[
            (1, TUESDAY, 10, 5, "2024-01-01", "completed", "US"),
            (1, TUESDAY, 10, 5, "2024-01-01", "completed", "US"),
            (2, MONDAY, 10, 5, "2024-01-01", "processing", "US"),
            (3, WEDNESDAY, 10, 5, "2024-02-30", None, "US"),
        ],
        staged_products=[
            (1, MONDAY, 1, "", "Toys", 1.005, -0.5),
            (2, TUESDAY, 1, "", "Toys", float("nan"), 1.0),
        ],
    )
    with fail_before_commit(output), pytest.raises(Stopped):
        loading.rebuild_shop_tables(spark, raw_dir, output)
    assert snapshot_tables(spark, output) == snapshot_tables(spark, awkward)

    report = collect_rows(loading.rebuild_shop_tables(spark, raw_dir, output))
    assert ("orders", 4, 1, 1, 1, 1) in report and ("returns", 0, 0, 0, 0, 0) in report
    assert snapshot_tables(spark, output) == {
        "customers": [],
        "products": [(1, "", "Toys", Decimal("1.01"), Decimal("-0.50"))],
        "orders": [(10, 5, date(2024, 1, 1), "completed", "US")],
        "order_items": [],
        "returns": [],
    }
    assert all(
        read_published(spark, output, table.stored_name).schema == table.schema
        for table in TABLES
    )
    rejected_df = read_published(spark, output, "rejected_orders").select(
        "change_id", "order_date", "faults"
    )
    assert collect_rows(rejected_df) == [
        (3, "2024-02-30", "order_date: bad_date; status: missing_value")
    ]


def test_merge_staged_changes_is_idempotent(spark, awkward, output):
    input_snapshot = snapshot_tables(spark, awkward)
    loading.merge_staged_changes(spark, awkward, output)
    merged_snapshot = snapshot_tables(spark, output)
    expected_orders = collect_rows(
        run_sql(get_plain_sql(loading.upsert_orders), awkward)
    )
    assert_same_rows(merged_snapshot["orders"], [row[:-1] for row in expected_orders])

    replay_report_df = loading.merge_staged_changes(
        spark, output, output, delivery=awkward
    )
    assert set(collect_rows(replay_report_df.select("inserted", "updated"))) == {(0, 0)}
    assert (snapshot_tables(spark, output), snapshot_tables(spark, awkward)) == (
        merged_snapshot,
        input_snapshot,
    )


def test_refresh_rewrites_only_affected_months(spark, tmp_path, output):
    shop_dir = append_to_tables(
        tmp_path / "shop",
        shop_orders=[
            (1, 5, "2023-01-10", "completed", "US"),
            (2, 5, "2023-02-10", "completed", "US"),
        ],
        shop_order_items=[(1, 1, 9, 1, "10.00"), (2, 2, 9, 2, "10.00")],
        staged_orders=[(1, MONDAY, 2, 5, "2023-03-01", "completed", "US")],
    )
    expected = [
        ("2023-01", 10.0, 10.0, False),
        ("2023-02", 20.0, 0.0, True),
        ("2023-03", 0.0, 20.0, True),
    ]
    for rewritten_months in ([("2023-02",), ("2023-03",)], []):
        assert (
            sorted(
                collect_rows(loading.refresh_monthly_revenue(spark, shop_dir, output))
            )
            == expected
        )
        written_df = spark.read.parquet(
            table_path(get_current_folder(spark, output), "monthly_revenue")
        )
        assert sorted(collect_rows(written_df.select("month"))) == rewritten_months
        assert read_published(spark, output, "monthly_revenue").count() == 3


def test_customer_history_orders_late_arriving_changes_by_event_time(
    spark, tmp_path, output
):
    def apply_change(change_id, changed_at, country):
        # The customer account is synthetic test data.
        delivery = append_to_tables(
            tmp_path / str(change_id),
            shop_customers=[(1, "Ann", "ann@mail.test", "US", "2021-01-01", "retail")],
            staged_customers=[
                (
                    change_id,
                    changed_at,
                    1,
                    "Ann",
                    "ann@mail.test",
                    country,
                    "2021-01-01",
                    "retail",
                )
            ],
        )
        history_df = loading.customer_history(spark, delivery, output)
        return sorted(
            collect_rows(
                history_df.select("version", "country", "valid_from", "valid_to")
            )
        )

    assert apply_change(1, WEDNESDAY, "US") == [(1, "US", None, None)]
    assert apply_change(2, TUESDAY, "UK") == [
        (1, "US", None, TUESDAY),
        (2, "UK", TUESDAY, WEDNESDAY),
        (3, "US", WEDNESDAY, None),
    ]
    assert apply_change(3, TUESDAY, "US") == [(1, "US", None, None)]


def test_merge_is_independent_of_delivery_order(spark, awkward, tmp_path):
    tables = {
        name: rows
        for name, rows in generate_edge_case_tables(seed=4).items()
        if name.startswith("staged_")
    }
    batches = [
        append_to_tables(
            tmp_path / str(offset),
            **{name: rows[offset::2] for name, rows in tables.items()},
        )
        for offset in (0, 1)
    ]

    def merge_deliveries(deliveries):
        source = awkward
        output = str(tmp_path / f"after-{Path(deliveries[0]).name}")
        for delivery in deliveries:
            loading.merge_staged_changes(spark, source, output, delivery)
            source = output
        return snapshot_tables(spark, output)

    futures = run_checks_concurrently(
        [(awkward,), tuple(batches), tuple(batches[::-1])], merge_deliveries
    )
    single_load, forward_order, reverse_order = (
        future.result() for future in futures.values()
    )
    assert single_load == forward_order == reverse_order


def test_stale_change_does_not_overwrite_row_after_rebuild_and_copy(
    spark, tmp_path, output
):
    newer_dir = append_to_tables(
        tmp_path / "newer",
        staged_orders=[(1, WEDNESDAY, 7, 5, "2024-01-01", "completed", "US")],
    )
    older_dir = append_to_tables(
        tmp_path / "older",
        staged_orders=[(2, TUESDAY, 7, 5, "2024-01-01", "processing", "US")],
    )
    loading.rebuild_shop_tables(spark, newer_dir, output)
    loading.write_tables(spark, output, output)
    assert ("orders", 0, 0, 1, 0, 1) in collect_rows(
        loading.merge_staged_changes(spark, output, output, older_dir)
    )
    assert collect_rows(
        loading.upsert_orders(spark, output, delivery=older_dir).select("status")
    ) == [("completed",)]


@pytest.mark.parametrize("job", [loading.upsert_orders, loading.upsert_order_items])
def test_sparse_upserts_do_not_scan_unchanged_rows(spark, large, tmp_path, output, job):
    changed_keys = {"orders": range(0, 5_000, 499), "lines": range(0, 50_000, 4_999)}
    job(
        spark,
        with_corrections(large, tmp_path / "first", MONDAY, **changed_keys),
        output,
    )
    second_delivery = with_corrections(
        large, tmp_path / "second", TUESDAY, **changed_keys
    )
    assert (
        0
        < collect_stage_metrics(
            spark, lambda: job(spark, second_delivery, output)
        ).rows_read
        < 200
    )


def test_refresh_scans_order_items_once_and_only_when_items_change(
    spark, large, tmp_path, output
):
    def measure_refresh(name, **changed_keys):
        delivery = with_corrections(large, tmp_path / name, TUESDAY, **changed_keys)
        return collect_stage_metrics(
            spark, lambda: loading.refresh_monthly_revenue(spark, delivery, output)
        )

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        measure_refresh("first")
        assert measure_refresh("orders", orders=range(0, 5_000, 499)).rows_read < 6_000
        item_change_metrics = measure_refresh(
            "lines", orders=[7], lines=range(0, 50_000, 4_999)
        )
    assert (
        50_000 <= item_change_metrics.rows_read < 56_000
        and item_change_metrics.rows_shuffled < 500
    )


def test_repair_is_idempotent_and_quarantines_removed_rows(spark, awkward, output):
    repair_log_df = loading.repair_shop_tables(spark, awkward, output)
    assert repair_log_df.select("action").distinct().count() == 6
    for table in TABLES:
        output_dfs = [
            read_published(spark, output, name)
            for name in (table.stored_name, f"removed_{table.name}")
        ]
        assert output_dfs[0].schema == table.schema
        assert (
            sum(df.count() for df in output_dfs)
            == Shop(spark, awkward).stored(table).count()
        )
    assert loading.repair_shop_tables(spark, output).isEmpty()


def test_reports_after_delivery_reflect_merged_tables(spark, awkward, output):
    actual = collect_rows(reports.reports_after_delivery(spark, awkward, output))
    expected = []
    for name, (build_report, control_column) in REPORTS.items():
        snapshots = [
            run_sql(get_plain_sql(build_report), folder)
            for folder in (awkward, get_current_folder(spark, f"{output}/tables"))
        ]
        unchanged_rows = Counter(collect_rows(snapshots[0])) & Counter(
            collect_rows(snapshots[1])
        )
        control_totals = (
            float(sum(snapshot[control_column].to_pylist())) for snapshot in snapshots
        )
        expected.append(
            (name, *map(len, snapshots), unchanged_rows.total(), *control_totals)
        )
        assert spark.read.text(
            published_report_path(spark, f"{output}/reports", name)
        ).count() == len(snapshots[1])
    assert_same_rows(actual, expected)


def test_expire_versions_retains_required_versions_and_folders_from_other_runs(
    spark, tmp_path, output
):
    def run_expiry(folder, **options):
        return collect_rows(
            loading.expire_versions(spark, folder, **options).select(
                "version", "removed"
            )
        )

    with patch.object(keyed, "FOLD_EVERY", 2):
        for key in (1, 2, 3):
            changes = [(key, MONDAY, key, 5, "2024-01-01", "completed", "US")]
            loading.upsert_orders(
                spark,
                append_to_tables(tmp_path / str(key), staged_orders=changes),
                output,
            )
        other_run_dir = str(shutil.copytree(output, tmp_path / "copy"))
        assert (run_expiry(output, keep=3), run_expiry(output), run_expiry(output)) == (
            [],
            [(1, True)],
            [],
        )
        assert run_expiry(other_run_dir) == run_expiry(other_run_dir) == [(1, False)]
        assert read_published(spark, output, "shop_orders").count() == 3


def test_merge_shuffles_only_affected_rows(spark, large, tmp_path, output):
    delivery = with_corrections(
        large, tmp_path / "delivery", TUESDAY, lines=range(0, 60_000, 100)
    )
    with as_on_a_cluster(spark):
        assert (
            collect_stage_metrics(
                spark, lambda: loading.merge_staged_changes(spark, delivery, output)
            ).rows_shuffled
            < 10_000
        )
    assert ("order_items", 100, 500, 0, 0, 50_100) in collect_rows(
        read_published(spark, output, "load_report")
    )


def test_initial_upsert_copies_unchanged_order_items_without_shuffle(
    spark, large, tmp_path, output
):
    delivery = with_corrections(
        large, tmp_path / "delivery", TUESDAY, lines=range(0, 60_000, 100)
    )
    with as_on_a_cluster(spark):
        assert (
            collect_stage_metrics(
                spark, lambda: loading.upsert_order_items(spark, delivery, output)
            ).rows_shuffled
            < 10_000
        )
    items_df = read_published(spark, output, "shop_order_items")
    assert sorted(collect_rows(items_df.groupBy("touched", "quantity").count())) == [
        (False, 1, 49_500),
        (True, 2, 600),
    ]
