"""Streaming tables converge to the same result regardless of message order, batching or restarts."""

import os
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from time import monotonic, sleep
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    utc_timestamp,
    run_checks_concurrently,
    append_to_tables,
    collect_rows,
    run_sql,
    fail_after_commit,
    fail_before_commit,
)
from tillroll import Shop, analyses, streaming
from tillroll.sources import keyed
from tillroll.sources.keyed import TableStore
from tillroll.sources.published import read_published
from tillroll.streaming.bookings import LATE_LINES
from tillroll.streaming.orders import LANDED_MESSAGES, QUARANTINED_MESSAGES
from tillroll.streaming.runner import Pace

FEEDS = ("order_feed", "order_item_feed", "staged_returns")
STREAM_STATIC_JOBS = [
    "stream_daily_category_bookings",
    "stream_trending_products",
    "stream_customer_lifetime_value",
]


def make_order_event(message_id, event_time, order_id, status, customer_id=1):
    return (
        message_id,
        utc_timestamp(event_time),
        utc_timestamp(event_time),
        order_id,
        customer_id,
        event_time[:10],
        status,
        "US",
    )


def make_order_item_event(item_id, event_time, order_id, quantity=1, product_id=1):
    return (
        item_id,
        utc_timestamp(event_time),
        utc_timestamp(event_time),
        order_id,
        product_id,
        quantity,
        "10.00",
    )


def make_product(product_id, category):
    return product_id, "P", category, "10.00", "4.00"


def wait_until(condition, future):
    deadline = monotonic() + 240
    while not condition():
        assert monotonic() < deadline and not future.done()
        sleep(0.5)


@pytest.fixture
def feed(spark, tmp_path, output):
    """Append input rows, run a job until it has processed them, and return its sorted output rows."""
    return lambda job, **tables: sorted(
        collect_rows(job(spark, append_to_tables(tmp_path / "feeds", **tables), output))
    )


@pytest.fixture(scope="module")
def interrupted_runs(spark, tmp_path_factory):
    tables = generate_edge_case_tables(seed=5)
    root = tmp_path_factory.mktemp("live")

    def check_job(name):
        job = getattr(streaming, name)
        source_dir = root / name
        output = str(root / f"{name}-output")
        source = append_to_tables(
            source_dir,
            **{
                table: rows[0::4] if table in FEEDS else rows
                for table, rows in tables.items()
            },
        )
        assert_matches_sql(job(spark, source, output), job, source)
        for offset in (1, 2, 3):
            append_to_tables(
                source_dir, **{table: tables[table][offset::4] for table in FEEDS}
            )
        for inject_failure in (fail_before_commit, fail_after_commit):
            with inject_failure(output), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                job(spark, source, output, Pace(files_per_batch=1))
        assert_matches_sql(
            job(spark, source, output, Pace(files_per_batch=1)), job, source
        )

    with patch.object(keyed, "FOLD_EVERY", 2):
        return run_checks_concurrently(streaming.__all__, check_job)


@pytest.mark.parametrize("name", streaming.__all__)
def test_streaming_matches_batch_after_out_of_order_input_and_restarts(
    interrupted_runs, name
):
    interrupted_runs[name].result()


def test_ingest_preserves_messages_and_partitions_by_day(spark, tmp_path, output):
    source = append_to_tables(tmp_path / "feeds", **generate_edge_case_tables(seed=6))
    streaming.stream_order_ingest(spark, source, output)
    store = TableStore(spark, output)
    landed_df = store.read(LANDED_MESSAGES)
    quarantined_df = store.read(QUARANTINED_MESSAGES)
    assert set(collect_rows(landed_df.select("outcome"))) == {("on_time",), ("late",)}
    assert set(collect_rows(quarantined_df.select("outcome"))) == {
        ("missing_value",),
        ("unknown_status",),
    }
    ingested_df = landed_df.union(quarantined_df).drop("outcome", "received_day")
    assert_same_rows(
        collect_rows(ingested_df),
        collect_rows(run_sql("SELECT DISTINCT * FROM order_feed", source)),
    )
    assert list(Path(output).glob("v*/landed_messages.parquet/received_day=2024-03-09"))


def test_late_lines_are_quarantined_exactly_once(spark, feed, output):
    late_line = (
        2,
        utc_timestamp("2024-01-03 00:00:01"),
        utc_timestamp("2024-01-01"),
        5,
        1,
        1,
        "10.00",
    )
    on_time_line = (
        1,
        utc_timestamp("2024-01-03"),
        utc_timestamp("2024-01-01"),
        5,
        1,
        3,
        "10.00",
    )
    job = streaming.stream_daily_category_bookings
    feed(
        job,
        shop_products=[(1, "P1", "Books", "10.00", "4.00")],
        order_item_feed=[late_line, on_time_line],
    )
    assert [
        row[1:] for row in feed(job, order_item_feed=[late_line, on_time_line])
    ] == [("Books", 1, 3, 30.0)]
    assert [
        row[:6] for row in collect_rows(TableStore(spark, output).read(LATE_LINES))
    ] == [late_line[:6]]


def test_revenue_is_deferred_until_order_arrives_and_retracted_on_cancellation(feed):
    job = streaming.stream_monthly_revenue
    assert (
        feed(
            job, order_item_feed=[make_order_item_event(1, "2024-01-05", 7, quantity=2)]
        )
        == []
    )
    assert feed(
        job, order_feed=[make_order_event(1, "2024-01-06", 7, "completed")]
    ) == [("2024-01", 1, 20.0, None)]
    assert (
        feed(job, order_feed=[make_order_event(2, "2024-01-06", 7, "cancelled")]) == []
    )


def test_stalled_flag_is_set_on_timeout_and_retracted_by_late_completion_event(feed):
    job = streaming.stream_stalled_orders
    assert (
        feed(
            job,
            order_feed=[
                make_order_event(1, "2024-01-01", 7, "processing"),
                make_order_event(2, "2024-01-04", 8, "held"),
            ],
        )
        == []
    )
    assert feed(
        job, order_feed=[make_order_event(3, "2024-01-04 00:00:01", 9, "held")]
    ) == [(7, utc_timestamp("2024-01-01"), None, True)]
    assert (
        feed(job, order_feed=[make_order_event(4, "2024-01-02", 7, "completed")]) == []
    )


def test_late_event_merges_sessions_without_double_counting_orders(feed):
    job = streaming.stream_order_sessions
    event_times = [
        f"2024-01-01 {time_of_day}"
        for time_of_day in ("09:00", "09:30", "10:00", "11:00", "11:10", "10:30")
    ]
    events = [
        make_order_event(key, event_times[key], order_id, "processing")
        for key, order_id in enumerate((1, 2, 2, 3, 1, 4))
    ]
    assert [row[3] for row in feed(job, order_feed=events[:5])] == [2, 2]
    assert feed(job, order_feed=events[5:]) == [
        (1, utc_timestamp(event_times[0]), utc_timestamp(event_times[4]), 4)
    ]
    assert [
        row[3]
        for row in feed(
            job, order_feed=[make_order_event(9, event_times[4], 5, "processing")]
        )
    ] == [5]


def test_credit_line_removes_product_from_ranking(feed):
    job = streaming.stream_trending_products
    products = [(key, "P", "Books", "10.00", "4.00") for key in range(1, 5)]
    lines = [
        make_order_item_event(key, "2024-01-05", 7, quantity=key, product_id=key)
        for key in range(1, 5)
    ]
    assert {
        row[1] for row in feed(job, shop_products=products, order_item_feed=lines)
    } == {2, 3, 4}
    assert {
        row[1]
        for row in feed(
            job,
            order_item_feed=[
                make_order_item_event(9, "2024-01-05", 7, -4, product_id=4)
            ],
        )
    } == {1, 2, 3}


def test_file_with_old_modification_time_is_processed(feed, tmp_path):
    job = streaming.stream_order_upsert
    feed(job, order_feed=[make_order_event(1, "2024-01-01", 7, "processing")])
    archive = Path(
        append_to_tables(
            tmp_path / "archive",
            order_feed=[make_order_event(2, "2024-01-01", 8, "processing")],
        )
    )
    [file] = (archive / "order_feed.parquet").iterdir()
    os.utime(shutil.copy(file, tmp_path / "feeds" / "order_feed.parquet"), (0, 0))
    assert [row[0] for row in feed(job)] == [7, 8]


def test_running_job_processes_new_files_until_stopped(spark, tmp_path, output):
    def wait_for_version(version):
        wait_until(lambda: TableStore(spark, output).version >= version, future)

    source = append_to_tables(
        tmp_path / "feeds",
        order_feed=[make_order_event(1, "2024-01-01", 7, "processing")],
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streaming.stream_order_upsert,
            spark,
            source,
            output,
            Pace(interval="1 second"),
        )
        try:
            wait_for_version(1)
            append_to_tables(
                tmp_path / "feeds",
                order_feed=[make_order_event(2, "2024-01-02", 7, "completed")],
            )
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_rows(future.result().select("status", "message_count")) == [
        ("completed", 2)
    ]


@pytest.fixture(scope="module")
def changing_stored_tables(spark, tmp_path_factory):
    """Insert, update and delete static products and orders between runs, with and without new messages."""
    root = tmp_path_factory.mktemp("changing")
    late_line = (
        9,
        utc_timestamp("2024-02-01"),
        utc_timestamp("2024-01-05"),
        8,
        2,
        1,
        "10.00",
    )
    steps = [
        {
            "shop_products": [make_product(1, "Books")],
            "order_feed": [
                make_order_event(1, "2024-01-05", 7, "processing"),
                make_order_event(2, "2024-01-05", 8, "completed", 2),
            ],
            "order_item_feed": [
                make_order_item_event(1, "2024-01-05", 7),
                make_order_item_event(2, "2024-01-05", 8, 5, product_id=2),
                late_line,
            ],
        },
        {
            "shop_products": [make_product(1, "Books"), make_product(2, "Books")],
            "shop_orders": [(7, 1, "2024-01-05", "completed", "US")],
            "shop_order_items": [(1, 7, 1, 1, "10.00")],
            "order_feed": [make_order_event(3, "2024-01-06", 7, "completed")],
            "order_item_feed": [make_order_item_event(3, "2024-01-06", 8)],
        },
        {
            "shop_products": [make_product(2, "Beauty")],
            "shop_orders": [(8, 2, "2024-01-05", "cancelled", "US")],
        },
    ]

    def check_job(name):
        job = getattr(streaming, name)
        source_dir = root / name
        output = str(root / f"{name}-output")
        for step_index, tables in enumerate(steps):
            for static_table in (
                table for table in tables if step_index and table not in FEEDS
            ):
                shutil.rmtree(source_dir / f"{static_table}.parquet")
            source = append_to_tables(source_dir, **tables)
            assert_matches_sql(job(spark, source, output), job, source)
            if job is streaming.stream_daily_category_bookings:
                assert read_published(spark, output, "late_lines").count() == min(
                    step_index, 1
                )

    return run_checks_concurrently(STREAM_STATIC_JOBS, check_job)


@pytest.mark.parametrize("name", STREAM_STATIC_JOBS)
def test_resumed_job_reflects_static_table_changes(changing_stored_tables, name):
    changing_stored_tables[name].result()


def test_running_jobs_reflect_static_table_changes(spark, tmp_path):
    feeds = {
        "order_feed": [make_order_event(1, "2024-01-05", 7, "completed")],
        "order_item_feed": [make_order_item_event(1, "2024-01-05", 7)],
    }
    source = append_to_tables(tmp_path / "feeds", **feeds)
    trigger = Pace(interval="1 second", recheck_seconds=3)
    job_outputs = {
        getattr(streaming, name): str(tmp_path / name) for name in STREAM_STATIC_JOBS
    }

    def wait_for_version(version):
        for job, output in job_outputs.items():
            wait_until(
                lambda: TableStore(spark, output).version >= version, futures[job]
            )

    with ThreadPoolExecutor(len(job_outputs)) as pool:
        futures = {
            job: pool.submit(job, spark, source, output, trigger)
            for job, output in job_outputs.items()
        }
        try:
            wait_for_version(2)
            append_to_tables(
                tmp_path / "feeds",
                shop_products=[make_product(1, "Books")],
                shop_orders=[(7, 1, None, "held", "US")],
            )
            wait_for_version(3)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    for job in job_outputs:
        assert_matches_sql(futures[job].result(), job, source)


def test_micro_batch_does_not_read_customer_rows(spark, feed):
    job = streaming.stream_customer_lifetime_value
    keys = range(5_000)
    historical_orders = [(key, key, "2023-01-01", "completed", "US") for key in keys]
    feed(
        job,
        shop_orders=historical_orders,
        shop_order_items=[(key, key, 1, 1, "1.00") for key in keys],
    )
    messages = [
        make_order_event(key, "2024-01-05", 9_000 + key, "completed", key)
        for key in (0, 2_500, 4_999)
    ]
    lines = [
        make_order_item_event(key, "2024-01-05", 9_000 + key)
        for key in (0, 2_500, 4_999)
    ]
    with patch.object(
        TableStore, "_parts", autospec=True, side_effect=TableStore._parts
    ) as parts_spy:
        assert feed(job, order_feed=messages, order_item_feed=lines)[2_500] == (
            2_500,
            2,
            11.0,
            "repeat",
        )
    assert [call.args[1].name for call in parts_spy.call_args_list].count(
        "customer_value"
    ) == 1


def test_reports_include_streamed_line_only_after_valid_order_arrives(
    spark, feed, output
):
    job = streaming.stream_shop_tables
    null_customer_event = make_order_event(
        1, "2024-01-05", 7, "completed", customer_id=None
    )
    initial_rows = feed(
        job,
        shop_products=[make_product(1, "Books")],
        order_item_feed=[make_order_item_event(1, "2024-01-05", 7)],
        order_feed=[null_customer_event],
    )
    assert (
        initial_rows == [(7, True, None, None, None, None, 1, 10.0, 0)]
        and Shop(spark, output).order_items.isEmpty()
    )
    assert collect_rows(
        read_published(spark, output, "rejected_orders").select("faults")
    ) == [("customer_id: missing_value",)]
    feed(job, order_feed=[make_order_event(2, "2024-01-05", 7, "completed")])
    assert collect_rows(analyses.category_completed_orders(spark, output)) == [
        ("Books", 1)
    ]
