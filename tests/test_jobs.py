"""Test invariants shared by all jobs and job execution through the CLI."""

import json
from pathlib import Path

import pytest

import tillroll
from tests.awkward import generate_edge_case_tables
from tests.support import (
    utc_timestamp,
    run_checks_concurrently,
    append_to_tables,
    collect_rows,
)
from tillroll import analyses, cli
from tillroll.jobs import all_jobs, get_job_summary
from tillroll.loading import merge_staged_changes, retention
from tillroll.plain_sql import get_plain_sql

ALWAYS_NONEMPTY_JOBS = (
    "publish_business_reports",
    "reports_after_delivery",
    "write_synthetic_shop",
    "load_deliveries",
)
JOBS_WITHOUT_SQL = {
    name: job
    for name, job in all_jobs().items()
    if not get_plain_sql(job) and name not in ALWAYS_NONEMPTY_JOBS
}


@pytest.fixture(scope="module")
def on_no_rows(spark, tmp_path_factory):
    empty_dir = append_to_tables(tmp_path_factory.mktemp("empty"))
    return run_checks_concurrently(
        JOBS_WITHOUT_SQL,
        lambda name: collect_rows(JOBS_WITHOUT_SQL[name](spark, empty_dir)),
    )


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_every_sql_statement_belongs_to_a_job():
    """Check that SQL files map to jobs. The optional corpus package's queries are tested separately."""
    query_names = {
        path.stem
        for path in Path(tillroll.__file__).parent.glob("*/sql/*.sql")
        if path.parts[-3] != "llm"
    }
    assert query_names == {
        name for name, job in all_jobs().items() if get_plain_sql(job)
    }


def test_jobs_preserve_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    analyses.customer_revenue_pareto(
        spark, append_to_tables(tmp_path, **generate_edge_case_tables(seed=1))
    ).count()
    assert spark.conf.getAll == original_conf


def test_list_command_prints_every_job_with_summary(run):
    listing = run("list")
    assert all(
        f"  {name} " in listing and get_job_summary(job) in listing
        for name, job in all_jobs().items()
    )


def test_reports_run_on_synthetic_shop(run, tmp_path, output):
    assert "|  customers|       40|" in run(
        "write_synthetic_shop", output, "--customers", 40, "--products", 9
    )
    assert "rev_2021" in run("category_revenue_by_year", output, "--years", 2021, 2023)

    run(
        "top_customers",
        output,
        "--count",
        3,
        "--save",
        tmp_path / "top",
        "--save-format",
        "json",
    )
    saved_rows = [
        json.loads(line)
        for file in (tmp_path / "top").glob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert [row["rank"] for row in saved_rows] == [1, 2, 3]


def test_large_amounts_are_printed_in_full(run, tmp_path):
    orders = [(1, 1, "2023-01-01", "completed", "US")]
    items = [(1, 1, 1, 3, "41152263.04")]
    assert "|123456789.12|" in run(
        "monthly_revenue",
        append_to_tables(tmp_path, shop_orders=orders, shop_order_items=items),
    )


def test_job_that_persists_tables_requires_output_path(run, tmp_path):
    with pytest.raises(SystemExit):
        run("upsert_orders", tmp_path)


def test_load_deliveries_expires_old_versions_after_each_merge(
    run, tmp_path, output, monkeypatch
):
    def count_versions():
        return len(list(Path(output).glob("v*")))

    def write_delivery(change_id, change_date, status):
        change = (
            change_id,
            utc_timestamp(change_date),
            1,
            1,
            "2023-01-01",
            status,
            "US",
        )
        return append_to_tables(
            tmp_path / f"delivery{change_id}", staged_orders=[change]
        )

    def merge_spy(*args):
        version_counts.append(count_versions())
        return merge_staged_changes(*args)

    version_counts = []
    monkeypatch.setattr(retention, "merge_staged_changes", merge_spy)
    shop_dir = append_to_tables(
        tmp_path / "shop", shop_order_items=[(1, 1, 1, 7, "1.00")]
    )
    empty_dir = append_to_tables(tmp_path / "empty")
    newer_dir = write_delivery(1, "2024-01-03", "completed")
    older_dir = write_delivery(2, "2024-01-02", "processing")
    report = run(
        "load_deliveries", shop_dir, newer_dir, empty_dir, older_dir, "--output", output
    ).replace(" ", "")
    assert all(
        row in report
        for row in ("|1|orders|1|1|0|", "|2|orders|1|0|0|", "|3|orders|1|0|1|")
    )
    assert (version_counts, count_versions()) == ([0, 1, 1], 1)
    assert "|2023-01|1|7.0|" in run("monthly_revenue", output).replace(" ", "")


def test_report_reads_all_rows_of_upserted_tables(run, tmp_path):
    def write_delivery(change_id, **row_by_table):
        changes = {
            name: [(change_id, utc_timestamp("2024-01-01"), *row)]
            for name, row in row_by_table.items()
        }
        return append_to_tables(tmp_path / f"delivery{change_id}", **changes)

    orders = [
        (key, 1, "2023-01-01", "completed" if key == 1 else "processing", "US")
        for key in (1, 2, 3, 4)
    ]
    items = [(key, key, 1, 10**key, "1.00") for key in (1, 2, 3, 4)]
    shop_dir = append_to_tables(
        tmp_path / "shop", shop_orders=orders, shop_order_items=items
    )
    for key in (2, 3):
        delivery = write_delivery(
            key, staged_orders=(key, 1, "2023-01-01", "completed", "US")
        )
        run(
            "upsert_orders",
            shop_dir,
            "--delivery",
            delivery,
            "--output",
            tmp_path / "orders",
        )
    assert "|2023-01|          3| 1110.0|" in run(
        "monthly_revenue", tmp_path / "orders"
    )

    delivery = write_delivery(4, staged_order_items=(9, 1, 1, 7, 1.0))
    run(
        "upsert_order_items",
        tmp_path / "orders",
        "--delivery",
        delivery,
        "--output",
        tmp_path / "lines",
    )
    assert "|2023-01|          3| 1117.0|" in run("monthly_revenue", tmp_path / "lines")
