"""Every job with a reference SQL query returns the same results as that query."""

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    as_on_a_cluster,
    assert_matches_sql,
    run_checks_concurrently,
    append_to_tables,
)
from tillroll.jobs import all_jobs
from tillroll.plain_sql import get_plain_sql

JOBS = {name: job for name, job in all_jobs().items() if get_plain_sql(job)}


def compare_jobs_to_sql(spark, folder):
    return run_checks_concurrently(
        JOBS,
        lambda name: assert_matches_sql(JOBS[name](spark, folder), JOBS[name], folder),
    )


@pytest.fixture(scope="module")
def on_sample(spark, data_dir):
    return compare_jobs_to_sql(spark, data_dir / "sf0.01")


@pytest.fixture(scope="module")
def on_awkward_rows(spark, tmp_path_factory):
    with as_on_a_cluster(spark):
        return compare_jobs_to_sql(
            spark,
            append_to_tables(
                tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
            ),
        )


@pytest.fixture(scope="module")
def on_no_rows(spark, tmp_path_factory):
    return compare_jobs_to_sql(
        spark, append_to_tables(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", JOBS)
def test_sample_tables(on_sample, name):
    on_sample[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_edge_case_tables(on_awkward_rows, name):
    on_awkward_rows[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables(on_no_rows, name):
    on_no_rows[name].result()
