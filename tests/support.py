"""Helpers for building small tables and comparing results."""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.plain_sql import get_plain_sql
from tillroll.schema import SCHEMAS
from tillroll.sources import versions

_injected_failures: dict[str, str] = {}


class Stopped(Exception):
    """Stands for a job being killed."""


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@contextmanager
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Make small inputs take the paths of large ones: shuffled joins, many slices, hot groups and tiles."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "5",
    }
    with (
        configured(spark, settings),
        patch.multiple("tillroll.operators.groups", HOT_GROUP_ROWS=3, MAX_HOT_GROUPS=2),
        patch.multiple(
            "tillroll.operators.cooccurrence",
            TILE_ITEMS=4,
            MAX_HELD_BACK=3,
            MAX_GIANTS=3,
        ),
        patch.multiple("tillroll.operators.joins", BLOCK_ROWS=4, BROADCAST_ROWS=0),
        patch.multiple("tillroll.operators.pagerank", LINKS_PER_SHARD=10),
    ):
        yield


class StageMetrics(NamedTuple):
    rows_read: int
    rows_shuffled: int


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> StageMetrics:
    """Run ``action`` and total what its Spark stages read from files and wrote to shuffles."""
    context, group = spark.sparkContext, uuid4().hex
    context.setJobGroup(group, "measured")
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    scheduler = context._jsc.sc()
    scheduler.listenerBus().waitUntilEmpty()
    ids = {
        stage
        for job in tracker.getJobIdsForGroup(group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages = [
        scheduler.statusStore().lastStageAttempt(stage)
        for stage in ids
        if tracker.getStageInfo(stage)
    ]
    return StageMetrics(
        sum(stage.inputRecords() for stage in stages),
        sum(stage.shuffleWriteRecords() for stage in stages),
    )


def run_checks_concurrently(cases: Iterable, check: Callable) -> dict[object, Future]:
    """Run ``check`` on several cases at a time, since one small Spark job leaves most cores idle.

    Each case's future gives its result, or raises its failure, in the test that asks for it.
    """
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(check, case) for case in cases}


@contextmanager
def stoppable_commits() -> Iterator[None]:
    """Let tests stop a job just before or just after it commits."""
    commit = versions._commit

    def commit_unless_stopped(
        spark: SparkSession, root: str, version: versions.Version
    ) -> None:
        if _injected_failures.get(root) != "before":
            commit(spark, root, version)
        if root in _injected_failures:
            raise Stopped

    with patch.object(versions, "_commit", commit_unless_stopped):
        yield


@contextmanager
def _inject_failure(output: str, when: str) -> Iterator[None]:
    _injected_failures[output] = when
    try:
        yield
    finally:
        del _injected_failures[output]


fail_before_commit = partial(_inject_failure, when="before")
fail_after_commit = partial(_inject_failure, when="after")


def utc_timestamp(text: str) -> datetime:
    """An instant, written in UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def append_to_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Add one file of rows to each named table; all other tables exist too. Dates and amounts may be text."""
    for name, schema in SCHEMAS.items():
        path = folder / f"{name}.parquet"
        if name in tables or not path.exists():
            rows = list(tables.get(name, ()))
            fields = to_arrow_schema(schema)
            arrays = [
                pa.array([row[index] for row in rows]).cast(field.type)
                for index, field in enumerate(fields)
            ]
            path.mkdir(parents=True, exist_ok=True)
            hidden = path / f".{uuid4().hex}"
            pq.write_table(pa.table(arrays, schema=fields), hidden)
            hidden.rename(path / f"{uuid4().hex}.parquet")
    return str(folder)


def run_sql(statement: str, folder: str | Path) -> pa.Table:
    """Run a statement in DuckDB over the tables of a folder."""
    with duckdb.connect() as database:
        database.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            database.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return database.sql(statement).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], ordered: bool = False
) -> None:
    """Floats must agree to eleven digits, which for the amounts in these tests means to the cent."""
    arrange = list if ordered else lambda rows: sorted(rows, key=_sort_key)
    actual = arrange(actual)
    expected = arrange(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"


def assert_matches_sql(result: DataFrame, job, folder: str | Path) -> None:
    """Columns, types and rows equal those of the job's SQL statement, and so does the order if it has one."""
    statement = get_plain_sql(job)
    actual = result.toArrow()
    expected = run_sql(statement, folder)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} instead of {_get_column_types(expected)}"
    assert_same_rows(
        collect_rows(actual),
        collect_rows(expected),
        ordered=bool(re.search("^ORDER BY", statement, re.MULTILINE)),
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "instant" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]
