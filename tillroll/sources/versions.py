"""Versioned output folders with atomic commits.

A job writes its tables to a new version folder, then publishes them with a small commit file that points to it::

    output/v00000002-5f0c1e7a/shop_orders.parquet
    output/_commits/00000002

Readers only follow commits, so they never see partial output from an interrupted job, and in-progress reads
are isolated from the next run. Tables are never moved or overwritten; ``list_superseded_versions`` reports
which versions are no longer needed. An output folder should have one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.files import HadoopPath, new_folder_path
from tillroll.sources.scratch import new_scratch_path, write_and_read


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the same output while this one was writing."""


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


@dataclass(frozen=True)
class Version:
    """One version of an output folder. Versions are numbered from 1 and all share the same ``kind``.

    ``builds_on`` lists the earlier versions required to read this one. ``notes`` holds writer-defined metadata.
    """

    number: int
    folder: str
    kind: str
    tables: list[str] = field(default_factory=list)
    builds_on: list[int] = field(default_factory=list)
    notes: dict = field(default_factory=dict)

    def write(
        self, name: str, rows: DataFrame, partition_by: tuple[str, ...] = ()
    ) -> DataFrame:
        """Write a table to this version and return the written rows."""
        self.tables.append(name)
        return write_and_read(rows, table_path(self.folder, name), partition_by)

    def write_by_flag(self, name: str, rows: DataFrame, flag_column: str) -> None:
        """Write a table partitioned by a non-null boolean column, evaluating ``rows`` once per partition value.

        This avoids ``partitionBy``, which would sort all rows in every task just to split them by the flag.
        """
        self.tables.append(name)
        for value, predicate in (
            ("false", ~rows[flag_column]),
            ("true", rows[flag_column]),
        ):
            rows.filter(predicate).drop(flag_column).write.parquet(
                f"{table_path(self.folder, name)}/{flag_column}={value}"
            )


def count_versions(spark: SparkSession, root: str) -> int:
    """Count committed versions by binary search, since a streaming job creates too many to list."""

    def is_missing(number: int) -> bool:
        return not _commit_file(spark, root, number).exists()

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, key=is_missing)


def read_committed_version(spark: SparkSession, root: str, number: int) -> Version:
    commit = json.loads(_commit_file(spark, root, number).read_text())
    return Version(
        **commit | {"number": number, "folder": f"{root}/{commit['folder']}"}
    )


def get_latest_version(spark: SparkSession, root: str) -> Version | None:
    latest_number = count_versions(spark, root)
    return read_committed_version(spark, root, latest_number) if latest_number else None


def list_superseded_versions(
    spark: SparkSession, root: str, keep: int = 1
) -> list[Version]:
    """List the versions still in storage that are not required to read the latest ``keep`` versions."""
    if keep < 1:
        raise ValueError("At least the newest version must be kept")
    versions = [
        read_committed_version(spark, root, number + 1)
        for number in range(count_versions(spark, root))
    ]
    required = {
        number
        for retained in versions[-keep:]
        for number in (retained.number, *retained.builds_on)
    }
    return [
        version
        for version in versions
        if version.number not in required and HadoopPath(spark, version.folder).exists()
    ]


def require_kind(spark: SparkSession, root: str, kind: str) -> None:
    """Raise if the output contains another job's tables, since a new version would hide them from readers."""
    if (
        _commit_file(spark, root, 1).exists()
        and (existing_kind := read_committed_version(spark, root, 1).kind) != kind
    ):
        raise ValueError(
            f"{root} holds {existing_kind}, so it cannot also hold {kind}; choose another output"
        )


def get_current_folder(spark: SparkSession, root: str) -> str:
    """Return the latest version's folder, or ``root`` itself if it has no versions."""
    latest = get_latest_version(spark, root)
    return latest.folder if latest else root


@contextmanager
def new_version(
    spark: SparkSession, root: str | None, kind: str, after: int | None = None
) -> Iterator[Version]:
    """Yield a new version to write to, and commit it if the block exits without an error.

    ``kind`` identifies the output's contents. ``after`` is the parent version number and defaults to the
    latest. Without a ``root``, the version is written to a scratch folder.
    """
    root = root or new_scratch_path(spark)
    require_kind(spark, root, kind)
    number = 1 + (count_versions(spark, root) if after is None else after)
    version = Version(number, new_folder_path(root, f"v{number:08d}"), kind)
    yield version
    _commit(spark, root, version)


def _commit(spark: SparkSession, root: str, version: Version) -> None:
    commit = asdict(version) | {"folder": version.folder.removeprefix(f"{root}/")}
    try:
        _commit_file(spark, root, version.number).create_text(json.dumps(commit))
    except FileExistsError as error:
        raise ConcurrentWriteError(
            f"Another job committed version {version.number} of {root} first"
        ) from error


def _commit_file(spark: SparkSession, root: str, number: int) -> HadoopPath:
    return HadoopPath(spark, f"{root}/_commits/{number:08d}")
