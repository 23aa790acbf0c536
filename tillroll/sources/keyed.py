"""Parquet tables that support upserts, for jobs that apply successive batches or micro-batches.

An update writes only the changed rows as a new version of the output folder, and reads select the latest row
per key (merge-on-read). To keep reads fast, every 8th version also compacts the last 8 versions, every 64th
the last 64, and so on. Each row is therefore rewritten a logarithmic number of times, not once per update.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.types import StructType

from tillroll.operators.groups import (
    latest_per_key,
    upsert_rows,
    sum_columns,
    union_all,
)
from tillroll.schema import BOOLEAN, INTEGER, columns
from tillroll.sources.pruning import build_range_filter
from tillroll.sources.scratch import materialize, new_scratch_path
from tillroll.sources.versions import (
    Version,
    read_committed_version,
    new_version,
    get_latest_version,
    table_path,
)

FOLD_EVERY = 8
#: Optional boolean column that marks pending rows, which are hidden from readers by default.
WAITING = "waiting"

_VERSION = "_version"
_REMOVED = "_removed"
_METADATA_COLUMNS = columns(_removed=BOOLEAN, _version=INTEGER)


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``key``. Keys are never null.

    An ``append_only`` table writes each key only once, so reads need no shuffle.
    A ``summed`` table stores increments that are aggregated on read, so writes need no lookup.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    append_only: bool = False
    partition_by: tuple[str, ...] = ()
    summed: bool = False

    def totals(self, increments: DataFrame) -> DataFrame:
        """Sum the increments of a ``summed`` table by key, dropping keys whose totals are all zero."""
        measures = [name for name in self.schema.names if name not in self.key]
        totals = increments.groupBy(*self.key).agg(*sum_columns(*measures))
        return totals.filter(reduce(or_, (col(name) != 0 for name in measures))).select(
            *self.schema.names
        )


def get_store_kind(tables: Sequence[KeyedTable]) -> str:
    """Return the ``kind`` recorded in each version of a store containing these tables."""
    return " + ".join(sorted(table.name for table in tables))


class TableStore:
    """The keyed tables in one output folder.

    ``version`` is the number of committed updates, and ``notes`` is the metadata they recorded.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_scratch_path(spark)
        latest = get_latest_version(spark, self.root)
        self.version, self.notes = (latest.number, latest.notes) if latest else (0, {})

    def declared(self, name: str) -> KeyedTable | None:
        """Return the named table's definition from the commit metadata, or None if it is not declared."""
        if (table := self.notes.get("keyed", {}).get(name)) is None:
            return None
        tuple_fields = {field: tuple(table[field]) for field in ("key", "partition_by")}
        return KeyedTable(
            **table | tuple_fields | {"schema": StructType.fromJson(table["schema"])}
        )

    def holds(self, table: KeyedTable) -> bool:
        """Return whether any update has written to the table."""
        return any(
            _span_table_name(table, version) in version.tables
            for version in self.needed_versions()
        )

    def read(self, table: KeyedTable, with_waiting: bool = False) -> DataFrame:
        """Return the table's current rows."""
        rows = self._current(table, self._parts(table))
        return (
            rows
            if with_waiting or WAITING not in rows.columns
            else rows.filter(~col(WAITING)).drop(WAITING)
        )

    def lookup(
        self, table: KeyedTable, lookup_keys: DataFrame, within: Column | None = None
    ) -> DataFrame:
        """Return the current rows matching ``lookup_keys`` on all its columns, which must be immutable per key.

        ``within`` is a predicate used to skip files. It is applied before the latest row per key is selected,
        so once true for a key it must stay true. It defaults to a range filter on the first lookup column, so
        when ids increase over time the cost scales with the batch size rather than the table size. The result
        is materialized so that reusing it does not rescan the table.
        """
        if not self.holds(table):
            return _empty_df(self.spark, table)
        within = (
            build_range_filter(lookup_keys, lookup_keys.columns[0])
            if within is None
            else within
        )
        parts = [part.filter(within) for part in self._parts(table)]
        return materialize(self._current(table, parts, lookup_keys.distinct()))

    def keys_ever(self, table: KeyedTable, condition: Column) -> DataFrame:
        """Return keys whose row matches ``condition``, without a shuffle. May include keys that no longer match."""
        return (
            union_all(self._parts(table) or [_empty_df(self.spark, table)])
            .filter(condition)
            .select(*table.key)
        )

    @contextmanager
    def update(
        self, tables: Sequence[KeyedTable], **notes: object
    ) -> Iterator["Update"]:
        """Update ``tables`` and merge ``notes`` into the store's metadata in one atomic commit."""
        definitions = {
            table.name: asdict(table) | {"schema": table.schema.jsonValue()}
            for table in tables
        }
        with new_version(
            self.spark, self.root, get_store_kind(tables), after=self.version
        ) as version:
            version.notes.update(self.notes | notes, keyed=definitions)
            version.builds_on.extend(_version_chain(version.number)[:-1])
            yield Update(self, version)
            if _version_span(version.number) > 1:
                for table in tables:
                    self._fold(table, version)
        self.version, self.notes = version.number, version.notes

    def needed_versions(self, after: int = 0) -> list[Version]:
        """Return the versions covering all changes since version ``after``, oldest first. Others may expire."""
        return [
            read_committed_version(self.spark, self.root, number)
            for number in _version_chain(self.version)
            if number > after
        ]

    def _current(
        self,
        table: KeyedTable,
        parts: list[DataFrame],
        lookup_keys: DataFrame | None = None,
    ) -> DataFrame:
        def union_and_filter(dfs: list[DataFrame]) -> DataFrame:
            rows = union_all(dfs)
            return (
                rows
                if lookup_keys is None
                else rows.join(lookup_keys, lookup_keys.columns, "left_semi")
            )

        if not parts:
            return _empty_df(self.spark, table)
        if table.append_only or len(parts) == 1:
            return _drop_tombstones(union_and_filter(parts), table)
        if table.summed:
            return table.totals(union_and_filter(parts))
        # The oldest part is the largest and has unique keys, so it is only filtered, never aggregated.
        changes = latest_per_key(union_and_filter(parts[1:]), table.key, [_VERSION])
        return _drop_tombstones(
            upsert_rows(union_and_filter(parts[:1]), changes, table.key), table
        )

    def _parts(self, table: KeyedTable, after: int = 0) -> list[DataFrame]:
        return self._scans(
            table,
            [
                (version, _span_table_name(table, version))
                for version in self.needed_versions(after)
            ],
        )

    def _scans(
        self, table: KeyedTable, locations: list[tuple[Version, str]]
    ) -> list[DataFrame]:
        schema = StructType([*table.schema, *_METADATA_COLUMNS])
        paths = [
            table_path(version.folder, name)
            for version, name in locations
            if name in version.tables
        ]
        return [self.spark.read.schema(schema).parquet(path) for path in paths]

    def _fold(self, table: KeyedTable, version: Version) -> None:
        after = version.number - _version_span(version.number)
        parts = self._parts(table, after) + self._scans(table, [(version, table.name)])
        if not parts:
            return
        rows = union_all(parts)
        if table.summed:
            rows = table.totals(rows).withColumns(
                {_REMOVED: lit(False), _VERSION: _version_literal(version)}
            )
        elif not table.append_only:
            rows = latest_per_key(rows, table.key, [_VERSION])
        if after == 0:
            rows = rows.filter(~col(_REMOVED))
        sort_columns = [*table.partition_by, *table.key]
        version.write(
            _span_table_name(table, version),
            rows.orderBy(*sort_columns),
            table.partition_by,
        )


class Update:
    """A transaction that writes one version. Each table may be written once, and all writes commit atomically.

    Until the commit, ``before`` reads the previous snapshot. Every method except ``load`` returns the written rows.
    """

    def __init__(self, before: TableStore, version: Version):
        self.before = before
        self._version = version

    def upsert(
        self, table: KeyedTable, rows: DataFrame, replacing: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``rows`` and delete the rows of ``replacing`` whose key is not in ``rows``.

        A tombstone keeps the deleted row's values, so any lookup that matches the row also matches its tombstone.
        """
        changes = rows.select(*table.schema.names, lit(True).alias("_kept"))
        if replacing is not None and self.before.holds(table):
            replaced = replacing.select(*table.schema.names, lit(False).alias("_kept"))
            changes = latest_per_key(
                changes.unionByName(replaced), table.key, ["_kept"]
            )
        return self._write(table, changes.withColumn(_REMOVED, ~col("_kept")))

    def load(self, table: KeyedTable, rows: DataFrame) -> None:
        """Load the initial ``rows`` of a table partitioned by one boolean column, without buffering them in memory."""
        typed_df = self._typed(table, rows.withColumn(_REMOVED, lit(False)))
        self._version.write_by_flag(table.name, typed_df, *table.partition_by)

    def insert_new(self, table: KeyedTable, rows: DataFrame) -> DataFrame:
        """Deduplicate ``rows`` and insert those with a new key. Rows that share a key must be identical."""
        rows = rows.select(*table.schema.names)
        if not self.before.holds(table):
            return self.upsert(table, rows.distinct())
        within = reduce(
            and_,
            (
                build_range_filter(rows, name)
                for name in (*table.partition_by, table.key[0])
            ),
        )
        existing = self.before.lookup(table, rows.select(*table.key), within)
        return self.upsert(
            table, rows.distinct().join(existing, list(table.key), "left_anti")
        )

    def add(
        self,
        table: KeyedTable,
        increments: DataFrame,
        remove_when: Column | None = None,
    ) -> DataFrame:
        """Add ``increments`` to the running totals per key. A missing key or column counts as 0."""
        if table.summed:
            return self.upsert(table, table.totals(increments))
        sum_exprs = [
            zeroifnull(F.sum(name)).alias(name)
            for name in table.schema.names
            if name not in table.key
        ]

        def sum_by_key(rows: DataFrame, other_rows: DataFrame) -> DataFrame:
            return (
                rows.unionByName(other_rows, allowMissingColumns=True)
                .groupBy(*table.key)
                .agg(*sum_exprs)
            )

        changes = sum_by_key(_empty_df(self.before.spark, table), increments)
        if self.before.holds(table):
            changes = materialize(changes)
            changes = sum_by_key(
                self.before.lookup(table, changes.select(*table.key)), changes
            )
        return self._write(
            table,
            changes.withColumn(
                _REMOVED, lit(False) if remove_when is None else remove_when
            ),
        )

    def _typed(self, table: KeyedTable, changes: DataFrame) -> DataFrame:
        return changes.select(
            *(col(field.name).cast(field.dataType) for field in table.schema),
            _REMOVED,
            _version_literal(self._version).alias(_VERSION),
        )

    def _write(self, table: KeyedTable, changes: DataFrame) -> DataFrame:
        typed_df = self._typed(table, changes)
        # Boolean columns produce only a few partitions, which every task can write to without a shuffle.
        if any(table.schema[name].dataType != BOOLEAN for name in table.partition_by):
            typed_df = typed_df.hint("rebalance", *table.partition_by)
        return _drop_tombstones(
            self._version.write(table.name, typed_df, table.partition_by), table
        )


def _version_span(number: int) -> int:
    """Return how many consecutive versions this version covers, ending with itself."""
    span = 1
    while number % (span * FOLD_EVERY) == 0:
        span *= FOLD_EVERY
    return span


def _version_chain(number: int) -> list[int]:
    """Return the version numbers whose spans cover versions 1 through ``number``, oldest first."""
    return [*_version_chain(number - _version_span(number)), number] if number else []


def _version_literal(version: Version) -> Column:
    return lit(version.number).cast(INTEGER)


def _span_table_name(table: KeyedTable, version: Version) -> str:
    """Return the table name under which a version stores all changes in its span."""
    return f"{table.name}.folded" if _version_span(version.number) > 1 else table.name


def _empty_df(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """Return an empty DataFrame with the table's schema that the optimizer can prune from the plan."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in table.schema
    ]
    return spark.range(1).select(*null_columns).filter(lit(False))


def _drop_tombstones(rows: DataFrame, table: KeyedTable) -> DataFrame:
    return rows.filter(~col(_REMOVED)).select(*table.schema.names)
