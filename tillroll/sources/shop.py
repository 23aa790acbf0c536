"""The shop's tables as DataFrames."""

import os
from collections.abc import Mapping
from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from tillroll.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    CHANGE_ORDER_COLUMNS,
    RETURNS,
    SCHEMAS,
    TABLES,
    Table,
)
from tillroll.sources.files import HadoopPath
from tillroll.sources.keyed import TableStore
from tillroll.sources.scratch import collect_aggregates
from tillroll.sources.versions import get_current_folder, table_path

#: Metadata key for the base folder, which supplies the tables that an output does not store itself.
BASE = "base"


class Shop:
    """A snapshot of the shop's tables.

    Tables passed by name in ``frames`` (``shop_orders=...``) take precedence, which supports catalog tables
    and other formats. All others are read from ``<root>/<name>.parquet`` with their declared schema.
    If ``root`` is the output of a load job, reads are pinned to the version current at construction. An output
    that stores only some tables, such as that of an upsert job, falls back to its base source for the rest.
    ``bucketed_by_order`` is for ``tillroll.sources.bucketed``, and ``precomputed`` for ``tillroll.plans.reuse``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | os.PathLike | None = None,
        bucketed_by_order: bool = False,
        **frames: DataFrame,
    ):
        self.spark = spark
        self.root = None if root is None else os.fspath(root).rstrip("/")
        self.bucketed_by_order = bucketed_by_order
        self._stores, self._folder = _resolve_source_chain(spark, self.root)
        self._frames = frames
        self._opened: dict[str, DataFrame] = {}
        self.precomputed: dict[str, DataFrame] = {}

    def with_tables(self, **frames: DataFrame) -> "Shop":
        """Return a copy with the given tables added or replaced and the precomputed results cleared."""
        shop = copy(self)
        shop._frames, shop.precomputed = self._frames | frames, {}
        return shop

    def reopened(self) -> "Shop":
        """Return a new snapshot that reflects the folder's current contents."""
        return Shop(self.spark, self.root, self.bucketed_by_order, **self._frames)

    def as_base(self) -> dict[str, str | None]:
        """Return the metadata that makes an output fall back to this shop's folder for tables it does not store."""
        return {BASE: self.root and HadoopPath(self.spark, self.root).uri()}

    def table(self, name: str) -> DataFrame:
        """Return the named table. Its files are listed on first access, so later calls see the same rows."""
        if name in self._frames:
            return self._frames[name]
        if name not in self._opened:
            if store := self._store_of(name):
                self._opened[name] = store.read(store.declared(name)).select(
                    *SCHEMAS[name].names
                )
            else:
                self._opened[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                    self._path(name)
                )
        return self._opened[name]

    def state(self, name: str) -> str:
        """Return a fingerprint that changes with the table. Rows are scanned only if it was passed as a DataFrame."""
        if name in self._frames:
            hash_input = self._frames[name]
        elif store := self._store_of(name):
            return f"version {store.version} of {store.root}"
        else:
            files = self.spark.read.load(
                self._path(name), "binaryFile", recursiveFileLookup=True
            )
            hash_input = files.drop("content")
        return "{} entries, hash {}".format(
            *collect_aggregates(hash_input, n=count("*"), hash=bit_xor(xxhash64("*")))
        )

    def applied_changes(self, table: Table) -> DataFrame | None:
        """Return the timestamp and id of the last applied change per key, or None if the loads did not track them."""
        if table.stored_name in self._frames:
            return None
        if store := self._store_of(table.stored_name):
            return (
                store.read(store.declared(table.stored_name))
                .select(table.key, *CHANGE_ORDER_COLUMNS)
                .dropna()
            )
        path = self._path(table.applied_name)
        return (
            self.spark.read.parquet(path)
            if HadoopPath(self.spark, path).exists()
            else None
        )

    def stream(self, name: str, options: Mapping[str, str] | None = None) -> DataFrame:
        """Return the named table as a stream: the supplied DataFrame if any, otherwise a file stream on its path."""
        if name in self._frames:
            if not self._frames[name].isStreaming:
                raise ValueError(
                    f"{name} was given as a fixed DataFrame, but a live job needs a stream"
                )
            return self._frames[name]
        path = self._path(name)
        if HadoopPath(self.spark, path).is_file():
            # A file stream requires a directory or a glob, so use a glob that matches only this file.
            path = table_path(self._folder, f"{{{name}}}")
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .options(**(options or {}))
            .parquet(path)
        )

    def stored(self, table: Table) -> DataFrame:
        return self.table(table.stored_name)

    def staged(self, table: Table) -> DataFrame:
        return self.table(table.staged_name)

    @property
    def customers(self) -> DataFrame:
        return self.stored(CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return self.stored(PRODUCTS)

    @property
    def orders(self) -> DataFrame:
        return self.stored(ORDERS)

    @property
    def order_items(self) -> DataFrame:
        return self.stored(ORDER_ITEMS)

    @property
    def returns(self) -> DataFrame:
        return self.stored(RETURNS)

    def create_views(self) -> None:
        """Register the temp views customers, products, orders, order_items and returns for ``spark.sql``."""
        for table in TABLES:
            self.stored(table).createOrReplaceTempView(table.name)

    def _store_of(self, name: str) -> TableStore | None:
        return next((store for store in self._stores if store.declared(name)), None)

    def _path(self, name: str) -> str:
        if self._folder is None:
            raise KeyError(
                f"This shop has no folder to read {name} from, and was not given that table"
            )
        return table_path(self._folder, name)


def _resolve_source_chain(
    spark: SparkSession, root: str | None
) -> tuple[list[TableStore], str | None]:
    """Follow base references from ``root``. Return the stores visited and the final folder of plain tables."""
    stores = []
    while root is not None and BASE in (store := TableStore(spark, root)).notes:
        stores.append(store)
        root = store.notes[BASE]
        if root == HadoopPath(spark, store.root).uri():
            return stores, root
    return stores, root and get_current_folder(spark, root)


Source = str | os.PathLike | Shop


def open_shop(spark: SparkSession, source: Source) -> Shop:
    """Open a folder of tables as a ``Shop``, or return ``source`` unchanged if it already is one."""
    return source if isinstance(source, Shop) else Shop(spark, source)
