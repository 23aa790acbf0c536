"""Apply streaming updates to keyed tables with exactly-once semantics.

Messages can arrive days late and must still be processed, so these jobs cannot use watermarks, and Spark's
state store would grow without bound. State is kept in the jobs' tables instead. Each micro-batch looks up
the affected keys, writes the changed rows, and commits all tables as one version. The commit records the
batch ID, so a batch that Spark replays after a restart is detected and skipped. It also records the state
of any stored tables the job depends on, so changes to them are detected and reconciled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import RLock

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillroll.functions.dates import HOUR_MICROS, micros_between
from tillroll.sources.keyed import KeyedTable, TableStore, Update, get_store_kind
from tillroll.sources.scratch import scratch_scope
from tillroll.sources.shop import Shop
from tillroll.sources.versions import require_kind

LATE_AFTER_HOURS = 48

_FEED = "_feed"


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming job.

    Without an ``interval``, the job processes all available files and returns. With one, such as
    ``"1 minute"``, it runs until stopped. ``files_per_batch`` splits a backlog into bounded micro-batches.
    Stored tables are checked for changes before each batch, and every ``recheck_seconds`` in between.
    """

    interval: str | None = None
    files_per_batch: int = 1_000
    recheck_seconds: int = 60


AVAILABLE_NOW = Pace()


def is_late() -> Column:
    """Return whether a message's arrival delay exceeds ``LATE_AFTER_HOURS``, using only its own timestamps."""
    return micros_between("event_time", "received_at") > LATE_AFTER_HOURS * HOUR_MICROS


def process_feeds(
    shop: Shop,
    output: str | None,
    trigger_config: Pace,
    *,
    feeds: Sequence[str],
    tables: Sequence[KeyedTable],
    apply: Callable[..., None],
    start: Callable[[Update], None] | None = None,
    stored: Sequence[str] = (),
    reconcile: Callable[[Shop, Update], None] | None = None,
) -> TableStore:
    """Call ``apply(update, *batches)`` per micro-batch, with one DataFrame per feed, and return the table store.

    ``start`` initialises the tables once, before the first batch. ``reconcile`` syncs them with the shop's
    ``stored`` tables, initially and whenever those change. The stream's checkpoint is also written to
    ``output``, so rerunning with the same ``output`` resumes where the last run stopped.
    """
    store = TableStore(shop.spark, output)
    require_kind(shop.spark, store.root, get_store_kind(tables))
    if start is not None and not store.version:
        with store.update(tables, **shop.as_base()) as update:
            start(update)
    # Raise maxFileAge: by default Spark ignores files more than a week older than the newest file.
    options = {
        "maxFilesPerTrigger": str(trigger_config.files_per_batch),
        "maxFileAge": "36500d",
    }
    streams = {feed: shop.stream(feed, options) for feed in feeds}
    write_lock = RLock()

    def reconcile_if_changed() -> None:
        if not stored:
            return
        with write_lock:
            current_shop = shop.reopened()
            table_states = [current_shop.state(name) for name in stored]
            if table_states != store.notes.get("stored"):
                with scratch_scope(shop.spark), store.update(
                    tables, stored=table_states
                ) as update:
                    reconcile(current_shop, update)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.notes.get("batch", -1)
        if batch_id == last_batch_id:
            return
        if batch_id != last_batch_id + 1:
            raise RuntimeError(
                f"{store.root} has had batch {last_batch_id}, which batch {batch_id} cannot follow"
            )
        batches = [
            batch_df.filter(col(_FEED) == feed).select(*stream.columns)
            for feed, stream in streams.items()
        ]
        with write_lock:
            reconcile_if_changed()
            with scratch_scope(shop.spark), store.update(
                tables, batch=batch_id
            ) as update:
                apply(update, *batches)

    writer = _union_streams(streams).writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_config.interval)
        if trigger_config.interval
        else writer.trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=f"{store.root}/_progress")
    try:
        while not query.awaitTermination(trigger_config.recheck_seconds):
            reconcile_if_changed()
    finally:
        query.stop()
    reconcile_if_changed()
    return store


def _union_streams(streams: dict[str, DataFrame]) -> DataFrame:
    """Union all feeds into one stream, so they share a checkpoint and no feed waits for another."""
    combined, *remaining_streams = (
        stream.withColumn(_FEED, lit(feed)) for feed, stream in streams.items()
    )
    for next_stream in remaining_streams:
        combined = combined.unionByName(next_stream, allowMissingColumns=True)
    return combined
