"""Detect live orders that stay in processing for too long."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tillroll.functions.dates import HOUR_MICROS, micros_between
from tillroll.schema import (
    CANCELLED,
    COMPLETED,
    BOOLEAN,
    TIMESTAMP,
    INTEGER,
    ORDER_FEED,
    PROCESSING,
    TEXT,
    columns,
)
from tillroll.sources.keyed import KeyedTable, Update
from tillroll.sources.scratch import collect_aggregates
from tillroll.sources.shop import Source, open_shop
from tillroll.streaming.runner import AVAILABLE_NOW, Pace, process_feeds

STALLED_AFTER_MICROS = 72 * HOUR_MICROS

FEED_CLOCK = KeyedTable(
    "feed_clock", columns(feed=TEXT, event_time=TIMESTAMP), key=("feed",)
)
ORDER_TIMES = KeyedTable(
    "order_times",
    columns(order_id=INTEGER, opened_at=TIMESTAMP, closed_at=TIMESTAMP),
    key=("order_id",),
)
STALLED_ORDERS = KeyedTable(
    "stalled_orders",
    columns(
        order_id=INTEGER, opened_at=TIMESTAMP, closed_at=TIMESTAMP, still_open=BOOLEAN
    ),
    key=("order_id",),
)


def stream_stalled_orders(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Flag the live orders that stay in processing for more than three days.

    Duration is measured from an order's first ``processing`` message to its first completion or cancellation,
    or to the feed's maximum event time if it is still open. The flag is removed if a late message shows that
    the order closed in time.
    """
    store = process_feeds(
        open_shop(spark, source),
        output,
        pace,
        feeds=[ORDER_FEED],
        tables=[FEED_CLOCK, ORDER_TIMES, STALLED_ORDERS],
        apply=_update_stalled_orders,
    )
    return store.read(STALLED_ORDERS)


def _update_stalled_orders(update: Update, messages: DataFrame) -> None:
    messages = messages.dropna(subset=["order_id", "event_time"])
    previous_max_micros = _max_event_time_micros(update.before.read(FEED_CLOCK))
    current_max_micros = greatest(previous_max_micros, _max_event_time_micros(messages))
    feed_clock_cols = {
        "feed": lit(ORDER_FEED),
        "event_time": timestamp_micros(current_max_micros),
    }
    update.upsert(
        FEED_CLOCK,
        messages.sparkSession.range(1, numPartitions=1).withColumns(feed_clock_cols),
    )

    # Orders outside this batch can only change if the feed's maximum event time has just passed their deadline.
    deadline_passed = col("opened_at").between(
        timestamp_micros(previous_max_micros - STALLED_AFTER_MICROS),
        timestamp_micros(current_max_micros - STALLED_AFTER_MICROS),
    )
    overdue_order_ids = update.before.keys_ever(
        ORDER_TIMES, deadline_passed & col("closed_at").isNull()
    )
    existing_times = update.before.lookup(
        ORDER_TIMES, messages.select("order_id").unionByName(overdue_order_ids)
    )
    batch_times = messages.select(
        "order_id",
        when(col("status") == PROCESSING, col("event_time")).alias("opened_at"),
        when(col("status").isin(COMPLETED, CANCELLED), col("event_time")).alias(
            "closed_at"
        ),
    )
    min_time_aggs = [F.min(name).alias(name) for name in ("opened_at", "closed_at")]
    orders = update.upsert(
        ORDER_TIMES,
        batch_times.unionByName(existing_times).groupBy("order_id").agg(*min_time_aggs),
    )

    duration_micros = micros_between(
        "opened_at", coalesce("closed_at", timestamp_micros(current_max_micros))
    )
    stalled_orders = orders.filter(duration_micros > STALLED_AFTER_MICROS).withColumn(
        "still_open", col("closed_at").isNull()
    )
    update.upsert(
        STALLED_ORDERS,
        stalled_orders,
        replacing=update.before.lookup(STALLED_ORDERS, orders.select("order_id")),
    )


def _max_event_time_micros(df: DataFrame) -> Column:
    """Return the maximum event time in ``df`` as a literal in epoch microseconds, or null if ``df`` is empty."""
    return lit(
        collect_aggregates(df, micros=F.max(unix_micros("event_time"))).micros
    ).cast(INTEGER)
