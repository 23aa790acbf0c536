"""Gap-based sessionisation of each customer's orders.

Spark's ``session_window`` processes a key's whole session in one task and requires a watermark. This module
instead buckets event time into slots the size of the session gap. A customer's events within a slot always
belong to one session, so sessions are derived from one row per slot. This keeps the messages of a skewed
key, such as a marketplace account, distributed across the cluster.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from tillroll.functions.dates import MINUTE_MICROS, micros_between, time_bucket
from tillroll.operators.windows import running_frame
from tillroll.schema import TIMESTAMP, INTEGER, ORDER_FEED, PROCESSING, columns
from tillroll.sources.keyed import KeyedTable, Update
from tillroll.sources.scratch import materialize, collect_aggregates
from tillroll.sources.shop import Source, open_shop
from tillroll.streaming.runner import AVAILABLE_NOW, Pace, process_feeds

SESSION_GAP_MICROS = 30 * MINUTE_MICROS

PLACEMENTS = KeyedTable(
    "placements",
    columns(order_id=INTEGER, customer_id=INTEGER, event_time=TIMESTAMP),
    key=("order_id", "customer_id", "event_time"),
    append_only=True,
)
# Single-order sessions are also stored, because a later message may extend them.
ORDER_SESSIONS = KeyedTable(
    "order_sessions",
    columns(
        customer_id=INTEGER,
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        order_count=INTEGER,
    ),
    key=("session_start", "customer_id"),
)

_SESSION_KEY = ["customer_id", "session_start"]


def stream_order_sessions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Find customers who place several orders in quick succession, to combine shipments or detect duplicates.

    A session is a sequence of a customer's ``processing`` messages with no gap above 30 minutes. Sessions have
    no maximum duration, and a late message may merge two. Returns sessions with two or more distinct orders.
    """
    store = process_feeds(
        open_shop(spark, source),
        output,
        pace,
        feeds=[ORDER_FEED],
        tables=[PLACEMENTS, ORDER_SESSIONS],
        apply=_update_sessions,
    )
    return store.read(ORDER_SESSIONS).filter(col("order_count") >= 2)


def _update_sessions(update: Update, messages: DataFrame) -> None:
    batch_placements = messages.filter(col("status") == PROCESSING).dropna(
        subset=list(PLACEMENTS.key)
    )
    new_placements = update.insert_new(PLACEMENTS, batch_placements)
    min_event_micros = collect_aggregates(
        new_placements, micros=F.min(unix_micros("event_time"))
    ).micros
    if min_event_micros is None:
        return

    lookback_start = timestamp_micros(lit(min_event_micros - SESSION_GAP_MICROS))
    customer_ids = new_placements.select("customer_id")
    stored_sessions = update.before.lookup(
        ORDER_SESSIONS, customer_ids, within=col("session_end") >= lookback_start
    )
    # Order counts are updated incrementally, never recomputed. An order can only be double counted if it
    # reappears in this batch, or is in two sessions the batch merges, the later of which is after lookback_start.
    recent_placements = update.before.lookup(
        PLACEMENTS, customer_ids, within=col("event_time") >= lookback_start
    )
    existing_placements = update.before.lookup(
        PLACEMENTS,
        new_placements.unionByName(recent_placements).select("order_id", "customer_id"),
    )
    placements = (
        new_placements.withColumn("is_fresh", lit(True))
        .unionByName(existing_placements.withColumn("is_fresh", lit(False)))
        .withColumn("slot", time_bucket("event_time", SESSION_GAP_MICROS))
    )

    slots = materialize(_assign_slots_to_sessions(placements, stored_sessions))
    merged_sessions = (
        slots.groupBy(*_SESSION_KEY)
        .agg(
            F.max("last").alias("session_end"),
            zeroifnull(F.sum("stored_orders")).alias("stored_orders"),
        )
        .join(_compute_order_count_deltas(placements, slots), _SESSION_KEY)
        .withColumn("order_count", col("stored_orders") + col("added_orders"))
    )
    superseded_sessions = slots.filter(
        col("stored_start") != col("session_start")
    ).select(
        "customer_id",
        col("stored_start").alias("session_start"),
        col("last").alias("session_end"),
        col("stored_orders").alias("order_count"),
    )
    update.upsert(ORDER_SESSIONS, merged_sessions, replacing=superseded_sessions)


def _assign_slots_to_sessions(
    placements: DataFrame, stored_sessions: DataFrame
) -> DataFrame:
    """Map each (customer, slot) containing a placement or stored session start to its new and stored sessions."""
    intervals = placements.select(
        "customer_id",
        "slot",
        col("event_time").alias("first"),
        col("event_time").alias("last"),
    ).unionByName(
        stored_sessions.select(
            "customer_id",
            time_bucket("session_start", SESSION_GAP_MICROS).alias("slot"),
            col("session_start").alias("first"),
            col("session_end").alias("last"),
            col("session_start").alias("stored_start"),
            col("order_count").alias("stored_orders"),
        ),
        allowMissingColumns=True,
    )
    slots = intervals.groupBy("customer_id", "slot").agg(
        F.min("first").alias("first"),
        *(F.max(name).alias(name) for name in ("last", "stored_start", "stored_orders"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    gap_micros = micros_between(
        F.max("last").over(customer_window.rowsBetween(Window.unboundedPreceding, -1)),
        "first",
    )
    return slots.withColumn(
        "opens",
        when(gap_micros.isNull() | (gap_micros > SESSION_GAP_MICROS), col("first")),
    ).withColumns(
        {
            "session_start": F.max("opens").over(running_frame(customer_window)),
            "stored_session": F.max("stored_start").over(
                running_frame(customer_window)
            ),
        }
    )


def _compute_order_count_deltas(placements: DataFrame, slots: DataFrame) -> DataFrame:
    """Return the change in order count for each session with a new placement.

    Each distinct order contributes one, minus the number of stored sessions that already counted it.
    """
    counted_in_session = when(~col("is_fresh"), col("stored_session"))
    return (
        placements.join(slots, ["customer_id", "slot"])
        .groupBy(*_SESSION_KEY, "order_id")
        .agg(
            count_distinct(counted_in_session).alias("counted"),
            bool_or("is_fresh").alias("is_fresh"),
        )
        .groupBy(*_SESSION_KEY)
        .agg(
            F.sum(1 - col("counted")).alias("added_orders"),
            bool_or("is_fresh").alias("is_fresh"),
        )
        .filter("is_fresh")
    )
