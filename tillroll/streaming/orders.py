"""Ingest streaming order messages and maintain each order's current state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillroll.functions.dates import utc_day
from tillroll.schema import (
    DATE,
    TIMESTAMP,
    INTEGER,
    ORDER_FEED,
    ORDERS,
    SCHEMAS,
    STATUSES,
    TEXT,
    columns,
)
from tillroll.sources.keyed import KeyedTable, Update
from tillroll.sources.shop import Source, open_shop
from tillroll.streaming.runner import AVAILABLE_NOW, Pace, process_feeds, is_late

_VALIDATED_MESSAGE_SCHEMA = StructType(
    [*SCHEMAS[ORDER_FEED], *columns(outcome=TEXT, received_day=DATE)]
)

LANDED_MESSAGES = KeyedTable(
    "landed_messages",
    _VALIDATED_MESSAGE_SCHEMA,
    ("message_id",),
    append_only=True,
    partition_by=("received_day",),
)
QUARANTINED_MESSAGES = KeyedTable(
    "quarantined_messages", _VALIDATED_MESSAGE_SCHEMA, ("message_id",), append_only=True
)

COUNTED_MESSAGES = KeyedTable(
    "counted_messages",
    columns(message_id=INTEGER, event_time=TIMESTAMP, **ORDERS.types),
    key=("message_id",),
    append_only=True,
)
CURRENT_ORDERS = KeyedTable(
    "current_orders",
    columns(
        **ORDERS.types,
        first_seen_at=TIMESTAMP,
        updated_at=TIMESTAMP,
        message_count=INTEGER,
        message_id=INTEGER
    ),
    key=("order_id",),
)


def stream_order_ingest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest streaming order messages exactly once, quarantining those that fail validation.

    Messages with a ``missing_value`` or an ``unknown_status`` are quarantined. The rest are marked ``late`` or
    ``on_time`` and written to a table partitioned by ``received_day``. Duplicates share the same ``received_at``,
    so deduplication scans only the batch's partitions. Returns the outcome of every message in both tables.
    """
    store = process_feeds(
        open_shop(spark, source),
        output,
        pace,
        feeds=[ORDER_FEED],
        tables=[LANDED_MESSAGES, QUARANTINED_MESSAGES],
        apply=_ingest_messages,
    )
    messages = store.read(LANDED_MESSAGES).unionByName(store.read(QUARANTINED_MESSAGES))
    return messages.select(
        "message_id", "order_id", "status", "received_day", "outcome"
    )


def _ingest_messages(update: Update, messages: DataFrame) -> None:
    has_null = greatest(*map(isnull, messages.columns))
    validation_error = when(has_null, "missing_value").when(
        ~col("status").isin(*STATUSES), "unknown_status"
    )
    outcome = coalesce(validation_error, when(is_late(), "late").otherwise("on_time"))
    validated = messages.withColumns(
        {"outcome": outcome, "received_day": utc_day("received_at")}
    )
    update.insert_new(LANDED_MESSAGES, validated.filter(validation_error.isNull()))
    update.insert_new(
        QUARANTINED_MESSAGES, validated.filter(validation_error.isNotNull())
    )


def stream_order_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each order's current state from a stream with late, duplicate or out-of-order messages.

    The state is taken unchanged from the order's latest message, ordered by event time and then message id.
    Messages without an order id or an event time are ignored.
    """
    store = process_feeds(
        open_shop(spark, source),
        output,
        pace,
        feeds=[ORDER_FEED],
        tables=[COUNTED_MESSAGES, CURRENT_ORDERS],
        apply=_upsert_current_orders,
    )
    return store.read(CURRENT_ORDERS).drop("message_id")


def _upsert_current_orders(update: Update, messages: DataFrame) -> None:
    new_messages = update.insert_new(
        COUNTED_MESSAGES, messages.dropna(subset=["order_id", "event_time"])
    )
    new_states = new_messages.withColumnRenamed("event_time", "updated_at").withColumns(
        {"first_seen_at": col("updated_at"), "message_count": lit(1)}
    )
    ordering_columns = ["updated_at", "message_id"]
    merged = (
        new_states.unionByName(
            update.before.lookup(CURRENT_ORDERS, new_messages.select("order_id"))
        )
        .groupBy("order_id")
        .agg(
            max_by(
                struct(*ORDERS.columns[1:], *ordering_columns),
                struct(*ordering_columns),
            ).alias("newest"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.sum("message_count").alias("message_count"),
        )
    )
    update.upsert(CURRENT_ORDERS, merged.select("*", "newest.*"))
