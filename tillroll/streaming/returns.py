"""Match incoming returns to the order stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillroll.functions.dates import DAY_MICROS, micros_between
from tillroll.operators.asof import asof_join
from tillroll.schema import (
    COMPLETED,
    BOOLEAN,
    TIMESTAMP,
    INTEGER,
    ORDER_FEED,
    RETURN_PERIOD_DAYS,
    RETURNS,
    columns,
)
from tillroll.sources.keyed import KeyedTable, Update
from tillroll.sources.shop import Source, open_shop
from tillroll.streaming.runner import AVAILABLE_NOW, Pace, process_feeds

COMPLETIONS = KeyedTable(
    "completions",
    columns(order_id=INTEGER, completed_at=TIMESTAMP),
    key=("order_id", "completed_at"),
    append_only=True,
)
RETURN_MATCHES = KeyedTable(
    "return_matches",
    columns(
        change_id=INTEGER,
        return_id=INTEGER,
        order_id=INTEGER,
        changed_at=TIMESTAMP,
        completed_at=TIMESTAMP,
        matched=BOOLEAN,
    ),
    key=("change_id",),
)


def stream_return_matching(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Match incoming returns to orders completed in the preceding 30 days, and flag unmatched returns.

    ``completed_at`` is the order's latest completion in that period. Either side may arrive first: a late
    completion event causes the order's returns to be rematched.
    """
    store = process_feeds(
        open_shop(spark, source),
        output,
        pace,
        feeds=[RETURNS.staged_name, ORDER_FEED],
        tables=[COMPLETIONS, RETURN_MATCHES],
        apply=_match_returns,
    )
    return store.read(RETURN_MATCHES)


def _match_returns(
    update: Update, staged_returns: DataFrame, messages: DataFrame
) -> None:
    completion_events = messages.filter(col("status") == COMPLETED).withColumnRenamed(
        "event_time", "completed_at"
    )
    new_completions = update.insert_new(
        COMPLETIONS, completion_events.dropna(subset=list(COMPLETIONS.key))
    )

    return_columns = ["change_id", "return_id", "order_id", "changed_at"]
    affected_returns = update.before.lookup(
        RETURN_MATCHES, new_completions.select("order_id")
    )
    returns = staged_returns.select(*return_columns).unionByName(
        affected_returns.select(*return_columns)
    )
    completions = new_completions.unionByName(
        update.before.lookup(COMPLETIONS, returns.select("order_id"))
    )

    joined = asof_join(
        returns.distinct(), completions, "order_id", "changed_at", "completed_at"
    )
    in_return_period = (
        micros_between("completed_at", "changed_at") <= RETURN_PERIOD_DAYS * DAY_MICROS
    )
    matches = joined.withColumn(
        "completed_at", when(in_return_period, col("completed_at"))
    )
    update.upsert(
        RETURN_MATCHES, matches.withColumn("matched", col("completed_at").isNotNull())
    )
