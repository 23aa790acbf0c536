"""As-of (point-in-time) join of events to the state in effect at event time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tillroll.operators.windows import LastKnown, sliced_window


def asof_join(
    events: DataFrame, states: DataFrame, key: str, event_time: str, state_time: str
) -> DataFrame:
    """Join each event to the latest state for its key at or before the event time, or to nulls if there is none.

    ``states`` must have one row per key and time, and share no column name with ``events`` except ``key``. The
    inputs are unioned into one timeline and forward-filled, so the work is linear even for a key that is hot
    on both sides, and that key's timeline is distributed across many tasks.
    """
    state_columns = [name for name in states.columns if name != key]
    timeline = events.withColumns(
        {
            "_time": col(event_time),
            "_is_event": lit(True),
            "_spread": F.hash(*events.columns),
        }
    ).unionByName(
        states.dropna(subset=[key, state_time]).select(
            key,
            col(state_time).alias("_time"),
            lit(False).alias("_is_event"),
            struct(*state_columns).alias("_state"),
        ),
        allowMissingColumns=True,
    )
    forward_filled = sliced_window(
        timeline,
        partition_by=[key],
        order_by=["_time", "_is_event"],
        tie_break=["_spread"],
        _in_force=LastKnown("_state"),
    )
    return forward_filled.filter("_is_event").select(*events.columns, "_in_force.*")
