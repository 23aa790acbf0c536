"""File pruning for matching a small batch against a large table."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    unix_date,
)

from tillroll.schema import DATE, TEXT
from tillroll.sources.scratch import collect_aggregates

MAX_RANGES = 32
# An id range narrower than this fits in a few row groups, so splitting it would not skip any more data.
NARROW_RANGE_THRESHOLD = 1_000_000


def build_range_filter(df: DataFrame, column_name: str) -> Column:
    """Build a range predicate covering all values of ``column_name`` in ``df``, so that scans can skip files.

    Dates and wide id ranges are split into buckets, with one range per non-empty bucket. This prevents a single
    message about an old order from making a batch scan all later data.
    """
    column = col(column_name)
    data_type = df.schema[column_name].dataType
    range_value = unix_date(column) if data_type == DATE else column

    def between(*bounds: int | str | None) -> Column:
        return column.between(
            *(
                date_from_unix_date(lit(bound)) if data_type == DATE else lit(bound)
                for bound in bounds
            )
        )

    low, high = collect_aggregates(df, low=F.min(range_value), high=F.max(range_value))
    if (
        low == high
        or data_type == TEXT
        or (data_type != DATE and high - low < NARROW_RANGE_THRESHOLD)
    ):
        return between(low, high)
    bucket = call_function(
        "div", range_value, lit((high - low) // (MAX_RANGES - 1) + 1)
    )
    ranges = (
        df.filter(column.isNotNull())
        .groupBy(bucket)
        .agg(F.min(range_value), F.max(range_value))
        .collect()
    )
    return reduce(
        or_, (between(bucket_min, bucket_max) for _, bucket_min, bucket_max in ranges)
    )
