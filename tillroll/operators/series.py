"""Operators for time series indexed by integer steps, such as days or months."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, lag, lead, sequence, when


def fill_gaps(
    series: DataFrame,
    step_col: str,
    group_cols: Sequence[str] = (),
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Zero-fill the missing steps in each group's series. The input must have at most one row per group and step.

    Each series runs from ``first`` to ``last``, which must cover all its rows and default to its own first and
    last steps. Each row is exploded to fill the gap after it, so the input is read once and no join is needed.
    """
    window = Window.partitionBy(*group_cols).orderBy(step_col)
    current = col(step_col)
    start = (
        current
        if first is None
        else when(lag(step_col).over(window).isNull(), first).otherwise(current)
    )
    end = coalesce(lead(step_col).over(window) - 1, current if last is None else last)
    spans = series.withColumns({"_start": start, "_end": end})
    filled = spans.withColumn("_step", explode(sequence("_start", "_end")))
    measures = [
        name for name in series.columns if name != step_col and name not in group_cols
    ]
    return filled.select(
        *group_cols,
        col("_step").alias(step_col),
        *(
            when(col("_step") == current, col(name)).otherwise(0).alias(name)
            for name in measures
        ),
    )
