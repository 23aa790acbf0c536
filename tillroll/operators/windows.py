"""Exact window functions over groups that are too large for one task.

Spark sorts each window partition in a single task, so a ranking of all customers, or a running total of
an account that places a third of all orders, does not scale. ``sliced_window`` computes the same results in
three steps:

1. Range-partition the rows into even slices, regardless of group size. A group's rows in one slice form a
   chunk, called a *piece* in ``WindowFrames``.
2. Evaluate the window function within each chunk.
3. Correct the results for groups that span several slices, using only the last row of each of their chunks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    floor,
    lag,
    last,
    lead,
    lit,
    rank,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillroll.functions import ColumnOrName, as_column
from tillroll.sources.scratch import materialize

_SLICE = "_slice"
_CHUNK = "_piece"
_IS_CHUNK_END = "_ends_piece"
_CARRIED = "_carried"


def running_frame(window: WindowSpec) -> WindowSpec:
    """Return a row frame from the first row through the current one. Tied rows are included one at a time."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowFrames:
    """Window specifications used to evaluate a sliced function."""

    group: Sequence[str]
    sort_value: Column
    piece_by_value: WindowSpec
    piece: WindowSpec

    def pieces(self, *extra_keys: Column) -> WindowSpec:
        """Return a window over a group's chunks in slice order, further partitioned by any ``extra_keys``."""
        return Window.partitionBy(*self.group, *extra_keys).orderBy(_SLICE)


class SlicedFunction(Protocol):
    def within(self, frames: WindowFrames) -> Column:
        """Compute the partial state at each row, using only that row's chunk."""

    def carry(self, state: Column, frames: WindowFrames) -> Column:
        """Compute a chunk's correction from the state at the last row of each chunk in its group."""

    def finish(self, state: Column, correction: Column) -> Column:
        """Compute the final result. ``correction`` is null for a group with a single chunk."""


@dataclass(frozen=True)
class RunningSum:
    """Cumulative sum through the current row. The column must not contain nulls."""

    value: ColumnOrName

    def within(self, frames: WindowFrames) -> Column:
        return F.sum(self.value).over(running_frame(frames.piece))

    def carry(self, state: Column, frames: WindowFrames) -> Column:
        return F.sum(state).over(_preceding_frame(frames.pieces()))

    def finish(self, state: Column, correction: Column) -> Column:
        return state + zeroifnull(correction)


@dataclass(frozen=True)
class GroupSum:
    """The sum of a column over the whole group."""

    value: ColumnOrName

    def within(self, frames: WindowFrames) -> Column:
        return F.sum(self.value).over(_unbounded_frame(frames.piece))

    def carry(self, state: Column, frames: WindowFrames) -> Column:
        return F.sum(state).over(_unbounded_frame(frames.pieces()))

    def finish(self, state: Column, correction: Column) -> Column:
        return coalesce(correction, state)


class RowNumber(RunningSum):
    """The 1-based row number within the group."""

    def __init__(self) -> None:
        super().__init__(lit(1))


class GroupSize(GroupSum):
    """The number of rows in the group."""

    def __init__(self) -> None:
        super().__init__(lit(1))


@dataclass(frozen=True)
class LastKnown:
    """Forward fill: the last non-null value of a column at or before the current row."""

    value: ColumnOrName

    def within(self, frames: WindowFrames) -> Column:
        return last(self.value, ignorenulls=True).over(running_frame(frames.piece))

    def carry(self, state: Column, frames: WindowFrames) -> Column:
        return last(state, ignorenulls=True).over(_preceding_frame(frames.pieces()))

    def finish(self, state: Column, correction: Column) -> Column:
        return coalesce(state, correction)


@dataclass(frozen=True)
class Lag:
    """A column's value in the previous row; null for the group's first row."""

    value: ColumnOrName

    def within(self, frames: WindowFrames) -> Column:
        # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
        wrapped = struct(as_column(self.value).alias("value"))
        return struct(
            lag(wrapped).over(frames.piece).alias("neighbour"), wrapped.alias("edge")
        )

    def carry(self, state: Column, frames: WindowFrames) -> Column:
        return lag(state["edge"]).over(frames.pieces())

    def finish(self, state: Column, correction: Column) -> Column:
        return coalesce(state["neighbour"], correction)["value"]


class Lead(Lag):
    """A column's value in the next row; null for the group's last row."""

    def within(self, frames: WindowFrames) -> Column:
        wrapped = struct(as_column(self.value).alias("value"))
        first = F.first(wrapped).over(running_frame(frames.piece))
        return struct(
            lead(wrapped).over(frames.piece).alias("neighbour"), first.alias("edge")
        )

    def carry(self, state: Column, frames: WindowFrames) -> Column:
        return lead(state["edge"]).over(frames.pieces())


class Rank:
    """1 plus the number of rows that sort strictly earlier, ignoring the tie-break columns."""

    def within(self, frames: WindowFrames) -> Column:
        return struct(
            rank().over(frames.piece_by_value).alias("rank"),
            row_number().over(frames.piece).alias("rows"),
            frames.sort_value.alias("value"),
        )

    def carry(self, state: Column, frames: WindowFrames) -> Column:
        trailing_ties = F.sum(state["rows"] - state["rank"] + 1).over(
            running_frame(frames.pieces(state["value"]))
        )
        return struct(
            F.sum(state["rows"]).over(_preceding_frame(frames.pieces())).alias("rows"),
            lag(trailing_ties).over(frames.pieces()).alias("tied_rows"),
            lag(state["value"]).over(frames.pieces()).alias("tied_value"),
        )

    def finish(self, state: Column, correction: Column) -> Column:
        preceding_ties = when(
            state["value"] == correction["tied_value"], correction["tied_rows"]
        ).otherwise(0)
        return state["rank"] + zeroifnull(correction["rows"]) - preceding_ties


class DenseRank:
    """1 plus the number of distinct values that sort strictly earlier, ignoring the tie-break columns."""

    def within(self, frames: WindowFrames) -> Column:
        return struct(
            dense_rank().over(frames.piece_by_value).alias("rank"),
            F.first(frames.sort_value).over(running_frame(frames.piece)).alias("first"),
            frames.sort_value.alias("value"),
        )

    def carry(self, state: Column, frames: WindowFrames) -> Column:
        continues_tie = state["first"].eqNullSafe(
            lag(state["value"]).over(frames.pieces())
        )
        double_counted = F.sum(continues_tie.cast("int")).over(
            running_frame(frames.pieces())
        )
        return (
            F.sum(state["rank"]).over(_preceding_frame(frames.pieces()))
            - double_counted
        )

    def finish(self, state: Column, correction: Column) -> Column:
        return state["rank"] + zeroifnull(correction)


def sliced_window(
    df: DataFrame,
    *,
    order_by: Sequence[str],
    descending: bool = False,
    tie_break: Sequence[str] = (),
    partition_by: Sequence[str] = (),
    **functions: SlicedFunction,
) -> DataFrame:
    """Add one column per entry in ``functions``, equivalent to ``OVER (PARTITION BY ... ORDER BY ..., tie_break)``.

    ``descending`` applies to ``order_by``; ``tie_break`` is always ascending. Use a tie-break that makes the
    ordering unique, so that rows with equal sort values can be split across slices. The slices are
    materialized eagerly, so that all later steps and retries see the same partition boundaries.
    """
    sort_columns = [desc(name) if descending else asc(name) for name in order_by]
    chunk_window = Window.partitionBy(_SLICE, *partition_by)
    frames = WindowFrames(
        group=partition_by,
        sort_value=struct(*order_by),
        piece_by_value=chunk_window.orderBy(*sort_columns),
        piece=chunk_window.orderBy(*sort_columns, *tie_break),
    )
    states = materialize(
        df.repartitionByRange(*partition_by, *sort_columns, *tie_break)
        .withColumn(_SLICE, spark_partition_id())
        .select(
            "*",
            lead(_SLICE).over(frames.piece).isNull().alias(_IS_CHUNK_END),
            *(
                function.within(frames).alias(name)
                for name, function in functions.items()
            ),
        )
    ).withColumn(_CHUNK, struct(_SLICE, *partition_by))

    correction_columns = [
        function.carry(col(name), frames).alias(name)
        for name, function in functions.items()
    ]
    spans_slices = count("*").over(_unbounded_frame(frames.pieces())) > 1
    # Each partition boundary splits at most one group, so this holds at most two rows per shuffle partition.
    corrections = (
        states.filter(_IS_CHUNK_END)
        .select(_CHUNK, when(spans_slices, struct(*correction_columns)).alias(_CARRIED))
        .filter(col(_CARRIED).isNotNull())
    )
    return states.join(broadcast(corrections), _CHUNK, "left").select(
        *df.columns,
        *(
            function.finish(col(name), col(_CARRIED)[name]).alias(name)
            for name, function in functions.items()
        ),
    )


def ntile(position: ColumnOrName, size: ColumnOrName, tiles: int) -> Column:
    """Return the tile number of ``position`` when ``size`` rows are split into near-equal tiles, larger ones first."""
    index = as_column(position) - 1
    size = as_column(size)
    base_size = floor(size / tiles)
    remainder = size % tiles
    is_large = index < remainder * (base_size + 1)
    return (
        floor(
            when(is_large, index / (base_size + 1)).otherwise(
                try_divide(index - remainder, base_size)
            )
        )
        + 1
    )
