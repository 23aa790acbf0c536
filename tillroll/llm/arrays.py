"""Array column expressions for operators that use only Spark's built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    call_function,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per use in a lambda."""
    return transform(array(value), body)[0]


def prefix_sums(numbers: Column) -> Column:
    """Return prefix sums of a non-empty array via a Hillis-Steele scan: O(n log n), versus O(n^2) for appending."""

    def scan_step(totals: Column, level: Column) -> Column:
        offset = call_function("shiftleft", lit(1), level)
        return transform(
            totals, lambda total, i: total + coalesce(get(totals, i - offset), lit(0))
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values)).cast("int")), values, scan_step
        )

    return let(numbers, scan)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent ``[start, end)`` spans into a sorted array of disjoint spans.

    With starts and ends sorted independently, a gap occurs exactly where an end is less than the next start.
    """

    def merge_bounds(bounds: Column) -> Column:
        starts = F.filter(
            bounds.starts, lambda start, i: (i == 0) | (get(bounds.ends, i - 1) < start)
        )
        ends = F.filter(
            bounds.ends,
            lambda end, i: end < coalesce(get(bounds.starts, i + 1), end + 1),
        )
        return zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return let(
        struct(
            sort_array(spans.start).alias("starts"), sort_array(spans.end).alias("ends")
        ),
        merge_bounds,
    )


def split_around_spans(items: Column, spans: Column) -> Column:
    """Return the slices of ``items`` before, between and after ``spans``, which must be sorted and disjoint."""

    def slice_gaps(values: Column) -> Column:
        starts = array_prepend(spans.end, 0)
        ends = array_append(spans.start, size(values))
        return zip_with(
            starts, ends, lambda start, end: F.slice(values, start + 1, end - start)
        )

    return let(items, slice_gaps)
