"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), built and probed with Spark's built-in functions.

A key set can be far too large to broadcast yet match only a few of a table's rows. A regular join would shuffle the
whole table to find them. A Bloom filter needs only a few bits per key, so it can be broadcast, and nearly all
non-matching rows avoid the shuffle.
"""

from collections.abc import Callable
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    get,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from tillroll.functions import ColumnOrName
from tillroll.operators import joins
from tillroll.sources.scratch import materialize

#: Each page is one row of the broadcast table. These limits cap the Bloom filter at 64 MiB.
PAGE_WORDS = 1024
MAX_PAGES = 8192

_BITS_PER_KEY = 3
#: Keys per 64-bit word. The false positive rate is under 1% at the target load and about 50% at the maximum.
_USUAL_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 32

#: Splits a DataFrame, without a shuffle, into possible matches and definite non-matches for a key set. Each output
#: rescans the input. Null is treated as a regular key.
KeySplitter = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def build_key_splitter(keys_df: DataFrame, key: str) -> KeySplitter:
    """Build a splitter for an integer ``key`` of any width.

    ``keys_df`` is read twice, so materialize it if it is expensive to compute.
    """
    long_key = col(key).try_cast("long")
    num_keys = keys_df.count()
    if num_keys > joins.BROADCAST_ROWS:
        return build_bloom_splitter(keys_df, long_key, num_keys)
    hashes = broadcast(keys_df.select(xxhash64(long_key).alias("_listed")))
    return _make_join_splitter(hashes, xxhash64(long_key) == col("_listed"))


def build_bloom_splitter(
    keys_df: DataFrame, key: ColumnOrName, count: int, max_pages: int = MAX_PAGES
) -> KeySplitter:
    """Build a Bloom filter splitter from the ``count`` rows of ``keys_df``.

    ``key`` must have the same type in ``keys_df`` and in the DataFrame being split. Above about 270 million keys
    the filter is no longer effective, so all rows are returned as possible matches.
    """
    if count > max_pages * PAGE_WORDS * _MAX_KEYS_PER_WORD:
        return lambda df: (df, df.limit(0))
    num_pages = min(
        max_pages, max(1, ceil(count / (PAGE_WORDS * _USUAL_KEYS_PER_WORD)))
    )
    page, word, mask = _bloom_position(key, num_pages)
    bloom_filter = broadcast(
        materialize(_build_bloom_pages(keys_df.select(page, word, mask), num_pages))
    )
    might_contain = (bloom_filter["page"] == page) & (
        get(bloom_filter["words"], word).bitwiseAND(mask) == mask
    )
    return _make_join_splitter(bloom_filter, might_contain)


def _make_join_splitter(lookup_df: DataFrame, condition: Column) -> KeySplitter:
    return lambda df: (
        df.join(lookup_df, condition, "semi"),
        df.join(lookup_df, condition, "anti"),
    )


def _bloom_position(key: ColumnOrName, num_pages: int) -> tuple[Column, Column, Column]:
    """Return a key's page index, word index and bitmask, derived from separate parts of a single hash."""

    def hash_bucket(shift: int, num_buckets: int) -> Column:
        return (shiftrightunsigned(xxhash64(key), shift) % num_buckets).cast("int")

    bits = (
        call_function("shiftleft", lit(1).cast("long"), hash_bucket(6 * i, 64))
        for i in range(_BITS_PER_KEY)
    )
    return (
        hash_bucket(32, num_pages),
        hash_bucket(6 * _BITS_PER_KEY, PAGE_WORDS),
        reduce(Column.bitwiseOR, bits),
    )


def _build_bloom_pages(masks: DataFrame, num_pages: int) -> DataFrame:
    """Build one row per ``page`` with its ordered array of ``words``, zero-filling words that no key maps to."""
    zeros = masks.sparkSession.range(num_pages * PAGE_WORDS).selectExpr(
        f"id DIV {PAGE_WORDS}", f"id % {PAGE_WORDS}", "0L"
    )
    return (
        masks.union(zeros)
        .toDF("page", "word", "mask")
        .groupBy("page", "word")
        .agg(bit_or("mask").alias("bits"))
        .groupBy("page")
        .agg(sort_array(collect_list(struct("word", "bits")))["bits"].alias("words"))
    )
