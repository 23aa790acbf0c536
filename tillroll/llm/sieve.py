"""Prefiltering documents with a Bloom filter.

A removal list can be far too large to broadcast yet match only a small fraction of the documents. A regular join
would shuffle every text. A Bloom filter needs only a few bits per id, so it can be broadcast, and nearly all
non-matching rows avoid the shuffle.
"""

from pyspark.sql import DataFrame

from tillroll.operators.sieve import MAX_PAGES, build_bloom_splitter


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, num_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without a shuffle, into possible matches and definite non-matches with ``keys_df`` on ``key``.

    ``keys_df`` has ``num_keys`` rows and a ``key`` column of the same type; matching is null-safe. Each output
    rescans ``df``. Above about 270 million keys the filter is not worthwhile, and all rows go to the first output.
    """
    return build_bloom_splitter(keys_df, key, num_keys, MAX_PAGES)(df)
