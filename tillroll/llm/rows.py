"""Filter and sample corpus rows with minimal shuffling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, make_valid_utf8, pmod, xxhash64

from tillroll.llm.sieve import split_by_bloom_filter
from tillroll.operators import joins

_HASH_RANGE = 1 << 62


def sanitize_utf8_text() -> Column:
    """Return ``text`` with invalid UTF-8 bytes replaced, as Spark's built-in functions do, so Python can decode it."""
    return make_valid_utf8("text").alias("text")


def document_key() -> Column:
    """Return a hash key that distinguishes rows with a duplicate or null ``doc_id`` but different text."""
    return xxhash64("doc_id", "text")


def filter_documents_by_key(
    documents: DataFrame, keys: DataFrame, how: str
) -> DataFrame:
    """Keep (``semi``) or drop (``anti``) documents matching the materialized ``keys`` table on ``doc_id`` and ``key``.

    A small key table is broadcast, so no text is shuffled. Otherwise, only documents that match a Bloom filter of
    its ids are shuffled.
    """
    num_keys = keys.count()
    join_keys = keys.select(
        col("doc_id").alias("listed_id"), col("key").alias("listed_key")
    )
    join_condition = col("doc_id").eqNullSafe(join_keys["listed_id"]) & (
        document_key() == join_keys["listed_key"]
    )
    if num_keys <= joins.BROADCAST_ROWS:
        return documents.join(broadcast(join_keys), join_condition, how)
    candidates, non_matches = split_by_bloom_filter(documents, keys, "doc_id", num_keys)
    filtered = candidates.join(join_keys, join_condition, how)
    return filtered.union(non_matches) if how == "anti" else filtered


def bounded_sample(
    df: DataFrame, key_column: str, sample_size: int, total_rows: int, seed: int = 0
) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest hash of the unique ``key_column``, regardless of partitioning.

    Rows are prefiltered by a hash threshold derived from ``total_rows``, so the final merge handles about
    ``sample_size`` rows regardless of the number of tasks.
    """
    key_hash = pmod(xxhash64(key_column, lit(seed)), lit(_HASH_RANGE))
    fraction = min(1.0, (1.25 * sample_size + 100) / max(total_rows, 1))
    return (
        df.filter(key_hash < int(fraction * _HASH_RANGE))
        .orderBy(key_hash, key_column)
        .limit(sample_size)
    )
