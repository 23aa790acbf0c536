"""Detect and remove benchmark text in training documents, using only built-in Spark functions.

The benchmark's word windows are hashed and broadcast. Document windows are matched with a map-side join, and each
match is verified word for word to rule out hash collisions. Each task partially aggregates its matches into one
row per document, and only those rows are shuffled.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A to Z lower-cased. A window is
``window_words`` consecutive words of an item; a shorter item with at least one word forms a single window.
"""

from functools import reduce
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tillroll.llm.arrays import split_around_spans, merge_spans
from tillroll.llm.rows import document_key, filter_documents_by_key
from tillroll.llm.sieve import split_by_bloom_filter
from tillroll.sources.scratch import materialize, collect_aggregates

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_SEGMENT_WORDS = 256
_BYTES_PER_VALUE = 16
_DOCUMENT_COLUMNS = ["doc_id", "key", "n_words"]


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Measure how much of each document occurs in ``benchmark``, a table of ``item_id`` and ``text``.

    Returns ``doc_id``, the row's ``key``, ``n_words``, the merged ``spans`` of matched words (``start`` and
    exclusive ``end``, as word offsets), their total length ``n_hit``, the sorted ``item_ids`` of matching items,
    and ``contaminated``: whether there are matches and they cover at least ``min_percent`` of the words.
    A benchmark whose estimated size exceeds ``broadcast_bytes`` is joined in multiple passes of about that size.

    Null text has no words, in either input. Items with a null id still match but are omitted from ``item_ids``.
    Text is never truncated. Documents are deduplicated on id and text, including null ids, and duplicate items
    count once. Empty ``documents`` gives an empty result; an empty ``benchmark`` flags no documents.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    row_bytes = octet_length(concat_ws("", "window")) + _BYTES_PER_VALUE * (
        size("window") + size("item_ids") + 4
    )
    num_passes = max(
        1,
        ceil(
            (collect_aggregates(windows, bytes=F.sum(row_bytes)).bytes or 0)
            / broadcast_bytes
        ),
    )
    matches_by_pass = [
        _find_window_matches(
            documents,
            windows.filter(pmod("hash", lit(num_passes)) == bucket),
            window_words,
        )
        for bucket in range(num_passes)
    ]
    matches = reduce(
        DataFrame.union, map(materialize, matches_by_pass[1:]), matches_by_pass[0]
    )

    spans = merge_spans(collect_set("hit"))
    item_ids = sort_array(array_distinct(flatten(collect_set("item_ids"))))
    n_hit = aggregate(
        "spans", lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )
    return (
        matches.groupBy(_DOCUMENT_COLUMNS)
        .agg(spans.alias("spans"), item_ids.alias("item_ids"))
        .withColumn("n_hit", n_hit)
        .withColumn(
            "contaminated",
            (col("n_hit") > 0) & (100 * col("n_hit") >= min_percent * col("n_words")),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
) -> DataFrame:
    """Drop rows that ``benchmark_overlap`` flags as contaminated. Other rows, including duplicates, are unchanged."""
    overlap = benchmark_overlap(documents, benchmark, window_words, min_percent)
    return filter_documents_by_key(
        documents,
        materialize(overlap.filter("contaminated").select("doc_id", "key")),
        "anti",
    )


def remove_benchmark_spans(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 13
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, preserving all rows and null values."""
    overlap = benchmark_overlap(documents, benchmark, window_words).filter("n_hit > 0")
    matches = materialize(overlap.select(col("doc_id").alias("hit_id"), "key", "spans"))
    text, spans = col("text"), matches["spans"]
    words = regexp_extract_all(text, lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    unmatched_words = flatten(split_around_spans(words, spans))
    remaining_text = concat(
        regexp_extract(text, f"^[{_SEPARATORS}]*", 0), array_join(unmatched_words, "")
    )
    cleaned_text = when(spans.isNull(), text).otherwise(remaining_text)
    join_condition = col("doc_id").eqNullSafe(matches["hit_id"]) & (
        document_key() == matches["key"]
    )
    candidate_docs, clean_docs = split_by_bloom_filter(
        documents,
        matches.select(col("hit_id").alias("doc_id")),
        "doc_id",
        matches.count(),
    )
    joined = candidate_docs.join(matches, join_condition, "left").withColumn(
        "text", cleaned_text
    )
    return joined.drop(*(matches[name] for name in matches.columns)).union(clean_docs)


def _extract_words() -> Column:
    lowercase_text = translate(
        coalesce("text", lit("")), ascii_uppercase, ascii_lowercase
    )
    return regexp_extract_all(lowercase_text, lit(f"[^{_SEPARATORS}]+"), 0).alias(
        "words"
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    starts = sequence(lit(1), greatest(lit(1), size("words") - window_words + 1))
    windows = transform(starts, lambda start: F.slice("words", start, window_words))
    return (
        benchmark.select("item_id", _extract_words())
        .select("item_id", explode(windows).alias("window"))
        .filter(size("window") > 0)
        .groupBy("window")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .withColumn("hash", xxhash64("window"))
    )


def _find_window_matches(
    documents: DataFrame, windows: DataFrame, window_words: int
) -> DataFrame:
    """Return one row per verified match, plus placeholder rows with a null ``hit`` to retain unmatched documents.

    Words are split into overlapping segments so that exploded rows do not carry the full text. A document window
    is hashed only at the lengths of benchmark windows that start with the same word.
    """
    first_words = windows.select(
        xxhash64(col("window")[0]).alias("opener"), size("window").alias("length")
    )
    segment_starts = sequence(
        lit(1), greatest(lit(1), size("words")), lit(_SEGMENT_WORDS)
    )
    segments = transform(
        segment_starts,
        lambda pos: F.slice("words", pos, _SEGMENT_WORDS + window_words - 1),
    )
    start = col("part") * _SEGMENT_WORDS + coalesce("at", lit(0))
    is_match = col("seen") == col("window")
    return (
        documents.select("doc_id", document_key().alias("key"), _extract_words())
        .withColumn("n_words", size("words").cast("long"))
        .select(*_DOCUMENT_COLUMNS, posexplode_outer(segments).alias("part", "segment"))
        .select(
            "*",
            posexplode_outer(F.slice("segment", 1, _SEGMENT_WORDS)).alias("at", "word"),
        )
        .join(
            broadcast(first_words.distinct()), xxhash64("word") == col("opener"), "left"
        )
        .withColumn("seen", F.slice("segment", col("at") + 1, col("length")))
        .join(broadcast(windows), xxhash64("seen") == col("hash"), "left")
        .filter(is_match | (start == 0))
        .select(
            *_DOCUMENT_COLUMNS,
            when(
                is_match,
                struct(start.alias("start"), (start + col("length")).alias("end")),
            ).alias("hit"),
            when(is_match, col("item_ids")).alias("item_ids"),
        )
    )
