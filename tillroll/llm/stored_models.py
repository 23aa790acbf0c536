"""Text scoring with character n-gram models that are too large to load into memory.

Joins compute the exact cost of every distinct n-gram in the texts. Costs for the most frequent n-grams are broadcast
and summed map-side. Only the remaining rare n-grams go through a shuffle join; the texts are never shuffled.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    inline,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    substring,
    zeroifnull,
    zip_with,
)

from tillroll.llm.char_model import (
    CODE_POINT_DTYPE,
    UNSEEN_PROBABILITY,
    NgramCosts,
    count_ngrams,
    ngrams_to_arrow,
    hash_ngrams,
    contains_letters,
    score_known_ngrams,
)
from tillroll.llm.tasks import to_list_column, slice_text_batch
from tillroll.sources.scratch import materialize


class StoredModels(NamedTuple):
    """An n-gram table (``lang``, ``gram``, ``share``), sorted language names, and the maximum number of costs to load."""

    shares: DataFrame
    names: list[str]
    max_grams: int


def with_cross_entropies(
    df: DataFrame, passthrough_col: str, models: StoredModels, order: int
) -> DataFrame:
    """Compute the cross-entropy of each row's ``text`` under each language model.

    Returns ``passthrough_col``, ``characters`` (the character count), ``lettered`` (whether the text contains any
    letters) and ``bits`` (bits per character for each language).
    """
    costs = materialize(_with_ngram_costs(_count_ngrams(df, order), models, order))
    broadcast_costs = df.sparkSession.sparkContext.broadcast(
        _load_top_ngram_costs(costs, models, order)
    )

    @arrow_udf(
        "struct<bits:array<double>,characters:long,lettered:boolean,rare:array<struct<gram:binary,times:long>>>"
    )
    def score_common_ngrams(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_partial_scores(broadcast_costs.value, chunk.to_pylist(), order)
                for chunk in slice_text_batch(texts)
            ]
        )

    partial_scores = df.select(
        passthrough_col, score_common_ngrams("text").alias("begun")
    )
    partial_scores = materialize(
        partial_scores.select(
            passthrough_col, "begun.*", monotonically_increasing_id().alias("row")
        )
    )
    rare_costs = (
        partial_scores.select("row", inline("rare"))
        .join(costs, "gram")
        .select("row", "times", posexplode("costs").alias("place", "cost"))
        .groupBy("row", "place")
        .agg(F.sum(col("times") * col("cost")).alias("cost"))
        .groupBy("row")
        .agg(_collect_ordered(col("cost")).alias("rest"))
    )

    def compute_cross_entropy(common_cost: Column, rare_cost: Column) -> Column:
        return F.round(
            (common_cost + zeroifnull(rare_cost)) / greatest("characters", lit(1)), 9
        )

    cross_entropies = zip_with("bits", coalesce("rest", array()), compute_cross_entropy)
    return partial_scores.join(rare_costs, "row", "left").select(
        passthrough_col, "characters", "lettered", cross_entropies.alias("bits")
    )


def _count_ngrams(df: DataFrame, order: int) -> DataFrame:
    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in slice_text_batch(batch["text"])
        ):
            for ngrams, counts in count_ngrams(chunk.to_pylist(), order):
                yield pa.record_batch({"gram": ngrams_to_arrow(ngrams), "n": counts})

    partial_counts = df.select("text").mapInArrow(
        count_partition_ngrams, "gram binary, n long"
    )
    return materialize(partial_counts.groupBy("gram").agg(F.sum("n").alias("n")))


def _with_ngram_costs(ngrams: DataFrame, models: StoredModels, order: int) -> DataFrame:
    """Add each n-gram's ``costs`` in bits, by language.

    Suffixes are extended one character at a time, which limits the rows per join key to the alphabet size.
    """
    char_width = CODE_POINT_DTYPE.itemsize
    ngram = col("gram")
    context = substring(ngram, 1, length(ngram) - char_width).alias("context")
    backoff_ngram = substring(ngram, 1 + char_width, order * char_width).alias(
        "shorter"
    )
    languages = posexplode(lit(models.names)).alias("place", "lang")
    probability = zeroifnull("share") + coalesce("backoff", lit(1.0)) * col("lower")
    backoffs = materialize(
        models.shares.groupBy("lang", context).agg(
            (1 - F.sum("share")).alias("backoff")
        )
    )
    lower_order = None
    for suffix_bytes in range(char_width, (order + 1) * char_width, char_width):
        suffixes = (
            ngrams.select(substring(ngram, -suffix_bytes, suffix_bytes).alias("gram"))
            .distinct()
            .select("gram", context, backoff_ngram, languages)
            .join(models.shares, ["lang", "gram"], "left")
            .join(backoffs, ["lang", "context"], "left")
        )
        suffixes = (
            suffixes.join(lower_order, ["lang", "shorter"])
            if lower_order
            else suffixes.withColumn("lower", lit(UNSEEN_PROBABILITY))
        )
        lower_order = suffixes.select(
            "lang", ngram.alias("shorter"), probability.alias("lower")
        )
    return (
        suffixes.groupBy("gram")
        .agg(_collect_ordered(-log2(probability)).alias("costs"))
        .join(ngrams, "gram")
    )


def _collect_ordered(value: Column) -> Column:
    return sort_array(collect_list(struct("place", value.alias("value"))))["value"]


def _load_top_ngram_costs(
    costs: DataFrame, models: StoredModels, order: int
) -> NgramCosts:
    table = (
        costs.orderBy(desc("n"), "gram")
        .limit(models.max_grams // len(models.names))
        .toArrow()
    )
    hashes = hash_ngrams(
        np.frombuffer(b"".join(table["gram"].to_pylist()), CODE_POINT_DTYPE).reshape(
            -1, order
        )
    )
    sort_indices = np.argsort(hashes)
    return NgramCosts(
        hashes[sort_indices],
        pc.list_flatten(table["costs"])
        .to_numpy()
        .reshape(-1, len(models.names))[sort_indices],
    )


def _compute_partial_scores(
    costs: NgramCosts, texts: list[str], order: int
) -> pa.StructArray:
    bits, char_counts, rare_ngrams = score_known_ngrams(costs, texts, order)
    columns = {
        "bits": to_list_column(bits),
        "characters": char_counts,
        "lettered": contains_letters(texts),
        "rare": rare_ngrams,
    }
    return pa.record_batch(columns).to_struct_array()
