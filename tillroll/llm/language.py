"""Language identification using character-level language models.

An interpolated Kneser-Ney model is trained on all of each language's text. A text is assigned the language with
the lowest cross-entropy per character, and is rejected if that value exceeds the language's calibrated threshold.
N-grams are pre-aggregated within each task, so only counts are shuffled. Models that are too large to broadcast
are joined from a table instead, with identical results.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    ceil,
    col,
    count,
    count_if,
    element_at,
    explode,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from tillroll.llm.char_model import (
    CODE_POINT_DTYPE,
    CharacterModel,
    count_ngrams,
    compute_cross_entropies,
    ngrams_to_arrow,
    contains_letters,
)
from tillroll.llm.rows import sanitize_utf8_text
from tillroll.llm.stored_models import StoredModels, with_cross_entropies
from tillroll.llm.tasks import to_matrix, ship_library, slice_text_batch
from tillroll.operators.groups import union_all
from tillroll.operators.joins import broadcast_if_small
from tillroll.sources.scratch import materialize

UNDETERMINED = "und"

_FULL_DATASET_PART = 2
_MAX_BUFFERED_COUNTS = 1 << 20
_STEPS_PER_BIT = 100
_PREDICTION_SCHEMA = (
    "struct<lang_pred:string,score:double,cross_entropy:double,rejected:boolean>"
)

Models = dict[str, CharacterModel] | StoredModels


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, in memory or stored in a table, and their cross-entropy rejection thresholds."""

    order: int
    models: Models
    limits: dict[str, float]

    def identify(self, texts: list[str]) -> pa.StructArray:
        if isinstance(self.models, StoredModels):
            documents = self.models.shares.sparkSession.createDataFrame(
                enumerate(texts), "doc_id long, text string"
            )
            predictions = (
                identify_languages(documents, self).orderBy("doc_id").drop("doc_id")
            )
            return predictions.toArrow().to_struct_array().combine_chunks()
        languages = sorted(self.models)
        cross_entropies, char_counts = compute_cross_entropies(
            [self.models[lang] for lang in languages], texts, self.order
        )
        return _predict_languages(
            languages,
            self.limits,
            cross_entropies,
            char_counts,
            contains_letters(texts) & bool(languages),
        )


def fit_language_identifier(
    examples: DataFrame,
    order: int = 4,
    max_grams: int = 500_000,
    acceptance_rate: float = 0.99,
) -> LanguageIdentifier:
    """Train a language identifier on all of ``examples``, a table of ``text`` and ``lang``.

    Rejection thresholds are calibrated by two-fold cross-validation, so that each language accepts
    ``acceptance_rate`` of its held-out texts. A language present in only one fold has no threshold.
    N-grams are never pruned. ``max_grams`` only limits how many are held in memory across all languages: the rarer
    n-grams of a larger model are joined from a table, which is slower but gives identical results.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows are counted each time. With no
    examples, the identifier labels every text as undetermined.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    ship_library(examples.sparkSession)
    folds = examples.filter(col("lang").isNotNull()).select(
        pmod(xxhash64("text"), lit(2)).alias("part"),
        col("lang").cast("string"),
        sanitize_utf8_text(),
    )
    discounted_probs = _compute_discounted_probabilities(
        _aggregate_ngram_counts(folds, order), order
    )
    fold0_models, fold1_models, full_models = (
        _build_models(discounted_probs.filter(col("part") == part), max_grams)
        for part in (0, 1, _FULL_DATASET_PART)
    )
    return LanguageIdentifier(
        order,
        full_models,
        _calibrate_rejection_thresholds(
            folds, [fold1_models, fold0_models], order, acceptance_rate
        ),
    )


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` for each document.

    ``score`` is the normalized confidence in the predicted language, from 0 to 1. A rejected text still gets a
    prediction, but is probably in a language not seen in training. Predictions use the full text and no other column.

    Null text or text with no letters is labelled ``und`` with score 0, and rejected. Ties are broken by language
    name. There is one output row per input row, including duplicates and null ids, so empty input gives empty output.
    """
    ship_library(documents.sparkSession)
    if isinstance(identifier.models, StoredModels):
        return _identify_with_stored_models(documents, identifier)
    broadcast_identifier = documents.sparkSession.sparkContext.broadcast(identifier)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_identifier.value.identify(chunk.to_pylist())
                for chunk in slice_text_batch(texts)
            ]
        )

    return documents.select(
        "doc_id", predict_language(sanitize_utf8_text()).alias("found")
    ).select("doc_id", "found.*")


def _identify_with_stored_models(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    languages = identifier.models.names
    thresholds = identifier.limits

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_language(
        cross_entropies: pa.Array, char_counts: pa.Array, has_letters: pa.Array
    ) -> pa.Array:
        return _predict_languages(
            languages,
            thresholds,
            to_matrix(cross_entropies),
            char_counts.to_numpy(),
            np.asarray(has_letters),
        )

    texts = documents.select("doc_id", sanitize_utf8_text())
    scored = with_cross_entropies(texts, "doc_id", identifier.models, identifier.order)
    return scored.select(
        "doc_id", predict_language("bits", "characters", "lettered").alias("found")
    ).select("doc_id", "found.*")


def _predict_languages(
    languages: list[str],
    thresholds: dict[str, float],
    cross_entropies: np.ndarray,
    char_counts: np.ndarray,
    is_scorable: np.ndarray,
) -> pa.StructArray:
    """Predict the language with the lowest cross-entropy for each text, or ``und`` where ``is_scorable`` is false."""
    min_entropy = cross_entropies.min(axis=1, initial=np.inf)
    best_indices = np.where(
        is_scorable, cross_entropies.argmin(axis=1) if languages else 0, len(languages)
    )
    # Characters are far from independent, so scale the log-odds by the square root of the character count.
    odds = np.exp2(
        (min_entropy[:, None] - cross_entropies) * np.sqrt(char_counts)[:, None]
    ).sum(axis=1)
    threshold_values = np.array(
        [*(thresholds.get(lang, np.inf) for lang in languages), -np.inf]
    )
    columns = {
        "lang_pred": pa.array([*languages, UNDETERMINED]).take(best_indices),
        "score": pa.array(
            np.divide(
                1, odds, out=np.zeros(len(cross_entropies)), where=is_scorable
            ).round(6)
        ),
        "cross_entropy": pa.array(min_entropy, mask=~is_scorable),
        "rejected": pa.array(min_entropy > threshold_values[best_indices]),
    }
    return pa.record_batch(columns).to_struct_array()


def _group_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, str, list[str]]]:
    for batch in batches:
        indexed_keys = pa.table(
            {"part": batch["part"], "lang": batch["lang"], "row": np.arange(len(batch))}
        )
        for group in (
            indexed_keys.group_by(["part", "lang"], use_threads=False)
            .aggregate([("row", "list")])
            .to_pylist()
        ):
            for chunk in slice_text_batch(batch["text"].take(group["row_list"])):
                yield group["part"], group["lang"], chunk.to_pylist()


def _aggregate_ngram_counts(folds: DataFrame, order: int) -> DataFrame:
    """Count the highest-order n-grams per language, for each fold and for the full dataset."""

    def merge_counts(buffer: list[pa.Table]) -> list[pa.RecordBatch]:
        table = (
            pa.concat_tables(buffer)
            .group_by(["part", "lang", "gram"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        return table.rename_columns({"n_sum": "n"}).to_batches()

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for fold, lang, texts in _group_by_language(batches):
            for ngrams, counts in count_ngrams(texts, order):
                keys = {
                    "part": pa.repeat(fold, len(ngrams)),
                    "lang": pa.repeat(lang, len(ngrams)),
                }
                buffer.append(
                    pa.table({**keys, "gram": ngrams_to_arrow(ngrams), "n": counts})
                )
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    partial_counts = folds.mapInArrow(
        count_partition_ngrams, "part long, lang string, gram binary, n long"
    )
    fold_counts = materialize(
        partial_counts.groupBy("part", "lang", "gram").agg(F.sum("n").alias("n"))
    )
    total_counts = fold_counts.groupBy(
        lit(_FULL_DATASET_PART).alias("part"), "lang", "gram"
    ).agg(F.sum("n").alias("n"))
    return fold_counts.union(materialize(total_counts))


def _compute_discounted_probabilities(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's discounted probability (``share``) as (count - discount) / total count of its context.

    Following Kneser-Ney, lower-order n-grams use continuation counts: the number of distinct preceding characters.
    Each order's discount is n1 / (n1 + 2 n2), where nk is one plus the number of its n-grams with count k.
    """
    char_bytes = CODE_POINT_DTYPE.itemsize
    model_keys = ["part", "lang"]
    ngram = col("gram")
    suffixes = array(
        *(
            substring(ngram, 1 + offset * char_bytes, order * char_bytes)
            for offset in range(order - 1)
        )
    )
    continuation_counts = (
        ngram_counts.select(*model_keys, explode(suffixes).alias("gram"))
        .distinct()
        .groupBy(
            *model_keys,
            substring(ngram, 1 + char_bytes, order * char_bytes).alias("gram"),
        )
        .agg(count("*").alias("n"))
    )
    all_counts = materialize(
        ngram_counts.union(continuation_counts).withColumn("size", length(ngram))
    )
    n1, n2 = (1 + count_if(col("n") == k) for k in (1, 2))
    discounts = materialize(
        all_counts.groupBy(*model_keys, "size").agg(
            (n1 / (n1 + 2 * n2)).alias("discount")
        )
    )
    context_window = Window.partitionBy(
        *model_keys, substring(ngram, 1, col("size") - char_bytes)
    )
    discounted_prob = (
        (col("n") - col("discount")) / F.sum("n").over(context_window)
    ).alias("share")
    with_discounts = all_counts.join(
        broadcast_if_small(discounts, discounts.count()), [*model_keys, "size"]
    )
    return materialize(with_discounts.select(*model_keys, "gram", discounted_prob))


def _build_models(discounted_probs: DataFrame, max_grams: int) -> Models:
    discounted_probs = discounted_probs.select("lang", "gram", "share")
    if discounted_probs.count() > max_grams:
        return StoredModels(
            discounted_probs,
            sorted(
                row.lang for row in discounted_probs.select("lang").distinct().collect()
            ),
            max_grams,
        )
    table = discounted_probs.toArrow()
    language_tables = (
        (lang, table.filter(pc.field("lang") == lang))
        for lang in table["lang"].unique().to_pylist()
    )
    return {
        lang: CharacterModel.from_shares(
            rows["gram"].to_pylist(), rows["share"].to_numpy()
        )
        for lang, rows in language_tables
    }


def _calibrate_rejection_thresholds(
    folds: DataFrame, scoring_models: list[Models], order: int, acceptance_rate: float
) -> dict[str, float]:
    """Return each language's ``acceptance_rate`` cross-entropy quantile, scoring fold i with ``scoring_models[i]``."""
    stored_models = {
        fold: models
        for fold, models in enumerate(scoring_models)
        if isinstance(models, StoredModels)
    }
    loaded_models = {
        fold: models
        for fold, models in enumerate(scoring_models)
        if fold not in stored_models
    }
    scored_folds = [
        _score_with_stored_models(folds.filter(col("part") == fold), models, order)
        for fold, models in stored_models.items()
    ]
    if loaded_models:
        scored_folds.append(_score_with_loaded_models(folds, loaded_models, order))

    lang_window = Window.partitionBy("lang")
    cumulative_fraction = F.sum("count").over(lang_window.orderBy("bits")) / F.sum(
        "count"
    ).over(lang_window)
    entropy_bin = (ceil(col("bits") * _STEPS_PER_BIT) / _STEPS_PER_BIT).alias("bits")
    histogram = union_all(scored_folds).groupBy("lang", entropy_bin).count()
    candidate_thresholds = histogram.withColumn("reached", cumulative_fraction).filter(
        col("reached") >= acceptance_rate
    )
    return dict(candidate_thresholds.groupBy("lang").min("bits").collect())


def _score_with_loaded_models(
    folds: DataFrame, scoring_models: dict[int, dict[str, CharacterModel]], order: int
) -> DataFrame:
    broadcast_models = folds.sparkSession.sparkContext.broadcast(scoring_models)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold, lang, texts in _group_by_language(batches):
            if lang in broadcast_models.value.get(fold, ()):
                cross_entropies, char_counts = compute_cross_entropies(
                    [broadcast_models.value[fold][lang]], texts, order
                )
                valid_entropies = cross_entropies[char_counts > 0, 0]
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(valid_entropies)),
                        "bits": valid_entropies,
                    }
                )

    return folds.mapInArrow(score_partition, "lang string, bits double")


def _score_with_stored_models(
    holdout: DataFrame, models: StoredModels, order: int
) -> DataFrame:
    scored = with_cross_entropies(
        holdout.filter(col("lang").isin(models.names)), "lang", models, order
    )
    true_lang_entropy = element_at(
        "bits", array_position(lit(models.names), col("lang")).cast("int")
    )
    return scored.filter(col("characters") > 0).select(
        "lang", true_lang_entropy.alias("bits")
    )
