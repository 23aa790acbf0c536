"""Score document quality with weighted k-nearest neighbours (k-NN) in a latent semantic space.

A document's terms are its words, word shapes, the distance to each bigram's previous occurrence, and its length.
Terms are weighted by inverse document frequency (IDF) over the whole corpus and projected onto the top singular
vectors of the labelled examples (Deerwester et al., 1990). The example vectors are broadcast, and each document is
compared with all of them in an exact, batched search. No text is shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, ln

from tillroll.llm.rows import bounded_sample
from tillroll.llm.tasks import to_list_column, to_matrix, ship_library, slice_text_batch
from tillroll.llm.terms import NUM_TERMS, term_weights
from tillroll.operators.joins import broadcast_if_small
from tillroll.sources.scratch import materialize

#: Votes are weighted by cosine similarity to this power, so that a few close examples outweigh many distant ones.
SHARPNESS = 16

_DOT_PRODUCTS_PER_BATCH = 1 << 21
_EPSILON = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """A k-NN document quality model.

    ``projection`` maps term weights to the latent space, where ``examples`` are unit vectors labelled by ``labels``.
    """

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        vectors = _l2_normalize(term_weights(texts) @ self.projection)
        batch_size = max(1, _DOT_PRODUCTS_PER_BATCH // max(1, len(self.labels)))
        return np.concatenate(
            [
                self.vote(vectors[start : start + batch_size])
                for start in range(0, len(vectors), batch_size)
            ]
        )

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the similarity-weighted mean label of each vector's nearest neighbours, including ties."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        similarities = vectors @ self.examples.T
        kth = max(0, len(self.labels) - self.neighbours)
        thresholds = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth] - _EPSILON, _EPSILON
        )
        query_idx, neighbour_idx = np.divmod(
            np.flatnonzero(similarities >= thresholds[:, None]), len(self.labels)
        )
        weights = similarities[query_idx, neighbour_idx] ** SHARPNESS
        total_weight = np.bincount(query_idx, weights, len(vectors))
        weighted_sum = np.bincount(
            query_idx, weights * self.labels[neighbour_idx], len(vectors)
        )
        return np.divide(
            weighted_sum,
            total_weight,
            out=np.full(len(vectors), self.labels.mean()),
            where=total_weight > 0,
        ).round(9)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 64,
    neighbours: int = 15,
) -> QualityModel:
    """Fit a quality model from ``labels``, a table of ``doc_id`` and ``label`` (1 for good, 0 for bad).

    IDF is computed over all documents. The latent space and k-NN examples come from at most ``max_examples``
    labelled documents, sampled by id hash, which bounds the broadcast at ``max_examples * dimensions`` values.

    Null labels, null ids and labels with no matching document are ignored. Multiple labels for a document are
    averaged, and examples are deduplicated by id. Null text is treated as empty, and long text is not truncated.
    With no training examples, every score is 0.5.
    """
    if min(max_examples, dimensions, neighbours) < 1:
        raise ValueError("max_examples, dimensions and neighbours must be at least 1")
    ship_library(documents.sparkSession)
    idf = _inverse_document_frequencies(documents)
    examples = materialize(_select_training_examples(documents, labels, max_examples))
    projection = idf[:, None] * _compute_top_singular_vectors(examples, idf, dimensions)
    broadcast_projection = documents.sparkSession.sparkContext.broadcast(projection)

    @arrow_udf("array<double>")
    def embed_terms(terms: pa.Array) -> pa.Array:
        return to_list_column(
            _l2_normalize(to_matrix(terms) @ broadcast_projection.value)
        )

    embeddings = (
        examples.select("doc_id", "label", embed_terms("terms").alias("vector"))
        .toArrow()
        .sort_by("doc_id")
    )
    vectors = (
        to_matrix(embeddings["vector"])
        if len(embeddings)
        else np.empty((0, projection.shape[1]))
    )
    return QualityModel(projection, vectors, embeddings["label"].to_numpy(), neighbours)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1, based only on its full text.

    Returns one row per input row, including duplicates and rows with a null id. Null text is treated as empty.
    Text with no similar examples falls back to the mean training label.
    """
    return documents.select(
        "doc_id", _build_score_column(documents.sparkSession, model).alias("score")
    )


def filter_by_quality_score(
    documents: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows, unchanged, whose ``score_quality`` score is at least ``min_score``."""
    return documents.filter(
        _build_score_column(documents.sparkSession, model) >= min_score
    )


def _build_score_column(spark: SparkSession, model: QualityModel) -> Column:
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    broadcast_model.value.scores(chunk)
                    for chunk in slice_text_batch(texts)
                ]
            )
        )

    return predict_quality("text")


def _inverse_document_frequencies(documents: DataFrame) -> np.ndarray:
    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(NUM_TERMS, np.int64)
        num_docs = 0
        for batch in batches:
            num_docs += len(batch)
            for chunk in slice_text_batch(batch["text"]):
                doc_freqs += np.count_nonzero(term_weights(chunk), axis=0)
        yield pa.record_batch(
            {
                "term": np.arange(NUM_TERMS),
                "having": doc_freqs,
                "rows": np.full(NUM_TERMS, num_docs),
            }
        )

    counts = documents.select("text").mapInArrow(
        count_document_frequencies, "term long, having long, rows long"
    )
    idf = np.ones(NUM_TERMS)
    for term, value in (
        counts.groupBy("term")
        .agg(1 + ln((1 + F.sum("rows")) / (1 + F.sum("having"))))
        .collect()
    ):
        idf[term] = value
    return idf


def _select_training_examples(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    valid_labels = materialize(
        labels.filter(col("label").between(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "semi")
    )
    sampled_labels = materialize(
        bounded_sample(valid_labels, "doc_id", limit, valid_labels.count())
    )

    @arrow_udf("array<float>")
    def compute_term_weights(texts: pa.Array) -> pa.Array:
        return to_list_column(
            np.concatenate([term_weights(chunk) for chunk in slice_text_batch(texts)])
        )

    examples = documents.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels, limit), "doc_id"
    )
    return examples.groupBy("doc_id", "label").agg(
        F.min(compute_term_weights("text")).alias("terms")
    )


def _compute_top_singular_vectors(
    examples: DataFrame, idf: np.ndarray, dimensions: int
) -> np.ndarray:
    """Compute the top right singular vectors of the examples' term matrix from its Gram matrix."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((NUM_TERMS, NUM_TERMS))
        for batch in batches:
            tfidf = _l2_normalize(to_matrix(batch["terms"]) * idf)
            gram += tfidf.T @ tfidf
        yield pa.record_batch({"row": to_list_column(gram)})

    # Each partial Gram matrix is as large as NUM_TERMS examples, so a partition should aggregate several times that.
    num_partitions = 1 + examples.count() // (4 * NUM_TERMS)
    partial_grams = (
        examples.select("terms")
        .coalesce(num_partitions)
        .mapInArrow(compute_partial_gram, "row array<double>")
        .toArrow()
    )
    gram = (
        to_matrix(partial_grams["row"]).reshape(-1, NUM_TERMS, NUM_TERMS).sum(axis=0)
        if len(partial_grams)
        else np.zeros((NUM_TERMS, NUM_TERMS))
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return eigenvectors[:, eigenvalues > _EPSILON][:, -dimensions:]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), _EPSILON
    )
