"""Test quality scores against a reference k-NN vote and check their accuracy on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, expr

from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    save_tables,
    with_conflicting_columns,
)
from tests.support import collect_rows
from tillroll.llm.quality import (
    SHARPNESS,
    QualityModel,
    fit_quality_model,
    filter_by_quality_score,
    score_quality,
)
from tillroll.llm.queries import quality_scores, read_table
from tillroll.llm.terms import term_weights


def make_sample_text(doc_id):
    """Generate synthetic text. Every third document is low quality: uppercase, symbol-heavy or repetitive."""
    text = generate_text(doc_id, words=30 + doc_id % 90)
    low_quality_texts = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", "#$% "),
        f"{generate_text(doc_id, 5)} " * 20,
    ]
    return low_quality_texts[doc_id // 3 % 3] if doc_id % 3 == 0 else text


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int").coalesce(1)


@pytest.fixture(scope="module")
def rows():
    return [
        *((doc_id, make_sample_text(doc_id)) for doc_id in range(400)),
        *make_edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def corpus(spark, rows):
    return with_conflicting_columns(create_documents_df(spark, rows))


@pytest.fixture(scope="module")
def model(spark, corpus):
    training_labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)]
    edge_case_labels = [
        (None, 1),
        (301, None),
        (77_777, 0),
        (1, 1),
        (9001, 0),
        (9005, 1),
        (9006, 1),
    ]
    return fit_quality_model(
        corpus,
        labels(spark, training_labels + edge_case_labels),
        max_examples=250,
        dimensions=24,
        neighbours=5,
    )


def test_scores_match_weighted_knn_vote(corpus, rows, model):
    assert model.examples.shape == (250, 24)
    expected = []
    for doc_id, text in rows:
        vector = term_weights(pa.array([text or ""]))[0] @ model.projection
        similarities = model.examples @ vector / max(np.linalg.norm(vector), 1e-9)
        neighbour_mask = (similarities >= sorted(similarities)[-5] - 1e-9) & (
            similarities > 1e-9
        )
        weights = similarities[neighbour_mask] ** SHARPNESS
        expected_score = (
            np.average(model.labels[neighbour_mask], weights=weights)
            if neighbour_mask.any()
            else model.labels.mean()
        )
        expected.append((doc_id, round(float(expected_score), 6)))
    assert sort_rows(
        (key, round(score, 6))
        for key, score in collect_rows(score_quality(corpus, model))
    ) == sort_rows(expected)


def test_filter_keeps_only_high_quality_unseen_documents(corpus, model):
    filtered_df = filter_by_quality_score(corpus, model, 0.3)
    assert filtered_df.columns == corpus.columns
    unseen_ids = {
        key
        for key, in collect_rows(
            filtered_df.filter("doc_id BETWEEN 300 AND 399").select("doc_id")
        )
    }
    assert unseen_ids == {doc_id for doc_id in range(300, 400) if doc_id % 3}


def test_vote_includes_all_tied_neighbours():
    tied_model = QualityModel(
        np.eye(2),
        np.array([[1.0, 0], [1, 0], [1, 0], [0, 1]]),
        np.array([1.0, 0, 0, 1]),
        neighbours=1,
    )
    assert tied_model.vote(np.array([[1.0, 0], [-1, -1]])) == pytest.approx(
        [1 / 3, 0.5]
    )


def test_empty_tables(spark):
    corpus = create_documents_df(spark, [(1, "some text"), (2, None)])
    assert collect_rows(
        score_quality(corpus, fit_quality_model(corpus, labels(spark, [])))
    ) == [(1, 0.5), (2, 0.5)]
    empty_df = create_documents_df(spark, [])
    assert score_quality(
        empty_df, fit_quality_model(empty_df, labels(spark, [(1, 1)]))
    ).isEmpty()


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    folder = str(data_dir / "sf0.01")
    scores_df = quality_scores(spark, folder)
    labels_df = read_table(spark, folder, "labels")
    [(accuracy,)] = collect_rows(
        scores_df.filter("held_out")
        .join(labels_df, "doc_id")
        .agg(avg(expr("int(predicted = quality)")))
    )
    assert accuracy >= 0.98

    flipped_df = labels_df.withColumn(
        "quality", expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    )
    flipped_folder = save_tables(
        tmp_path, documents=read_table(spark, folder, "documents"), labels=flipped_df
    )
    assert np.allclose(
        sorted(collect_rows(quality_scores(spark, flipped_folder))),
        sorted(collect_rows(scores_df)),
    )
