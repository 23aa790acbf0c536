"""Test character n-gram models against a reference Kneser-Ney model, and language identification on unseen text."""

from collections import Counter
from functools import cache
from math import log2
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows
from tillroll.llm.char_model import (
    CODE_POINT_DTYPE,
    compute_cross_entropies,
    compute_ngram_probabilities,
)
from tillroll.llm.language import (
    LanguageIdentifier,
    fit_language_identifier,
    identify_languages,
)
from tillroll.llm.queries import document_languages, read_table

NGRAM_ORDER = 4
TRAINING_EXAMPLES = [
    (generate_text(seed, 60, lang), lang) for lang in SYLLABLES for seed in range(60)
]


def examples(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "text string, lang string").coalesce(3)
    )


def extract_ngrams(text):
    words = "".join(
        character if character.isalpha() else " " for character in text.lower()
    ).split()
    padded_text = " " * (NGRAM_ORDER - 1) + "".join(f"{word} " for word in words)
    return [
        padded_text[i : i + NGRAM_ORDER]
        for i in range(len(padded_text) - NGRAM_ORDER + 1)
    ]


def fit_reference_model(texts):
    counts = {
        NGRAM_ORDER: Counter(ngram for text in texts for ngram in extract_ngrams(text))
    }
    for order in reversed(range(1, NGRAM_ORDER)):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    @cache
    def probability(ngram):
        if not ngram:
            return 2.0**-17
        ngram_counts = counts[len(ngram)]
        context_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        n1, n2 = (
            1 + list(ngram_counts.values()).count(frequency) for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        backoff_prob = probability(ngram[1:])
        return (
            (
                max(ngram_counts[ngram] - discount, 0)
                + discount * len(context_counts) * backoff_prob
            )
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    return probability


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_examples = [(None, "aa"), ("123", "zz"), ("no language", None)]
    return fit_language_identifier(
        examples(spark, TRAINING_EXAMPLES + invalid_examples)
    )


def test_cross_entropies_match_interpolated_kneser_ney(identifier):
    texts = [
        generate_text(900, 30),
        generate_text(901, 30, "bb").upper(),
        "Ka-lo, 42 qx 中",
        "k",
        generate_text(902, words=200_000),
        "ta ta",
    ]
    assert sorted(identifier.models) == sorted(SYLLABLES)
    for lang, model in identifier.models.items():
        probability = fit_reference_model(
            text for text, label in TRAINING_EXAMPLES if label == lang
        )
        expected = [
            np.mean([-log2(probability(ngram)) for ngram in extract_ngrams(text)])
            for text in texts
        ]
        assert compute_cross_entropies([model], texts, NGRAM_ORDER)[0][
            :, 0
        ] == pytest.approx(expected)


def test_probabilities_sum_to_one(identifier):
    ngrams = np.array(
        [[*map(ord, " ka"), code_point] for code_point in range(1, 2**17 + 1)],
        CODE_POINT_DTYPE,
    )
    assert compute_ngram_probabilities(list(identifier.models.values()), ngrams).sum(
        axis=1
    ) == pytest.approx([1, 1, 1])


@pytest.mark.parametrize("max_grams", [1, 300])
def test_max_grams_limits_broadcast_size_without_changing_results(
    spark, identifier, max_grams
):
    texts = [
        generate_text(seed, 40, lang) for lang in SYLLABLES for seed in range(100, 110)
    ]
    texts += [
        "Nothing of this was ever learned 中",
        "\u0301",
        generate_text(902, words=200_000),
        "ta ta",
    ]
    docs_df = create_documents_df(
        spark, [*enumerate(texts), (0, texts[0]), *make_edge_case_rows()]
    )
    with patch.object(
        spark.sparkContext, "broadcast", wraps=spark.sparkContext.broadcast
    ) as broadcast_spy:
        bounded_identifier = fit_language_identifier(
            examples(spark, TRAINING_EXAMPLES), max_grams=max_grams
        )
        actual = sort_rows(
            collect_rows(
                identify_languages(
                    with_conflicting_columns(docs_df), bounded_identifier
                )
            )
        )
    expected = sort_rows(collect_rows(identify_languages(docs_df, identifier)))
    assert bounded_identifier.limits == identifier.limits
    assert actual == [pytest.approx(row, abs=1e-8) for row in expected]
    assert (
        max(call.args[0].bits.size for call in broadcast_spy.call_args_list)
        <= max_grams
    )
    assert (
        bounded_identifier.identify(texts[:2]).to_pylist()
        == identifier.identify(texts[:2]).to_pylist()
    )


def test_identifies_unseen_texts_and_rejects_unknown_languages(spark, identifier):
    labelled_texts = [
        (lang, generate_text(seed, 60, lang))
        for lang in SYLLABLES
        for seed in range(100, 140)
    ]
    rows = [
        *enumerate(text for _, text in labelled_texts),
        (500, "Nothing of this was ever learned by any model"),
        *make_edge_case_rows(),
    ]
    predictions = identify_languages(
        with_conflicting_columns(create_documents_df(spark, rows)), identifier
    ).collect()
    by_id = {row.doc_id: row for row in predictions}
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert [by_id[doc_id].lang_pred for doc_id in range(len(labelled_texts))] == [
        lang for lang, _ in labelled_texts
    ]
    assert sum(by_id[doc_id].rejected for doc_id in range(len(labelled_texts))) <= 6
    assert (
        by_id[500].rejected
        and by_id[500].lang_pred in SYLLABLES
        and by_id[9010].lang_pred == "aa"
    )
    assert {tuple(by_id[doc_id])[1:] for doc_id in (9001, 9002, 9003)} == {
        ("und", 0.0, None, True)
    }


def test_breaks_ties_alphabetically(identifier):
    tied_identifier = LanguageIdentifier(
        NGRAM_ORDER, dict.fromkeys(["y", "x"], identifier.models["aa"]), {}
    )
    [prediction] = tied_identifier.identify(["kalo"]).to_pylist()
    assert (prediction["lang_pred"], prediction["score"]) == ("x", 0.5)


def test_empty_tables(spark, identifier):
    assert identify_languages(create_documents_df(spark, []), identifier).isEmpty()
    empty_identifier = fit_language_identifier(examples(spark, []))
    assert collect_rows(
        identify_languages(create_documents_df(spark, [(1, "text")]), empty_identifier)
    ) == [(1, "und", 0.0, None, True)]


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    predictions_df = (
        document_languages(spark, sf_dir)
        .filter("held_out")
        .join(read_table(spark, sf_dir, "documents"), "doc_id")
    )
    [(accuracy,)] = collect_rows(predictions_df.agg(avg(expr("int(lang_pred = lang)"))))
    assert accuracy >= 0.97
