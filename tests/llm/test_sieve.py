"""Test that the Bloom filter has no false negatives and lets non-matching rows skip the shuffle."""

from unittest.mock import patch

import pytest

from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import as_on_a_cluster, collect_rows, collect_stage_metrics
from tillroll.llm.rows import document_key, filter_documents_by_key
from tillroll.llm.sieve import split_by_bloom_filter
from tillroll.sources.scratch import materialize


def materialize_document_keys(df):
    return materialize(df.select("doc_id", document_key().alias("key")))


@pytest.mark.parametrize(("listed", "most_strays"), [(0, 0), (12_000, 900)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, listed, most_strays
):
    df = spark.range(100_000).selectExpr("id", "'own' AS page", "'own' AS words")
    candidate_ids, unmatched_ids = (
        {row[0] for row in collect_rows(split_df)}
        for split_df in split_by_bloom_filter(df, spark.range(listed), "id", listed)
    )
    assert candidate_ids ^ unmatched_ids == set(
        range(100_000)
    ) and candidate_ids >= set(range(listed))
    assert len(candidate_ids) <= listed + most_strays


def test_saturated_bloom_filter_treats_all_rows_as_candidates(spark):
    with patch("tillroll.llm.sieve.MAX_PAGES", 1):
        candidates_df, unmatched_df = split_by_bloom_filter(
            spark.range(-5, 5), spark.range(40_000), "id", 40_000
        )
    assert (candidates_df.count(), unmatched_df.count()) == (10, 0)


@pytest.mark.parametrize("how", ["semi", "anti"])
def test_bloom_filter_and_broadcast_paths_agree_on_edge_cases(spark, how):
    rows = make_edge_case_rows()
    target_rows = [rows[0], rows[3], rows[5], rows[7]]
    corpus = with_conflicting_columns(create_documents_df(spark, rows))
    keys_df = materialize_document_keys(create_documents_df(spark, target_rows))
    expected = sort_rows(
        row
        for row in collect_rows(corpus)
        if (row[:2] in target_rows) == (how == "semi")
    )
    assert (
        sort_rows(collect_rows(filter_documents_by_key(corpus, keys_df, how)))
        == expected
    )
    with as_on_a_cluster(spark):
        assert (
            sort_rows(collect_rows(filter_documents_by_key(corpus, keys_df, how)))
            == expected
        )


def test_anti_join_with_few_keys_shuffles_few_rows(spark):
    corpus = spark.range(200_000).selectExpr("id AS doc_id", "string(id) AS text")
    keys_df = materialize_document_keys(corpus.filter("doc_id % 100 = 0"))
    row_counts = []
    with as_on_a_cluster(spark):
        metrics = collect_stage_metrics(
            spark,
            lambda: row_counts.append(
                filter_documents_by_key(corpus, keys_df, "anti").count()
            ),
        )
    assert row_counts == [198_000] and metrics.rows_shuffled < 12_000
