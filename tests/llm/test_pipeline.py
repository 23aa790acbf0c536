"""Test that every corpus pipeline stage is applied and handles edge-case rows."""

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, length

import corpus_pipeline
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    save_tables,
    with_conflicting_columns,
)
from tests.support import collect_rows
from tillroll.llm.queries import read_table
from tillroll.sources.scratch import materialize

CLEAN_TEXTS = {doc_id: generate_text(doc_id, 120) for doc_id in range(60)}
# The low-quality texts and the email address are synthetic.
LOW_QUALITY_TEXTS = {
    doc_id: generate_text(doc_id).upper().replace(" ", "!!! ")
    for doc_id in range(100, 140)
}
INJECTED_TEXTS = {
    200: CLEAN_TEXTS[1],
    201: f" {CLEAN_TEXTS[2]}\n",
    202: f"{generate_text(202, 100)} {generate_text(999, 20)}",
}
INJECTED_TEXTS |= {
    203: f"{generate_text(203, 120)} ann@mail.test",
    204: f"{generate_text(204, 900)} {generate_text(999, 20)}",
}


def write_corpus(spark, folder, rows, labelled):
    docs_df = with_conflicting_columns(create_documents_df(spark, rows)).withColumn(
        "n_chars", length("text").cast("long")
    )
    return save_tables(
        folder,
        documents=docs_df,
        labels=spark.createDataFrame(
            [(doc_id, int(doc_id in CLEAN_TEXTS)) for doc_id in labelled],
            "doc_id long, quality int",
        ),
        benchmark=spark.createDataFrame(
            [(1, generate_text(999, 20))], "item_id long, text string"
        ),
    )


def test_only_clean_redacted_documents_are_packed(spark, tmp_path, tokenizer):
    sf_dir = write_corpus(
        spark,
        tmp_path,
        (CLEAN_TEXTS | LOW_QUALITY_TEXTS | INJECTED_TEXTS).items(),
        [*range(50), *range(100, 130)],
    )
    chunks = corpus_pipeline.run(spark, sf_dir).orderBy("start").collect()
    ids_by_doc = {
        chunk.doc_id: b"".join(
            other.ids for other in chunks if other.doc_id == chunk.doc_id
        )
        for chunk in chunks
    }
    decoded_texts = {
        doc_id: tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist())
        for doc_id, ids in ids_by_doc.items()
    }
    assert decoded_texts == CLEAN_TEXTS | {
        203: f"{generate_text(203, 120)} <EMAIL>",
        204: INJECTED_TEXTS[204],
    }


def test_stages_handle_invalid_utf8(spark, tmp_path):
    # The text is intentionally invalid UTF-8.
    docs_df = spark.range(1).selectExpr("id AS doc_id", "string(X'61FF20C3') AS text")
    sf_dir = write_corpus(spark, tmp_path, [], labelled=[0])
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, sf_dir))
    assert docs_df.count() == 1


@pytest.mark.parametrize(
    "rows", [[], [*make_edge_case_rows(), (1, "a@b.test")]], ids=["no rows", "odd rows"]
)
def test_stages_preserve_input_schema(spark, tmp_path, rows):
    sf_dir = write_corpus(spark, tmp_path, rows, labelled=[])
    docs_df = read_table(spark, sf_dir, "documents")
    input_dtypes, row_counts = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert (
            docs_df.dtypes == input_dtypes
            and docs_df.filter("NOT n_chars <=> length(text)").isEmpty()
        )
        docs_df = materialize(stage(spark, docs_df, sf_dir))
        row_counts.append(docs_df.count())
    assert row_counts[:-1] == ([13, 9, 9, 9] if rows else [0] * 4)
    assert collect_rows(docs_df.agg(count_if(col("start") == 0))) == [(row_counts[-2],)]
