"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py run FOLDER --save OUTPUT``.

Each stage takes a session, the previous stage's output, and the input directory, which also contains the ``labels``
and ``benchmark`` tables. All stages except the last preserve the input schema. Edge cases are handled by each
stage's operator: null text is always treated as empty, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, zeroifnull

from tillroll.cli import main
from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.personal_data import redact_personal_data
from tillroll.llm.quality import filter_by_quality_score
from tillroll.llm.queries import (
    MIN_QUALITY,
    pack_for_training,
    train_quality_model,
    read_table,
)
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.sources.files import TemporaryFolder
from tillroll.sources.scratch import scratch_scope, get_shared_folder, write_and_read


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the nearest-neighbour classifier scores as low quality. Keep all if there are no labels."""
    return filter_by_quality_score(
        docs,
        train_quality_model(docs, read_table(spark, sf_dir, "labels")),
        MIN_QUALITY,
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group. Blank texts form a single group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags, keeping every row. Adjust ``n_chars``, if present, by the change in text length."""
    if "n_chars" not in docs.columns:
        return redact_personal_data(docs)
    n_chars = col("n_chars")
    text_length = zeroifnull(length("text"))
    return redact_personal_data(
        docs.withColumn("n_chars", n_chars - text_length)
    ).withColumn("n_chars", n_chars + text_length)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack the chunks, with their token IDs, into 2048-token sequences."""
    return pack_for_training(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the packed chunks.

    Each stage's output is written to the shared folder and read back by the next stage. It is deleted once that
    stage has written its own output, so at most two copies of the corpus exist in addition to the input.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = TemporaryFolder(spark, get_shared_folder(spark))
        with scratch_scope(spark):
            docs = write_and_read(
                stage(spark, docs, sf_dir), f"{stage_dir.path}/{name}.parquet"
            )
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


if __name__ == "__main__":
    main(topics={"pipeline": [run]})
