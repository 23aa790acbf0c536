"""Queries that run each corpus operator on a folder of tables with production settings.

The folder contains ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages`` as ``<name>.parquet``.
The results are audit tables that summarise spans, token ids and payloads with counts and digests.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    lower,
    lpad,
    raise_error,
    sha2,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from tillroll.llm import (
    decontamination,
    language,
    neighbours,
    packing,
    personal_data,
    quality,
    secret_scan,
    sharding,
    simhash,
    warc,
)
from tillroll.sources.scratch import materialize, new_scratch_path

MIN_QUALITY = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the first document in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_embeddings(
    spark: SparkSession, folder: str, count: int = 10, query_every: int = 100
) -> DataFrame:
    """Search the full table for the nearest neighbours of each embedding whose id is divisible by ``query_every``."""
    embeddings = read_table(spark, folder, "embeddings")
    index = neighbours.build_index(embeddings, count)
    matches = neighbours.search_index(
        index, embeddings.filter(col("vec_id") % query_every == 0), count
    )
    return matches.withColumn("measured_recall", lit(index.recall))


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each piece's position and token id checksum."""
    pieces = pack_for_training(read_table(spark, folder, "documents"), tokenizer_dir)
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in ``output``, read them back, and return a summary of each page.

    A revisit record reports the payload of the response it refers to. Quarantined bytes raise an error.
    """
    archives = warc.write_archives(
        read_table(spark, folder, "pages"), output or new_scratch_path(spark)
    )
    corruption_error = raise_error(
        format_string("%s in %s at byte %d", "problem", "archive", "start")
    )
    records = warc.read_archives(archives).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        when(col("problem").isNull(), col("record_type"))
        .otherwise(corruption_error)
        .alias("record_type"),
        "record_id",
        "refers_to",
    )
    resolved = warc.resolve_revisits(
        materialize(records), "payload_bytes", "payload_digest"
    )
    return resolved.drop("record_id", "refers_to").withColumnRenamed(
        "original_page_id", "refers_to"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, count the words covered by a benchmark 13-gram and the benchmark items matched."""
    documents = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.benchmark_overlap(
        documents, benchmark, window_words=13, min_percent=5
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out the labels of one in five documents for evaluation."""
    documents = read_table(spark, folder, "documents")
    scores = quality.score_quality(
        documents, train_quality_model(documents, read_table(spark, folder, "labels"))
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _is_held_out(5, 0).alias("held_out"), "score", predicted
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding one in three documents out of training for evaluation."""
    documents = read_table(spark, folder, "documents")
    held_out = _is_held_out(3, 1)
    predictions = language.identify_languages(
        documents, language.fit_language_identifier(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """List the secrets in each document, with counts and a digest of the rule-based matches."""
    findings = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    return _build_span_report(findings, [rule.kind for rule in secret_scan.RULES])


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """List the PII in each document, with counts and a digest of the four base kinds, which need no keyword."""
    findings = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    return _build_span_report(findings, ["email", "ip", "card", "phone"])


def balanced_shards(
    spark: SparkSession, folder: str, shards: int = 40, row_overhead: int = 16
) -> DataFrame:
    """Assign all documents to shards of nearly equal byte size, keeping duplicate texts together."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    doc_stats = read_table(spark, folder, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + row_overhead).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        xxhash64(text_bytes).alias("text_hash"),
    )
    assignments = sharding.assign_shards(
        materialize(doc_stats), col("size"), col("text_hash"), col("doc_id"), shards
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def train_quality_model(
    documents: DataFrame, labels: DataFrame
) -> quality.QualityModel:
    """Fit the quality model on the ``quality`` labels, excluding the holdout set."""
    training_labels = labels.filter(~_is_held_out(5, 0)).select(
        "doc_id", col("quality").alias("label")
    )
    return quality.fit_quality_model(documents, training_labels)


def pack_for_training(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return packed pieces with their token ids and ``ids_crc32``. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = packing.pack_documents(
        documents, tokenizer_file, capacity=2048, end_id=1, max_slack=20
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _is_held_out(num_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def _build_span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
