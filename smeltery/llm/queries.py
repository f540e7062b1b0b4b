"""The corpus operators with their production settings, on a folder that holds ``documents.parquet``.

Each returns a compact account of what its operator decided, with checksums in place of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    to_json,
    transform,
)

from smeltery.llm.licences import scan_licences
from smeltery.llm.minhash import LshConfig
from smeltery.llm.mixing import MixConfig, allocate_words, assign_weights_round_robin
from smeltery.llm.near_duplicates import find_near_duplicates
from smeltery.llm.packing import pack_documents
from smeltery.llm.pii import find_personal_data
from smeltery.llm.quality import evaluate_quality
from smeltery.llm.sharding import shard_documents
from smeltery.llm.spotsigs import match_fingerprints
from smeltery.llm.toxicity import (
    ABUSE_CATEGORIES,
    fit_classifier_chain,
    sample_labelled_docs,
    score_toxicity,
    with_abuse_categories,
)
from smeltery.operators.frames import alias_columns

SOURCE_WEIGHTS = (3, 1, 2)
TRAINING_MIX = MixConfig(share=1.5, most_epochs=2)
SHARDS = 40


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the validated PII spans, plus all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(validated_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    validated_spans = F.filter("spans", lambda span: span["proven"])
    summary_columns = alias_columns(
        base_sha256=sha2(format_spans(validated_spans), 256),
        spans=format_spans(col("spans")),
    )
    detections = find_personal_data(read_table(spark, data_dir))
    return detections.select(
        "doc_id", *map(count_spans, ("email", "ip", "card", "phone")), *summary_columns
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share at least 80% of their word bigrams."""
    return find_near_duplicates(read_table(spark, data_dir), LshConfig(width=2))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier chain that ends in ``toxic``, trained on ``labels.parquet``."""
    docs = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    chain = fit_classifier_chain(
        with_abuse_categories(sample_labelled_docs(docs, labels)),
        [*ABUSE_CATEGORIES, "toxic"],
    )
    score_columns = (f"{category}_score" for category in ("toxic", *ABUSE_CATEGORIES))
    return score_toxicity(docs, chain).select(
        "doc_id", array_contains("categories", "toxic").alias("toxic"), *score_columns
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    docs = read_table(spark, data_dir)
    return allocate_words(
        docs, assign_weights_round_robin(docs, SOURCE_WEIGHTS), TRAINING_MIX
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality filters."""
    evaluated = evaluate_quality(read_table(spark, data_dir))
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(*leading_columns, *evaluated.drop(*leading_columns).columns)


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by bytes, so adding shards may move any document."""
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    layout_columns = alias_columns(
        text_crc32=checksum, law=lit("bytes"), shard="shard", slot="slot"
    )
    sharded = shard_documents(
        read_table(spark, data_dir).select("doc_id", "text"), SHARDS
    )
    return sharded.select(
        "doc_id", "size", *layout_columns, lit(None).cast("int").alias("grown_shard")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return with_checksums(pack_documents(read_table(spark, data_dir))).drop("ids")


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Return the packed chunks with a CRC-32 checksum of their token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share at least 80% of their spot signatures."""
    return match_fingerprints(read_table(spark, data_dir))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licence and the paragraphs that declare one."""
    scanned = scan_licences(read_table(spark, data_dir))
    max_probability = array_max(
        F.filter("findings", lambda finding: finding["family"] == col("licence"))[
            "probability"
        ]
    )
    summary_columns = alias_columns(
        probability=max_probability,
        licences=array_join("licences", ","),
        findings=to_json("findings"),
    )
    return scanned.select("doc_id", "licence", *summary_columns)
