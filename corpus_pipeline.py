"""Pipeline that turns raw documents into packed training windows.

    spark-submit --py-files smeltery.zip corpus_pipeline.py <folder with documents.parquet> <new output folder>

Each stage consumes the full output of the previous stage. Its result is materialized in the shared directory, so losing
an executor only reruns its in-flight tasks. Every stage except the last returns exactly the document columns. See the
operator each stage calls for how it handles nulls, duplicates and empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from smeltery.llm.mixing import mix_sources, assign_weights_round_robin
from smeltery.llm.near_duplicates import drop_near_duplicates
from smeltery.llm.packing import pack_documents
from smeltery.llm.pii import mask_personal_data
from smeltery.llm.quality import drop_low_quality
from smeltery.llm.queries import (
    SOURCE_WEIGHTS,
    TRAINING_MIX,
    read_table,
    with_checksums,
)
from smeltery.operators.frames import pin
from smeltery.session import build_session, scratch_scope

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers in their language and source."""
    return drop_low_quality(docs.select(*COLUMNS))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first of each group."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def mask_private_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and credentials with a placeholder naming their type."""
    return _recompute_n_chars(mask_personal_data(docs.select(*COLUMNS)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source reaches its target share of the word count."""
    return _recompute_n_chars(
        mix_sources(
            docs.select(*COLUMNS),
            assign_weights_round_robin(docs, SOURCE_WEIGHTS),
            TRAINING_MIX,
        )
    )


def pack_into_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks packed into 2,048-token windows, each preserving the source proportions of the mix."""
    return with_checksums(pack_documents(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", mask_private_details),
    ("mixing", mix_to_weights),
    ("packing", pack_into_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = pin(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", coalesce(length("text").cast("long"), "n_chars"))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training windows."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
