"""Queries over a source directory's landing area: parsed records, malformed records and duplicate files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from smeltery.bronze.deliveries import (
    compute_file_fingerprints,
    is_data_record,
    flag_duplicate_files,
)
from smeltery.bronze.records import get_malformed_records
from smeltery.functions.csv import field_values
from smeltery.plans.bronze import DELIVERED_FILES, LANDING_QUARANTINE
from smeltery.sources.feeds import LANDING, read_feed
from smeltery.sources.warehouse import Warehouse


def parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each non-header record into ``fields``, which is null if the CSV syntax is invalid."""
    records_df = read_feed(spark, data_dir, LANDING).filter(is_data_record())
    return records_df.select(
        "file_id", "record_no", "feed", field_values(col("record_text")).alias("fields")
    )


def malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that don't match their feed's schema, each with the first applicable rejection reason."""
    records_df = read_feed(spark, data_dir, LANDING).filter(is_data_record())
    malformed_df = get_malformed_records(
        records_df.select("file_id", "record_no", "feed", "record_text")
    )
    return Warehouse.scratch(spark).publish(LANDING_QUARANTINE, malformed_df)


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each file with data records to the first file containing the same records in the same order."""
    return flag_duplicate_files(
        compute_file_fingerprints(read_feed(spark, data_dir, LANDING))
    ).drop("fingerprint")
