"""Customer matching queries that run directly on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.gold.star import customer_rows, dim_customers
from smeltery.identity import matching
from smeltery.operators.frames import pin
from smeltery.silver.rules import cleansed_layer


def duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate customers, found by fuzzy name matching."""
    return matching.find_duplicate_candidates(
        customer_rows(cleansed_layer(spark, data_dir))
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that belong to the same person."""
    return matching.build_identity_clusters(
        pin(customer_rows(cleansed_layer(spark, data_dir)))
    )


def golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one merged record per person."""
    return matching.build_golden_records(dim_customers(cleansed_layer(spark, data_dir)))
