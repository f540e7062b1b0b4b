"""Data quality checks that run directly on a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.gold.star import build_star
from smeltery.quality import cleansed, raw, star
from smeltery.silver.rules import cleansed_layer
from smeltery.sources.feeds import SALES, raw_layer, read_feed


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column."""
    return raw.column_profile(raw_layer(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys in the raw feeds."""
    return raw.duplicate_keys(raw_layer(spark, data_dir))


def code_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw code with the label it maps to."""
    return raw.code_mappings(raw_layer(spark, data_dir))


def amount_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and monetary impact of each amount and price repair."""
    return raw.amount_repairs(read_feed(spark, data_dir, SALES))


def silver_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleansed rows that violate each unenforced business rule."""
    return cleansed.silver_rules(cleansed_layer(spark, data_dir))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched foreign keys in the star schema's joins."""
    return cleansed.orphan_keys(cleansed_layer(spark, data_dir))


def customer_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer numbers with missing, duplicate or conflicting records across the CRM and the ERP."""
    return cleansed.customer_sources(cleansed_layer(spark, data_dir))


def join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate dimension keys and how much they inflate the fact table."""
    return cleansed.join_fanout(cleansed_layer(spark, data_dir))


def layer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sales row counts and amounts from bronze through silver to gold."""
    silver = cleansed_layer(spark, data_dir)
    return cleansed.layer_totals(
        read_feed(spark, data_dir, SALES), silver(SALES), build_star(silver).fact_sales
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines priced far from their product's median."""
    return cleansed.price_outliers(cleansed_layer(spark, data_dir)(SALES))


def star_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check surrogate key integrity between the fact table and both dimensions."""
    return star.star_keys(build_star(cleansed_layer(spark, data_dir)))
