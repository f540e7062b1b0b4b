"""Star schema queries computed directly from a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.gold import star
from smeltery.gold.costing import compute_sales_margins
from smeltery.silver.rules import cleansed_layer
from smeltery.sources.feeds import PRODUCTS, SALES
from smeltery.sources.warehouse import Warehouse


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: conformed CRM and ERP data, with surrogate keys ordered by customer ID."""
    return star.dim_customers(cleansed_layer(spark, data_dir))


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: current versions and their categories, with surrogate keys ordered by start date."""
    return star.dim_products(cleansed_layer(spark, data_dir))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table: every order line with its customer and product surrogate keys."""
    return star.build_star(cleansed_layer(spark, data_dir)).fact_sales


def sales_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as one denormalized table for reporting tools that don't support joins."""
    silver = cleansed_layer(spark, data_dir)
    wide_df = star.build_sales_wide(
        silver(SALES), *star.build_dimensions(spark, silver)
    )
    return Warehouse.scratch(spark).publish("gold.sales_wide", wide_df)


def sales_at_historic_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order line with the cost of the product version valid on its order date."""
    silver = cleansed_layer(spark, data_dir)
    return compute_sales_margins(silver(SALES), silver(PRODUCTS))
