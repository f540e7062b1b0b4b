"""Entry points that compute each report directly from a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.gold.star import (
    StarSchema,
    build_star,
    customer_rows,
    join_sales_to_dimensions,
    product_rows,
    get_duplicate_customer_ids,
)
from smeltery.operators.frames import pin
from smeltery.reports import buyers, daily, products, sketches, star
from smeltery.session import run_concurrently
from smeltery.silver.rules import REPORTING_TIME, cleansed_layer
from smeltery.sources.feeds import SALES, read_feed
from smeltery.sources.warehouse import Warehouse


def _load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleansed_layer(spark, data_dir)(SALES)


def _load_star(spark: SparkSession, data_dir: str) -> StarSchema:
    return build_star(cleansed_layer(spark, data_dir))


def _load_wide_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to the dimension attributes that reports group by. Surrogate keys aren't needed, so are skipped."""
    silver = cleansed_layer(spark, data_dir)
    dimensions = run_concurrently(
        spark,
        lambda: pin(customer_rows(silver).select("customer_id", "country", "gender")),
        lambda: pin(
            product_rows(silver).select(
                "product_number", "category", "sub_category", "product_line"
            )
        ),
    )
    return join_sales_to_dimensions(silver(SALES), *dimensions)


def customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish orders, spend and recency for every customer."""
    report_df = star.customer_report(_load_star(spark, data_dir), REPORTING_TIME.date())
    return Warehouse.scratch(spark).publish("gold.report_customers", report_df)


def monthly_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly sales with a running total and year-over-year growth."""
    report_df = star.monthly_sales_report(_load_star(spark, data_dir))
    return Warehouse.scratch(spark).publish("gold.report_sales_monthly", report_df)


def product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order and customer counts, sales and margin at current cost for every current product."""
    return star.product_report(_load_star(spark, data_dir))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales from subcategory to category, year and grand total."""
    silver = cleansed_layer(spark, data_dir)
    dimensions = run_concurrently(
        spark,
        lambda: pin(
            get_duplicate_customer_ids(pin(customer_rows(silver).select("customer_id")))
        ),
        lambda: pin(
            product_rows(silver).select("product_number", "category", "sub_category")
        ),
    )
    return star.category_rollup(
        join_sales_to_dimensions(silver(SALES), *dimensions),
        read_feed(spark, data_dir, SALES).count(),
    )


def customer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales for every combination of country, gender and product line."""
    return star.customer_cube(_load_wide_sales(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per country and year."""
    return star.top_products(_load_wide_sales(spark, data_dir))


def shipping_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days from order to shipping per country and month, with exact percentiles."""
    return star.shipping_times(_load_wide_sales(spark, data_dir))


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog of unshipped order lines at the end of each day."""
    return daily.daily_backlog(_load_sales(spark, data_dir))


def rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales with rolling 30-day sales and distinct buyer counts."""
    return daily.rolling_activity(_load_sales(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention by first-purchase cohort."""
    return buyers.cohort_retention(_load_sales(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return buyers.rfm_scores(_load_sales(spark, data_dir), REPORTING_TIME.date())


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative share of sales."""
    return products.abc_classes(_load_sales(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products that are ordered together, with their lift."""
    return products.product_pairs(_load_sales(spark, data_dir))


def product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets of two or more products that are frequently ordered together."""
    return products.product_bundles(_load_sales(spark, data_dir))


def estimated_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly buyer sketches and use them to estimate distinct buyers per month, per year and overall."""
    sketches_df = sketches.monthly_buyer_sketches(_load_sales(spark, data_dir))
    return sketches.buyers_per_period(
        Warehouse.scratch(spark).publish("gold.monthly_buyer_sketches", sketches_df)
    )


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and upper percentiles of order value for each year."""
    return sketches.order_value_quantiles(_load_sales(spark, data_dir))


def heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers and products that account for about 1% or more of the order lines."""
    return sketches.heavy_keys(_load_sales(spark, data_dir))
