"""Incremental jobs. Each loads the base feeds into a scratch warehouse, then merges in the incremental data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from smeltery.bronze.deliveries import get_accepted_rows
from smeltery.functions.numbers import total
from smeltery.gold.star import (
    DIM_CUSTOMERS,
    FACT_SALES,
    ORDER_MONTH,
    dim_customers,
    dim_products,
)
from smeltery.incremental.changes import apply_changes, preview_customer_changes
from smeltery.incremental.facts import in_months, refresh_fact_months
from smeltery.incremental.history import (
    UNCHANGED,
    compare_customers,
    build_customer_history,
)
from smeltery.incremental.keys import (
    KEY_REGISTRY,
    register_customer_keys,
    remap_product_keys,
    with_inferred_customers,
)
from smeltery.incremental.layers import ingest_records
from smeltery.operators.frames import alias_columns, pin
from smeltery.plans.trial import REPORTING_TIME_CLEANSING, create_scratch_warehouse
from smeltery.session import parallel_map, run_concurrently
from smeltery.silver.rules import (
    CHANGE_ID,
    REPORTING_TIME,
    SOURCE,
    drop_technical_columns,
    cleanse,
    cleansed_layer,
)
from smeltery.silver.tables import silver_table
from smeltery.sources.feeds import (
    CUSTOMER_CHANGES,
    CUSTOMERS,
    FEEDS,
    LANDING,
    PRODUCTS,
    SALES,
    SALES_CHANGES,
    Feed,
    read_feed,
)
from smeltery.sources.warehouse import Warehouse


def _read_accepted_rows(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return get_accepted_rows(read_feed(spark, data_dir, LANDING), feed)


def _silver_before_and_after_deliveries(
    spark: SparkSession, data_dir: str, feed: Feed
) -> tuple[DataFrame, DataFrame]:
    """Return a silver table before and after merging in the accepted records from the landing area."""
    warehouse, accepted_df = run_concurrently(
        spark,
        lambda: create_scratch_warehouse(spark, data_dir, silver=[feed]),
        lambda: pin(_read_accepted_rows(spark, data_dir, feed)),
    )
    before_df = warehouse.read(silver_table(feed))
    with warehouse.release() as release:
        ingest_records(release, feed, accepted_df, REPORTING_TIME_CLEANSING)
    return before_df, warehouse.read(silver_table(feed))


def _silver_after_changes(
    spark: SparkSession, data_dir: str, feed: Feed, change_feed: Feed
) -> DataFrame:
    """Return a silver table after applying its CDC log."""
    warehouse = create_scratch_warehouse(spark, data_dir, silver=[feed])
    with warehouse.release() as release:
        apply_changes(
            release,
            feed,
            read_feed(spark, data_dir, change_feed),
            REPORTING_TIME_CLEANSING,
        )
    return drop_technical_columns(
        warehouse.read(silver_table(feed)).withColumnRenamed(
            CHANGE_ID, "last_change_id"
        )
    )


def _customers_before_and_after_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    before_df = pin(cleansed_layer(spark, data_dir)(CUSTOMERS).drop(SOURCE))
    return before_df, preview_customer_changes(
        before_df, read_feed(spark, data_dir, CUSTOMER_CHANGES)
    )


def upserted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly delivered records into silver and return all customers with the ``action`` taken on each."""
    diff_df = compare_customers(
        *_silver_before_and_after_deliveries(spark, data_dir, CUSTOMERS)
    )
    return diff_df.withColumnRenamed("change_type", "action").drop("changed_columns")


def merged_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver products after merging newly delivered versions, including back-dated ones."""
    _, after_df = _silver_before_and_after_deliveries(spark, data_dir, PRODUCTS)
    return drop_technical_columns(after_df)


def product_key_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each product's old surrogate key to its new one after delivered versions renumber the dimension."""
    silver_before = cleansed_layer(spark, data_dir)

    def silver_after(feed: Feed) -> DataFrame:
        if feed is not PRODUCTS:
            return silver_before(feed)
        return cleanse(
            feed,
            read_feed(spark, data_dir, feed).union(
                _read_accepted_rows(spark, data_dir, feed)
            ),
            REPORTING_TIME,
        )

    return remap_product_keys(
        *parallel_map(spark, dim_products, [silver_before, silver_after])
    )


def customers_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver customers after applying their CDC log, with each row's last change ID."""
    return _silver_after_changes(spark, data_dir, CUSTOMERS, CUSTOMER_CHANGES)


def sales_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver order lines after applying their CDC log, with each row's last change ID."""
    return _silver_after_changes(spark, data_dir, SALES, SALES_CHANGES)


def customer_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers added, removed or changed between the snapshots before and after the CDC log."""
    diff_df = compare_customers(*_customers_before_and_after_changes(spark, data_dir))
    return diff_df.filter(col("change_type") != UNCHANGED).select(
        "cst_id", "change_type", "changed_columns"
    )


def customer_key_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry of durable customer keys, populated before the CDC log is applied and extended after."""
    warehouse = Warehouse.scratch(spark)
    for customers_df in _customers_before_and_after_changes(spark, data_dir):
        with warehouse.release() as release:
            register_customer_keys(release, customers_df)
    return warehouse.read(KEY_REGISTRY)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every version of each customer with its validity period (SCD Type 2)."""
    customers_df = cleansed_layer(spark, data_dir)(CUSTOMERS)
    history_df = build_customer_history(
        customers_df, read_feed(spark, data_dir, CUSTOMER_CHANGES)
    )
    return Warehouse.scratch(spark).publish("silver.crm_cust_history", history_df)


def inferred_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer dimension with inferred members for late-arriving customers, and return those members."""
    silver = cleansed_layer(spark, data_dir)
    dimension_df = with_inferred_customers(dim_customers(silver), silver(SALES))
    inferred_df = (
        Warehouse.scratch(spark)
        .publish(DIM_CUSTOMERS, dimension_df)
        .filter("dwh_inferred")
    )
    sales_columns = alias_columns(
        line_count="dwh_line_count", first_order_date="dwh_first_order_date"
    )
    return inferred_df.select("customer_id", "customer_key", *sales_columns)
