"""Queries that run a job on a folder of source tables in a scratch warehouse and report what it published."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from smeltery.bronze.deliveries import FILE_KEY
from smeltery.functions.numbers import total
from smeltery.gold.star import CUSTOMER_COLUMNS, FACT_COLUMNS, ORDER_MONTH, STAR_TABLES
from smeltery.operators.frames import (
    alias_columns,
    single_row_df,
    pin,
    explode_rows,
    union_all,
)
from smeltery.plans.audits import delivery_audit, gold_audit, inventory, silver_audit
from smeltery.plans.bronze import bronze_schema, bronze_table, load_bronze_rows
from smeltery.plans.silver import create_silver_tables, load_silver
from smeltery.plans.trial import REPORTING_TIME_CLEANSING, create_scratch_warehouse
from smeltery.session import parallel_map
from smeltery.silver.rules import REPORTING_TIME, cleanse
from smeltery.silver.tables import silver_table
from smeltery.sources.feeds import FEEDS, LANDING, SALES, raw_layer, read_feed
from smeltery.sources.warehouse import Warehouse


def silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all six silver tables atomically and reconcile their row counts with bronze."""
    return silver_audit(
        create_scratch_warehouse(spark, data_dir, silver=FEEDS).snapshot()
    )


def reload_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze, append the same rows, then rebuild it. Return bronze and silver row counts for each phase."""
    warehouse = Warehouse.scratch(spark)
    count_dfs = []
    for phase, append in (("first", False), ("appended", True), ("rebuilt", False)):
        load_bronze_rows(warehouse, raw_layer(spark, data_dir), append=append)
        snapshot = warehouse.snapshot()
        for feed in FEEDS:
            raw_df = snapshot.read(bronze_table(feed))
            combined_df = raw_df.select(lit(True).alias("raw")).union(
                cleanse(feed, raw_df, REPORTING_TIME).select(lit(False))
            )
            counts = alias_columns(
                bronze_rows=count_if("raw"), silver_rows=count_if(~col("raw"))
            )
            count_dfs.append(
                combined_df.agg(
                    *alias_columns(phase=lit(phase), table_name=lit(feed.name)), *counts
                )
            )
    return union_all(count_dfs)
