"""Streaming queries, each run in a scratch warehouse until it has processed a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.numbers import total
from smeltery.gold.star import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    ORDER_MONTH,
    dim_customers,
    dim_products,
)
from smeltery.operators.frames import union_all
from smeltery.plans.audits import row_metrics
from smeltery.plans.bronze import LANDING_QUARANTINE, bronze_table
from smeltery.plans.trial import REPORTING_TIME_CLEANSING, create_scratch_warehouse
from smeltery.session import run_concurrently
from smeltery.silver.rules import drop_technical_columns, cleansed_layer
from smeltery.silver.tables import silver_table
from smeltery.sources.feeds import (
    CUSTOMERS,
    DEMOGRAPHICS,
    FEEDS,
    LOCATIONS,
    SALES,
    Feed,
)
from smeltery.sources.warehouse import Snapshot, Warehouse
