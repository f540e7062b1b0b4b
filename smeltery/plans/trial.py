"""Scratch warehouses for running a job end to end on a folder of source tables, in a new location."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from smeltery.plans.bronze import adopt_bronze
from smeltery.plans.silver import load_silver
from smeltery.silver.rules import REPORTING_TIME
from smeltery.silver.settings import Cleansing
from smeltery.sources.feeds import Feed
from smeltery.sources.warehouse import Warehouse

REPORTING_TIME_CLEANSING = Cleansing(REPORTING_TIME)


def create_scratch_warehouse(
    spark: SparkSession,
    data_dir: str,
    silver: Sequence[Feed] = (),
    in_catalog: bool = False,
) -> Warehouse:
    """Create a warehouse with the six feeds in ``data_dir`` as bronze, and load the requested ``silver`` tables."""
    warehouse = Warehouse.scratch(spark, in_catalog)
    adopt_bronze(warehouse, data_dir)
    if silver:
        load_silver(warehouse, REPORTING_TIME_CLEANSING, feeds=silver)
    return warehouse
