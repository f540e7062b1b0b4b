"""Tests for the physical plan properties that the core jobs rely on to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import spark_partition_id
from smeltery.gold.queries import fact_sales
from smeltery.incremental.merge import find_rows
from smeltery.operators.frames import pin, union_all
from smeltery.operators.joins import fanout_join
from smeltery.plans.trial import create_scratch_warehouse
from smeltery.silver.reading import DATE_COLUMNS, loose_dates
from smeltery.silver.rules import (
    REPORTING_TIME,
    cleanse,
    cleansed_layer,
    cleanse_sales_with_rejects,
)
from smeltery.sources.feeds import CUSTOMERS, SALES, read_feed
from tests.support import LARGE_DATA_SETTINGS, row_multiset, settings

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
HUGE_METHOD_BYTES = 8000


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_sales_cleansing_runs_in_one_jit_compilable_codegen_stage(
    spark, small_dir, plan
):
    sales_df = cleanse_sales_with_rejects(
        read_feed(spark, small_dir, SALES), REPORTING_TIME
    )
    (max_method_size,) = re.findall(
        r"maxMethodCodeSize:(\d+)", plan(sales_df, "codegen")
    )
    assert int(max_method_size) < HUGE_METHOD_BYTES
    assert not re.search("Exchange|Python", plan(sales_df))


@pytest.mark.parametrize("feed", DATE_COLUMNS, ids=lambda feed: feed.name)
def test_loose_dates_codegen_stays_under_jit_limit(spark, small_dir, plan, feed):
    cleansed_df = cleanse(
        feed,
        read_feed(spark, small_dir, feed),
        REPORTING_TIME,
        loose_dates(REPORTING_TIME.date()),
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", plan(cleansed_df, "codegen")
        )
    assert max(map(int, method_sizes)) < HUGE_METHOD_BYTES


def test_customers_are_partially_deduplicated_before_shuffle(spark, small_dir, plan):
    physical_plan = plan(cleansed_layer(spark, small_dir)(CUSTOMERS))
    assert re.search(r"row_number\(\), 1, Partial", physical_plan)
    assert "PushedFilters: [IsNotNull(cst_id)]" in physical_plan


def test_large_dimensions_avoid_broadcast_and_single_partition(spark, small_dir, plan):
    with settings(spark, LARGE_DATA_SETTINGS):
        assert not re.search(
            "Broadcast|SinglePartition|Cartesian|Python",
            plan(fact_sales(spark, small_dir)),
        )


def test_skewed_join_key_is_split_across_tasks(spark, plan):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS filler"
    )
    lookup_df = pin(spark.range(100).selectExpr("id AS key", "id AS value"))
    skew_join_settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "30k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "30k",
    }
    with settings(spark, LARGE_DATA_SETTINGS | skew_join_settings):
        joined_df = fanout_join(skewed_df, ("key", lookup_df))
        assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in plan(joined_df)


def test_large_highly_compressible_lookup_is_not_broadcast(spark, plan):
    lookup_df = union_all(
        [pin(spark.range(2_000_000).selectExpr("7L AS key", "1 AS value"))] * 15
    )
    df = pin(spark.range(10).selectExpr("id AS key"))
    assert re.search(
        r"SortMergeJoin \[key#\d+L, _salt",
        plan(fanout_join(df, ("key", lookup_df)), "simple"),
    )


@pytest.mark.parametrize(
    ("keys", "rows_per_task"),
    [(1, 6000), (1200, 5)],
    ids=["one hot key", "over a thousand"],
)
def test_hot_keys_in_single_partition_lookup_are_split_across_tasks(
    spark, keys, rows_per_task
):
    lookup_df = pin(
        spark.range(60_000, numPartitions=1).selectExpr(f"id % {keys} AS key")
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        joined_df = fanout_join(
            spark.range(keys).toDF("key"),
            ("key", lookup_df),
            rows_per_task=rows_per_task,
        )
        key_partition_counts = row_multiset(
            joined_df.select("key", spark_partition_id())
        )
    assert (
        key_partition_counts.total() == 60_000
        and max(key_partition_counts.values()) < 60_000 / keys
    )


def test_small_batch_prefilters_large_dimension_with_broadcast_semi_join(spark, plan):
    batch_df = pin(
        spark.createDataFrame([(5,), (5,), (-1,), (None,)], "key long").coalesce(1)
    )
    dimension_df = pin(spark.range(50_000).selectExpr("id AS key", "id * 2 AS value"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        joined_df = fanout_join(batch_df, ("key", dimension_df))
        assert "BroadcastHashJoin LeftSemi" in plan(joined_df)
        assert row_multiset(joined_df) == row_multiset(
            [(5, 10), (5, 10), (-1, None), (None, None)]
        )


def test_merge_pushes_down_key_range_filter(spark, warehouse, plan):
    warehouse.publish("gold.a", spark.range(100))
    matched_df = find_rows(warehouse.snapshot(), "gold.a", ["id"], spark.range(90, 95))
    assert "GreaterThanOrEqual(id,90), LessThanOrEqual(id,94)" in plan(matched_df)


def test_catalog_query_scans_one_table_and_pushes_down_filters(spark, small_dir, plan):
    table = create_scratch_warehouse(spark, small_dir, in_catalog=True).catalog.name_of(
        "bronze.crm_cust_info"
    )
    physical_plan = plan(spark.sql(f"SELECT cst_key FROM {table} WHERE cst_id = 7"))
    assert re.findall("ReadSchema: (.*)", physical_plan) == [
        "struct<cst_id:bigint,cst_key:string>"
    ]
    assert "EqualTo(cst_id,7)" in physical_plan
