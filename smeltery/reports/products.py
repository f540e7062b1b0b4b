"""Product sales and market basket reports built from the silver order lines."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, size, when

from smeltery.operators.baskets import frequent_pairs, frequent_itemsets
from smeltery.operators.frames import alias_columns, pin
from smeltery.operators.joins import lookup_join
from smeltery.operators.ordering import with_window_columns, range_partition_and_sort
from smeltery.session import run_concurrently


def abc_classes(
    sales_df: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by descending sales and assign class A, B or C by the cumulative share of those ranked higher."""
    products_df = (
        sales_df.dropna(subset="sls_prd_key")
        .groupBy(col("sls_prd_key").alias("product_number"))
        .agg(F.sum("sls_sales").alias("sales_amount"))
        .filter(col("sales_amount") > 0)
    )
    sorted_df = range_partition_and_sort(
        products_df, [desc("sales_amount"), asc("product_number")]
    )
    ranked_df = with_window_columns(
        sorted_df,
        [],
        running={"sales_rank": lit(1), "cumulative_sales": col("sales_amount")},
    )
    total_sales = sorted_df.agg(F.sum("sales_amount").cast("decimal(20)")).scalar()
    preceding_sales_x100 = (col("cumulative_sales") - col("sales_amount")).cast(
        "decimal(20)"
    ) * 100
    abc_class = (
        when(preceding_sales_x100 < total_sales * a_percent, "A")
        .when(preceding_sales_x100 < total_sales * b_percent, "B")
        .otherwise("C")
    )
    return ranked_df.select(
        *products_df.columns,
        "sales_rank",
        "cumulative_sales",
        abc_class.alias("abc_class"),
    )


def _order_baskets(sales_df: DataFrame) -> DataFrame:
    return pin(
        sales_df.select(*alias_columns(basket="sls_order_nm", item="sls_prd_key"))
        .dropna()
        .distinct()
    )


def _count_orders(baskets_df: DataFrame) -> int:
    return baskets_df.select("basket").distinct().count()


def product_pairs(sales_df: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    baskets_df = _order_baskets(sales_df)
    pairs_df, total_orders = run_concurrently(
        baskets_df.sparkSession,
        lambda: frequent_pairs(baskets_df, min_orders),
        lambda: _count_orders(baskets_df),
    )
    pairs_df = pairs_df.toDF("product_a", "product_b", "pair_orders")
    item_counts_df = baskets_df.groupBy("item").count()
    for side in ("a", "b"):
        pairs_df = lookup_join(
            pairs_df,
            item_counts_df.toDF(f"product_{side}", f"orders_{side}"),
            [f"product_{side}"],
        )
    lift_denominator = col("orders_a").cast("double") * col("orders_b")
    return pairs_df.withColumn(
        "lift", col("pair_orders") * float(total_orders) / lift_denominator
    )


def product_bundles(
    sales_df: DataFrame, min_orders: int = 10, min_share: Fraction = Fraction(1, 10_000)
) -> DataFrame:
    """Return itemsets of two or more products in at least ``min_orders`` orders and ``min_share`` of all orders."""
    baskets_df = _order_baskets(sales_df)
    itemsets_df = frequent_itemsets(
        baskets_df, max(min_orders, math.ceil(_count_orders(baskets_df) * min_share))
    )
    return itemsets_df.select(
        *alias_columns(products="items", set_size=size("items"), order_count="support")
    )
