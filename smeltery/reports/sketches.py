"""Approximate aggregations over the silver order lines, using bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    substring,
    year,
)

from smeltery.functions.dates import month_start
from smeltery.functions.numbers import total
from smeltery.operators.frames import alias_columns
from smeltery.reports.buyers import dated_purchases

# 2**14 registers give a standard error of 0.8%, in 8 KB per month.
_SKETCH_BITS = 14

# A percentile's rank error is at most the order count divided by this value.
_RANK_ACCURACY = 5000

# The error in a frequent key's count is at most 3.5 times the row count divided by the number of counters.
_COUNTERS_PER_HEAVY_HITTER = 40


def monthly_buyer_sketches(sales_df: DataFrame) -> DataFrame:
    """Return each month's line count and HyperLogLog sketch of buyers. Sketches can be merged across any months."""
    metrics = alias_columns(
        line_count=count("*"), buyers=hll_sketch_agg("sls_cust_id", _SKETCH_BITS)
    )
    return (
        dated_purchases(sales_df)
        .groupBy(month_start("sls_order_dt").alias("order_month"))
        .agg(*metrics)
    )


def buyers_per_period(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month, per year and overall, using only ``monthly_buyer_sketches``."""
    month_str = col("order_month").cast("string")
    periods = array(substring(month_str, 1, 7), substring(month_str, 1, 4), lit("all"))
    metrics = alias_columns(
        line_count=F.sum("line_count"),
        approx_customers=hll_sketch_estimate(hll_union_agg("buyers")),
    )
    return (
        sketches_df.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(*metrics)
    )


def order_value_quantiles(
    sales_df: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of order value for each year. An order belongs to the year of its earliest line."""
    order_metrics = alias_columns(
        order_year=year(F.min("sls_order_dt")), value=total("sls_sales")
    )
    orders_df = (
        sales_df.dropna(subset="sls_order_nm")
        .groupBy("sls_order_nm")
        .agg(*order_metrics)
        .dropna(subset="order_year")
    )
    quantiles = percentile_approx(
        "value", [percent / 100 for percent in percentiles], _RANK_ACCURACY
    )
    percentile = lit(list(percentiles))[col("place")].alias("percentile")
    return (
        orders_df.groupBy("order_year")
        .agg(*alias_columns(order_count=count("*"), values=quantiles))
        .select("*", posexplode("values").alias("place", "order_value"))
        .select("order_year", percentile, "order_count", "order_value")
    )


def heavy_keys(sales_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find customers and products with at least ``min_share`` of the order lines. Keys just below may be included.

    A single pass keeps a fixed number of counters (Misra and Gries, 1982), so the many infrequent keys are
    never shuffled. The error in each count is less than 5% of the threshold.
    """
    top_k = math.ceil(2 / min_share)
    sketches = {
        dimension: expr(
            f"approx_top_k({column}, {top_k}, {_COUNTERS_PER_HEAVY_HITTER * top_k})"
        )
        for dimension, column in {
            "customer": "sls_cust_id",
            "product": "sls_prd_key",
        }.items()
    }
    string_keyed_sketches = [
        col(name).cast("array<struct<key_value string, approx_lines bigint>>")
        for name in sketches
    ]
    return (
        sales_df.agg(*alias_columns(lines=count("*"), **sketches))
        .select("lines", *string_keyed_sketches)
        .unpivot("lines", list(sketches), "dimension", "leaders")
        .select("lines", "dimension", inline("leaders"))
        .filter(
            isnotnull("key_value")
            & (col("approx_lines") >= 0.95 * min_share * col("lines"))
        )
        .drop("lines")
    )
