"""Reports on the star schema. A ``wide_df`` argument is the fact table joined to its dimension attributes."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    get,
    grouping_id,
    isnotnull,
    lag,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
    when,
    year,
)

from smeltery.functions.dates import age_on, day_literal, month_start
from smeltery.functions.numbers import total
from smeltery.gold.star import StarSchema
from smeltery.operators.frames import alias_columns
from smeltery.operators.joins import ROWS_PER_TASK, lookup_join


def _totals() -> list[Column]:
    return alias_columns(quantity=total("quantity"), sales_amount=total("sales_amount"))


def _aggregate_by_order(lines_df: DataFrame, *group_keys: str | Column) -> DataFrame:
    """Pre-aggregate ``lines`` and totals per group and order, ahead of aggregations that expand their input."""
    return lines_df.groupBy(*group_keys, "order_number").agg(
        *_totals(), count("*").alias("lines")
    )


def _count_distinct_by(
    lines_df: DataFrame, group_key: str, column: str, alias: str
) -> DataFrame:
    """Count distinct values separately, as a second distinct count in one aggregation makes Spark triple its input."""
    return lines_df.groupBy(group_key).agg(count_distinct(column).alias(alias))


def customer_report(star: StarSchema, today: dt.date) -> DataFrame:
    """Return orders, spend and recency for every customer dimension row, including customers with no orders."""
    counts = alias_columns(order_count=count_distinct("order_number"))
    dates = alias_columns(
        first_order_date=F.min("order_date"), last_order_date=F.max("order_date")
    )
    customer_sales_df = star.fact_sales.groupBy("customer_key").agg(
        *counts, *_totals(), *dates
    )
    age = age_on(col("birth_date"), today).alias("age")
    metric_columns = ["order_count", "product_count", "quantity", "sales_amount"]
    return (
        star.dim_customers.select("customer_key", "customer_id", "country", age)
        .join(customer_sales_df, "customer_key", "left")
        .join(
            _count_distinct_by(
                star.fact_sales, "customer_key", "product_key", "product_count"
            ),
            "customer_key",
            "left",
        )
        .select(
            "customer_key",
            "customer_id",
            "country",
            "age",
            *metric_columns,
            "first_order_date",
            "last_order_date",
        )
        .fillna(0, metric_columns)
        .withColumn("recency_days", datediff(day_literal(today), "last_order_date"))
        .withColumn("avg_order_value", try_divide("sales_amount", "order_count"))
    )


def product_report(star: StarSchema) -> DataFrame:
    """Return order and customer counts, sales and margin at current cost per product dimension row, sold or not."""
    counts = alias_columns(order_count=count_distinct("order_number"))
    # The cost is the same for all lines of a product, so it is applied after aggregation.
    has_amount_and_quantity = isnotnull("sales_amount") & isnotnull("quantity")
    margin_metrics = alias_columns(
        costed_amount=F.sum(when(has_amount_and_quantity, col("sales_amount"))),
        costed_units=F.sum(when(has_amount_and_quantity, col("quantity"))),
        last_order_date=F.max("order_date"),
    )
    product_sales_df = star.fact_sales.groupBy("product_key").agg(
        *counts, *_totals(), *margin_metrics
    )
    metric_columns = [
        "order_count",
        "customer_count",
        "quantity",
        "sales_amount",
        "margin",
    ]
    return (
        star.dim_products.join(product_sales_df, "product_key", "left")
        .join(
            _count_distinct_by(
                star.fact_sales, "product_key", "customer_key", "customer_count"
            ),
            "product_key",
            "left",
        )
        .withColumn("margin", col("costed_amount") - col("costed_units") * col("cost"))
        .withColumn("avg_price", try_divide("sales_amount", "quantity"))
        .select(
            "product_key",
            "product_number",
            "category",
            "cost",
            *metric_columns,
            "avg_price",
            "last_order_date",
        )
        .fillna(0, metric_columns)
    )


def monthly_sales_report(star: StarSchema) -> DataFrame:
    """Return monthly sales with a running total and year-over-year growth. The windows run over one row per month."""
    counts = alias_columns(
        line_count=F.sum("lines"),
        order_count=count_distinct("order_number"),
        customer_count=count_distinct("customer_key"),
    )
    month = month_start("order_date").alias("order_month")
    month_window = Window.orderBy(year("order_month") * 12 + F.month("order_month"))
    return (
        _aggregate_by_order(
            star.fact_sales.dropna(subset="order_date"), month, "customer_key"
        )
        .groupBy("order_month")
        .agg(*counts, *_totals())
        .withColumn("running_sales", F.sum("sales_amount").over(month_window))
        .withColumn(
            "prior_year_sales",
            F.sum("sales_amount").over(month_window.rangeBetween(-12, -12)),
        )
        .withColumn(
            "growth",
            try_divide(
                col("sales_amount") - col("prior_year_sales"), "prior_year_sales"
            ),
        )
    )


def category_rollup(wide_df: DataFrame, line_count: int | None = None) -> DataFrame:
    """Roll up sales by year, category and subcategory (``depth`` 3), with subtotals up to the grand total (0).

    Only an order's first row in each group is counted, so counts are additive and no task holds a set of orders.
    ``line_count`` is an approximate row count that sets the number of partitions. If omitted, the rows are counted.
    """
    levels = ["order_year", "category", "sub_category"]
    line_count = wide_df.count() if line_count is None else line_count
    num_partitions = max(
        wide_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(line_count / ROWS_PER_TASK),
    )
    # Salt the pre-aggregation with the source partition ID, so even a very large order is spread across tasks.
    salted_df = wide_df.withColumns(
        {"order_year": year("order_date"), "_origin": spark_partition_id()}
    )
    partial_totals_df = _aggregate_by_order(
        salted_df.repartition(num_partitions, "order_number", "_origin"),
        *levels,
        "_origin",
    )

    order_window = Window.partitionBy("order_number").orderBy(*levels)
    first_row_flags = {}
    for num_levels in range(len(levels) + 1):
        group_key = struct("order_number", *levels[:num_levels])
        first_row_flags[f"first_at_{num_levels}"] = isnotnull("order_number") & ~lag(
            group_key
        ).over(order_window).eqNullSafe(group_key)
    subcategory_totals_df = (
        partial_totals_df.repartition(num_partitions, "order_number")
        .withColumns(first_row_flags)
        .groupBy(*levels)
        .agg(
            F.sum("lines").alias("lines"),
            *_totals(),
            *(count_if(name).alias(name) for name in first_row_flags),
        )
    )
    counts = alias_columns(
        line_count=F.sum("lines"), order_counts=array(*map(F.sum, first_row_flags))
    )
    depth = (len(levels) - bit_count(grouping_id())).alias("depth")
    return (
        subcategory_totals_df.rollup(*levels)
        .agg(depth, *counts, *_totals())
        .withColumn("order_count", get("order_counts", "depth"))
        .select(
            "depth", *levels, "line_count", "order_count", "quantity", "sales_amount"
        )
    )


def customer_cube(wide_df: DataFrame) -> DataFrame:
    """Cube sales by country, gender and product line. ``rolled_up`` is a bitmask of the dimensions left out."""
    dimensions = ["country", "gender", "product_line"]
    metrics = alias_columns(
        rolled_up=grouping_id().cast("int"),
        line_count=F.sum("lines"),
        customer_count=count_distinct("customer_id"),
        sales_amount=total("amount"),
    )
    # The cube expands its input eightfold, so pre-aggregate the lines per customer.
    customer_sales_df = wide_df.groupBy(*dimensions, "customer_id").agg(
        *alias_columns(lines=count("*"), amount=F.sum("sales_amount"))
    )
    cube_df = customer_sales_df.cube(*dimensions).agg(*metrics)
    return cube_df.select(
        "rolled_up", *dimensions, "line_count", "customer_count", "sales_amount"
    )


def top_products(wide_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` best-selling products per country and year, with their share of that group's sales."""
    group_keys = ["country", "order_year"]
    product_sales_df = (
        wide_df.dropna(subset=["order_date", "product_number"])
        .groupBy("country", year("order_date").alias("order_year"), "product_number")
        .agg(total("sales_amount").alias("sales_amount"))
    )
    # Spark applies the top-N limit within each task before shuffling the groups for ranking.
    rank = row_number().over(
        Window.partitionBy(*group_keys).orderBy(desc("sales_amount"), "product_number")
    )
    top_products_df = product_sales_df.withColumn("sales_rank", rank).filter(
        col("sales_rank") <= top_n
    )
    market_sales_df = product_sales_df.groupBy(*group_keys).agg(
        F.sum("sales_amount").alias("market_sales")
    )
    share = try_divide("sales_amount", "market_sales").alias("sales_share")
    output_columns = [*group_keys, "sales_rank", "product_number", "sales_amount"]
    return lookup_join(top_products_df, market_sales_df, group_keys).select(
        *output_columns, share
    )


def shipping_times(wide_df: DataFrame) -> DataFrame:
    """Summarize days from order to shipping per country and month.

    The percentiles are exact. They are computed from a histogram of days, so no task holds all of a group's lines.
    """
    group_keys = ["country", "order_month"]
    days_to_ship = datediff("shipping_date", "order_date")
    histogram_df = (
        wide_df.filter(days_to_ship >= 0)
        .groupBy(
            "country",
            month_start("order_date").alias("order_month"),
            days_to_ship.alias("days"),
        )
        .agg(
            *alias_columns(
                lines=count("*"), late=count_if(col("shipping_date") > col("due_date"))
            )
        )
        .withColumn(
            "so_far",
            F.sum("lines").over(Window.partitionBy(*group_keys).orderBy("days")),
        )
        .withColumn("in_group", F.sum("lines").over(Window.partitionBy(*group_keys)))
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(
            when(col("so_far") * 100 >= col("in_group") * percent, col("days"))
        )

    metrics = alias_columns(
        line_count=F.sum("lines"),
        avg_days=F.sum(col("days") * col("lines")) / F.sum("lines"),
        median_days=compute_percentile(50),
        p95_days=compute_percentile(95),
        shipped_after_due=F.sum("late"),
    )
    return histogram_df.groupBy(*group_keys).agg(*metrics)
