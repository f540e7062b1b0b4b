"""Buyer reports built from the silver order lines, including buyers with no CRM record."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    lit,
    when,
)

from smeltery.functions.dates import day_literal, month_start, calendar_months_between
from smeltery.functions.numbers import total
from smeltery.operators.frames import alias_columns, pin, explode_rows
from smeltery.operators.ordering import (
    ascending,
    with_window_columns,
    range_partition_and_sort,
)

_MAX_SCORE = 5


def dated_purchases(sales_df: DataFrame) -> DataFrame:
    """Return the order lines with a non-null customer ID and order date."""
    return sales_df.dropna(subset=["sls_cust_id", "sls_order_dt"])


def cohort_retention(sales_df: DataFrame) -> DataFrame:
    """Compute monthly retention by first-purchase cohort. The windows run over monthly aggregates."""
    month = month_start("sls_order_dt").alias("month")
    months_since = calendar_months_between(col("month"), col("cohort_month")).alias(
        "months_since"
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    retention_metrics = alias_columns(
        cohort_size=cohort_size, retention=col("active_customers") / cohort_size
    )
    return (
        dated_purchases(sales_df)
        .groupBy("sls_cust_id", month)
        .agg(F.sum("sls_sales").alias("amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("sls_cust_id"))
        )
        .groupBy("cohort_month", months_since)
        .agg(*alias_columns(active_customers=count("*"), sales_amount=total("amount")))
        .select(
            "cohort_month",
            "months_since",
            "active_customers",
            *retention_metrics,
            "sales_amount",
        )
    )


def buyer_profiles(sales_df: DataFrame, today: dt.date) -> DataFrame:
    """Return the days since the last order, order count and total spend for each buyer."""
    metrics = alias_columns(
        recency_days=datediff(day_literal(today), F.max("sls_order_dt")),
        order_count=count_distinct("sls_order_nm"),
        sales_amount=total("sls_sales"),
    )
    return (
        dated_purchases(sales_df)
        .groupBy(col("sls_cust_id").alias("customer_id"))
        .agg(*metrics)
    )


def rfm_scores(sales_df: DataFrame, today: dt.date) -> DataFrame:
    """Add RFM scores from 1 to 5 to ``buyer_profiles``, based on the share of buyers who rank strictly lower.

    A cumulative count over the distinct values gives the lower threshold of each score. Only those
    few thresholds are collected to the driver.
    """
    buyers_df = pin(buyer_profiles(sales_df, today))
    measures = {
        "r_score": -col("recency_days"),
        "f_score": col("order_count"),
        "m_score": col("sales_amount"),
    }
    values_df = buyers_df.select(
        explode_rows(
            *({"measure": name, "merit": value} for name, value in measures.items())
        )
    )
    histogram_df = range_partition_and_sort(
        values_df.groupBy("measure", "merit").count(), ascending("measure", "merit")
    )
    cumulative_df = with_window_columns(
        histogram_df, ["measure"], running={"so_far": col("count")}
    )
    score_expr = expr(
        f"1 + {_MAX_SCORE} * (so_far - count) div {max(buyers_df.count(), 1)}"
    )
    thresholds = (
        cumulative_df.groupBy("measure", score_expr).agg(F.min("merit")).collect()
    )

    def build_score_column(name: str) -> Column:
        eligible_scores = [
            when(measures[name] >= threshold, score)
            for measure, score, threshold in thresholds
            if measure == name
        ]
        return array_max(array(lit(1), *eligible_scores))

    return buyers_df.withColumns({name: build_score_column(name) for name in measures})
