"""Daily reports on the silver order lines.

Each interval is encoded as a positive delta on its first day and a negative delta after its last,
rather than exploded into a row per day. The windows then run over one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    isnotnull,
    lead,
    least,
    sequence,
    when,
)

from smeltery.functions.numbers import total
from smeltery.operators.frames import alias_columns, explode_rows

DAY = "calendar_date"


def _sum_by_day_with_zero_fill(events_df: DataFrame) -> DataFrame:
    """Sum the other columns by ``DAY``, zero-filling missing dates between the first and the last."""
    metric_columns = [name for name in events_df.columns if name != DAY]
    daily_df = events_df.groupBy(col(DAY).alias("_day")).agg(
        *(total(name).alias(name) for name in metric_columns)
    )
    fill_end_date = coalesce(
        date_sub(lead("_day").over(Window.orderBy("_day")), 1), "_day"
    )
    filled_df = daily_df.withColumn("_until", fill_end_date).withColumn(
        DAY, explode(sequence("_day", "_until"))
    )
    is_event_date = col(DAY) == col("_day")
    return filled_df.select(
        DAY,
        *(
            when(is_event_date, col(name)).otherwise(0).alias(name)
            for name in metric_columns
        ),
    )


def daily_backlog(sales_df: DataFrame) -> DataFrame:
    """Return the count and value of lines ordered but not yet shipped at the end of each day."""
    amount = col("sls_sales")
    order_event = {DAY: col("sls_order_dt"), "lines": 1, "amount": amount}
    ship_event = {DAY: col("sls_ship_dt"), "lines": -1, "amount": -amount}
    events_df = sales_df.filter(col("sls_ship_dt") >= col("sls_order_dt")).select(
        explode_rows(order_event, ship_event)
    )
    date_window = Window.orderBy(DAY)
    backlog_metrics = alias_columns(
        open_lines=F.sum("lines").over(date_window),
        open_sales=F.sum("amount").over(date_window),
    )
    return _sum_by_day_with_zero_fill(events_df).select(DAY, *backlog_metrics)


def rolling_activity(sales_df: DataFrame, window_days: int = 30) -> DataFrame:
    """Return daily sales, with rolling sales and exact distinct buyer counts over the last ``window_days`` days."""
    order_date = col("sls_order_dt")
    buyer_days_df = (
        sales_df.filter(order_date.isNotNull())
        .groupBy("sls_cust_id", order_date)
        .agg(F.sum("sls_sales").alias("amount"))
    )
    # An order date keeps a buyer active until it leaves the window or their next order date supersedes it.
    expiry_date = least(
        date_add(order_date, window_days),
        lead(order_date).over(Window.partitionBy("sls_cust_id").orderBy(order_date)),
    )
    buyer_delta = isnotnull("sls_cust_id").cast("int")
    start_event = {
        DAY: order_date,
        "visits": 1,
        "amount": col("amount"),
        "buyers": buyer_delta,
    }
    end_event = {DAY: col("lapses"), "visits": 0, "amount": 0, "buyers": -buyer_delta}
    date_window = Window.orderBy(DAY)
    return (
        _sum_by_day_with_zero_fill(
            buyer_days_df.withColumn("lapses", expiry_date).select(
                explode_rows(start_event, end_event)
            )
        )
        .withColumn(
            f"sales_{window_days}d",
            F.sum("amount").over(date_window.rowsBetween(1 - window_days, 0)),
        )
        .withColumn(f"customers_{window_days}d", F.sum("buyers").over(date_window))
        .withColumn(
            "last_order_day",
            F.max(when(col("visits") > 0, col(DAY))).over(Window.partitionBy()),
        )
        .filter(col(DAY) <= col("last_order_day"))
        .select(
            DAY,
            col("amount").alias("sales_amount"),
            f"sales_{window_days}d",
            f"customers_{window_days}d",
        )
    )
