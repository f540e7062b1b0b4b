"""Point-in-time sales costing. The sales fact itself always references the current product version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last

from smeltery.operators.frames import alias_columns
from smeltery.operators.versions import as_of_join, first_per_key


def compute_sales_margins(sales_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Join each silver order line to the product version valid on its order date and compute its margin.

    Validity intervals are contiguous. After dropping versions with empty intervals, the most recently
    started version is therefore the valid one, even if the product number occurs in several categories.
    """
    has_valid_interval = col("prd_end_dt").isNull() | (
        col("prd_end_dt") >= col("prd_start_dt")
    )
    versions_df = products_df.filter(has_valid_interval).select(
        *alias_columns(
            product_number="prd_key",
            product_id="prd_id",
            version_start="prd_start_dt",
            unit_cost="prd_cost",
        )
    )
    tiebreak_order = [desc_nulls_last("product_id"), desc("unit_cost")]
    versions_df = first_per_key(
        versions_df, ["product_number", "version_start"], tiebreak_order
    )
    order_lines_df = sales_df.select(
        *alias_columns(
            order_number="sls_order_nm",
            product_number="sls_prd_key",
            order_date="sls_order_dt",
            quantity="sls_quantity",
            sales_amount="sls_sales",
        )
    )
    costed_df = as_of_join(
        order_lines_df,
        versions_df,
        "product_number",
        day="order_date",
        start="version_start",
    )
    return costed_df.withColumn(
        "margin",
        col("sales_amount") - col("quantity").cast("bigint") * col("unit_cost"),
    )
