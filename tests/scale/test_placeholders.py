from __future__ import annotations

from smeltery.incremental.keys import with_inferred_customers
from smeltery.operators.frames import pin
from tests.support import row_multiset


def test_inferring_customers_does_not_broadcast_customer_ids(spark, plans):
    customers_df = pin(
        spark.range(1000).selectExpr(
            "id + 1 AS customer_key", "id div 2 AS customer_id"
        )
    )
    sales_df = spark.createDataFrame(
        [(7,), (900,), (900,), (None,)], "sls_cust_id long"
    )
    result_df = with_inferred_customers(
        customers_df, sales_df.selectExpr("*", "DATE '2024-01-15' AS sls_order_dt")
    )
    assert "Broadcast" not in plans()
    inferred_df = result_df.filter("dwh_inferred").select(
        "customer_id", "customer_key", "dwh_line_count"
    )
    assert row_multiset(inferred_df) == row_multiset([(900, 1001, 2)])
