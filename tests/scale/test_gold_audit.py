from __future__ import annotations

import datetime as dt
import re

from smeltery.gold.star import DIMENSIONS, FACT_SALES
from smeltery.plans.audits import gold_audit
from tests.support import row_multiset, settings


def test_dimension_keys_with_underestimated_size_are_not_broadcast(
    spark, warehouse, plans
):
    months = [
        None,
        *(
            dt.date(year, month, 1)
            for year in (1900, *range(2018, 2025), 9999)
            for month in range(1, 13)
        ),
    ]
    key_pairs = [(1, 1), (1, 1), (2, 1), (None, None), (3, 99), (99, 2)]
    schema = "order_month date, customer_key long, product_key long, sales_amount long, quantity int"
    fact_rows = [(month, *pair, 5, 1) for month in months for pair in key_pairs]
    warehouse.publish(
        FACT_SALES,
        spark.createDataFrame([*fact_rows, (dt.date(2017, 6, 1), 4, 99, 5, 1)], schema),
    )
    for dimension in DIMENSIONS:
        dimension_df = spark.range(50_000, numPartitions=1).selectExpr(
            f"id div 5000 AS {dimension.key}"
        )
        warehouse.publish(dimension.table, dimension_df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        audit_df = gold_audit(warehouse.snapshot()).select(
            "order_month", "line_count", "customers", "products"
        )
        audit_df.explain("formatted")
        plan = plans()
        assert "Broadcast" not in plan
        assert not re.search(
            r"\) Exchange\nInput .*_bit#", plan
        ), "single facts are shuffled"
        assert row_multiset(audit_df) == row_multiset(
            [*((month, 6, 3, 2) for month in months), (dt.date(2017, 6, 1), 1, 1, 0)]
        )
