from __future__ import annotations

import re

from smeltery.gold.star import get_duplicate_customer_ids
from smeltery.reports.queries import category_rollup
from tests.support import assert_tables_equal, row_multiset, run_reference_query


def test_orders_are_counted_before_rollup_expands_rows(
    spark, awkward_dir, nothing_fits, plans
):
    totals_df = category_rollup(spark, awkward_dir)
    totals_df.explain("formatted")
    (expand_input,) = re.findall(r"\) Expand\nInput .*", plans())
    assert "order_number" not in expand_input
    assert_tables_equal(totals_df, run_reference_query("category_rollup", awkward_dir))


def test_only_duplicate_customer_ids_are_selected_for_join(spark):
    customers_df = spark.createDataFrame(
        [(1,), (2,), (2,), (3,), (3,), (3,)], "customer_id long"
    )
    assert row_multiset(get_duplicate_customer_ids(customers_df)) == {(2,): 2, (3,): 3}
