from __future__ import annotations

import re

from smeltery.models import recommendations
from smeltery.models.recommendations import recommend
from tests.support import row_multiset


def test_ranking_sort_does_not_shuffle_product_numbers(spark, plans):
    sales_df = spark.createDataFrame(
        [(1, "A"), (1, "B"), (2, "A"), (3, "C")], "sls_cust_id long, sls_prd_key string"
    )
    recs_df = recommend(sales_df, sales_df.selectExpr("sls_prd_key AS product_number"))
    (shuffled_columns,) = re.findall(
        r"\) Exchange\nInput (.*)\nArguments: rangepartitioning\(taste", plans()
    )
    assert "product_number" not in shuffled_columns
    expected = [(1, "C"), (2, "B"), (2, "C"), (3, "A"), (3, "B")]
    assert row_multiset(
        recs_df.select("customer_id", "product_number")
    ) == row_multiset(expected)


def test_per_purchase_join_is_limited_to_heavy_buyers(spark, nothing_fits, monkeypatch):
    joined_customer_ids = set()
    original_best_unbought = recommendations._best_unbought

    def best_unbought_spy(profiles_df, rankings_df, purchases_df, *sizes):
        joined_customer_ids.update(
            purchase.customer_id for purchase in purchases_df.collect()
        )
        return original_best_unbought(profiles_df, rankings_df, purchases_df, *sizes)

    monkeypatch.setattr(recommendations, "_best_unbought", best_unbought_spy)
    baskets = {1: "AAB", 2: "A", 3: "CDE", 4: "ABCDEF", 5: "G", 6: "ABCDEFG", None: "B"}
    lines = [
        (customer, product)
        for customer, basket in baskets.items()
        for product in basket
    ]
    sales_df = spark.createDataFrame(
        lines, "sls_cust_id long, sls_prd_key string"
    ).coalesce(1)
    products_df = sales_df.selectExpr("sls_prd_key AS product_number")
    recs = recommend(sales_df, products_df, length=2, page=4).collect()
    assert joined_customer_ids == {3, 4, 6}
    assert sorted(rec.customer_id for rec in recs) == [1, 1, 2, 2, 3, 3, 4, 5, 5]
    assert not any(rec.product_number in baskets[rec.customer_id] for rec in recs)
    assert row_multiset(recs) == row_multiset(
        recommend(sales_df, products_df, length=2, page=1)
    )
