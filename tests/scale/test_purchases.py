from __future__ import annotations

import pyarrow.parquet as pq

from smeltery.models import recommendations
from smeltery.operators.frames import pin


def test_materialized_purchases_use_zstd_compression(spark, monkeypatch):
    codecs = set()

    def pin_spy(df, **options):
        pinned_df = pin(df, **options)
        if "customer_id" in df.columns and {"product", "product_number"} & {
            *df.columns
        }:
            footers = map(pq.read_metadata, pinned_df.inputFiles())
            codecs.update(
                footer.row_group(0).column(0).compression
                for footer in footers
                if footer.num_rows
            )
        return pinned_df

    monkeypatch.setattr(recommendations, "pin", pin_spy)
    sales_df = spark.createDataFrame(
        [(1, "A"), (1, "B"), (2, "A")], "sls_cust_id long, sls_prd_key string"
    )
    (recommendation,) = recommendations.recommend(
        sales_df, sales_df.selectExpr("sls_prd_key AS product_number")
    ).collect()
    assert (recommendation.customer_id, recommendation.product_number) == (2, "B")
    assert codecs == {"ZSTD"}
