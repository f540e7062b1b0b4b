from __future__ import annotations

import pyarrow.parquet as pq

from smeltery.incremental.merge import merge_rows
from tests.support import settings


def test_single_row_merge_rewrites_a_bounded_number_of_rows(spark, warehouse):
    original_files = warehouse.publish(
        "silver.a", spark.range(2_200_000, numPartitions=1)
    ).inputFiles()
    with warehouse.release() as release:
        merge_rows(
            release,
            "silver.a",
            ["id"],
            spark.range(7, 8),
            lambda existing_df: existing_df.selectExpr("-id AS id"),
        )
    merged_df = warehouse.read("silver.a")
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in set(merged_df.inputFiles()) - set(original_files)
        )
        == 2**20
    )
    assert merged_df.selectExpr("count(*)", "sum(id)").first() == (
        2_200_000,
        sum(range(2_200_000)) - 14,
    )


def test_publish_respects_session_max_records_per_file(spark, warehouse):
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "10"}):
        assert (
            len(
                warehouse.publish(
                    "silver.a", spark.range(30, numPartitions=1)
                ).inputFiles()
            )
            == 3
        )
