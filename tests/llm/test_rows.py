"""Tests for the join helpers shared by the operators."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from smeltery.llm.rows import join_pair_values
from tests.support import LARGE_DATA_SETTINGS, row_multiset, settings


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 1 << 20], ids=["shuffled hubs", "broadcast hubs"]
)
def test_joins_both_pair_values_and_spreads_hot_keys_across_tasks(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("smeltery.llm.rows.PAIRS_PER_PIECE", 10)
    monkeypatch.setattr("smeltery.llm.rows.BROADCAST_BYTES", broadcast_bytes)
    valid_pairs = [
        *((0, i) for i in range(1, 400)),
        *((i, 1) for i in range(2, 50)),
        (7, 8),
        (7, 8),
    ]
    pairs_df = spark.createDataFrame(
        [*valid_pairs, (3, 3), (4, None), (5, 1000)], "node long, other long"
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        joined_df = join_pair_values(
            pairs_df, spark.range(400).selectExpr("id", "string(id) AS text")
        )
        rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert row_multiset(row[:4] for row in rows) == row_multiset(
        (node, other, str(node), str(other)) for node, other in valid_pairs
    )
    assert max(row_multiset(row.task for row in rows if row.node == 0).values()) < 150
