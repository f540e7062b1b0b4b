from __future__ import annotations

from smeltery.operators.frames import pin
from smeltery.operators.screening import split_by_bloom_filter
from tests.support import row_multiset


def test_bloom_filter_prunes_most_rows_without_false_negatives(spark, nothing_fits):
    df = pin(spark.range(20_000).selectExpr("string(nullif(id, 0)) AS key", "id"))
    keys_df = pin(df.filter("id % 50 = 0").select("key"))
    candidates_df, pruned_df = split_by_bloom_filter(df, keys_df)
    assert row_multiset(keys_df) <= row_multiset(candidates_df.select("key"))
    assert row_multiset(candidates_df) + row_multiset(pruned_df) == row_multiset(df)
    assert candidates_df.count() < 2000
