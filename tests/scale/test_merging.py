from __future__ import annotations

import pytest

from smeltery.incremental import merge
from smeltery.operators.frames import pin
from smeltery.operators.joins import lookup_join
from tests.support import row_multiset


@pytest.mark.parametrize(
    ("how", "chosen"), [("left_semi", "id % 50 = 0"), ("left_anti", "id % 50 != 0")]
)
def test_unchanged_rows_are_pruned_before_join(
    spark, nothing_fits, monkeypatch, how, chosen
):
    def assert_pruned_and_join(candidates_df, *args):
        assert candidates_df.count() < 2000
        return lookup_join(candidates_df, *args)

    monkeypatch.setattr(merge, "lookup_join", assert_pruned_and_join)
    df = pin(
        spark.range(20_000).selectExpr(
            "string(nullif(id % 10000, 0)) AS a", "id % 10 AS b", "id"
        )
    )
    changed_df = pin(df.filter("id % 50 = 0"))
    assert row_multiset(
        merge.filter_by_keys(df, ["a", "b"], changed_df, how)
    ) == row_multiset(df.filter(chosen))
