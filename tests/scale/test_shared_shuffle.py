from __future__ import annotations

import pytest

from smeltery.operators.frames import pin
from smeltery.operators.joins import fanout_join
from tests.support import row_multiset


@pytest.mark.parametrize(
    ("in_rows", "in_lookups", "shuffles"),
    [([1, 1, None], [1, None], 1), ([1] * 9, [1] * 9, 2), ([None] * 200, [], 2)],
    ids=["few_repeats", "repeats_that_multiply", "many_nulls"],
)
def test_lookups_on_same_join_key_share_a_shuffle_unless_skewed(
    spark, plans, shuffles_of, in_rows, in_lookups, shuffles
):
    def make_pinned_df(keys, column):
        return pin(
            spark.createDataFrame(
                list(enumerate(keys)), f"{column} int, key int"
            ).coalesce(2)
        )

    df = make_pinned_df([*range(30), *in_rows], "name")
    born_df = make_pinned_df([*range(20), *in_lookups], "born")
    country_df = make_pinned_df([*range(1, 40, 2), *in_lookups], "country")
    joined_df = fanout_join(
        df, ("key", born_df), ("key", country_df), rows_per_task=100
    )
    plans()
    joined_df.explain("formatted")
    assert shuffles_of("name") == shuffles
    expected_df = df.join(born_df, "key", "left").join(country_df, "key", "left")
    assert row_multiset(joined_df.select(*expected_df.columns)) == row_multiset(
        expected_df
    )
