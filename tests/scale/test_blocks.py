from __future__ import annotations

from random import Random

from smeltery.operators.blocks import block_join
from smeltery.operators.frames import pin
from tests.support import row_multiset


def test_block_join_matches_left_join_with_more_than_64_blocks(spark, nothing_fits):
    rng = Random(7)

    def sample_key() -> int | None:
        return rng.choice([0, None, rng.randrange(30), rng.randrange(30)])

    rows = [(sample_key(), unit, sample_key(), sample_key()) for unit in range(1400)]
    rows = pin(
        spark.createDataFrame(rows + rows[:50], "day int, unit int, a int, b int")
    )
    lookup_rows = [(None, 0), *((value % 20, value) for value in range(25))]
    lookup_a_df, lookup_b_df = (
        pin(spark.createDataFrame(lookup_rows, f"{name} int, of_{name} int"))
        for name in "ab"
    )
    expected_df = rows.join(lookup_a_df, "a", "left").join(lookup_b_df, "b", "left")
    joined_df = block_join(
        rows,
        ("a", lookup_a_df),
        ("b", lookup_b_df),
        day="day",
        unit="unit",
        rows_per_task=20,
    )
    assert row_multiset(joined_df.select(*expected_df.columns)) == row_multiset(
        expected_df
    )
