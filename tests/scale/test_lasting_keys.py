from __future__ import annotations

import pytest

from smeltery.gold.star import Dimension
from smeltery.incremental.keys import refresh_preserving_keys
from tests.support import row_multiset


@pytest.mark.parametrize(
    ("rows_per_task", "shuffles"),
    [(1000, 1), (1, 3)],
    ids=["even keys", "flooded keys"],
)
def test_refresh_preserves_surrogate_keys_with_few_shuffles(
    spark, warehouse, shuffles_of, rows_per_task, shuffles
):
    rows = [
        (1, "b"),
        (1, "a"),
        (1, "b"),
        (2, "c"),
        (None, None),
        (4, "back"),
        (5, "new"),
    ]
    rows = spark.createDataFrame(rows, "id long, label string")
    dimension = Dimension(
        "things", (), lambda silver: rows, ("id", "label"), "key", "id", "sold_id"
    )
    existing_keys = [(1, 1), (2, 1), (3, 2), (4, 2), (5, 3), (6, None)]
    with warehouse.release() as release:
        release.replace(
            dimension.table, spark.createDataFrame(existing_keys, "key long, id long")
        )
        release.replace(
            dimension.retired_table,
            spark.createDataFrame([(4, 7)], "id long, key long"),
        )
        assert row_multiset(
            refresh_preserving_keys(release, dimension, rows_per_task)
        ) == row_multiset([(1,), (2,), (3,), (4,), (5,)])

    # Assigning surrogate keys to the new rows takes one extra shuffle.
    assert shuffles_of("label") == shuffles + 1
    matched_rows = [
        (1, 1, "a"),
        (2, 1, "b"),
        (3, 2, "c"),
        (6, None, None),
        (7, 4, "back"),
    ]
    assert row_multiset(warehouse.read(dimension.table)) == row_multiset(
        [*matched_rows, (8, 1, "b"), (9, 5, "new")]
    )
    assert row_multiset(warehouse.read(dimension.retired_table)) == row_multiset(
        [(2, 4), (3, 5)]
    )
