"""Tests comparing each operator with a brute-force reference, using skewed data and large-data query plans."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations, combinations_with_replacement, groupby, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, desc_nulls_first, least, lit, zeroifnull

from smeltery.operators.baskets import frequent_pairs, frequent_itemsets
from smeltery.operators.components import connected_components
from smeltery.operators.frames import pin
from smeltery.operators.joins import fanout_join, lookup_join
from smeltery.operators.ordering import (
    RANGE,
    ascending,
    with_window_columns,
    range_partition_and_sort,
    with_sequential_key,
)
from smeltery.operators.similarity import find_similar_pairs
from smeltery.operators.versions import (
    as_of_join,
    with_version_end_dates,
    first_per_key,
)
from tests.support import LARGE_DATA_SETTINGS, row_multiset, settings


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def random() -> Random:
    return Random(7)


@pytest.fixture
def stored(spark):
    return lambda rows, schema: pin(spark.createDataFrame(rows, schema))


def generate_skewed_key(random: Random) -> int | None:
    return random.choice([0, 0, 0, None, random.randrange(20), random.randrange(20)])


def day(offset: int | None) -> dt.date | None:
    return None if offset is None else dt.date(2024, 1, 1) + dt.timedelta(offset)


def nulls_last(row: tuple) -> list:
    return [(value is None, value or 0) for value in row]


def test_sequential_keys_follow_sort_order_without_gaps(stored, random):
    rows = [
        (generate_skewed_key(random), random.choice([1, 2, None])) for _ in range(500)
    ]
    keyed_df = with_sequential_key(
        stored(rows, "a int, b int"), ascending("a", "b"), "key", after=10
    )
    assert row_multiset(keyed_df) == row_multiset(
        (key, *row) for key, row in enumerate(sorted(rows, key=nulls_last), start=11)
    )


def test_duplicate_rows_are_spread_across_range_partitions(spark):
    duplicates_df = spark.range(4000, numPartitions=8).select(
        least("id", lit(0)).alias("value")
    )
    partition_sizes = dict(
        range_partition_and_sort(duplicates_df, ascending("value"))
        .groupBy(RANGE)
        .count()
        .collect()
    )
    assert max(partition_sizes.values()) <= 1500


@pytest.mark.parametrize("row_count", [None, 400], ids=["any size", "known to be few"])
def test_running_sum_lag_and_lead_span_range_partitions(stored, random, row_count):
    rows = [
        (generate_skewed_key(random), position, random.choice([1, 5, None]))
        for position in range(400)
    ]
    expected = []
    for _, group_rows in groupby(sorted(rows, key=nulls_last), key=lambda row: row[0]):
        group_rows = list(group_rows)
        values = [None, *(value for _, _, value in group_rows), None]
        for index, row in enumerate(group_rows):
            expected.append(
                (
                    *row,
                    sum(filter(None, values[: index + 2])),
                    values[index],
                    values[index + 2],
                )
            )

    partitioned_df = range_partition_and_sort(
        stored(rows, "key int, place int, value int"), ascending("key", "place")
    )
    value = col("value")
    lag_lead_kwargs = {"previous": {"before": value}, "following": {"after": value}}
    windowed_df = with_window_columns(
        partitioned_df,
        ["key"],
        running={"sum": zeroifnull(value)},
        **lag_lead_kwargs,
        row_count=row_count,
    )
    assert row_multiset(
        windowed_df.select("key", "place", "value", "sum", "before", "after")
    ) == row_multiset(expected)


@pytest.mark.parametrize("rows_per_task", [1, 7, 1000])
def test_fanout_join_matches_left_join_regardless_of_salting(
    stored, random, rows_per_task
):
    left_rows = [(generate_skewed_key(random), i % 50) for i in range(80)] + [(99, 0)]
    right_rows = [(generate_skewed_key(random), i % 3) for i in range(60)]
    expected = [
        (key, left_value, right_value)
        for key, left_value in left_rows
        for right_value in [
            value
            for right_key, value in right_rows
            if right_key == key and key is not None
        ]
        or [None]
    ]
    df = stored(left_rows, "key int, ours int")
    lookup_df = stored(right_rows, "key int, theirs int")
    assert row_multiset(
        fanout_join(df, ("key", lookup_df), rows_per_task=rows_per_task)
    ) == row_multiset(expected)


def test_lookup_join_is_null_safe(stored):
    df = stored([(None,), (1,), (2,)], "key int")
    lookup_df = stored([(None, "none"), (1, "one")], "key int, name string")
    assert row_multiset(lookup_join(df, lookup_df, ["key"], "left")) == row_multiset(
        [(None, "none"), (1, "one"), (2, None)]
    )


def test_first_per_key_keeps_one_row_on_ties(stored):
    df = stored([(1, 5), (1, 5), (1, 3), (None, 2), (None, None)], "key int, value int")
    assert row_multiset(
        first_per_key(df, ["key"], [desc_nulls_first("value")])
    ) == row_multiset([(1, 5), (None, None)])


def test_version_end_date_is_day_before_next_start(stored, random):
    rows = [
        (
            generate_skewed_key(random),
            random.choice([1, 2, 9, 30, None]),
            random.randrange(4),
        )
        for _ in range(300)
    ]
    expected = []
    for _, versions in groupby(sorted(rows, key=nulls_last), key=lambda row: row[0]):
        for (key, start, tiebreaker), (_, next_start, _) in pairwise(
            [*versions, (None, None, None)]
        ):
            expected.append(
                (key, day(start), tiebreaker, day(next_start and next_start - 1))
            )
    versions = stored(
        [(key, day(start), tiebreaker) for key, start, tiebreaker in rows],
        "key int, start date, tie int",
    )
    assert row_multiset(
        with_version_end_dates(versions, ["key"], "start", ascending("tie"), "end")
    ) == row_multiset(expected)


def test_as_of_join_finds_effective_version_in_long_history(stored, random):
    versions = {
        (generate_skewed_key(random), random.randrange(20, 900)) for _ in range(500)
    }
    rows = [
        (generate_skewed_key(random), random.randrange(1000)) for _ in range(300)
    ] + list(versions)

    def find_latest_start(key: int | None, as_of: int) -> int | None:
        starts = (
            start
            for version_key, start in versions
            if key is not None and version_key == key and start <= as_of
        )
        return max(starts, default=None)

    joined_df = as_of_join(
        stored(
            [(key, day(as_of)) for key, as_of in [*rows, (0, None)]],
            "key int, today date",
        ),
        stored(
            [(key, day(start)) for key, start in [*versions, (0, None)]],
            "key int, start date",
        ),
        "key",
        day="today",
        start="start",
    )
    assert row_multiset(joined_df) == row_multiset(
        [
            (0, None, None),
            *(
                (key, day(as_of), day(find_latest_start(key, as_of)))
                for key, as_of in rows
            ),
        ]
    )


def test_connected_components_handles_long_chains_and_high_degree_nodes(stored, random):
    chain = random.sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *((200, leaf) for leaf in range(100, 180)),
        (300, 301),
        (301, 300),
        (400, 400),
    ]
    expected = [
        *((node, 0) for node in range(1, 60)),
        *((node, 100) for node in [*range(101, 180), 200]),
        (301, 300),
    ]
    assert row_multiset(
        connected_components(stored(edges, "a long, b long"))
    ) == row_multiset(expected)


def edit_distance(source: str, target: str) -> int:
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        current_row = [i]
        for j, target_char in enumerate(target):
            current_row.append(
                min(
                    current_row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (source_char != target_char),
                )
            )
        previous_row = current_row
    return previous_row[-1]


@pytest.mark.parametrize("crowded_from", [1, 1000])
def test_find_similar_pairs_returns_all_pairs_within_two_edits(
    stored, random, crowded_from
):
    def apply_random_edits(text: str) -> str:
        for _ in range(random.randrange(3)):
            position = random.randrange(len(text) + 1)
            text = (
                text[:position]
                + random.choice(["", "a", "ë", "\U0001f6b2"])
                + text[position + random.randrange(2) :]
            )
        return text

    names = ["", "al", "a b c", "ann lee", "annabel leigh", "maximiliane van der heide"]
    rows = sorted(
        {
            (random.randrange(2), apply_random_edits(random.choice(names)))
            for _ in range(600)
        }
    )
    expected = [
        (left_block, left_text, right_text, distance)
        for (left_block, left_text), (
            right_block,
            right_text,
        ) in combinations_with_replacement(rows, 2)
        if left_block == right_block
        and (distance := edit_distance(left_text, right_text)) <= 2
    ]
    assert row_multiset(
        find_similar_pairs(
            stored(rows, "block int, text string"), "block", "text", crowded_from
        )
    ) == row_multiset(expected)


@pytest.fixture
def baskets(random) -> list[list[int]]:
    """Generate many small baskets and a few that contain most of the items."""
    sizes = [*(random.randint(1, 4) for _ in range(40)), 8, 9, 11, 12]
    return [sorted(random.sample(range(12), size)) for size in sizes]


def create_basket_items_df(stored, baskets):
    return stored(
        [
            (basket_id, item)
            for basket_id, items in enumerate(baskets)
            for item in items
        ],
        "basket int, item int",
    )


@pytest.mark.parametrize(
    ("min_support", "block_items"), [(1, 3), (3, 3), (5, 4), (3, 100)]
)
def test_frequent_pairs_are_exact(stored, baskets, min_support, block_items):
    support_counts = Counter(
        pair for items in baskets for pair in combinations(items, 2)
    )
    expected = [
        (*pair, support)
        for pair, support in support_counts.items()
        if support >= min_support
    ]
    assert row_multiset(
        frequent_pairs(
            create_basket_items_df(stored, baskets), min_support, block_items
        )
    ) == row_multiset(expected)


def test_frequent_itemsets_are_exact(stored, baskets):
    support_counts = Counter(
        itemset
        for items in baskets
        for size in range(2, 13)
        for itemset in combinations(items, size)
    )
    expected = [
        (itemset, support)
        for itemset, support in support_counts.items()
        if support >= 4
    ]
    assert max(len(itemset) for itemset, _ in expected) >= 4
    assert row_multiset(
        frequent_itemsets(create_basket_items_df(stored, baskets), 4, block_items=5)
    ) == row_multiset(expected)
