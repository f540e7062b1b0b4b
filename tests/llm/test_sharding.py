"""Tests for histogram sort sharding: shard balance, row order and the query plan."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col

from smeltery.llm.queries import shard_layout
from smeltery.llm.sharding import find_splitters, shard_documents, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df, prose
from tests.support import row_multiset


def test_splitters_are_optimal_with_zero_tolerance(spark):
    rng = Random(0)
    keys = sorted(
        {
            -(2**63),
            2**63 - 1,
            *range(-200, 200),
            *(rng.getrandbits(bits) for bits in range(63)),
        }
    )
    sizes = [rng.choice([1, 7, 300]) for _ in keys]
    prefix_sums = list(accumulate(sizes, initial=0))
    splitters = find_splitters(
        spark.createDataFrame(zip(keys, sizes), "key long, size long").coalesce(2), 7, 0
    )
    optimal_indices = [
        min(
            range(len(keys)),
            key=lambda i: abs(prefix_sums[i] - prefix_sums[-1] * shard / 7),
        )
        for shard in range(7)
    ]
    assert splitters == [(keys[i], i) for i in optimal_indices]


def test_shards_are_balanced_when_one_third_of_texts_are_duplicates(spark):
    docs_df = make_docs_df(
        spark,
        [
            (doc_id, prose(doc_id % 3 and doc_id, 5 + doc_id % 3))
            for doc_id in range(6000)
        ],
    )
    slots = defaultdict(list)
    sizes = defaultdict(int)
    shards_by_text = defaultdict(set)
    for row in (
        shard_documents(docs_df, 5).select("shard", "slot", "size", "text").collect()
    ):
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
        shards_by_text[row.text].add(row.shard)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert [sizes[shard] for shard in range(5)] == pytest.approx(
        [sum(sizes.values()) / 5] * 5, rel=0.01
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        prose(0, 5)
    ]


def test_edge_case_rows_are_written_intact_in_custom_key_order(spark, tmp_path):
    write_shards(
        shard_documents(make_docs_df(spark, EDGE_CASE_ROWS), 3, key=col("doc_id")),
        str(tmp_path / "shards"),
    )
    stored_df = spark.read.parquet(str(tmp_path / "shards")).orderBy("shard", "slot")
    sorted_rows = sorted(EDGE_CASE_ROWS, key=lambda row: row[0] or 0)
    expected = [
        (doc_id, text, len((text or "").encode()) + 16, "own")
        for doc_id, text, *_ in sorted_rows
    ]
    assert stored_df.select("doc_id", "text", "size", "range").collect() == expected


def test_plan_has_one_shuffle_and_no_python_udfs(spark, small_dir, capsys):
    shard_layout(spark, small_dir).explain()
    assert re.findall("Exchange|Python|Arrow", capsys.readouterr().out) == ["Exchange"]


def test_handles_single_shard_and_empty_input(spark):
    assert row_multiset(
        shard_documents(make_docs_df(spark, [(1, "")] * 2), 1).select("shard", "slot")
    ) == row_multiset([(0, 0), (0, 1)])
    assert shard_documents(make_docs_df(spark, []), 4).collect() == []
