"""Tests for source mixing, checked against hand-calculated word budgets."""

from __future__ import annotations

from collections import Counter

import pytest

from smeltery.llm.mixing import (
    MixConfig,
    allocate_words,
    mix_sources,
    assign_weights_round_robin,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df, prose, split_words
from tests.support import row_multiset

MIX = MixConfig(share=1.5, most_epochs=2)


def collect_allocations(
    spark, rows, config: MixConfig = MIX, partitions: int = 3
) -> list:
    docs = make_docs_df(spark, rows, partitions)
    return allocate_words(
        docs, assign_weights_round_robin(docs, (3, 1, 2)), config
    ).collect()


def test_redistributes_excess_from_capped_sources_and_meets_all_budgets(spark):
    # 4,500 words at weights 3, 1, 2 and 3. "B" and null hit the epoch cap first, then "b" after absorbing their excess.
    source_sizes = {"B": 100, "a": 1900, "b": 700, None: 300}
    sources = [
        source for source, size in source_sizes.items() for _ in range(size // 20)
    ]
    rows = [
        (doc_id, prose(doc_id, 20), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    allocations = collect_allocations(spark, rows)
    words_by_source = Counter()
    for row in allocations:
        words_by_source[row.source] += row.taken
    assert words_by_source == {"B": 200, "a": 2300, "b": 1400, None: 600}
    assert {row.source: row.source_size for row in allocations} == source_sizes
    assert {row.source: row.target for row in allocations} == words_by_source
    assert Counter(row.taken for row in allocations if row.source == "a") == {
        20: 75,
        40: 20,
    }
    assert row_multiset(
        collect_allocations(spark, rows[::-1], partitions=5)
    ) == row_multiset(allocations)


@pytest.mark.parametrize(
    "mix", [MIX, MixConfig(share=0.013)], ids=["repeating", "sampling"]
)
def test_mixed_documents_match_allocations(spark, mix):
    rows = [
        *((doc_id, prose(doc_id, 7 + doc_id), "en", "news") for doc_id in range(60)),
        *EDGE_CASE_ROWS,
    ]
    rows += [(99, " again  and\nagain ", "en", "copies")] * 150
    docs = make_docs_df(spark, rows)
    mixed_df = mix_sources(docs, assign_weights_round_robin(docs, (3, 1, 2)), mix)
    words_by_doc = Counter()
    original_texts = {row[0]: row[1] for row in rows}
    truncated_counts = Counter()
    for row in mixed_df.collect():
        words_by_doc[row.doc_id] += len(split_words(row.text))
        truncated_counts[row.source] += row.text != original_texts[row.doc_id]
        assert original_texts[row.doc_id].startswith(row.text) and row.key == "own"
    assert mixed_df.columns == docs.columns and max(truncated_counts.values()) == 1
    assert words_by_doc == {
        row.doc_id: row.taken
        for row in collect_allocations(spark, rows, mix)
        if row.taken
    }


def test_unweighted_sources_get_no_allocation(spark):
    weights_df = spark.createDataFrame(
        [("books", 1), ("absent", 5), (None, None)], "source string, weight int"
    )
    result_df = allocate_words(make_docs_df(spark, EDGE_CASE_ROWS), weights_df, MIX)
    assert row_multiset(
        result_df.filter("taken > 0").select("doc_id", "copies", "taken")
    ) == row_multiset([(2**40, 2, 320)])
