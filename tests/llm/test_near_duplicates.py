"""Tests for near-duplicate detection, checked against brute-force pairwise comparison."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from smeltery.llm.links import find_connected_components
from smeltery.llm.minhash import LshConfig
from smeltery.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    brute_force_clusters,
    make_docs_df,
    prose,
    perturb_text,
    split_words,
)
from tests.support import row_multiset


def shingles(text: str | None, width: int) -> frozenset:
    words = split_words((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


@pytest.mark.parametrize(("width", "changes"), [(2, range(2, 8)), (5, range(1, 4))])
def test_clusters_match_brute_force(spark, monkeypatch, width, changes):
    monkeypatch.setattr("smeltery.llm.near_duplicates.BLOCK_SIZE", 16)
    monkeypatch.setattr(
        "smeltery.llm.rows.BROADCAST_BYTES", 0 if width == 2 else 1 << 20
    )
    numbers = list(map(str, range(400)))
    texts = [
        *(
            perturb_text(prose(0), seed, changes[seed % len(changes)])
            for seed in range(150)
        ),
        *(" ".join(numbers[start : start + 100]) for start in range(0, 300, 9)),
        *(f"{prose(1, 60)} {prose(seed, 4 + seed % 12)}" for seed in range(100, 160)),
        *[prose(2), prose(2).upper()] * 20,
        *(
            " ".join(f"t{number}" for number in range(size + width - 1))
            for size in (40, 50, 63)
        ),
        *("one", " ONE ", "one two", "É", "é"),
    ]
    rows = [*enumerate(Random(0).sample(texts, len(texts))), *EDGE_CASE_ROWS]
    shingle_sets = {
        doc_id: shingles(text, width) for doc_id, text, *_ in rows if doc_id is not None
    }
    labels = brute_force_clusters(
        shingle_sets, lambda intersection, union: 100 * intersection >= 80 * union
    )
    expected = [
        (
            doc_id,
            len(shingles(text, width)),
            labels.get(doc_id),
            labels.get(doc_id) == doc_id,
        )
        for doc_id, text, *_ in rows
    ]
    assert 30 < len(set(labels.values())) < len(texts) - 100
    assert row_multiset(
        find_near_duplicates(make_docs_df(spark, rows), LshConfig(width))
    ) == row_multiset(expected)


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    expected_rows = [(1, prose(1)), (4, prose(4)), *EDGE_CASE_ROWS[:-1]]
    docs = make_docs_df(
        spark,
        [*expected_rows, (2, prose(1)), (3, prose(1) + " more"), EDGE_CASE_ROWS[-1]],
    )
    assert row_multiset(drop_near_duplicates(docs)) == row_multiset(
        make_docs_df(spark, expected_rows)
    )


def test_lsh_collision_rate_matches_theoretical_probability():
    config = LshConfig(width=1, halves=4)
    texts = [
        " ".join(f"{pair}_{n}" for n in range(start, start + 90))
        for pair in range(1500)
        for start in (0, 10)
    ]
    half_bands = np.array(
        config.signatures(pa.array(texts)).field("halves").to_pylist()
    ).reshape(-1, 2, config.halves, 2)
    has_collision = (half_bands[:, 0] == half_bands[:, 1]).any(axis=1).all(axis=1)
    assert 1 - has_collision.mean() == pytest.approx(config.miss_chance(0.8), abs=0.035)
    assert LshConfig().miss_chance(0.8) < 1e-4


@pytest.mark.parametrize("links_per_task", [15, 1000])
def test_connected_components_are_independent_of_task_count(spark, links_per_task):
    chain = Random(0).sample(range(50), 50)
    edges_df = spark.createDataFrame(
        [*zip(chain, chain[1:]), (70, 60), (80, 80)], "first long, second long"
    )
    assert row_multiset(
        find_connected_components(edges_df, links_per_task)
    ) == row_multiset([*((node, 0) for node in range(1, 50)), (70, 60)])
