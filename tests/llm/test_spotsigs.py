"""Tests for spot signatures against a reference implementation and a brute-force all-pairs comparison."""

from __future__ import annotations

import pytest
import regex
from pyspark.sql.functions import col, size

from smeltery.llm.spotsigs import (
    SpotSigsConfig,
    fingerprint,
    likeness,
    match_fingerprints,
    spot_signatures,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    brute_force_clusters,
    make_docs_df,
    prose,
    perturb_text,
)
from tests.support import row_multiset


def reference_signatures(
    text: str | None, config: SpotSigsConfig = SpotSigsConfig()
) -> frozenset:
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    chain_slice = slice(
        config.distance - 1, config.chain * config.distance, config.distance
    )
    signatures, following = set(), []
    for word in reversed(words):
        if word not in config.anchors:
            following = [word, *following[: chain_slice.stop]]
        elif following:
            signatures.add((word, *following[chain_slice]))
    return frozenset(
        signatures
        or (
            (word, *words[i + 1 : i + 1 + chain_slice.stop][chain_slice])
            for i, word in enumerate(words)
        )
    )


@pytest.mark.parametrize(
    "spots",
    [SpotSigsConfig(), SpotSigsConfig(chain=3, distance=2)],
    ids=["default", "long chains"],
)
def test_signature_similarity_matches_reference_jaccard(spark, spots):
    pairs = [
        (f"Home | Shop | Login\n{prose(1)}", f"MENU {prose(1).upper()}"),
        (prose(2), perturb_text(prose(2), 0, 10)),
        ("no anchor at all here", "no anchor at all there"),
        ("the " * 50_000 + "end", "the end"),
        *((row[1], other) for row in EDGE_CASE_ROWS for other in (row[1], "")),
    ]
    signature_pairs = [
        [reference_signatures(text, spots) for text in pair] for pair in pairs
    ]
    expected = [
        (len(a), len(a & b) / len(a | b) if a | b else 1.0, a == b)
        for a, b in signature_pairs
    ]
    texts_df = spark.createDataFrame(pairs, "a string, b string").coalesce(2)
    signatures_df = texts_df.select(
        *(spot_signatures(name, spots).alias(name) for name in "ab")
    )
    actual_df = signatures_df.select(
        size("a"), likeness(col("a"), col("b")), fingerprint("a") == fingerprint("b")
    )
    assert actual_df.collect() == expected and expected[0][1] == 1


def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("smeltery.llm.spotsigs.BLOCK_SIZE", 8)
    variants = (
        perturb_text(prose(seed % 3), seed, 1 + seed % 7) for seed in range(120)
    )
    rows = [
        *enumerate(
            [
                *variants,
                *(prose(9, length) for length in range(10, 300, 25)),
                *[prose(5)] * 30,
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    signatures_by_doc = {
        doc_id: reference_signatures(text)
        for doc_id, text, *_ in rows
        if doc_id is not None
    }
    cluster_by_doc = brute_force_clusters(
        signatures_by_doc,
        lambda intersection_size, union_size: 5 * intersection_size >= 4 * union_size,
    )
    expected = [
        (doc_id, len(reference_signatures(text)), cluster_by_doc.get(doc_id))
        for doc_id, text, *_ in rows
    ]
    assert 15 < len(set(cluster_by_doc.values())) < 110
    assert row_multiset(match_fingerprints(make_docs_df(spark, rows))) == row_multiset(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert match_fingerprints(make_docs_df(spark, [])).collect() == []
