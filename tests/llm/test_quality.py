"""Tests for the quality rules. The low-quality texts are deliberately corrupted."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm.quality import (
    COUNTS,
    count_features,
    drop_low_quality,
    evaluate_quality,
)
from smeltery.llm.queries import quality_verdicts, read_table
from smeltery.llm.robust import fit_minimum_covariance
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df, prose, split_words
from tests.support import row_multiset


def plain_counts(text: str) -> list[int]:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return [
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


@given(
    st.lists(
        st.text("ab# \n\n \r\x0b\x1c\xa0\U0001f6b2", max_size=60),
        min_size=1,
        max_size=8,
    )
)
@settings(deadline=None, database=None, derandomize=True)
def test_feature_counts_match_reference(texts):
    actual = [
        [counts[name] for name in COUNTS[:5]]
        for counts in count_features(pa.array(texts)).to_pylist()
    ]
    assert actual == list(map(plain_counts, texts))


def test_estimates_are_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4.0, 1.8], [1.8, 1.0]])
    inliers = rng.multivariate_normal([5, -3], covariance, 6000)
    groups = {
        1: inliers,
        2: np.vstack([inliers[:2000], rng.normal([20, 20], 1, (1000, 2))]),
        3: inliers[:1],
    }
    rows = [
        {"group": group, "vector": vector}
        for group, vectors in groups.items()
        for vector in vectors
    ]
    estimates = fit_minimum_covariance(
        spark.createDataFrame(pa.Table.from_pylist(rows)), 2, 0.01
    ).collect()
    centres = {group: centre for group, centre, _ in estimates}
    factors = {group: np.array([[a, b], [0, c]]) for group, _, (a, b, c) in estimates}

    assert centres[2] == pytest.approx([5, -3], abs=0.25) and centres[
        3
    ] == pytest.approx(inliers[0])
    assert np.linalg.inv(factors[1].T @ factors[1]) == pytest.approx(
        covariance, rel=0.3
    )
    distances = np.linalg.norm((groups[2] - centres[2]) @ factors[2].T, axis=1)
    assert distances[:2000].max() < 5 < distances[2000:].min()


def test_quality_is_evaluated_per_language_and_source(spark):
    typical_rows = [
        (doc_id, prose(doc_id, 60 + 3 * doc_id), "en", "web") for doc_id in range(120)
    ]
    uppercase_rows = [
        (doc_id, prose(doc_id).upper(), "en", "telegrams") for doc_id in range(200, 260)
    ]
    low_quality_texts = [
        prose(1).upper(),
        " | ".join(split_words(prose(2))),
        "$$$ ".join(split_words(prose(3))),
        "a b c d " * 30,
        prose(4, 49),
    ]
    low_quality_rows = [
        (300 + i, text, "en", source)
        for i, text in enumerate(low_quality_texts)
        for source in ("web", None)
    ]
    valid_rows = [
        *typical_rows,
        *uppercase_rows,
        (400, prose(5, 50), None, None),
        *(row for row in EDGE_CASE_ROWS if len(split_words(row[1])) > 50),
    ]
    docs_df = make_docs_df(
        spark,
        [
            *valid_rows,
            *low_quality_rows,
            *(row for row in EDGE_CASE_ROWS if row not in valid_rows),
        ],
    )
    assert row_multiset(drop_low_quality(docs_df)) == row_multiset(
        make_docs_df(spark, valid_rows)
    )


def test_distance_is_null_when_all_texts_fail_fixed_thresholds(spark):
    results_df = evaluate_quality(make_docs_df(spark, EDGE_CASE_ROWS[:3])).select(
        "n_words", "base_failed", "kept", "distance"
    )
    assert row_multiset(results_df) == row_multiset([(0, True, False, None)] * 3)


def test_quality_results_agree_with_labels(spark, medium_dir):
    results_df = quality_verdicts(spark, medium_dir).join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    confusion_matrix = row_multiset(
        results_df.filter("NOT base_failed").select("quality", "kept")
    )
    assert (
        confusion_matrix[0, True] == 0 < confusion_matrix[0, False]
        and confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    )
