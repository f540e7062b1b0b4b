"""Tests for the toxicity classifier chain on held-out documents. The insults are synthetic test data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import array_contains, col

from smeltery.llm.linear import SparseMatrix, fit_logistic
from smeltery.llm.queries import read_table
from smeltery.llm.toxicity import (
    ABUSE_CATEGORIES,
    fit_classifier_chain,
    sample_labelled_docs,
    score_toxicity,
    with_abuse_categories,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df, prose
from tests.support import row_multiset


def test_classifies_held_out_documents(spark, samples):
    docs_df, labels_df = (
        read_table(spark, str(samples / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    train_df = with_abuse_categories(
        sample_labelled_docs(docs_df, labels_df.filter(~is_held_out).drop("quality"))
    )
    chain = fit_classifier_chain(train_df, [*ABUSE_CATEGORIES, "toxic"])
    scored_df = score_toxicity(
        docs_df.join(labels_df.filter(is_held_out), "doc_id"), chain
    )
    confusion_matrix = row_multiset(
        scored_df.select("toxic", array_contains("categories", "toxic"))
    )
    assert confusion_matrix[1, True] > 0.9 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, True] < 0.01 * confusion_matrix[0, False]


def test_chain_uses_earlier_labels_and_scores_edge_case_rows(spark):
    labelled_suffixes = [
        ("", 0, 0, 0),
        ("", 0, None, 0),
        (" IDIOT!", 1, 0, 1),
        (",kill,", 0, 1, 1),
    ]
    docs_df = make_docs_df(
        spark,
        [
            (doc_id, prose(doc_id, 20 + doc_id) + labelled_suffixes[doc_id % 4][0])
            for doc_id in range(200)
        ],
    )
    rows = [
        *((doc_id, *labelled_suffixes[doc_id % 4][1:]) for doc_id in range(210)),
        (None, 1, 1, 1),
    ]
    labels_df = spark.createDataFrame(
        rows, "doc_id long, insult int, threat int, toxic int"
    )
    train_df = sample_labelled_docs(docs_df, labels_df, most_rows=150)
    chain = fit_classifier_chain(train_df, ["insult", "threat", "toxic"])
    assert train_df.count() == 150
    assert (np.diff(chain.links["toxic"].weights[-2:], axis=1) > 0).all()

    unseen_rows = [
        (1, f"{prose(900)} idiot"),
        (2, f"{prose(901, 20_000)} kill kill kill kill kill"),
        *EDGE_CASE_ROWS,
    ]
    expected = [
        (1, ["insult", "toxic"]),
        (2, ["threat", "toxic"]),
        *((row[0], []) for row in EDGE_CASE_ROWS),
    ]
    scored_df = score_toxicity(make_docs_df(spark, unseen_rows), chain)
    assert row_multiset(
        scored_df.filter("scores = 'own'").select("doc_id", "categories")
    ) == row_multiset(expected)


def test_word_labelled_only_as_insult_increases_toxic_score(spark):
    labelled_suffixes = [("", 0, 0), ("", 0, 0), (" idiot", 1, 1), (" moron", 1, None)]
    rows = [
        (prose(i) + labelled_suffixes[i % 4][0], *labelled_suffixes[i % 4][1:])
        for i in range(200)
    ]
    train_df = spark.createDataFrame(
        rows, "text string, insult int, toxic int"
    ).coalesce(1)
    chain = fit_classifier_chain(train_df, ["insult", "toxic"])
    neutral_scores, insulting_scores = chain.probabilities(
        pa.array([prose(900), f"{prose(900)} moron"])
    ).to_pylist()
    assert insulting_scores["toxic"] > 20 * neutral_scores["toxic"]


def test_chain_trained_without_labels_flags_nothing(spark):
    chain = fit_classifier_chain(
        sample_labelled_docs(
            make_docs_df(spark, []),
            spark.createDataFrame([], "doc_id long, a int, b int"),
        ),
        "ab",
    )
    assert row_multiset(
        score_toxicity(make_docs_df(spark, [(1, "idiot")]), chain).select(
            "b_score", "categories"
        )
    ) == row_multiset([(0.0, [])])
    assert score_toxicity(make_docs_df(spark, []), chain).collect() == []


def test_logistic_regression_recovers_observed_rates():
    features = SparseMatrix.counting(np.arange(3), np.arange(3), (3, 3))
    observed = np.array([[900.0, 100, 0], [200, 200, 600], [10, 980, 10]])
    model = fit_logistic(features, observed, penalty=1e-3)
    assert np.abs(model.probabilities(features) - observed / 1000).max() < 0.005
