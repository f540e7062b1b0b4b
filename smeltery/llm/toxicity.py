"""Toxicity scoring with a chain of linear classifiers.

See Read et al., "Classifier Chains for Multi-label Classification" (2011). Categories are predicted in sequence,
and each model uses the text's terms and the probabilities of all earlier categories as features. Training uses
out-of-fold probabilities, so later models learn how reliable they are on unseen texts.

The chain is fitted on a bounded sample of labelled documents. Scoring reads each text in full and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    log,
    when,
    xxhash64,
)

from smeltery.llm.linear import LogisticModel, SparseMatrix, fit_logistic
from smeltery.llm.rows import bounded_sample, nest_rows, unnest_rows
from smeltery.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    apply_text_udf,
    to_struct_array,
)
from smeltery.operators.frames import pin

SAMPLE_ROWS = 20_000
MAX_TERMS = 4096

# English keywords that identify the abuse category of a text already labelled as toxic.
ABUSE_CATEGORIES = {
    "insult": (
        "idiot",
        "moron",
        "stupid",
        "dumb",
        "fool",
        "imbecile",
        "loser",
        "clown",
    ),
    "contempt": (
        "scum",
        "trash",
        "filth",
        "vermin",
        "worthless",
        "pathetic",
        "disgusting",
    ),
    "threat": ("kill", "murder", "strangle", "stab", "shoot"),
}

_MAX_TERM_LENGTH = 48
_STEM_LENGTH = 5

# A term must raise a category's odds by more than this factor to be selected. This excludes common words, which
# would otherwise dominate the training matrix.
_MIN_LIFT = 3

# Minimum G-test statistic between a term and a category for the model to use the term (p < 0.0001).
_SIGNIFICANCE_THRESHOLD = 15.1


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category, using the counts of ``terms`` and the earlier categories' probabilities as features."""

    terms: Sequence[str]
    links: Mapping[str, LogisticModel]

    def probabilities(self, texts: pa.Array) -> pa.StructArray:
        features = _extract_features(texts, self.terms)
        scores = {}
        for category, model in self.links.items():
            scores[category] = model.probabilities(features)[:, 1].copy()
            features = features.beside(scores[category][:, None])
        return to_struct_array(**scores)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, most_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Sample up to ``most_rows`` documents by a hash of ``doc_id``, returning ``text`` and the label columns.

    Labels are 0, 1 or null for unknown. Rows are deduplicated by text, keeping the maximum of each label. Labels
    without a matching document are dropped.
    """
    categories = [name for name in labels.columns if name != "doc_id"]
    sampled = bounded_sample(
        pin(labels.join(docs.select("doc_id"), "doc_id", "left_semi")), most_rows
    )
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    return pin(
        texts.groupBy("text").agg(
            *(F.max(name).cast("int").alias(name) for name in categories)
        )
    )


def with_abuse_categories(examples: DataFrame, label_col: str = "toxic") -> DataFrame:
    """Split a binary label into ``ABUSE_CATEGORIES`` by keyword, for corpora without category annotations."""
    matches = {
        name: col("text").rlike(rf"(?i)\b(?:{'|'.join(words)})\b")
        for name, words in ABUSE_CATEGORIES.items()
    }
    labels = {
        name: when(col(label_col) == 1, matched.cast("int")).otherwise(col(label_col))
        for name, matched in matches.items()
    }
    return examples.withColumns(labels)


def fit_classifier_chain(
    examples: DataFrame,
    categories: Sequence[str],
    num_folds: int = 5,
    max_terms: int = MAX_TERMS,
) -> ClassifierChain:
    """Fit one model per category, in the given order, on the output of ``sample_labelled_docs``.

    Rows with a null label are ignored for that category. A category with no positive examples always scores 0.
    """
    terms = _select_terms(examples, categories, max_terms)

    def to_sparse_rows(texts: pa.Array) -> pa.Array:
        features = _extract_features(texts, terms)
        order = np.argsort(features.rows, kind="stable")
        entries = to_struct_array(
            column=features.columns[order], value=features.values[order]
        )
        return pa.ListArray.from_arrays(
            counts_to_offsets(np.bincount(features.rows, minlength=len(texts))), entries
        )

    features_col = apply_text_udf(
        to_sparse_rows, "array<struct<column: long, value: double>>", "text"
    )
    labels_col = array(*(coalesce(name, lit(-1)) for name in categories))
    table = (
        examples.select(xxhash64("text"), labels_col, features_col)
        .toDF("key", "labels", "cells")
        .toArrow()
        .sort_by("key")
    )
    columns, values = (
        field.to_numpy()
        for field in pc.list_flatten(table["cells"]).combine_chunks().flatten()
    )
    features = SparseMatrix(
        pc.list_parent_indices(table["cells"]).to_numpy(),
        columns,
        values,
        (len(table), len(terms)),
    )
    all_labels = (
        pc.list_flatten(table["labels"]).to_numpy().reshape(-1, len(categories))
    )
    fold_ids = table["key"].to_numpy() % num_folds
    models = {}

    for category, labels in zip(categories, all_labels.T):
        models[category] = _fit_category_model(features, labels, len(terms))
        if len(models) < len(categories):
            features = features.beside(
                _predict_out_of_fold(features, labels, len(terms), fold_ids)[:, None]
            )
    return ClassifierChain(terms, models)


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Add a ``<category>_score`` column per category, and a ``categories`` array of those above the threshold.

    Rows are scored independently, and null text is treated as an empty string. Empty input returns no rows.
    """
    fields = ", ".join(f"`{category}`: double" for category in chain.links)
    scored = nest_rows(
        docs, scores=apply_text_udf(chain.probabilities, f"struct<{fields}>", "text")
    )
    scores = {category: col("scores")[category] for category in chain.links}
    flagged = array_compact(
        array(
            *(when(score > threshold, category) for category, score in scores.items())
        )
    )
    return unnest_rows(
        scored,
        **{f"{category}_score": score for category, score in scores.items()},
        categories=flagged,
    )


def _tokenize_with_stems(texts: pa.Array) -> TokenizedTexts:
    """Emit each word followed by its prefix stem, so that rare inflections and compounds share a feature."""
    words = TokenizedTexts.terms_of(texts)
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words.vocabulary, 0, _STEM_LENGTH), "-", ""
    )
    codes = np.stack([words.codes, words.codes + len(stems)], axis=1).ravel()
    return TokenizedTexts(
        pa.concat_arrays([words.vocabulary, stems]), codes, 2 * words.counts
    )


def _extract_features(texts: pa.Array, terms: Sequence[str]) -> SparseMatrix:
    """Compute ``log1p(count) + log1p(rate per 100 words)`` for each term, to handle both short and long texts."""
    words = _tokenize_with_stems(texts)
    term_ids = words.places_in(pa.array(terms, pa.string()))
    counts = SparseMatrix.counting(
        words.owners[term_ids >= 0], term_ids[term_ids >= 0], (len(texts), len(terms))
    )
    rates = 100 * counts.values / np.maximum(words.counts[counts.rows] / 2, 20)
    return counts.with_values(np.log1p(counts.values) + np.log1p(rates))


def _distinct_terms(texts: pa.Array) -> pa.Array:
    words = _tokenize_with_stems(texts)
    terms = words.vocabulary.unique()
    counts = SparseMatrix.counting(
        words.owners, words.places_in(terms), (len(texts), len(terms))
    )
    return pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(counts.rows, minlength=len(texts))),
        terms.take(counts.columns),
    )


def _select_terms(
    examples: DataFrame, categories: Sequence[str], max_terms: int
) -> list[str]:
    """Select the terms most overrepresented in any category. This is a loose prefilter that each model refines."""
    base_rates = examples.agg(*(avg(name) for name in categories)).first()
    labels = [
        col(name).alias(f"label_{index}") for index, name in enumerate(categories)
    ]
    doc_terms = examples.select(
        apply_text_udf(_distinct_terms, "array<string>", "text").alias("terms"), *labels
    )
    exploded = doc_terms.withColumn("term", explode("terms")).filter(
        length("term").between(1, _MAX_TERM_LENGTH)
    )

    def score_term(index: int) -> Column:
        observed = F.sum(f"label_{index}")
        total = count(f"label_{index}")
        rate = base_rates[index] or 0.0
        expected = total * rate
        exceeds_min_lift = observed * (1 - rate) > _MIN_LIFT * (total - observed) * rate
        return when(
            exceeds_min_lift & (observed > 1),
            observed * log(observed / expected) - observed + expected,
        )

    scored = exploded.groupBy("term").agg(
        array_max(array(*map(score_term, range(len(categories))))).alias("excess")
    )
    return [
        row["term"]
        for row in scored.filter("excess > 1")
        .orderBy(desc("excess"), "term")
        .take(max_terms)
    ]


def _predict_out_of_fold(
    features: SparseMatrix, labels: np.ndarray, num_terms: int, fold_ids: np.ndarray
) -> np.ndarray:
    """Predict each row's probability with a model fitted on the other folds."""
    probabilities = np.zeros(len(labels))
    for held_out in (fold_ids == fold for fold in np.unique(fold_ids)):
        model = _fit_category_model(features, np.where(held_out, -1, labels), num_terms)
        probabilities[held_out] = model.probabilities(features)[held_out, 1]
    return probabilities


def _fit_category_model(
    features: SparseMatrix, labels: np.ndarray, num_terms: int
) -> LogisticModel:
    """Fit a logistic regression with each feature scaled by its log-count ratio (Wang and Manning, 2012)."""
    one_hot = np.stack([labels == 0, labels == 1], axis=1).astype(float)
    if not one_hot[:, 1].any():
        return LogisticModel(np.zeros((features.shape[1], 2)), np.array([0.0, -np.inf]))
    doc_freqs = (
        features.with_values(
            np.where(features.columns < num_terms, 1, features.values)
        ).transposed()
        @ one_hot
    )
    class_counts = one_hot.sum(axis=0)
    contingency = np.stack([doc_freqs, np.maximum(class_counts - doc_freqs, 0)])
    expected = (
        contingency.sum(axis=2, keepdims=True) * class_counts / class_counts.sum()
    )
    g_statistic = 2 * (
        contingency * np.log((contingency + 1e-9) / (expected + 1e-9))
    ).sum(axis=(0, 2))
    log_ratio = np.diff(np.log((doc_freqs + 0.5) / (class_counts + 1)), axis=1)[:, 0]

    # Each word contributes twice (itself and its stem), so double the earlier categories' features to match.
    scale = log_ratio * np.where(
        np.arange(features.shape[1]) < num_terms,
        (log_ratio > 0) & (g_statistic >= _SIGNIFICANCE_THRESHOLD),
        2,
    )
    model = fit_logistic(
        features.with_values(features.values * scale[features.columns]),
        one_hot,
        penalty=2,
    )
    return LogisticModel(model.weights * scale[:, None], model.bias)
