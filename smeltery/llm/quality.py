"""Quality filters for documents that are too short, too repetitive, or outliers for their language and source.

Each text is mapped to a feature vector, transformed so that typical prose is distributed evenly around the centre. A
document is an outlier if its Mahalanobis distance under its group's robust estimate exceeds a chi-square threshold.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    asin,
    coalesce,
    col,
    count,
    explode,
    first,
    isnull,
    lit,
    log,
    sqrt,
    when,
    xxhash64,
)

from smeltery.llm.robust import (
    chi_square_quantile,
    fit_minimum_covariance,
    squared_distance,
)
from smeltery.llm.rows import broadcast_if_small, nest_rows, unnest_rows
from smeltery.llm.words import (
    TokenizedTexts,
    apply_text_udf,
    to_struct_array,
    window_hashes,
)
from smeltery.operators.frames import alias_columns, pin

SYMBOLS = b"#*$%&|<>"
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "line_bytes",
    "dup_line_bytes",
    "n_marks",
    "n_upper_words",
    "n_letterless_words",
)

# Ratio features as (numerator, denominator, minimum run length in words). Repetition occurs in runs, so its ratios
# have a higher variance than single-word ratios.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 1),
    ("n_marks", "word_chars", 1),
    ("n_upper_words", "n_words", 1),
    ("n_letterless_words", "n_words", 1),
    ("n_repeat_words", "n_words", 3),
    ("dup_line_bytes", "line_bytes", 3),
)
_DIMENSIONS = len(_RATIO_FEATURES) + 1
_GLOBAL_GROUP = 0


@dataclass(frozen=True)
class QualityRules:
    """Fixed thresholds and outlier detection settings.

    ``chance`` is the false positive rate for normally distributed documents. ``least_spread`` is the minimum standard
    deviation of an estimate in any direction. Most prose has no symbols or duplicate lines, so without this floor a
    single occurrence would give an infinite distance. The default is the sampling error of a proportion over 50
    words. Groups with fewer than ``least_group`` distinct texts fall back to the corpus-wide estimate.
    """

    least_words: int = 50
    most_repeated_percent: int = 50
    chance: float = 1e-6
    least_spread: float = 0.07
    least_group: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the ``COUNTS``, ``base_failed``, ``kept`` and ``distance`` for each input row.

    ``base_failed`` flags documents that violate a fixed threshold, including all null or empty texts. These have a
    null distance and are excluded from fitting. Duplicate texts count once in the fit and get the same result. A null
    language or source is treated as a regular group value. Empty input gives an empty result.
    """
    text_stats = _compute_text_stats(docs)
    evaluated = _apply_quality_rules(
        text_stats, _fit_group_estimates(text_stats, rules), rules
    )
    return evaluated.select("doc_id", "counts.*", "base_failed", "kept", "distance")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged. Counts are computed twice to avoid shuffling texts."""
    estimates = _fit_group_estimates(_compute_text_stats(docs), rules)
    return unnest_rows(
        _apply_quality_rules(
            nest_rows(docs, group=_group_key(), counts=_feature_counts()),
            estimates,
            rules,
        ).filter("kept")
    )


def _group_key() -> Column:
    return xxhash64("lang", isnull("lang"), "source")


def _feature_counts() -> Column:
    return apply_text_udf(
        count_features,
        f"struct<{', '.join(f'{name}: long' for name in COUNTS)}>",
        "text",
    )


def _compute_text_stats(docs: DataFrame) -> DataFrame:
    return pin(
        docs.select(
            "doc_id",
            *alias_columns(
                group=_group_key(), text_hash=xxhash64("text"), counts=_feature_counts()
            ),
        )
    )


def _fails_base_rules(rules: QualityRules) -> Column:
    n_words = col("counts.n_words")
    n_repeat_words = col("counts.n_repeat_words")
    return (n_words < rules.least_words) | (
        100 * n_repeat_words > rules.most_repeated_percent * n_words
    )


def _feature_vector() -> Column:
    """Build a vector of the log mean word length and the ratios, arcsine-transformed to stabilize their variance."""
    counts = col("counts")
    ratios = (
        asin(sqrt(counts[num] / (counts[denom] + 1))) / run_length**0.5
        for num, denom, run_length in _RATIO_FEATURES
    )
    return array(log((counts["word_chars"] + 1) / (counts["n_words"] + 1)), *ratios)


def _fit_group_estimates(text_stats: DataFrame, rules: QualityRules) -> DataFrame:
    """Fit a robust estimate for each group, falling back to the global estimate for small groups."""
    valid_stats = text_stats.filter(~_fails_base_rules(rules))
    vectors = pin(
        valid_stats.groupBy("group", "text_hash")
        .agg(first(_feature_vector()).alias("vector"))
        .drop("text_hash")
    )
    fitted_on = when(count("*") >= rules.least_group, col("group")).otherwise(
        _GLOBAL_GROUP
    )
    groups = pin(vectors.groupBy("group").agg(fitted_on.alias("fitted_on")))

    fallback_groups = (
        []
        if groups.filter(col("fitted_on") == _GLOBAL_GROUP).isEmpty()
        else [lit(_GLOBAL_GROUP).cast("long")]
    )
    fit_group = explode(array_distinct(array("fitted_on", *fallback_groups))).alias(
        "group"
    )
    fit_vectors = vectors.join(broadcast_if_small(groups), "group").select(
        fit_group, "vector"
    )
    estimates = fit_minimum_covariance(fit_vectors, _DIMENSIONS, rules.least_spread)
    return pin(
        groups.join(
            estimates.withColumnRenamed("group", "fitted_on"), "fitted_on"
        ).drop("fitted_on")
    )


def _apply_quality_rules(
    text_stats: DataFrame, estimates: DataFrame, rules: QualityRules
) -> DataFrame:
    joined = text_stats.withColumns(
        {"base_failed": _fails_base_rules(rules), "vector": _feature_vector()}
    )
    joined = joined.join(
        broadcast_if_small(estimates, row_bytes=8 * (_DIMENSIONS + 2) ** 2),
        "group",
        "left",
    )
    scored = joined.withColumn(
        "distance", when(~col("base_failed"), sqrt(squared_distance(_DIMENSIONS)))
    )
    max_distance = chi_square_quantile(1 - rules.chance, _DIMENSIONS) ** 0.5
    return scored.withColumn(
        "kept", coalesce(col("distance") <= max_distance, lit(False))
    )


def count_features(texts: pa.Array) -> pa.StructArray:
    """Compute the ``COUNTS`` for each text, ignoring blank lines."""
    words = TokenizedTexts.of(texts)
    encoded = texts.cast(pa.binary()).to_pylist()
    lines = [[line for line in text.split(b"\n") if line.strip()] for text in encoded]
    line_bytes = np.array([sum(map(len, doc_lines)) for doc_lines in lines], np.int64)

    def count_occurrences(characters: bytes) -> np.ndarray:
        return np.array(
            [len(text) - len(text.translate(None, characters)) for text in encoded],
            np.int64,
        )

    return to_struct_array(
        n_words=words.counts,
        word_chars=words.total(pc.utf8_length(words.vocabulary)),
        n_symbols=count_occurrences(SYMBOLS),
        n_dup_lines=np.array(
            [len(doc_lines) - len(set(doc_lines)) for doc_lines in lines], np.int64
        ),
        n_repeat_words=_count_repeated_trigram_words(words),
        line_bytes=line_bytes,
        dup_line_bytes=line_bytes
        - np.array([sum(map(len, set(doc_lines))) for doc_lines in lines], np.int64),
        n_marks=count_occurrences(string.punctuation.encode()),
        n_upper_words=words.total(pc.utf8_is_upper(words.vocabulary)),
        n_letterless_words=words.counts
        - words.total(pc.match_substring_regex(words.vocabulary, r"\pL")),
    )


def _count_repeated_trigram_words(words: TokenizedTexts) -> np.ndarray:
    text_indices = words.owners
    remaining = words.left_in_text()
    starts = np.flatnonzero(remaining >= 3)
    trigram_hashes = window_hashes(
        (text_indices << 32 | words.codes).astype(np.uint64), remaining, 3
    )[starts]
    order = np.argsort(trigram_hashes)
    duplicates = np.flatnonzero(np.diff(trigram_hashes[order]) == 0)
    repeat_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[repeat_starts] = is_repeated[repeat_starts + 1] = is_repeated[
        repeat_starts + 2
    ] = True
    return np.bincount(text_indices[is_repeated], minlength=len(words.counts))
