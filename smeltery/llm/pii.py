"""Detect and mask personally identifiable information (PII) using weak supervision, without labelled data.

See Ratner et al., "Data Programming" (2016). Three labelers vote on every candidate span in the corpus.
Expectation-maximisation estimates each labeler's accuracy per PII kind from their agreement, which turns the votes
into soft labels. A span classifier is trained on those labels, using the votes and surface features of the span and
its context. Candidates are counted per evidence vector in Spark, so both models use the whole corpus while the size
of the training table is bounded by the product of the cardinalities in ``_LEVELS``.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode

from smeltery.llm.linear import LogisticModel, SparseMatrix, fit_logistic
from smeltery.llm.pii_labelers import KINDS, LABELERS
from smeltery.llm.rows import ROW, nest_rows, unnest_rows
from smeltery.llm.words import apply_text_udf

# Priors for the fraction of candidates that are PII and for each labeler's accuracy.
PRIOR_SHARE = 0.3
PRIOR_ACCURACY = {"regex": 0.9, "gazetteer": 0.8, "context": 0.8}

# Prior strength as a pseudo-count of votes. Labelers are assumed to be better than chance but not perfect.
_PRIOR_VOTES = 20
_ACCURACY_RANGE = (0.55, 0.98)

# The categorical features in a candidate's evidence vector, and the cardinality of each.
_LEVELS = {
    "kind": len(KINDS),
    **dict.fromkeys(LABELERS, 3),
    "length": 6,
    "digits": 3,
    "before": 4,
    "after": 4,
}

_SPAN_TYPE = "array<struct<kind: string, start: long, end: long, proven: boolean, probability: double>>"
_ARROW_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "proven": pa.bool_(),
        "probability": pa.float64(),
    }
)


class Candidate(NamedTuple):
    row: int
    start: int
    end: int
    proven: bool
    evidence: tuple[int, ...]


@dataclass(frozen=True)
class SpanModel:
    """A fitted PII span model.

    ``accuracy[kind][labeler]`` is the estimated labeler accuracy used to derive soft labels for ``classifier``.
    """

    accuracy: dict[str, dict[str, float]]
    classifier: LogisticModel

    def spans(self, texts: pa.Array) -> list[list[tuple[str, int, int, bool, float]]]:
        candidates = list(_find_candidates(texts))
        probabilities = self.classifier.probabilities(
            _build_features([candidate.evidence for candidate in candidates])
        )[:, 1]
        spans_by_row = [[] for _ in range(len(texts))]
        for (row, start, end, is_validated, evidence), probability in zip(
            candidates, probabilities.tolist()
        ):
            if is_validated or probability > 0.5:
                spans_by_row[row].append(
                    (KINDS[evidence[0]].name, start, end, is_validated, probability)
                )
        return spans_by_row

    def masked(self, texts: pa.Array) -> pa.Array:
        """Return each text with its PII spans masked, or null if it has no spans."""
        masked_texts = (
            _mask_spans(text.as_py(), spans) if spans else None
            for text, spans in zip(texts, self.spans(texts))
        )
        return pa.array(list(masked_texts), pa.string())


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit a span model on all candidates in the corpus. If there are none, it accepts only rule-validated spans."""
    evidence_df = docs.select(
        apply_text_udf(_extract_evidence, "array<array<int>>", "text").alias("listed")
    )
    evidence_counts = sorted(
        evidence_df.select(explode("listed").alias("evidence"))
        .groupBy("evidence")
        .count()
        .collect()
    )
    evidence = np.array([row["evidence"] for row in evidence_counts], np.int64).reshape(
        -1, len(_LEVELS)
    )
    counts = np.array([row["count"] for row in evidence_counts], float)

    accuracy, pii_probability = estimate_reliabilities(
        evidence[:, 0], evidence[:, 1 : 1 + len(LABELERS)] - 1, counts
    )
    # Log-scale the counts so that frequent kinds of span do not dominate rare ones.
    weighted_labels = np.log2(1 + counts)[:, None] * np.stack(
        [1 - pii_probability, pii_probability], axis=1
    )
    accuracy_by_kind = {
        kind.name: dict(zip(LABELERS, row.tolist()))
        for kind, row in zip(KINDS, accuracy)
    }
    return SpanModel(
        accuracy_by_kind,
        fit_logistic(_build_features(evidence), weighted_labels, penalty=0.02),
    )


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Add a ``spans`` column of detected PII with fields ``kind``, ``start``, ``end``, ``proven`` and ``probability``.

    Offsets are in code points, and ``end`` is exclusive. Spans are ordered as in ``KINDS``, then by start offset, and
    spans of different kinds may overlap. Well-formed emails, IP addresses, card numbers and international phone
    numbers are marked ``proven`` and always included. Other spans are predicted by ``model``, which is fitted on
    ``docs`` by default. Rows are processed independently, and null or empty texts have no spans. Empty input produces
    an empty result.
    """
    model = model or fit_span_model(docs)
    spans = apply_text_udf(
        lambda texts: pa.array(model.spans(texts), pa.list_(_ARROW_SPAN)),
        _SPAN_TYPE,
        "text",
    )
    return unnest_rows(nest_rows(docs, spans=spans), spans="spans")


def mask_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. Texts with no spans, including nulls, are returned unchanged.
    """
    masked = apply_text_udf((model or fit_span_model(docs)).masked, "string", "text")
    return unnest_rows(
        nest_rows(docs, masked=masked), text=coalesce("masked", col(ROW)["text"])
    )


def estimate_reliabilities(
    kind_ids: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy per kind and the PII probability of each row of votes using EM.

    Only candidates with at least two non-abstaining votes contribute to the accuracies. A single vote cannot be
    cross-checked, and counting it would penalise a labeler for finding PII that the others miss.
    """
    prior = np.array([PRIOR_ACCURACY[labeler] for labeler in LABELERS])
    weights_by_kind = (
        (kind_ids == np.arange(len(KINDS))[:, None])
        * counts
        * (np.count_nonzero(votes, axis=1) > 1)
    )
    accuracy = np.tile(prior, (len(KINDS), 1))
    for _ in range(500):
        odds = (
            PRIOR_SHARE
            / (1 - PRIOR_SHARE)
            * ((accuracy / (1 - accuracy))[kind_ids] ** votes).prod(axis=1)
        )
        pii_probability = odds / (1 + odds)
        expected_correct = (votes > 0) * pii_probability[:, None] + (votes < 0) * (
            1 - pii_probability[:, None]
        )
        estimate = (weights_by_kind @ expected_correct + _PRIOR_VOTES * prior) / (
            weights_by_kind @ (votes != 0) + _PRIOR_VOTES
        )
        accuracy, previous = np.clip(estimate, *_ACCURACY_RANGE), accuracy
        if np.abs(accuracy - previous).max() < 1e-6:
            break
    return accuracy, pii_probability


def _build_features(evidence: np.ndarray | list[tuple[int, ...]]) -> SparseMatrix:
    """One-hot encode each vote, both alone and crossed with the kind, and the other features crossed with the kind.

    Non-vote features are scaled down so that, under regularisation, they adjust the prediction without overriding
    the votes.
    """
    evidence = np.array(evidence, np.int64).reshape(-1, len(_LEVELS))
    *feature_offsets, columns_per_kind = accumulate(_LEVELS.values(), initial=0)
    base_columns = evidence + feature_offsets
    is_vote = np.isin(list(_LEVELS), LABELERS)
    columns = np.hstack(
        [
            base_columns[:, is_vote],
            base_columns + (evidence[:, :1] + 1) * columns_per_kind,
        ]
    )
    values = np.concatenate([np.ones(len(LABELERS)), np.where(is_vote, 1.0, 0.3)])
    rows = np.repeat(np.arange(len(evidence)), columns.shape[1])
    return SparseMatrix(
        rows,
        columns.ravel(),
        np.tile(values, len(evidence)),
        (len(evidence), (len(KINDS) + 1) * columns_per_kind),
    )


def _extract_evidence(texts: pa.Array) -> pa.Array:
    evidence_by_row = [[] for _ in range(len(texts))]
    for candidate in _find_candidates(texts):
        evidence_by_row[candidate.row].append(candidate.evidence)
    return pa.array(evidence_by_row, pa.list_(pa.list_(pa.int32())))


def _find_candidates(texts: pa.Array) -> Iterator[Candidate]:
    rows = np.flatnonzero(
        pc.match_substring_regex(texts, "|".join(kind.trigger for kind in KINDS))
    )
    candidate_texts = texts.take(rows)
    trigger_masks = np.array(
        [pc.match_substring_regex(candidate_texts, kind.trigger) for kind in KINDS]
    ).T
    for row, text, trigger_mask in zip(
        rows.tolist(), candidate_texts.to_pylist(), trigger_masks
    ):
        for kind_id, start, end, is_validated in _find_matches(
            text, np.flatnonzero(trigger_mask).tolist()
        ):
            votes = (vote + 1 for vote in KINDS[kind_id].votes(text, start, end))
            yield Candidate(
                row,
                start,
                end,
                is_validated,
                (kind_id, *votes, *_span_features(text, start, end)),
            )


def _find_matches(text: str, kind_ids: list[int]) -> list[tuple[int, int, int, bool]]:
    """Return ``(kind_id, start, end, is_validated)`` per match, dropping unvalidated matches inside a validated one."""
    matches = [
        (
            kind_id,
            *match.span(),
            KINDS[kind_id].proof is not None and KINDS[kind_id].proof(match[0]),
        )
        for kind_id in kind_ids
        for match in KINDS[kind_id].pattern.finditer(text)
    ]
    validated_spans = sorted(
        (start, end) for _, start, end, is_validated in matches if is_validated
    )
    running_max_end = list(
        accumulate((end for _, end in validated_spans), max, initial=0)
    )
    return [
        match
        for match in matches
        if match[3]
        or running_max_end[bisect_left(validated_spans, (match[1] + 1, 0))] < match[2]
    ]


def _span_features(text: str, start: int, end: int) -> tuple[int, int, int, int]:
    """Return categorical features for a span's length, digit ratio, and preceding and following characters."""
    digit_count = sum(map(str.isdigit, text[start:end]))
    length_bucket = min(((end - start) // 4).bit_length(), _LEVELS["length"] - 1)
    boundary_classes = (
        _boundary_char_class(text[start - 1 : start]),
        _boundary_char_class(text[end : end + 1]),
    )
    return (
        length_bucket,
        (digit_count > 0) + (2 * digit_count > end - start),
        *boundary_classes,
    )


def _boundary_char_class(character: str) -> int:
    return (
        0
        if not character.strip()
        else 1 if character.isalnum() else 2 if character in "\"'=:" else 3
    )


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool, float]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
