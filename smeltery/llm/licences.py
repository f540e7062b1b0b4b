"""Licence detection with a trained paragraph classifier.

A logistic regression over word n-grams predicts each paragraph's licence family, or "unknown". Positive examples are
standard notices, augmented with word dropout and surrounding prose. Negative examples are hard negatives and a bounded
sample of corpus paragraphs. The softmax temperature and the "unknown" class bias are calibrated on held-out examples.
A prediction is confirmed if the paragraph also contains most of one of that family's notices.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    get,
    length,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from smeltery.llm.licence_notices import FAMILIES, HARD_NEGATIVES
from smeltery.llm.linear import LogisticModel, SparseMatrix, fit_logistic, log_softmax
from smeltery.llm.rows import bounded_sample, nest_rows, unnest_rows
from smeltery.llm.words import TokenizedTexts, counts_to_offsets, apply_text_udf

UNKNOWN = "unknown"
CLASSES = (UNKNOWN, *FAMILIES)

SAMPLE_PARAGRAPHS = 1500

# Minimum weighted fraction of a notice's bigrams that a paragraph must contain to confirm a prediction.
CONFIRMATION_THRESHOLD = 0.7

_MAX_SAMPLE_LENGTH = 2000
_EXAMPLES_PER_CLASS = 160
_MAX_NGRAM_SIZE = 3

_FINDING_TYPE = "array<struct<paragraph: long, family: string, probability: double, likeness: double>>"
_ARROW_FINDING = pa.struct(
    {
        "paragraph": pa.int64(),
        "family": pa.string(),
        "probability": pa.float64(),
        "likeness": pa.float64(),
    }
)


class NoticeVocabulary:
    """The terms and n-grams of all notices. Out-of-vocabulary n-grams can't have a weight, so they are ignored."""

    def __init__(self):
        texts = pa.array(
            [
                notice
                for family in (*FAMILIES.values(), HARD_NEGATIVES)
                for notice in family.notices()
            ]
        )
        tokens = TokenizedTexts.terms_of(texts)
        self._terms = tokens.vocabulary.unique().to_pylist()
        self._ngrams = np.unique(
            np.concatenate([codes for _, codes in self._coded_ngrams(tokens)])
        )
        self._pairs = {
            name: list(_bigram_sets(pa.array(family.notices())))
            for name, family in FAMILIES.items()
        }
        family_counts = Counter(
            bigram
            for notices in self._pairs.values()
            for bigram in set().union(*notices)
        )
        self._weights = {bigram: 1 / count for bigram, count in family_counts.items()}

    def _coded_ngrams(
        self, tokens: TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram size, yield the text indices and integer codes of all n-grams of in-vocabulary terms."""
        term_ids = tokens.places_in(pa.array(self._terms)) + 1
        text_indices = tokens.owners
        remaining = tokens.left_in_text()
        starts = np.flatnonzero(term_ids)
        codes = term_ids[starts]
        yield text_indices[starts], codes
        for offset in range(1, _MAX_NGRAM_SIZE):
            can_extend = (remaining[starts] > offset) & (
                term_ids[np.minimum(starts + offset, len(term_ids) - 1)] > 0
            )
            starts = starts[can_extend]
            codes = (
                codes[can_extend] * (len(self._terms) + 1) + term_ids[starts + offset]
            )
            yield text_indices[starts], codes

    def features(self, paragraphs: pa.Array) -> SparseMatrix:
        """Return a binary n-gram feature matrix with one row per paragraph."""
        rows, codes = map(
            np.concatenate,
            zip(*self._coded_ngrams(TokenizedTexts.terms_of(paragraphs))),
        )
        columns = np.searchsorted(self._ngrams, codes) % len(self._ngrams)
        in_vocabulary = self._ngrams[columns] == codes
        counts = SparseMatrix.counting(
            rows[in_vocabulary],
            columns[in_vocabulary],
            (len(paragraphs), len(self._ngrams)),
        )
        return counts.with_values(np.ones(len(counts.values)))

    def likeness(self, bigrams: set[tuple[str, str]], family: str) -> float:
        """Return the highest weighted containment of any of the family's notices in ``bigrams``.

        Bigrams are weighted by inverse family frequency, so the licence name outweighs the surrounding boilerplate.
        """

        def sum_weights(bigram_set: set[tuple[str, str]]) -> float:
            return math.fsum(map(self._weights.get, bigram_set))

        return max(
            (
                sum_weights(shared) / sum_weights(notice)
                for notice in self._pairs[family]
                if (shared := notice & bigrams)
            ),
            default=0,
        )


@dataclass(frozen=True)
class LicenceModel:
    notices: NoticeVocabulary
    classifier: LogisticModel

    def findings(self, texts: pa.Array) -> pa.Array:
        # Treat a line that starts in lower case as a continuation of the paragraph.
        paragraph_lists = pc.split_pattern(
            pc.replace_substring_regex(texts, r"\n[ \t*#/]*([a-z])", r" \1"), "\n"
        )
        paragraphs = paragraph_lists.flatten()
        text_indices = pc.list_parent_indices(paragraph_lists).to_numpy()
        probs = self.classifier.probabilities(self.notices.features(paragraphs))
        licence_rows = np.flatnonzero(probs.argmax(axis=1))
        paragraph_indices = licence_rows - np.searchsorted(
            text_indices, text_indices[licence_rows]
        )
        results = [[] for _ in range(len(texts))]
        for row, paragraph_index, bigrams in zip(
            licence_rows,
            paragraph_indices.tolist(),
            _bigram_sets(paragraphs.take(licence_rows)),
        ):
            family = CLASSES[probs[row].argmax()]
            results[text_indices[row]].append(
                (
                    paragraph_index,
                    family,
                    probs[row].max(),
                    self.notices.likeness(bigrams, family),
                )
            )
        return pa.array(results, pa.list_(_ARROW_FINDING))


def fit_licence_model(
    docs_df: DataFrame, sample_paragraphs: int = SAMPLE_PARAGRAPHS
) -> LicenceModel:
    """Train on the notices, using one line from each of up to ``sample_paragraphs`` documents as negative examples."""
    lines = split("text", "\n")
    line = get(lines, pmod(xxhash64("doc_id"), size(lines)).cast("int"))
    lines_df = docs_df.select(
        "doc_id", when(length(line) <= _MAX_SAMPLE_LENGTH, line).alias("line")
    )
    corpus_lines = sorted(
        {
            row["line"] or ""
            for row in bounded_sample(lines_df, sample_paragraphs).collect()
        }
        | {""}
    )

    vocabulary = NoticeVocabulary()
    max_similarities = (
        max(vocabulary.likeness(bigrams, family) for family in FAMILIES)
        for bigrams in _bigram_sets(pa.array(corpus_lines))
    )
    examples = list(
        _generate_training_examples(
            [
                line
                for line, similarity in zip(corpus_lines, max_similarities)
                if similarity < 0.5
            ]
        )
    )
    features = vocabulary.features(pa.array([text for text, _ in examples]))
    targets = np.eye(len(CLASSES))[[CLASSES.index(family) for _, family in examples]]
    held_out = np.random.default_rng(0).random(len(examples)) < 0.2
    classifier = fit_logistic(features, targets * ~held_out[:, None], penalty=0.3)
    return LicenceModel(
        vocabulary,
        _calibrate(
            classifier, classifier.scores(features)[held_out], targets[held_out]
        ),
    )


def scan_licences(docs_df: DataFrame, model: LicenceModel | None = None) -> DataFrame:
    """Add each document's ``findings``, its confirmed ``licences``, and the most probable of those as ``licence``.

    A finding holds the ``paragraph`` index, the predicted ``family``, its ``probability`` and the similarity to that
    family's notices (``likeness``). With no confirmed finding, such as for null or empty text, the licence is
    ``unknown``. Ties go to the family whose name sorts last. Rows are scored independently, and empty input produces
    no rows. If no model is given, one is fitted on ``docs_df``.
    """
    scanned_df = nest_rows(
        docs_df,
        findings=apply_text_udf(
            (model or fit_licence_model(docs_df)).findings, _FINDING_TYPE, "text"
        ),
    )
    confirmed = F.filter(
        "findings", lambda finding: finding["likeness"] >= CONFIRMATION_THRESHOLD
    )
    best = array_max(
        transform(
            confirmed,
            lambda finding: struct(
                finding["probability"], finding["family"].alias("family")
            ),
        )
    )
    licences = sort_array(array_distinct(confirmed["family"]))
    return unnest_rows(
        scanned_df,
        licence=coalesce(best["family"], lit(UNKNOWN)),
        licences=licences,
        findings="findings",
    )


def _bigram_sets(texts: pa.Array) -> Iterator[set[tuple[str, str]]]:
    tokens = TokenizedTexts.terms_of(texts)
    terms = tokens.vocabulary.take(tokens.codes).to_pylist()
    return (
        set(pairwise(terms[start:end]))
        for start, end in pairwise(counts_to_offsets(tokens.counts))
    )


def _generate_training_examples(
    corpus_lines: Sequence[str],
) -> Iterator[tuple[str, str]]:
    """Yield (text, label) pairs, randomly augmenting notices by dropping a word and adding surrounding prose."""
    rng = random.Random(0)
    yield from ((line, UNKNOWN) for line in corpus_lines)
    for label, family in {UNKNOWN: HARD_NEGATIVES, **FAMILIES}.items():
        # Oversample passages: templated statements outnumber them here, but they are equally common in real data.
        notices = [*family.notices(), *family.passages * 4]
        for index in range(_EXAMPLES_PER_CLASS * (3 if label == UNKNOWN else 1)):
            words = notices[index % len(notices)].split()
            if len(words) > 5 and rng.random() < 0.3:
                del words[rng.randrange(len(words))]
            prefix, suffix = (
                rng.choice(corpus_lines) if rng.random() < 0.3 else "" for _ in range(2)
            )
            yield " ".join([prefix, *words, suffix]), label


def _calibrate(
    model: LogisticModel, logits: np.ndarray, targets: np.ndarray
) -> LogisticModel:
    """Apply the temperature and unknown-class bias that maximise held-out log-likelihood, found by grid search."""
    is_unknown = np.array(CLASSES) == UNKNOWN
    temperature, unknown_bias = max(
        product(np.geomspace(0.5, 2, 9), np.linspace(-2, 2, 9)),
        key=lambda params: (
            log_softmax(logits / params[0] + params[1] * is_unknown) * targets
        ).sum(),
    )
    return LogisticModel(
        model.weights / temperature,
        model.bias / temperature + unknown_bias * is_unknown,
    )
