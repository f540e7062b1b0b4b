"""Vectorised tokenization and hashing of text batches, for use inside Spark tasks."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_ASCII_PUNCTUATION = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_OTHER_PUNCTUATION = "«»“”„‘’¿¡…–—"


def slice_by_bytes(*texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into slices of about ``limit`` bytes of text, so that working memory is independent of batch size."""
    end_offsets = np.cumsum(
        sum(pc.binary_length(column).fill_null(0).to_numpy() for column in texts),
        dtype=np.int64,
    )
    split_points = np.flatnonzero(np.diff(end_offsets // limit)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(end_offsets)])
    )


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Several copies of each batch are held in memory, all outside the executor's heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "6000k")


def apply_text_udf(
    func: Callable[..., pa.Array], return_type: str, *text_cols: Column | str
) -> Column:
    """Apply ``func`` to slices of the text columns in an Arrow UDF, passing nulls as empty strings."""

    def in_slices(*columns: pa.Array) -> pa.Array:
        chunks = (
            [column[rows].fill_null("") for column in columns]
            for rows in slice_by_bytes(*columns)
        )
        result = pa.concat_arrays([func(*chunk) for chunk in chunks])
        # Spark keeps idle workers for later stages, and they would otherwise retain their working memory.
        pa.default_memory_pool().release_unused()
        return result

    limit_batch_bytes(SparkSession.active())
    # Mark the UDF as nondeterministic so the optimizer doesn't re-evaluate it for each filter on its result.
    return arrow_udf(in_slices, return_type).asNondeterministic()(*text_cols)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts: each word's ``vocabulary`` index in reading order, and the word count per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace, which is equivalent to matching ``WORD_PATTERN``."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        non_empty = codes != pc.index(encoded.dictionary, "").as_py()
        counts = np.bincount(
            pc.list_parent_indices(tokens).to_numpy()[non_empty], minlength=len(texts)
        )
        return cls(encoded.dictionary, codes[non_empty], counts)

    @classmethod
    def terms_of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize for classifiers, also lowercasing and splitting on punctuation. The vocabulary may have duplicates."""
        normalized = [
            text.translate(_ASCII_PUNCTUATION).lower()
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        words = cls.of(pa.array(normalized, pa.binary()).view(pa.string()))
        return cls(
            pc.utf8_trim(pc.utf8_lower(words.vocabulary), _OTHER_PUNCTUATION),
            words.codes,
            words.counts,
        )

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def total(self, weights: pa.Array) -> np.ndarray:
        """Sum the weights of each text's words, given one integer weight per vocabulary entry."""
        return np.diff(
            counts_to_offsets(weights.to_numpy(zero_copy_only=False)[self.codes])[
                counts_to_offsets(self.counts)
            ]
        )

    def places_in(self, terms: pa.Array) -> np.ndarray:
        """Return each word's index in ``terms``, or -1 if it isn't found."""
        return (
            pc.index_in(self.vocabulary, terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)[self.codes]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        entries = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )[self.codes]

    def left_in_text(self) -> np.ndarray:
        """Return the number of words remaining in the text at each position, including the current word."""
        return np.repeat(counts_to_offsets(self.counts)[1:], self.counts) - np.arange(
            len(self.codes)
        )


def window_hashes(values: np.ndarray, remaining: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values that starts at each word, truncated at the end of its text."""
    hashes = splitmix64(values)
    for step in range(1, min(width, len(values))):
        hashes[:-step] = np.where(
            remaining[:-step] > step,
            splitmix64(hashes[:-step] + values[step:]),
            hashes[:-step],
        )
    return hashes
