"""Executor-side routines for near-duplicate detection: shingle sets, MinHash signatures and overlap bounds."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from smeltery.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    splitmix64,
    to_struct_array,
    window_hashes,
)

SIGNATURE_TYPE = (
    "struct<n_shingles: long, digest: binary, halves: array<long>, parity: binary>"
)

_SHINGLE_BATCH_SIZE = 2048
_PARITY_BITS_PER_SHINGLE = 3


@dataclass(frozen=True)
class LshConfig:
    """MinHash LSH settings. Texts match if their ``width``-word shingle sets have Jaccard similarity >= ``percent``.

    A signature has two groups of ``halves`` half-keys, each built from ``hashes`` minhashes. Every pairing of a
    half-key from the first group with one from the second is the bucket key for one hash table. The defaults give 400
    tables of 8 minhashes while computing only 160 minhashes instead of 3,200. Their false negative rate is one in
    19,000 at a similarity of exactly 0.8, one in a million at 0.85 and one in a billion at 0.9.
    """

    width: int = 5
    percent: int = 80
    halves: int = 20
    hashes: int = 4

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two texts with the given similarity share no LSH bucket."""
        return 1 - (1 - (1 - similarity**self.hashes) ** self.halves) ** 2

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A non-empty text under ``width`` words is one shingle."""
        tokens = TokenizedTexts.of(pc.ascii_lower(texts))
        hashes = window_hashes(tokens.hashes(), tokens.left_in_text(), self.width)
        counts = np.maximum(tokens.counts - self.width + 1, tokens.counts > 0)
        return [
            _distinct(hashes[start : start + count])
            for start, count in zip(counts_to_offsets(tokens.counts), counts)
        ]

    def signatures(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's shingle count, shingle set digest, half-keys and parity bitmap.

        Half-keys in the first group are even and those in the second are odd.
        """
        sets = self.shingle_sets(texts)
        slots = np.arange(2 * self.halves, dtype=np.uint64)
        multipliers = (
            splitmix64(
                np.arange(1, len(slots) * self.hashes + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        minhashes = np.array(
            [_compute_minhashes(shingles, multipliers) for shingles in sets], np.uint64
        ).reshape(-1, self.hashes, len(slots))
        half_keys = splitmix64(slots + 1)
        for row in range(self.hashes):
            half_keys = splitmix64(half_keys + minhashes[:, row])
        half_keys = (half_keys << 1 | slots & 1).view(np.int64)
        return to_struct_array(
            n_shingles=np.array([len(shingles) for shingles in sets], np.int64),
            digest=pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
            ),
            halves=pa.FixedSizeListArray.from_arrays(
                half_keys.ravel(), len(slots)
            ).cast(pa.list_(pa.int64())),
            parity=pa.array(
                [_build_parity_bitmap(shingles) for shingles in sets], pa.binary()
            ),
        )

    def linked(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Return whether each pair of texts meets the Jaccard threshold, computed on their full shingle sets."""
        texts = pa.concat_arrays([left_texts, right_texts]).dictionary_encode()
        sets = self.shingle_sets(texts.dictionary)
        matches = []
        for left, right in texts.indices.to_numpy().reshape(2, -1).T:
            overlap = len(np.intersect1d(sets[left], sets[right], assume_unique=True))
            matches.append(
                100 * overlap
                >= self.percent * (len(sets[left]) + len(sets[right]) - overlap)
            )
        return pa.array(matches, pa.bool_())

    def possible_partners(
        self,
        sizes: np.ndarray,
        parities: list[bytes],
        components: np.ndarray,
        blocks: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Given sets sorted by size, yield each one's candidates among later sets in other components, nearest first.

        If the sets come from two blocks, only cross-block pairs are considered. The filter has no false negatives: the
        Hamming distance between two bitmaps is at most the size of their sets' symmetric difference (Sandes et al.,
        "Bitmap Filter", 2017).
        """
        widths = np.array([len(parity) for parity in parities])
        window_ends = np.searchsorted(sizes * self.percent, sizes * 100, side="right")
        is_cross_block = blocks.min() != blocks.max()
        for width in set(widths.tolist()):
            start, end = np.searchsorted(widths, [width, width + 1])
            bitmaps = np.array(
                [
                    _fold_bitmap(parity, width)
                    for parity in parities[start : window_ends[end - 1]]
                ]
            )
            for i in range(start, end):
                window = slice(i + 1, window_ends[i])
                eligible = (components[window] != components[i]) & (
                    (blocks[window] != blocks[i]) == is_cross_block
                )
                if len(candidates := np.flatnonzero(eligible) + i + 1):
                    distances = np.bitwise_count(
                        bitmaps[candidates - start] ^ bitmaps[i - start]
                    ).sum(1, np.int64)
                    excess = distances * (100 + self.percent) - (
                        sizes[candidates] + sizes[i]
                    ) * (100 - self.percent)
                    within_bound = np.flatnonzero(excess <= 0)
                    yield i, candidates[
                        within_bound[np.argsort(excess[within_bound], kind="stable")]
                    ]


def _distinct(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    return sorted_hashes[is_first]


def _compute_minhashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute one minhash per multiplier. Each odd multiplier defines a permutation of the odd 32-bit integers."""
    values = shingles.astype(np.uint32) | 1
    minhashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        np.minimum(
            minhashes,
            (multipliers[:, None] * values[start : start + _SHINGLE_BATCH_SIZE]).min(
                axis=1
            ),
            out=minhashes,
        )
    return minhashes


def _build_parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap of power-of-two length in which each shingle toggles one bit."""
    num_bits = max(64, 1 << (_PARITY_BITS_PER_SHINGLE * len(shingles)).bit_length())
    return np.packbits(
        np.bincount(
            (shingles >> 32).astype(np.int64) & (num_bits - 1), minlength=num_bits
        )
        & 1
    ).tobytes()


def _fold_bitmap(parity: bytes, width: int) -> np.ndarray:
    """XOR-fold a parity bitmap to ``width`` bytes, which is equivalent to building it at that width."""
    bitmap = np.frombuffer(parity, np.uint64)
    return (
        bitmap
        if len(parity) == width
        else np.bitwise_xor.reduce(bitmap.reshape(-1, width // 8))
    )
