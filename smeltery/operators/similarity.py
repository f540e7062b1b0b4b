"""An exact similarity join for strings within edit distance 2, without comparing all pairs.

Each string is split into segments. Two edits affect at most two segments, so a similar string shares
everything outside some pair of them: the prefix, the suffix, and the middle, which one edit may have
shifted by a character. These parts form a signature, and strings are compared only if a signature matches.
With three segments, this is the filter of Li et al., "Pass-Join" (2011). Large blocks use five, which gives
more but longer signatures, so that a common first name alone doesn't produce a candidate pair.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    right,
    when,
    xxhash64,
)

from smeltery.operators.frames import alias_columns
from smeltery.operators.joins import lookup_join

MAX_EDITS = 2
LARGE_BLOCK_THRESHOLD = 1000
_FEW_SEGMENTS, _MANY_SEGMENTS = 3, 5


def find_similar_pairs(
    df: DataFrame,
    block_col: str,
    text_col: str,
    large_block_threshold: int = LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return ``block_col``, ``text_a``, ``text_b`` and ``distance`` for each unordered similar pair within a block.

    ``df`` must be deduplicated and is read several times. Self-pairs are included. Distance is measured in code points.
    """
    block_flags = df.groupBy(block_col).agg(
        (count("*") >= large_block_threshold).alias("_crowded")
    )
    annotated = lookup_join(df, block_flags, [block_col]).withColumn(
        "_length", F.length(text_col)
    )
    shorter = _candidate_join_keys(
        annotated, block_col, text_col, edited=False
    ).withColumnRenamed(text_col, "_shorter")
    longer = _candidate_join_keys(
        annotated, block_col, text_col, edited=True
    ).withColumnRenamed(text_col, "_longer")
    pair_cols = alias_columns(
        text_a=least("_shorter", "_longer"),
        text_b=greatest("_shorter", "_longer"),
        distance=levenshtein("_shorter", "_longer", MAX_EDITS),
    )
    # Force a sort-merge join: the input size doesn't reflect the exploded signatures, so broadcasting is unsafe.
    candidates = (
        shorter.hint("merge")
        .join(longer, ["_remainder", block_col])
        .filter(col("_shorter") != col("_longer"))
    )
    matches = (
        candidates.select(block_col, *pair_cols).filter(col("distance") > 0).distinct()
    )
    return matches.union(df.select(block_col, text_col, text_col, lit(0)))


def _alignments(num_segments: int, edited: bool) -> Column:
    """Enumerate a string's alignments with one of equal or shorter length, or with itself if not ``edited``.

    Each alignment holds the other string's segment count, the indices of the two edited segments,
    the length difference, and the shift of the part between those segments.
    """
    alignments = (
        (num_segments, first, second, length_diff, shift)
        for first, second in combinations(range(num_segments), 2)
        for length_diff in range(MAX_EDITS + 1)
        for shift in ((0,) if second == first + 1 else range(length_diff - 1, 2))
        if edited or length_diff == shift == 0
    )
    return expr(f"array({', '.join(f'struct{alignment}' for alignment in alignments)})")


def _candidate_join_keys(
    df: DataFrame, block_col: str, text_col: str, edited: bool
) -> DataFrame:
    alignments = when(col("_crowded"), _alignments(_MANY_SEGMENTS, edited)).otherwise(
        _alignments(_FEW_SEGMENTS, edited)
    )
    first = col("_first")
    second = col("_second")
    full_text = col(text_col)
    length = col("_length") - col("_shorter")

    def get_offset(segment: Column) -> Column:
        return (length * segment / col("_segments")).cast("int")

    prefix = left(full_text, get_offset(first))
    middle = full_text.substr(
        get_offset(first + 1) + col("_moved") + 1,
        get_offset(second) - get_offset(first + 1),
    )
    suffix = right(full_text, length - get_offset(second + 1))
    aligned = df.select(
        "*",
        inline(alignments).alias(
            "_segments", "_first", "_second", "_shorter", "_moved"
        ),
    )
    signature = xxhash64(block_col, length, first, second, prefix, middle, suffix)
    return aligned.select(block_col, text_col, signature.alias("_remainder"))
