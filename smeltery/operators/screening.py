"""Pre-filter a large table before a shuffle when only rows with certain keys are needed.

The keys are hashed into a Bloom filter: a table of 64-bit words, where each key sets a few bits in one word. Its size
is capped, so it can be broadcast when the keys can't. A fuller filter gives more false positives, but no false negatives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from smeltery.operators.frames import with_pushdown_barrier, estimated_bytes
from smeltery.operators.joins import broadcast_threshold, fits_broadcast

_KEYS_PER_WORD, _BITS_PER_KEY = 8, 4
_MAX_FILTER_WORDS = 2**21

# With more keys than this, most rows would pass even the largest filter.
_MAX_FILTER_KEYS = 32 * _MAX_FILTER_WORDS


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidates that may match a ``keys_df`` row on all its columns, and definite non-matches.

    Matching is null-safe. If filtering would bring no benefit, all rows are returned as candidates.
    """
    threshold = broadcast_threshold(df)
    size_bytes = estimated_bytes(df)
    # Equal numbers of different types have different hashes.
    types_match = df.select(*keys_df.columns).dtypes == keys_df.dtypes
    should_filter = (
        types_match
        and 0 <= threshold < size_bytes
        and estimated_bytes(keys_df) < size_bytes
        and not fits_broadcast(keys_df)
    )
    if not should_filter or (num_keys := keys_df.count()) > _MAX_FILTER_KEYS:
        return df, df.limit(0)

    key_hash = xxhash64(*keys_df.columns)
    word_index = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % min(
        _MAX_FILTER_WORDS, num_keys // _KEYS_PER_WORD + 1
    )
    bitmask, one = lit(0), lit(1).cast("bigint")
    for i in range(_BITS_PER_KEY):
        bit_index = shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(call_function("shiftleft", one, bit_index))
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    probed = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    # Without the barrier, a downstream join on these columns would be pushed below the filter.
    candidates = with_pushdown_barrier(probed.filter(might_match), *keys_df.columns)
    return candidates.select(*df.columns), probed.filter(~might_match).select(
        *df.columns
    )
