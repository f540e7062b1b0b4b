"""Joins that tolerate skewed join keys.

Nothing here forces a broadcast. Spark broadcasts a side whose size is under the session's threshold and shuffles it
otherwise. That estimate uses compressed file sizes, so ``fanout_join`` also counts rows and shuffles any side that is
underestimated. In a shuffle join, adaptive query execution (AQE) splits the left side's skewed partitions, but only if
both sides are shuffled for that join alone and nothing downstream relies on the partitioning. Null-safe and salted
keys are partitioned differently from plain keys, which satisfies both conditions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from smeltery.operators.frames import estimated_bytes, pin, union_all
from smeltery.session import parallel_map

ROWS_PER_TASK = 1_000_000
_SAMPLES_PER_TASK = 100

# Minimum size of a row in a broadcast table.
_BROADCAST_ROW_BYTES = 32


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup with one or a few rows per key.

    Keys are compared with null-safe equality. ``where`` is an additional join condition.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(lookup_key)) for key, lookup_key in key_aliases.items()
    ]
    joined = rows.join(
        lookup.withColumnsRenamed(key_aliases),
        conditions if where is None else [*conditions, where],
        how,
    )
    return joined.drop(*key_aliases.values())


def fanout_join(
    rows: DataFrame, *lookups: tuple[str, DataFrame], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Left join each ``(key, lookup)`` in turn. Keys may be skewed on either side, and null keys never match."""
    non_null_lookups = [(key, lookup.filter(isnotnull(key))) for key, lookup in lookups]
    broadcastable = parallel_map(
        rows.sparkSession, fits_broadcast, (lookup_df for _, lookup_df in lookups)
    )
    share_shuffle = _can_share_shuffle(
        rows,
        [
            pair
            for pair, can_broadcast in zip(non_null_lookups, broadcastable)
            if not can_broadcast
        ],
        rows_per_task,
    )
    joined = rows
    for (key, lookup), can_broadcast in zip(non_null_lookups, broadcastable):
        if can_broadcast or share_shuffle:
            joined = joined.join(
                lookup if can_broadcast else lookup.hint("merge"), key, "left"
            )
            continue
        if fits_broadcast(rows):
            # Pre-filter the lookup to avoid shuffling a whole dimension for a small batch.
            lookup = lookup.join(rows.select(key).distinct(), key, "left_semi")
        joined = _salted_join(joined, lookup, key, rows_per_task)
    return joined


def broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def broadcast_row_limit(rows: DataFrame) -> int:
    return broadcast_threshold(rows) // _BROADCAST_ROW_BYTES


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is within the session's broadcast threshold, by both estimated size and row count.

    Rows are counted only if the estimate fits. The count stops one row past the limit, so a single task is enough.
    """
    threshold = broadcast_threshold(rows)
    max_rows = broadcast_row_limit(rows)
    return (
        estimated_bytes(rows) <= threshold
        and rows.coalesce(1).limit(max_rows + 1).count() <= max_rows
    )


def has_hot_key(rows: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK) -> bool:
    """Estimate from a sample whether any key value, including null, has more than ``rows_per_task`` rows."""
    return not _estimate_salt_buckets(rows, key, rows_per_task).isEmpty()


def _can_share_shuffle(
    rows: DataFrame, lookups: Sequence[tuple[str, DataFrame]], rows_per_task: int
) -> bool:
    """Return whether several lookups share a join key and no sampled key value yields too many rows for one task.

    Regular joins then shuffle ``rows`` once for all lookups. Their partitions are never split, hence the skew check.
    """
    keys = {key for key, _ in lookups}
    if len(lookups) < 2 or len(keys) > 1 or fits_broadcast(rows):
        return False
    sides = [rows, *(lookup for _, lookup in lookups)]
    # Duplicate keys multiply in a join, so the sample must detect a value with only sqrt(rows_per_task) rows on one side.
    fraction = min(1.0, math.sqrt(_SAMPLES_PER_TASK / rows_per_task))
    sampled = union_all(
        side.select(*keys, lit(i).alias("_side")).sample(fraction, seed=i)
        for i, side in enumerate(sides)
    )
    # Discount the first hit, since a value that is sampled once may be unique.
    estimated_counts = (
        greatest((count_if(col("_side") == i) - 1) / fraction, lit(1))
        for i in range(len(sides))
    )
    return (
        sampled.groupBy(*keys)
        .agg(math.prod(estimated_counts).alias("_rows"))
        .filter(col("_rows") > rows_per_task)
        .isEmpty()
    )


def _salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, rows_per_task: int
) -> DataFrame:
    """Left join by salting the lookup's hot keys and replicating rows with those keys to every salt bucket.

    AQE can't handle this skew, because it doesn't split the right side of a left join.
    """
    hot_keys = pin(_estimate_salt_buckets(lookup, key, rows_per_task))
    if hot_keys.isEmpty():
        rows, lookup = (side.withColumn("_pieces", lit(1)) for side in (rows, lookup))
    else:
        # Materialize the lookup so that row positions, and therefore salts, are stable across task retries.
        rows, lookup = (
            side.join(hot_keys, key, "left").fillna({"_pieces": 1})
            for side in (rows, pin(lookup))
        )
    num_buckets = col("_pieces")
    salted = lookup.withColumn(
        "_lookup_salt", pmod(F.hash(monotonically_increasing_id()), num_buckets)
    )
    salted = salted.withColumnRenamed(key, "_lookup_key").drop("_pieces")
    # Column pruning may leave only the key, in which case Spark estimates the size from that column alone.
    if estimated_bytes(lookup.select(key)) <= broadcast_threshold(salted):
        salted = salted.hint("merge")
    replicated = rows.withColumn("_salt", explode(sequence(lit(0), num_buckets - 1)))
    replicated = replicated.withColumn(
        "_salt", when(isnull(key), spark_partition_id()).otherwise(col("_salt"))
    )
    conditions = [col(key) == col("_lookup_key"), col("_salt") == col("_lookup_salt")]
    # A salted key always has matches, so drop replicas that hit an empty bucket instead of keeping them as unmatched.
    joined = replicated.join(salted, conditions, "left").filter(
        isnotnull("_lookup_key") | (num_buckets == 1)
    )
    return joined.drop("_pieces", "_salt", "_lookup_key", "_lookup_salt")


def _estimate_salt_buckets(
    lookup: DataFrame, key: str, rows_per_task: int
) -> DataFrame:
    """Estimate each hot key's salt bucket count (``_pieces``) from a sample. The join is correct for any estimate."""
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    num_buckets = (
        ceil(count("*") / (fraction * rows_per_task)).cast("int").alias("_pieces")
    )
    return (
        lookup.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg(num_buckets)
        .filter("_pieces > 1")
    )
