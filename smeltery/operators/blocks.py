"""Join a materialized DataFrame to several large lookups while shuffling it only once.

Regular joins shuffle every row for each lookup. Here the rows are partitioned once, by date, into blocks of similar
size. Only their distinct join keys are shuffled for each lookup, and matches are replicated to the blocks needing them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    explode,
    expr,
    getbit,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from smeltery.operators.frames import pin
from smeltery.operators.joins import ROWS_PER_TASK, fits_broadcast
from smeltery.session import parallel_map

_BLOCK = "_block"

# Each block holds its matches in memory. Keys with more rows than this are hot and must together fit in one task.
_MAX_MATCHES_PER_KEY = 8

# Blocks may be smaller than the target task size by this factor to keep all cores busy, or larger by the same factor.
_TOLERANCE_FACTOR = 4


def block_join(
    df: DataFrame,
    *lookups: tuple[str, DataFrame],
    day: str,
    unit: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame | None:
    """Left join each ``(key, lookup)``. Null keys never match. Each output partition covers a contiguous date range.

    Rows with the same ``day`` and ``unit`` are co-located. ``df`` is read several times, so it should be materialized.
    Returns ``None`` when regular joins are a better fit: ``df`` or all lookups are small enough to broadcast, or a unit
    or a lookup's hot keys have too many rows for one task.
    """
    spark = df.sparkSession
    if fits_broadcast(df) or all(
        broadcastable := parallel_map(
            spark, fits_broadcast, (lookup_df for _, lookup_df in lookups)
        )
    ):
        return None
    if (
        max(parallel_map(spark, lambda pair: _count_hot_key_rows(*pair), lookups))
        > rows_per_task
    ):
        return None
    blocked, num_blocks = _assign_blocks(df, day, unit, rows_per_task)
    if (
        not blocked.groupBy(_BLOCK)
        .count()
        .filter(col("count") > _TOLERANCE_FACTOR * rows_per_task)
        .isEmpty()
    ):
        return None

    # Both sides are co-partitioned by block ID, so joining on that ID and a key needs no further shuffle.
    joined = blocked.repartitionById(num_blocks, _BLOCK)
    for (key, lookup), can_broadcast in zip(lookups, broadcastable):
        if can_broadcast:
            joined = joined.join(broadcast(lookup), key, "left")
        else:
            matches = _replicate_lookup_per_block(
                blocked, num_blocks, key, lookup
            ).repartitionById(num_blocks, _BLOCK)
            joined = joined.join(matches.hint("shuffle_hash"), [_BLOCK, key], "left")
    return joined.drop(_BLOCK)


def _count_hot_key_rows(key: str, lookup: DataFrame) -> int:
    hot_keys = (
        lookup.filter(isnotnull(key))
        .groupBy(key)
        .count()
        .filter(col("count") > _MAX_MATCHES_PER_KEY)
    )
    return hot_keys.agg(F.sum("count")).first()[0] or 0


def _assign_blocks(
    df: DataFrame, day: str, unit: str, rows_per_task: int
) -> tuple[DataFrame, int]:
    """Return ``df`` with a ``_BLOCK`` column, and the number of blocks. High-volume days span multiple blocks."""
    day_counts = df.groupBy(col(day).alias("_day")).agg(count("*").alias("_rows"))
    day_counts = pin(
        day_counts.withColumn(
            "_before", F.sum("_rows").over(Window.orderBy("_day")) - col("_rows")
        )
    )
    total_rows = day_counts.agg(F.sum("_rows")).first()[0] or 1
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        2,
        math.ceil(total_rows / rows_per_task),
        min(cores, total_rows * _TOLERANCE_FACTOR // rows_per_task),
    )
    position = col("_before") + pmod(xxhash64(unit), col("_rows"))
    joined = df.join(broadcast(day_counts), col(day).eqNullSafe(col("_day")))
    return (
        joined.select(
            *df.columns,
            (position / math.ceil(total_rows / num_blocks)).cast("int").alias(_BLOCK),
        ),
        num_blocks,
    )


def _replicate_lookup_per_block(
    blocked: DataFrame, num_blocks: int, key: str, lookup: DataFrame
) -> DataFrame:
    """Replicate each lookup row to every block containing its key. A key's blocks are encoded as 64-bit masks."""
    block_bit = expr(f"shiftleft(1L, {_BLOCK} % 64)")
    first_block = (col(_BLOCK) - col(_BLOCK) % 64).alias("_first")
    bitmasks = (
        blocked.filter(isnotnull(key))
        .groupBy(key, first_block)
        .agg(bit_or(block_bit).alias("_bits"))
    )
    matches = bitmasks.join(lookup.hint("merge"), key).withColumn(
        "_bit", explode(lit(list(range(min(64, num_blocks)))))
    )
    block_id = (col("_first") + col("_bit")).alias(_BLOCK)
    return matches.filter(getbit("_bits", "_bit") == 1).select(
        block_id, *lookup.columns
    )
