"""Row numbers, running sums and lag/lead values over ordered data of any size.

A window function sends a whole group, or the whole table, to one task. Here the data is range
partitioned and processed in parallel, and only one summary row per range crosses range boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from smeltery.operators.frames import alias_columns, pin

# Columns holding a row's range partition ID and an ID that increases monotonically in sort order.
RANGE, PLACE = "_range", "_place"

# monotonically_increasing_id() stores the row's position within its partition in the lower 33 bits.
_ROW_POSITION_MASK = 2**33 - 1

# Up to this many rows, a regular window is cheaper than exchanging summaries between ranges.
FEW_ROWS = 10_000


def ascending(*names: str) -> list[Column]:
    """Return the warehouse's standard sort order: ascending by code point, nulls last."""
    return [asc_nulls_last(name) for name in names]


def range_partition_and_sort(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort ``df`` into range partitions of similar size and add ``RANGE`` and ``PLACE``.

    The source partition ID is the tie-breaker, so even many equal rows are spread across ranges,
    and identically on task retry. The result is materialized because the range boundaries are
    sampled and would change on re-evaluation.
    """
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *order_by, col("_origin")
    )
    sorted_df = partitioned.drop("_origin").sortWithinPartitions(*order_by)
    return pin(
        sorted_df.withColumns(
            {RANGE: spark_partition_id(), PLACE: monotonically_increasing_id()}
        )
    )


def with_sequential_key(
    df: DataFrame, order_by: Sequence[Column], key_col: str, after: int = 0
) -> DataFrame:
    """Number the rows ``after + 1``, ``after + 2``, ... without gaps, in a new first column.

    Collects one row count per range to the driver to compute each range's first key.
    """
    sorted_df = range_partition_and_sort(df, order_by)
    sizes = dict(sorted_df.groupBy(RANGE).count().collect())
    first_keys = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))),
        initial=after + 1,
    )
    first_key = expr(f"array({', '.join(f'{key}L' for key in first_keys)})")[col(RANGE)]
    return sorted_df.select(
        (first_key + col(PLACE).bitwiseAND(_ROW_POSITION_MASK)).alias(key_col),
        *df.columns,
    )


def with_window_columns(
    sorted_df: DataFrame,
    keys: Sequence[str],
    *,
    running: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add running sums and lag (``previous``) or lead (``following``) values within groups of any size.

    ``sorted_df`` must be ordered within each group by ``RANGE``, then ``PLACE``, as returned by
    ``range_partition_and_sort``. It is read twice. No task processes more than one range of a group.
    Without ``keys``, the whole table is one group. Summed values must not be null.

    Passing a ``row_count`` of at most ``FEW_ROWS`` gives the same result with a simpler plan.
    """
    is_small = row_count is not None and row_count <= FEW_ROWS
    chunked = sorted_df.withColumn("_piece", struct(*keys, RANGE))
    local_window = (
        Window.partitionBy(*keys).orderBy(RANGE, PLACE)
        if is_small
        else Window.partitionBy("_piece").orderBy(PLACE)
    )
    carry_window = Window.partitionBy(*keys).orderBy(RANGE)
    local_cols = {}
    summary_cols = {}
    carry_cols = {}
    result_cols = {}
    for name, value in (running or {}).items():
        local_cols[name] = F.sum(value).over(
            local_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        summary_cols[name] = F.sum(value)
        carry_cols[name] = F.sum(name).over(
            carry_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        result_cols[name] = col(name) + coalesce(col(f"_carry.{name}"), lit(0))
    for values, offset_fn, boundary_fn in (
        (previous, lag, max_by),
        (following, lead, min_by),
    ):
        for name, value in (values or {}).items():
            # Wrap in a struct to distinguish a null value from having no adjacent row in this range.
            wrapped = struct(value.alias("value"))
            local_cols[name] = offset_fn(wrapped).over(local_window)
            summary_cols[name] = boundary_fn(wrapped, PLACE)
            carry_cols[name] = offset_fn(name).over(carry_window)
            result_cols[name] = coalesce(name, f"_carry.{name}")["value"]
    if is_small:
        offset_cols = {
            name: col(name)["value"]
            for name in local_cols
            if name not in (running or {})
        }
        return sorted_df.withColumns(local_cols).withColumns(offset_cols)

    carries = (
        sorted_df.groupBy(*keys, RANGE)
        .agg(*alias_columns(**summary_cols))
        .select(*keys, RANGE, *alias_columns(**carry_cols))
        .dropna(how="all", subset=list(carry_cols))
        .select(*alias_columns(_piece=struct(*keys, RANGE), _carry=struct(*carry_cols)))
    )
    return (
        chunked.withColumns(local_cols)
        .join(carries, "_piece", "left")
        .withColumns(result_cols)
        .drop("_piece", "_carry")
    )
