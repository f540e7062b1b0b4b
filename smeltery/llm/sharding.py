"""Split documents into shards of nearly equal byte size by histogram sort, using only built-in Spark functions.

See Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm" (1993). Sample-based range partitioning only
roughly balances row counts. This module computes the exact bytes below candidate keys and refines the histogram cells
where a boundary is still outside the tolerance. These passes read only keys and sizes. Texts shuffle once, at the end.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    expr,
    floor,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from smeltery.llm.rows import long_array, nest_rows, get_shuffle_partitions, unnest_rows
from smeltery.operators.frames import alias_columns, pin

# Storage overhead per record, excluding its text.
RECORD_BYTES = 16

_PROBES_PER_PASS = 4096
_MIN_PROBES_PER_CELL = 16
_ID_BITS = 24


class Cell(NamedTuple):
    """A histogram cell between two probe keys: its minimum and maximum key, total size and row count."""

    low: int
    high: int
    size: int
    rows: int


class Splitter(NamedTuple):
    """The first key of a range, and the number of rows in all earlier ranges."""

    key: int
    rows_below: int


def shard_documents(
    docs: DataFrame, num_shards: int, tolerance: float = 0.01, key: Column | None = None
) -> DataFrame:
    """Add each document's ``size``, ``shard`` and ``slot``, a contiguous zero-based position within the shard.

    Size is the UTF-8 length of the text (0 if null) plus ``RECORD_BYTES``. Every shard is within ``tolerance`` of the
    mean size, unless the rows of a single key exceed that margin. Shards and slots are ordered by ``key``, a long with
    null treated as 0. The default is a pseudorandom order that keeps identical texts adjacent, so they share a shard
    unless balancing requires a split. Rows with equal keys, such as duplicate rows, always share a shard.
    Shards are left empty if there are too few documents.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = coalesce(octet_length("text"), lit(0)).cast("long") + RECORD_BYTES
    keyed = nest_rows(
        docs,
        key=coalesce((_text_sort_key() if key is None else key).cast("long"), lit(0)),
        size=size,
    )

    # Split each shard into several ranges to maintain parallelism when there are only a few large shards.
    ranges_per_shard = math.ceil(get_shuffle_partitions(docs.sparkSession) / num_shards)
    splitters = find_splitters(
        pin(keyed.select("key", "size")), num_shards * ranges_per_shard, tolerance
    )
    row_offsets = [splitter.rows_below for splitter in splitters]
    first_slots = long_array(
        offset - row_offsets[index - index % ranges_per_shard]
        for index, offset in enumerate(row_offsets)
    )

    with_range = keyed.withColumn(
        "range", find_range_index(col("key"), [splitter.key for splitter in splitters])
    )
    position_in_range = (
        row_number().over(Window.partitionBy("range").orderBy("key", "size")) - 1
    )
    return unnest_rows(
        with_range.repartitionById(max(len(splitters), 1), "range"),
        size="size",
        shard=floor(col("range") / ranges_per_shard).cast("int"),
        slot=get(first_slots, col("range")) + position_in_range,
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``shard_documents`` to a new Parquet directory, partitioned by shard and sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _text_sort_key() -> Column:
    return shiftleft(xxhash64("text"), _ID_BITS) + pmod(
        xxhash64("doc_id"), lit(1 << _ID_BITS)
    )


def find_splitters(
    key_sizes: DataFrame, num_ranges: int, tolerance: float
) -> list[Splitter]:
    """Find splitters that divide rows of ``key`` and ``size`` into nearly equal ranges, omitting trailing empty ones.

    Each pass collects a number of cells that depends only on ``num_ranges``, and narrows them at least sixteenfold.
    """
    cell_aggs = alias_columns(
        low=F.min("key"), high=F.max("key"), size=F.sum("size"), rows=count("*")
    )
    cells = [
        Cell(*row) for row in key_sizes.agg(*cell_aggs).filter("rows > 0").collect()
    ]
    if not cells:
        return []
    targets = [cells[0].size * index / num_ranges for index in range(num_ranges)]
    max_error = tolerance * cells[0].size / num_ranges / 2
    shift_bits = None
    while True:
        edges = list(accumulate((cell.size for cell in cells), initial=0))
        missed_targets = (
            target
            for target in targets
            if abs(edges[_nearest_edge_index(edges, target)] - target) > max_error
        )
        coarse_cells = {
            cells[bisect_right(edges, target) - 1] for target in missed_targets
        }
        coarse_cells = {cell for cell in coarse_cells if cell.low < cell.high}
        if not coarse_cells:
            break
        rows_to_refine = (
            key_sizes
            if shift_bits is None
            else key_sizes.filter(_in_cells(coarse_cells, shift_bits))
        )
        max_width_bits = max(
            ((cell.low ^ cell.high) % 2**64).bit_length() for cell in coarse_cells
        )
        shift_bits = max(
            0,
            max_width_bits
            - int(
                math.log2(
                    max(_PROBES_PER_PASS / len(coarse_cells), _MIN_PROBES_PER_CELL)
                )
            ),
        )
        refined = (
            rows_to_refine.groupBy(shiftright("key", shift_bits))
            .agg(*cell_aggs)
            .collect()
        )
        cells = sorted(
            [
                *(cell for cell in cells if cell not in coarse_cells),
                *(Cell(*row[1:]) for row in refined),
            ]
        )

    row_offsets = list(accumulate((cell.rows for cell in cells), initial=0))
    split_indices = (_nearest_edge_index(edges, target) for target in targets)
    return [
        Splitter(cells[index].low, row_offsets[index])
        for index in split_indices
        if index < len(cells)
    ]


def _nearest_edge_index(edges: Sequence[int], target: float) -> int:
    upper = bisect_right(edges, target)
    return upper if edges[upper] - target < target - edges[upper - 1] else upper - 1


def _in_cells(cells: set[Cell], shift_bits: int) -> Column:
    return expr(
        f"shiftright(key, {shift_bits}) IN ({', '.join(f'{cell.low >> shift_bits}L' for cell in cells)})"
    )


def find_range_index(key: Column, start_keys: Sequence[int]) -> Column:
    """Return the index of the last range that starts at or before ``key``, using binary search."""
    starts = long_array(start_keys)
    strides = lit(
        [1 << bit for bit in reversed(range(len(start_keys).bit_length() + 1))]
    )
    return aggregate(
        strides,
        lit(0),
        lambda index, stride: when(
            get(starts, index + stride) <= key, index + stride
        ).otherwise(index),
    )
