"""Connected components of a document graph, contracted within each partition before any distributed pass."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from smeltery.operators.components import connected_components
from smeltery.operators.frames import pin

EDGES_PER_TASK = 500_000


def find_connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to the smallest node ID in its ``component``. The smallest node itself has no row.

    Edges are materialised pairs of longs. Each partition is contracted to star graphs, which are then merged across
    partitions if there is more than one.
    """
    num_partitions = math.ceil(edges_df.count() / edges_per_task)
    partitioned_df = (
        edges_df.repartitionByRange(num_partitions, *reversed(edges_df.columns))
        if num_partitions > 1
        else edges_df.coalesce(1)
    )
    contracted_df = pin(
        partitioned_df.mapInArrow(_contract, "node long, component long")
    )
    return connected_components(contracted_df) if num_partitions > 1 else contracted_df


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = np.hstack(
        [np.empty((2, 0), np.int64), *(np.array(batch.columns) for batch in batches)]
    )
    nodes, node_indices = np.unique(endpoints.ravel(), return_inverse=True)
    (src, dst), root = node_indices.reshape(2, -1), np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    is_non_root = root != np.arange(len(nodes))
    yield pa.record_batch(
        {"node": nodes[is_non_root], "component": nodes[root[is_non_root]]}
    )
