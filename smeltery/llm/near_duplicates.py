"""Near-duplicate detection using MinHash LSH with tensored banding.

See Andoni and Indyk (2006), and Christiani, "Fast Locality-Sensitive Hashing Frameworks" (2019). Documents that share
a bucket key are candidate pairs, and a pair becomes an edge only after its full shingle sets are compared. Buckets
are never expanded into all pairs, so the cost of a large duplicate cluster is linear in its size:

1. Deduplicate identical shingle sets, keeping one representative.
2. Drop half-keys that occur only once, since a bucket key can only match if both of its halves do.
3. Pick the most central document in each bucket as its leader, and compare each document with its most frequent
   leader. This connects most clusters.
4. Split buckets that still span multiple components into random blocks, and compare each document with its nearest
   neighbour in the block. This connects clusters that have no central document.
5. Compare documents still outside their bucket's largest component with the rest of the bucket, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    mode,
    nullif,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from smeltery.llm.links import find_connected_components
from smeltery.llm.minhash import SIGNATURE_TYPE, LshConfig
from smeltery.llm.rows import (
    ROW,
    broadcast_if_small,
    nest_rows,
    unnest_rows,
    join_pair_values,
)
from smeltery.llm.words import apply_text_udf
from smeltery.operators.frames import alias_columns, pin
from smeltery.operators.joins import lookup_join

BLOCK_SIZE = 1024

_PAIRS_PER_BATCH = 100_000


def find_near_duplicates(docs: DataFrame, config: LshConfig = LshConfig()) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    Word comparison is case-insensitive for ASCII letters. ``component_id`` is the smallest ID in the connected
    component, and the document with that ID is kept. Null texts and texts with no words have no shingles or edges.
    Rows with a null ID have no edges, get a null component and are kept. Rows with the same ID share their edges.
    Empty input produces an empty result.
    """
    return _assign_duplicate_groups(docs, config).drop("text_hash")


def drop_near_duplicates(docs: DataFrame, config: LshConfig = LshConfig()) -> DataFrame:
    """Return the original rows kept by ``find_near_duplicates``, deduplicated by non-null ID and text."""
    decisions = (
        _assign_duplicate_groups(docs, config)
        .groupBy("doc_id", "text_hash", "kept")
        .count()
    )
    duplicates = pin(
        decisions.filter("doc_id IS NOT NULL AND (NOT kept OR count > 1)").drop("count")
    )
    rows = nest_rows(docs, doc_id="doc_id", text_hash=xxhash64("text"))
    join_keys = ["doc_id", "text_hash"]
    retained = rows.join(broadcast_if_small(duplicates), join_keys, "left_anti").select(
        ROW
    )
    if not (exact_duplicates := duplicates.filter("kept")).isEmpty():
        deduplicated = (
            rows.join(broadcast_if_small(exact_duplicates), join_keys, "left_semi")
            .groupBy(*join_keys)
            .agg(first(ROW).alias(ROW))
        )
        retained = retained.union(deduplicated.select(ROW))
    return unnest_rows(retained)


def _assign_duplicate_groups(docs: DataFrame, config: LshConfig) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), "text")
    signature = apply_text_udf(config.signatures, SIGNATURE_TYPE, "text")
    signatures = texts.select(
        "doc_id", *alias_columns(text_hash=xxhash64("text"), signature=signature)
    )
    signatures = pin(signatures.select("doc_id", "text_hash", "signature.*"))

    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    signature_aggs = (
        first(name).alias(name) for name in ("n_shingles", "halves", "parity")
    )
    representatives = pin(
        signatures.filter(is_eligible)
        .groupBy("digest")
        .agg(*alias_columns(node=F.min("doc_id"), copies=count("*")), *signature_aggs)
    )
    components = _find_components(representatives, texts, config)

    labelled = representatives.join(
        broadcast_if_small(components), "node", "left"
    ).filter("copies > 1 OR component IS NOT NULL")
    labels = pin(
        labelled.select("digest", coalesce("component", "node").alias("component"))
    )
    component = coalesce(when(is_eligible, col("component")), "doc_id")
    return signatures.join(
        broadcast_if_small(labels, row_bytes=48), "digest", "left"
    ).select(
        "doc_id",
        "n_shingles",
        *alias_columns(
            component_id=component, kept=component.eqNullSafe(col("doc_id"))
        ),
        "text_hash",
    )


def _find_components(
    representatives: DataFrame, texts: DataFrame, config: LshConfig
) -> DataFrame:
    candidates = pin(_filter_shared_half_keys(representatives))
    leader_pairs = pin(_find_bucket_leaders(_build_bucket_entries(candidates)))
    colliding_nodes = broadcast_if_small(leader_pairs.select("node"))
    texts = pin(
        texts.withColumnRenamed("doc_id", "node").join(
            colliding_nodes, "node", "left_semi"
        )
    )

    edges = _verify_pairs(leader_pairs, texts, config)
    components = find_connected_components(edges)
    if (
        unresolved := pin(
            _find_unresolved_members(_with_component(candidates, components))
        )
    ).isEmpty():
        return components
    for exhaustive in (False, True):
        tiles = _build_tiles(
            _with_component(unresolved, components), representatives, exhaustive
        )
        if not (
            pairs := _generate_candidate_pairs(tiles, config, exhaustive)
        ).isEmpty():
            edges = edges.union(_verify_pairs(pairs, texts, config))
            components = find_connected_components(edges)
    return components


def _join_aggregate(df: DataFrame, aggregate_df: DataFrame) -> DataFrame:
    """Inner-join ``df`` to ``aggregate_df`` on the latter's first column. Skewed keys are split across tasks."""
    return lookup_join(df, aggregate_df, aggregate_df.columns[:1], "inner")


def _filter_shared_half_keys(representatives: DataFrame) -> DataFrame:
    """Return nodes that share both a first and a second half-key with other nodes.

    ``typical`` is a centrality score that increases with the number of half-key collisions.
    """
    half_keys = representatives.select("node", explode("halves").alias("half"))
    shared_half_keys = _join_aggregate(
        half_keys, half_keys.groupBy("half").count().filter("count > 1")
    )
    first_halves, second_halves = (
        collect_list(when(col("half").bitwiseAND(1) == side, col("half")))
        for side in (0, 1)
    )
    tie_break = xxhash64("node") / 2.0**64
    candidates = shared_half_keys.groupBy("node").agg(
        *alias_columns(
            firsts=first_halves,
            seconds=second_halves,
            typical=F.sum("count") + tie_break,
        )
    )
    return candidates.filter("size(firsts) > 0 AND size(seconds) > 0")


def _build_bucket_entries(candidates: DataFrame) -> DataFrame:
    half_key_pairs = candidates.withColumn("first", explode("firsts")).withColumn(
        "second", explode("seconds")
    )
    return half_key_pairs.withColumn("key", xxhash64("first", "second"))


def _find_bucket_leaders(entries: DataFrame) -> DataFrame:
    """Pair each ``node`` that shares a bucket with its most frequent leader, ``other``, excluding itself.

    ``other`` is null if the node is the leader of all its buckets.
    """
    buckets = entries.groupBy("key").agg(
        *alias_columns(size=count("*"), other=max_by("node", "typical"))
    )
    collisions = _join_aggregate(
        entries.select("key", "node"), buckets.filter("size > 1")
    )
    return collisions.groupBy("node").agg(
        mode(nullif("other", "node"), deterministic=True).alias("other")
    )


def _verify_pairs(pairs: DataFrame, texts: DataFrame, config: LshConfig) -> DataFrame:
    """Materialize the (``node``, ``other``) pairs whose full shingle sets meet the similarity threshold."""
    is_similar = apply_text_udf(config.linked, "boolean", "own", "theirs").alias(
        "linked"
    )
    return pin(
        join_pair_values(pairs, texts)
        .select("node", "other", is_similar)
        .filter("linked")
        .drop("linked")
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(broadcast_if_small(components), "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _find_unresolved_members(candidates: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Buckets with the same ``first`` half-key are searched together.
    """
    entries = _build_bucket_entries(candidates)
    spanning_buckets = (
        entries.groupBy("key")
        .agg((F.min("component") < F.max("component")).alias("spans"))
        .filter("spans")
    )
    return _join_aggregate(entries, spanning_buckets).select("first", "node").distinct()


def _build_tiles(
    unresolved: DataFrame, representatives: DataFrame, exhaustive: bool
) -> DataFrame:
    """Return the ``members`` of each block or, if ``exhaustive``, of each pair of blocks to compare.

    In exhaustive mode, minority nodes (those outside the bucket's largest component) are assigned to the first blocks,
    which are paired with every block. Blocks of the largest component are paired only with minority blocks.
    """
    component_sizes = unresolved.groupBy("first", "component").count()
    buckets = component_sizes.groupBy("first").agg(
        max_by("component", struct("count", "component")).alias("largest"),
        ceil(F.max("count") / BLOCK_SIZE).alias("main_blocks"),
        ceil((F.sum("count") - F.max("count")) / BLOCK_SIZE).alias("stray_blocks"),
    )
    with_signatures = unresolved.join(
        representatives.select("node", "n_shingles", "parity"), "node"
    )
    members = _join_aggregate(with_signatures, buckets.filter("stray_blocks > 0"))

    is_minority = col("component") != col("largest")
    minority_blocks = col("stray_blocks")
    main_blocks = col("main_blocks")
    node_hash = xxhash64("first", "node")
    if exhaustive:
        block = when(is_minority, pmod(node_hash, minority_blocks)).otherwise(
            minority_blocks + pmod(node_hash, main_blocks)
        )
        paired_block = explode(
            sequence(
                lit(0).cast("long"),
                minority_blocks + when(is_minority, main_blocks).otherwise(0) - 1,
            )
        )
    else:
        block = paired_block = pmod(node_hash, minority_blocks + main_blocks - 1)
    assignments = members.withColumn("block", block).withColumn("met", paired_block)
    member_list = collect_list(
        struct("n_shingles", "node", "component", "block", "parity")
    )
    tiles = assignments.groupBy(
        "first", least("block", "met"), greatest("block", "met")
    )
    return tiles.agg(sort_array(member_list).alias("members")).select("members")


def _generate_candidate_pairs(
    tiles: DataFrame, config: LshConfig, exhaustive: bool
) -> DataFrame:
    """Pair each ``node`` with its nearest candidate ``other`` per tile, or with all candidates if ``exhaustive``."""

    def generate_tile_pairs(tile: pa.StructArray) -> Iterator[tuple[int, int]]:
        sizes, nodes, components, blocks, parities = (
            field.to_numpy(zero_copy_only=False) for field in tile.flatten()
        )
        for index, neighbours in config.possible_partners(
            sizes, parities, components, blocks
        ):
            yield from (
                (nodes[index], other)
                for other in nodes[neighbours if exhaustive else neighbours[:1]]
            )

    def generate_pair_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair
            for batch in batches
            for tile in batch["members"]
            for pair in generate_tile_pairs(tile.values)
        )
        while chunk := list(islice(pairs, _PAIRS_PER_BATCH)):
            yield pa.record_batch(list(np.array(chunk).T), ["node", "other"])

    return pin(
        tiles.mapInArrow(generate_pair_batches, "node long, other long").distinct()
    )
