"""Upsert and delete rows by key without rewriting the whole table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from smeltery.operators.frames import estimated_bytes, alias_columns, union_all
from smeltery.operators.joins import lookup_join
from smeltery.operators.screening import split_by_bloom_filter
from smeltery.sources.catalog import REMOVED
from smeltery.sources.warehouse import FILE, Release, Snapshot

# A table's recent rows are compacted into its base files once they exceed either threshold.
RECENT_SHARE, RECENT_BYTES = 0.2, 1 << 30


def find_rows(
    snapshot: Snapshot,
    table: str,
    keys: Sequence[str],
    lookup: DataFrame,
    hidden: bool = False,
) -> DataFrame:
    """Return the stored rows whose ``keys`` occur in ``lookup``, using null-safe equality.

    A range filter on the first key is pushed down to the scan for data skipping. Order numbers increase
    over time and most changes affect recent orders, so nearly all sales data is skipped.
    """
    stored = snapshot.read(table, hidden=hidden)
    if not snapshot.locations(table):
        return stored
    first_key = col(keys[0])
    # Cast the bounds to strings so they round-trip unchanged, regardless of data type and time zone.
    key_stats = (
        F.min(first_key).cast("string"),
        F.max(first_key).cast("string"),
        bool_or(first_key.isNull()),
    )
    *bounds, has_null = lookup.agg(*key_stats).first()
    in_range = first_key.between(
        *(
            lit(bound).cast(stored.select(first_key).schema[0].dataType)
            for bound in bounds
        )
    )
    return filter_by_keys(
        stored.filter(in_range | first_key.isNull() if has_null else in_range),
        keys,
        lookup,
    )


def merge_rows(
    release: Release,
    table: str,
    keys: Sequence[str],
    changes: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Replace the stored rows whose ``keys`` occur in ``changes`` with ``merge_fn(rows)``, and return the old rows.

    Uses copy-on-write, which suits changes concentrated in a few files. A key may be a nested field
    such as ``dwh_source.prd_key``. Only the key columns are read to find the affected files.
    """
    files = (
        _collect_file_paths(find_rows(release, table, keys, changes, hidden=True))
        if release.locations(table)
        else []
    )
    existing = release.read(table, files)
    replaced, unchanged = (
        filter_by_keys(existing, keys, changes, how)
        for how in ("left_semi", "left_anti")
    )
    release.append(
        table,
        unchanged.unionByName(merge_fn(replaced).select(*unchanged.columns)),
        superseding=files,
    )
    return replaced


def upsert_merge_on_read(
    release: Release,
    table: str,
    key: str,
    changes: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert like ``merge_rows``, using merge-on-read for a non-null key whose changes are spread across all files.

    New rows are added to the table's recent rows, which override its base files at read time. Compaction only runs
    once the recent rows have grown large, so the cost of a small batch is roughly proportional to its size.
    """
    replaced = find_rows(release, table, [key], changes)
    upserts = merge_fn(replaced).select(*replaced.columns)
    if not (paths := release.tables[table].paths):
        release.append(table, upserts)
        return replaced
    tombstones = changes.select(key, lit(True).alias(REMOVED)).dropna().distinct()
    unchanged = filter_by_keys(release.recent(table), [key], changes, "left_anti")
    release.set_recent(
        table,
        key,
        union_all(
            [unchanged, upserts.withColumn(REMOVED, lit(False)), tombstones], True
        ),
    )
    compaction_threshold = min(
        RECENT_BYTES, RECENT_SHARE * estimated_bytes(release.read(table, paths))
    )
    if estimated_bytes(release.recent(table)) > compaction_threshold:
        release.fold_recent(table)
    return replaced


def delete_rows(
    release: Release, table: str, keys: Sequence[str], to_delete: DataFrame
) -> None:
    """Delete the given rows, identified by ``keys``. They must have been read with their hidden columns."""
    if files := _collect_file_paths(to_delete):
        remaining = filter_by_keys(
            release.read(table, files, hidden=True), keys, to_delete, "left_anti"
        )
        release.append(table, remaining, superseding=files)


def filter_by_keys(
    rows: DataFrame, keys: Sequence[str], lookup: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Run a semi or anti join that tolerates skew on either side. Rows ruled out by a Bloom filter skip the shuffle."""
    join_keys = {f"_key_{index}": col(key) for index, key in enumerate(keys)}
    lookup = lookup.select(*alias_columns(**join_keys))
    candidates, unmatched = split_by_bloom_filter(rows.withColumns(join_keys), lookup)
    joined = lookup_join(candidates, lookup.distinct(), list(join_keys), how)
    return (joined.union(unmatched) if how == "left_anti" else joined).drop(*join_keys)


def _collect_file_paths(rows: DataFrame) -> list[str]:
    """Collect the rows' distinct file paths to the driver, where any scan of these files would list them anyway."""
    return [file for (file,) in rows.select(FILE).distinct().collect()]
