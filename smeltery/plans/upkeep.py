"""Warehouse maintenance: compact small files written by streams and find folders made obsolete by refreshes."""

from __future__ import annotations

import logging
import math

from pyspark.sql.functions import col

from smeltery.plans.freshness import SOURCE_LAYER, get_pending_paths, mark_fresh
from smeltery.sources.feeds import FEEDS
from smeltery.sources.warehouse import FILE, Snapshot, Warehouse

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20


def compact(
    warehouse: Warehouse, name: str, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact a table's files smaller than a quarter of ``file_bytes``. Its rows and larger files are unchanged."""
    with warehouse.release() as release:
        small_files_df = (
            release.files(name).dropna().filter(col("size_bytes") < file_bytes / 4)
        )
        file_sizes = dict(small_files_df.select(FILE, "size_bytes").collect())
        if len(file_sizes) < 2:
            return
        log.info("%s: combining %d small files", name, len(file_sizes))
        fresh_feeds = {
            layer: [
                feed for feed in FEEDS if get_pending_paths(release, layer, feed) == []
            ]
            for layer in SOURCE_LAYER
        }
        df = release.read(name, file_sizes, hidden=True)
        if not release.tables[name].partition_by:
            df = df.coalesce(math.ceil(sum(file_sizes.values()) / file_bytes))
        release.append(name, df, superseding=file_sizes)
        for layer, feeds in fresh_feeds.items():
            mark_fresh(release, layer, feeds)


def find_obsolete_folders(warehouse: Warehouse, keep_versions: int) -> list[str]:
    """Return previously published folders that none of the last ``keep_versions`` snapshots references.

    The warehouse never deletes stored data itself. Pass this list to a retention job.
    """
    if keep_versions < 1:
        raise ValueError("The current snapshot must be kept.")
    versions = range(1, warehouse.snapshot().version + 1)
    expired_versions = versions[:-keep_versions]
    retained_versions = versions[-keep_versions:]

    def get_folders(version_range: range) -> set[str]:
        return {
            folder
            for version in version_range
            for folder in _referenced_load_folders(warehouse.snapshot(version))
        }

    return sorted(get_folders(expired_versions) - get_folders(retained_versions))


def _referenced_load_folders(snapshot: Snapshot) -> set[str]:
    return {
        f"{snapshot.folder_of(name)}/{path.split('/')[0]}"
        for name, table in snapshot.tables.items()
        for path in [*table.paths, table.recent or ""]
        if path.startswith("load=")
    }
