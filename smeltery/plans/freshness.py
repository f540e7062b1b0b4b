"""Track each layer's upstream inputs to detect staleness and identify unprocessed data."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from smeltery.sources.feeds import FEEDS, Feed
from smeltery.sources.warehouse import Release, Snapshot

SOURCE_LAYER = {"silver": "bronze", "gold": "silver"}

_STALE_MONTHS_KEY = "fact months to rebuild"


def _freshness_key(layer: str, feed: Feed) -> str:
    return f"{layer} built from {feed.name}"


def _source_table(layer: str, feed: Feed) -> str:
    return f"{SOURCE_LAYER[layer]}.{feed.name}"


def mark_fresh(release: Release, layer: str, feeds: Iterable[Feed] = FEEDS) -> None:
    for feed in feeds:
        table = release.tables[_source_table(layer, feed)]
        release.notes[_freshness_key(layer, feed)] = {
            "paths": len(table.paths),
            "digest": table.digest(),
        }


def mark_stale(release: Release, layer: str) -> None:
    for feed in FEEDS:
        release.notes.pop(_freshness_key(layer, feed), None)


def get_pending_paths(snapshot: Snapshot, layer: str, feed: Feed) -> list[str] | None:
    """Return the paths appended to a feed's upstream table since ``layer`` last processed it.

    Return ``None`` if the layer was never built from that table, or if rows were replaced or deleted.
    """
    checkpoint = snapshot.notes.get(_freshness_key(layer, feed))
    table = snapshot.tables.get(_source_table(layer, feed))
    if (
        checkpoint is None
        or table is None
        or table.digest(checkpoint["paths"]) != checkpoint["digest"]
    ):
        return None
    return table.paths[checkpoint["paths"] :]


def is_fresh(snapshot: Snapshot, layer: str) -> bool:
    months_to_rebuild = layer == "gold" and get_stale_months(snapshot)
    return not months_to_rebuild and all(
        get_pending_paths(snapshot, layer, feed) == [] for feed in FEEDS
    )


def get_stale_months(snapshot: Snapshot) -> set[dt.date | None]:
    """Return the months whose order lines changed since the fact table was built. ``None`` represents undated lines."""
    return {
        month and dt.date.fromisoformat(month)
        for month in snapshot.notes.get(_STALE_MONTHS_KEY, [])
    }


def set_stale_months(release: Release, months: Iterable[dt.date | None]) -> None:
    release.notes.pop(_STALE_MONTHS_KEY, None)
    if iso_months := sorted((month and month.isoformat() for month in months), key=str):
        release.notes[_STALE_MONTHS_KEY] = iso_months
