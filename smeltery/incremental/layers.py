"""Refresh silver and gold incrementally, so cost scales with the new rows rather than the warehouse size."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from smeltery.gold.star import DIMENSIONS, STAR_TABLES
from smeltery.incremental.facts import refresh_facts_incrementally
from smeltery.incremental.keys import refresh_preserving_keys
from smeltery.incremental.records import merge_records
from smeltery.plans.bronze import bronze_table, prepare_bronze
from smeltery.plans.freshness import get_pending_paths, mark_fresh
from smeltery.plans.silver import rebuild_table
from smeltery.session import parallel_map, run_concurrently
from smeltery.silver.settings import Cleansing
from smeltery.silver.tables import silver_quarantine_table, silver_table
from smeltery.sources.feeds import CHANGE_LOGS, Feed
from smeltery.sources.warehouse import Release

log = logging.getLogger(__name__)


def ingest_records(
    release: Release, feed: Feed, records: DataFrame, cleansing: Cleansing = Cleansing()
) -> None:
    """Append raw records to bronze, so later refreshes include them, and update their silver table.

    Unless silver has a backlog, both layers are written concurrently from ``records``.
    """
    prepare_bronze(release, keep_rows=True)
    append_to_bronze = partial(release.append, bronze_table(feed), records)
    cleansing = cleansing.timed()
    if _silver_is_current(release, feed):
        run_concurrently(
            release.spark,
            append_to_bronze,
            partial(merge_records, release, feed, records.to(feed.schema), cleansing),
        )
        mark_fresh(release, "silver", [feed])
    else:
        append_to_bronze()
        refresh_silver_incrementally(release, feed, cleansing)


def _silver_is_current(release: Release, feed: Feed) -> bool:
    """Return whether silver has processed all of a feed's bronze data. Also true if both are still empty."""
    bronze_feeds = (feed, CHANGE_LOGS[feed]) if feed in CHANGE_LOGS else (feed,)
    tables = release.tables.keys() & {
        silver_table(feed),
        silver_quarantine_table(feed),
        *map(bronze_table, bronze_feeds),
    }
    return get_pending_paths(release, "silver", feed) == [] or not any(
        map(release.locations, tables)
    )


def refresh_silver_incrementally(
    release: Release, feed: Feed, cleansing: Cleansing
) -> None:
    """Merge new rows into silver if bronze has only had appends since the last refresh. Otherwise rebuild the table.

    The result matches a full refresh, except that unchanged rows keep their load time.
    """
    pending_paths = get_pending_paths(release, "silver", feed)
    if pending_paths is None:
        rebuild_table(release, feed, cleansing)
    elif (
        pending_paths
        and not (records := release.read(bronze_table(feed), pending_paths)).isEmpty()
    ):
        log.info("silver: merging the new rows of %s", bronze_table(feed))
        merge_records(release, feed, records, cleansing)
    mark_fresh(release, "silver", [feed])


def refresh_gold_incrementally(release: Release) -> None:
    """Refresh the stored star schema, preserving its surrogate keys. Does nothing if none is stored.

    A dimension is refreshed only if its silver tables changed. Stored fact rows remain valid, except in months
    where an order line gains or loses a matching dimension row.
    """
    if not set(STAR_TABLES) <= release.tables.keys():
        return
    stale_dims = [
        dim
        for dim in DIMENSIONS
        if any(get_pending_paths(release, "gold", feed) != [] for feed in dim.feeds)
    ]
    months = refresh_facts_incrementally(
        release,
        parallel_map(
            release.spark, lambda dim: refresh_preserving_keys(release, dim), stale_dims
        ),
    )
    log.info(
        "gold: refreshed %d dimensions and rebuilt %d single months",
        len(stale_dims),
        len(months),
    )
    mark_fresh(release, "gold")
