"""Atomic, resumable refresh of the six silver tables with a shared load time."""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from smeltery.gold.views import keep_views_current
from smeltery.incremental.changes import quarantine_table_name, merge_changes
from smeltery.plans.bronze import bronze_table
from smeltery.plans.freshness import mark_fresh, mark_stale
from smeltery.session import parallel_map, run_concurrently
from smeltery.silver.reading import PARSED_COLUMNS, PARSE_ERRORS, rejected_rows
from smeltery.silver.rules import SOURCE, cleanse, cleanse_sales_with_rejects
from smeltery.silver.settings import Cleansing
from smeltery.silver.tables import (
    SILVER_SCHEMAS,
    applied_changes_table,
    silver_quarantine_table,
    silver_table,
)
from smeltery.sources.feeds import CHANGE_LOGS, FEEDS, SALES, Feed
from smeltery.sources.warehouse import Release, StoredTable, Warehouse

log = logging.getLogger(__name__)


class UnreadableValueError(ValueError):
    """A strict refresh encountered a value that can't be parsed."""

    def __init__(self, table: str, column: str, value: str, reason: str):
        super().__init__(f"{table}.{column}: {reason} {value!r}")
        self.table = table
        self.column = column
        self.value = value
        self.reason = reason


def create_silver_tables(warehouse: Warehouse) -> None:
    """Drop the six silver tables and recreate them empty. Dependent views are dropped too."""
    with warehouse.release() as release:
        for feed in FEEDS:
            _init_table(release, feed)
        release.drop_views_on("silver")
        mark_stale(release, "silver")


def load_silver(
    warehouse: Warehouse,
    cleansing: Cleansing = Cleansing(),
    *,
    feeds: Sequence[Feed] = FEEDS,
    workers: int = len(FEEDS),
    on_table: Callable[[str], None] = lambda table: None,
) -> None:
    """Rebuild the silver tables by cleansing bronze. Readers see the old tables until all new ones are complete.

    CDC changes stored in bronze are replayed, so a refresh neither loses changes nor restores deleted rows.
    Up to ``workers`` tables are written concurrently, and ``on_table`` is called as each one completes.
    If a run is interrupted, the next run with the same bronze data and settings reuses its completed
    tables and load time.
    """
    with warehouse.release() as release:
        checkpoint = _RefreshCheckpoint(release, cleansing)
        cleansing = checkpoint.cleansing

        def refresh_table(feed: Feed) -> None:
            _init_table(release, feed)
            if checkpoint.restore(feed):
                log.info("%s: taken over from a run that stopped", silver_table(feed))
            else:
                rebuild_table(release, feed, cleansing)
                checkpoint.record(feed)
            on_table(silver_table(feed))

        parallel_map(release.spark, refresh_table, feeds, workers)
        mark_fresh(release, "silver", feeds)
    log.info(
        "silver: published %d tables with load time %s", len(feeds), cleansing.load_time
    )


def append_cleansed(
    release: Release, feed: Feed, raw_df: DataFrame, cleansing: Cleansing
) -> None:
    """Cleanse ``raw_df`` and append it to the feed's silver table, quarantining unparseable rows."""
    table = silver_table(feed)

    def append_valid_rows() -> None:
        release.append(
            table, cleanse(feed, raw_df, cleansing.load_time, cleansing.dates)
        )

    if cleansing.strict:
        # Fail fast: validation stops at the first bad row, before any rows are appended.
        quarantine_rejects(release, feed, raw_df, cleansing)
        append_valid_rows()
    elif feed is SALES:
        # Order lines make up most of the data, so scan them only once.
        unparseable_df = release.append_sifted(
            table, cleanse_sales_with_rejects(raw_df, cleansing.load_time), aside=SOURCE
        )
        quarantine_rejects(release, feed, unparseable_df, cleansing)
    else:
        run_concurrently(
            release.spark,
            append_valid_rows,
            lambda: quarantine_rejects(release, feed, raw_df, cleansing),
        )


def quarantine_rejects(
    release: Release, feed: Feed, raw_df: DataFrame, cleansing: Cleansing
) -> None:
    """Quarantine rows of ``raw_df`` with unparseable values. In ``strict`` mode, raise on the first one instead."""
    if feed not in PARSED_COLUMNS:
        return
    rejected_df = rejected_rows(feed, raw_df, cleansing.dates)
    if not cleansing.strict:
        release.append(silver_quarantine_table(feed), rejected_df)
    elif row := rejected_df.first():
        raise UnreadableValueError(feed.name, *row[PARSE_ERRORS][0])


def _companion_tables(feed: Feed) -> list[str]:
    """Return the names of the tables built alongside a feed's silver table."""
    table = silver_table(feed)
    return [
        silver_quarantine_table(feed),
        applied_changes_table(table),
        quarantine_table_name(table),
    ]


def _init_table(release: Release, feed: Feed) -> None:
    release.create(silver_table(feed), SILVER_SCHEMAS[feed])
    release.drop(*_companion_tables(feed))
    release.last_steps.add(keep_views_current)


def rebuild_table(release: Release, feed: Feed, cleansing: Cleansing) -> None:
    """Rebuild one silver table from its raw rows and change log in bronze."""
    log.info("%s: cleansing %s", silver_table(feed), bronze_table(feed))
    _init_table(release, feed)
    append_cleansed(release, feed, release.read(bronze_table(feed)), cleansing)
    if (
        feed in CHANGE_LOGS
        and (change_log_table := bronze_table(CHANGE_LOGS[feed])) in release.tables
    ):
        merge_changes(release, feed, release.read(change_log_table), cleansing)
    if log.isEnabledFor(logging.INFO):
        tables = silver_table(feed), silver_quarantine_table(feed)
        written_count, rejected_count = (
            release.read(name).count() if name in release.tables else 0
            for name in tables
        )
        log.info(
            "%s: %d rows written, %d rejected",
            silver_table(feed),
            written_count,
            rejected_count,
        )


class _RefreshCheckpoint:
    """Checkpoint of tables that are written but not yet published. Invalidated when bronze or silver changes."""

    def __init__(self, release: Release, cleansing: Cleansing):
        self._release = release
        self._root = release.warehouse.root
        digests = sorted(
            table.digest()
            for name, table in release.tables.items()
            if name.startswith(("bronze.", "silver."))
        )
        checkpoint_key = repr((digests, cleansing.strict, cleansing.loose_dates))
        self._folder = (
            f"_progress/{hashlib.sha256(checkpoint_key.encode()).hexdigest()[:32]}"
        )
        entries = [
            self._root.read_json(f"{self._folder}/{name}")
            for name in self._root.children(self._folder)
        ]
        load_times = [
            dt.datetime.fromisoformat(entry["load_time"]) for entry in entries
        ]
        self.cleansing = cleansing.timed(default=max(load_times, default=None))
        reusable_entries = (
            entry
            for entry, load_time in zip(entries, load_times)
            if load_time == self.cleansing.load_time
        )
        self._finished = {entry["feed"]: entry["tables"] for entry in reusable_entries}

    def record(self, feed: Feed) -> None:
        names = {silver_table(feed), *_companion_tables(feed)}
        tables = {
            name: asdict(self._release.tables[name])
            for name in names
            if name in self._release.tables
        }
        entry = {
            "feed": feed.name,
            "load_time": self.cleansing.load_time.isoformat(),
            "tables": tables,
        }
        self._root.create_json(f"{self._folder}/{uuid.uuid4().hex}.json", entry)

    def restore(self, feed: Feed) -> bool:
        """Restore a feed's tables into the release if an earlier run completed them."""
        for name, table in self._finished.get(feed.name, {}).items():
            self._release.tables[name] = StoredTable(**table)
        return feed.name in self._finished
