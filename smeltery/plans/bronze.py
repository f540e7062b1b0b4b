"""Jobs that load the bronze layer from full extracts: CSV files, DataFrames or Parquet tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from smeltery.bronze.records import MALFORMED, parse_feed_records
from smeltery.incremental.merge import delete_rows
from smeltery.operators.frames import pin
from smeltery.operators.ordering import PLACE
from smeltery.session import parallel_map
from smeltery.sources.csv_files import (
    UNPARSED,
    LINE_ORIGIN,
    reparse_lines,
    parse_simple_lines,
)
from smeltery.sources.feeds import (
    BIGINT,
    FEEDS,
    SOURCE_PATHS,
    Feed,
    Layer,
    build_schema,
)
from smeltery.sources.folders import Folder
from smeltery.sources.warehouse import FILE, Release, Warehouse

log = logging.getLogger(__name__)

DELIVERED_FILES = "control.delivered_files"
LANDING_QUARANTINE = "quarantine.landing_records"

# Hidden lineage columns that identify the landing record a delivered row came from.
RECORD_ORIGIN = build_schema(_file_id=BIGINT, _record_no=BIGINT)

_LANDING_READER_KEY = "landing area read by"


class SecondReaderError(RuntimeError):
    """Another job already ingests the landing area into bronze, so this one would load duplicates."""


class MissingFeedError(FileNotFoundError):
    """A required CSV feed is missing from the source folder."""


class MalformedRecordError(ValueError):
    """A strict load encountered a CSV record that can't be parsed as a row of its table."""


def bronze_table(feed: Feed) -> str:
    return f"bronze.{feed.name}"


def bronze_quarantine_table(feed: Feed) -> str:
    """Return the name of the quarantine table for a feed's malformed CSV records."""
    return f"quarantine.bronze_{feed.name}"


def bronze_schema(feed: Feed) -> StructType:
    return StructType([*feed.schema, *RECORD_ORIGIN, *LINE_ORIGIN])


def find_feed_path(spark: SparkSession, root: str, feed: Feed) -> str:
    """Locate a feed's CSV under ``root``, trying the source system's export path and then ``<table>.csv``."""
    folder = Folder(spark, root)
    candidates = (SOURCE_PATHS[feed], f"{feed.name}.csv")
    if relative_path := next(filter(folder.exists, candidates), None):
        return f"{root}/{relative_path}"
    raise MissingFeedError(
        f"{feed.name}: found neither {root}/{candidates[0]} nor {root}/{candidates[1]}"
    )


def prepare_bronze(release: Release, keep_rows: bool) -> None:
    """Ensure that the layers and the six raw tables exist.

    Unless ``keep_rows`` is set, the tables are recreated empty and delivered-file tracking is reset.
    Change logs are always retained, because their streams won't replay them.
    """
    release.warehouse.create_layers()
    if not keep_rows:
        release.notes.pop(_LANDING_READER_KEY, None)
        release.drop(DELIVERED_FILES, LANDING_QUARANTINE)
        release.drop(*map(bronze_table, FEEDS), *map(bronze_quarantine_table, FEEDS))
    for feed in FEEDS:
        release.create_if_missing(bronze_table(feed), bronze_schema(feed))


def claim_landing(release: Release, job: str) -> None:
    """Reserve the landing area for one job, until bronze is rebuilt.

    The streaming job validates individual records and the scheduled job validates whole files,
    so neither can resume from the other's progress.
    """
    if (reader := release.notes.setdefault(_LANDING_READER_KEY, job)) != job:
        raise SecondReaderError(
            f"{reader} already takes in the landing area, and {job} would load it twice"
        )


def load_bronze(
    warehouse: Warehouse,
    source: str | Mapping[str, str],
    *,
    append: bool = False,
    strict: bool = False,
) -> None:
    """Atomically rebuild the six raw tables from CSV files with headers, or ``append`` to them.

    ``source`` is either a folder to search with ``find_feed_path`` or a mapping of table names to paths.
    A path may be a file, a folder or a glob pattern. Malformed records are quarantined, or raise
    ``MalformedRecordError`` in ``strict`` mode. Silver and gold are not modified.
    """
    if not isinstance(source, Mapping):
        source = {
            feed.name: find_feed_path(warehouse.spark, source, feed) for feed in FEEDS
        }
    with warehouse.release() as release:
        prepare_bronze(release, keep_rows=append)
        parallel_map(
            release.spark,
            lambda feed: _load_files(release, feed, source[feed.name], strict),
            FEEDS,
        )


def _load_files(release: Release, feed: Feed, path: str, strict: bool) -> None:
    table = bronze_table(feed)
    log.info("%s: loading %s", table, path)
    existing_path_count = len(release.tables[table].paths)
    unparsed_df = release.append_sifted(
        table, parse_simple_lines(release.spark, path, feed.schema), aside=UNPARSED
    )
    appended_df = release.read(
        table, release.tables[table].paths[existing_path_count:], hidden=True
    )
    reparsed = reparse_lines(appended_df, unparsed_df, feed.columns)
    if reparsed.false_rows is not None:
        delete_rows(
            release,
            table,
            [PLACE],
            pin(
                appended_df.select(FILE, PLACE).join(reparsed.false_rows, PLACE, "semi")
            ),
        )
    if reparsed.records is None:
        return
    malformed_df = release.append_sifted(
        table, parse_feed_records(reparsed.records, feed), aside=MALFORMED
    )
    if reparsed.oversized is not None:
        malformed_df = malformed_df.union(
            reparsed.oversized.withColumn("reason", lit("too_long"))
        )
    rejected_df = release.append(bronze_quarantine_table(feed), malformed_df)
    if strict and (bad_record := rejected_df.first()):
        raise MalformedRecordError(
            f"{feed.name}: {bad_record.reason} in line {bad_record.line_no} of {bad_record.source_file}"
        )


def load_bronze_rows(
    warehouse: Warehouse, source: Layer, *, append: bool = False
) -> None:
    """Load bronze like ``load_bronze``, but from typed DataFrames and without validation."""
    with warehouse.release() as release:
        prepare_bronze(release, keep_rows=append)
        parallel_map(
            release.spark,
            lambda feed: release.append(bronze_table(feed), source(feed)),
            FEEDS,
        )


def adopt_bronze(warehouse: Warehouse, data_dir: str) -> None:
    """Register the Parquet tables ``<data_dir>/<table>.parquet`` as the bronze layer, without copying them.

    Call this again if their files change, so that ``refresh`` detects that silver is stale.
    """
    with warehouse.release() as release:
        prepare_bronze(release, keep_rows=False)
        for feed in FEEDS:
            release.adopt(
                bronze_table(feed),
                bronze_schema(feed),
                f"{data_dir}/{feed.name}.parquet",
            )
