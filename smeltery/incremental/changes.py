"""Apply change data capture (CDC) inserts, updates and deletes.

Changes are delivered at least once and in any order. For each key, the highest ``change_id``
wins. Applied changes, including deletes, are tracked for every target table, so a duplicate
or superseded change is a no-op however late it arrives. The change logs are stored in bronze
and replayed on every silver refresh.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    when,
)

from smeltery.functions.dates import month_start
from smeltery.gold.views import keep_views_current
from smeltery.incremental.merge import (
    upsert_merge_on_read,
    find_rows,
    filter_by_keys,
    merge_rows,
)
from smeltery.operators.frames import alias_columns, union_all
from smeltery.operators.versions import first_per_key
from smeltery.plans.bronze import bronze_table
from smeltery.plans.freshness import (
    get_pending_paths,
    mark_fresh,
    set_stale_months,
    get_stale_months,
)
from smeltery.session import run_concurrently
from smeltery.silver.reading import (
    FIRST_PARSE_ERROR,
    DateParser,
    iso_dates,
    parse_values,
)
from smeltery.silver.rules import (
    CHANGE_ID,
    customer_values,
    raw_record,
    sales_values,
    with_load_time,
)
from smeltery.silver.settings import Cleansing
from smeltery.silver.tables import applied_changes_table, silver_table
from smeltery.sources.feeds import CHANGE_LOGS, CUSTOMERS, SALES, Feed
from smeltery.sources.warehouse import Release

INSERT, UPDATE, DELETE = "I", "U", "D"


class RowDiff(NamedTuple):
    """The rows removed and added by a batch of changes."""

    removed: DataFrame
    added: DataFrame


def _validate_changes(
    feed: Feed, changes: DataFrame, date_parser: DateParser
) -> DataFrame:
    """Add a rejection ``reason``, null for valid changes. Deletes only require a key."""
    reason = when(~col("op").isin(INSERT, UPDATE, DELETE), "unknown_op")
    for column in feed.key:
        reason = reason.when(isnull(column), "null_key")
    reason = reason.when(col("op") != DELETE, col(FIRST_PARSE_ERROR))
    return parse_values(feed, changes, date_parser).withColumn("reason", reason)


def get_valid_changes(
    feed: Feed, changes: DataFrame, date_parser: DateParser = iso_dates
) -> DataFrame:
    """Return the valid customer or sales changes with cleansed values. Duplicates are kept."""
    values = (
        sales_values() if feed is SALES else [*customer_values(), raw_record(CUSTOMERS)]
    )
    return (
        _validate_changes(feed, changes, date_parser)
        .filter(isnull("reason"))
        .select("change_id", "op", "changed_at", *values)
    )


def get_rejected_changes(
    feed: Feed, changes: DataFrame, date_parser: DateParser = iso_dates
) -> DataFrame:
    """Return the distinct invalid changes with their raw values and rejection ``reason``."""
    return (
        _validate_changes(feed, changes, date_parser)
        .filter(isnotnull("reason"))
        .select(*changes.columns, "reason")
        .distinct()
    )


def quarantine_table_name(table: str) -> str:
    return f"quarantine.changes_to_{table.replace('.', '_')}"


def get_live_rows(changes: DataFrame) -> DataFrame:
    """Given the latest change per key, return the rows that are not deleted."""
    return changes.filter(col("op") != DELETE)


def preview_customer_changes(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the silver customers with the change log applied, without writing anything."""
    states = customers.select(
        *CUSTOMERS.columns, *alias_columns(change_id=CHANGE_ID, op=lit(INSERT))
    )
    states = states.unionByName(
        get_valid_changes(CUSTOMERS, changes).select(*states.columns)
    )
    return get_live_rows(
        first_per_key(states, CUSTOMERS.key, [desc_nulls_last("change_id")])
    ).select(*CUSTOMERS.columns)


def record_latest_changes(
    release: Release,
    table: str,
    feed: Feed,
    changes: DataFrame,
    date_parser: DateParser = iso_dates,
) -> RowDiff:
    """Record the ``changes`` that are now the latest for their keys in ``table``, and quarantine invalid ones.

    Returns the newly recorded changes as ``added`` and the changes they supersede as ``removed``.
    """
    valid = get_valid_changes(feed, changes, date_parser)
    rejected = get_rejected_changes(feed, changes, date_parser)
    applied_table = applied_changes_table(table)
    quarantine_table = quarantine_table_name(table)
    release.create_if_missing(applied_table, valid.schema)
    release.create_if_missing(quarantine_table, rejected.schema)
    applied = find_rows(release, applied_table, feed.key, changes)

    candidates = valid.withColumn("_new", lit(True)).union(
        applied.withColumn("_new", lit(False))
    )
    latest = (
        first_per_key(candidates, feed.key, [desc("change_id"), asc("_new")])
        .filter("_new")
        .drop("_new")
    )
    recorded, _ = run_concurrently(
        release.spark,
        lambda: release.append(applied_table, latest),
        lambda: release.append(
            quarantine_table,
            rejected.join(release.read(quarantine_table), "change_id", "left_anti"),
        ),
    )
    return RowDiff(
        first_per_key(
            filter_by_keys(applied, feed.key, recorded), feed.key, [desc("change_id")]
        ),
        recorded,
    )


def apply_changes(
    release: Release, feed: Feed, changes: DataFrame, cleansing: Cleansing = Cleansing()
) -> RowDiff:
    """Append a change log to bronze and merge it into the silver customers or sales.

    Affected months of a stored fact table are marked stale, so a refresh can rebuild only those partitions.
    """
    change_log = CHANGE_LOGS[feed]
    release.create_if_missing(bronze_table(change_log), change_log.schema)

    def append_to_bronze() -> None:
        existing = find_rows(release, bronze_table(change_log), change_log.key, changes)
        release.append(
            bronze_table(change_log),
            filter_by_keys(changes, change_log.key, existing, "left_anti"),
        )

    pending_paths = get_pending_paths(release, "gold", feed) if feed is SALES else None
    _, diff = run_concurrently(
        release.spark,
        append_to_bronze,
        lambda: merge_changes(release, feed, changes, cleansing.timed()),
    )
    if pending_paths is not None:
        months = collect_order_months(
            [*diff, release.read(silver_table(feed), pending_paths)]
        )
        set_stale_months(release, get_stale_months(release) | months)
        mark_fresh(release, "gold", [feed])
    return diff


def merge_changes(
    release: Release, feed: Feed, changes: DataFrame, cleansing: Cleansing
) -> RowDiff:
    """Merge changes from bronze into silver.

    The latest change for a key removes all of that key's stored rows and, unless it is a delete, inserts one.
    Invalid changes are quarantined even if ``cleansing`` is strict, since a change log can't be corrected.
    """
    table = silver_table(feed)
    release.last_steps.add(keep_views_current)
    latest = record_latest_changes(release, table, feed, changes, cleansing.dates).added
    added = with_load_time(
        get_live_rows(latest).withColumnRenamed("change_id", CHANGE_ID),
        cleansing.load_time,
    )
    if feed is CUSTOMERS:
        removed = upsert_merge_on_read(
            release, table, "cst_id", latest, lambda stored: added
        )
    else:
        removed = merge_rows(release, table, feed.key, latest, lambda stored: added)
    return RowDiff(removed, added.select(*removed.columns))


def collect_order_months(sales: Iterable[DataFrame]) -> set[dt.date | None]:
    """Collect the distinct months of the given order lines. ``None`` represents null order dates."""
    months = [
        lines.select(month_start("sls_order_dt").alias("month")) for lines in sales
    ]
    return (
        {month for (month,) in union_all(months).distinct().collect()}
        if months
        else set()
    )
