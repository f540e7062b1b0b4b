"""Incrementally merge new raw records into silver, producing the same result as a full refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from smeltery.gold.views import keep_views_current
from smeltery.incremental.merge import (
    upsert_merge_on_read,
    find_rows,
    filter_by_keys,
    merge_rows,
)
from smeltery.operators.frames import estimated_bytes
from smeltery.plans.silver import append_cleansed, quarantine_rejects
from smeltery.session import run_concurrently
from smeltery.silver.rules import SOURCE, cleanse
from smeltery.silver.settings import Cleansing
from smeltery.silver.tables import SILVER_SCHEMAS, applied_changes_table, silver_table
from smeltery.sources.feeds import CUSTOMERS, PRODUCTS, Feed
from smeltery.sources.warehouse import Release


def merge_records(
    release: Release, feed: Feed, records: DataFrame, cleansing: Cleansing = Cleansing()
) -> None:
    """Merge raw ``records`` already in bronze into a feed's silver table, creating the table if it is missing.

    The source records of existing rows with the same customer or product key are cleansed again
    together with the new ones. This keeps the latest customer record regardless of arrival order,
    and lets a back-dated product version correct the end dates of adjacent versions. Keys outside
    the batch are left unchanged, as are keys that already have a CDC change applied.
    """
    cleansing = cleansing.timed()
    table = silver_table(feed)
    changes_table = applied_changes_table(silver_table(feed))
    release.create_if_missing(table, SILVER_SCHEMAS[feed])
    release.last_steps.add(keep_views_current)
    if changes_table in release.tables:
        applied_changes_df = release.read(changes_table)
        if estimated_bytes(records) < estimated_bytes(applied_changes_df):
            # Pruning the applied changes needs every key in the batch, so only do it when the batch is smaller.
            applied_changes_df = find_rows(release, changes_table, feed.key, records)
        quarantine_rejects(
            release,
            feed,
            filter_by_keys(records, feed.key, applied_changes_df),
            cleansing,
        )
        records = filter_by_keys(records, feed.key, applied_changes_df, "left_anti")
    if feed not in (CUSTOMERS, PRODUCTS):
        append_cleansed(release, feed, records, cleansing)
        return

    def recleanse(existing_df: DataFrame) -> DataFrame:
        return cleanse(
            feed,
            existing_df.select(f"{SOURCE}.*").unionByName(records),
            cleansing.load_time,
            cleansing.dates,
        )

    def merge() -> None:
        if feed is CUSTOMERS:
            upsert_merge_on_read(release, table, "cst_id", records, recleanse)
        else:
            merge_rows(
                release,
                table,
                [f"{SOURCE}.prd_key"],
                records.select(struct("prd_key").alias(SOURCE)),
                recleanse,
            )

    run_concurrently(
        release.spark,
        lambda: quarantine_rejects(release, feed, records, cleansing),
        merge,
    )
