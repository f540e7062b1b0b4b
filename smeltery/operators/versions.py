"""Operators for versioned records: deduplication, validity periods and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_sub,
    floor,
    get,
    lead,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from smeltery.operators.frames import alias_columns, pin
from smeltery.operators.joins import lookup_join
from smeltery.operators.ordering import ascending

_PAGE_BITS = 6
_BUCKETS_PER_DAY = 1024


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``.

    Spark plans this as a window group limit on both sides of the shuffle, so each task emits at most
    one row per key, however many duplicates it holds.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place_in_key", row_number)
        .filter(col("_place_in_key") == 1)
        .drop("_place_in_key")
    )


def with_version_end_dates(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    tie_breakers: Sequence[Column],
    end: str,
) -> DataFrame:
    """Set ``end`` to the day before the next version's ``start``. Versions with a null ``start`` sort last.

    A key may have any number of versions, but only a limited number of distinct start dates. Versions
    superseded on their start date are therefore resolved first, in a fixed number of buckets per day,
    and only the last version in each bucket enters the per-key window.
    """
    bucket_window = Window.partitionBy(*keys, start, "_piece").orderBy(*tie_breakers)
    flagged = df.withColumn(
        "_piece", spark_partition_id() % _BUCKETS_PER_DAY
    ).withColumn(
        "_settled_in",
        when(lead("_piece").over(bucket_window).isNotNull(), struct(start, "_piece")),
    )
    key_window = Window.partitionBy(*keys, "_settled_in").orderBy(
        *ascending(start), *tie_breakers
    )
    next_start = when(col("_settled_in").isNotNull(), col(start)).otherwise(
        lead(start).over(key_window)
    )
    return flagged.withColumn(end, date_sub(next_start, 1)).drop(
        "_piece", "_settled_in"
    )


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, day: str, start: str
) -> DataFrame:
    """Left join each row to the latest version of its key that starts on or before ``day``.

    ``versions`` must have at most one row per key and start date. Versions are grouped into pages that each
    cover a date range, so a row joins to one page instead of fanning out over its key's full history.
    """
    value_cols = [name for name in versions.columns if name != key]
    key_window = Window.partitionBy(key).orderBy(start)
    pages = (
        versions.dropna(subset=[key, start])
        .withColumn(
            "_page", floor((F.row_number().over(key_window) - 1) / 2**_PAGE_BITS)
        )
        .groupBy(key, "_page")
        .agg(
            *alias_columns(
                _versions=collect_list(struct(col(start).alias("_start"), *value_cols)),
                _from=F.min(start),
            )
        )
        .withColumn(
            "_until", lead("_from").over(Window.partitionBy(key).orderBy("_page"))
        )
        .select(key, "_from", "_until", sort_array("_versions").alias("_versions"))
    )
    in_page_range = (col(day) >= col("_from")) & (
        col("_until").isNull() | (col(day) < col("_until"))
    )
    joined = lookup_join(df, pin(pages), [key], where=in_page_range).withColumn(
        "_found", lit(0)
    )
    # Binary search within the page, unrolled because higher-order functions don't support codegen.
    for power in reversed(range(_PAGE_BITS)):
        probe_index = col("_found") + 2**power
        has_started = get("_versions", probe_index)["_start"] <= col(day)
        joined = joined.withColumn(
            "_found", when(has_started, probe_index).otherwise(col("_found"))
        )
    resolved = joined.withColumn("_version", get("_versions", "_found"))
    return resolved.select(*df.columns, *(f"_version.{name}" for name in value_cols))
