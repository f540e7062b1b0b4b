"""Audits of published tables, computed from the stored data rather than from job-reported metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    floor,
    getbit,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    make_date,
    month,
    pmod,
    struct,
    year,
)

from smeltery.bronze.deliveries import FILE_KEY
from smeltery.functions.numbers import total
from smeltery.gold.star import DIMENSIONS, FACT_SALES, ORDER_MONTH
from smeltery.operators.frames import alias_columns, single_row_df, union_all
from smeltery.operators.joins import fits_broadcast
from smeltery.plans.bronze import DELIVERED_FILES, bronze_quarantine_table, bronze_table
from smeltery.silver.rules import LOADED_AT
from smeltery.silver.tables import silver_quarantine_table, silver_table
from smeltery.sources.feeds import CUSTOMERS, FEEDS, SOURCE_PATHS, Feed
from smeltery.sources.warehouse import MissingTableError, Snapshot


def _union_existing_tables(snapshot: Snapshot, **tables: str) -> DataFrame:
    """Union the tables that exist, tagging each row with its table's keyword in a ``part`` column."""
    tagged_dfs = (
        snapshot.read(name).select(lit(part).alias("part"), struct("*").alias(part))
        for part, name in tables.items()
        if name in snapshot.tables
    )
    return union_all(tagged_dfs, fill_missing=True)


def _count_part_rows(part: str) -> Column:
    return count_if(col("part") == part)


def bronze_audit(snapshot: Snapshot) -> DataFrame:
    """Count rows, rejects, nulls, empty strings and characters per raw column, for source reconciliation."""

    def audit_feed(feed: Feed) -> DataFrame:
        df = _union_existing_tables(
            snapshot, kept=bronze_table(feed), rejected=bronze_quarantine_table(feed)
        )
        column_stats = []
        for name in feed.columns:
            text = col(f"kept.{name}").cast("string")
            metrics = alias_columns(
                filled=count(text),
                empty_count=count_if(text == ""),
                total_chars=total(length(text)),
            )
            column_stats.append(struct(lit(name).alias("column_name"), *metrics))
        counts = alias_columns(
            row_count=_count_part_rows("kept"),
            rejected_rows=_count_part_rows("rejected"),
            columns=array(*column_stats),
        )
        return df.agg(*counts).select(
            lit(feed.name).alias("table_name"), "*", inline("columns")
        )

    null_count = (col("row_count") - col("filled")).alias("null_count")
    return union_all(map(audit_feed, FEEDS)).select(
        "table_name",
        "column_name",
        "row_count",
        "rejected_rows",
        null_count,
        "empty_count",
        "total_chars",
    )


def row_metrics(df: DataFrame) -> DataFrame:
    """Return ``loaded_rows`` (always 1), ``null_values`` and ``total_chars`` (integers in base 10) per raw row."""
    null_count = sum(isnull(name).cast("int") for name in df.columns)
    char_count = length(
        concat_ws("", *(col(name).cast("string") for name in df.columns))
    )
    return df.select(
        *alias_columns(
            loaded_rows=lit(1), null_values=null_count, total_chars=char_count
        )
    )


def source_audit(snapshot: Snapshot) -> DataFrame:
    """Count loaded and quarantined rows, and stored nulls and characters, per source system extract."""

    def audit_feed(feed: Feed) -> DataFrame:
        metrics_df = row_metrics(snapshot.read(bronze_table(feed))).withColumn(
            "rejected_rows", lit(0)
        )
        if bronze_quarantine_table(feed) in snapshot.tables:
            rejected_df = snapshot.read(bronze_quarantine_table(feed)).select(
                lit(1).alias("rejected_rows")
            )
            metrics_df = metrics_df.unionByName(rejected_df, allowMissingColumns=True)
        labels = {
            "source_path": SOURCE_PATHS[feed],
            "source_system": feed.name.split("_")[0],
            "table_name": feed.name,
        }
        sums = (
            total(name).alias(name)
            for name in ("loaded_rows", "rejected_rows", "null_values", "total_chars")
        )
        return metrics_df.agg(
            *(lit(label).alias(name) for name, label in labels.items()), *sums
        )

    return union_all(map(audit_feed, FEEDS))


def delivery_audit(snapshot: Snapshot) -> DataFrame:
    """Return each delivered file's last recorded status and record count, with its row count in bronze."""
    file_key_dfs = (
        snapshot.read(bronze_table(feed), hidden=True).select(
            *alias_columns(file_id="_file_id", feed=lit(feed.name))
        )
        for feed in FEEDS
    )
    stored_counts_df = (
        union_all(file_key_dfs)
        .dropna()
        .groupBy(*FILE_KEY)
        .agg(count("*").alias("stored_rows"))
    )
    files_df = snapshot.read(DELIVERED_FILES).select(*FILE_KEY, "status", "records")
    return files_df.join(stored_counts_df, FILE_KEY, "left").fillna({"stored_rows": 0})


def silver_audit(snapshot: Snapshot) -> DataFrame:
    """Count rejected, dropped and retained bronze rows per table, with the latest silver load time.

    No count is derived as a residual. The counts reconcile after a refresh; any difference is due to
    lost rows or applied CDC changes.
    """

    def audit_feed(feed: Feed) -> DataFrame:
        quarantine_table = silver_quarantine_table(feed)
        df = _union_existing_tables(
            snapshot,
            raw=bronze_table(feed),
            rejected=quarantine_table,
            kept=silver_table(feed),
        )
        counts = alias_columns(
            bronze_rows=_count_part_rows("raw"),
            rejected_rows=_count_part_rows("rejected"),
            silver_rows=_count_part_rows("kept"),
        )
        group_cols, dropped_count = [], lit(0)
        if feed is CUSTOMERS:
            # Deduplication keeps one parseable record per customer and drops all records with a null id.
            group_cols = [
                coalesce(*(f"{part}.cst_id" for part in df.columns[1:])).alias("cst_id")
            ]
            parseable_count = col("bronze_rows") - col("rejected_rows")
            dropped_count = greatest(
                parseable_count - isnotnull("cst_id").cast("int"), lit(0)
            )
        counts_df = df.groupBy(*group_cols).agg(
            *counts, F.max(f"kept.{LOADED_AT}").alias(LOADED_AT)
        )
        sums = (
            total(name).alias(name)
            for name in ("bronze_rows", "rejected_rows", "dropped_rows", "silver_rows")
        )
        label = lit(feed.name).alias("table_name")
        load_time = F.max(LOADED_AT).alias(LOADED_AT)
        return counts_df.withColumn("dropped_rows", dropped_count).agg(
            label, *sums, load_time
        )

    return union_all(map(audit_feed, FEEDS))


def gold_audit(snapshot: Snapshot) -> DataFrame:
    """Summarize the fact table by month: totals, stored dimension rows referenced, and lines with null keys."""
    fact_df = snapshot.read(FACT_SALES)
    null_key_flags = {
        f"lines_without_{name}": isnull(f"{name}_key").cast("int")
        for name in ("customer", "product")
    }
    metric_dfs = [
        fact_df.select(
            ORDER_MONTH,
            "sales_amount",
            "quantity",
            *alias_columns(line_count=lit(1), **null_key_flags),
        )
    ]
    for dimension in DIMENSIONS:
        matched_df = _matched_key_months(
            fact_df, snapshot.read(dimension.table), dimension.key
        )
        metric_dfs.append(matched_df.select(ORDER_MONTH, lit(1).alias(dimension.name)))
    metric_names = (
        "line_count",
        "sales_amount",
        "quantity",
        *(dimension.name for dimension in DIMENSIONS),
        *null_key_flags,
    )
    return (
        union_all(metric_dfs, fill_missing=True)
        .groupBy(ORDER_MONTH)
        .agg(*(total(name).alias(name) for name in metric_names))
    )


def _matched_key_months(
    fact_df: DataFrame, dimension_df: DataFrame, join_key: str
) -> DataFrame:
    """Return one ``ORDER_MONTH`` row for each distinct dimension key referenced by that month's facts.

    For a large dimension, each key's months are packed into 64-bit masks to reduce the rows shuffled
    for the join. Undated facts have a null ``_first`` month.
    """
    dimension_keys_df = dimension_df.select(join_key)
    if fits_broadcast(dimension_keys_df):
        return (
            fact_df.select(ORDER_MONTH, join_key)
            .distinct()
            .join(dimension_keys_df, join_key, "left_semi")
            .select(ORDER_MONTH)
        )
    month_index = year(ORDER_MONTH) * 12 + month(ORDER_MONTH) - 1
    lines_df = fact_df.select(
        join_key,
        *alias_columns(
            _first=month_index - pmod(month_index, 64),
            _bit=coalesce(pmod(month_index, 64), lit(0)),
        ),
    )
    bitmasks_df = lines_df.groupBy(join_key, "_first").agg(
        bit_or(expr("shiftleft(1L, _bit)")).alias("_bits")
    )
    # Force a sort-merge join: based on file size, Spark would broadcast millions of keys.
    # Avoid a semi join, which Spark would push below the aggregation.
    matched_df = bitmasks_df.join(
        dimension_keys_df.distinct().hint("merge"), join_key
    ).withColumn("_bit", explode(lit(list(range(64)))))
    month_index = col("_first") + col("_bit")
    month_start = make_date(
        floor(month_index / 12).cast("int"), pmod(month_index, 12) + 1, lit(1)
    )
    return matched_df.filter(getbit("_bits", "_bit") == 1).select(
        month_start.alias(ORDER_MONTH)
    )


def inventory(snapshot: Snapshot) -> DataFrame:
    """List every published table with its row count, file count and total file size."""
    if not snapshot.tables:
        raise MissingTableError(
            f"nothing has been published in {snapshot.warehouse.root.uri}"
        )

    def union_rows_and_files(name: str) -> DataFrame:
        layer, table = map(lit, name.split("."))
        # The placeholder row keeps empty tables in the result without affecting the counts.
        dfs = [
            snapshot.read(name).select(lit(1).alias("row")),
            snapshot.files(name),
            single_row_df(snapshot.spark),
        ]
        return union_all(dfs, fill_missing=True).select(
            *alias_columns(layer=layer, table_name=table), "row", "size_bytes"
        )

    metrics = alias_columns(
        row_count=count("row"),
        file_count=count("size_bytes"),
        size_bytes=total("size_bytes"),
    )
    return (
        union_all(map(union_rows_and_files, snapshot.tables))
        .groupBy("layer", "table_name")
        .agg(*metrics)
    )
