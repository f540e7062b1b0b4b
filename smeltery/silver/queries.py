"""Entry points that refresh each silver table from a directory of source tables and read back the published result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, inline, isnull, lit, when

from smeltery.functions.dates import iso_date
from smeltery.operators.frames import alias_columns, union_all
from smeltery.operators.joins import lookup_join
from smeltery.plans.trial import create_scratch_warehouse
from smeltery.session import parallel_map
from smeltery.silver.reading import (
    PARSED_COLUMNS,
    DATE_COLUMNS,
    PARSE_ERRORS,
    loose_dates,
    rejected_rows,
    typed,
)
from smeltery.silver.rules import CHANGE_ID, REPORTING_TIME, SOURCE
from smeltery.silver.tables import silver_quarantine_table, silver_table
from smeltery.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
    read_feed,
)
from smeltery.sources.warehouse import Warehouse

# The business key used to look up a row in its source system.
_ROW_KEYS = {
    CUSTOMERS: "cst_key",
    PRODUCTS: "prd_key",
    SALES: "sls_order_nm",
    DEMOGRAPHICS: "cid",
}


def _refresh_and_read(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return (
        create_scratch_warehouse(spark, data_dir, silver=[feed])
        .read(silver_table(feed))
        .drop(SOURCE, CHANGE_ID)
    )


def cleansed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each CRM customer, with names trimmed and codes mapped to labels."""
    return _refresh_and_read(spark, data_dir, CUSTOMERS)


def cleansed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product versions with keys split, missing costs filled, product lines decoded and end dates derived."""
    return _refresh_and_read(spark, data_dir, PRODUCTS)


def cleansed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed order lines with amount, quantity and price reconciled."""
    return _refresh_and_read(spark, data_dir, SALES)


def cleansed_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP birth dates and genders keyed by CRM customer number, with implausible dates removed."""
    return _refresh_and_read(spark, data_dir, DEMOGRAPHICS)


def cleansed_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP countries keyed by CRM customer number, with country codes mapped to names."""
    return _refresh_and_read(spark, data_dir, LOCATIONS)


def cleansed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product categories with string values trimmed."""
    return _refresh_and_read(spark, data_dir, CATEGORIES)


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows that would fail a strict refresh, and list each unparseable value to be fixed upstream.

    ``unused_record`` flags lower-priority errors: customer records that have no ID or appear to be superseded.
    """
    with Warehouse.scratch(spark).release() as release:

        def quarantine_and_list_errors(feed: Feed) -> DataFrame:
            raw_df = read_feed(spark, data_dir, feed)
            rejected_df = release.replace(
                silver_quarantine_table(feed), rejected_rows(feed, raw_df)
            )
            rejected_df = (
                _mark_unused(rejected_df, raw_df)
                if feed is CUSTOMERS
                else rejected_df.withColumn("unused_record", lit(False))
            )
            id_columns = alias_columns(
                table_name=lit(feed.name), row_key=_ROW_KEYS[feed]
            )
            return rejected_df.select(
                *id_columns, inline(PARSE_ERRORS), "unused_record"
            )

        errors_df = union_all(
            parallel_map(spark, quarantine_and_list_errors, PARSED_COLUMNS)
        )
    return errors_df.select(
        "table_name", "column_name", "row_key", "raw_value", "reason", "unused_record"
    )


def _mark_unused(rejected_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Flag superseded or null-ID records. Unparseable dates can only be compared as strings; nulls rank as latest."""
    create_date = col("cst_create_date")
    latest_dates_df = customers_df.groupBy("cst_id").agg(
        *alias_columns(latest=F.max(create_date), undated=bool_or(create_date.isNull()))
    )
    is_unused = isnull("cst_id") | col("undated") | (col("latest") > create_date)
    return lookup_join(rejected_df, latest_dates_df, ["cst_id"], "inner").withColumn(
        "unused_record", is_unused
    )


def loosely_read_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct customer, product and birth date string with the result of lenient date parsing.

    ``outcome`` is ``iso`` if any refresh parses it, ``loose`` if it needs lenient parsing, else ``unreadable``.
    """

    def read_date_strings(feed: Feed) -> DataFrame:
        date_column = DATE_COLUMNS[feed]
        output_columns = alias_columns(
            table_name=lit(feed.name),
            column_name=lit(date_column),
            raw_value=date_column,
        )
        return (
            read_feed(spark, data_dir, feed)
            .dropna(subset=date_column)
            .select(*output_columns)
        )

    raw_dates_df = union_all(map(read_date_strings, DATE_COLUMNS))
    counts_df = raw_dates_df.groupBy(raw_dates_df.columns).agg(
        count("*").alias("row_count")
    )
    parsed_df = loose_dates(REPORTING_TIME.date())(counts_df, "raw_value")
    outcome = when(isnull("parsed_date"), "unreadable").when(
        iso_date(col("raw_value")).isNull(), "loose"
    )
    return parsed_df.withColumnRenamed(typed("raw_value"), "parsed_date").select(
        *raw_dates_df.columns,
        "parsed_date",
        outcome.otherwise("iso").alias("outcome"),
        "row_count",
    )
