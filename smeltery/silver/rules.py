"""Business rules that transform each raw feed into its cleansed table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc_nulls_first,
    lit,
    replace,
    struct,
    substring,
    translate,
    trim,
    when,
    zeroifnull,
)

from smeltery.functions.dates import timestamp_literal, null_outside_range
from smeltery.functions.numbers import repair_amount, repair_price
from smeltery.functions.text import (
    drop_leading_chars,
    canonicalise,
    decode,
    strip_prefix,
    trim_or_unknown,
)
from smeltery.operators.frames import alias_columns
from smeltery.operators.ordering import ascending
from smeltery.operators.versions import with_version_end_dates, first_per_key
from smeltery.silver.reading import (
    DateParser,
    iso_dates,
    parse_values,
    is_parseable,
    typed,
)
from smeltery.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
    Layer,
    read_feed,
)

# Technical columns: a row's load time, its raw source record, and the ID of the change that wrote it.
LOADED_AT = "dwh_create_date"
SOURCE = "dwh_source"
CHANGE_ID = "dwh_change_id"

# Load time for the folder-level queries. Fixed so that their results are reproducible.
REPORTING_TIME = dt.datetime(2025, 2, 1)

# Mappings from source system codes to warehouse labels.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other sales", "T": "Touring"}
COUNTRIES = {"DE": "GERMANY", "US": "United States", "USA": "United States"}

# Earlier birth dates are placeholders or data entry errors.
EARLIEST_BIRTH_DATE = dt.date(1924, 1, 1)

CODE_DECODERS: dict[str, Callable[[Column], Column]] = {
    "cst_marital_status": partial(decode, labels=MARITAL_STATUSES),
    "cst_gndr": partial(decode, labels=CRM_GENDERS),
    "prd_line": partial(decode, labels=PRODUCT_LINES),
    "gen": partial(decode, labels=ERP_GENDERS),
    "cntry": partial(canonicalise, spellings=COUNTRIES),
}


@cache
def _decode_column(column: str) -> Column:
    return CODE_DECODERS[column](col(column))


@cache
def customer_values() -> list[Column]:
    """Return the cleansed customer columns to select from the output of ``parse_values``."""
    return alias_columns(
        cst_id="cst_id",
        cst_key="cst_key",
        cst_firstname=trim_or_unknown(col("cst_firstname")),
        cst_lastname=trim_or_unknown(col("cst_lastname")),
        cst_marital_status=_decode_column("cst_marital_status"),
        cst_gndr=_decode_column("cst_gndr"),
        cst_create_date=typed("cst_create_date"),
    )


@cache
def sales_values() -> list[Column]:
    """Return the cleansed order line columns to select from the output of ``parse_values``."""
    amount, quantity, price = (
        col(typed(name)) for name in ("sls_sales", "sls_quantity", "sls_price")
    )
    return alias_columns(
        sls_order_nm="sls_order_nm",
        sls_prd_key="sls_prd_key",
        sls_cust_id=typed("sls_cust_id"),
        sls_order_dt=typed("sls_order_dt"),
        sls_ship_dt=typed("sls_ship_dt"),
        sls_due_dt=typed("sls_due_dt"),
        sls_sales=repair_amount(amount, quantity, price),
        sls_quantity=quantity,
        sls_price=repair_price(amount, quantity, price),
    )


@cache
def raw_record(feed: Feed) -> Column:
    return struct(*feed.columns).alias(SOURCE)


def _null_change_id() -> Column:
    return lit(None).cast("bigint").alias(CHANGE_ID)


def _cleanse_customers(rows: DataFrame) -> DataFrame:
    """Cleanse and deduplicate to the latest record per customer. Null dates rank as latest; raw values break ties."""
    tie_breakers = ascending(
        "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"
    )
    newest_first = [desc_nulls_first(typed("cst_create_date")), *tie_breakers]
    latest_df = first_per_key(
        rows.filter(col("cst_id").isNotNull()), ["cst_id"], newest_first
    )
    return latest_df.select(
        *customer_values(), raw_record(CUSTOMERS), _null_change_id()
    )


def _cleanse_products(rows: DataFrame) -> DataFrame:
    """Cleanse all product versions. Source end dates are unreliable, so derive them from the next version's start."""
    tie_breakers = ascending("prd_id", "prd_nm", "prd_cost", "prd_line")
    versions_df = with_version_end_dates(
        rows, ["prd_key"], typed("prd_start_dt"), tie_breakers, end="_valid_until"
    )
    # A raw key consists of a five-character category ID, a separator and the product number.
    columns = alias_columns(
        prd_id="prd_id",
        prd_key=drop_leading_chars(col("prd_key"), 6),
        cat_id=translate(substring("prd_key", 1, 5), "-", "_"),
        prd_nm="prd_nm",
        prd_cost=zeroifnull("prd_cost"),
        prd_line=_decode_column("prd_line"),
        prd_start_dt=typed("prd_start_dt"),
        prd_end_dt="_valid_until",
    )
    return versions_df.select(*columns, raw_record(PRODUCTS))


def _cleanse_sales(rows: DataFrame) -> DataFrame:
    return rows.select(*sales_values(), _null_change_id())


def _cleanse_demographics(rows: DataFrame, today: dt.date) -> DataFrame:
    """Cleanse ERP customers, stripping the three-letter prefix that the ERP often adds to the CRM customer number."""
    customer_number = strip_prefix(col("cid"), starts_with="NA", length=3)
    birth_date = null_outside_range(col(typed("bdate")), EARLIEST_BIRTH_DATE, today)
    return rows.select(
        *alias_columns(cid=customer_number, bdate=birth_date, gen=_decode_column("gen"))
    )


def _cleanse_locations(rows: DataFrame) -> DataFrame:
    return rows.select(
        *alias_columns(cid=replace("cid", lit("-")), cntry=_decode_column("cntry"))
    )


def _cleanse_categories(rows: DataFrame) -> DataFrame:
    return rows.select(
        "id", *(trim(name).alias(name) for name in ("cat", "subcat", "maintenance"))
    )


def cleanse(
    feed: Feed,
    raw_df: DataFrame,
    load_time: dt.datetime,
    date_parser: DateParser = iso_dates,
) -> DataFrame:
    """Return a feed's silver rows with technical columns. Unparseable rows are excluded; see ``rejected_rows``."""
    rule = {
        CUSTOMERS: _cleanse_customers,
        PRODUCTS: _cleanse_products,
        SALES: _cleanse_sales,
        DEMOGRAPHICS: partial(_cleanse_demographics, today=load_time.date()),
        LOCATIONS: _cleanse_locations,
        CATEGORIES: _cleanse_categories,
    }[feed]
    return with_load_time(
        rule(parse_values(feed, raw_df, date_parser).filter(is_parseable())), load_time
    )


def cleanse_sales_with_rejects(raw_df: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Cleanse all order lines in a single pass. Unparseable rows are kept, with their raw record in ``SOURCE``."""
    rejected_record = when(~is_parseable(), struct(*SALES.columns)).alias(SOURCE)
    return with_load_time(
        parse_values(SALES, raw_df).select(
            *sales_values(), _null_change_id(), rejected_record
        ),
        load_time,
    )


def with_load_time(rows: DataFrame, load_time: dt.datetime) -> DataFrame:
    return rows.withColumn(LOADED_AT, timestamp_literal(load_time))


def drop_technical_columns(rows: DataFrame) -> DataFrame:
    """Return silver rows without their technical columns."""
    return rows.drop(LOADED_AT, SOURCE, CHANGE_ID)


def cleansed_layer(spark: SparkSession, data_dir: str) -> Layer:
    """Return a silver layer computed on the fly from the source Parquet tables in ``data_dir``. Nothing is stored."""
    return lambda feed: cleanse(feed, read_feed(spark, data_dir, feed), REPORTING_TIME)
