"""Source definitions: six feeds, two change logs and a landing area of CSV records.

Schemas are declared and never inferred. The sources enforce no constraints, so any value may be
null or malformed and any key or row may be duplicated.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
TIME = TimestampNTZType()

# Maximum length of a bronze text column, in code points.
MAX_TEXT_LENGTH = 50


@dataclass(frozen=True, eq=False)
class Feed:
    """A source table with its schema and its business key, which is not guaranteed to be unique."""

    name: str
    schema: StructType
    key: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


# A warehouse layer, which maps each feed to its table in that layer.
Layer = Callable[[Feed], DataFrame]


def build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Table names, column names and column order match the CRM and ERP export files.
CUSTOMERS = Feed(
    "crm_cust_info",
    build_schema(
        cst_id=BIGINT,
        cst_key=TEXT,
        cst_firstname=TEXT,
        cst_lastname=TEXT,
        cst_marital_status=TEXT,
        cst_gndr=TEXT,
        cst_create_date=TEXT,
    ),
    key=("cst_id",),
)
PRODUCTS = Feed(
    "crm_prd_info",
    build_schema(
        prd_id=BIGINT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=TEXT,
        prd_end_dt=TEXT,
    ),
    key=("prd_key", "prd_start_dt"),
)
SALES = Feed(
    "crm_sales_details",
    build_schema(
        sls_order_nm=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=TEXT,
        sls_order_dt=TEXT,
        sls_ship_dt=TEXT,
        sls_due_dt=TEXT,
        sls_sales=TEXT,
        sls_quantity=TEXT,
        sls_price=TEXT,
    ),
    key=("sls_order_nm", "sls_prd_key"),
)
DEMOGRAPHICS = Feed(
    "erp_cust_az12", build_schema(cid=TEXT, bdate=TEXT, gen=TEXT), key=("cid",)
)
LOCATIONS = Feed("erp_loc_a101", build_schema(cid=TEXT, cntry=TEXT), key=("cid",))
CATEGORIES = Feed(
    "erp_px_cat_g1v2",
    build_schema(id=TEXT, cat=TEXT, subcat=TEXT, maintenance=TEXT),
    key=("id",),
)

FEEDS = (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)

# Relative paths of the CRM and ERP export files.
SOURCE_PATHS = {
    CUSTOMERS: "source_crm/cust_info.csv",
    PRODUCTS: "source_crm/prd_info.csv",
    SALES: "source_crm/sales_details.csv",
    DEMOGRAPHICS: "source_erp/CUST_AZ12.csv",
    LOCATIONS: "source_erp/LOC_A101.csv",
    CATEGORIES: "source_erp/PX_CAT_G1V2.csv",
}


def _change_log(name: str, feed: Feed) -> Feed:
    """Define a CDC feed of inserts, updates and deletes, delivered at least once and in any order."""
    envelope = build_schema(
        change_id=BIGINT, op=TEXT, changed_at=TIME, captured_at=TIME
    )
    return Feed(
        name, StructType(envelope.fields + feed.schema.fields), key=("change_id",)
    )


CUSTOMER_CHANGES = _change_log("crm_cust_changes", CUSTOMERS)
SALES_CHANGES = _change_log("crm_sales_changes", SALES)
CHANGE_LOGS = {CUSTOMERS: CUSTOMER_CHANGES, SALES: SALES_CHANGES}

LANDING = Feed(
    "landing_records",
    build_schema(
        file_id=BIGINT, feed=TEXT, delivered_at=TIME, record_no=BIGINT, record_text=TEXT
    ),
    key=("file_id", "record_no"),
)


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read ``<data_dir>/<feed>.parquet``, which may be one file or a folder of files."""
    return spark.read.schema(feed.schema).parquet(f"{data_dir}/{feed.name}.parquet")


def raw_layer(spark: SparkSession, data_dir: str) -> Layer:
    """Return a layer that reads the source Parquet tables in ``data_dir`` unchanged."""
    return lambda feed: read_feed(spark, data_dir, feed)


def stream_feed(
    spark: SparkSession, data_dir: str, feed: Feed, files_per_batch: int = 1000
) -> DataFrame:
    """Read ``<data_dir>/<feed>.parquet`` as a stream: existing files first, then new files as they arrive."""
    # A streaming source path can't be a single file, but a glob pattern matches both a file and a folder.
    pattern = f"{data_dir}/{{{feed.name}.parquet}}"
    return (
        spark.readStream.schema(feed.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )
