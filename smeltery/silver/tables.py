"""Silver table schemas, and the names of the silver, quarantine and control tables."""

from __future__ import annotations

from pyspark.sql.types import DateType, StructType

from smeltery.silver.rules import CHANGE_ID, LOADED_AT, SOURCE
from smeltery.sources.feeds import (
    BIGINT,
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    INT,
    LOCATIONS,
    PRODUCTS,
    SALES,
    TEXT,
    TIME,
    Feed,
    build_schema,
)

DATE = DateType()

# Customers and products keep the raw record, because merging new records compares raw values.
SILVER_SCHEMAS: dict[Feed, StructType] = {
    CUSTOMERS: build_schema(
        cst_id=BIGINT,
        cst_key=TEXT,
        cst_firstname=TEXT,
        cst_lastname=TEXT,
        cst_marital_status=TEXT,
        cst_gndr=TEXT,
        cst_create_date=DATE,
        **{LOADED_AT: TIME, SOURCE: CUSTOMERS.schema, CHANGE_ID: BIGINT},
    ),
    PRODUCTS: build_schema(
        prd_id=BIGINT,
        prd_key=TEXT,
        cat_id=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=DATE,
        prd_end_dt=DATE,
        **{LOADED_AT: TIME, SOURCE: PRODUCTS.schema},
    ),
    SALES: build_schema(
        sls_order_nm=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=DATE,
        sls_ship_dt=DATE,
        sls_due_dt=DATE,
        sls_sales=BIGINT,
        sls_quantity=INT,
        sls_price=BIGINT,
        **{LOADED_AT: TIME, CHANGE_ID: BIGINT},
    ),
    DEMOGRAPHICS: build_schema(cid=TEXT, bdate=DATE, gen=TEXT, **{LOADED_AT: TIME}),
    LOCATIONS: build_schema(cid=TEXT, cntry=TEXT, **{LOADED_AT: TIME}),
    CATEGORIES: build_schema(
        id=TEXT, cat=TEXT, subcat=TEXT, maintenance=TEXT, **{LOADED_AT: TIME}
    ),
}


def silver_table(feed: Feed) -> str:
    return f"silver.{feed.name}"


def silver_quarantine_table(feed: Feed) -> str:
    """Return the name of the quarantine table for a feed's unparseable rows."""
    return f"quarantine.silver_{feed.name}"


def applied_changes_table(table: str) -> str:
    """Return the name of the control table that tracks the changes already merged into ``table``."""
    return f"control.changes_in_{table.replace('.', '_')}"
