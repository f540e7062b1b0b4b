"""Tests that streams, change logs, batch loads and refreshes on one warehouse preserve each other's writes."""

from __future__ import annotations

import datetime as dt

import pytest

from smeltery import (
    Warehouse,
    adopt_bronze,
)
from smeltery.gold.star import DIM_CUSTOMERS, FACT_SALES
from smeltery.incremental.changes import apply_changes
from smeltery.incremental.layers import ingest_records
from smeltery.plans.audits import silver_audit
from smeltery.plans.bronze import bronze_table
from smeltery.silver.tables import silver_table
from smeltery.sources.feeds import CHANGE_LOGS, SALES, Feed
from tests.support import row_multiset, make_raw_df, record, write_tables


def make_order_line(
    order_number: str, order_date: str = "20240115", customer_id: int = 1
) -> dict[str, str]:
    return {
        "sls_order_nm": order_number,
        "sls_prd_key": "P",
        "sls_order_dt": order_date,
        "sls_cust_id": str(customer_id),
    }


def make_changes_df(warehouse: Warehouse, feed: Feed, *changes: tuple[int, str, dict]):
    rows = [
        record(CHANGE_LOGS[feed], change_id=change_id, op=op, **values)
        for change_id, op, values in changes
    ]
    return make_raw_df(warehouse.spark, CHANGE_LOGS[feed], rows)


def publish_changes(
    warehouse: Warehouse, feed: Feed, *changes: tuple[int, str, dict]
) -> None:
    with warehouse.release() as release:
        apply_changes(release, feed, make_changes_df(warehouse, feed, *changes))


def read_order_numbers(warehouse: Warehouse) -> list[str]:
    return sorted(row.order_number for row in warehouse.read(FACT_SALES).collect())


def read_customer_keys(warehouse: Warehouse) -> dict[int, int]:
    return dict(
        warehouse.read(DIM_CUSTOMERS).select("customer_id", "customer_key").collect()
    )


def test_ingest_backfills_bronze_rows_missing_from_silver(spark, warehouse, tmp_path):
    adopt_bronze(
        warehouse,
        write_tables(
            tmp_path / "feeds", {SALES: [record(SALES, **make_order_line("A"))]}
        ),
    )
    for order_number in "BC":
        with warehouse.release() as release:
            ingest_records(
                release,
                SALES,
                make_raw_df(
                    spark, SALES, [record(SALES, **make_order_line(order_number))]
                ),
            )
    for table in (bronze_table(SALES), silver_table(SALES)):
        assert row_multiset(
            warehouse.read(table).select("sls_order_nm")
        ) == row_multiset([("A",), ("B",), ("C",)])
