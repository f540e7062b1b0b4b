"""Tests for silver and gold refreshes: failures, restarts, views and incremental runs."""

from __future__ import annotations

import datetime as dt
import logging

import pytest

from smeltery import (
    Cleansing,
    UnreadableValueError,
    Warehouse,
    adopt_bronze,
    load_silver,
)
from smeltery.gold.star import StarSchema
from smeltery.operators.frames import union_all
from smeltery.plans.audits import delivery_audit, gold_audit, silver_audit
from smeltery.plans.bronze import bronze_table
from smeltery.quality.star import star_keys
from smeltery.silver.rules import LOADED_AT
from smeltery.silver.tables import silver_table
from smeltery.sources.feeds import CUSTOMERS, FEEDS, SALES
from tests.support import row_multiset, make_raw_df, record, write_tables


def test_strict_refresh_reports_invalid_value_and_leaves_snapshot_unchanged(
    spark, warehouse, tmp_path
):
    adopt_bronze(
        warehouse, write_tables(tmp_path, {SALES: [record(SALES, sls_sales="5")]})
    )
    load_silver(warehouse, Cleansing(strict=True))
    with warehouse.release() as release:
        release.append(
            bronze_table(SALES),
            make_raw_df(spark, SALES, [record(SALES, sls_quantity="two")]),
        )
    snapshot_before = warehouse.snapshot()
    with pytest.raises(
        UnreadableValueError,
        match=r"crm_sales_details\.sls_quantity: bad_integer 'two'",
    ):
        load_silver(warehouse, Cleansing(strict=True))
    assert warehouse.snapshot() == snapshot_before


def test_deduplication_orders_by_loosely_parsed_dates(warehouse, tmp_path):
    customers = [
        record(CUSTOMERS, cst_id=1, cst_create_date=text)
        for text in ("9/1/2019", "2020-05-05", "Apr 1 2021")
    ]
    adopt_bronze(warehouse, write_tables(tmp_path, {CUSTOMERS: customers}))
    load_silver(warehouse, Cleansing(strict=True, loose_dates=True), feeds=[CUSTOMERS])
    assert row_multiset(
        warehouse.read(silver_table(CUSTOMERS)).select("cst_create_date")
    ) == row_multiset([(dt.date(2021, 4, 1),)])


def test_restart_reuses_completed_tables_and_load_timestamp(
    spark, warehouse, awkward_dir, caplog
):
    def interrupt_load(table: str) -> None:
        raise InterruptedError(table)

    adopt_bronze(warehouse, awkward_dir)
    with pytest.raises(InterruptedError):
        load_silver(warehouse, workers=1, on_table=interrupt_load)
    assert silver_table(CUSTOMERS) not in warehouse.snapshot().tables

    with caplog.at_level(logging.INFO, "smeltery"):
        load_silver(Warehouse(spark, warehouse.root.uri))
    assert "silver.crm_cust_info: taken over from a run that stopped" in caplog.messages
    assert "silver.erp_loc_a101: 33 rows written, 0 rejected" in caplog.messages
    assert (
        len(
            row_multiset(
                union_all(
                    warehouse.read(silver_table(feed)).select(LOADED_AT)
                    for feed in FEEDS
                )
            )
        )
        == 1
    )


def test_key_check_detects_star_schema_integrity_violations(spark):
    star = StarSchema(
        spark.createDataFrame([(1,), (1,), (4,)], "customer_key long"),
        spark.createDataFrame([(1,)], "product_key long"),
        spark.createDataFrame(
            [(1, 1), (9, 1), (9, None)], "customer_key long, product_key long"
        ),
    )
    assert row_multiset(star_keys(star)) == row_multiset(
        [("customer", 3, 1, 2, 1, 0, 2), ("product", 1, 0, 0, 0, 1, 0)]
    )
