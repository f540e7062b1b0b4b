"""Tests for merging change logs and new records that are batched, out of order or replayed."""

from __future__ import annotations

import datetime as dt

import pytest

from smeltery import Cleansing, create_silver_tables
from smeltery.incremental.changes import apply_changes
from smeltery.incremental.keys import register_customer_keys
from smeltery.incremental.records import merge_records
from smeltery.plans.trial import REPORTING_TIME_CLEANSING
from smeltery.silver.rules import CHANGE_ID, SOURCE
from smeltery.silver.tables import silver_table
from smeltery.sources.feeds import CUSTOMER_CHANGES, CUSTOMERS
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_tables_equal,
    row_multiset,
    run_reference_query,
    make_raw_df,
    record,
)


def test_apply_changes_supports_lenient_date_parsing(spark, warehouse):
    create_silver_tables(warehouse)
    signup = record(
        CUSTOMER_CHANGES, change_id=1, op="I", cst_id=1, cst_create_date="Jan 5, 2025"
    )
    with warehouse.release() as release:
        apply_changes(
            release,
            CUSTOMERS,
            make_raw_df(spark, CUSTOMER_CHANGES, [signup]),
            Cleansing(loose_dates=True),
        )
    assert row_multiset(
        warehouse.read(silver_table(CUSTOMERS)).select("cst_create_date")
    ) == row_multiset([(dt.date(2025, 1, 5),)])


def test_merging_customer_records_is_idempotent(spark, warehouse, awkward_dir):
    records_df = make_raw_df(spark, CUSTOMERS, generate_edge_case_tables()[CUSTOMERS])
    for _ in range(2):
        with warehouse.release() as release:
            merge_records(release, CUSTOMERS, records_df, REPORTING_TIME_CLEANSING)
    merged_df = warehouse.read(silver_table(CUSTOMERS)).drop(SOURCE, CHANGE_ID)
    assert_tables_equal(
        merged_df, run_reference_query("cleansed_customers", awkward_dir)
    )


def test_surrogate_keys_are_never_reassigned_and_are_restored_for_returning_customers(
    spark, warehouse
):
    def register_keys(*customer_ids: int):
        with warehouse.release() as release:
            customers_df = make_raw_df(
                spark,
                CUSTOMERS,
                [record(CUSTOMERS, cst_id=customer_id) for customer_id in customer_ids],
            )
            return row_multiset(register_customer_keys(release, customers_df))

    assert register_keys(30, 20) == row_multiset([(20, 1, "added"), (30, 2, "added")])
    assert register_keys(20, 10) == row_multiset(
        [(20, 1, "kept"), (30, 2, "retired"), (10, 3, "added")]
    )
    assert register_keys(10, 30) == row_multiset(
        [(20, 1, "retired"), (30, 2, "kept"), (10, 3, "kept")]
    )
