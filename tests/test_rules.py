"""Tests for the cleansing rules and star schema, using hand-computed expected results."""

from __future__ import annotations

from datetime import date

import pytest

from smeltery.gold.star import build_star
from smeltery.silver.queries import loosely_read_dates
from smeltery.silver.reading import rejected_rows
from smeltery.silver.rules import REPORTING_TIME, drop_technical_columns, cleanse
from smeltery.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tests.support import row_multiset, make_raw_df, record, write_tables


@pytest.fixture
def cleansed(spark):
    return lambda feed, rows: drop_technical_columns(
        cleanse(feed, make_raw_df(spark, feed, rows), REPORTING_TIME)
    )


def test_deduplication_keeps_latest_customer_record(cleansed):
    rows = [
        (1, "old", "A", "A", "S", "F", "2020-01-01"),
        (1, "new", " Ann ", "  ", " m", "f ", "2021-01-01"),
        (1, "unreadable", "A", "A", "S", "F", "2023-02-30"),
        (2, "dated", "B", "B", "S", "M", "2024-01-01"),
        (2, "undated", None, "B", "X", None, None),
        (3, "tie", "Al", "C", "S", "M", "2020-01-01"),
        (3, "tie", " Zed", "C", "S", "M", "2020-01-01"),
        (3, None, "Al", "C", "S", "M", "2020-01-01"),
        (None, "no id", "D", "D", "S", "M", "2020-01-01"),
    ]
    assert row_multiset(cleansed(CUSTOMERS, rows)) == row_multiset(
        [
            (1, "new", "Ann", "n/a", "Married", "Female", date(2021, 1, 1)),
            (2, "undated", "n/a", "B", "n/a", "n/a", None),
            (3, "tie", "Zed", "C", "Single", "Male", date(2020, 1, 1)),
        ]
    )


def test_product_versions_are_partitioned_by_full_raw_key(cleansed):
    rows = [
        (1, "AA-BB-P-1", "first", None, "M ", "2020-01-01", "2019-01-01"),
        (2, "AA-BB-P-1", "second", -4, "s", "2020-03-01", "2020-06-01"),
        (3, "CC-DD-P-1", "other category", 5, "X", "2020-02-01", None),
        (4, "AA", "short key", 5, None, None, "open"),
    ]
    assert row_multiset(cleansed(PRODUCTS, rows)) == row_multiset(
        [
            (
                1,
                "P-1",
                "AA_BB",
                "first",
                0,
                "Mountain",
                date(2020, 1, 1),
                date(2020, 2, 29),
            ),
            (2, "P-1", "AA_BB", "second", -4, "Other sales", date(2020, 3, 1), None),
            (3, "P-1", "CC_DD", "other category", 5, "n/a", date(2020, 2, 1), None),
            (4, "", "AA", "short key", 5, "n/a", None, None),
        ]
    )


def test_out_of_range_birth_dates_are_nulled(cleansed):
    rows = [
        ("NASa", "1923-12-31", "female "),
        ("b", "1924-01-01", "M"),
        ("c", "2025-02-01", ""),
        ("d", "2025-02-02", "F"),
    ]
    assert row_multiset(cleansed(DEMOGRAPHICS, rows)) == row_multiset(
        [
            ("a", None, "Female"),
            ("b", date(1924, 1, 1), "Male"),
            ("c", date(2025, 2, 1), "n/a"),
            ("d", None, "Female"),
        ]
    )


def test_country_code_mapping_is_case_sensitive(cleansed):
    rows = [
        ("K-1-", "DE"),
        ("K2", "Germany"),
        (" K3", "USA "),
        ("K4", "us"),
        (None, " "),
    ]
    assert row_multiset(cleansed(LOCATIONS, rows)) == row_multiset(
        [
            ("K1", "GERMANY"),
            ("K2", "Germany"),
            (" K3", "United States"),
            ("K4", "us"),
            (None, "n/a"),
        ]
    )


def test_rejected_row_lists_all_parse_errors(spark):
    invalid_row = record(
        SALES,
        sls_order_nm="O1",
        sls_cust_id="guest",
        sls_ship_dt="20230229",
        sls_price="5",
    )
    rejected_df = rejected_rows(
        SALES, make_raw_df(spark, SALES, [invalid_row, record(SALES)])
    )
    expected_errors = [
        ("sls_cust_id", "guest", "bad_integer"),
        ("sls_ship_dt", "20230229", "bad_date"),
    ]
    assert row_multiset(rejected_df) == row_multiset([(*invalid_row, expected_errors)])


def test_star_schema_keeps_unmatched_facts_and_fans_out_on_duplicate_keys(cleansed):
    rows_by_feed = {
        CUSTOMERS: [
            record(CUSTOMERS, cst_id=20, cst_key="K2"),
            record(CUSTOMERS, cst_id=10, cst_key="K1", cst_gndr="M"),
            record(CUSTOMERS, cst_id=30),
        ],
        DEMOGRAPHICS: [("NASK1", None, "F"), ("K2", None, "F"), (None, None, "F")],
        LOCATIONS: [("K-2", "US"), ("K-2", "DE")],
        PRODUCTS: [
            record(PRODUCTS, prd_id=1, prd_key="AA-BB-P", prd_start_dt="2020-01-01"),
            record(PRODUCTS, prd_id=2, prd_key="AA-BB-P", prd_start_dt="2022-01-01"),
            record(PRODUCTS, prd_id=3, prd_key="ZZ-ZZ-Q", prd_start_dt="2021-01-01"),
        ],
        CATEGORIES: [("AA_BB", " Bikes ", "Road", "Yes")],
        SALES: [
            record(
                SALES,
                sls_order_nm="early",
                sls_cust_id=" 010",
                sls_prd_key="P",
                sls_order_dt="20200601",
            ),
            record(SALES, sls_order_nm="doubled", sls_cust_id="20", sls_prd_key="Q"),
            record(SALES, sls_order_nm="unknown", sls_cust_id="99", sls_prd_key="p"),
        ],
    }
    customers_df, products_df, facts_df = build_star(
        lambda feed: cleansed(feed, rows_by_feed[feed])
    )
    assert row_multiset(
        customers_df.select("customer_key", "customer_id", "gender", "country")
    ) == row_multiset(
        [
            (1, 10, "Male", None),
            (2, 20, "Female", "GERMANY"),
            (3, 20, "Female", "United States"),
            (4, 30, "n/a", None),
        ]
    )
    assert row_multiset(
        products_df.select("product_key", "product_id", "category")
    ) == row_multiset([(1, 3, None), (2, 2, "Bikes")])
    assert row_multiset(
        facts_df.select("order_number", "customer_key", "product_key")
    ) == row_multiset(
        [("early", 1, 2), ("doubled", 2, 1), ("doubled", 3, 1), ("unknown", None, None)]
    )


def test_raw_dates_are_reported_with_parse_outcome(spark, tmp_path):
    rows = [
        (None, text, None)
        for text in ("1980-02-01", "Feb 1, 1980", "Feb 1, 1980", "1980-02-30", None)
    ]
    report_df = loosely_read_dates(spark, write_tables(tmp_path, {DEMOGRAPHICS: rows}))
    assert row_multiset(
        report_df.select("raw_value", "parsed_date", "outcome", "row_count")
    ) == row_multiset(
        [
            ("1980-02-01", date(1980, 2, 1), "iso", 1),
            ("Feb 1, 1980", date(1980, 2, 1), "loose", 2),
            ("1980-02-30", None, "unreadable", 1),
        ]
    )
