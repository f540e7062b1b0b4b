"""Tests for reports, data quality checks and customer matching against hand-calculated results on a small dataset."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from smeltery.gold import queries as gold
from smeltery.identity import queries as identity
from smeltery.incremental import queries as incremental
from smeltery.models import queries as models
from smeltery.quality import queries as quality
from smeltery.reports import queries as reports
from smeltery.session import parallel_map
from smeltery.silver import queries as silver
from smeltery.sources.feeds import (
    CATEGORIES,
    CUSTOMER_CHANGES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tests.support import row_multiset, record, write_tables

JAN_2023 = date(2023, 1, 1)
JAN_2024 = date(2024, 1, 1)
BORN = date(1980, 2, 1)
SECOND_ORDER = date(2024, 1, 10)
THIRD_ORDER = date(2024, 1, 11)
RESENT, RENAMED, DELETED = (datetime(2025, 1, day) for day in (1, 2, 3))

INPUT_TABLES = {
    CUSTOMERS: [
        (1, "K1", "Ann", "Lee", "S", "F", "2019-02-30"),
        (1, "K1", "Ann", "Lee", "S", "F", "2020-01-01"),
        (2, "K2", "Anne", "Lee", "M", None, "2021-01-01"),
        (3, "K1", None, "Li", None, "M", "2022-01-01"),
    ],
    CUSTOMER_CHANGES: [
        (1, "U", RESENT, RESENT, 2, "K2", "Anne", "Lee", "M", None, "2021-01-01"),
        (2, "U", RENAMED, RENAMED, 2, "K2", "Anne", "Ray", "M", None, "2021-01-01"),
        (3, "D", DELETED, DELETED, 2, None, None, None, None, None, None),
    ],
    DEMOGRAPHICS: [("K1", "1980-02-01", "F"), ("K2", "1980-02-01", "Female")],
    LOCATIONS: [("K1", "DE")],
    PRODUCTS: [
        (1, "AA-BB-P", "Fork", 4, "R", "2023-01-01", None),
        (2, "AA-BB-P", "Fork", 6, "R", "2024-01-01", None),
        (3, "AA-BB-Q", "Bell", 1, "M", "2023-01-01", None),
        (4, "AA-BB-R", "Rack", 1, "T", "2023-06-01", None),
        (5, "CC-DD-R", "Rack", 1, "T", "2023-06-01", None),
    ],
    CATEGORIES: [("AA_BB", "Parts", "Small", "No")],
    SALES: [
        ("O1", "P", "1", "20230101", "20230103", "20230102", "10", "1", "10"),
        ("O1", "Q", "1", "20230101", "20230101", "20230102", "4", "2", "2"),
        ("O2", "P", "1", "20240110", "20240114", "20240120", None, "2", "10"),
        ("O2", "Q", "1", "20240110", "0", "0", "2", "1", "2"),
        ("O3", "P", "2", "20240111", "0", "0", "40", "1", "40"),
        ("O3", "Q", "2", "20240111", "0", "0", "2", "1", "2"),
        ("O4", "R", "9", "0", "0", "0", "2", "1", "2"),
        ("O5", "P", "guest", "20240111", "0", "0", "7", "1", "7"),
    ],
}

# Maps each query to a filter predicate, followed by the rows expected after filtering its result.
EXPECTED_RESULTS = {
    reports.customer_report: [
        "true",
        (1, 1, "GERMANY", 45, 2, 2, 6, 36, JAN_2023, SECOND_ORDER, 388, 18.0),
        (2, 2, None, 45, 1, 2, 2, 42, THIRD_ORDER, THIRD_ORDER, 387, 42.0),
        (3, 3, "GERMANY", 45, 0, 0, 0, 0, None, None, None, None),
    ],
    reports.product_report: [
        "product_number = 'P'",
        (4, "P", "Parts", 6, 3, 2, 4, 70, 46, 17.5, THIRD_ORDER),
    ],
    reports.monthly_sales_report: [
        "true",
        (JAN_2023, 2, 1, 1, 3, 14, 14, None, None),
        (JAN_2024, 4, 2, 2, 5, 64, 78, 14, 50 / 14),
    ],
    reports.category_rollup: [
        "depth = 0 OR order_year IS NULL AND depth < 3",
        (0, None, None, None, 8, 4, 10, 82),
        (1, None, None, None, 2, 1, 2, 4),
        (2, None, "Parts", None, 1, 1, 1, 2),
        (2, None, None, None, 1, 1, 1, 2),
    ],
    reports.customer_cube: [
        "rolled_up = 3",
        (3, "GERMANY", None, None, 4, 1, 36),
        (3, None, None, None, 4, 1, 46),
    ],
    reports.top_products: [
        "order_year = 2023",
        ("GERMANY", 2023, 1, "P", 10, 10 / 14),
        ("GERMANY", 2023, 2, "Q", 4, 4 / 14),
    ],
    reports.abc_classes: [
        "true",
        ("P", 70, 1, 70, "A"),
        ("Q", 8, 2, 78, "B"),
        ("R", 2, 3, 80, "C"),
    ],
    reports.shipping_times: [
        "true",
        ("GERMANY", JAN_2023, 2, 1.0, 0, 2, 1),
        ("GERMANY", JAN_2024, 1, 4.0, 4, 4, 0),
    ],
    reports.daily_backlog: [
        "open_lines > 0",
        *((date(2023, 1, day), 1, 10) for day in (1, 2)),
        *((date(2024, 1, day), 1, 20) for day in (10, 11, 12, 13)),
    ],
    reports.cohort_retention: [
        "true",
        (JAN_2023, 0, 1, 1, 1.0, 14),
        (JAN_2023, 12, 1, 1, 1.0, 22),
        (JAN_2024, 0, 1, 1, 1.0, 42),
    ],
    reports.rfm_scores: ["true", (1, 388, 2, 36, 1, 3, 1), (2, 387, 1, 42, 3, 1, 3)],
    reports.rolling_activity: [
        "calendar_date IN ('2023-01-30', '2023-01-31', '2024-01-11')",
        (date(2023, 1, 30), 0, 14, 1),
        (date(2023, 1, 31), 0, 0, 0),
        (THIRD_ORDER, 42, 64, 2),
    ],
    reports.product_pairs: ["true", ("P", "Q", 3, 3, 3, 12 / 9)],
    quality.column_profile: [
        "column_name = 'cst_firstname'",
        ("crm_cust_info", "cst_firstname", 4, 1, 0, 0, 2, 4, "Ann", 2),
    ],
    quality.duplicate_keys: ["true", ("crm_cust_info", "1", None, 2, 2)],
    quality.code_mappings: [
        "column_name = 'cst_gndr'",
        *(
            ("crm_cust_info", "cst_gndr", *row)
            for row in [("F", "Female", 2), ("M", "Male", 1), (None, "n/a", 1)]
        ),
    ],
    quality.amount_repairs: [
        "true",
        ("kept", "kept", 6, 60, 60, 0),
        ("missing", "kept", 1, 0, 20, 0),
    ],
    quality.silver_rules: ["NOT passed", ("order_date_missing", 7, 1, False)],
    quality.orphan_keys: [
        "true",
        ("sales_customer", "9", 1),
        ("product_category", "CC_DD", 1),
        ("customer_location", "K2", 1),
    ],
    quality.customer_sources: ["true", ("K1", 2, 1, 1, True), ("K2", 1, 1, 0, False)],
    quality.join_fanout: ["true", ("product", "R", 2, 1, 1, 2)],
    quality.layer_totals: [
        "true",
        *(("bronze", 8, 67), ("rejected", -1, -7), ("repairs", 0, 20)),
        *(("silver", 7, 80), ("fanout", 1, 2), ("gold", 8, 82)),
    ],
    quality.price_outliers: ["true", ("O3", "P", THIRD_ORDER, 40, 10)],
    silver.unreadable_values: [
        "true",
        ("crm_cust_info", "cst_create_date", "K1", "2019-02-30", "bad_date", True),
        ("crm_sales_details", "sls_cust_id", "O5", "guest", "bad_integer", False),
    ],
    gold.sales_at_historic_cost: [
        "product_number = 'P'",
        ("O1", "P", JAN_2023, 1, 10, 1, JAN_2023, 4, 6),
        ("O2", "P", SECOND_ORDER, 2, 20, 2, JAN_2024, 6, 8),
        ("O3", "P", THIRD_ORDER, 1, 40, 2, JAN_2024, 6, 34),
    ],
    incremental.customer_history: [
        "cst_id = 2",
        (2, 1, "K2", "Anne", "Lee", "Married", "n/a", date(2021, 1, 1), None, RENAMED),
        (
            2,
            2,
            "K2",
            "Anne",
            "Ray",
            "Married",
            "n/a",
            date(2021, 1, 1),
            RENAMED,
            DELETED,
        ),
    ],
    identity.duplicate_candidates: ["true", (1, 2, 1)],
    identity.identity_clusters: ["true", (1, 1, 2), (2, 2, 1), (3, 1, 2)],
    identity.golden_records: [
        "true",
        (1, 2, date(2020, 1, 1), "Ann", "Li", "Male", "Single", BORN, "GERMANY"),
        (2, 1, date(2021, 1, 1), "Anne", "Lee", "Female", "Married", BORN, "n/a"),
    ],
    # The only earlier buyer ordered again, so the labels have a single class and scoring falls back to a smoothed rate.
    models.repeat_purchase_scores: [
        "true",
        (1, SECOND_ORDER, False, 2 / 3),
        (2, THIRD_ORDER, False, 2 / 3),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict:
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), INPUT_TABLES)
    filtered_results = parallel_map(
        spark,
        lambda query: row_multiset(
            query(spark, data_dir).filter(EXPECTED_RESULTS[query][0])
        ),
        EXPECTED_RESULTS,
    )
    return dict(zip(EXPECTED_RESULTS, filtered_results))


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(results, query):
    assert results[query] == row_multiset(EXPECTED_RESULTS[query][1:])


def test_product_bundles_require_at_least_ten_orders(spark, tmp_path):
    baskets = ["PQR"] * 9 + ["PQ", "QR", "QR"]
    order_lines = [
        record(SALES, sls_order_nm=str(order_id), sls_prd_key=product_key)
        for order_id, basket in enumerate(baskets)
        for product_key in basket
    ]
    bundles_df = reports.product_bundles(
        spark, write_tables(tmp_path, {SALES: order_lines})
    )
    assert row_multiset(bundles_df) == row_multiset(
        [(["P", "Q"], 2, 10), (["Q", "R"], 2, 11)]
    )
