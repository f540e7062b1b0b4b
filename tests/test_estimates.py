"""Tests that approximate aggregates stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from smeltery.reports.queries import estimated_buyers, heavy_keys, order_value_quantiles
from tests.support import run_reference_query


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def lines(data_dir) -> list[dict]:
    return run_reference_query("cleansed_sales", data_dir).to_pylist()


def test_distinct_buyer_estimates_are_within_five_percent(spark, data_dir, lines):
    buyers_by_period = defaultdict(list)
    for line in lines:
        if line["sls_cust_id"] is not None and (order_date := line["sls_order_dt"]):
            for period in (f"{order_date:%Y-%m}", f"{order_date:%Y}", "all"):
                buyers_by_period[period].append(line["sls_cust_id"])

    estimates = estimated_buyers(spark, data_dir).collect()
    assert sorted(row.period for row in estimates) == sorted(buyers_by_period)
    for period, line_count, estimate in estimates:
        assert line_count == len(buyers_by_period[period])
        assert estimate == pytest.approx(
            len(set(buyers_by_period[period])), rel=0.05, abs=2
        )


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir, lines):
    lines_by_order = defaultdict(list)
    totals_by_year = defaultdict(list)
    for line in lines:
        lines_by_order[line["sls_order_nm"]].append(line)
    for order_number, order_lines in lines_by_order.items():
        order_dates = [
            line["sls_order_dt"] for line in order_lines if line["sls_order_dt"]
        ]
        if order_number is not None and order_dates:
            totals_by_year[min(order_dates).year].append(
                sum(line["sls_sales"] or 0 for line in order_lines)
            )

    estimates = order_value_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(totals_by_year)
    for year, percentile, order_count, value in estimates:
        sorted_totals = sorted(totals_by_year[year])
        ranks = range(
            bisect_left(sorted_totals, value) + 1,
            bisect_right(sorted_totals, value) + 1,
        )
        assert order_count == len(sorted_totals)
        assert (
            min(abs(rank - order_count * percentile / 100) for rank in ranks)
            <= 0.002 * order_count + 1
        )


def test_heavy_keys_includes_all_heavy_hitters_and_excludes_infrequent_keys(
    spark, data_dir, lines
):
    key_columns = {"customer": "sls_cust_id", "product": "sls_prd_key"}
    exact_counts = Counter(
        (dimension, str(line[column]))
        for line in lines
        for dimension, column in key_columns.items()
        if line[column] is not None
    )
    estimated_counts = {
        (dimension, key): count
        for dimension, key, count in heavy_keys(spark, data_dir).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(lines)
    } <= estimated_counts.keys()
    for key, count in estimated_counts.items():
        assert exact_counts[key] >= 0.009 * len(lines)
        assert abs(count - exact_counts[key]) <= 0.0005 * len(lines)
