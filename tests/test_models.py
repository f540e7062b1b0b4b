"""Tests that the ML models outperform simple baselines on holdout data and handle edge cases."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from smeltery.functions.dates import day_literal
from smeltery.gold.queries import dim_products
from smeltery.models import queries
from smeltery.models.buyers import score_repeat_purchase
from smeltery.models.product_lines import suggest_product_lines
from smeltery.models.queries import HOLDOUT_START
from smeltery.models.recommendations import recommend
from smeltery.session import parallel_map
from smeltery.silver.rules import cleansed_layer
from smeltery.sources.feeds import PRODUCTS, SALES
from tests.support import (
    row_multiset,
    run_reference_query,
    record,
    run_duckdb_sql,
    write_tables,
)


def test_segment_clusters_are_compact_and_converged(spark, medium_dir):
    feature_cols = ["recency_days", "order_count", "sales_amount"]
    segments = queries.buyer_segments(spark, medium_dir).toArrow()
    profiles = run_reference_query("rfm_scores", medium_dir)
    assert row_multiset(segments.drop_columns("segment")) == row_multiset(
        profiles.select(["customer_id", *feature_cols])
    )

    buyers = segments.to_pandas().merge(profiles.to_pandas())
    features = np.log1p(buyers[feature_cols].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(group_col: str) -> float:
        return (
            ((features - features.groupby(buyers[group_col]).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(buyers.segment).mean()
    nearest_centroid = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (nearest_centroid == buyers.segment).mean() >= 0.95
    assert compute_inertia("segment") <= compute_inertia("m_score")


def test_repeat_purchase_scores_meet_auc_and_calibration_targets_without_leakage(
    spark, medium_dir
):
    scored = (
        queries.repeat_purchase_scores(spark, medium_dir)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )

    def compute_auc(scores: pd.Series) -> float:
        positives = scored.ordered_again.sum()
        negatives = (~scored.ordered_again).sum()
        return (
            scores.rank()[scored.ordered_again].sum() - positives * (positives + 1) / 2
        ) / (positives * negatives)

    assert scored.score.between(0, 1).all()
    assert compute_auc(scored.score) >= compute_auc(
        pd.to_datetime(scored.last_order_date)
    )
    assert scored.score.mean() == pytest.approx(scored.ordered_again.mean(), abs=0.15)

    train_df = cleansed_layer(spark, medium_dir)(SALES).where(
        col("sls_order_dt") < day_literal(HOLDOUT_START)
    )
    scored_without_holdout = (
        score_repeat_purchase(train_df, HOLDOUT_START)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    assert list(scored_without_holdout.score) == pytest.approx(list(scored.score))


def validate_and_count_recommendation_hits(spark, data_dir: str) -> tuple[int, int]:
    """Validate each recommendation list and return holdout hit counts for the model and the popularity baseline."""
    purchases = run_duckdb_sql(
        """SELECT DISTINCT sls_cust_id, sls_prd_key, sls_order_dt
        FROM {cleansed_sales} SEMI JOIN {dim_products} ON sls_prd_key = product_number
        WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL""",
        data_dir,
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    for customer, product, order_date in row_multiset(purchases):
        (train if order_date < HOLDOUT_START else holdout)[customer].add(product)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    for row in sorted(queries.product_recommendations(spark, data_dir).collect()):
        recommendations[row.customer_id].append(row)

    assert recommendations.keys() <= train.keys()
    model_hits = baseline_hits = 0
    for customer, purchased in train.items():
        rows, expected_size = recommendations[customer], min(
            10, len(buyer_counts) - len(purchased)
        )
        recommended = {row.product_number for row in rows}
        assert [row.list_position for row in rows] == list(range(1, expected_size + 1))
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        assert (
            len(recommended) == expected_size
            and recommended <= buyer_counts.keys()
            and not recommended & purchased
        )
        model_hits += len(recommended & holdout[customer])
        baseline_hits += len(
            set(
                islice((item for item in popular_products if item not in purchased), 10)
            )
            & holdout[customer]
        )
    return model_hits, baseline_hits


def test_recommendations_outperform_popularity_baseline(spark, samples):
    model_hits, baseline_hits = validate_and_count_recommendation_hits(
        spark, str(samples / "sf0.1")
    )
    assert model_hits > baseline_hits >= 500


def test_recommendation_lists_are_short_only_when_few_candidates_remain(
    spark, awkward_dir
):
    validate_and_count_recommendation_hits(spark, awkward_dir)


def test_recommendations_are_independent_of_page_size(spark, small_dir):
    sales_df = cleansed_layer(spark, small_dir)(SALES)
    products_df = dim_products(spark, small_dir)
    single_page, multi_page = parallel_map(
        spark,
        lambda page_size: row_multiset(
            recommend(sales_df, products_df, page=page_size)
        ),
        [1000, 4],
    )
    assert multi_page == single_page


def test_product_line_suggestions_outperform_majority_class_baseline(spark, medium_dir):
    products = queries.product_line_suggestions(spark, medium_dir).toPandas()
    labelled = products[products.product_line != "n/a"]
    assert sorted(products.product_key) == sorted(
        run_reference_query("dim_products", medium_dir)["product_key"].to_pylist()
    )
    assert set(products.suggested_line) <= set(labelled.product_line)
    baseline_accuracy = labelled.product_line.value_counts(normalize=True).max()
    assert (
        labelled.suggested_line == labelled.product_line
    ).mean() >= baseline_accuracy + 0.15


def test_product_line_suggestions_avoid_label_leakage(spark, tmp_path):
    products = [
        record(PRODUCTS, prd_key=f"AA-BB-{i}", prd_nm="usual", prd_line="R")
        for i in range(20)
    ]
    products.append(
        record(PRODUCTS, prd_key="AA-BB-odd", prd_nm="one of a kind", prd_line="T")
    )
    suggestions_df = suggest_product_lines(
        dim_products(spark, write_tables(tmp_path, {PRODUCTS: products}))
    )
    assert row_multiset(suggestions_df.select("suggested_line")) == row_multiset(
        [("Road",)] * 21
    )


def test_forecast_matches_least_squares_fit(spark, tmp_path):
    units = np.random.default_rng(1).integers(-2, 20, size=48)
    order_dates = [f"{2021 + month // 12}{month % 12 + 1:02}15" for month in range(48)]
    order_lines = [
        record(
            SALES, sls_prd_key="P", sls_order_dt=order_date, sls_quantity=str(quantity)
        )
        for order_date, quantity in zip(order_dates, units)
    ]
    data_dir = write_tables(
        tmp_path, {SALES: order_lines, PRODUCTS: [record(PRODUCTS, prd_key="AA-BB-P")]}
    )
    design_matrix = np.column_stack([np.arange(60), np.tile(np.eye(12), (5, 1))])
    expected = design_matrix[48:] @ np.linalg.lstsq(design_matrix[:48], units)[0]
    forecast = [
        row.forecast_units
        for row in sorted(queries.demand_forecast(spark, data_dir).collect())
    ]
    assert forecast == pytest.approx(expected.clip(min=0))


@pytest.mark.parametrize(
    "model",
    [
        queries.buyer_segments,
        queries.repeat_purchase_scores,
        queries.product_recommendations,
        queries.product_line_suggestions,
    ],
)
def test_models_handle_edge_case_single_row_and_empty_inputs(
    spark, model, awkward_dir, empty_dir, tmp_path
):
    order_line = record(
        SALES, sls_cust_id="1", sls_prd_key="P", sls_order_dt="20230101"
    )
    single_row_dir = write_tables(
        tmp_path,
        {
            SALES: [order_line],
            PRODUCTS: [record(PRODUCTS, prd_key="AA-BB-P", prd_line="R")],
        },
    )
    data_dirs = [awkward_dir, single_row_dir, empty_dir]
    edge_case_result, single_row_result, empty_result = parallel_map(
        spark, lambda data_dir: model(spark, data_dir).collect(), data_dirs
    )
    assert edge_case_result and all(row[-1] is not None for row in edge_case_result)
    assert len(single_row_result) == (
        0 if model is queries.product_recommendations else 1
    )
    assert empty_result == []
