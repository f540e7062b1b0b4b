"""Registries of named checks, reports and models that run against a single warehouse snapshot."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame

from smeltery.gold.costing import compute_sales_margins
from smeltery.gold.star import FACT_SALES, StarSchema, build_star
from smeltery.identity import matching
from smeltery.models.buyers import score_repeat_purchase, segment_buyers
from smeltery.models.demand import forecast_demand
from smeltery.models.product_lines import suggest_product_lines
from smeltery.models.recommendations import recommend
from smeltery.plans import audits
from smeltery.plans.gold import stored_star
from smeltery.quality import cleansed, raw
from smeltery.quality.star import star_keys
from smeltery.reports import buyers, daily, products, sketches, star
from smeltery.sources.feeds import PRODUCTS, SALES
from smeltery.sources.warehouse import Snapshot, Warehouse


class AnalysisInputs:
    """Lazily loaded inputs for an analysis. Only the tables it accesses need to exist."""

    def __init__(self, snapshot: Snapshot, today: dt.date | None = None):
        self.snapshot = snapshot
        self.today = today or dt.datetime.now(dt.UTC).date()
        self.bronze = snapshot.layer("bronze")
        self.silver = snapshot.layer("silver")

    @property
    def sales(self) -> DataFrame:
        return self.silver(SALES)

    @property
    def star(self) -> StarSchema:
        """The materialized star schema, or one computed from silver if gold uses views or isn't built yet."""
        return (
            stored_star(self.snapshot)
            if FACT_SALES in self.snapshot.tables
            else build_star(self.silver)
        )


CHECKS: dict[str, Callable[[AnalysisInputs], DataFrame]] = {
    "bronze_audit": lambda inputs: audits.bronze_audit(inputs.snapshot),
    "source_audit": lambda inputs: audits.source_audit(inputs.snapshot),
    "delivery_audit": lambda inputs: audits.delivery_audit(inputs.snapshot),
    "column_profile": lambda inputs: raw.column_profile(inputs.bronze),
    "duplicate_keys": lambda inputs: raw.duplicate_keys(inputs.bronze),
    "code_mappings": lambda inputs: raw.code_mappings(inputs.bronze),
    "amount_repairs": lambda inputs: raw.amount_repairs(inputs.bronze(SALES)),
    "silver_audit": lambda inputs: audits.silver_audit(inputs.snapshot),
    "silver_rules": lambda inputs: cleansed.silver_rules(inputs.silver),
    "orphan_keys": lambda inputs: cleansed.orphan_keys(inputs.silver),
    "customer_sources": lambda inputs: cleansed.customer_sources(inputs.silver),
    "join_fanout": lambda inputs: cleansed.join_fanout(inputs.silver),
    "layer_totals": lambda inputs: cleansed.layer_totals(
        inputs.bronze(SALES), inputs.sales, inputs.star.fact_sales
    ),
    "price_outliers": lambda inputs: cleansed.price_outliers(inputs.sales),
    "heavy_keys": lambda inputs: sketches.heavy_keys(inputs.sales),
    "gold_audit": lambda inputs: audits.gold_audit(inputs.snapshot),
    "star_keys": lambda inputs: star_keys(inputs.star),
}

REPORTS: dict[str, Callable[[AnalysisInputs], DataFrame]] = {
    "sales_wide": lambda inputs: inputs.star.joined(),
    "customers": lambda inputs: star.customer_report(inputs.star, inputs.today),
    "products": lambda inputs: star.product_report(inputs.star),
    "sales_monthly": lambda inputs: star.monthly_sales_report(inputs.star),
    "category_rollup": lambda inputs: star.category_rollup(inputs.star.joined()),
    "customer_cube": lambda inputs: star.customer_cube(inputs.star.joined()),
    "top_products": lambda inputs: star.top_products(inputs.star.joined()),
    "shipping_times": lambda inputs: star.shipping_times(inputs.star.joined()),
    "historic_margins": lambda inputs: compute_sales_margins(
        inputs.sales, inputs.silver(PRODUCTS)
    ),
    "daily_backlog": lambda inputs: daily.daily_backlog(inputs.sales),
    "rolling_activity": lambda inputs: daily.rolling_activity(inputs.sales),
    "cohort_retention": lambda inputs: buyers.cohort_retention(inputs.sales),
    "customer_rfm": lambda inputs: buyers.rfm_scores(inputs.sales, inputs.today),
    "product_abc": lambda inputs: products.abc_classes(inputs.sales),
    "product_pairs": lambda inputs: products.product_pairs(inputs.sales),
    "product_bundles": lambda inputs: products.product_bundles(inputs.sales),
    "buyer_counts": lambda inputs: sketches.buyers_per_period(
        sketches.monthly_buyer_sketches(inputs.sales)
    ),
    "order_values": lambda inputs: sketches.order_value_quantiles(inputs.sales),
    "duplicate_customers": lambda inputs: matching.find_duplicate_candidates(
        inputs.star.dim_customers
    ),
    "identity_clusters": lambda inputs: matching.build_identity_clusters(
        inputs.star.dim_customers
    ),
    "golden_records": lambda inputs: matching.build_golden_records(
        inputs.star.dim_customers
    ),
    "customer_segments": lambda inputs: segment_buyers(inputs.sales, inputs.today),
    "repeat_purchase": lambda inputs: score_repeat_purchase(inputs.sales, inputs.today),
    "recommendations": lambda inputs: recommend(inputs.sales, inputs.star.dim_products),
    "demand_forecast": lambda inputs: forecast_demand(
        inputs.sales, inputs.star.dim_products, inputs.today.year
    ),
    "product_lines": lambda inputs: suggest_product_lines(inputs.star.dim_products),
}


def run_check(warehouse: Warehouse, name: str) -> DataFrame:
    """Run one of the ``CHECKS`` and return its results."""
    return CHECKS[name](AnalysisInputs(warehouse.snapshot()))


def publish_report(
    warehouse: Warehouse, name: str, today: dt.date | None = None
) -> DataFrame:
    """Compute one of the ``REPORTS``, publish it as ``gold.report_<name>``, and return the stored table."""
    with warehouse.release() as release:
        return release.replace(
            f"gold.report_{name}", REPORTS[name](AnalysisInputs(release, today))
        )
