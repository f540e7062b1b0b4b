"""Entry points that train and apply the models directly on a directory of source tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from smeltery.functions.dates import day_literal
from smeltery.gold.star import get_current_versions, dim_products
from smeltery.models.buyers import score_repeat_purchase, segment_buyers
from smeltery.models.demand import forecast_demand
from smeltery.models.product_lines import suggest_product_lines
from smeltery.models.recommendations import recommend
from smeltery.silver.rules import REPORTING_TIME, cleansed_layer
from smeltery.sources.feeds import PRODUCTS, SALES, Layer

# Orders on or after this date are held out of training, so that predictions can be evaluated against them.
HOLDOUT_START = dt.date(2024, 7, 1)


def _current_products(silver: Layer) -> DataFrame:
    return get_current_versions(silver(PRODUCTS)).select(
        col("prd_key").alias("product_number")
    )


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and spend."""
    return segment_buyers(cleansed_layer(spark, data_dir)(SALES), REPORTING_TIME.date())


def repeat_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's probability of ordering again within six months, and the outcome in the holdout period."""
    return score_repeat_purchase(cleansed_layer(spark, data_dir)(SALES), HOLDOUT_START)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten current products per buyer, based on orders before the holdout period."""
    silver = cleansed_layer(spark, data_dir)
    training = silver(SALES).filter(col("sls_order_dt") < day_literal(HOLDOUT_START))
    return recommend(training, _current_products(silver))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's monthly units for every current product."""
    silver = cleansed_layer(spark, data_dir)
    return forecast_demand(
        silver(SALES), _current_products(silver), REPORTING_TIME.year
    )


def product_line_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a product line for every current product, to impute missing or unknown codes in the feed."""
    return suggest_product_lines(dim_products(cleansed_layer(spark, data_dir)))
