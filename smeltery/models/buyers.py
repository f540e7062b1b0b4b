"""Buyer segmentation and repeat-purchase models, trained on the silver order lines."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bool_or,
    count_if,
    datediff,
    greatest,
    isnotnull,
    lit,
    log1p,
    stddev_pop,
    struct,
    transform,
    when,
)

from smeltery.functions.dates import day_literal
from smeltery.operators.frames import alias_columns, pin
from smeltery.reports.buyers import buyer_profiles, dated_purchases

log = logging.getLogger(__name__)


def segment_buyers(
    sales: DataFrame, today: dt.date, num_segments: int = 5
) -> DataFrame:
    """Add a ``segment`` to ``buyer_profiles`` using k-means on log-transformed, standardised RFM features."""
    buyers = pin(buyer_profiles(sales, today))
    log_cols = [
        log1p(greatest(name, lit(0)))
        for name in ("recency_days", "order_count", "sales_amount")
    ]
    count, *stats = buyers.agg(
        F.count("*"), *(struct(avg(col), stddev_pop(col)) for col in log_cols)
    ).first()
    if count == 0:
        return buyers.withColumn("segment", lit(0))
    z_scores = (
        (col - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for col, (mean, stddev) in zip(log_cols, stats)
    )
    features = buyers.withColumn("features", array_to_vector(array(*z_scores)))
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(
        k=num_segments,
        predictionCol="segment",
        solver="row",
        maxIter=50,
        tol=0.005,
        seed=1,
    ).fit(features)
    return model.transform(features).drop("features")


def score_repeat_purchase(
    sales: DataFrame, cutoff: dt.date, months: int = 6
) -> DataFrame:
    """Return each existing buyer's probability of ordering within ``months`` of ``cutoff``, and the actual outcome.

    A logistic regression is trained on a snapshot from ``months`` earlier. Its label window ends at
    the cutoff, so later orders can't leak into the scores. If the labels have fewer than two classes,
    no model is fitted and every buyer gets the Laplace-smoothed base rate.
    """
    as_of = day_literal(cutoff)
    order_dates = (
        dated_purchases(sales)
        .select(F.col("sls_cust_id").alias("customer_id"), "sls_order_dt")
        .distinct()
    )
    snapshots = alias_columns(
        earlier=_features_and_label_as_of(add_months(as_of, -months), as_of),
        now=_features_and_label_as_of(as_of, add_months(as_of, months)),
    )
    buyers = pin(
        order_dates.groupBy("customer_id")
        .agg(*snapshots)
        .filter(isnotnull("now.last_order_date"))
    )

    def build_examples(snapshot: str) -> DataFrame:
        existing_buyers = buyers.select("customer_id", f"{snapshot}.*").dropna(
            subset="last_order_date"
        )
        return existing_buyers.withColumn(
            "features", array_to_vector(transform("habits", log1p))
        )

    training = build_examples("earlier").withColumn(
        "label", F.col("ordered_again").cast("double")
    )
    num_examples, num_positives = training.agg(
        F.count("*"), count_if("ordered_again")
    ).first()
    if 0 < num_positives < num_examples:
        model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-5).fit(training)
        scored = model.transform(build_examples("now")).withColumn(
            "score", vector_to_array(F.col("probability"))[1]
        )
    else:
        log.warning(
            "%d of %d earlier buyers ordered again, so no model can be fitted",
            num_positives,
            num_examples,
        )
        scored = build_examples("now").withColumn(
            "score", lit((num_positives + 1) / (num_examples + 2))
        )
    return scored.select("customer_id", "last_order_date", "ordered_again", "score")


def _features_and_label_as_of(as_of: Column, label_end: Column) -> Column:
    """Aggregate a buyer's features from orders before ``as_of``, and whether they ordered in ``[as_of, label_end)``."""
    order_date = F.col("sls_order_dt")
    prior_order_date = when(order_date < as_of, order_date)
    age = datediff(as_of, prior_order_date)
    features = array(
        F.min(age), F.max(age), F.count(age), count_if(age <= 182), count_if(age <= 365)
    )
    label = bool_or((order_date >= as_of) & (order_date < label_end))
    return struct(
        *alias_columns(
            last_order_date=F.max(prior_order_date),
            habits=features,
            ordered_again=label,
        )
    )
