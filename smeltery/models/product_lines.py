"""Suggest a product's line from its name, category and cost, with a naive Bayes model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    log,
    log2,
    lower,
    pmod,
    regexp_extract_all,
    struct,
    try_divide,
    when,
    xxhash64,
)

from smeltery.functions.text import UNKNOWN
from smeltery.operators.joins import lookup_join

_FOLDS = 5

# Pseudocount added to each feature, distributed across product lines according to their priors.
_SMOOTHING = 5.0


def suggest_product_lines(products: DataFrame) -> DataFrame:
    """Predict a ``suggested_line`` for each row of a materialised (stored or pinned) product dimension.

    Labelled rows are split into folds, grouped by product number where possible, and each fold is
    scored using counts from the others. This avoids label leakage, so agreement with the labels
    measures accuracy. Training only sums counts, so one pass fits all folds.
    """
    for fold_key in (xxhash64("product_number"), col("product_key")):
        fold = (
            when(col("product_line") != UNKNOWN, pmod(fold_key, _FOLDS))
            .otherwise(_FOLDS)
            .cast("int")
        )
        with_folds = products.withColumn("fold", fold)
        class_counts = (
            with_folds.filter(col("fold") < _FOLDS)
            .groupBy("fold", "product_line")
            .count()
            .collect()
        )
        if len({row.fold for row in class_counts}) > 1:
            break
    output_cols = ["product_key", "product_number", "product_line"]
    lines = sorted({row.product_line for row in class_counts})
    if not lines:
        return products.select(
            *output_cols, lit(None).cast("string").alias("suggested_line")
        )

    def get_prior(line: str) -> Column:
        """Return the product line's share of the labelled rows outside the current row's fold."""
        priors = []
        for held_out_fold in range(_FOLDS + 1):
            train_counts = [row for row in class_counts if row.fold != held_out_fold]
            line_count = sum(
                row["count"] for row in train_counts if row.product_line == line
            )
            priors.append(
                line_count / max(sum(row["count"] for row in train_counts), 1)
            )
        return lit(priors)[col("fold")]

    def count_out_of_fold(condition: Column) -> Column:
        return F.sum(count_if(condition)).over(Window.partitionBy("clue")) - count_if(
            condition
        )

    def get_log_ratio(line: str) -> Column:
        line_count = count_out_of_fold(col("product_line") == line)
        total = count_out_of_fold(col("fold") < _FOLDS)
        return log(
            try_divide(
                line_count + _SMOOTHING * get_prior(line),
                (total + _SMOOTHING) * get_prior(line),
            )
        )

    features = with_folds.select(
        *output_cols, "fold", explode(_product_features()).alias("clue")
    )
    weights = features.groupBy("clue", "fold").agg(
        array(*map(get_log_ratio, lines)).alias("evidence")
    )
    line_scores = (
        struct(
            (log(get_prior(line)) + F.sum(col("evidence")[index])).alias("score"),
            lit(line).alias("line"),
        )
        for index, line in enumerate(lines)
    )
    best = array_max(array(*line_scores)).alias("best")
    scored = (
        lookup_join(features, weights, ["clue", "fold"])
        .groupBy(*output_cols, "fold")
        .agg(best)
    )
    return scored.select(
        *output_cols,
        when(isnotnull("best.score"), col("best.line")).alias("suggested_line"),
    )


def _product_features() -> Column:
    """Build a feature array of the name's distinct words, a combined category token and a log2 cost bucket."""
    words = regexp_extract_all(
        lower(concat_ws("", "product_name")), lit(r"[\p{L}\p{N}]+"), 0
    )
    category = concat_ws(":", lit("category:"), "category", "sub_category")
    cost_bucket = concat(
        lit("cost:"), floor(log2(greatest("cost", lit(1)))).cast("string")
    )
    return array_union(words, array(category, cost_bucket))
