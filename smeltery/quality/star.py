"""Referential integrity check between the gold fact table and its dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, zeroifnull

from smeltery.functions.numbers import total
from smeltery.gold.star import StarSchema
from smeltery.operators.frames import alias_columns, explode_rows, union_all


def star_keys(star: StarSchema) -> DataFrame:
    """Report whether each dimension's surrogate keys are unique and contiguous from 1, and how facts reference them.

    ``repeated_keys``, ``skipped_keys`` and ``dangling_facts`` are 0 in a valid star schema. They detect
    appends to the fact table made while a dimension's keys were being reassigned, which no constraint prevents.
    """

    def select_keys(df: DataFrame, is_fact: bool, *dimensions: str) -> DataFrame:
        key_rows = (
            {"dimension": name, "key": col(f"{name}_key"), "is_fact": is_fact}
            for name in dimensions
        )
        return df.select(explode_rows(*key_rows))

    key_dfs = [
        select_keys(star.dim_customers, False, "customer"),
        select_keys(star.dim_products, False, "product"),
        select_keys(star.fact_sales, True, "customer", "product"),
    ]
    key_counts = alias_columns(
        holders=count_if(~col("is_fact")), facts=count_if("is_fact")
    )
    key = col("key")
    dim_count = col("holders")
    fact_count = col("facts")
    metrics = alias_columns(
        dimension_rows=F.sum(dim_count),
        repeated_keys=count_if(dim_count > 1),
        skipped_keys=zeroifnull(F.max(when(dim_count > 0, key)))
        - count_if(dim_count > 0),
        unused_keys=count_if(fact_count == 0),
        keyless_facts=total(when(key.isNull(), fact_count)),
        dangling_facts=total(when(key.isNotNull() & (dim_count == 0), fact_count)),
    )
    return (
        union_all(key_dfs)
        .groupBy("dimension", "key")
        .agg(*key_counts)
        .groupBy("dimension")
        .agg(*metrics)
    )
