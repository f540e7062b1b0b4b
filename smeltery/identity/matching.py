"""Match customer ids that belong to the same person. Every function takes a stored or pinned customer dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    max_by,
    nvl,
    struct,
    trim,
    when,
)

from smeltery.functions.text import UNKNOWN, null_if_unknown
from smeltery.operators.components import connected_components
from smeltery.operators.frames import alias_columns, pin
from smeltery.operators.joins import lookup_join
from smeltery.operators.similarity import find_similar_pairs


def _has_name_and_birth_date() -> Column:
    return (
        isnotnull("birth_date")
        & (col("first_name") != UNKNOWN)
        & (col("last_name") != UNKNOWN)
    )


def find_duplicate_candidates(customers: DataFrame) -> DataFrame:
    """Return pairs of ids with the same birth date and lowercased full names within an edit distance of two."""
    name = lower(concat_ws(" ", "first_name", "last_name")).alias("name")
    people = pin(
        customers.filter(_has_name_and_birth_date())
        .select("birth_date", name, "customer_id")
        .distinct()
    )
    pairs = find_similar_pairs(
        people.drop("customer_id").distinct(), "birth_date", "name"
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            people.toDF("birth_date", f"text_{side}", side),
            ["birth_date", f"text_{side}"],
        )
    ids = alias_columns(customer_id_a=least("a", "b"), customer_id_b=greatest("a", "b"))
    return (
        pairs.filter(col("a") != col("b"))
        .groupBy(*ids)
        .agg(F.min("distance").alias("distance"))
    )


def with_cluster_id(customers: DataFrame) -> DataFrame:
    """Add ``cluster_id``: the smallest id transitively matched on customer number, or on name and birth date.

    Ids that share a match key each get an edge to the smallest of them, rather than pairwise edges.
    """
    number_key = when(trim("customer_number") != "", array("customer_number"))
    person_key = array(
        lower("first_name"), lower("last_name"), col("birth_date").cast("string")
    )
    match_keys = customers.select(
        "customer_id",
        explode(array(number_key, when(_has_name_and_birth_date(), person_key))).alias(
            "trait"
        ),
    )
    id_bounds = alias_columns(
        first_holder=F.min("customer_id"), last_holder=F.max("customer_id")
    )
    shared_keys = (
        match_keys.dropna()
        .groupBy("trait")
        .agg(*id_bounds)
        .filter("first_holder < last_holder")
    )
    edges = lookup_join(match_keys.dropna(), shared_keys, ["trait"], "inner").select(
        "customer_id", "first_holder"
    )
    clusters = connected_components(edges).toDF("customer_id", "cluster_id")
    return customers.join(clusters, "customer_id", "left").withColumn(
        "cluster_id", nvl("cluster_id", "customer_id")
    )


def build_identity_clusters(customers: DataFrame) -> DataFrame:
    """Return each customer id with its cluster id and cluster size."""
    members = with_cluster_id(customers).select("customer_id", "cluster_id").distinct()
    return lookup_join(
        members,
        members.groupBy("cluster_id").agg(count("*").alias("cluster_size")),
        ["cluster_id"],
    )


def build_golden_records(customers: DataFrame) -> DataFrame:
    """Return one record per cluster with each attribute's latest known value. A null create date ranks as latest."""
    recency = struct(isnull("create_date"), "create_date", "customer_key")

    def latest_non_null(value: Column) -> Column:
        return max_by(value, when(value.isNotNull(), recency))

    def latest_or_unknown(name: str) -> Column:
        return coalesce(
            latest_non_null(null_if_unknown(col(name))), lit(UNKNOWN)
        ).alias(name)

    return (
        with_cluster_id(customers)
        .groupBy("cluster_id")
        .agg(
            *alias_columns(
                cluster_size=count_distinct("customer_id"),
                first_create_date=F.min("create_date"),
            ),
            *map(
                latest_or_unknown,
                ("first_name", "last_name", "gender", "marital_status"),
            ),
            latest_non_null(col("birth_date")).alias("birth_date"),
            latest_or_unknown("country"),
        )
    )
