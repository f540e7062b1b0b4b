"""Customer change tracking: SCD Type 2 history and diffs between two refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    asc_nulls_first,
    col,
    equal_null,
    isnotnull,
    isnull,
    struct,
    when,
)

from smeltery.incremental.changes import DELETE, get_valid_changes
from smeltery.operators.frames import pin
from smeltery.operators.ordering import with_window_columns, range_partition_and_sort
from smeltery.sources.feeds import CUSTOMERS

ATTRIBUTES = [name for name in CUSTOMERS.columns if name != "cst_id"]
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"


def build_customer_history(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer history from a silver table and its subsequent changes.

    The silver row is the first version and has a null ``valid_from``. No-op changes don't create
    a version, which also removes duplicate deliveries. A single customer's changes
    may span many tasks.
    """
    state = struct(*ATTRIBUTES)
    change_events = get_valid_changes(CUSTOMERS, changes).select(
        "cst_id",
        "change_id",
        "changed_at",
        when(col("op") != DELETE, state).alias("state"),
    )
    events = change_events.unionByName(
        customers.select("cst_id", state.alias("state")), allowMissingColumns=True
    )
    ordered = range_partition_and_sort(
        events, [asc("cst_id"), asc_nulls_first("change_id")]
    )

    with_previous = with_window_columns(
        ordered, ["cst_id"], previous={"before": col("state")}
    )
    transitions = pin(
        with_previous.filter(~col("state").eqNullSafe(col("before"))).drop("before")
    )
    starts_version = isnotnull("state")
    versions = with_window_columns(
        transitions,
        ["cst_id"],
        running={"version_no": starts_version.cast("int")},
        following={"valid_to": col("changed_at")},
    )
    valid_from = col("changed_at").alias("valid_from")
    return versions.filter(starts_version).select(
        "cst_id", "version_no", "state.*", valid_from, "valid_to"
    )


def compare_customers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each customer in either silver table with its new values, ``change_type`` and ``changed_columns``."""
    old = before.select("cst_id", struct(*ATTRIBUTES).alias("old"))
    new = after.select("cst_id", struct(*ATTRIBUTES).alias("new"))
    change_type = (
        when(isnull("old"), INSERTED)
        .when(isnull("new"), DELETED)
        .when(col("old") == col("new"), UNCHANGED)
        .otherwise(UPDATED)
    )
    is_updated = col("change_type") == UPDATED
    changed_columns = (
        when(is_updated & ~equal_null(f"old.{name}", f"new.{name}"), name)
        for name in ATTRIBUTES
    )
    return (
        old.join(new, "cst_id", "full")
        .withColumn("change_type", change_type)
        .select(
            "cst_id",
            "new.*",
            "change_type",
            array_compact(array(*changed_columns)).alias("changed_columns"),
        )
    )
