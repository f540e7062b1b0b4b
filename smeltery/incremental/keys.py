"""Keep surrogate keys stable across refreshes. A full load reassigns them, which invalidates stored extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from smeltery.functions.text import UNKNOWN
from smeltery.gold.star import Dimension
from smeltery.operators.frames import alias_columns, pin, union_all
from smeltery.operators.joins import ROWS_PER_TASK, has_hot_key
from smeltery.operators.ordering import (
    ascending,
    with_window_columns,
    range_partition_and_sort,
    with_sequential_key,
)
from smeltery.session import run_concurrently
from smeltery.sources.feeds import BIGINT, TEXT, build_schema
from smeltery.sources.warehouse import Release

KEY_REGISTRY = "control.customer_keys"


def refresh_preserving_keys(
    release: Release, dimension: Dimension, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Refresh a stored dimension. Returns the natural keys with added or removed rows, under their sales column name.

    A row is identified by its natural key and its row number within that key. Existing rows keep their surrogate keys
    even if their attributes change or they are deleted and later reappear. New keys continue from the maximum key.
    """
    key = dimension.key
    natural_key = dimension.natural_key
    stored = release.read(dimension.table).select(natural_key, key)
    source = dimension.rows(release.layer("silver"))
    release.create_if_missing(dimension.retired_table, stored.schema)
    retired = release.read(dimension.retired_table)
    known = stored.withColumn("_stored", lit(True)).union(
        retired.withColumn("_stored", lit(False))
    )

    rows, (max_key,) = run_concurrently(
        release.spark, lambda: pin(source), known.agg(F.max(key)).first
    )
    is_skewed = has_hot_key(
        rows.select(natural_key).union(known.select(natural_key)),
        natural_key,
        rows_per_task,
    )
    matched = pin(
        (_match_in_ranges if is_skewed else _match_by_key)(dimension, rows, known)
    )
    active = matched.filter(isnotnull("_nth")).select(key, *rows.columns, "_nth")
    new_rows = with_sequential_key(
        active.filter(isnull(key)).drop(key),
        ascending(*dimension.order, "_nth"),
        key,
        max_key or 0,
    )
    unmatched_keys = matched.filter(isnull("_nth")).select(natural_key, key)
    run_concurrently(
        release.spark,
        lambda: release.replace(
            dimension.table, active.filter(isnotnull(key)).union(new_rows).drop("_nth")
        ),
        lambda: release.replace(dimension.retired_table, unmatched_keys),
    )
    added_or_removed = matched.filter(
        isnotnull("_nth") != coalesce("_stored", lit(False))
    )
    return pin(
        added_or_removed.select(
            col(natural_key).alias(dimension.sales_column)
        ).distinct()
    )


def _match_by_key(dimension: Dimension, rows: DataFrame, known: DataFrame) -> DataFrame:
    """Match each natural key's ``_nth`` row to its nth ``known`` surrogate key. Unmatched keys have a null ``_nth``.

    Uses a single shuffle for both sides, which sends all rows of a natural key to one task.
    """
    key = dimension.key
    natural_key = dimension.natural_key
    is_row = col("_is_row")
    combined = (
        union_all([rows, known], fill_missing=True)
        .repartition(natural_key)
        .withColumn("_is_row", isnull("_stored"))
    )
    side_window = Window.partitionBy(natural_key, is_row).orderBy(
        *ascending(key, *dimension.order)
    )
    pair_window = Window.partitionBy(natural_key, "_nth").orderBy(is_row.desc())
    inherited_columns = {
        name: coalesce(name, lead(name).over(pair_window)) for name in (key, "_stored")
    }
    return (
        combined.withColumn("_nth", row_number().over(side_window))
        .withColumns(
            inherited_columns | {"_leads": lag(is_row).over(pair_window).isNull()}
        )
        .filter("_leads")
        .select(
            *rows.columns, when(is_row, col("_nth")).alias("_nth"), *inherited_columns
        )
    )


def _match_in_ranges(
    dimension: Dimension, rows: DataFrame, known: DataFrame
) -> DataFrame:
    """Match like ``_match_by_key``, using range partitioning to handle skewed natural keys. Costs three shuffles."""
    key = dimension.key
    natural_key = dimension.natural_key

    def with_row_identity(df: DataFrame, order: tuple[str, ...]) -> DataFrame:
        ranked = with_window_columns(
            range_partition_and_sort(df, ascending(natural_key, *order)),
            [natural_key],
            running={"_nth": lit(1)},
        )
        return ranked.withColumn("_identity", struct(natural_key, "_nth"))

    keys, current_rows = run_concurrently(
        rows.sparkSession,
        lambda: with_row_identity(known, (key,)).select("_identity", key, "_stored"),
        lambda: with_row_identity(rows, dimension.order),
    )
    return (
        current_rows.join(keys, "_identity", "full")
        .withColumn(natural_key, col("_identity")[natural_key])
        .drop("_identity")
    )


def _assign_next_keys(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Assign customer keys to ``rows`` in customer id order, continuing from the maximum key in ``existing``."""
    (max_key,) = existing.agg(F.max("customer_key")).first()
    return with_sequential_key(
        rows, ascending("customer_id"), "customer_key", after=max_key or 0
    )


def register_customer_keys(release: Release, customers: DataFrame) -> DataFrame:
    """Update the registry of durable customer keys from a silver customer table, and return it.

    Existing ids keep their keys, new ids get the next keys in sequence, and keys are never reused. ``status`` is
    ``added`` for new ids, ``kept`` for existing ids, and ``retired`` for ids no longer in the source.
    """
    release.create_if_missing(
        KEY_REGISTRY, build_schema(customer_id=BIGINT, customer_key=BIGINT, status=TEXT)
    )
    registry = release.read(KEY_REGISTRY).drop("status")
    ids = customers.select(col("cst_id").alias("customer_id"))
    added = _assign_next_keys(
        ids.join(registry, "customer_id", "left_anti"), registry
    ).withColumn("status", lit("added"))
    known = registry.join(
        ids.withColumn("status", lit("kept")), "customer_id", "left"
    ).fillna({"status": "retired"})
    return release.replace(KEY_REGISTRY, known.unionByName(added))


def with_inferred_customers(dim_customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Add an inferred member to the dimension for each customer found only in sales, so their fact rows get a key.

    Inferred members are flagged with ``dwh_inferred`` and carry their order line count and first order date.
    """
    lines = sales.select(
        *alias_columns(customer_id="sls_cust_id", _known=lit(False)), "sls_order_dt"
    )
    # Union and aggregate instead of joining: sorted ids compress so well that Spark would broadcast millions of them.
    ids = union_all(
        [lines, dim_customers.select("customer_id", lit(True).alias("_known"))],
        fill_missing=True,
    )
    aggregates = alias_columns(
        dwh_line_count=count("*"),
        dwh_first_order_date=F.min("sls_order_dt"),
        _known=F.max("_known"),
    )
    unmatched = (
        ids.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(*aggregates)
        .filter("NOT _known")
        .drop("_known")
    )
    defaults = dict.fromkeys(
        ("first_name", "last_name", "gender", "marital_status"), lit(UNKNOWN)
    )
    inferred = _assign_next_keys(unmatched, dim_customers).withColumns(
        defaults | {"dwh_inferred": lit(True)}
    )
    return dim_customers.withColumn("dwh_inferred", lit(False)).unionByName(
        inferred, allowMissingColumns=True
    )


def remap_product_keys(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each product number's minimum key and row count in both dimensions, and whether the key changed."""
    before = old.select("product_number", col("product_key").alias("old"))
    after = new.select("product_number", col("product_key").alias("new"))
    return (
        before.unionByName(after, allowMissingColumns=True)
        .dropna(subset="product_number")
        .groupBy("product_number")
        .agg(
            *alias_columns(
                old_key=F.min("old"),
                new_key=F.min("new"),
                old_rows=count("old"),
                new_rows=count("new"),
            )
        )
        .withColumn("moved", ~equal_null("old_key", "new_key"))
    )
