"""Propagate silver changes to the stored fact table by monthly partition."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, last_day, lit

from smeltery.functions.dates import day_literal, month_start
from smeltery.gold.star import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    ORDER_MONTH,
    monthly_facts,
)
from smeltery.incremental.changes import apply_changes, collect_order_months
from smeltery.incremental.merge import find_rows, filter_by_keys
from smeltery.operators.frames import pin, union_all
from smeltery.operators.joins import broadcast_row_limit, fits_broadcast, lookup_join
from smeltery.plans.freshness import (
    get_pending_paths,
    mark_fresh,
    set_stale_months,
    get_stale_months,
)
from smeltery.silver.settings import Cleansing
from smeltery.silver.tables import silver_table
from smeltery.sources.feeds import SALES
from smeltery.sources.warehouse import FILE, Release

# Join keys between order lines and their fact rows, which have no customer or product natural key.
_ORDER_COLUMNS = {"sls_order_nm": "order_number", "sls_order_dt": "order_date"}


def in_months(date: Column, months: Collection[dt.date | None]) -> Column:
    """Build a predicate for dates in ``months``, each given by its first day. ``None`` matches null dates."""
    starts = [day_literal(month) for month in sorted(filter(None, months))]
    # The range predicate is redundant, but it is pushed down to the scan and enables file skipping.
    predicate = (
        date.between(starts[0], last_day(starts[-1])) & month_start(date).isin(starts)
        if starts
        else lit(False)
    )
    return predicate | date.isNull() if None in months else predicate & date.isNotNull()


def refresh_facts_incrementally(
    release: Release,
    affected_keys: Iterable[DataFrame] = (),
    changed: Collection[DataFrame] = (),
) -> list[dt.date | None]:
    """Sync the stored fact table with the silver sales and stored dimensions, and return the rebuilt months.

    A month is rebuilt if one of its lines changed or references ``affected_keys`` (single-column DataFrames using the
    sales column names). New lines in other months are appended, and all other files are untouched. In a large fact
    table, only the orders of affected keys are rejoined. The same applies to ``changed`` lines, if all are provided.
    A full reload of sales triggers a full rebuild of the fact table.
    """

    def build_facts(lines: DataFrame) -> DataFrame:
        return monthly_facts(
            lines, release.read(DIM_CUSTOMERS), release.read(DIM_PRODUCTS)
        )

    sales_table = silver_table(SALES)
    pending_paths = get_pending_paths(release, "gold", SALES)
    if pending_paths is None:
        release.replace(
            FACT_SALES,
            build_facts(release.read(sales_table)),
            partition_by=ORDER_MONTH,
            arranged=True,
        )
        months = set()
    else:
        processed = release.read(
            sales_table, set(release.tables[sales_table].paths) - set(pending_paths)
        )
        affected = [
            filter_by_keys(processed, keys.columns, keys.dropna())
            for keys in affected_keys
        ]
        full_months = get_stale_months(release)
        partial_months = set()
        to_append = release.read(sales_table, pending_paths)
        if not (affected or changed) or fits_broadcast(processed):
            full_months |= collect_order_months(affected)
        else:
            if changed:
                full_months, partial_months = set(), full_months
            orders = union_all(
                lines.select(*_ORDER_COLUMNS) for lines in (*affected, *changed)
            )
            orders = pin(
                orders.filter(~in_months(col("sls_order_dt"), full_months)).distinct()
            )
            partial_months |= _delete_orders(
                release, orders.withColumnsRenamed(_ORDER_COLUMNS)
            )
            if partial_months:
                to_append = to_append.union(
                    pin(filter_by_keys(processed, list(_ORDER_COLUMNS), orders))
                )
        if (months := full_months | partial_months) or pending_paths:
            in_full_months = in_months(col("sls_order_dt"), full_months)
            lines = (
                release.read(sales_table)
                .filter(in_full_months)
                .union(to_append.filter(~in_full_months))
            )
            release.replace_partitions(
                FACT_SALES, build_facts(lines), full_months, arranged=True
            )
    mark_fresh(release, "gold", [SALES])
    set_stale_months(release, [])
    return list(months)


def _delete_orders(release: Release, orders: DataFrame) -> set[dt.date | None]:
    """Delete the given orders' fact rows by rewriting their files, and return the affected months."""
    matched = find_rows(release, FACT_SALES, orders.columns, orders, hidden=True)
    files_by_month = defaultdict(list)
    for month, file in matched.select(ORDER_MONTH, FILE).distinct().collect():
        files_by_month[month].append(file)
    order_counts = dict(orders.groupBy(month_start("order_date")).count().collect())

    def exclude_orders(month: dt.date | None, facts: DataFrame) -> DataFrame:
        to_delete = orders.filter(in_months(col("order_date"), [month]))
        # Broadcast explicitly, as Spark estimates one month's orders at the size of the unfiltered DataFrame.
        if order_counts[month] <= broadcast_row_limit(orders):
            return lookup_join(facts, broadcast(to_delete), orders.columns, "left_anti")
        return filter_by_keys(facts, orders.columns, to_delete, "left_anti")

    release.rewrite_files(FACT_SALES, files_by_month, exclude_orders)
    return set(files_by_month)


def refresh_fact_months(
    release: Release, changes: DataFrame, cleansing: Cleansing = Cleansing()
) -> list[dt.date | None]:
    """Merge sales changes into silver and rebuild the monthly fact partitions with added or removed lines.

    Returns the rebuilt months. A partition with no remaining rows is cleared, and other partitions are untouched.
    """
    was_current = get_pending_paths(
        release, "gold", SALES
    ) == [] and not get_stale_months(release)
    diff = apply_changes(release, SALES, changes, cleansing)
    return refresh_facts_incrementally(release, changed=diff if was_current else ())
