"""The star schema as SQL views, which always reflect the currently published silver refresh.

Assigning surrogate keys requires a global sort and skew handling, which is too expensive to repeat on every query.
While the views exist, each release that changes a dimension's silver tables therefore also materializes the keyed
dimension in silver, and both are published atomically. The fact table, nearly all of the data, is never materialized.
"""

from __future__ import annotations

from smeltery.gold.star import (
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_SALES,
    Dimension,
    build_select_list,
)
from smeltery.session import parallel_map
from smeltery.silver.tables import silver_table
from smeltery.sources.feeds import SALES
from smeltery.sources.warehouse import Release


def numbered_table(dimension: Dimension) -> str:
    return f"silver.numbered_{dimension.name}"


def define_star_views(release: Release) -> None:
    joins = []
    # Join products first, so the long product number isn't carried through the customer join's shuffle.
    for dimension in reversed(DIMENSIONS):
        release.define_view(
            dimension.table, f"SELECT * FROM {{silver}}.numbered_{dimension.name}"
        )
        joins.append(
            f"LEFT JOIN {{gold}}.dim_{dimension.name} ON {dimension.sales_column} = {dimension.natural_key}"
        )
    columns = ", ".join(build_select_list(FACT_COLUMNS))
    release.define_view(
        FACT_SALES, f"SELECT {columns} FROM {{silver}}.{SALES.name} {' '.join(joins)}"
    )


def assign_dimension_keys(release: Release) -> None:
    """Materialize, with surrogate keys, each dimension whose silver tables have changed."""

    def materialize_if_stale(dimension: Dimension) -> None:
        table = numbered_table(dimension)
        note_key = f"{numbered_table(dimension)} built from"
        source_digests = [
            release.stored(silver_table(feed)).digest() for feed in dimension.feeds
        ]
        if table not in release.tables or release.notes.get(note_key) != source_digests:
            release.replace(table, dimension.numbered(release.layer("silver")))
            release.notes[note_key] = source_digests

    parallel_map(release.spark, materialize_if_stale, DIMENSIONS)


def keep_views_current(release: Release) -> None:
    """Refresh the views' backing tables, or drop them if unused. Runs last in every release that changes silver."""
    if FACT_SALES in release.views:
        assign_dimension_keys(release)
    else:
        release.drop(*map(numbered_table, DIMENSIONS))
