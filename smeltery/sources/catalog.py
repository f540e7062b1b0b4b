"""Register a warehouse in Spark's catalog, so that SQL can query ``silver.crm_cust_info`` or ``gold.fact_sales``.

A catalog can only change one object at a time, so a release first *stages* a layer's tables and views under internal
names, which also validates the views. The public views select from a single switch view, the union of the staged
objects, and only that view is replaced once the release is published. SQL readers therefore see each refresh
atomically. The optimizer prunes the unused union branches, and predicate pushdown and column pruning work as usual.
"""

from __future__ import annotations

import re
import uuid
from typing import TYPE_CHECKING, NamedTuple

from pyspark.sql import SparkSession

if TYPE_CHECKING:
    from smeltery.sources.warehouse import Snapshot, StoredTable

LAYERS = ("bronze", "silver", "gold")

# Flags the tombstones among a table's recent rows. A tombstone marks the stored rows for its key as deleted.
REMOVED = "_removed"


class StagedLayer(NamedTuple):
    """A layer staged under internal names, with the SQL for its switch view and for each public view."""

    layer: str
    version: int
    members: dict[str, StoredTable | str]
    switch: str
    public: dict[str, str]


class Catalog:
    """Manages the catalog entries of one warehouse. Internal objects are kept in the ``<prefix>dwh`` schema."""

    def __init__(self, spark: SparkSession, root: str, prefix: str):
        self.spark, self.prefix = spark, prefix
        self._internal = f"{prefix}dwh"
        self._shown: dict[str, StagedLayer] = {}
        for schema in (*LAYERS, "dwh"):
            # Dropping a schema deletes its folder, so keep that folder separate from the data.
            sql_args = {"folder": f"{root}/_schemas/{schema}"}
            spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {prefix}{schema} LOCATION :folder",
                sql_args,
            )

    def name_of(self, name: str) -> str:
        """Return the prefixed catalog name for ``<layer>.<table or view>``."""
        return f"{self.prefix}{name}"

    def show(self, snapshot: Snapshot) -> None:
        """Sync the catalog with a published snapshot. This also completes an interrupted switch."""
        for layer in LAYERS:
            if staged := self.stage(snapshot, layer):
                self.switch(staged)

    def stage(self, snapshot: Snapshot, layer: str) -> StagedLayer | None:
        """Register a layer under internal names without affecting readers. Return None if it is already up to date."""
        all_objects = snapshot.tables | snapshot.views
        members = {
            name: member
            for name, member in all_objects.items()
            if name.startswith(f"{layer}.")
        }
        if layer in self._shown and members == self._shown[layer].members:
            return None
        schemas, sources = {}, {}
        for name, member in members.items():
            staging_name = (
                f"{self._internal}.{layer}_{snapshot.version}_{uuid.uuid4().hex[:12]}"
            )
            if isinstance(member, str):
                self.spark.sql(
                    f"CREATE VIEW {staging_name}_view AS {self._resolved(member, sources)}"
                )
                schemas[name], sources[name] = (
                    self.spark.table(f"{staging_name}_view").schema,
                    f"{staging_name}_view",
                )
            else:
                schemas[name], sources[name] = (
                    member.columns(),
                    f"({self._declare(snapshot, name, staging_name)})",
                )

        null_structs = {
            name: f"CAST(NULL AS {schema.simpleString()})"
            for name, schema in schemas.items()
        }
        branches, public_queries = [], {}
        for name, schema in schemas.items():
            struct_exprs = null_structs | {
                name: f"struct({', '.join(schema.fieldNames())})"
            }
            select_list = ", ".join(
                f"{expr} AS {_flatten_table_name(table)}"
                for table, expr in struct_exprs.items()
            )
            branches.append(
                f"SELECT '{name}' AS dwh_table, {select_list} FROM {sources[name]}"
            )
            columns = ", ".join(
                f"{_flatten_table_name(name)}.{column}"
                for column in schema.fieldNames()
            )
            public_queries[name] = (
                f"SELECT {columns} FROM {self._internal}.{layer} WHERE dwh_table = '{name}'"
            )
        return StagedLayer(
            layer,
            snapshot.version,
            members,
            " UNION ALL ".join(branches),
            public_queries,
        )

    def switch(self, staged: StagedLayer) -> None:
        """Point the public views at a staged layer. Only catalog entries change, never files."""
        switch_view = f"{self._internal}.{staged.layer}"
        if self.spark.catalog.tableExists(switch_view):
            for (column,) in self.spark.sql(f"SHOW COLUMNS IN {switch_view}").collect()[
                1:
            ]:
                if (name := column.replace("_", ".", 1)) not in staged.public:
                    self.spark.sql(f"DROP VIEW IF EXISTS {self.name_of(name)}")
        if staged.members:
            self._define_view(switch_view, staged.switch)
        else:
            self.spark.sql(f"DROP VIEW IF EXISTS {switch_view}")
        previous = self._shown.pop(staged.layer, None)
        for name, query in staged.public.items():
            if previous is None or query != previous.public.get(name):
                self._define_view(self.name_of(name), query)
        self._shown[staged.layer] = staged
        self._retire(staged)

    def _resolved(self, query: str, staged_sources: dict[str, str]) -> str:
        """Resolve the table references in a view's query to staged sources, falling back to the public names."""

        def resolve_reference(match: re.Match) -> str:
            name = f"{match[1]}.{match[2]}"
            return staged_sources.get(name, self.name_of(name))

        return re.sub(r"\{(\w+)\}\.(\w+)", resolve_reference, query)

    def _declare(self, snapshot: Snapshot, name: str, staging_name: str) -> str:
        """Create external tables over a table's files and return the query that selects its rows."""
        table = snapshot.tables[name]
        folder = snapshot.folder_of(name)
        schema, patterns = table.columns(), snapshot.locations(name)
        relative_paths = [
            location.removeprefix(f"{folder}/")
            for location in patterns
            if location.startswith(f"{folder}/")
        ]
        if len(relative_paths) > 1:
            external_paths = [
                location
                for location in patterns
                if not location.startswith(f"{folder}/")
            ]
            patterns = [*external_paths, f"{folder}/{{{','.join(relative_paths)}}}"]

        null_columns = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
        columns = ", ".join(schema.fieldNames())
        queries = [f"SELECT {null_columns} WHERE false"]
        anti_join = ""
        if table.recent:
            recent_schema = table.columns().add(REMOVED, "boolean")
            self.spark.catalog.createTable(
                f"{staging_name}_recent",
                f"{folder}/{table.recent}",
                "parquet",
                recent_schema,
            )
            queries.append(
                f"SELECT {columns} FROM {staging_name}_recent WHERE NOT {REMOVED}"
            )
            anti_join = f"LEFT ANTI JOIN (SELECT * FROM {staging_name}_recent WHERE {REMOVED}) USING ({table.recent_key})"
        options = {"basePath": folder} if table.partition_by else {}
        for index, pattern in enumerate(patterns):
            self.spark.catalog.createTable(
                f"{staging_name}_{index}", pattern, "parquet", schema, **options
            )
            queries.append(f"SELECT {columns} FROM {staging_name}_{index} {anti_join}")
        return " UNION ALL ".join(queries)

    def _retire(self, staged: StagedLayer) -> None:
        """Drop staged objects older than the previous release, which is kept so that running queries can finish."""
        tables = self.spark.sql(
            f"SHOW TABLES IN {self._internal} LIKE '{staged.layer}_*'"
        ).collect()
        matches = (
            re.fullmatch(rf"{staged.layer}_(\d+)_\w+", row.tableName)
            for row in tables
            if not row.isTemporary
        )
        versions = {match[0]: int(match[1]) for match in matches if match}
        previous_version = max(
            (version for version in versions.values() if version < staged.version),
            default=0,
        )
        for name, version in versions.items():
            if version < previous_version:
                object_type = "VIEW" if name.endswith("_view") else "TABLE"
                self.spark.sql(f"DROP {object_type} IF EXISTS {self._internal}.{name}")

    def _define_view(self, name: str, query: str) -> None:
        # Unlike CREATE OR REPLACE, ALTER VIEW never leaves the view temporarily missing.
        self.spark.sql(
            f"{'ALTER' if self.spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
        )


def _flatten_table_name(name: str) -> str:
    return name.replace(".", "_")
