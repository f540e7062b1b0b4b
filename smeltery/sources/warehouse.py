"""Warehouse storage: Parquet tables with atomic multi-table commits.

Every write goes to a new directory, ``<root>/<layer>/<table>/load=<id>``, that is not yet visible to readers.
Publishing adds one small manifest file that lists the paths of every table. Readers use the
latest manifest, so they never see a partial refresh, and a failed job needs no rollback.
Data files are immutable and never deleted.
"""

from __future__ import annotations

import hashlib
import logging
import threading
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, isnull, lit, substring_index, when
from pyspark.sql.types import StructType

from smeltery.operators.frames import empty_df
from smeltery.session import (
    enable_concurrent_writers,
    parallel_map,
    new_scratch_path,
    scratch_scope,
)
from smeltery.sources.catalog import LAYERS, REMOVED, Catalog
from smeltery.sources.feeds import Layer
from smeltery.sources.folders import Folder

log = logging.getLogger(__name__)

# Hidden column holding each row's data file path, in the format that ``superseding`` expects.
FILE = "_file"

# Merges are copy-on-write, so this bounds the number of rows rewritten for a single changed row.
ROWS_PER_FILE = 2**20

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_publish_lock = threading.Lock()


class ConflictError(RuntimeError):
    """A concurrent job published the same table first. A retry starts from that job's result."""


class MissingTableError(LookupError):
    """A required table has not been published by any upstream job."""


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and its file or directory paths, either relative to the table directory or full URIs.

    Columns prefixed with an underscore are hidden: they hold lineage metadata and are read only by jobs.
    """

    schema: dict[str, Any]
    paths: list[str] = field(default_factory=list)
    partition_by: str | None = None
    # Distinguishes this table from a previously dropped table with the same name.
    identity: str = field(default_factory=lambda: uuid.uuid4().hex)
    # Small merge-on-read delta directory: newer rows, plus a ``REMOVED`` tombstone per superseded ``recent_key`` value.
    recent: str | None = None
    recent_key: str | None = None

    def columns(self, hidden: bool = False) -> StructType:
        return StructType(
            [
                col
                for col in StructType.fromJson(self.schema)
                if hidden or not col.name.startswith("_")
            ]
        )

    def digest(self, num_paths: int | None = None) -> str:
        """Return a fingerprint of the table's contents, optionally limited to its first ``num_paths`` paths."""
        return hashlib.sha256(
            repr((self.identity, self.paths[:num_paths], self.recent)).encode()
        ).hexdigest()[:32]


@dataclass
class Snapshot:
    """The warehouse state at one manifest version. Tables and views are named ``<layer>.<name>``.

    ``notes`` holds job state that must be committed atomically with the tables, such as a stream's last batch.
    """

    warehouse: Warehouse
    version: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    views: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def folder_of(self, name: str) -> str:
        return f"{self.warehouse.root.uri}/{name.replace('.', '/')}"

    def stored(self, name: str) -> StoredTable:
        if name not in self.tables:
            raise MissingTableError(
                f"{name} is no stored table of {self.warehouse.root.uri}"
            )
        return self.tables[name]

    def locations(self, name: str, paths: Iterable[str] | None = None) -> list[str]:
        paths = self.stored(name).paths if paths is None else paths
        return [
            f"{self.folder_of(name)}/{path}" if path.startswith("load=") else path
            for path in paths
        ]

    def read(
        self, name: str, paths: Iterable[str] | None = None, hidden: bool = False
    ) -> DataFrame:
        """Read a table, or only the given ``paths``. Set ``hidden`` to include hidden columns and ``FILE``."""
        table = self.stored(name)
        locations = self.locations(name, paths)
        schema = table.columns(hidden)
        columns = [*schema.fieldNames(), *([FILE] if hidden else [])]
        if not locations:
            return empty_df(self.spark, schema.add(FILE, "string")).select(*columns)
        reader = self.spark.read.schema(schema)
        if table.partition_by:
            reader = reader.option("basePath", self.folder_of(name))
        df = reader.parquet(*locations)
        if hidden:
            df = df.withColumn(FILE, _relative_file_path("_metadata.file_path"))
        if table.recent and paths is None:
            delta_df = self.recent(name)
            df = df.join(
                delta_df.filter(REMOVED).select(table.recent_key),
                table.recent_key,
                "left_anti",
            )
            df = df.unionByName(
                delta_df.filter(~F.col(REMOVED)), allowMissingColumns=True
            )
        return df.select(*columns)

    def recent(self, name: str) -> DataFrame:
        """Read a table's delta rows, including the ``REMOVED`` tombstones."""
        table = self.stored(name)
        schema = table.columns().add(REMOVED, "boolean")
        if table.recent is None:
            return empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *self.locations(name, [table.recent])
        )

    def files(self, name: str) -> DataFrame:
        """List a table's data files as ``FILE`` and ``size_bytes``. ``FILE`` is null for adopted external files."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        managed_path = when(
            F.col("path").contains("/load="), _relative_file_path("path")
        )
        return reader.load(self.locations(name)).select(
            managed_path.alias(FILE), F.col("length").alias("size_bytes")
        )

    def layer(self, layer: str) -> Layer:
        return lambda feed: self.read(f"{layer}.{feed.name}")


@dataclass
class Release(Snapshot):
    """An open transaction that builds the next snapshot. Its uncommitted writes are visible only to itself.

    ``last_steps`` are pre-commit hooks: each runs once after all other writes, and its output joins the same commit.
    """

    last_steps: set[Callable[[Release], None]] = field(default_factory=set)

    def create(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create an empty table, replacing any table or view with the same name."""
        self.views.pop(name, None)
        self.tables[name] = StoredTable(
            schema.toNullable().jsonValue(), [], partition_by
        )

    def create_if_missing(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        if name not in self.tables:
            self.create(name, schema, partition_by)

    def drop(self, *names: str) -> None:
        """Drop tables if they exist. They remain available in earlier snapshots."""
        for name in names:
            self.tables.pop(name, None)

    def drop_views_on(self, layer: str) -> None:
        """Drop the views that depend on a layer, directly or transitively."""
        dropped_refs = [f"{{{layer}}}."]
        for name, query in list(self.views.items()):
            if any(ref in query for ref in dropped_refs):
                del self.views[name]
                dropped_refs.append("{{{}}}.{}".format(*name.split(".")))

    def define_view(self, name: str, query: str) -> None:
        """Define a SQL view, replacing any table or view with the same name. ``{silver}`` is a schema placeholder."""
        self.tables.pop(name, None)
        self.views[name] = query

    def adopt(self, name: str, schema: StructType, location: str) -> None:
        """Register external Parquet data as a table without copying it. It supports appends but not merges."""
        self.tables[name] = StoredTable(
            schema.jsonValue(), [Folder(self.spark, location).uri]
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        arranged: bool = False,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        self.create(name, df.schema, partition_by)
        return self.append(name, df, arranged=arranged)

    def append(
        self,
        name: str,
        df: DataFrame,
        superseding: Collection[str] = (),
        arranged: bool = False,
    ) -> DataFrame:
        """Append ``df`` by column name, remove the ``superseding`` paths from the table, and return the written rows.

        Partitioned writes are shuffled unless ``arranged`` is set, meaning each task holds only a few partition values.
        """
        self.create_if_missing(name, df.schema)
        table = self.tables[name]
        load_dir = self._new_load()
        df = df.to(_written_columns(table, df))
        if table.partition_by and not arranged:
            # Rebalance to write a few large files per partition and to split partitions too large for one task.
            df = df.hint("rebalance", table.partition_by)
        _write_files(df, f"{self.folder_of(name)}/{load_dir}", table.partition_by)
        self.tables[name] = replace(
            table, paths=[*self._without(name, set(superseding)), load_dir]
        )
        return self.read(name, [load_dir])

    def append_sifted(self, name: str, df: DataFrame, aside: str) -> DataFrame:
        """Append rows with a null ``aside`` struct to an unpartitioned table, and return its fields for rejected rows.

        Valid and rejected rows go to separate subdirectories in one pass, which avoids a sort and a second read or parse.
        """
        table = self.tables[name]
        load_dir = self._new_load()
        load_uri = f"{self.folder_of(name)}/{load_dir}"
        rejected_schema = df.select(aside).schema
        df = df.to(_written_columns(table, df).add(rejected_schema[aside]))
        enable_concurrent_writers(df.sparkSession)
        _write_files(df.withColumn("kept", isnull(aside)), load_uri, "kept")
        written_dirs = self._children(name, load_dir)
        if "kept=true" in written_dirs:
            self.tables[name] = replace(
                table, paths=[*table.paths, f"{load_dir}/kept=true"]
            )
        if "kept=false" in written_dirs:
            return (
                self.spark.read.schema(rejected_schema)
                .parquet(f"{load_uri}/kept=false")
                .select(f"{aside}.*")
            )
        return empty_df(self.spark, rejected_schema[aside].dataType)

    def replace_partitions(
        self, name: str, df: DataFrame, values: Iterable[Any], arranged: bool = False
    ) -> None:
        """Overwrite the partitions for the given date or numeric ``values`` with ``df``. Other files are unchanged."""
        table = self.tables[name]
        subdirs = [_partition_folder(table, value) for value in values]
        load_dirs = {path.split("/")[0] for path in table.paths}
        self.append(
            name,
            df,
            [f"{load_dir}/{subdir}" for load_dir in load_dirs for subdir in subdirs],
            arranged,
        )

    def rewrite_files(
        self,
        name: str,
        files: Mapping[Any, Collection[str]],
        transform: Callable[[Any, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the ``files`` listed for each partition value with ``transform(value, df)``.

        Each partition is written by a separate Spark job, which avoids a shuffle and a sort.
        """
        table = self.tables[name]
        load_dir = self._new_load()

        def rewrite_partition(value: Any) -> None:
            df = transform(value, self.read(name, files[value])).drop(
                table.partition_by
            )
            _write_files(
                df,
                f"{self.folder_of(name)}/{load_dir}/{_partition_folder(table, value)}",
            )

        if files:
            parallel_map(self.spark, rewrite_partition, files)
            self.tables[name] = replace(
                table,
                paths=[*self._without(name, set().union(*files.values())), load_dir],
            )

    def set_recent(self, name: str, key: str, df: DataFrame) -> None:
        """Replace a table's delta rows with ``df``, which needs a ``REMOVED`` column. The table must have data files."""
        table = self.tables[name]
        load_dir = self._new_load()
        df = df.to(table.columns().add(REMOVED, "boolean")).hint("rebalance")
        _write_files(df, f"{self.folder_of(name)}/{load_dir}")
        self.tables[name] = replace(table, recent=load_dir, recent_key=key)

    def fold_recent(self, name: str) -> None:
        """Compact a table by merging its delta rows into new base files."""
        df = self.read(name)
        self.tables[name] = replace(
            self.tables[name], paths=[], recent=None, recent_key=None
        )
        self.append(name, df)

    def _new_load(self) -> str:
        return f"load=v{self.version + 1}-{uuid.uuid4().hex[:12]}"

    def _children(self, name: str, path: str) -> list[str]:
        return self.warehouse.root.children(f"{name.replace('.', '/')}/{path}")

    def _without(self, name: str, excluded: set[str]) -> Iterator[str]:
        """Yield the table's paths except ``excluded``. A partly excluded directory expands to its remaining children."""
        ancestor_dirs = {
            str(parent) for path in excluded for parent in PurePosixPath(path).parents
        }
        stack = self.tables[name].paths[::-1]
        while stack:
            path = stack.pop()
            if path in ancestor_dirs:
                stack += [
                    f"{path}/{child}" for child in reversed(self._children(name, path))
                ]
            elif (
                path not in excluded and str(PurePosixPath(path).parent) not in excluded
            ):
                yield path


class Warehouse:
    """A warehouse stored under one root directory.

    If ``catalog_prefix`` is given (it may be empty), published tables and views are also registered in the session
    catalog, under the schemas ``<prefix>bronze``, ``<prefix>silver`` and ``<prefix>gold``.
    """

    def __init__(
        self, spark: SparkSession, root: str, catalog_prefix: str | None = None
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self.catalog = (
            None
            if catalog_prefix is None
            else Catalog(spark, self.root.uri, catalog_prefix)
        )
        if self.catalog:
            self.catalog.show(self.snapshot())

    @classmethod
    def scratch(cls, spark: SparkSession, in_catalog: bool = False) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory, for trial runs."""
        prefix = f"trial_{uuid.uuid4().hex[:8]}_" if in_catalog else None
        return cls(spark, new_scratch_path(spark), prefix)

    def create_layers(self) -> None:
        """Create the bronze, silver and gold directories if they don't exist."""
        for layer in LAYERS:
            self.root.make(layer)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, or the latest by default. It is isolated from later releases."""
        version = self._latest_version() if version is None else version
        if version == 0:
            return Snapshot(self)
        manifest = self.root.read_json(_manifest_path(version))
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return Snapshot(self, version, tables, manifest["views"], manifest["notes"])

    def read(self, name: str) -> DataFrame:
        """Read one published table. Use ``snapshot`` for consistent reads across tables."""
        return self.snapshot().read(name)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite and publish a single table, and return the written rows."""
        with self.release() as release:
            return release.replace(name, df)

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Commit the block's writes atomically on exit, or nothing if it raises. Its scratch data is cleaned up."""
        base = self.snapshot()
        release = Release(
            self, base.version, dict(base.tables), dict(base.views), dict(base.notes)
        )
        with scratch_scope(self.spark):
            yield release
            for hook in release.last_steps:
                hook(release)
        with _publish_lock:
            while not self._publish(base, release):
                log.info("another process published at the same moment; trying again")

    def _publish(self, base: Snapshot, release: Release) -> bool:
        """Commit the next manifest before exposing it to SQL. Return False if another process took that version."""
        latest = self.snapshot()
        tables = _rebase_changes(base.tables, release.tables, latest.tables)
        views = _rebase_changes(base.views, release.views, latest.views)
        notes = _rebase_changes(base.notes, release.notes, latest.notes)
        if (tables, views, notes) == (latest.tables, latest.views, latest.notes):
            return True
        manifest = {
            "tables": {name: asdict(table) for name, table in tables.items()},
            "views": views,
            "notes": notes,
        }
        snapshot = Snapshot(self, latest.version + 1, tables, views, notes)
        staged_layers = (
            [self.catalog.stage(snapshot, layer) for layer in LAYERS]
            if self.catalog
            else []
        )
        if not self.root.create_json(_manifest_path(snapshot.version), manifest):
            return False
        for layer in filter(None, staged_layers):
            self.catalog.switch(layer)
        return True

    def _latest_version(self) -> int:
        """Find the latest version by exponential search in O(log n) probes. Relies on versions being contiguous."""

        def is_missing(version: int) -> bool:
            return not self.root.exists(_manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def _write_files(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write Parquet, using zstd as files are kept permanently. Session settings override the codec and rows per file."""
    conf = df.sparkSession.conf
    codec = conf.get("spark.sql.parquet.compression.codec", None) or "zstd"
    max_records = int(conf.get("spark.sql.files.maxRecordsPerFile")) or ROWS_PER_FILE
    df.write.option("maxRecordsPerFile", max_records).parquet(
        path, partitionBy=partition_by, compression=codec
    )


def _written_columns(table: StoredTable, df: DataFrame) -> StructType:
    """Return the table's schema without the hidden columns missing from ``df``. Those are read back as null."""
    names = {*table.columns().fieldNames(), *df.columns}
    return StructType(
        [column for column in table.columns(hidden=True) if column.name in names]
    )


def _partition_folder(table: StoredTable, value: Any) -> str:
    return f"{table.partition_by}={_NULL_PARTITION if value is None else value}"


def _relative_file_path(uri_col: str) -> Column:
    """Return a data file's path relative to its table directory."""
    return concat(lit("load="), substring_index(uri_col, "/load=", -1))


def _manifest_path(version: int) -> str:
    return f"_manifests/{version:012d}.json"


def _rebase_changes(
    base: dict[str, Any], pending: dict[str, Any], latest: dict[str, Any]
) -> dict[str, Any]:
    """Apply the changes from ``base`` to ``pending`` onto ``latest``, so jobs on different tables can run concurrently."""
    merged = dict(latest)
    for name in {**base, **pending}:
        if pending.get(name) != base.get(name):
            if latest.get(name) != base.get(name):
                raise ConflictError(
                    f"{name} was published by another job in the meantime"
                )
            merged[name] = pending.get(name)
    return {name: entry for name, entry in merged.items() if entry is not None}
