"""Test helpers for building small inputs and comparing rows regardless of order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from smeltery.plain_sql import expand_references
from smeltery.sources.feeds import CUSTOMER_CHANGES, FEEDS, LANDING, SALES_CHANGES, Feed

INPUTS = (*FEEDS, CUSTOMER_CHANGES, SALES_CHANGES, LANDING)

# Disable broadcast joins and partition coalescing so Spark plans small inputs as it would plan terabytes.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def record(feed: Feed, **values) -> tuple:
    """Build a raw row for ``feed``, with unspecified columns set to null."""
    assert values.keys() <= set(feed.columns)
    return tuple(map(values.get, feed.columns))


def as_arrow(feed: Feed, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(feed.columns, row)) for row in rows], to_arrow_schema(feed.schema)
    )


def make_raw_df(spark: SparkSession, feed: Feed, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(as_arrow(feed, rows), feed.schema)


def write_tables(data_dir: Path, tables: Mapping[Feed, Sequence[tuple]]) -> str:
    """Append one Parquet file to each input table in ``data_dir``. Tables not in ``tables`` get a zero-row file."""
    for feed in INPUTS:
        table_dir = data_dir / f"{feed.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            as_arrow(feed, tables.get(feed, [])),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def run_duckdb_sql(statement: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB on the input tables in ``data_dir``. ``{name}`` expands to the reference query of that name."""
    with duckdb.connect() as connection:
        for feed in INPUTS:
            path = Path(data_dir, f"{feed.name}.parquet")
            connection.execute(
                f"CREATE VIEW {feed.name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(expand_references(statement)).to_arrow_table()


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    return run_duckdb_sql(f"FROM {{{name}}}", data_dir)


def row_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(map(_normalize_value, rows))


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return round(value, 8) if isinstance(value, float) else value


def assert_tables_equal(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual = actual_df.toArrow()
    assert [(field.name, field.type.id) for field in actual.schema] == [
        (field.name, field.type.id) for field in expected.schema
    ]
    extra = row_multiset(actual) - row_multiset(expected)
    missing = row_multiset(expected) - row_multiset(actual)
    assert (
        not extra and not missing
    ), f"surplus: {extra.most_common(3)}, missing: {missing.most_common(3)}"
