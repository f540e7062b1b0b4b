"""Helpers for building, combining and materializing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructType

from smeltery.session import new_scratch_path


def pin(
    rows: DataFrame, read_session: SparkSession | None = None, *, tight: bool = False
) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared scratch storage and read them back (in ``read_session``, if given).

    This truncates the lineage, and the result survives executor loss. Spark also gets accurate size
    statistics, so joins broadcast it below the session's threshold and shuffle it otherwise.
    ``tight`` uses zstd compression, which also lowers Spark's size estimate, so avoid it for lookup tables.
    """
    spark = read_session or rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path, compression="zstd" if tight else None)
    return spark.read.schema(rows.schema).parquet(path)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For files, it is based on their compressed size."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def with_pushdown_barrier(rows: DataFrame, *columns: str) -> DataFrame:
    """Avoid recomputing expensive columns that are both filtered on and selected. They move to the end of the schema.

    Predicate pushdown inlines an expression into every filter that uses its column. Passing the values
    through a single-row generator prevents that, while filters on other columns still reach the scan.
    """
    column_list = ", ".join(columns)
    return rows.selectExpr(
        f"* EXCEPT ({column_list})", f"inline(array(struct({column_list})))"
    )


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union the DataFrames by column name. With ``fill_missing``, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).select()


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema, which the optimizer prunes from any plan."""
    return (
        single_row_df(spark)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def explode_rows(*rows: Mapping[str, Column | str | int | None]) -> Column:
    """Build a generator for ``select`` that expands each input row into the given rows. Plain values are literals."""
    return inline(
        array(
            *(
                struct(*(lit(value).alias(name) for name, value in row.items()))
                for row in rows
            )
        )
    )


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each column to its keyword, for ``select``, ``groupBy`` or ``agg``. Strings are column names."""
    return [
        (col(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    ]
