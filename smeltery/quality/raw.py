"""Data quality checks on bronze, run after the load and before the silver refresh. Values are compared exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    struct,
    trim,
    when,
    zeroifnull,
)

from smeltery.functions.numbers import (
    amount_repair_reason,
    price_repair_reason,
    repair_amount,
    repair_price,
    total,
)
from smeltery.operators.frames import alias_columns, union_all
from smeltery.silver.reading import parse_values, is_parseable, typed
from smeltery.silver.rules import CODE_DECODERS
from smeltery.sources.feeds import FEEDS, SALES, Feed, Layer


def _unpivot_columns(feed: Feed, raw_df: DataFrame, columns: list[str]) -> DataFrame:
    """Cast the given columns to strings and unpivot them to one row per value."""
    string_df = raw_df.select(
        lit(feed.name).alias("table_name"),
        *(col(name).cast("string") for name in columns),
    )
    return string_df.unpivot("table_name", columns, "column_name", "raw_value")


def column_profile(bronze: Layer) -> DataFrame:
    """Profile each raw column: null, blank, padded and distinct counts, maximum length and most frequent value."""
    # The column is part of the grouping key, and grouping by its index is cheaper than by its name.
    columns = [(feed.name, name) for feed in FEEDS for name in feed.columns]

    def unpivot_feed(feed: Feed) -> DataFrame:
        stack_args = ", ".join(
            f"{columns.index((feed.name, name))}, string({name})"
            for name in feed.columns
        )
        return bronze(feed).selectExpr(
            f"stack({len(feed.columns)}, {stack_args}) AS (column, raw_value)",
            "1 AS rows",
        )

    values_df = union_all(map(unpivot_feed, FEEDS))
    # Zero-count placeholder rows keep the columns of an empty table in the profile.
    placeholders_df = values_df.sparkSession.range(
        len(columns), numPartitions=1
    ).selectExpr("int(id)", "NULL", "0")
    counts_df = (
        values_df.union(placeholders_df)
        .groupBy("column", "raw_value")
        .agg(F.sum("rows").alias("rows"))
    )

    value = col("raw_value")
    row_count = col("rows")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-row_count).alias("rarity"), value))
    )
    metrics = alias_columns(
        row_count=total(row_count),
        null_count=total(when(value.isNull(), row_count)),
        blank_count=total(when(trim(value) == "", row_count)),
        padded_count=total(
            when((trim(value) != "") & (trim(value) != value), row_count)
        ),
        distinct_count=count(value),
        max_length=F.max(length(value)),
        top_value=most_frequent["raw_value"],
        top_count=zeroifnull(-most_frequent["rarity"]),
    )
    table_name, column_name = (
        lit(list(names))[col("column")] for names in zip(*columns)
    )
    profile_df = counts_df.groupBy("column").agg(*metrics)
    return profile_df.select(
        *alias_columns(table_name=table_name, column_name=column_name), "*"
    ).drop("column")


def duplicate_keys(bronze: Layer) -> DataFrame:
    """Return duplicate natural keys with their row counts. A ``distinct_rows`` of 1 means exact duplicates."""

    def find_duplicates(feed: Feed) -> DataFrame:
        key_parts = [*map(col, feed.key), lit(None)]
        key_columns = alias_columns(
            table_name=lit(feed.name),
            key_1=key_parts[0].cast("string"),
            key_2=key_parts[1].cast("string"),
        )
        return (
            bronze(feed)
            .dropna(subset=list(feed.key))
            .groupBy(*feed.columns)
            .count()
            .groupBy(*feed.key)
            .agg(*alias_columns(row_count=F.sum("count"), distinct_rows=count("*")))
            .filter(col("row_count") > 1)
            .select(*key_columns, "row_count", "distinct_rows")
        )

    return union_all(map(find_duplicates, FEEDS))


def code_mappings(bronze: Layer) -> DataFrame:
    """List each raw code with its decoded label, to reveal codes that silently map to unknown."""
    code_columns = {
        feed: [name for name in feed.columns if name in CODE_DECODERS] for feed in FEEDS
    }
    codes_df = union_all(
        _unpivot_columns(feed, bronze(feed), columns)
        for feed, columns in code_columns.items()
        if columns
    )
    labels = (
        when(col("column_name") == name, decode(col("raw_value")))
        for name, decode in CODE_DECODERS.items()
    )
    return codes_df.groupBy(codes_df.columns).agg(
        *alias_columns(label=coalesce(*labels), row_count=count("*"))
    )


def amount_repairs(raw_sales_df: DataFrame) -> DataFrame:
    """Summarize line counts, raw and repaired sales, and unreconciled lines by amount and price repair reason."""
    amount, quantity, price = raw_columns = [
        col(typed(name)) for name in ("sls_sales", "sls_quantity", "sls_price")
    ]
    is_reconciled = repair_amount(*raw_columns) == quantity * repair_price(*raw_columns)
    metrics = alias_columns(
        line_count=count("*"),
        raw_sales=total(amount),
        clean_sales=total(repair_amount(*raw_columns)),
        unreconciled_lines=count("*") - count_if(is_reconciled),
    )
    parsed_df = parse_values(SALES, raw_sales_df).filter(is_parseable())
    return parsed_df.groupBy(
        *alias_columns(
            sales_case=amount_repair_reason(*raw_columns),
            price_case=price_repair_reason(price),
        )
    ).agg(*metrics)
