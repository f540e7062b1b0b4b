"""First cleansing step: parse dates and integers from raw strings and flag the values that fail to parse.

A row with any parse error is rejected as a whole. Nulls are never parse errors.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from smeltery.functions.dates import parse_compact_date, iso_date, is_exact_compact_date
from smeltery.functions.loose_dates import (
    date_parts_to_numbers,
    extract_date_parts,
    normalize_date_text,
    parse_loose_date,
)
from smeltery.functions.numbers import parse_integer
from smeltery.operators.frames import with_pushdown_barrier, alias_columns
from smeltery.sources.feeds import CUSTOMERS, DEMOGRAPHICS, PRODUCTS, SALES, Feed

BAD_INTEGER, BAD_DATE = "bad_integer", "bad_date"

# Column holding a row's rejection reason, or null if the row is valid.
FIRST_PARSE_ERROR = "_first_problem"

# Column listing all parse errors of a rejected row.
PARSE_ERRORS = "dwh_problems"

DATE_COLUMNS = {
    CUSTOMERS: "cst_create_date",
    PRODUCTS: "prd_start_dt",
    DEMOGRAPHICS: "bdate",
}
_SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
_SALES_INTEGERS = (
    "sls_cust_id",
    *_SALES_DATES,
    "sls_sales",
    "sls_quantity",
    "sls_price",
)

# The columns to parse, for the feeds that have any.
PARSED_COLUMNS = {feed: (column,) for feed, column in DATE_COLUMNS.items()} | {
    SALES: _SALES_INTEGERS
}

# Takes a DataFrame and the name of a string column, and adds the parsed date as ``typed(name)``.
DateParser = Callable[[DataFrame, str], DataFrame]


def typed(column: str) -> str:
    """Return the name of the column in which ``parse_values`` stores a raw column's parsed value."""
    return f"_typed_{column}"


def _error_column_name(column: str) -> str:
    return f"_problem_{column}"


def iso_dates(rows: DataFrame, column: str) -> DataFrame:
    """Parse dates in strict ``yyyy-MM-dd`` format. This is the default date parser."""
    return rows.withColumn(typed(column), iso_date(col(column)))


def loose_dates(today: dt.date) -> DateParser:
    """Return a date parser for all formats in ``functions.loose_dates``. ISO dates skip the pattern matching."""

    def parse_dates(rows: DataFrame, column: str) -> DataFrame:
        parsed_iso = col(typed(column))
        rows = iso_dates(rows, column).withColumn(
            "_words", when(parsed_iso.isNull(), normalize_date_text(col(column)))
        )
        rows = with_pushdown_barrier(
            rows.withColumn("_parts", extract_date_parts(col("_words"))), "_parts"
        )
        rows = rows.withColumn("_numbers", date_parts_to_numbers(col("_parts")))
        date = coalesce(
            parsed_iso, parse_loose_date(col("_words"), col("_numbers"), today)
        )
        return rows.withColumn(typed(column), date).drop("_words", "_parts", "_numbers")

    return parse_dates


@cache
def _sales_parsing_steps() -> tuple[dict[str, Column], ...]:
    """Return three projections for order lines: parse the integers, parse the dates, and validate the dates.

    Cached because every sales job needs them. Separate steps keep the expressions small. Each
    integer is referenced twice in its step so that codegen extracts it into its own method: a single
    generated method would be too large for the JVM to compile, and seven times slower.
    """
    integer_columns = {}
    date_columns = {}
    date_checks = {}
    for name in _SALES_INTEGERS:
        text, is_date = col(name), name in _SALES_DATES
        number = parse_integer(text, "bigint" if name == "sls_cust_id" else "int")
        integer_columns[f"_number_{name}" if is_date else typed(name)] = number
        integer_columns[_error_column_name(name)] = when(
            number.isNull() & text.isNotNull(), BAD_INTEGER
        )
        if is_date:
            number = col(f"_number_{name}")
            date = col(typed(name))
            date_columns[typed(name)] = parse_compact_date(text, number)
            date_checks[_error_column_name(name)] = when(
                date.isNull(), col(_error_column_name(name))
            ).when(~is_exact_compact_date(text, number, date), BAD_DATE)
    return integer_columns, date_columns, date_checks


def parse_values(
    feed: Feed, raw_df: DataFrame, date_parser: DateParser = iso_dates
) -> DataFrame:
    """Add ``FIRST_PARSE_ERROR`` and, for valid rows, the ``typed`` values. All input rows and columns are kept."""
    rows = raw_df
    columns = PARSED_COLUMNS.get(feed, ())
    if feed is SALES:
        for step in _sales_parsing_steps():
            rows = rows.withColumns(step)
    elif column := DATE_COLUMNS.get(feed):
        parse_error = when(isnotnull(column) & isnull(typed(column)), BAD_DATE)
        rows = date_parser(raw_df, column).withColumn(
            _error_column_name(column), parse_error
        )
    else:
        return raw_df.withColumn(FIRST_PARSE_ERROR, lit(None).cast("string"))
    rows = rows.withColumn(
        FIRST_PARSE_ERROR, coalesce(*map(_error_column_name, columns))
    )
    return with_pushdown_barrier(rows, FIRST_PARSE_ERROR, *map(typed, columns))


def is_parseable() -> Column:
    """Return a predicate for rows without parse errors in the output of ``parse_values``."""
    return isnull(FIRST_PARSE_ERROR)


def rejected_rows(
    feed: Feed, raw_df: DataFrame, date_parser: DateParser = iso_dates
) -> DataFrame:
    """Return the rejected raw rows of a feed in ``PARSED_COLUMNS``, with each invalid value listed in ``PARSE_ERRORS``."""
    parse_results = (
        struct(
            *alias_columns(
                column_name=lit(name), raw_value=name, reason=_error_column_name(name)
            )
        )
        for name in PARSED_COLUMNS[feed]
    )
    parse_errors = F.filter(
        array(*parse_results), lambda result: result["reason"].isNotNull()
    )
    rejected_df = (
        parse_values(feed, raw_df, date_parser)
        .filter(~is_parseable())
        .sortWithinPartitions(*feed.key)
    )
    return rejected_df.select(*raw_df.columns, parse_errors.alias(PARSE_ERRORS))
