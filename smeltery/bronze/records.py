"""Validate CSV records against the declared raw schemas and convert valid records to bronze rows.

Fields map to columns by position. Dates and amounts remain strings at this stage.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    size,
    struct,
    when,
)

from smeltery.functions.csv import field_values
from smeltery.functions.numbers import parse_integer
from smeltery.functions.text import exceeds_length, map_lookup
from smeltery.operators.frames import with_pushdown_barrier
from smeltery.sources.feeds import FEEDS, TEXT, MAX_TEXT_LENGTH, Feed

MALFORMED = "malformed"


@cache
def _rejection_reason(feeds: tuple[Feed, ...]) -> Column:
    """Return a record's first validation failure against ``feeds``, or null if it is valid."""
    integer_fields = [
        (col("feed") == feed.name, position, field.dataType)
        for feed in feeds
        for position, field in enumerate(feed.schema)
        if field.dataType != TEXT
    ]
    has_invalid_integer = lit(False)
    for matches_feed, position, data_type in integer_fields:
        value = get("_fields", position)
        has_invalid_integer |= (
            matches_feed & value.isNotNull() & parse_integer(value, data_type).isNull()
        )

    def is_overlong_text(value: Column, index: Column) -> Column:
        exceeds_limit = exceeds_length(value, MAX_TEXT_LENGTH)
        for matches_feed, position, _ in integer_fields:
            exceeds_limit &= ~(matches_feed & (index == position))
        return exceeds_limit

    is_too_long = (octet_length("record_text") > MAX_TEXT_LENGTH) & (
        size(F.filter("_fields", is_overlong_text)) > 0
    )
    expected_field_count = map_lookup(
        col("feed"), {feed.name: len(feed.columns) for feed in feeds}
    )
    return (
        when(expected_field_count.isNull(), "unknown_feed")
        .when(isnull("_fields"), "bad_syntax")
        .when(size("_fields") != expected_field_count, "field_count")
        .when(has_invalid_integer, "bad_integer")
        .when(is_too_long, "too_long")
    )


def _parse_and_validate(records_df: DataFrame, feeds: tuple[Feed, ...]) -> DataFrame:
    parsed_df = records_df.withColumn("_fields", field_values(col("record_text")))
    return with_pushdown_barrier(
        parsed_df.withColumn("reason", _rejection_reason(feeds)), "reason"
    )


def validate_records(records_df: DataFrame) -> DataFrame:
    """Validate ``record_text`` against its feed's schema and add the rejection ``reason``, null for valid records."""
    return _parse_and_validate(records_df, FEEDS).drop("_fields")


def get_malformed_records(records_df: DataFrame) -> DataFrame:
    return validate_records(records_df).filter(isnotnull("reason"))


def _typed_columns(feed: Feed) -> list[Column]:
    """Map a valid record's fields to the feed's columns, parsing integers and truncating padding beyond the limit."""
    columns = []
    for position, field in enumerate(feed.schema):
        text = get("_fields", position)
        value = (
            text.substr(1, MAX_TEXT_LENGTH)
            if field.dataType == TEXT
            else parse_integer(text, field.dataType)
        )
        columns.append(value.alias(field.name))
    return columns


def to_bronze_rows(
    records_df: DataFrame, feed: Feed, *extra_columns: Column
) -> DataFrame:
    """Convert the valid records for ``feed`` to bronze rows, appending any ``extra_columns``."""
    validated_df = _parse_and_validate(
        records_df.filter(col("feed") == feed.name), (feed,)
    )
    return validated_df.filter(isnull("reason")).select(
        *_typed_columns(feed), *extra_columns
    )


def parse_feed_records(records_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's records into typed columns in one pass. ``MALFORMED`` holds each invalid record and its reason."""
    validated_df = _parse_and_validate(
        records_df.withColumn("feed", lit(feed.name)), (feed,)
    )
    malformed = when(isnotnull("reason"), struct(*records_df.columns, "reason"))
    return validated_df.select(*_typed_columns(feed), malformed.alias(MALFORMED))
