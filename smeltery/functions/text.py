"""Text cleansing. Trimming removes only leading and trailing spaces (U+0020), not other whitespace."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    octet_length,
    rtrim,
    substr,
    trim,
    try_element_at,
    upper,
    when,
)

# Placeholder for missing or unrecognized values.
UNKNOWN = "n/a"


def map_lookup(key: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up ``key`` in a small, static mapping. Return null if it is absent."""
    return try_element_at(
        create_map(*(lit(item) for entry in mapping.items() for item in entry)), key
    )


def trim_or_unknown(text: Column) -> Column:
    """Return the trimmed text, or ``UNKNOWN`` if it is null or empty after trimming."""
    trimmed = trim(text)
    return when(trimmed != "", trimmed).otherwise(UNKNOWN)


def null_if_unknown(label: Column) -> Column:
    """Replace ``UNKNOWN`` with null."""
    return when(label != UNKNOWN, label)


def decode(code: Column, labels: Mapping[str, str]) -> Column:
    """Look up the trimmed, uppercased code in ``labels``. Return ``UNKNOWN`` for unmapped codes."""
    return coalesce(map_lookup(upper(trim(code)), labels), lit(UNKNOWN))


def canonicalise(text: Column, spellings: Mapping[str, str]) -> Column:
    """Trim, then map ``spellings`` to their canonical values (case-sensitive). Other non-blank values pass through."""
    return coalesce(map_lookup(trim(text), spellings), trim_or_unknown(text))


def drop_leading_chars(text: Column, num_chars: int) -> Column:
    """Drop the first ``num_chars`` characters, returning an empty string if none remain."""
    return substr(text, lit(num_chars + 1))


def strip_prefix(text: Column, starts_with: str, length: int) -> Column:
    """Remove the first ``length`` characters if the text begins with ``starts_with``."""
    return when(
        text.startswith(starts_with), drop_leading_chars(text, length)
    ).otherwise(text)


def exceeds_length(text: Column, max_length: int) -> Column:
    """Check whether the text exceeds ``max_length`` code points, ignoring trailing spaces."""
    return (octet_length(text) > max_length) & (F.length(rtrim(text)) > max_length)
