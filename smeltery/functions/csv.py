"""Column expressions for parsing CSV records, distinguishing nulls from empty strings.

Fields are comma-separated. A field is either unquoted, with no quotes or line breaks, or fully enclosed
in double quotes, with embedded quotes escaped by doubling. An unquoted empty field is null; a quoted
one is an empty string. Backslashes are not escape characters, and values are not trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear in time and avoid stack overflows on records of any length.
_OPEN_FIELD = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_FIELD}"|[^,"\r\n]*+)'
_RECORD = rf"\A(?:{_FIELD},)*+{_FIELD}\z"
_UNFINISHED_RECORD = rf"\A(?:{_FIELD},)*+{_OPEN_FIELD}\z"


def is_record(text: Column) -> Column:
    return text.rlike(_RECORD)


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def may_open_record(line: Column) -> Column:
    """Check whether a physical line can start a multiline record (one with quoted line breaks)."""
    return line.rlike(_UNFINISHED_RECORD)


def may_continue_record(line: Column) -> Column:
    """Check whether a physical line can be an interior line of a multiline record."""
    return may_open_record(concat(lit('"'), line))


def may_close_record(line: Column) -> Column:
    """Check whether a physical line can end a multiline record."""
    return is_record(concat(lit('"'), strip_carriage_return(line)))


def field_values(record: Column) -> Column:
    """Parse a CSV record into an array of field values. Return null if the syntax is invalid."""
    all_unquoted = ~(
        record.contains('"') | record.contains("\n") | record.contains("\r")
    )
    no_empty_fields = ~concat(lit(","), record, lit(",")).contains(",,")
    matched_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"))
    raw_fields = when(all_unquoted, split(record, ",")).when(
        is_record(record), matched_fields
    )
    return when(all_unquoted & no_empty_fields, split(record, ",")).otherwise(
        transform(raw_fields, _unquote_field)
    )


def _unquote_field(field: Column) -> Column:
    inner_text = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner_text, lit('""'), lit('"'))).when(
        field != "", field
    )
