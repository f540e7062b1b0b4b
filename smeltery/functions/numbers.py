"""Integer parsing, order line amount repair and null-safe sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    get,
    lit,
    octet_length,
    when,
)
from pyspark.sql.types import DataType

_INTEGER_TEXT = r"\A\s*[+-]?\d+\s*\z"
_SMALLEST_BY_DIGITS = (
    f"array(NULL, {', '.join(f'{10**power}L' for power in range(19))})"
)

KEPT = "kept"
MISSING = "missing"
NOT_POSITIVE = "not_positive"
MISMATCH = "mismatch"


def parse_integer(text: Column, data_type: DataType | str = "int") -> Column:
    """Parse ASCII digits with optional sign and surrounding ASCII whitespace. Return null if malformed or out of range.

    Spark's cast also skips control characters, which the regex rejects. This is the hottest
    expression in a refresh, so the regex only runs if the string is longer than the number's digit
    count. Alphabetic and empty strings bypass the cast because failed casts are slow.
    """
    number = when((text != "") & (text < ":"), text.try_cast(data_type))
    is_digits_only = number >= get(expr(_SMALLEST_BY_DIGITS), octet_length(text))
    # Multiplying lets the condition and the result share the cast as a common subexpression.
    return when(is_digits_only | text.rlike(_INTEGER_TEXT), 1) * number


def _expected_amount(quantity: Column, price: Column) -> Column:
    return quantity * F.abs(price.cast("bigint"))


def price_repair_reason(price: Column) -> Column:
    """Return the reason a raw price needs repair, or ``KEPT`` if it needs none."""
    return when(price > 0, KEPT).when(price.isNull(), MISSING).otherwise(NOT_POSITIVE)


def amount_repair_reason(amount: Column, quantity: Column, price: Column) -> Column:
    """Return the reason a raw line amount needs repair, or ``KEPT`` if it needs none."""
    return when(
        (amount > 0) & (amount != _expected_amount(quantity, price)), MISMATCH
    ).otherwise(price_repair_reason(amount))


def repair_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Return ``quantity * abs(price)``. If either is null, fall back to the raw amount when it is positive."""
    return coalesce(_expected_amount(quantity, price), when(amount > 0, amount))


def repair_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Return the price if positive, otherwise the *raw* amount divided by quantity, truncated toward zero."""
    unit_price = call_function("div", amount.cast("bigint"), quantity)
    return when(price > 0, price.cast("bigint")).when(quantity != 0, unit_price)


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))
