"""Numeric parsing for raw text columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from stakesignal.functions.text import sql_literal

# Decimal or scientific notation. A cast alone would also accept Java's ``1d``, ``2f`` and ``0x1p3``.
NUMBER_PATTERN = r"\A\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*\z"


def parse_number(column: str) -> Column:
    """Parse a string as a double, returning null for invalid or non-finite values."""
    value = f"IF(`{column}` RLIKE {sql_literal(NUMBER_PATTERN)}, try_cast(`{column}` AS DOUBLE), NULL)"
    return F.expr(f"nullif(nullif({value}, double('inf')), double('-inf'))")


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. NaN also fails the check because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN, infinities and negative zero with 0.0."""
    return F.when(is_finite(value), value + 0.0).otherwise(0.0)
