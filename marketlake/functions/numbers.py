"""Numbers that arrive as JSON text: validation and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal or exponent notation with an optional sign: what a JSON number or a
# quoted number looks like.  NaN, Infinity and hex forms are not numbers here.
NUMERIC_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def numeric_text(c: Column | str) -> Column:
    """Parse numeric text to double; null when absent or not a number."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(NUMERIC_PATTERN), c.try_cast("double"))


def round_half_even_long(c: Column) -> Column:
    """Round a double to the nearest integer, halves to even, as bigint."""
    return F.bround(c, 0).try_cast("bigint")
