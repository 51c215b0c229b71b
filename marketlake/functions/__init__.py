"""Column-level helpers built only from Spark's built-in functions."""

from marketlake.functions.text import BLANK_PATTERN, blank_to_null, is_blank, is_digits, nullify_blanks
from marketlake.functions.dates import (
    calendar_attributes,
    publish_date,
    publish_seconds,
    utc_date_of_epoch_ms,
    utc_date_of_instant,
    utc_midnight,
)
from marketlake.functions.numbers import numeric_text, round_half_even_long

__all__ = [
    "BLANK_PATTERN",
    "blank_to_null",
    "is_blank",
    "is_digits",
    "nullify_blanks",
    "calendar_attributes",
    "publish_date",
    "publish_seconds",
    "utc_date_of_epoch_ms",
    "utc_date_of_instant",
    "utc_midnight",
    "numeric_text",
    "round_half_even_long",
]
