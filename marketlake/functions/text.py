"""Text predicates and the blank-to-null rule used by every cleaning step."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A value is blank when it is empty or holds only white space.  (?U) makes
# Java's \s match every Unicode space (no-break space included) and the
# explicit range adds the four ASCII separators U+001C..U+001F, which Python's
# str.isspace() also treats as space.
BLANK_PATTERN = r"(?U)^[\s\x1c-\x1f]*$"

_DIGITS = r"^[0-9]+\z"


def is_blank(c: Column) -> Column:
    """True for an empty or all-white-space text; null stays null."""
    return c.rlike(BLANK_PATTERN)


def blank_to_null(c: Column | str) -> Column:
    """Blank text becomes null; any other text is kept exactly, untrimmed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~is_blank(c), c)


def nullify_blanks(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Apply blank_to_null to the given (default: all string) columns."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: blank_to_null(c) for c in columns})


def is_digits(c: Column | str) -> Column:
    """True when the text is made of ASCII digits only (no sign, dot or space)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(_DIGITS)
