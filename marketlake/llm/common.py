"""What several corpus operators share: the word rule and reliable intermediate tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.session import shared_dir

# A word is a run of characters other than space and the ASCII controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there.

    Later passes then neither repeat the work nor depend on the executors that did it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


SENT_ROWS = 1 << 21


def sent(few: DataFrame) -> DataFrame:
    """Send a stored table of short rows to all tasks if it has at most ``SENT_ROWS``; a larger one is joined by a shuffle.

    This spares a shuffle of what it is joined with, and a key that many rows share stays spread over the tasks.
    """
    return F.broadcast(few) if few.count() <= SENT_ROWS else few


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def join_same(left: DataFrame, right: DataFrame, columns: list[str], how: str = "inner") -> DataFrame:
    """Join on equal ``columns``, null equal to null; the result has the columns of ``left`` first."""
    renamed = right.withColumnsRenamed({c: f"_right_{c}" for c in columns})
    on = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_right_{c}")) for c in columns))
    return left.join(renamed, on, how).drop(*[f"_right_{c}" for c in columns])
