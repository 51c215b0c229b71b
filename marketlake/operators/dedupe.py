"""Keep one row per key under an explicit total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cs: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The first row of each key group under ``order`` (ascending unless a Column says otherwise).

    Expressed as ``row_number() == 1`` so that Catalyst plans a WindowGroupLimit:
    each map task keeps only its local winner per key before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: Sequence[Column | str] = ()) -> DataFrame:
    """Newest row per key by ``ts``; ``tiebreak`` orders rows with equal stamps."""
    return first_per_key(df, keys, [F.col(ts).desc(), *_cols(tiebreak)])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row duplicates removed (a hash aggregate with map-side combine)."""
    return df.distinct()


def rank_in(order: Sequence[str], c: Column | str) -> Column:
    """Position of a text in a fixed preference list; unknown values rank last."""
    c = F.col(c) if isinstance(c, str) else c
    expr = F.lit(len(order))
    for i, v in reversed(list(enumerate(order))):
        expr = F.when(c == v, F.lit(i)).otherwise(expr)
    return expr
