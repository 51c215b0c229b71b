"""Small relational helpers: ad hoc selections, previews, unions and key profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_rows(df: DataFrame, column: str, value, equal: bool = True) -> DataFrame:
    """``column = value`` or ``column != value``; the inequality keeps nulls (null differs from any value)."""
    c = F.col(column)
    return df.where(c.eqNullSafe(F.lit(value)) if equal else ~c.eqNullSafe(F.lit(value)))


def preview(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows under ``order``: a top-k, not a full sort."""
    return df.orderBy(*order).limit(n)


def union_feeds(*dfs: DataFrame) -> DataFrame:
    """Concatenate feeds by column name, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def key_profile(df: DataFrame, key: str, complete: Sequence[str]) -> DataFrame:
    """Rows, distinct non-null keys, rows whose key is null, and rows complete in ``complete``."""
    done = None
    for c in complete:
        e = F.col(c).isNotNull()
        done = e if done is None else done & e
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(key).alias("distinct_keys"),
        F.count(F.when(F.col(key).isNull(), 1)).alias("null_keys"),
        F.count(F.when(done, 1)).alias("complete_rows"),
    )
