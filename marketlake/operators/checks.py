"""Table constraints expressed as data checks that return offending rows.

Parquet tables do not enforce NOT NULL, keys or references, so each rule is an
operator: rows that break it come back with the reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def broken_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """Ordered array of the names of the rules whose condition is true."""
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
        lambda x: x.isNotNull(),
    )


def check_columns(df: DataFrame, id_cols: Sequence[str], rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Rows breaking at least one rule, with ``rules``: the ordered list of broken ones.

    A rule's condition must be true when the row is bad; a null condition passes.
    """
    safe = [(n, F.coalesce(c, F.lit(False))) for n, c in rules]
    return df.select(*id_cols, broken_rules(safe).alias("rules")).where(F.size("rules") > 0)


def check_unique(df: DataFrame, keys: Sequence[str], id_col: str | None = None) -> DataFrame:
    """Key values carried by more than one row, with their row count (and sorted ids)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if id_col:
        aggs.append(F.array_sort(F.collect_set(id_col)).alias("ids"))
    return df.groupBy(*keys).agg(*aggs).where(F.col("rows") > 1)


def check_references(child: DataFrame, parent: DataFrame, on: Sequence[tuple[str, str]]) -> DataFrame:
    """Child rows whose non-null foreign key matches no parent row."""
    cond = None
    for c, p in on:
        e = child[c] == parent[p]
        cond = e if cond is None else cond & e
    nonnull = None
    for c, _ in on:
        e = F.col(c).isNotNull()
        nonnull = e if nonnull is None else nonnull & e
    return child.where(nonnull).join(parent, cond, "left_anti")
