"""As-of attachment: the version of an entity current on a given date.

Versions are few per entity, so the validity intervals are built on the small
side with a window partitioned by entity; the big side then joins once on the
entity key with a range condition and needs no second shuffle to pick a winner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_intervals(versions: DataFrame, key: str, since: str, version_id: str) -> DataFrame:
    """One row per (key, since) with the winning version and its end.

    Among versions starting on the same day the highest ``version_id`` wins.
    Returns ``key, valid_from, valid_to (exclusive, null = open), version_id``.
    """
    winners = versions.groupBy(key, since).agg(F.max(version_id).alias(version_id))
    nxt = F.lead(since).over(Window.partitionBy(key).orderBy(since))
    return winners.select(
        F.col(key), F.col(since).alias("valid_from"), nxt.alias("valid_to"), F.col(version_id)
    )


def attach_asof(facts: DataFrame, fact_key: str, fact_date: str, intervals: DataFrame, key: str) -> DataFrame:
    """Inner-join each fact to the interval that contains its date (facts without one drop)."""
    iv = intervals.withColumnRenamed(key, "_asof_key")
    cond = (
        (F.col(fact_key) == F.col("_asof_key"))
        & (F.col(fact_date) >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col(fact_date) < F.col("valid_to")))
    )
    return facts.join(iv, cond, "inner").drop("_asof_key", "valid_from", "valid_to")
