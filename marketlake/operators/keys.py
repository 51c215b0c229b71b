"""Dense surrogate keys without a single-task global sort.

A global ``row_number()`` runs in one task.  Instead the rows are range
partitioned on the key order (Spark samples the boundaries, so partitions are
balanced even when one value of a leading column is hot, as long as the order
is total), each partition is sorted and its rows are counted off in the same
task, and every place is offset by the sizes of the partitions before it.  The
size table has one row per partition, so broadcasting it is bounded whatever
the data size.

The result equals ``ROW_NUMBER() OVER (ORDER BY order)`` plus ``start_after``:
it depends only on the data, never on how Spark partitioned it.  The size
pass and the numbering pass must read the same range partitions, so the placed
rows are checkpointed (reliably, into the session's checkpoint folder): both
passes read the same files even if an executor is lost in between.  Relying
on exchange reuse instead is not safe, because column pruning narrows the
size pass and Spark then plans (and samples) a second range exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import shared_dir


def _shared(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    shared_dir(spark)
    return df.checkpoint(eager=True)


def assign_keys(
    df: DataFrame,
    key_col: str,
    order: Sequence[str],
    start_after: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key_col`` = ``start_after`` + rank of the row in ``order`` (1-based).

    ``order`` must be a total order on the rows (usually the natural key),
    ascending with nulls first.
    """
    return number_rows(in_key_order(df, order, partitions), key_col, start_after)


def in_key_order(df: DataFrame, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """The rows stored in range partitions of ``order``, each with its partition and place there, for ``number_rows``.

    Without ``partitions`` Spark merges neighbouring small ones, so a few rows don't cost hundreds of tasks and files.
    """
    ordered = [F.col(c).asc_nulls_first() for c in order]
    ranges = df.repartitionByRange(partitions, *ordered) if partitions else df.repartitionByRange(*ordered)
    # Within a partition the ids are consecutive, in the order of its sorted rows.
    placed = {"_kp": F.spark_partition_id(), "_kr": F.monotonically_increasing_id()}
    return _shared(ranges.sortWithinPartitions(*ordered).withColumns(placed))


def number_rows(placed: DataFrame, key_col: str, start_after: int = 0) -> DataFrame:
    """Key the rows of ``in_key_order``; all of them, as a filter would leave gaps."""
    sizes = placed.groupBy("_kp").agg(F.count(F.lit(1)).alias("_kn"), F.min("_kr").alias("_k0"))
    running = Window.orderBy("_kp").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_kp", "_k0", F.coalesce(F.sum("_kn").over(running), F.lit(0)).alias("_ko"))
    return (
        placed.join(F.broadcast(offsets), "_kp")
        .withColumn(key_col, (F.lit(int(start_after) + 1) + F.col("_ko") + F.col("_kr") - F.col("_k0")).cast("bigint"))
        .drop("_kp", "_k0", "_ko", "_kr")
    )


def max_key(df: DataFrame | None, key_col: str) -> int:
    """Highest key stored so far (0 for an empty or missing table): one scalar aggregate."""
    if df is None:
        return 0
    v = df.agg(F.max(key_col)).first()[0]
    return int(v or 0)
