"""Relational databases over JDBC: partitioned reads and batched appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Read a table (or ``(SELECT ...) alias``) in parallel slices of ``partition_column``."""
    r = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    if partition_column is not None:
        r = (
            r.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return r.load()


def write_jdbc(df: DataFrame, url: str, table: str, batchsize: int = 10_000, properties: dict | None = None) -> None:
    """Append rows by column name, in batches, one connection per task."""
    w = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table).option("batchsize", batchsize)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()
