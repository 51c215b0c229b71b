"""File sources: JSON feeds, dated snapshots and the newest landed file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_json_array(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Files holding one JSON array each; ``[]`` gives no rows."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).json(path)


def newest_file(spark: SparkSession, folder: str, pattern: str = "*") -> str | None:
    """Path of the most recently modified file of ``folder`` (ties: greatest path).

    Only path and modification time are selected, so no file content is read;
    the single winning path is the only value returned to the driver.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select("path", "modificationTime")
    )
    row = listing.orderBy(F.col("modificationTime").desc(), F.col("path").desc()).limit(1).first()
    return None if row is None else row["path"]


def latest_snapshot(df: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Rows of the newest snapshot only (partition pruning applies to partitioned stores)."""
    newest = df.agg(F.max(date_col).alias("_newest"))
    return df.join(F.broadcast(newest), F.col(date_col) == F.col("_newest")).drop("_newest")


def with_source_file(df: DataFrame) -> DataFrame:
    """Tag each row with the file it was read from."""
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def read_listing_feed(spark: SparkSession, paths: list[str], schema: StructType | str) -> DataFrame:
    """Listings of several exchange files (JSON arrays) as one frame; repeats are kept."""
    return spark.read.schema(schema).option("multiLine", True).json(paths)


def json_to_parquet(spark: SparkSession, src: str, dst: str, schema: StructType | str) -> int:
    """Convert JSON-array feed files to Parquet, nesting kept; an empty feed writes nothing.

    Returns the number of rows written.
    """
    df = read_json_array(spark, src, schema)
    if df.isEmpty():
        return 0
    df.write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst).count()
