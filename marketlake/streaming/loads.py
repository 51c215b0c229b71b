"""Streaming versions of the daily loads.

Sources are Parquet (or JSON) files landing in a folder; Structured
Streaming tracks which files it has processed in its checkpoint, so a
restarted query resumes where it stopped.  Loads run with
``trigger(availableNow=True)``: everything present is processed in bounded
micro-batches, then the query stops, which suits a scheduled daily run.

* ``ingest_files``: append new rows to a lake table partitioned by a date
  column; the file sink's commit log makes each micro-batch exactly-once.
* ``stream_into_warehouse``: ``foreachBatch`` calls the same rerun-safe batch
  loaders as the batch jobs, so a replayed micro-batch changes nothing and
  the final tables equal the batch results in any arrival order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def file_stream(
    spark: SparkSession, folder: str, schema, pattern: str | None = None, files_per_batch: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """A stream of the rows of files arriving in ``folder`` (optionally matching a glob)."""
    r = spark.readStream.schema(schema).format(fmt)
    if pattern:
        r = r.option("pathGlobFilter", pattern)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.load(folder)


def ingest_files(stream: DataFrame, lake_path: str, partition_col: str, checkpoint: str) -> StreamingQuery:
    """Append the stream to a Parquet lake table partitioned by ``partition_col``; runs to completion."""
    q = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(partition_col)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(lake_path)
    )
    q.awaitTermination()
    return q


def stream_into_warehouse(
    stream: DataFrame, load_batch: Callable[[DataFrame], None], checkpoint: str
) -> StreamingQuery:
    """Run ``load_batch`` on every micro-batch (idempotent loads make replays harmless)."""

    def each(batch: DataFrame, batch_id: int) -> None:
        load_batch(batch)

    q = (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q
