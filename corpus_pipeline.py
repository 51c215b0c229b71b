"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and shard ``<root>/documents.parquet``.

Every stage takes (spark, docs, root) and works on all that the stage before it kept.  ``run`` stores each
stage's result as Parquet under the shared checkpoint folder and reads it back for the next one, so a failed
run never repeats more than one stage's work in memory and no stage depends on lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm import decontamination, mixing, near_duplicates, quality, sharding
from marketlake.session import new_work_dir
from marketlake.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that break a quality rule go."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return near_duplicates.drop_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that quote a benchmark item go."""
    return decontamination.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents are repeated or sampled until the sources have their target weights."""
    return mixing.mix(docs, mixing.rotating_weights())


def split_into_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document gets a shard of near-equal bytes and a slot in it."""
    return sharding.shard(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
    ("sharding", split_into_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The sharded corpus: the columns of documents with ``shard`` and ``slot``."""
    docs = read_table(spark, root, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
