"""Landed feed tables: one Parquet dataset per feed under a root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FEEDS = ("listings", "markets", "bar_responses", "news_feed")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


class Feeds:
    """Lazy handles on the four landed feeds of one data root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @property
    def listings(self) -> DataFrame:
        return read_table(self.spark, self.root, "listings")

    @property
    def markets(self) -> DataFrame:
        return read_table(self.spark, self.root, "markets")

    @property
    def bar_responses(self) -> DataFrame:
        return read_table(self.spark, self.root, "bar_responses")

    @property
    def news_feed(self) -> DataFrame:
        return read_table(self.spark, self.root, "news_feed")
