"""Session settings and the shared work folder.

Jobs that write tables put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), read from the running session.  On a cluster a
session without that setting is an error; only a single-machine session falls
back to a temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``).

    A single-machine session (``local[...]`` master) without one gets a fresh
    folder under the system temp directory; on a cluster the setting is
    required, because executors must all reach the folder.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        d = tempfile.mkdtemp(prefix="marketlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run's tables."""
    return os.path.join(shared_dir(spark), "marketlake", f"{purpose}-{uuid.uuid4().hex[:12]}")


def builder(app: str = "marketlake", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings the jobs are tuned for."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b
