"""The newest snapshot is read with a date filter that reaches the scan."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.sources.tables import Feeds


def test_only_the_newest_snapshot_is_scanned(spark, small_root):
    listings = Feeds(spark, small_root).listings
    newest = listings.agg(F.max("snapshot_date")).first()[0]
    got = jobs.read_latest_snapshot(spark, small_root)
    assert {r[0] for r in got.select("snapshot_date").distinct().collect()} == {newest}
    assert got.count() == listings.where(F.col("snapshot_date") == F.lit(newest)).count()
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert f"EqualTo(snapshot_date,{newest})" in plan and "Join" not in plan
