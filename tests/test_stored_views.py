"""Views of a stored warehouse read what is stored, and only the partitions they need."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.plans.store import Store, rewrite_partitions
from marketlake.schemas import TABLES


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("warehouse")))
    days = [(key, dt.date(2025, 3, key)) for key in (1, 2, 3)]
    dates = spark.createDataFrame(days, "time_id bigint, date date")
    for name, known in (
        ("dim_time", dates),
        ("fact_candles", dates.select(F.col("time_id").alias("candle_id"), F.lit("AAA").alias("ticker"),
                                      F.col("time_id").alias("candles_time_id"), F.col("date").alias("trade_date"))),
    ):
        empty = spark.createDataFrame([], TABLES[name][0])
        store.append(name, empty.unionByName(known, allowMissingColumns=True))
    return store.root


def test_a_calendar_key_reads_one_partition(spark, stored):
    got = jobs.candles_view(spark, None, "2", store_root=stored)
    assert [(r["candle_id"], r["trade_date"]) for r in got.collect()] == [(2, dt.date(2025, 3, 2))]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(trade_date" in plan and "2025-03-02" in plan


def test_unknown_and_invalid_keys(spark, stored):
    assert jobs.candles_view(spark, None, store_root=stored).count() == 3
    assert jobs.candles_view(spark, None, "99", store_root=stored).count() == 0
    with pytest.raises(ValueError):
        jobs.candles_view(spark, None, "2nd", store_root=stored)


def test_a_warehouse_without_articles_shows_none(spark, stored):
    assert jobs.news_view(spark, None, store_root=stored).count() == 0


def test_companies_come_from_the_store(spark, stored):
    store = Store(spark, stored)
    assert jobs.company_view(spark, None, store_root=stored).count() == 0
    one = spark.createDataFrame([(1, "AAA")], "company_key bigint, company_ticket string")
    store.append("dim_companies", store.read_or_empty("dim_companies").unionByName(one, allowMissingColumns=True))
    got = jobs.company_view(spark, None, store_root=stored).collect()
    assert [(r["company_key"], r["company_ticket"]) for r in got] == [(1, "AAA")]


def test_only_the_given_partitions_are_rewritten(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    day = lambda n: n and dt.date(2025, 3, n)
    rejects = lambda *rows: spark.createDataFrame(
        [(day(n), name, None, None, None, "made up") for n, name in rows], TABLES["company_rejects"][0]
    )
    store.append("company_rejects", rejects((1, "a"), (2, "b"), (3, "c"), (None, "d"), (None, "e")))
    untouched = {p.name for p in (tmp_path / "company_rejects" / "snapshot_date=2025-03-01").iterdir()}
    old = store.read("company_rejects")
    snapshots = old.where("snapshot_date IS NULL OR snapshot_date > '2025-03-01'").select("snapshot_date")
    rewrite_partitions(store, "company_rejects", snapshots, old.where("id NOT IN ('b', 'c', 'd')"), rejects((3, "f")))
    assert sorted(r["id"] for r in store.read("company_rejects").collect()) == ["a", "e", "f"]
    assert {p.name for p in (tmp_path / "company_rejects" / "snapshot_date=2025-03-01").iterdir()} == untouched
