"""Loads that are interrupted, repeated or get their feeds in another order give the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.functions.text import is_digits
from marketlake.plans import warehouse as W
from marketlake.plans.store import Store
from marketlake.sources.tables import Feeds

MASTER = ("regions", "exchanges", "industries", "sic_industries", "companies", "company_rejects")


def rows(store, name, keyless=False):
    df = store.read(name)
    columns = [c for c in df.columns if not (keyless and c == store.key(name))]
    return sorted(map(str, df.select(*columns).collect()))


@pytest.fixture(scope="module")
def feeds(spark, small_root):
    return Feeds(spark, small_root)


@pytest.fixture(scope="module")
def master(spark, feeds, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("whole")))
    W.load_master_batch(store, feeds.listings, feeds.markets)
    return store


@pytest.mark.parametrize("first", ["markets", "listings", "half"])
def test_feeds_of_a_date_may_come_in_any_order(spark, feeds, master, tmp_path, first):
    store = Store(spark, str(tmp_path))
    part = {"markets": F.lit(False), "listings": F.lit(True), "half": F.crc32("id") % 2 == 0}[first]
    W.load_master_batch(store, feeds.listings.where(part), feeds.markets.where(F.lit(first != "listings")))
    W.load_master_batch(store, feeds.listings, feeds.markets)
    if first != "half":
        for name in MASTER:
            assert rows(store, name, keyless=True) == rows(master, name, keyless=True), name
    before = {name: rows(store, name) for name in MASTER}
    W.load_master_batch(store, feeds.listings, feeds.markets)
    assert before == {name: rows(store, name) for name in MASTER}


def test_a_news_load_that_failed_half_way_is_completed(spark, feeds, master, tmp_path, monkeypatch):
    companies, tables = master.read("companies"), ("dim_news", "fact_news_topics", "fact_news_companies")
    whole, broken = Store(spark, str(tmp_path / "whole")), Store(spark, str(tmp_path / "broken"))
    W.load_news_batch(whole, feeds.news_feed, companies)
    complete = W._complete_bridge

    def fail(store, name, *rest):
        if name == failing:
            raise OSError("lost connection")
        complete(store, name, *rest)

    for failing in ("fact_news_topics", "fact_news_companies"):
        monkeypatch.setattr(W, "_complete_bridge", fail)
        with pytest.raises(OSError):
            W.load_news_batch(broken, feeds.news_feed, companies)
    monkeypatch.setattr(W, "_complete_bridge", complete)
    for _ in range(2):
        W.load_news_batch(broken, feeds.news_feed, companies)
        assert all(rows(broken, t) == rows(whole, t) for t in tables)


def test_a_job_sees_files_landed_since_the_last_one(spark, feeds, tmp_path):
    news = feeds.news_feed.select("*").where("fetch_window = 'day'")
    news.write.parquet(str(tmp_path / "news_feed.parquet"))
    before = jobs.sentiment_label_mix(spark, str(tmp_path)).agg(F.sum("articles")).first()[0]
    news.limit(3).withColumn("url", F.concat("url", F.lit("/new"))).write.mode("append").parquet(str(tmp_path / "news_feed.parquet"))
    assert jobs.sentiment_label_mix(spark, str(tmp_path)).agg(F.sum("articles")).first()[0] == before + 3


def test_digits_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("12",), ("12\n",), ("",)], "c string")
    assert [r[0] for r in df.select(is_digits("c")).collect()] == [True, False, False]
