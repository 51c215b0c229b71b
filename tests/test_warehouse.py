"""Stored loads agree with the direct (from-scratch) model, are rerun-safe,
and a full refresh restarts keys at 1 with every foreign key resolving."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketlake.plans import warehouse as W
from marketlake.plans.model import Model
from marketlake.plans.store import Store
from marketlake.schemas import WAREHOUSE_TABLES
from marketlake.session import new_work_dir

NATURAL = {
    "dim_time": (["date"], ["day_of_week", "month", "quarter", "year"]),
    "dim_companies": (["company_ticket", "company_is_delisted"], ["listing_id", "company_name", "company_region_name",
                                                                  "company_sic_industry", "company_time_stamp"]),
    "dim_topics": (["topic_name"], []),
    "dim_news": (["new_url"], ["new_title", "new_time_published", "new_summary", "new_overall_sentiment_score",
                               "publish_date"]),
    "fact_candles": (["ticker", "trade_date"], ["company_id", "candle_volume", "candle_close", "candle_time_stamp",
                                                "candle_is_otc"]),
    "fact_news_topics": (["url", "topic_name"], ["new_topic_relevance_score"]),
    "fact_news_companies": (["url", "ticker"], ["company_id", "new_company_ticker_sentiment_score",
                                                "new_company_ticker_sentiment_label"]),
}


def natural_rows(df, name):
    keys, vals = NATURAL[name]
    return sorted(tuple(r) for r in df.select(*keys, *vals).collect())


@pytest.fixture(scope="module")
def built(spark, small_root):
    m = Model.from_root(spark, small_root)
    store = Store(spark, new_work_dir(spark, "test-wh"))
    W.build_warehouse(store, m.listings, m.markets, m.bar_responses, m.news_feed, batch_days=10)
    return m, store


def test_incremental_build_equals_direct_model(built):
    m, store = built
    for name in WAREHOUSE_TABLES:
        assert natural_rows(store.read(name), name) == natural_rows(m.table(name), name), name


def test_rerun_changes_nothing(built):
    m, store = built
    before = {n: sorted(tuple(r) for r in store.read(n).collect()) for n in WAREHOUSE_TABLES}
    W.build_warehouse(store, m.listings, m.markets, m.bar_responses, m.news_feed, batch_days=30)
    after = {n: sorted(tuple(r) for r in store.read(n).collect()) for n in WAREHOUSE_TABLES}
    assert before == after


def test_full_refresh_restarts_keys_and_resolves_foreign_keys(spark, built):
    m, store = built
    out = {r["table"]: r for r in W.full_refresh(store, m).collect()}
    for name, r in out.items():
        assert r["min_key"] == 1 and r["max_key"] == r["rows"], name
    assert out["fact_candles"]["rows"] == m.fact_candles.count()
    facts = store.read("fact_candles")
    assert facts.join(store.read("dim_time"), F.col("candles_time_id") == F.col("time_id"), "left_anti").count() == 0
    assert facts.join(store.read("companies"), "company_id", "left_anti").count() == 0
    nt = store.read("fact_news_topics")
    assert nt.join(store.read("dim_news"), F.col("new_topic_new_id") == F.col("new_id"), "left_anti").count() == 0
    assert nt.join(store.read("dim_topics"), F.col("new_topic_topic_id") == F.col("topic_id"), "left_anti").count() == 0


def test_streamed_candles_equal_batch_in_any_arrival_order(spark, small_root, tmp_path):
    from marketlake.streaming.loads import stream_into_warehouse

    m = Model.from_root(spark, small_root)
    # Land the responses as one file per response, newest first, so refetches arrive before originals.
    landing = str(tmp_path / "landing")
    ids = [r[0] for r in m.bar_responses.select("response_id").orderBy(F.desc("fetched_at")).collect()]
    for i, rid in enumerate(ids):
        m.bar_responses.where(F.col("response_id") == rid).coalesce(1).write.parquet(os.path.join(landing, f"f{i:04d}"))
    store = Store(spark, new_work_dir(spark, "test-stream"))
    companies = m.companies
    stream = spark.readStream.schema(m.bar_responses.schema).option("maxFilesPerTrigger", 5).option(
        "recursiveFileLookup", "true").parquet(landing)
    ckpt = str(tmp_path / "ckpt")
    stream_into_warehouse(stream, lambda b: W.load_bar_batch(store, b, companies), ckpt)
    got = natural_rows(store.read("fact_candles"), "fact_candles")
    assert got == natural_rows(m.fact_candles, "fact_candles")
    # restart: nothing new arrives, nothing changes
    stream_into_warehouse(stream, lambda b: W.load_bar_batch(store, b, companies), ckpt)
    assert natural_rows(store.read("fact_candles"), "fact_candles") == got


def test_ingest_restart_adds_nothing_twice(spark, small_root, tmp_path):
    from marketlake import jobs

    lake, ckpt = str(tmp_path / "lake"), str(tmp_path / "ckpt")
    first = jobs.ingest_new_bar_files(spark, small_root, lake=lake, checkpoint=ckpt)
    n = first.count()
    again = jobs.ingest_new_bar_files(spark, small_root, lake=lake, checkpoint=ckpt)
    assert again.count() == n == Model.from_root(spark, small_root).bar_responses.count()
    assert again.select("response_id").distinct().count() == n


def test_upsert_moving_a_row_clears_its_emptied_partition_only(spark, monkeypatch):
    import datetime as dt

    from marketlake.plans.store import upsert

    store = Store(spark, new_work_dir(spark, "test-upsert"))
    cols = ("new_id bigint, new_url string, new_title string, new_time_published string, new_authors array<string>, "
            "new_summary string, new_source string, new_overall_sentiment_score double, "
            "new_overall_sentiment_label string, news_time_id bigint, fetched_at timestamp, fetch_rank int, "
            "fetch_hash bigint, publish_date date")

    def rows(*r):
        return spark.createDataFrame(list(r), cols).drop("new_id")

    def row(url, day, at):
        # Made-up article rows.
        return (None, url, "t", "x", [], "s", "src", 0.1, "Neutral", None, at, 0, 0, day)

    def load(*r):
        upsert(store, "dim_news", rows(*r), ["new_url"], ["fetched_at", "fetch_rank", "fetch_hash"], ["publish_date", "new_url"])

    d1, d2, d3 = (dt.date(2025, 3, day) for day in (1, 2, 3))
    late = dt.datetime(2025, 3, 3)
    load(row("a", d1, late), row("b", d2, late), row("c", d3, late))
    untouched = os.path.join(store.path("dim_news"), f"publish_date={d3}")
    files = sorted(os.listdir(untouched))
    # An earlier fetch of "a" dated d2: "a" moves out of d1, which becomes empty.
    moved = row("a", d2, dt.datetime(2025, 3, 2))
    with monkeypatch.context() as broken:
        broken.setattr(Store, "empty_partition", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load(moved)
    load(moved)  # the retry of a load that failed before it cleared the old place
    got = sorted((r["new_url"], r["publish_date"], r["new_id"]) for r in store.read("dim_news").collect())
    assert got == [("a", d2, 1), ("b", d2, 2), ("c", d3, 3)]
    assert sorted(os.listdir(untouched)) == files


def _bridge_row(url, day, topic="t"):
    # A made-up topic of an article.
    return (None, 1, 1, url, topic, 0.5, day)


def test_new_rows_continue_the_stored_keys_without_gaps(spark):
    import datetime as dt

    from marketlake.plans.store import upsert
    from marketlake.schemas import TABLES

    store = Store(spark, new_work_dir(spark, "test-keys"))

    def load(*tickers, at=dt.datetime(2025, 3, 2)):
        # Made-up candles of one day.
        day = dt.date(2025, 3, 1)
        rows = [(None, t, "c", 1, 1, 1.0, 1.0, 1.0, 1.0, 1.0, "0", 1, None, at, 1, 0, day) for t in tickers]
        upsert(store, "fact_candles", spark.createDataFrame(rows, TABLES["fact_candles"][0]).drop("candle_id"),
               ["ticker", "trade_date"], ["fetched_at", "response_id", "pos"], ["trade_date", "ticker"])
        return {r["ticker"]: (r["candle_id"], r["fetched_at"].day) for r in store.read("fact_candles").collect()}

    assert load("B", "D") == {"B": (1, 2), "D": (2, 2)}
    # Of these A, C and E are new, B and D are stored already and now come from an earlier fetch.
    assert load("A", "B", "C", "D", "E", at=dt.datetime(2025, 3, 1)) == {
        "B": (1, 1), "D": (2, 1), "A": (3, 1), "C": (4, 1), "E": (5, 1)
    }


def test_stored_rows_are_sought_in_their_partitions(spark):
    import datetime as dt

    from marketlake.plans.store import partitions_of, replace_rows_of, within_partitions
    from marketlake.schemas import TABLES

    store, schema, name = Store(spark, new_work_dir(spark, "test-bridge")), TABLES["fact_news_topics"][0], "fact_news_topics"
    d1, d2 = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    rows = lambda *r: spark.createDataFrame([_bridge_row(*x) for x in r], schema).drop("new_topic_id")
    urls = lambda *u: spark.createDataFrame([(x,) for x in u], "url string")
    assert partitions_of(store, name, urls("a"), "url") == []
    replace_rows_of(store, name, urls("a", "b", "c"), "url", rows(("a", d1), ("b", d2), ("c", None)), ["url"])
    assert partitions_of(store, name, urls("new"), "url") == []
    found = partitions_of(store, name, urls("a", "c", "new"), "url")
    assert set(found) == {d1, None}
    assert {r["url"] for r in within_partitions(store, name, found).collect()} == {"a", "c"}
    replace_rows_of(store, name, urls("a", "c"), "url", rows(("a", d2), ("c", None, "u")), ["url"], found)
    assert {(r["url"], r["publish_date"], r["topic_name"]) for r in store.read(name).collect()} == {
        ("a", d2, "t"), ("b", d2, "t"), ("c", None, "u")
    }


def test_a_batch_reads_its_own_dates(spark, small_root):
    feed = Model.from_root(spark, small_root).news_feed
    stored = W.by_date(feed, "batch_date")
    assert stored.schema == feed.schema
    assert stored.exceptAll(feed).isEmpty() and feed.exceptAll(stored).isEmpty()
    first = feed.agg(F.min("batch_date")).first()[0]
    plan = stored.where(F.col("batch_date") == first)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch_date" in plan
    assert W.by_date(feed.limit(0), "batch_date").isEmpty()
