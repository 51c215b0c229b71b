from __future__ import annotations

import datetime as dt

from marketlake.plans import news as N
from marketlake.plans.candles import calendar_dates, load_dim_time

FEED = (
    "url string, title string, time_published string, authors array<string>, summary string, source string, "
    "category_within_source string, source_domain string, "
    "topics array<struct<topic:string,relevance_score:string>>, overall_sentiment_score double, "
    "overall_sentiment_label string, ticker_sentiment array<struct<ticker:string,relevance_score:string,"
    "ticker_sentiment_score:string,ticker_sentiment_label:string>>, batch_date date, fetch_window string, "
    "fetched_at timestamp"
)
B = dt.date(2025, 3, 13)
AT = dt.datetime(2025, 3, 13, 0, 5)


def article(url, tp, title=None, topics=None, mentions=None, window="day", at=AT, score=0.1):
    # Made-up articles.
    return (url, title or f"title {url}", tp, ["A. Writer"], "Summary.", "Wire", "News", "wire.example",
            topics, score, "Neutral", mentions or [], B, window, at)


def test_window_edges_and_dedupe(spark):
    rows = [
        article("u1", "20250312T120030"),
        article("u1", "20250312T120030", window="am"),
        article("u2", "20250312T1201"),
        article("u3", "20250312T235959", window="pm", at=AT.replace(minute=1), score=0.9),
        article("u3", "20250312T235959", window="day", at=AT.replace(minute=1), score=0.2),
    ]
    feed = spark.createDataFrame(rows, FEED)
    kept = N.kept_articles(feed)
    dim = N.load_dim_news(N.kept_articles(feed, texts=True), N.article_keys(kept), load_dim_time(calendar_dates(kept.select("publish_date"))))
    assert dim.count() == 3
    assert dim.where("new_url = 'u3'").first()["new_overall_sentiment_score"] == 0.2
    am = {r["url"] for r in N.news_in_window(dim, "2025-03-12", "am").collect()}
    pm = {r["url"] for r in N.news_in_window(dim, "2025-03-12", "pm").collect()}
    assert am == {"u1"} and pm == {"u2", "u3"}
    merged = {r["url"]: r for r in N.merge_news_windows(feed).collect()}
    assert merged["u1"]["windows"] == ["am", "day"] and merged["u1"]["fetches"] == 2


def test_bridges_by_url_and_by_title(spark):
    t = [("Tech", "0.5"), ("Tech", "0.9"), (None, "0.3"), ("Energy", " "), ("Earnings", "0.7")]
    rows = [
        article("u1", "20250312T100000", title="Same", topics=t),
        article("u2", "20250312T110000", title="Same", topics=[]),
        article("u3", "20250312T110000", title="Other", topics=None),
    ]
    feed = spark.createDataFrame(rows, FEED)
    kept = N.kept_articles(feed)
    dim_time = load_dim_time(calendar_dates(kept.select("publish_date")))
    dim = N.load_dim_news(N.kept_articles(feed, texts=True), N.article_keys(kept), dim_time)
    topics = N.load_dim_topics(feed)
    assert sorted(r["topic_name"] for r in topics.collect()) == ["Earnings", "Energy", "Tech"]
    bridge = {(r["url"], r["topic_name"]): r["new_topic_relevance_score"]
              for r in N.load_fact_news_topics(kept, dim, topics).collect()}
    assert bridge == {("u1", "Tech"): 0.5, ("u1", "Earnings"): 0.7}
    fan = sorted((r["source_url"], r["url"], r["topic_name"]) for r in N.load_fact_news_topics_by_title(kept, dim).collect())
    assert fan == [("u1", "u1", "Earnings"), ("u1", "u1", "Tech"), ("u1", "u2", "Earnings"), ("u1", "u2", "Tech")]


def test_earlier_fetch_arriving_later_replaces_the_article_and_its_bridges(spark):
    from marketlake.plans.store import Store
    from marketlake.plans.warehouse import load_news_batch
    from marketlake.session import new_work_dir

    companies = spark.createDataFrame(
        [("c1", "ABC", False, dt.date(2025, 3, 3))],
        "company_id string, company_ticket string, company_is_delisted boolean, update_date date",
    )
    mention = [("ABC", "0.9", "0.4", "Bullish")]
    late = article("u1", "20250312T100000", topics=[("Tech", "0.5")], mentions=mention,
                   at=dt.datetime(2025, 3, 14, 0, 5), score=0.7)
    early = article("u1", "20250312T100000", topics=[("Energy", "0.8")], mentions=[("ABC", "0.2", "-0.3", "Bearish")],
                    at=dt.datetime(2025, 3, 13, 0, 5), score=0.1)
    other = article("u2", "20250312T110000", topics=[("Tech", "0.3")])
    store = Store(spark, new_work_dir(spark, "test-news-upsert"))
    load_news_batch(store, spark.createDataFrame([late, other], FEED), companies)
    key = store.read("dim_news").where("new_url = 'u1'").first()["new_id"]
    load_news_batch(store, spark.createDataFrame([early], FEED), companies)
    load_news_batch(store, spark.createDataFrame([late], FEED), companies)
    dim = {r["new_url"]: r for r in store.read("dim_news").collect()}
    assert len(dim) == 2 and dim["u1"]["new_id"] == key and dim["u1"]["new_overall_sentiment_score"] == 0.1
    topics = sorted((r["url"], r["topic_name"], r["new_topic_relevance_score"]) for r in store.read("fact_news_topics").collect())
    assert topics == [("u1", "Energy", 0.8), ("u2", "Tech", 0.3)]
    comp = [(r["url"], r["new_company_ticker_sentiment_label"]) for r in store.read("fact_news_companies").collect()]
    assert comp == [("u1", "Bearish")]
