from __future__ import annotations

import datetime as dt
import json

from marketlake.functions.dates import batch_dates, truncate_time
from marketlake.operators.basic import filter_rows, key_profile, preview, union_feeds
from marketlake.sources.payloads import read_market_feed, read_news_feed


def test_filter_rows_inequality_keeps_nulls(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "x string")
    assert sorted(r[0] or "" for r in filter_rows(df, "x", "a", equal=False).collect()) == ["", "b"]
    assert [r[0] for r in filter_rows(df, "x", "a").collect()] == ["a"]


def test_preview_union_and_profile(spark):
    a = spark.createDataFrame([(3, "c"), (1, "a")], "k int, v string")
    b = spark.createDataFrame([(2, None), (None, "z"), (1, "a")], "k int, v string")
    u = union_feeds(a, b)
    assert u.count() == 5
    assert [r["k"] for r in preview(u.where("k IS NOT NULL"), 2, ["k"]).collect()] == [1, 1]
    p = key_profile(u, "k", ["k", "v"]).first()
    assert (p["rows"], p["distinct_keys"], p["null_keys"], p["complete_rows"]) == (5, 3, 1, 3)


def test_payload_unwrapping(spark):
    # Made-up API payloads.
    news = json.dumps({"feed": [{"title": "t", "url": "u", "time_published": "20250312T101500",
                                 "topics": [{"topic": "Tech", "relevance_score": "0.5"}]}]})
    markets = json.dumps({"markets": [{"market_type": "Equity", "region": "Japan", "primary_exchanges": "Tokyo"}]})
    df = spark.createDataFrame([(1, news), (2, '{"feed": []}'), (3, '{"oops'), (4, None), (5, markets)], "id int, body string")
    n = read_news_feed(df, keep=("id",)).collect()
    assert [(r["id"], r["url"], r["topics"][0]["topic"]) for r in n] == [(1, "u", "Tech")]
    m = read_market_feed(df).collect()
    assert [(r["region"], r["primary_exchanges"]) for r in m] == [("Japan", "Tokyo")]


def test_batch_dates_and_truncation(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 12, 15, 30),)], "ts timestamp")
    b = batch_dates("2025-03-01")
    r = df.select(*[v.alias(k) for k, v in b.items()], truncate_time("ts", "month").alias("m")).first()
    assert (r["day"], r["dashed"], r["underscored"], r["from_stamp"], r["to_stamp"]) == (
        dt.date(2025, 2, 28), "2025-02-28", "2025_02_28", "20250228T0000", "20250228T2359")
    assert r["m"] == dt.datetime(2025, 3, 1)
