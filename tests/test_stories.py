"""Stories and graph components against plain loops.  All texts are made up for the test."""

from __future__ import annotations

import random

from marketlake import jobs
from marketlake.plans.store import Store


def plain_roots(links):
    root = {n: n for link in links for n in link}
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = {n: low if r == high else r for n, r in root.items()}
    return {n: r for n, r in root.items() if n != r}


def plain_stories(articles):
    """Verdict and story of (url, time_published, summary) rows by comparing all pairs."""
    out, good = {}, []
    for url, time, text in sorted(articles, key=lambda a: (a[1] == "?", a[1], a[0])):
        words = (text or "").split()
        if len(words) < 20:
            out[url] = ("short", None)
        elif sum(any(c.isalpha() for c in w) for w in words) * 100 < 80 * len(words):
            out[url] = ("not_prose", None)
        else:
            low = [w.lower() for w in words]
            good.append((url, {tuple(low[i : i + 5]) for i in range(len(low) - 4)}))
    alike = [
        (i, j) for j in range(len(good)) for i in range(j) if 5 * len(good[i][1] & good[j][1]) >= 4 * len(good[i][1] | good[j][1])
    ]
    roots = plain_roots(alike)
    for i, (url, _) in enumerate(good):
        first = good[roots.get(i, i)][0]
        out[url] = ("kept" if first == url else "copy", first)
    return out


def test_landed_corpus_and_its_sentiment(spark, small_root, tmp_path):
    rows = jobs.news_corpus_pipeline(spark, small_root, str(tmp_path)).collect()
    got = {x["url"]: (x["verdict"], x["story_url"]) for x in rows}
    kept = jobs._model(spark, small_root).kept_texts
    partner = spark.read.parquet(f"{small_root}/partner_news.parquet")
    articles = {x["url"]: x for x in partner.orderBy("article_id", ascending=False).collect()} | {x["url"]: x for x in kept.collect()}
    assert len(rows) == len(got) and got == plain_stories([(u, x["time_published"], x["summary"]) for u, x in articles.items()])
    mentions = sum(
        len({e["ticker"] for e in x["ticker_sentiment"] or [] if e["ticker"] and e["relevance_score"] and e["ticker_sentiment_score"]})
        for u, x in articles.items() if got[u][0] == "kept"
    )
    stored = Store(spark, str(tmp_path)).read("story_sentiment")
    assert stored.groupBy().sum("mentions").first()[0] == mentions
    assert stored.count() == stored.select("ticker", "publish_date").distinct().count()
