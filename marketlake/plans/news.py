"""News feed -> article and topic dimensions and the two bridge facts.

An article is identified by its URL.  The kept version of an article is its
earliest fetch (ties: window day, am, pm); later fetches, even revised ones,
never replace it.  Bridges are built from the kept version's nested arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import numeric_text, publish_date, publish_seconds
from marketlake.operators.asof import attach_asof
from marketlake.operators.dedupe import first_per_key, rank_in
from marketlake.operators.keys import assign_keys
from marketlake.plans.candles import company_intervals

# Preference among the fetch windows of one batch when fetch times tie.
WINDOW_ORDER = ("day", "am", "pm")
# The overall sentiment labels of the feed, from most bearish to most bullish.
SENTIMENT_LABELS = ("Bearish", "Somewhat-Bearish", "Neutral", "Somewhat-Bullish", "Bullish")
BULLISH_LABELS = ("Bullish", "Somewhat-Bullish")


def window_rank(c: Column | str = "fetch_window") -> Column:
    return rank_in(WINDOW_ORDER, c)


def fetch_tiebreak() -> Column:
    """Tells apart fetches of one URL that are equal in time and window."""
    return F.xxhash64("title", "time_published", "overall_sentiment_score", "overall_sentiment_label", "source",
                      "topics", "ticker_sentiment")


def kept_articles(feed: DataFrame, texts: bool = False) -> DataFrame:
    """The kept (first-fetched) row of every URL, with ``publish_date``.

    The summary and the authors, by far the largest columns, are left out and never read unless ``texts`` asks for
    them.  They then decide last between fetches that are equal in all else, so every other column is the same.
    """
    order = [F.col("fetched_at"), window_rank(), fetch_tiebreak()]
    if texts:
        order.append(F.xxhash64("summary", "authors"))
    else:
        feed = feed.drop("summary", "authors")
    return first_per_key(feed, ["url"], order).withColumn("publish_date", publish_date("time_published"))


def merge_news_windows(feed: DataFrame) -> DataFrame:
    """One row per (batch_date, url): windows seen, fetch count and the first fetch's fields."""
    first = F.min(F.struct(F.col("fetched_at"), window_rank().alias("w"), fetch_tiebreak().alias("h"),
                           F.col("title"), F.col("time_published"), F.col("overall_sentiment_score")))
    agg = feed.groupBy("batch_date", "url").agg(
        F.array_sort(F.collect_set("fetch_window")).alias("windows"),
        F.count(F.lit(1)).alias("fetches"),
        first.alias("_f"),
    )
    return agg.select(
        "batch_date", "url", "windows", "fetches",
        F.col("_f.title").alias("title"),
        F.col("_f.time_published").alias("time_published"),
        F.col("_f.overall_sentiment_score").alias("overall_sentiment_score"),
    )


DIM_NEWS_COLUMNS = (
    "new_id", "new_url", "new_title", "new_time_published", "new_authors", "new_summary", "new_source",
    "new_overall_sentiment_score", "new_overall_sentiment_label", "publish_date", "news_time_id",
)


def article_rows(kept: DataFrame, *also: str) -> DataFrame:
    """Kept articles under the dimension's column names, without keys, and without texts that ``kept`` lacks.

    ``also`` names further columns.
    """
    texts = [F.col(c).alias(f"new_{c}") for c in ("authors", "summary") if c in kept.columns]
    return kept.select(
        F.col("url").alias("new_url"),
        F.col("title").alias("new_title"),
        F.col("time_published").alias("new_time_published"),
        *texts,
        F.col("source").alias("new_source"),
        F.col("overall_sentiment_score").alias("new_overall_sentiment_score"),
        F.col("overall_sentiment_label").alias("new_overall_sentiment_label"),
        "publish_date",
        *also,
    )


def dim_news_rows(kept: DataFrame, dim_time: DataFrame, *also: str) -> DataFrame:
    """Article rows with the key of their publication date; ``also`` names further columns."""
    t = dim_time.select(F.col("date").alias("publish_date"), F.col("time_id").alias("news_time_id"))
    return article_rows(kept, *also).join(t, "publish_date", "left")


def article_keys(kept: DataFrame, key_start: int = 0) -> DataFrame:
    """(new_id, new_url, publish_date) of every kept article; reads none of its other columns."""
    keys = kept.select(F.col("url").alias("new_url"), "publish_date")
    return assign_keys(keys, "new_id", ["publish_date", "new_url"], key_start)


def load_dim_news(texts: DataFrame, keys: DataFrame, dim_time: DataFrame) -> DataFrame:
    """The article dimension from kept articles with their texts and ``article_keys``."""
    return dim_news_rows(texts, dim_time).join(keys.select("new_url", "new_id"), "new_url").select(*DIM_NEWS_COLUMNS)


def topic_names(feed: DataFrame) -> DataFrame:
    """Distinct non-null topic names of every row, with the first batch that carried each."""
    t = feed.select("batch_date", F.explode("topics").alias("e")).select(
        "batch_date", F.col("e.topic").alias("topic_name")
    )
    return t.where(F.col("topic_name").isNotNull()).groupBy("topic_name").agg(F.min("batch_date").alias("first_batch"))


def load_dim_topics(feed: DataFrame, key_start: int = 0) -> DataFrame:
    return assign_keys(topic_names(feed), "topic_id", ["first_batch", "topic_name"], key_start).select(
        "topic_id", "topic_name"
    )


def batch_topics(feed: DataFrame) -> DataFrame:
    """Topic vocabulary of each fetch batch with the number of distinct URLs carrying it."""
    t = feed.select("batch_date", "url", F.explode("topics").alias("e")).select(
        "batch_date", "url", F.col("e.topic").alias("topic")
    )
    return (
        t.where(F.col("topic").isNotNull())
        .groupBy("batch_date", "topic")
        .agg(F.count_distinct("url").alias("articles"))
    )


def topic_elements(kept: DataFrame) -> DataFrame:
    """(url, topic_name, relevance) of kept articles: valid elements, first per topic."""
    e = kept.select("url", "title", F.posexplode("topics").alias("pos", "e")).select(
        "url", "title", "pos", F.col("e.topic").alias("topic_name"),
        numeric_text(F.col("e.relevance_score")).alias("new_topic_relevance_score"),
    )
    e = e.where(F.col("topic_name").isNotNull() & F.col("new_topic_relevance_score").isNotNull())
    return first_per_key(e, ["url", "topic_name"], ["pos"]).drop("pos")


def topic_bridge_rows(kept: DataFrame, dim_news: DataFrame, dim_topics: DataFrame) -> DataFrame:
    e = topic_elements(kept)
    n = dim_news.select(F.col("new_url").alias("url"), F.col("new_id").alias("new_topic_new_id"), "publish_date")
    t = dim_topics.select("topic_name", F.col("topic_id").alias("new_topic_topic_id"))
    return e.join(n, "url").join(t, "topic_name").select(
        "new_topic_new_id", "new_topic_topic_id", "url", "topic_name", "new_topic_relevance_score", "publish_date"
    )


def load_fact_news_topics(kept: DataFrame, dim_news: DataFrame, dim_topics: DataFrame, key_start: int = 0) -> DataFrame:
    rows = topic_bridge_rows(kept, dim_news, dim_topics)
    return assign_keys(rows, "new_topic_id", ["url", "topic_name"], key_start).select(
        "new_topic_id", "new_topic_new_id", "new_topic_topic_id", "url", "topic_name", "new_topic_relevance_score"
    )


def _title_matches(elements: DataFrame, dim_news: DataFrame) -> DataFrame:
    """Fan each source element out to every article sharing its exact title."""
    n = dim_news.select(F.col("new_title").alias("title"), F.col("new_url").alias("url"))
    return elements.withColumnRenamed("url", "source_url").join(n, "title")


def load_fact_news_topics_by_title(kept: DataFrame, dim_news: DataFrame) -> DataFrame:
    """Compatibility topic bridge matched on title: k articles with one title give k rows per topic."""
    return _title_matches(topic_elements(kept), dim_news).select(
        "source_url", "url", "topic_name", "new_topic_relevance_score"
    )


def mention_elements(kept: DataFrame, *also: str) -> DataFrame:
    """(url, ticker, scores, label) of kept articles: numeric scores, first per ticker; ``also`` names further columns."""
    e = kept.select("url", "title", "publish_date", *also, F.posexplode("ticker_sentiment").alias("pos", "e")).select(
        "url", "title", "publish_date", *also, "pos",
        F.col("e.ticker").alias("ticker"),
        numeric_text(F.col("e.relevance_score")).alias("new_company_relevance_score"),
        numeric_text(F.col("e.ticker_sentiment_score")).alias("new_company_ticker_sentiment_score"),
        F.col("e.ticker_sentiment_label").alias("new_company_ticker_sentiment_label"),
    )
    e = e.where(
        F.col("ticker").isNotNull()
        & F.col("new_company_relevance_score").isNotNull()
        & F.col("new_company_ticker_sentiment_score").isNotNull()
    )
    return first_per_key(e, ["url", "ticker"], ["pos"]).drop("pos")


COMPANY_BRIDGE_VALUES = (
    "new_company_relevance_score", "new_company_ticker_sentiment_score", "new_company_ticker_sentiment_label",
)


def company_bridge_rows(kept: DataFrame, companies: DataFrame) -> DataFrame:
    """Mentions attached to the company version current at publication (misses drop)."""
    m = mention_elements(kept)
    return attach_asof(m, "ticker", "publish_date", company_intervals(companies), "company_ticket").select(
        "url", "title", "ticker", "company_id", *COMPANY_BRIDGE_VALUES, "publish_date"
    )


def load_fact_news_companies(kept: DataFrame, companies: DataFrame, key_start: int = 0) -> DataFrame:
    rows = company_bridge_rows(kept, companies)
    return assign_keys(rows, "new_company_id", ["url", "ticker"], key_start).select(
        "new_company_id", "url", "ticker", "company_id", *COMPANY_BRIDGE_VALUES
    )


def load_fact_news_companies_by_title(kept: DataFrame, companies: DataFrame, dim_news: DataFrame) -> DataFrame:
    rows = company_bridge_rows(kept, companies).drop("publish_date")
    return _title_matches(rows, dim_news).select("source_url", "url", "ticker", "company_id", *COMPANY_BRIDGE_VALUES)


def news_in_window(dim_news: DataFrame, day: str, window: str = "pm") -> DataFrame:
    """Articles published in ``day`` (whole), its ``am`` (00:00-12:00) or ``pm`` (12:01-23:59) half.

    Times are truncated to the minute and both ends are inclusive.
    """
    bounds = {"day": (0, 1439), "am": (0, 720), "pm": (721, 1439)}
    if window not in bounds:
        raise ValueError(f"window must be one of {sorted(bounds)}, got {window!r}")
    lo, hi = bounds[window]
    secs = publish_seconds("new_time_published")
    minute_of_day = F.floor(secs / 60) - F.unix_date(F.lit(day).cast("date")).cast("bigint") * 1440
    return dim_news.where(minute_of_day.between(lo, hi)).select(
        F.col("new_url").alias("url"), F.col("new_title").alias("title"), F.col("new_time_published").alias("time_published")
    )


def latest_news(dim_news: DataFrame, n: int = 1000) -> DataFrame:
    """The newest ``n`` articles by publication time, ties by URL; a top-k, not a full sort."""
    secs = publish_seconds("new_time_published")
    top = dim_news.select(
        secs.alias("_s"), F.col("new_url").alias("url"), F.col("new_title").alias("title"),
        F.col("new_time_published").alias("time_published"),
    ).orderBy(F.col("_s").desc_nulls_last(), F.col("url")).limit(n)


    w = Window.orderBy(F.col("_s").desc_nulls_last(), F.col("url"))
    return top.select(F.row_number().over(w).alias("rank"), "url", "title", "time_published")
