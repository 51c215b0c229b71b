"""Data-quality reports: rule checks, profiles, revisions, corrections and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import publish_date, publish_seconds, utc_date_of_instant
from marketlake.operators.checks import check_columns, check_unique
from marketlake.plans.master import clean_listings, company_candidates
from marketlake.plans.news import SENTIMENT_LABELS, window_rank, fetch_tiebreak


def bar_quality_checks(daily_bars: DataFrame) -> DataFrame:
    """Daily bars breaking price or volume consistency, with every broken rule in order."""
    o, h, l, c, vw, v = (F.col(x) for x in ("open", "high", "low", "close", "volume_weighted", "volume"))
    rules = [
        ("high_below_low", h < l),
        ("open_outside_range", (o < l) | (o > h)),
        ("close_outside_range", (c < l) | (c > h)),
        ("vwap_outside_range", (vw < l) | (vw > h)),
        ("nonpositive_volume", v <= 0),
        ("nonpositive_price", (o <= 0) | (h <= 0) | (l <= 0) | (c <= 0)),
    ]
    return check_columns(daily_bars, ["ticker", "trade_date"], rules)


def news_column_checks(dim_news: DataFrame) -> DataFrame:
    """Articles breaking the article table's column rules, rules in fixed order."""
    tp = F.col("new_time_published")
    s = F.col("new_overall_sentiment_score")
    lab = F.col("new_overall_sentiment_label")
    rules = [
        ("title_null", F.col("new_title").isNull()),
        ("time_published_null", tp.isNull()),
        ("time_published_length", F.length(tp) != 15),
        ("time_published_format", ~((F.length(tp) == 15) & publish_seconds(tp).isNotNull())),
        ("score_null", s.isNull()),
        ("score_range", (s < -1) | (s > 1)),
        ("label_null", lab.isNull()),
        ("label_unknown", ~lab.isin(*SENTIMENT_LABELS)),
    ]
    return check_columns(dim_news, [F.col("new_url").alias("url")], rules)


def unresolved_mentions(kept: DataFrame, companies: DataFrame) -> DataFrame:
    """Mentioned tickers (null included) matching no stored company version."""
    m = kept.select("url", F.explode("ticker_sentiment.ticker").alias("ticker"))
    known = companies.select(F.col("company_ticket").alias("ticker")).distinct()
    miss = m.join(known, "ticker", "left_anti")
    return miss.groupBy("ticker").agg(F.count(F.lit(1)).alias("mentions"), F.count_distinct("url").alias("articles"))


def late_arrivals(bar_responses: DataFrame, feed: DataFrame) -> DataFrame:
    """Per feed and date: rows, rows landed more than a day late, and the largest lag."""
    bars = bar_responses.select(
        F.lit("bars").alias("feed"), F.col("request_date").alias("date"),
        F.datediff(utc_date_of_instant("fetched_at"), F.col("request_date")).alias("lag"),
    )
    d = publish_date("time_published")
    news = feed.select(F.lit("news").alias("feed"), d.alias("date"), F.datediff(F.col("batch_date"), d).alias("lag"))
    return bars.unionByName(news).groupBy("feed", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lag") > 1, 1)).alias("late_rows"),
        F.max("lag").cast("int").alias("max_lag"),
    )


def bar_corrections(parsed: DataFrame) -> DataFrame:
    """Ticker-days landed more than once with differing values: kept and latest close."""
    vals = F.struct("open", "close", "high", "low", "volume_weighted", "volume", "num_of_trades")
    agg = parsed.groupBy("ticker", "trade_date").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(vals).alias("_versions"),
        F.min(F.struct("fetched_at", "response_id", "pos", "close")).getField("close").alias("kept_close"),
        F.max(F.struct("fetched_at", "response_id", F.lit(0) - F.col("pos"), "close")).getField("close").alias("last_close"),
    )
    return agg.where(F.col("_versions") > 1).drop("_versions")


def news_revisions(feed: DataFrame) -> DataFrame:
    """URLs whose overall sentiment differs between fetches (null counts as a value)."""
    s = F.col("overall_sentiment_score")
    first = F.min(F.struct(F.col("fetched_at"), window_rank().alias("w"), fetch_tiebreak().alias("h"), s.alias("s")))
    # Latest fetch; equal times prefer pm, then am, then day.
    last = F.max(F.struct(F.col("fetched_at"), window_rank().alias("w"), fetch_tiebreak().alias("h"), s.alias("s")))
    agg = feed.groupBy("url").agg(
        (F.count_distinct(s) + F.max(s.isNull().cast("int"))).alias("scores"),
        first.getField("s").alias("first_score"),
        last.getField("s").alias("last_score"),
        F.min("batch_date").alias("first_batch"),
        F.max("batch_date").alias("last_batch"),
    )
    return agg.where(F.col("scores") > 1).select(
        "url", "first_score", "last_score", F.col("scores").cast("bigint"), "first_batch", "last_batch"
    )


def listing_key_conflicts(listings: DataFrame) -> DataFrame:
    """(ticker, delisted) pairs carried by more than one candidate row within a snapshot."""
    return check_unique(company_candidates(listings), ["snapshot_date", "ticker", "isDelisted"], id_col="id")


def listing_profile(listings: DataFrame) -> DataFrame:
    """Per snapshot: rows, distinct ids and tickers, rows surviving cleaning, delisted rows."""
    raw = listings.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_distinct("ticker").alias("distinct_tickers"),
        F.count(F.when(F.col("isDelisted"), 1)).alias("delisted_rows"),
    )
    clean = clean_listings(listings).groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("clean_rows"))
    return raw.join(clean, "snapshot_date", "left").select(
        "snapshot_date", "rows", "distinct_ids", "distinct_tickers",
        F.coalesce("clean_rows", F.lit(0)).cast("bigint").alias("clean_rows"), "delisted_rows",
    )
