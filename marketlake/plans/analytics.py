"""Market and news analytics over the warehouse tables.

All per-ticker sequences use windows partitioned by ticker (a ticker has at
most one candle per day, so partitions stay small however hot the ticker is
in the news).  Group-bys aggregate map-side before the shuffle, so a heavy
publisher or ticker costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.plans.news import BULLISH_LABELS


def daily_returns(fact_candles: DataFrame, *also: str) -> DataFrame:
    """Close-to-close return from the same ticker's previous candle (gaps are not filled); ``also`` names further columns."""
    w = Window.partitionBy("ticker").orderBy("trade_date")
    prev = F.lag("candle_close").over(w)
    out = fact_candles.select(
        "ticker", "trade_date", "company_id", F.col("candle_close").alias("close"), prev.alias("prev_close"), *also
    )
    return out.withColumn(
        "day_return",
        F.when(F.col("prev_close").isNotNull() & (F.col("prev_close") != 0), F.col("close") / F.col("prev_close") - 1),
    )


def moving_average_close(fact_candles: DataFrame, size: int = 5) -> DataFrame:
    """Trailing average close and volume over this candle and up to ``size - 1`` before it."""
    w = Window.partitionBy("ticker").orderBy("trade_date").rowsBetween(-(size - 1), 0)
    return fact_candles.select(
        "ticker",
        "trade_date",
        F.count(F.lit(1)).over(w).cast("int").alias("candles"),
        F.avg("candle_close").over(w).alias("avg_close"),
        F.avg(F.col("candle_volume").cast("double")).over(w).alias("avg_volume"),
    )


def ticker_sentiment_daily(company_bridge: DataFrame) -> DataFrame:
    """Per (ticker, publish_date): mentions, mean and relevance-weighted sentiment, bullish count.

    ``company_bridge`` needs url, ticker, publish_date and the bridge value columns.
    """
    s = F.col("new_company_ticker_sentiment_score")
    r = F.col("new_company_relevance_score")
    agg = company_bridge.groupBy("ticker", "publish_date").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.avg(s).alias("avg_sentiment"),
        F.sum(s * r).alias("_sr"),
        F.sum(r).alias("_r"),
        F.count(F.when(F.col("new_company_ticker_sentiment_label").isin(*BULLISH_LABELS), 1)).alias("bullish"),
    )
    return agg.select(
        "ticker", "publish_date", "mentions", "avg_sentiment",
        F.when(F.col("_r") != 0, F.col("_sr") / F.col("_r")).alias("weighted_sentiment"), "bullish",
    )


def sector_sentiment_daily(company_bridge: DataFrame, companies: DataFrame) -> DataFrame:
    c = companies.select("company_id", F.col("company_industry_sector").alias("sector"))
    return (
        company_bridge.join(c, "company_id")
        .groupBy("sector", "publish_date")
        .agg(
            F.count(F.lit(1)).alias("mentions"),
            F.count_distinct("url").alias("articles"),
            F.count_distinct("ticker").alias("tickers"),
            F.avg("new_company_ticker_sentiment_score").alias("avg_sentiment"),
        )
    )


def sentiment_next_return(sentiment: DataFrame, returns: DataFrame) -> DataFrame:
    """Each (ticker, day) sentiment beside the return of the ticker's first later candle.

    Sentiment days and candles are interleaved in one window per ticker ordered
    by date (candles first on equal dates) and the next candle is read with
    ``first(..., ignorenulls)`` over the following rows: one shuffle, no
    many-to-many join between days and candles.
    """
    s = sentiment.select(
        "ticker", F.col("publish_date").alias("_d"), F.lit(1).alias("_k"), "publish_date", "mentions", "avg_sentiment",
        F.lit(None).cast("struct<d:date,r:double>").alias("_c"),
    )
    c = returns.select(
        "ticker", F.col("trade_date").alias("_d"), F.lit(0).alias("_k"),
        F.lit(None).cast("date").alias("publish_date"), F.lit(None).cast("bigint").alias("mentions"),
        F.lit(None).cast("double").alias("avg_sentiment"),
        F.struct(F.col("trade_date").alias("d"), F.col("day_return").alias("r")).alias("_c"),
    )
    # Newest first, so that the next candle is the latest one passed: a running value, not a frame per row.
    w = Window.partitionBy("ticker").orderBy(F.desc("_d"), F.desc("_k")).rowsBetween(Window.unboundedPreceding, -1)
    nxt = F.last("_c", ignorenulls=True).over(w)
    u = s.unionByName(c).withColumn("_n", nxt).where(F.col("_k") == 1)
    return u.select(
        "ticker", "publish_date", "mentions", "avg_sentiment",
        F.col("_n.d").alias("next_trade_date"), F.col("_n.r").alias("next_return"),
    )


def topic_daily_activity(topic_bridge: DataFrame, dim_news: DataFrame) -> DataFrame:
    n = dim_news.select(F.col("new_url").alias("url"), "publish_date", "new_overall_sentiment_score")
    return (
        topic_bridge.join(n, "url")
        .groupBy("topic_name", "publish_date")
        .agg(
            F.count(F.lit(1)).alias("articles"),
            F.avg("new_topic_relevance_score").alias("avg_relevance"),
            F.avg("new_overall_sentiment_score").alias("avg_article_sentiment"),
        )
    )


def top_mentioned_tickers(sentiment: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned tickers of each day (ties by ticker); a per-day top-k."""
    w = Window.partitionBy("publish_date").orderBy(F.col("mentions").desc(), F.col("ticker"))
    return (
        sentiment.select("publish_date", "ticker", "mentions", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("publish_date", "rank", "ticker", "mentions")
    )


def source_daily_activity(kept: DataFrame) -> DataFrame:
    bullish = F.col("overall_sentiment_label").isin(*BULLISH_LABELS).cast("double")
    return kept.groupBy(F.col("source"), "publish_date").agg(
        F.count(F.lit(1)).alias("articles"),
        F.avg("overall_sentiment_score").alias("avg_sentiment"),
        F.avg(F.coalesce(bullish, F.lit(0.0))).alias("bullish_share"),
        F.sum(F.coalesce(F.size("ticker_sentiment"), F.lit(0)).cast("bigint")).alias("mentions"),
    )


def sentiment_label_mix(dim_news: DataFrame) -> DataFrame:
    per = dim_news.groupBy("publish_date", F.col("new_overall_sentiment_label").alias("label")).agg(
        F.count(F.lit(1)).alias("articles")
    )
    day = Window.partitionBy("publish_date")
    return per.withColumn("share", F.col("articles") / F.sum("articles").over(day))


def listings_by_exchange(dim_companies: DataFrame) -> DataFrame:
    return dim_companies.groupBy(
        F.col("company_region_name").alias("region_name"),
        F.col("company_exchange_name").alias("exchange_name"),
        F.col("company_is_delisted").alias("is_delisted"),
    ).agg(F.count(F.lit(1)).alias("companies"), F.count_distinct("company_ticket").alias("tickers"))


def delisting_events(companies: DataFrame, daily_bars: DataFrame) -> DataFrame:
    d = companies.where(F.col("company_is_delisted")).select(
        F.col("company_ticket").alias("ticker"), F.col("company_id").alias("delisted_id"),
        F.col("update_date").alias("delisted_on"),
    )
    listed = companies.where(~F.col("company_is_delisted")).select(
        F.col("company_ticket").alias("ticker"), F.col("company_id").alias("listed_id")
    )
    b = daily_bars.select(F.col("ticker").alias("_bt"), "trade_date")
    last = (
        d.join(b, (F.col("ticker") == F.col("_bt")) & (F.col("trade_date") < F.col("delisted_on")), "left")
        .groupBy("ticker", "delisted_id", "delisted_on")
        .agg(F.max("trade_date").alias("last_trade_date"))
    )
    return last.join(listed, "ticker", "left").select("ticker", "listed_id", "delisted_id", "delisted_on", "last_trade_date")


def approx_daily_distinct_tickers(kept: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct mentioned tickers per day (relative s.d. ``rsd``)."""
    m = kept.select("publish_date", F.explode("ticker_sentiment.ticker").alias("ticker")).where(F.col("ticker").isNotNull())
    return m.groupBy("publish_date").agg(F.approx_count_distinct("ticker", rsd).cast("double").alias("approx_tickers"))


def approx_volume_quantiles(fact_candles: DataFrame, companies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact candle count and approximate p50/p95 volume per sector (rank error 1/accuracy)."""
    c = companies.select("company_id", F.col("company_industry_sector").alias("sector"))
    q = F.percentile_approx(F.col("candle_volume"), [0.5, 0.95], accuracy)
    return (
        fact_candles.join(c, "company_id")
        .groupBy("sector")
        .agg(F.count(F.lit(1)).alias("candles"), q.alias("_q"))
        .select("sector", "candles", F.col("_q")[0].cast("double").alias("p50_volume"), F.col("_q")[1].cast("double").alias("p95_volume"))
    )


def sector_returns_daily(returns: DataFrame, companies: DataFrame) -> DataFrame:
    c = companies.select("company_id", F.col("company_industry_sector").alias("sector"))
    return (
        returns.where(F.col("day_return").isNotNull())
        .join(c, "company_id")
        .groupBy("sector", "trade_date")
        .agg(
            F.count(F.lit(1)).alias("tickers"),
            F.avg("day_return").alias("mean_return"),
            F.min("day_return").alias("min_return"),
            F.max("day_return").alias("max_return"),
        )
    )


def weekly_candles(candles: DataFrame) -> DataFrame:
    """Weekly OHLC bars per ticker (weeks start on Monday).

    open is the first candle's open and close the last candle's close of the
    week, high and low the extremes, volume the total and vwap the
    volume-weighted average of the daily volume-weighted prices.  One grouped
    aggregation with map-side partial aggregation.
    """
    week = F.date_trunc("week", F.col("trade_date")).cast("date")
    agg = candles.groupBy("ticker", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("candles"),
        F.min_by("candle_open", "trade_date").alias("open"),
        F.max("candle_high").alias("high"),
        F.min("candle_low").alias("low"),
        F.max_by("candle_close", "trade_date").alias("close"),
        F.sum("candle_volume").alias("volume"),
        F.sum(F.col("candle_volume_weighted") * F.col("candle_volume")).alias("_pv"),
    )
    return agg.select(
        "ticker", "week_start", F.col("candles").cast("int"), "open", "high", "low", "close", "volume",
        F.when(F.col("volume") != 0, F.col("_pv") / F.col("volume")).alias("vwap"),
    )
