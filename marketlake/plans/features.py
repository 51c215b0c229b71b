"""Features for return models as they were known before each trading day's open.

A landed bar or article counts from the first trading day on whose cutoff (``CUTOFF`` hours UTC) it had been fetched.
So every bar gets the day from which it is known, is placed there among its ticker's candles, and running maxima give
the latest known bar of each candle: one shuffle by ticker, and no join of days with all days before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CUTOFF = 12  # hours after midnight UTC
NEWS_DAYS = 7  # days of news before a trading day
HOUR = 3_600_000_000  # microseconds


def known_from(fetched_at: Column, date: Column) -> Column:
    """The first day after ``date`` whose cutoff lies after ``fetched_at``."""
    day = F.floor((F.unix_micros(fetched_at) - CUTOFF * HOUR) / (24 * HOUR)) + 1
    return F.greatest(F.date_add(date, 1), F.date_from_unix_date(day.cast("int")))


def known_bars(returns: DataFrame, parsed: DataFrame) -> DataFrame:
    """Each row of ``returns`` with ``last`` and ``before``: the latest two dates' bars that were known by then.

    Of several bars for one date the latest fetched counts, then the highest response id, then the last in its response.
    """
    bar = F.struct("trade_date", "fetched_at", "response_id", "pos", "close")
    bars = parsed.where("fetched_at IS NOT NULL").select(
        "ticker", known_from(F.col("fetched_at"), F.col("trade_date")).alias("day"), F.lit(0).alias("kind"), bar.alias("bar")
    )
    days = returns.select("ticker", F.col("trade_date").alias("day"), F.lit(1).alias("kind"), "day_return")
    order = Window.partitionBy("ticker").orderBy("day", "kind", "bar")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = bars.unionByName(days, allowMissingColumns=True).select(
        "*",
        F.max("bar").over(so_far).alias("last"),
        F.max("bar").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
    )
    # A bar of a newer date pushes the last one to second place; one of an older date may itself take that place.
    second = F.when(F.col("bar.trade_date") > F.col("earlier.trade_date"), F.col("earlier")).when(
        F.col("bar.trade_date") < F.col("earlier.trade_date"), F.col("bar")
    )
    rows = rows.withColumn("second", second).withColumn("before", F.max("second").over(so_far))
    return rows.where("kind = 1").select("ticker", F.col("day").alias("trade_date"), "day_return", "last", "before")


def known_mentions(mentions: DataFrame) -> DataFrame:
    """Mentions of each ticker by publication day and the day from which they are known, added up."""
    score = F.col("new_company_ticker_sentiment_score")
    known = known_from(F.col("fetched_at"), F.col("publish_date"))
    rows = mentions.where("fetched_at IS NOT NULL").groupBy("ticker", "publish_date", known.alias("known"))
    return rows.agg(F.count(F.lit(1)).alias("n"), F.sum(score).alias("total"))


def recent_sentiment(mentions: DataFrame) -> DataFrame:
    """(ticker, trade_date, mentions, avg_sentiment) of the news of the ``NEWS_DAYS`` days before, from ``known_mentions``."""
    last = F.date_add("publish_date", NEWS_DAYS)
    days = mentions.where(F.col("known") <= last).select(
        "ticker", F.explode(F.sequence("known", last)).alias("trade_date"), "n", "total"
    )
    return days.groupBy("ticker", "trade_date").agg(
        F.sum("n").alias("mentions"), (F.sum("total") / F.sum("n")).alias("avg_sentiment")
    )


def point_in_time_features(returns: DataFrame, parsed: DataFrame, mentions: DataFrame) -> DataFrame:
    """One row per candle: what was known before the open, beside the day's return.

    ``mentions`` comes from ``known_mentions``.  A missing value or a zero divisor gives null; without news there are
    0 mentions.  Bars and news fetched after a candle's cutoff change nothing in its row but ``day_return``.
    """
    change = F.when(F.col("before.close") != 0, F.col("last.close") / F.col("before.close") - 1)
    return known_bars(returns, parsed).join(recent_sentiment(mentions), ["ticker", "trade_date"], "left").select(
        "ticker",
        "trade_date",
        F.col("last.trade_date").alias("last_date"),
        F.col("last.close").alias("last_close"),
        change.alias("last_return"),
        F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions"),
        "avg_sentiment",
        "day_return",
    )
