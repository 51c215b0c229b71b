"""What the news says about companies: shared coverage, bursts, reach, and how prices move around it.

One ticker may be in a tenth of all articles and one article may name very many tickers, so mentions are always cut
into small pieces or added up before anything is gathered by ticker or article.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIECE = 64  # tickers of one article that are paired with the others in one row
OFFSETS = range(-1, 4)  # candles around an event, day 0 being the first on or after it
BURST_GAP = 2 * 3600  # seconds without an article that end a burst
BURST_SIZE = 3
LG_K = 14  # sketch size; a standard error of 0.8%


def related_companies(bridge: DataFrame, k: int = 10) -> DataFrame:
    """For each ticker the ``k`` others with the largest share of common articles (ties by ticker).

    ``bridge`` has one row per (url, ticker).
    """
    articles = bridge.groupBy("url").agg(F.array_sort(F.collect_list("ticker")).alias("t")).where(F.size("t") > 1)
    # A long list of tickers is dealt out in pieces, each paired with all that follow in the list.
    pieces = articles.withColumn("piece", F.explode(F.expr(f"sequence(0, (size(t) - 1) div {PIECE})")))
    dealt = pieces.repartition("url", "piece")
    one = dealt.select("t", F.posexplode(F.slice("t", F.col("piece") * PIECE + 1, F.lit(PIECE))).alias("i", "a"), "piece")
    pairs = one.select("a", F.explode(F.slice("t", F.col("piece") * PIECE + F.col("i") + 2, F.size("t"))).alias("b"))
    shared = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_articles"))
    own = bridge.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"))
    counted = shared.join(own.select(F.col("ticker").alias("a"), F.col("n").alias("na")), "a").join(
        own.select(F.col("ticker").alias("b"), F.col("n").alias("nb")), "b"
    )
    overlap = F.col("shared_articles") / (F.col("na") + F.col("nb") - F.col("shared_articles"))
    sides = F.explode(F.array(F.struct(F.col("a").alias("ticker"), F.col("b").alias("related_ticker")),
                              F.struct(F.col("b").alias("ticker"), F.col("a").alias("related_ticker"))))
    both = counted.select(sides.alias("s"), "shared_articles", overlap.alias("overlap")).select("s.*", "shared_articles", "overlap")
    best = Window.partitionBy("ticker").orderBy(F.col("overlap").desc(), "related_ticker")
    ranked = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("ticker", "rank", "related_ticker", "shared_articles", "overlap")


def excess_returns(returns: DataFrame) -> DataFrame:
    """Daily returns (ticker, trade_date) with ``excess``, the return beyond the mean of all tickers of the date."""
    market = returns.groupBy("trade_date").agg(F.avg("day_return").alias("_market"))
    return returns.join(market, "trade_date", "left").select("ticker", "trade_date", (F.col("day_return") - F.col("_market")).alias("excess"))


def topic_event_returns(bridge: DataFrame, topics: DataFrame, returns: DataFrame) -> DataFrame:
    """Mean excess return per topic and candle offset around the articles that name a ticker.

    Events of one ticker, day and topic are counted first.  Then they are read in one order with the ticker's candles,
    newest first, so that each event meets the first candle on or after its day; candles carry the returns around them.
    """
    named = bridge.select("url", "ticker", "publish_date").join(topics.select("url", "topic_name"), "url")
    events = named.where(F.col("publish_date").isNotNull()).groupBy("ticker", "publish_date", "topic_name").agg(F.count(F.lit(1)).alias("n"))
    by_date = Window.partitionBy("ticker").orderBy("trade_date")
    around = F.array(*[F.struct(F.lit(o).alias("day_offset"), F.lead("excess", o).over(by_date).alias("excess")) for o in OFFSETS])
    candles = excess_returns(returns).select("ticker", "trade_date", around.alias("around"))
    both = candles.select("ticker", F.col("trade_date").alias("d"), "around").unionByName(
        events.select("ticker", F.col("publish_date").alias("d"), "topic_name", "n"), allowMissingColumns=True
    )
    newest = Window.partitionBy("ticker").orderBy(F.desc("d"), F.col("n").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    met = both.withColumn("around", F.last("around", ignorenulls=True).over(newest)).where(F.col("n").isNotNull())
    each = met.select("topic_name", "n", F.inline("around")).where(F.col("excess").isNotNull())
    return each.groupBy("topic_name", "day_offset").agg(
        F.sum("n").alias("events"), (F.sum(F.col("excess") * F.col("n")) / F.sum("n")).alias("mean_excess")
    )


def news_bursts(bridge: DataFrame, times: DataFrame) -> DataFrame:
    """Chains of at least ``BURST_SIZE`` articles on one ticker, each less than two hours after the one before.

    Articles are chained by ticker and day first, which spreads a ticker that is always in the news.  The few chains
    of each day are then joined across midnight.
    """
    score = F.col("new_company_ticker_sentiment_score")
    mentions = bridge.join(times.where(F.col("second").isNotNull()), "url").select("ticker", "second", score.alias("score"))
    columns = [F.col("second").alias("first"), F.col("second").alias("last"), F.lit(1).cast("long").alias("n"), "score"]

    def chained(rows: DataFrame, keys: list) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("first")
        begins = F.coalesce(F.col("first") - F.lag("last").over(order) >= BURST_GAP, F.lit(True))
        chain = F.sum(F.col("_begins").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0))
        return rows.withColumn("_begins", begins).withColumn("_chain", chain).groupBy(*keys, "_chain").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"), F.sum("score").alias("score")
        )

    days = chained(mentions.select("ticker", *columns, F.floor(F.col("second") / 86400).alias("day")), ["ticker", "day"])
    bursts = chained(days.drop("day", "_chain"), ["ticker"]).where(F.col("n") >= BURST_SIZE)
    return bursts.select(
        "ticker", F.timestamp_seconds("first").alias("burst_start"), F.timestamp_seconds("last").alias("burst_end"),
        F.col("n").alias("articles"), (F.col("score") / F.col("n")).alias("avg_sentiment"),
    )


def reach_sketches(bridge: DataFrame, companies: DataFrame) -> DataFrame:
    """Sketches of the distinct tickers and articles of each publication day and sector."""
    sector = companies.select("company_id", F.col("company_industry_sector").alias("sector"))
    return bridge.where(F.col("publish_date").isNotNull()).join(sector, "company_id").groupBy("publish_date", "sector").agg(
        F.hll_sketch_agg("ticker", LG_K).alias("tickers"), F.hll_sketch_agg("url", LG_K).alias("articles")
    )


def news_reach(sketches: DataFrame) -> DataFrame:
    """Estimated distinct companies and articles by day and by week (from Monday), per sector and over all (null)."""
    day = F.col("publish_date")
    week = F.date_trunc("week", day).cast("date")
    span = lambda name, start: F.struct(F.lit(name).alias("period"), start.alias("period_start"))
    spans = sketches.select("*", F.inline(F.array(span("day", day), span("week", week)))).select(
        "period", "period_start", F.explode(F.array("sector", F.lit(None))).alias("sector"), "tickers", "articles"
    )
    distinct = lambda c: F.hll_sketch_estimate(F.hll_union_agg(c)).cast("double")
    return spans.groupBy("period", "period_start", "sector").agg(
        distinct("tickers").alias("approx_companies"), distinct("articles").alias("approx_articles")
    )
