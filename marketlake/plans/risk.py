"""Risk and completeness of daily prices: risk profiles, missing days, a backtest and the company-day mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.asof import version_intervals
from marketlake.plans.candles import attach_current_company
from marketlake.plans.store import Store, insert_missing, materialize
from marketlake.sources.bars import parse_bar_responses

HELD = 5  # one share in so many is bought, and one sold


def ticker_risk(returns: DataFrame) -> DataFrame:
    """Volatility, beta against the mean of all tickers and the deepest fall from a peak, per ticker.

    A ticker needs two returns.  beta is null if the market's returns never differ; max_drawdown is 0 for a price
    that never fell.
    """
    market = returns.groupBy("trade_date").agg(F.avg("day_return").alias("market"))
    known = returns.where(F.col("day_return").isNotNull()).join(market, "trade_date")
    profile = known.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("returns"),
        F.stddev_samp("day_return").alias("volatility"),
        F.when(F.min("market") < F.max("market"), F.covar_pop("day_return", "market") / F.var_pop("market")).alias("beta"),
    )
    so_far = Window.partitionBy("ticker").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    fall = returns.select("ticker", "close", F.max("close").over(so_far).alias("peak"))
    deepest = fall.groupBy("ticker").agg(
        F.coalesce(F.max(F.when(F.col("peak") > 0, 1 - F.col("close") / F.col("peak"))), F.lit(0.0)).alias("max_drawdown")
    )
    return profile.where("returns > 1").join(deepest, "ticker").select("ticker", "returns", "volatility", "beta", "max_drawdown")


def trading_days(dates: DataFrame) -> DataFrame:
    """Distinct dates (trade_date) with their number and the next one.  One row per day of the calendar."""
    order = Window.orderBy("trade_date")
    return dates.select("trade_date").distinct().select(
        "trade_date", F.row_number().over(order).alias("day_no"), F.lead("trade_date").over(order).alias("next_date")
    )


def missing_candles(candles: DataFrame, companies: DataFrame) -> DataFrame:
    """Runs of trading days on which a listed company has no candle: ticker, gap_start, gap_end and days.

    A company is due while its current version is not delisted.
    """
    days = trading_days(candles).select("trade_date", "day_no")
    listed = companies.select("company_id", F.col("company_is_delisted").alias("_gone"))
    periods = version_intervals(companies, "company_ticket", "update_date", "company_id").join(listed, "company_id").where("NOT _gone")
    due = periods.join(
        F.broadcast(days),  # one short row per day of the calendar
        (F.col("trade_date") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("trade_date") < F.col("valid_to"))),
    ).select(F.col("company_ticket").alias("ticker"), "trade_date", "day_no")
    missing = due.join(candles.select("ticker", "trade_date"), ["ticker", "trade_date"], "left_anti")
    run = F.col("day_no") - F.row_number().over(Window.partitionBy("ticker").orderBy("day_no"))
    return missing.withColumn("_run", run).groupBy("ticker", "_run").agg(
        F.min("trade_date").alias("gap_start"), F.max("trade_date").alias("gap_end"), F.count(F.lit(1)).alias("days")
    ).drop("_run")


def bar_gaps(bar_days: DataFrame) -> DataFrame:
    """Runs of trading days without a bar of a ticker that had one before, from distinct rows (ticker, trade_date)."""
    days = trading_days(bar_days)
    last = days.agg(F.max("day_no").alias("_last"))
    bars = bar_days.join(F.broadcast(days), "trade_date").join(F.broadcast(last))  # one row per day, and one in all
    order = Window.partitionBy("ticker").orderBy("trade_date")
    following = bars.select(
        "ticker", F.col("trade_date").alias("last_bar"), F.col("next_date").alias("gap_start"),
        (F.coalesce(F.lead("day_no").over(order), F.col("_last") + 1) - F.col("day_no") - 1).cast("long").alias("days"),
        F.lead("trade_date").over(order).alias("resumed_on"),
    )
    return following.where("days > 0")


def load_bar_gaps(store: Store, responses: DataFrame) -> None:
    """Add the days of these bar responses and store the gaps of all bars so far; repeated responses change nothing."""
    days = materialize(parse_bar_responses(responses).select("ticker", "trade_date").distinct())
    insert_missing(store, "bar_days", days.repartition("trade_date"), ["ticker", "trade_date"])
    store.overwrite("bar_gaps", materialize(bar_gaps(store.read_or_empty("bar_days"))))


def sentiment_backtest(next_returns: DataFrame) -> DataFrame:
    """Per trading day the mean return of the best-rated fifth of the tickers against the worst-rated, and compounded.

    Of several ratings of a ticker before one trading day the latest counts.  Days with fewer than ``HELD`` tickers
    are left out.
    """
    latest = next_returns.where(F.col("next_return").isNotNull()).groupBy(F.col("next_trade_date").alias("trade_date"), "ticker").agg(
        F.max_by(F.struct("avg_sentiment", "next_return"), "publish_date").alias("s")
    )
    rated = latest.select("trade_date", "ticker", F.round("s.avg_sentiment", 9).alias("rating"), F.col("s.next_return").alias("r"))
    day = Window.partitionBy("trade_date")
    placed = rated.select(
        "trade_date", "r",
        F.row_number().over(day.orderBy("rating", "ticker")).alias("place"),
        F.count(F.lit(1)).over(day).alias("tickers"),
    ).withColumn("held", F.expr(f"tickers div {HELD}"))
    sides = placed.where("held > 0").groupBy("trade_date", "tickers", "held").agg(
        F.avg(F.when(F.expr("place > tickers - held"), F.col("r"))).alias("long_return"),
        F.avg(F.when(F.expr("place <= held"), F.col("r"))).alias("short_return"),
    )
    so_far = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)  # one row per trading day
    spread = F.col("long_return") - F.col("short_return")
    return sides.withColumn("spread", spread).withColumn("equity", F.product(1 + F.col("spread")).over(so_far))


def company_day_mart(returns: DataFrame, sentiment: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per ticker and date with a candle, mentions or both, and the company as it was on that date.

    ``returns`` are the daily returns of the candles with their ``candle_volume``.
    """
    prices = returns.select("ticker", F.col("trade_date").alias("date"), "close", F.col("candle_volume").alias("volume"), "day_return")
    news = sentiment.select("ticker", F.col("publish_date").alias("date"), "mentions", "avg_sentiment")
    both = prices.join(news, ["ticker", "date"], "full_outer")
    names = companies.select(
        "company_id", "company_name", F.col("company_exchange_name").alias("exchange_name"),
        F.col("company_industry_sector").alias("industry_sector"),
    )
    return attach_current_company(both, "ticker", "date", companies, names).select(
        "ticker", "date", "company_name", "exchange_name", "industry_sector", "close", "volume", "day_return",
        F.coalesce("mentions", F.lit(0)).alias("mentions"), "avg_sentiment",
    )


def write_day_mart(store: Store, rows: DataFrame, day: str | None = None) -> None:
    """Replace the dates of ``rows`` in the stored mart, or ``day`` alone, also where it has no rows any more."""
    if day is not None:
        rows = materialize(rows.where(F.col("date") == F.lit(day).cast("date")))
        if rows.isEmpty():
            store.empty_partition("company_day_mart", day)
            return
    store.overwrite_partitions("company_day_mart", rows.repartition("date"))
