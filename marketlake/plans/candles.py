"""Daily bars -> calendar dimension and candle facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import calendar_attributes
from marketlake.operators.asof import attach_asof, version_intervals
from marketlake.operators.dedupe import first_per_key
from marketlake.operators.keys import assign_keys

BAR_VALUES = ("epoch_ms", "volume", "volume_weighted", "open", "close", "high", "low", "num_of_trades", "is_otc")


def daily_bars(parsed: DataFrame) -> DataFrame:
    """One bar per (ticker, trade_date): the earliest landed copy wins.

    Order: earliest ``fetched_at``, then lowest ``response_id``, then position
    in the response.  Later refetches never replace the kept bar.
    """
    first = first_per_key(parsed, ["ticker", "trade_date"], ["fetched_at", "response_id", "pos"])
    return first.select("ticker", "trade_date", "response_id", *BAR_VALUES, "fetched_at", "pos")


def calendar_dates(*dates: DataFrame) -> DataFrame:
    """Distinct non-null dates of single-column ``date`` frames."""
    u = None
    for d in dates:
        d = d.select(F.col(d.columns[0]).alias("date"))
        u = d if u is None else u.unionByName(d)
    return u.where(F.col("date").isNotNull()).distinct()


def load_dim_time(dates: DataFrame, key_start: int = 0) -> DataFrame:
    """Calendar rows for the given distinct dates, keyed in date order."""
    cal = calendar_attributes(dates, "date")
    return assign_keys(cal, "time_id", ["date"], key_start).select(
        "time_id", "date", "day_of_week", "month", "quarter", "year"
    )


def company_intervals(companies: DataFrame) -> DataFrame:
    """Validity intervals of company versions per ticker (latest update_date, then highest id)."""
    return version_intervals(companies, "company_ticket", "update_date", "company_id")


def attach_current_company(
    facts: DataFrame, ticker: str, date: str, companies: DataFrame, attributes: DataFrame | None = None
) -> DataFrame:
    """Attach ``company_id`` of the version current on ``date``; facts without one drop.

    ``attributes`` (company_id, ...) are attached with it: joined to the versions first, they cost the facts no join.
    """
    intervals = company_intervals(companies)
    if attributes is not None:
        intervals = intervals.join(attributes, "company_id")
    return attach_asof(facts, ticker, date, intervals, "company_ticket")


def _candle_columns(df: DataFrame) -> list:
    return [
        F.col("volume").alias("candle_volume"),
        F.col("volume_weighted").alias("candle_volume_weighted"),
        F.col("open").alias("candle_open"),
        F.col("close").alias("candle_close"),
        F.col("high").alias("candle_high"),
        F.col("low").alias("candle_low"),
        F.col("epoch_ms").cast("string").alias("candle_time_stamp"),
        F.col("num_of_trades").alias("candle_num_of_trades"),
        F.col("is_otc").alias("candle_is_otc"),
    ]


def candle_rows(bars: DataFrame, companies: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Unkeyed candle facts: each bar with its current company version and date key.

    Keeps ``fetched_at`` and ``response_id`` of the source bar so an incremental
    load can tell an earlier landed copy from a later one.
    """
    attached = attach_current_company(bars, "ticker", "trade_date", companies)
    t = dim_time.select(F.col("date").alias("trade_date"), F.col("time_id").alias("candles_time_id"))
    return attached.join(t, "trade_date").select(
        "ticker", "trade_date", "company_id", "candles_time_id", *_candle_columns(attached),
        "fetched_at", "response_id", "pos",
    )


CANDLE_COLUMNS = (
    "candle_id", "ticker", "trade_date", "company_id", "candles_time_id", "candle_volume",
    "candle_volume_weighted", "candle_open", "candle_close", "candle_high", "candle_low",
    "candle_time_stamp", "candle_num_of_trades", "candle_is_otc",
)


def load_fact_candles(bars: DataFrame, companies: DataFrame, dim_time: DataFrame, key_start: int = 0) -> DataFrame:
    """Candle facts keyed by (ticker, trade_date) with a dense surrogate ``candle_id``."""
    rows = candle_rows(bars, companies, dim_time)
    return assign_keys(rows, "candle_id", ["trade_date", "ticker"], key_start).select(*CANDLE_COLUMNS)


def load_fact_candles_all_versions(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Compatibility candles: each bar joined to every stored version of its ticker."""
    v = companies.select(F.col("company_ticket").alias("ticker"), "company_id")
    j = bars.join(v, "ticker")
    out = j.select("ticker", "trade_date", "company_id", *_candle_columns(j))
    keyed = assign_keys(out, "candle_id", ["trade_date", "ticker", "company_id"])
    return keyed.select("candle_id", *out.columns)


def load_fact_candles_with_source(bars: DataFrame, companies: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Keyed candle facts that also keep the source bar's fetch order (for later upserts)."""
    rows = candle_rows(bars, companies, dim_time)
    return assign_keys(rows, "candle_id", ["trade_date", "ticker"])
