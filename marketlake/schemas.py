"""Declared schemas of the stored master and warehouse tables.

Each entry: DDL schema, partition column (or None) and surrogate key column
(or None).  Extra bookkeeping columns (``added_on``, ``update_date``, fetch
order) let later loads apply "first seen wins" and as-of rules; the
dashboard views select the documented columns only.
"""

from __future__ import annotations

TABLES: dict[str, tuple[str, str | None, str | None]] = {
    "regions": (
        "region_id bigint, region_name string, region_local_open string, region_local_close string, added_on date",
        None, "region_id",
    ),
    "exchanges": (
        "exchange_id bigint, exchange_name string, exchange_region_id bigint, region_name string, added_on date",
        None, "exchange_id",
    ),
    "industries": ("industry_id bigint, industry_name string, industry_sector string, added_on date", None, "industry_id"),
    "sic_industries": ("sic_id int, sic_industry string, sic_sector string, added_on date", None, None),
    "companies": (
        "company_id string, company_ticket string, company_is_delisted boolean, company_name string, "
        "company_exchange_name string, company_industry_name string, company_industry_sector string, "
        "company_sic_id int, company_category string, company_currency string, company_location string, "
        "update_date date",
        None, None,
    ),
    "company_rejects": (
        "snapshot_date date, id string, ticker string, isDelisted boolean, sic string, reason string", "snapshot_date", None,
    ),
    "dim_time": (
        "time_id bigint, date date, day_of_week string, month string, quarter string, year int", None, "time_id",
    ),
    "dim_companies": (
        "company_key bigint, listing_id string, company_name string, company_ticket string, "
        "company_is_delisted boolean, company_category string, company_currency string, company_location string, "
        "company_exchange_name string, company_region_name string, company_industry_name string, "
        "company_industry_sector string, company_sic_industry string, company_sic_sector string, "
        "company_time_stamp timestamp, update_date date",
        None, "company_key",
    ),
    "dim_topics": ("topic_id bigint, topic_name string", None, "topic_id"),
    "dim_news": (
        "new_id bigint, new_url string, new_title string, new_time_published string, new_authors array<string>, "
        "new_summary string, new_source string, new_overall_sentiment_score double, "
        "new_overall_sentiment_label string, news_time_id bigint, fetched_at timestamp, fetch_rank int, "
        "fetch_hash bigint, publish_date date",
        "publish_date", "new_id",
    ),
    "fact_candles": (
        "candle_id bigint, ticker string, company_id string, candles_time_id bigint, candle_volume bigint, "
        "candle_volume_weighted double, candle_open double, candle_close double, candle_high double, "
        "candle_low double, candle_time_stamp string, candle_num_of_trades bigint, candle_is_otc boolean, "
        "fetched_at timestamp, response_id bigint, pos int, trade_date date",
        "trade_date", "candle_id",
    ),
    "fact_news_topics": (
        "new_topic_id bigint, new_topic_new_id bigint, new_topic_topic_id bigint, url string, topic_name string, "
        "new_topic_relevance_score double, publish_date date",
        "publish_date", "new_topic_id",
    ),
    "fact_news_companies": (
        "new_company_id bigint, url string, ticker string, company_id string, new_company_relevance_score double, "
        "new_company_ticker_sentiment_score double, new_company_ticker_sentiment_label string, publish_date date",
        "publish_date", "new_company_id",
    ),
    "company_history": (
        "ticker string, version int, name string, exchange string, isDelisted boolean, category string, "
        "sector string, industry string, sic string, currency string, location string, valid_from date",
        "valid_from", None,
    ),
    "company_history_snapshots": ("snapshot_date date", None, None),
    "story_sentiment": ("ticker string, publish_date date, mentions bigint, avg_sentiment double", None, None),
    "company_day_mart": (
        "ticker string, date date, company_name string, exchange_name string, industry_sector string, close double, "
        "volume bigint, day_return double, mentions bigint, avg_sentiment double",
        "date", None,
    ),
    "news_reach_daily": ("sector string, tickers binary, articles binary, publish_date date", "publish_date", None),
    "bar_days": ("ticker string, trade_date date", "trade_date", None),
    "bar_gaps": ("ticker string, last_bar date, gap_start date, days bigint, resumed_on date", None, None),
}

MASTER_TABLES = ("regions", "exchanges", "industries", "sic_industries", "companies")
WAREHOUSE_TABLES = (
    "dim_time", "dim_companies", "dim_topics", "dim_news", "fact_candles", "fact_news_companies", "fact_news_topics",
)
FACT_TABLES = ("fact_candles", "fact_news_companies", "fact_news_topics")
