"""Runnable jobs: each takes a session and the folder holding the landed feeds.

Every function reads the feeds it needs from ``root`` (``<root>/<feed>.parquet``)
and returns a lazy DataFrame with the job's result; jobs that store tables
write them under the session's shared folder and return a summary.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import publish_seconds
from marketlake.plans import analytics as A
from marketlake.plans import candles as C
from marketlake.plans import coverage as S
from marketlake.plans import features as P
from marketlake.plans import history as H
from marketlake.plans import news as N
from marketlake.plans import quality as Q
from marketlake.plans import reprints as R
from marketlake.plans import risk as K
from marketlake.plans import stories as T
from marketlake.plans.master import (
    MasterData,
    clean_listings as _clean_listings,
    company_renames as _company_renames,
    listing_universe as _listing_universe,
)
from marketlake.plans import master as M
from marketlake.plans import warehouse as W
from marketlake.plans.model import Model
from marketlake.plans.store import Store, materialize
from marketlake.schemas import MASTER_TABLES, WAREHOUSE_TABLES
from marketlake.session import new_work_dir
from marketlake.sinks.files import CSV_READ_OPTIONS, export_csv, land_partitioned, write_json_lines
from marketlake.sources.landed import ARTICLE, landed_articles, newest_files
from marketlake.sources.tables import Feeds, read_table
from marketlake.streaming.loads import file_stream, ingest_files, stream_into_warehouse


def _model(spark: SparkSession, root: str) -> Model:
    return Model.from_root(spark, root)


def _master(spark: SparkSession, root: str) -> MasterData:
    f = Feeds(spark, root)
    return MasterData(f.listings, f.markets)


# ------------------------------------------------------------------ bars
def parse_bar_responses(spark, root):
    return _model(spark, root).parsed_bars.drop("pos")


def bar_rejects(spark, root):
    return _model(spark, root).bar_rejects


def daily_bars(spark, root):
    return C.daily_bars(_model(spark, root).parsed_bars).drop("fetched_at", "pos")


def bar_quality_checks(spark, root):
    return Q.bar_quality_checks(_model(spark, root).daily_bars)


def bar_corrections(spark, root):
    return Q.bar_corrections(_model(spark, root).parsed_bars)


# ------------------------------------------------------------------ master data
def clean_listings(spark, root):
    return _clean_listings(Feeds(spark, root).listings)


def listing_universe(spark, root):
    return _listing_universe(Feeds(spark, root).listings)


def read_latest_snapshot(spark, root):
    """Rows of the newest snapshot only; its date is fetched first, so that the scan skips older snapshots."""
    listings = Feeds(spark, root).listings
    newest = listings.agg(F.max("snapshot_date")).first()[0]
    return listings.where(F.col("snapshot_date") == F.lit(newest))


def load_regions(spark, root):
    return _master(spark, root).regions.drop("added_on")


def load_exchanges(spark, root):
    return _master(spark, root).exchanges.drop("added_on")


def load_industries(spark, root):
    return _master(spark, root).industries.drop("added_on")


def load_sic_industries(spark, root):
    return _master(spark, root).sic_industries.drop("added_on")


def load_companies(spark, root):
    return _master(spark, root).companies


def master_rejects(spark, root):
    return _master(spark, root).rejects


def load_dim_companies(spark, root):
    return _master(spark, root).dim_companies.drop("update_date")


def company_view(spark, root, store_root: str | None = None):
    """Company versions with their names, from the feeds in ``root`` or the warehouse stored in ``store_root``."""
    companies = Store(spark, store_root).read_or_empty("dim_companies") if store_root else _master(spark, root).dim_companies
    return companies.select(
        "company_key", "company_name", "company_time_stamp", "company_ticket", "company_is_delisted",
        "company_exchange_name", "company_industry_name", "company_industry_sector", "company_sic_industry",
        "company_sic_sector",
    )


def companies_changed_on(spark, root, day: str = "2025-03-10"):
    """Company versions stamped on ``day`` (a half-open range on the stamp, so it prunes)."""
    c = _master(spark, root).companies
    d = F.lit(day).cast("date")
    return c.where((F.col("update_date") >= d) & (F.col("update_date") < F.date_add(d, 1))).select(
        "company_id", "company_ticket", "company_is_delisted", "company_name"
    )


def listing_profile(spark, root):
    return Q.listing_profile(Feeds(spark, root).listings)


def listing_key_conflicts(spark, root):
    return Q.listing_key_conflicts(Feeds(spark, root).listings)


def listings_by_exchange(spark, root):
    return A.listings_by_exchange(_master(spark, root).dim_companies)


def company_renames(spark, root):
    return _company_renames(Feeds(spark, root).listings)


def delisting_events(spark, root):
    m = _model(spark, root)
    return A.delisting_events(m.companies, m.daily_bars)


# ------------------------------------------------------------------ candles
def load_dim_time(spark, root):
    return _model(spark, root).dim_time


def load_fact_candles(spark, root, store_root: str | None = None):
    """Write the calendar, then the candles partitioned by date; loading the same responses again adds nothing."""
    m, store = _model(spark, root), _store(spark, "candles", store_root)
    W.load_bar_batch(store, m.bar_responses, materialize(m.companies), m.kept_articles.select("publish_date"))
    return store.read_or_empty("fact_candles").select(*C.CANDLE_COLUMNS)


def load_fact_candles_all_versions(spark, root):
    m = _model(spark, root)
    return C.load_fact_candles_all_versions(m.daily_bars, m.companies)


def candles_view(spark, root, time_id: str | None = None, store_root: str | None = None):
    """All candles, or those of one calendar key given as base-ten text.

    With ``store_root`` the candles come from the warehouse stored there instead of the feeds in ``root``, and
    one calendar key reads one date partition.
    """
    store = Store(spark, store_root) if store_root else None
    facts = store.read_or_empty("fact_candles").select(*C.CANDLE_COLUMNS) if store else _model(spark, root).fact_candles
    if time_id is None:
        return facts
    text = str(time_id).strip()
    if not text.lstrip("+-").isdigit():
        raise ValueError(f"invalid time_id parameter: {time_id!r} is not a base-ten integer")
    if store:
        day = store.read_or_empty("dim_time").where(F.col("time_id") == F.lit(int(text))).select("date").first()
        facts = facts.where(F.col("trade_date") == F.lit(day[0]) if day else F.lit(False))
    return facts.where(F.col("candles_time_id") == F.lit(int(text)))


def day_candles_with_company(spark, root, day: str = "2025-03-12"):
    """One day's candles with company name, exchange, sector and industry."""
    m = _model(spark, root)
    d = F.lit(day).cast("date")
    # trade_date is a partition key of the first-copy window, so the day filter
    # is pushed below it: only that day's bars are ranked and joined.
    bars = C.daily_bars(m.parsed_bars).where(F.col("trade_date") == d)
    facts = C.attach_current_company(bars, "ticker", "trade_date", m.companies).select(
        "ticker", "trade_date", "company_id", F.col("open").alias("candle_open"), F.col("high").alias("candle_high"),
        F.col("low").alias("candle_low"), F.col("close").alias("candle_close"), F.col("volume").alias("candle_volume"),
    )
    c = m.companies.select(
        "company_id", "company_name", F.col("company_exchange_name").alias("exchange_name"),
        F.col("company_industry_sector").alias("industry_sector"), F.col("company_industry_name").alias("industry_name"),
    )
    return facts.join(c, "company_id").select(
        "ticker", "trade_date", "company_name", "exchange_name", "industry_sector", "industry_name",
        F.col("candle_open").alias("open"), F.col("candle_high").alias("high"), F.col("candle_low").alias("low"),
        F.col("candle_close").alias("close"), F.col("candle_volume").alias("volume"),
    )


def daily_returns(spark, root):
    return A.daily_returns(_model(spark, root).candles).drop("company_id")


def moving_average_close(spark, root):
    return A.moving_average_close(_model(spark, root).candles)


def weekly_candles(spark, root):
    """Weekly OHLC roll-up of each ticker's candles."""
    return A.weekly_candles(_model(spark, root).candles)


def sector_returns_daily(spark, root):
    m = _model(spark, root)
    return A.sector_returns_daily(A.daily_returns(m.candles), m.companies)


def approx_volume_quantiles(spark, root):
    m = _model(spark, root)
    return A.approx_volume_quantiles(m.candles, m.companies)


# ------------------------------------------------------------------ news
def merge_news_windows(spark, root):
    return N.merge_news_windows(Feeds(spark, root).news_feed)


def load_dim_news(spark, root, store_root: str | None = None):
    """Write the calendar, then the articles partitioned by date; loading the same feed again adds nothing."""
    m, store = _model(spark, root), _store(spark, "articles", store_root)
    W.load_article_batch(store, m.news_feed, m.daily_bars.select("trade_date"))
    return store.read_or_empty("dim_news").select(*N.DIM_NEWS_COLUMNS)


def news_view(spark, root, store_root: str | None = None):
    """Articles with their sentiment, from the feeds in ``root`` or the warehouse stored in ``store_root``."""
    articles = Store(spark, store_root).read_or_empty("dim_news") if store_root else _model(spark, root).dim_news
    return articles.select(
        "new_id", "new_title", "new_url", "new_time_published", "new_overall_sentiment_score",
        "new_overall_sentiment_label", "news_time_id",
    )


def news_json_records(spark, root):
    """The news view as one JSON object per article, nulls written as JSON null."""
    v = news_view(spark, root)
    rec = F.to_json(F.struct(*[F.col(c) for c in v.columns]), {"ignoreNullFields": "false"})
    return v.select(F.col("new_url").alias("url"), rec.alias("record"))


def load_dim_topics(spark, root):
    return _model(spark, root).dim_topics


def batch_topics(spark, root):
    return N.batch_topics(Feeds(spark, root).news_feed)


def load_fact_news_topics(spark, root):
    return _model(spark, root).fact_news_topics


def load_fact_news_topics_by_title(spark, root):
    m = _model(spark, root)
    return N.load_fact_news_topics_by_title(m.kept_articles, m.articles)


def load_fact_news_companies(spark, root):
    return _model(spark, root).fact_news_companies


def load_fact_news_companies_by_title(spark, root):
    m = _model(spark, root)
    return N.load_fact_news_companies_by_title(m.kept_articles, m.companies, m.articles)


def news_in_window(spark, root, day: str = "2025-03-12", window: str = "pm"):
    return N.news_in_window(_model(spark, root).articles, day, window)


def latest_news(spark, root, n: int = 1000):
    return N.latest_news(_model(spark, root).articles, n)


def news_revisions(spark, root):
    return Q.news_revisions(Feeds(spark, root).news_feed)


def news_column_checks(spark, root):
    return Q.news_column_checks(_model(spark, root).articles)


def unresolved_mentions(spark, root):
    m = _model(spark, root)
    return Q.unresolved_mentions(m.kept_articles, m.companies)


def _company_bridge(m: Model) -> DataFrame:
    return N.company_bridge_rows(m.kept_articles, m.companies)


def _ticker_sentiment(m: Model) -> DataFrame:
    """Mentions are added up by ticker and day first, so that a ticker in a tenth of all news joins as few rows."""
    daily = A.ticker_sentiment_daily(N.mention_elements(m.kept_articles))
    return C.attach_current_company(daily, "ticker", "publish_date", m.companies).drop("company_id")


def ticker_sentiment_daily(spark, root):
    return _ticker_sentiment(_model(spark, root))


def sector_sentiment_daily(spark, root):
    m = _model(spark, root)
    return A.sector_sentiment_daily(_company_bridge(m), m.companies)


def sentiment_next_return(spark, root):
    m = _model(spark, root)
    return A.sentiment_next_return(_ticker_sentiment(m), A.daily_returns(m.candles))


def topic_daily_activity(spark, root):
    m = _model(spark, root)
    return A.topic_daily_activity(N.topic_elements(m.kept_articles), m.articles)


def top_mentioned_tickers(spark, root, k: int = 10):
    return A.top_mentioned_tickers(_ticker_sentiment(_model(spark, root)), k)


def source_daily_activity(spark, root):
    return A.source_daily_activity(_model(spark, root).kept_articles)


def sentiment_label_mix(spark, root):
    return A.sentiment_label_mix(_model(spark, root).articles)


def approx_daily_distinct_tickers(spark, root):
    return A.approx_daily_distinct_tickers(_model(spark, root).kept_articles)


def late_arrivals(spark, root):
    f = Feeds(spark, root)
    return Q.late_arrivals(f.bar_responses, f.news_feed)


def table_counts(spark, root):
    """Row count of each of the seven warehouse tables.

    Surrogate keys do not change row counts, so the unkeyed rows of each table
    are counted (one union of seven count aggregates).
    """
    m = _model(spark, root)
    sources = {
        "dim_time": C.calendar_dates(m.daily_bars.select("trade_date"), m.kept_articles.select("publish_date")),
        "dim_companies": m.companies,
        "dim_topics": N.topic_names(m.news_feed),
        "dim_news": m.kept_articles,
        "fact_candles": m.candles,
        "fact_news_companies": N.company_bridge_rows(m.kept_articles, m.companies),
        "fact_news_topics": N.topic_elements(m.kept_articles).join(
            N.topic_names(m.news_feed).select("topic_name"), "topic_name"),
    }
    out = None
    for name, df in sources.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------------ jobs that store tables


def _store(spark, purpose: str, store_root: str | None = None) -> Store:
    return Store(spark, store_root or new_work_dir(spark, purpose))


def build_master_data(spark, root, store_root: str | None = None, per_snapshot: bool = False):
    """Load every listing and market snapshot in date order into the master tables.

    By default all pending snapshots form one batch (each load orders rows by
    snapshot date inside the batch, so this equals loading them day by day);
    ``per_snapshot=True`` runs one batch per snapshot date, as a daily job does.
    """
    f = Feeds(spark, root)
    store = _store(spark, "master", store_root)
    W.build_master_data(store, f.listings, f.markets, per_snapshot=per_snapshot)
    return W.table_rows(store, MASTER_TABLES)


def build_warehouse(spark, root, store_root: str | None = None, batch_days: int = 7):
    """The daily warehouse job over every batch: four dimensions and three facts."""
    f = Feeds(spark, root)
    store = _store(spark, "warehouse", store_root)
    W.build_warehouse(store, f.listings, f.markets, f.bar_responses, f.news_feed, batch_days=batch_days)
    return W.table_rows(store, WAREHOUSE_TABLES)


def full_refresh(spark, root, store_root: str | None = None):
    """Rebuild every table from the landed feeds with surrogate keys restarting at 1."""
    return W.full_refresh(_store(spark, "refresh", store_root), _model(spark, root))


def _views(m: Model) -> dict[str, DataFrame]:
    dim = m.dim_companies
    return {
        "dim_time": m.dim_time,
        "dim_companies": dim.select(
            "company_key", "company_name", "company_time_stamp", "company_ticket", "company_is_delisted",
            "company_exchange_name", "company_industry_name", "company_industry_sector", "company_sic_industry",
            "company_sic_sector",
        ),
        "dim_topics": m.dim_topics,
        "dim_news": m.dim_news.select(
            "new_id", "new_title", "new_url", "new_time_published", "new_overall_sentiment_score",
            "new_overall_sentiment_label", "news_time_id",
        ),
        "fact_candles": m.fact_candles,
        "fact_news_companies": m.fact_news_companies,
        "fact_news_topics": m.fact_news_topics,
    }


def export_dashboard_csv(spark, root, run_date: str = "2025-04-02", out_root: str | None = None):
    """Write the seven warehouse views as CSV (header, alphabetical columns) into ``<out>/<run_date>/``."""
    folder = os.path.join(out_root or new_work_dir(spark, "export"), run_date)
    m = _model(spark, root)
    # Several views are built on these.
    m.master.store_companies()
    for name in ("daily_bars", "dim_time", "dim_topics"):
        m.store(name)
    out = []
    for view, df in _views(m).items():
        df = materialize(df)
        _, header = export_csv(df, folder, view)
        out.append((view, df.count(), ",".join(header)))
    return spark.createDataFrame(out, "view string, rows bigint, header string")


def read_exported_csv(spark, folder: str, view: str) -> DataFrame:
    """Read one exported view back (all columns as text)."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(os.path.join(folder, view))


def land_news_by_batch(spark, root, lake: str | None = None, relanded: int = 2):
    """Land the raw news feed partitioned by batch_date, then land the first
    ``relanded`` dates again; each re-landing replaces only its date."""
    feed = Feeds(spark, root).news_feed
    lake = lake or new_work_dir(spark, "news-lake")
    land_partitioned(feed, lake, "batch_date")
    dates = [r[0] for r in feed.select("batch_date").distinct().orderBy("batch_date").limit(relanded).collect()]
    for d in dates:
        land_partitioned(feed.where(F.col("batch_date") == d), lake, "batch_date")
    stored = spark.read.parquet(lake)
    return stored.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("url").alias("urls")
    )


def publish_daily_bars(spark, root, lake: str | None = None):
    """Publish daily bars partitioned by trade_date; republishing a date replaces that date only."""
    bars = _model(spark, root).daily_bars.select(
        "ticker", "trade_date", "volume", "volume_weighted", "open", "close", "high", "low", "num_of_trades", "is_otc"
    )
    bars = materialize(bars)
    lake = lake or new_work_dir(spark, "bars-lake")
    land_partitioned(bars, lake, "trade_date")
    first = bars.agg(F.min("trade_date")).first()[0]
    if first is not None:
        land_partitioned(bars.where(F.col("trade_date") == first), lake, "trade_date")
    land_partitioned(bars.limit(0), lake, "trade_date")
    return spark.read.parquet(lake).select(*bars.columns)


def snapshot_clean_entities(spark, root, batch_date: str = "2025-03-10", out_root: str | None = None):
    """Write one snapshot's five cleaned entities as JSON Lines under ``<entity>/batch_date=<d>``."""
    f = Feeds(spark, root)
    d = F.lit(batch_date).cast("date")
    listings = f.listings.where(F.col("snapshot_date") == d)
    markets = f.markets.where(F.col("snapshot_date") == d)
    entities = {
        "regions": M.region_rows(markets).drop("snapshot_date"),
        "exchanges": M.exchange_rows(markets).drop("snapshot_date"),
        "industries": M.industry_rows(listings).drop("snapshot_date"),
        "sic_industries": M.clean(
            listings.select(
                "snapshot_date", "sic", F.col("sicIndustry").alias("sic_industry"), F.col("sicSector").alias("sic_sector")
            ),
            ("sic", "sic_industry", "sic_sector"),
        ).where(F.col("sic").rlike(r"^[0-9]+\z")).select(
            F.col("sic").try_cast("int").alias("sic_id"), "sic_industry", "sic_sector"
        ).where(F.col("sic_id").isNotNull()).distinct(),
        "companies": M.company_candidates(listings).drop("snapshot_date"),
    }
    base = out_root or new_work_dir(spark, "snapshots")
    out = []
    for name, df in entities.items():
        path = os.path.join(base, name, f"batch_date={batch_date}")
        write_json_lines(df, path)
        out.append((name, spark.read.text(path).count()))
    return spark.createDataFrame(out, "entity string, rows bigint")


def _feed_source(root: str, name: str) -> tuple[str, str | None]:
    """Folder and file pattern of a landed feed: a folder of parts, or one file in ``root``."""
    path = os.path.join(root, f"{name}.parquet")
    if "://" not in root and os.path.isfile(path):
        return root, f"{name}.parquet"
    return path, None


def ingest_new_bar_files(
    spark, root, lake: str | None = None, checkpoint: str | None = None, files_per_batch: int | None = None
):
    """Stream newly landed bar responses into a lake table partitioned by request_date.

    All files that wait form one micro-batch unless ``files_per_batch`` limits it.
    """
    f = Feeds(spark, root)
    folder, pattern = _feed_source(root, "bar_responses")
    work = new_work_dir(spark, "bar-ingest")
    lake = lake or os.path.join(work, "lake")
    checkpoint = checkpoint or os.path.join(work, "checkpoint")
    stream = file_stream(spark, folder, f.bar_responses.schema, pattern, files_per_batch)
    ingest_files(stream, lake, "request_date", checkpoint)
    return spark.read.parquet(lake).select(*f.bar_responses.columns)


def stream_candles(
    spark, root, store_root: str | None = None, checkpoint: str | None = None, files_per_batch: int | None = None
):
    """Incremental candle load from the bar-response stream."""
    f = Feeds(spark, root)
    work = new_work_dir(spark, "candle-stream")
    store = Store(spark, store_root or os.path.join(work, "warehouse"))
    companies = materialize(_master(spark, root).companies)
    folder, pattern = _feed_source(root, "bar_responses")
    stream = file_stream(spark, folder, f.bar_responses.schema, pattern, files_per_batch)
    stream_into_warehouse(
        stream, lambda b: W.load_bar_batch(store, b, companies), checkpoint or os.path.join(work, "checkpoint")
    )
    return store.read_or_empty("fact_candles").select(
        "ticker", "trade_date", "company_id", "candle_volume", "candle_volume_weighted", "candle_open",
        "candle_close", "candle_high", "candle_low", "candle_time_stamp", "candle_num_of_trades", "candle_is_otc",
    )


def stream_news(
    spark, root, store_root: str | None = None, checkpoint: str | None = None, files_per_batch: int | None = None
):
    """Incremental news load from the article stream; returns the company bridge."""
    f = Feeds(spark, root)
    work = new_work_dir(spark, "news-stream")
    store = Store(spark, store_root or os.path.join(work, "warehouse"))
    companies = materialize(_master(spark, root).companies)
    folder, pattern = _feed_source(root, "news_feed")
    stream = file_stream(spark, folder, f.news_feed.schema, pattern, files_per_batch)
    stream_into_warehouse(
        stream, lambda b: W.load_news_batch(store, b, companies), checkpoint or os.path.join(work, "checkpoint")
    )
    return store.read_or_empty("fact_news_companies").select(
        "url", "ticker", "company_id", "new_company_relevance_score", "new_company_ticker_sentiment_score",
        "new_company_ticker_sentiment_label",
    )


# ------------------------------------------------------------------ history, risk and coverage
def company_history(spark, root, store_root: str | None = None):
    """Every version of each listed company's attributes with the period in which it held.

    Only snapshots that the stored history has not seen yet are read.
    """
    store = _store(spark, "history", store_root)
    H.load_company_history(store, Feeds(spark, root).listings)
    return H.with_periods(store.read_or_empty("company_history"))


def article_reprints(spark, root):
    """Articles that reprint an earlier one, with the earliest such article and how similar they are."""
    return R.article_reprints(_model(spark, root).kept_texts)


def news_corpus_pipeline(spark, root, store_root: str | None = None):
    """Verdict and story of every article of the feed and the partners; writes daily sentiment that counts a story once."""
    articles = materialize(T.all_articles(_model(spark, root).kept_texts, read_table(spark, root, "partner_news")))
    verdicts = materialize(T.clean_corpus(articles))
    _store(spark, "stories", store_root).overwrite("story_sentiment", T.story_sentiment(articles, verdicts))
    return verdicts


def point_in_time_features(spark, root):
    """Prices and sentiment as known before each trading day's open, beside that day's return."""
    m = _model(spark, root)
    mentions = P.known_mentions(N.mention_elements(m.kept_articles, "fetched_at"))
    mentions = C.attach_current_company(mentions, "ticker", "publish_date", m.companies)
    return P.point_in_time_features(A.daily_returns(m.candles), m.parsed_bars, mentions)


def related_companies(spark, root, k: int = 10):
    return S.related_companies(_company_bridge(_model(spark, root)), k)


def topic_event_returns(spark, root):
    m = _model(spark, root)
    return S.topic_event_returns(_company_bridge(m), N.topic_elements(m.kept_articles), A.daily_returns(m.candles))


def news_bursts(spark, root):
    m = _model(spark, root)
    times = m.kept_articles.select("url", publish_seconds("time_published").alias("second"))
    return S.news_bursts(_company_bridge(m), times)


def news_reach(spark, root, store_root: str | None = None):
    """Distinct companies and articles in the news per day and week, from stored daily sketches."""
    m, store = _model(spark, root), _store(spark, "reach", store_root)
    store.overwrite_partitions("news_reach_daily", S.reach_sketches(_company_bridge(m), m.companies))
    return S.news_reach(store.read_or_empty("news_reach_daily"))


def missing_candles(spark, root):
    m = _model(spark, root)
    return K.missing_candles(m.candles, m.companies)


def ticker_risk(spark, root):
    return K.ticker_risk(A.daily_returns(_model(spark, root).candles))


def sentiment_backtest(spark, root):
    return K.sentiment_backtest(sentiment_next_return(spark, root))


def company_day_mart(spark, root, store_root: str | None = None, day: str | None = None, warehouse_root: str | None = None):
    """Write each company's candle, return, mentions and sentiment per day, partitioned by date.

    ``warehouse_root`` names a stored warehouse to read instead of building the facts from the feeds.  With ``day``
    only that date is written again; all others stay as they are.
    """
    if warehouse_root:
        stored = Store(spark, warehouse_root)
        candles, companies = stored.read_or_empty("fact_candles"), stored.read_or_empty("companies")
        sentiment = A.ticker_sentiment_daily(stored.read_or_empty("fact_news_companies"))
    else:
        m = _model(spark, root)
        m.master.store_companies()
        candles, companies, sentiment = m.candles, m.companies, _ticker_sentiment(m)
    store = _store(spark, "mart", store_root)
    K.write_day_mart(store, K.company_day_mart(A.daily_returns(candles, "candle_volume"), sentiment, companies), day)
    return store.read_or_empty("company_day_mart")


def stream_bar_gaps(
    spark, root, store_root: str | None = None, checkpoint: str | None = None, files_per_batch: int | None = None
):
    """Follow the bar stream and keep a table of the days on which a ticker's bars broke off.

    After each micro-batch the stored table holds the gaps of all bars so far, so late bars correct it.
    """
    f = Feeds(spark, root)
    work = new_work_dir(spark, "gap-stream")
    store = Store(spark, store_root or os.path.join(work, "gaps"))
    folder, pattern = _feed_source(root, "bar_responses")
    stream = file_stream(spark, folder, f.bar_responses.schema, pattern, files_per_batch)
    stream_into_warehouse(stream, lambda b: K.load_bar_gaps(store, b), checkpoint or os.path.join(work, "checkpoint"))
    return store.read_or_empty("bar_gaps")


# ------------------------------------------------------------------ landed files
def json_feed_to_parquet(spark, root, folder: str | None = None):
    """Convert landed JSON files to Parquet, one partition per file, and read the articles back.

    Converting a file again replaces its partition.
    """
    path = folder or new_work_dir(spark, "briefs")
    articles = landed_articles(read_table(spark, root, "landed_files"), "folder", "file_name")
    writer = articles.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("folder", "file_name").parquet(path)
    stored = spark.read.schema(f"folder string, file_name string, {ARTICLE}").parquet(path)
    return stored.select(*articles.columns)


def newest_landed_file(spark, root):
    """The articles of the last modified file of each landing folder."""
    return landed_articles(newest_files(read_table(spark, root, "landed_files")), "folder", "file_name", "modified_at")
