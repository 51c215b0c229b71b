"""Rerun-safe loads of the master tables and the warehouse into a Store.

The daily jobs are expressed as batch loads that can be replayed:

* ``load_master_batch`` applies listing and market snapshots (parents first:
  regions, exchanges, industries, SIC industries, companies, rejects);
  known keys are skipped, so a replayed snapshot changes nothing.
* ``load_bar_batch`` adds missing calendar dates, then adds candles or
  replaces a stored candle when an earlier-landed copy arrives.
* ``load_news_batch`` adds topics and dates, then articles (an earlier fetch
  replaces a stored article), then rebuilds the bridge rows of exactly the
  articles whose stored rows are missing or outdated.

The same functions serve the daily batch jobs and the streaming
``foreachBatch`` loads, so streaming and batch give the same tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import calendar_attributes, utc_date_of_instant
from marketlake.operators.keys import assign_keys, max_key
from marketlake.plans import candles as C
from marketlake.plans import master as M
from marketlake.plans import news as N
from marketlake.plans.model import Model
from marketlake.plans.store import (
    Store, insert_missing, materialize, partitions_of, replace_rows_of, rewrite_partitions, upsert, within_partitions,
)
from marketlake.schemas import FACT_TABLES, TABLES
from marketlake.session import new_work_dir
from marketlake.sinks.files import land_partitioned
from marketlake.sources.bars import parse_bar_responses


# ------------------------------------------------------------------ master data
def load_master_batch(store: Store, listings: DataFrame, markets: DataFrame) -> None:
    """Apply listing and market snapshots; what is stored already stays as it is.

    The two feeds of a date may come together, one after the other or in parts: known keys are never added
    again, and the rejects of the given listings are judged anew.
    """
    insert_missing(store, "regions", M.load_regions(markets, store.read("regions")), ["region_name"])
    regions = store.read("regions")
    insert_missing(store, "exchanges", M.load_exchanges(markets, regions, store.read("exchanges")), ["exchange_name"])
    insert_missing(
        store, "industries", M.load_industries(listings, store.read("industries")), ["industry_name", "industry_sector"]
    )
    insert_missing(store, "sic_industries", M.load_sic_industries(listings, store.read("sic_industries")), ["sic_id"])
    stored = store.read("companies")
    companies, rejects = M.companies_and_rejects(
        listings, store.read("exchanges"), store.read("industries"), store.read("sic_industries"), stored
    )
    rejects = materialize(rejects)
    insert_missing(store, "companies", companies, ["company_ticket", "company_is_delisted"])
    # A row that is stored as a company is never also a reject.
    own = store.read("companies").select(F.col("company_id").alias("id"), F.col("update_date").alias("snapshot_date"))
    _judge_again(store, listings, rejects.join(own, ["id", "snapshot_date"], "left_anti").dropDuplicates(["snapshot_date", "id"]))


def _judge_again(store: Store, listings: DataFrame, rejects: DataFrame) -> None:
    """Store ``rejects``, and drop stored rejects of these listings that no longer hold.

    Only the snapshots concerned are rewritten, so a load that fails meanwhile cannot lose rejects of others.
    """
    keys = ["snapshot_date", "id"]
    old = store.read("company_rejects")
    if old is not None:
        judged = listings.select(*keys).distinct()
        outdated = old.join(judged, keys, "left_semi").join(rejects.select(*keys, "reason"), [*keys, "reason"], "left_anti")
        if not outdated.isEmpty():
            snapshots = outdated.select("snapshot_date").union(rejects.select("snapshot_date"))
            rewrite_partitions(store, "company_rejects", snapshots, old.join(judged, keys, "left_anti"), rejects)
            return
    insert_missing(store, "company_rejects", rejects, keys)


def build_master_data(store: Store, listings: DataFrame, markets: DataFrame, per_snapshot: bool = True) -> None:
    """Load every snapshot in date order (one batch per snapshot date, or all at once)."""
    if not per_snapshot:
        load_master_batch(store, listings, markets)
        return
    dates = sorted(
        r[0] for r in listings.select("snapshot_date").union(markets.select("snapshot_date")).distinct().collect()
    )
    for d in dates:
        load_master_batch(
            store, listings.where(F.col("snapshot_date") == d), markets.where(F.col("snapshot_date") == d)
        )


# ------------------------------------------------------------------ warehouse
def load_dim_companies_upto(store: Store, day) -> None:
    """Add the company versions stored with update_date on or before ``day`` that the dimension lacks."""
    comps = store.read("companies")
    if comps is None:
        return
    new = comps.where(F.col("update_date") <= F.lit(day))
    dim = store.read("dim_companies")
    if dim is not None:
        new = new.join(
            dim.select("company_ticket", "company_is_delisted"), ["company_ticket", "company_is_delisted"], "left_anti"
        )
    rows = M.denormalize_companies(
        new, store.read("exchanges"), store.read("industries"), store.read("sic_industries"), max_key(dim, "company_key")
    )
    insert_missing(store, "dim_companies", rows, ["company_ticket", "company_is_delisted"])


def load_dates(store: Store, dates: DataFrame) -> None:
    """Add calendar rows for dates the calendar lacks (dimensions before facts)."""
    d = dates.select(F.col(dates.columns[0]).alias("date")).where(F.col("date").isNotNull()).distinct()
    insert_missing(store, "dim_time", calendar_attributes(d, "date"), ["date"], ["date"])


def load_bar_batch(store: Store, responses: DataFrame, companies: DataFrame, more_dates: DataFrame | None = None) -> None:
    """Calendar dates first, then candles: new ones added, earlier-landed copies replace stored ones.

    The bodies are parsed once, for the dates as well as the rows.  ``more_dates`` join the calendar with them.
    """
    daily = materialize(C.daily_bars(parse_bar_responses(responses)))
    dates = daily.select("trade_date")
    load_dates(store, dates if more_dates is None else dates.union(more_dates))
    bars, first, last = daily.agg(F.count(F.lit(1)), F.min("trade_date"), F.max("trade_date")).first()
    if not bars:
        return
    rows = C.candle_rows(daily, companies, store.read("dim_time"))
    upsert(store, "fact_candles", rows, ["ticker", "trade_date"], ["fetched_at", "response_id", "pos"],
           ["trade_date", "ticker"], within=(first, last))


ARTICLE_VERSION = ["fetched_at", "fetch_rank", "fetch_hash"]


def load_article_batch(store: Store, feed: DataFrame, more_dates: DataFrame | None = None) -> DataFrame:
    """Calendar dates first, then articles: new ones added, an earlier fetch replaces a stored one.

    Returns the batch's kept articles.  ``more_dates`` join the calendar with theirs.
    """
    kept = N.kept_articles(feed, texts=True).withColumns(
        {"fetch_rank": N.window_rank(), "fetch_hash": N.fetch_tiebreak()}
    )
    kept = materialize(kept)
    dates = kept.select("publish_date")
    load_dates(store, dates if more_dates is None else dates.union(more_dates))
    rows = N.dim_news_rows(kept, store.read("dim_time"), *ARTICLE_VERSION).where("new_url IS NOT NULL")
    upsert(store, "dim_news", rows, ["new_url"], ARTICLE_VERSION, ["publish_date", "new_url"])
    return kept


def load_news_batch(store: Store, feed: DataFrame, companies: DataFrame) -> None:
    """Topics and dates, then articles, then the bridges of added or replaced articles."""
    if feed.isEmpty():
        return
    topics = N.topic_names(feed)
    insert_missing(store, "dim_topics", topics, ["topic_name"], ["first_batch", "topic_name"])
    kept, version = load_article_batch(store, feed), ARTICLE_VERSION
    # The bridges follow from what is stored, not from what this attempt added: if an earlier attempt failed
    # after writing the articles, the next one still completes them.
    # A stored fetch lies in the partition of its publication date, so no other partitions are read.
    first, last = kept.agg(F.min("publish_date"), F.max("publish_date")).first()
    own = store.read("dim_news").where(F.col("publish_date").between(first, last) | F.col("publish_date").isNull())
    own = own.select("new_id", F.col("new_url").alias("url"), *version)
    articles = materialize(kept.drop("summary", "authors").join(own, ["url", *version]))
    keys = articles.select("new_id", F.col("url").alias("new_url"), "publish_date")
    topic_rows = N.topic_bridge_rows(articles.drop("new_id"), keys, store.read("dim_topics"))
    _complete_bridge(store, "fact_news_topics", articles, topic_rows, ["url", "topic_name"])
    company_rows = N.company_bridge_rows(articles, companies).drop("title")
    _complete_bridge(store, "fact_news_companies", articles, company_rows, ["url", "ticker"])


def _complete_bridge(store: Store, name: str, articles: DataFrame, rows: DataFrame, key_order: list[str]) -> None:
    """Replace the bridge rows of those articles whose stored rows differ from ``rows``."""
    rows, urls = materialize(rows), articles.select("url")
    # New articles have no stored rows yet; mostly there are no others, and the stored values are not read.
    stored_in = partitions_of(store, name, urls, "url")
    if stored_in:
        values = [c for c in rows.columns if not c.endswith("_id")]
        old = within_partitions(store, name, stored_in)
        new, old = rows.select(*values), old.join(urls, "url", "left_semi").select(*values)
        both = new.withColumn("_n", F.lit(1)).union(old.withColumn("_n", F.lit(-1)))
        urls = materialize(both.groupBy(*values).agg(F.sum("_n").alias("_n")).where("_n <> 0").select("url").distinct())
        if urls.isEmpty():
            return
    replace_rows_of(store, name, urls, "url", rows.join(urls, "url", "left_semi"), key_order, stored_in)


def landing_date(responses: DataFrame) -> DataFrame:
    return responses.withColumn("_landed", utc_date_of_instant("fetched_at"))


def by_date(feed: DataFrame, date: str) -> DataFrame:
    """The feed stored in partitions of ``date``: a batch then reads its own dates instead of the whole feed."""
    folder = new_work_dir(feed.sparkSession, "batches")
    land_partitioned(feed, folder, date)
    return feed.sparkSession.read.schema(feed.schema).parquet(folder).select(*feed.columns)


def build_warehouse(
    store: Store,
    listings: DataFrame,
    markets: DataFrame,
    bar_responses: DataFrame,
    news_feed: DataFrame,
    batch_days: int = 1,
) -> None:
    """The daily warehouse job over every batch date in order.

    Master data first (all snapshots up to the batch), then per batch: new
    company versions, bars (by landing date) and news (by batch date).
    ``batch_days`` groups consecutive days into one load; the result does not
    depend on it.
    """
    build_master_data(store, listings, markets, per_snapshot=False)
    companies = materialize(store.read("companies"))
    bars = landing_date(bar_responses)
    days = sorted(
        r[0]
        for r in bars.select("_landed")
        .union(news_feed.select("batch_date"))
        .union(companies.select("update_date"))
        .distinct()
        .collect()
    )
    groups = [days[i : i + batch_days] for i in range(0, len(days), batch_days)]
    if len(groups) > 1:
        bars, news_feed = by_date(bars, "_landed"), by_date(news_feed, "batch_date")
    for g in groups:
        lo, hi = g[0], g[-1]
        load_dim_companies_upto(store, hi)
        load_bar_batch(store, bars.where(F.col("_landed").between(lo, hi)).drop("_landed"), companies)
        load_news_batch(store, news_feed.where(F.col("batch_date").between(lo, hi)), companies)


def table_rows(store: Store, names: Iterable[str]) -> DataFrame:
    """(table, rows) of stored tables, as one small result."""
    spark = store.spark
    out = [(n, store.count(n)) for n in names]
    return spark.createDataFrame(out, "table string, rows bigint")


# ------------------------------------------------------------------ full refresh
REFRESHED = (
    "regions", "exchanges", "industries", "dim_time", "dim_companies", "dim_topics", "dim_news",
    "fact_candles", "fact_news_companies", "fact_news_topics",
)


def full_refresh(store: Store, model: Model) -> DataFrame:
    """Empty every table (facts first), then rebuild all from the feeds with keys from 1.

    Returns (table, rows, min_key, max_key) for the keyed tables.
    """
    for name in (*FACT_TABLES, "dim_news", "dim_topics", "dim_companies", "dim_time", "company_rejects",
                 "companies", "sic_industries", "industries", "exchanges", "regions"):
        store.empty(name)
    m = model.master
    store.overwrite("regions", m.regions)
    store.overwrite("exchanges", m.exchanges)
    store.overwrite("industries", m.industries)
    store.overwrite("sic_industries", m.sic_industries)
    store.overwrite("companies", m.companies)
    store.overwrite("company_rejects", m.rejects)
    store.overwrite("dim_time", model.dim_time)
    store.overwrite("dim_companies", model.dim_companies)
    store.overwrite("dim_topics", model.dim_topics)
    kept = model.kept_articles.withColumns({"fetch_rank": N.window_rank(), "fetch_hash": N.fetch_tiebreak()})
    store.overwrite("dim_news", model.dim_news.join(
        kept.select(F.col("url").alias("new_url"), "fetched_at", "fetch_rank", "fetch_hash"), "new_url"))
    store.overwrite("fact_candles", C.load_fact_candles_with_source(model.daily_bars, model.companies, model.dim_time))
    store.overwrite("fact_news_topics", model.fact_news_topics.join(
        model.dim_news.select(F.col("new_url").alias("url"), "publish_date"), "url"))
    bridge = N.company_bridge_rows(model.kept_articles, model.companies)
    store.overwrite("fact_news_companies", assign_keys(bridge, "new_company_id", ["url", "ticker"]))
    rows = []
    for name in REFRESHED:
        key = TABLES[name][2]
        r = store.read(name).agg(F.count(F.lit(1)), F.min(key), F.max(key)).first()
        rows.append((name, r[0], r[1], r[2]))
    return store.spark.createDataFrame(rows, "table string, rows bigint, min_key bigint, max_key bigint")
