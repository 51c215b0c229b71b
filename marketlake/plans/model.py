"""The whole model of one set of landed feeds, built lazily and reused.

``Model`` wires master data, bars and news into the four dimensions and three
facts.  A feed is opened when a table first needs it.  Nothing is kept on the
executors, so a later job in the same session sees files landed meanwhile.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans import candles as C
from marketlake.plans import news as N
from marketlake.plans.master import MasterData
from marketlake.plans.store import stored_copy
from marketlake.sources.bars import bar_rejects, parse_bar_responses
from marketlake.sources.tables import Feeds


class Model:
    def __init__(self, feeds: Feeds):
        self.feeds = feeds
        self._t: dict[str, DataFrame] = {}
        self._stored: set[str] = set()

    @classmethod
    def from_root(cls, spark: SparkSession, root: str) -> "Model":
        return cls(Feeds(spark, root))

    @cached_property
    def listings(self) -> DataFrame:
        return self.feeds.listings

    @cached_property
    def markets(self) -> DataFrame:
        return self.feeds.markets

    @cached_property
    def bar_responses(self) -> DataFrame:
        return self.feeds.bar_responses

    @cached_property
    def news_feed(self) -> DataFrame:
        return self.feeds.news_feed

    @cached_property
    def master(self) -> MasterData:
        return MasterData(self.listings, self.markets)

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._t:
            self._t[name] = build()
        return self._t[name]

    def store(self, name: str) -> None:
        """Store a table once, so that what is built on it from now on reads it instead of building it again."""
        if name not in self._stored:
            self._t[name] = stored_copy(getattr(self, name))
            self._stored.add(name)

    # ---- bars
    @property
    def parsed_bars(self) -> DataFrame:
        return self._get("parsed_bars", lambda: parse_bar_responses(self.bar_responses))

    @property
    def bar_rejects(self) -> DataFrame:
        return self._get("bar_rejects", lambda: bar_rejects(self.bar_responses))

    @property
    def daily_bars(self) -> DataFrame:
        return self._get("daily_bars", lambda: C.daily_bars(self.parsed_bars))

    # ---- news
    @property
    def kept_articles(self) -> DataFrame:
        """The first fetch of every article, without its summary and authors."""
        return self._get("kept_articles", lambda: N.kept_articles(self.news_feed))

    @property
    def kept_texts(self) -> DataFrame:
        """The same rows with summary and authors."""
        return self._get("kept_texts", lambda: N.kept_articles(self.news_feed, texts=True))

    @property
    def articles(self) -> DataFrame:
        """The article dimension's rows without surrogate or calendar keys; needs the news feed only."""
        return self._get("articles", lambda: N.article_rows(self.kept_articles))

    # ---- dimensions
    @property
    def companies(self) -> DataFrame:
        return self.master.companies

    @property
    def dim_companies(self) -> DataFrame:
        return self.master.dim_companies

    @property
    def dim_time(self) -> DataFrame:
        def build():
            dates = C.calendar_dates(
                self.daily_bars.select("trade_date"), self.kept_articles.select("publish_date")
            )
            return C.load_dim_time(dates)

        return self._get("dim_time", build)

    @property
    def dim_topics(self) -> DataFrame:
        return self._get("dim_topics", lambda: N.load_dim_topics(self.news_feed))

    @property
    def dim_news(self) -> DataFrame:
        return self._get("dim_news", lambda: N.load_dim_news(self.kept_texts, self.article_keys, self.dim_time))

    @property
    def article_keys(self) -> DataFrame:
        return self._get("article_keys", lambda: N.article_keys(self.kept_articles))

    # ---- facts
    @property
    def fact_candles(self) -> DataFrame:
        def build():
            # The calendar and the candles both need the bars; stored, their bodies are parsed once.
            self.store("daily_bars")
            return C.load_fact_candles(self.daily_bars, self.companies, self.dim_time)

        return self._get("fact_candles", build)

    @property
    def candles(self) -> DataFrame:
        """Unkeyed candle rows (same rows as fact_candles, without surrogate or calendar keys)."""
        return self._get(
            "candles", lambda: C.attach_current_company(self.daily_bars, "ticker", "trade_date", self.companies)
            .select("ticker", "trade_date", "company_id", F.col("open").alias("candle_open"),
                    F.col("high").alias("candle_high"), F.col("low").alias("candle_low"),
                    F.col("close").alias("candle_close"), F.col("volume").alias("candle_volume"),
                    F.col("volume_weighted").alias("candle_volume_weighted"))
        )

    @property
    def fact_news_topics(self) -> DataFrame:
        return self._get(
            "fact_news_topics",
            lambda: N.load_fact_news_topics(self.kept_articles, self.article_keys, self.dim_topics),
        )

    @property
    def fact_news_companies(self) -> DataFrame:
        return self._get(
            "fact_news_companies", lambda: N.load_fact_news_companies(self.kept_articles, self.companies)
        )

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
