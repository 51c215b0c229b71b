"""Edge cases of company coverage, bursts, reach, gaps and the stored mart.  Small tables are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.plans import analytics as A
from marketlake.plans import coverage as S
from marketlake.plans import risk as K
from marketlake.plans.model import Model
from marketlake.plans.store import Store
from marketlake.sources.tables import Feeds


def test_an_article_with_very_many_tickers(spark):
    lists = {"long": [f"t{i:03}" for i in range(150)], "a": ["t001", "t002", "QVX"], "b": ["QVX", "t002"], "c": ["alone"]}
    table = spark.createDataFrame([(u, t) for u, ts in lists.items() for t in ts], "url string, ticker string")
    urls = {t: {u for u in lists if t in lists[u]} for t in itertools.chain(*lists.values())}
    expected = []
    for t in urls:
        others = [(-len(urls[t] & urls[o]) / len(urls[t] | urls[o]), o) for o in urls if o != t and urls[t] & urls[o]]
        expected += [(t, n + 1, o, len(urls[t] & urls[o]), -x) for n, (x, o) in enumerate(sorted(others)[:10])]
    assert sorted(map(tuple, S.related_companies(table).collect())) == sorted(expected)


def test_bursts_end_after_two_hours_and_not_at_midnight(spark):
    day = 86400
    seconds = {"T": [day - 60, day + 60, day + 60, day + 60 + 7200, day + 60 + 7200 + 7199, day + 60 + 2 * 7200], "U": [5, 6]}
    rows = [(f"{t}{i}", t, float(i), s) for t, v in seconds.items() for i, s in enumerate(v)]
    table = spark.createDataFrame(rows, "url string, ticker string, new_company_ticker_sentiment_score double, second long")
    got = S.news_bursts(table.drop("second"), table.select("url", "second")).select("ticker", F.unix_seconds("burst_start"), F.unix_seconds("burst_end"), "articles", "avg_sentiment")
    assert sorted(map(tuple, got.collect())) == [("T", day - 60, day + 60, 3, 1.0), ("T", day + 7260, day + 14460, 3, 4.0)]


def test_reach_is_close_to_exact_counts(spark, small_root, tmp_path):
    root = str(tmp_path)
    first = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.news_reach(spark, small_root, root).collect()}
    assert first == {tuple(r)[:3]: tuple(r)[3:] for r in jobs.news_reach(spark, small_root, root).collect()}
    m = jobs._model(spark, small_root)
    sector = m.companies.select("company_id", F.col("company_industry_sector").alias("sector"))
    exact = {}
    for r in jobs._company_bridge(m).join(sector, "company_id").collect():
        d = r["publish_date"]
        for period, start in (("day", d), ("week", d - dt.timedelta(d.weekday()))):
            for s in (r["sector"], None):
                tickers, urls = exact.setdefault((period, start, s), (set(), set()))
                tickers.add(r["ticker"])
                urls.add(r["url"])
    assert first.keys() == exact.keys()
    for key, sets in exact.items():
        assert all(abs(a - len(b)) <= 0.05 * len(b) for a, b in zip(first[key], sets))


def test_gaps_follow_late_and_repeated_responses(spark, small_root, tmp_path):
    responses = Feeds(spark, small_root).bar_responses
    expected = sorted(map(str, jobs.stream_bar_gaps(spark, small_root).collect()))
    store = Store(spark, str(tmp_path))
    for part in (2, 0, 2, 1):  # any order, one part twice
        K.load_bar_gaps(store, responses.where(F.col("response_id") % 3 == part))
    assert sorted(map(str, store.read("bar_gaps").collect())) == expected


def test_mart_from_a_stored_warehouse_and_one_date_again(spark, small_root, tmp_path):
    mart, warehouse = str(tmp_path / "mart"), str(tmp_path / "warehouse")
    columns = ["ticker", "date", "company_name", "close", "volume", "mentions"]
    view = lambda df: sorted(map(str, df.select(*columns, F.round("avg_sentiment", 9), F.round("day_return", 9)).collect()))
    built = view(jobs.company_day_mart(spark, small_root, mart))
    jobs.build_warehouse(spark, small_root, warehouse, batch_days=40)
    assert view(jobs.company_day_mart(spark, small_root, str(tmp_path / "other"), warehouse_root=warehouse)) == built
    store = Store(spark, mart)
    store.overwrite_partitions("company_day_mart", store.read("company_day_mart").where("date = '2025-03-12'").limit(1).checkpoint())
    assert len(view(store.read("company_day_mart"))) < len(built)
    assert view(jobs.company_day_mart(spark, small_root, mart, day="2025-03-12")) == built
    assert view(jobs.company_day_mart(spark, small_root, mart, day="2031-01-01")) == built


def test_flat_markets_and_prices_have_no_beta(spark):
    days = [f"2025-01-0{i}" for i in range(1, 5)]
    rows = [(t, d, c, r) for t, v in {"flat": [(2.0, None), (2.0, 0.0), (2.0, 0.0), (2.0, 0.0)]}.items() for d, (c, r) in zip(days, v)]
    table = spark.createDataFrame([*rows, ("new", "2025-01-04", 1.0, None)], "ticker string, trade_date string, close double, day_return double")
    assert [tuple(r) for r in K.ticker_risk(table).collect()] == [("flat", 3, 0.0, None, 0.0)]


@pytest.mark.parametrize("job, column", [("ticker_sentiment_daily", "summary"), ("load_fact_news_companies", "authors")])
def test_sentiment_reads_no_texts(spark, small_root, job, column):
    plan = getattr(jobs, job)(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "ticker_sentiment" in plan or job != "ticker_sentiment_daily"
    assert column not in plan


@pytest.mark.parametrize("job, table", [("load_fact_candles", "fact_candles"), ("load_dim_news", "dim_news")])
def test_stored_loads_add_nothing_again(spark, small_root, tmp_path, job, table):
    first = sorted(map(str, getattr(jobs, job)(spark, small_root, str(tmp_path)).collect()))
    assert first == sorted(map(str, getattr(jobs, job)(spark, small_root, str(tmp_path)).collect()))
    assert any(p.name.startswith({"fact_candles": "trade_date=", "dim_news": "publish_date="}[table]) for p in (tmp_path / table).iterdir())


def test_stored_tables_are_not_built_again(spark, small_root):
    m = Model.from_root(spark, small_root)
    companies = sorted(map(str, m.companies.collect()))
    m.master.store_companies()
    m.store("daily_bars")
    assert sorted(map(str, m.companies.collect())) == companies
    for table in (m.candles, m.dim_companies, m.dim_time, m.fact_candles):
        assert not [f for f in table.inputFiles() if "listings" in f or "bar_responses" in f]


def test_mart_reads_the_candles_once(spark):
    # Made-up prices and mentions: a day without news, one with news only, and rows without a ticker or a date.
    d1, d2, d3 = (dt.date(2025, 3, day) for day in (3, 4, 5))
    candles = spark.createDataFrame(
        [("A", d1, "c1", 10.0, 5), ("A", d2, "c1", 11.0, None), (None, d1, "c1", 1.0, 1), ("B", None, "c3", 1.0, 1)],
        "ticker string, trade_date date, company_id string, candle_close double, candle_volume bigint",
    )
    news = spark.createDataFrame(
        [("A", d2, 2, 0.5), ("A", d3, 1, None), (None, d3, 1, 0.1)], "ticker string, publish_date date, mentions bigint, avg_sentiment double"
    )
    companies = spark.createDataFrame(
        [("c1", "A", "Old", "NYSE", "Tech", d1), ("c2", "A", "New", "NASDAQ", None, d3), ("c3", "B", "B", "NYSE", None, d1)],
        "company_id string, company_ticket string, company_name string, company_exchange_name string, "
        "company_industry_sector string, update_date date",
    )
    mart = K.company_day_mart(A.daily_returns(candles, "candle_volume"), news, companies)
    rows = {r["date"]: r for r in mart.collect()}
    assert mart.count() == 3 and set(rows) == {d1, d2, d3}
    assert tuple(rows[d1])[2:] == ("Old", "NYSE", "Tech", 10.0, 5, None, 0, None)
    assert tuple(rows[d3])[2:] == ("New", "NASDAQ", None, None, None, None, 1, None)
    assert rows[d2]["mentions"] == 2 and rows[d2]["volume"] is None and abs(rows[d2]["day_return"] - 0.1) < 1e-9
