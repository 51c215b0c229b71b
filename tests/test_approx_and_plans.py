"""Jobs without exact reference SQL: approximate aggregates against exact
brute-force answers, JSON records by round trip; and plan properties."""

from __future__ import annotations

import bisect
import inspect
import json
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.plans.model import Model


def test_approx_distinct_tickers_within_five_percent(spark, small_root):
    m = Model.from_root(spark, small_root)
    exact = {
        r["publish_date"]: r["n"]
        for r in m.kept_articles.select("publish_date", F.explode("ticker_sentiment.ticker").alias("t"))
        .where("t IS NOT NULL").groupBy("publish_date").agg(F.count_distinct("t").alias("n")).collect()
    }
    got = {r["publish_date"]: r["approx_tickers"] for r in jobs.approx_daily_distinct_tickers(spark, small_root).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, day


def test_approx_volume_quantiles_rank_within_one_percent(spark, small_root):
    m = Model.from_root(spark, small_root)
    vols = defaultdict(list)
    rows = m.candles.join(m.companies.select("company_id", "company_industry_sector"), "company_id").collect()
    for r in rows:
        vols[r["company_industry_sector"]].append(r["candle_volume"])
    got = {r["sector"]: r for r in jobs.approx_volume_quantiles(spark, small_root).collect()}
    assert set(got) == set(vols)
    for sector, v in vols.items():
        v.sort()
        n = len(v)
        assert got[sector]["candles"] == n
        for q, col in ((0.5, "p50_volume"), (0.95, "p95_volume")):
            x = got[sector][col]
            lo, hi = bisect.bisect_left(v, x), bisect.bisect_right(v, x)
            assert lo < hi, "the estimate must be one of the sector's volumes"
            target = q * n
            assert min(abs(r - target) for r in (lo, hi - 1, (lo + hi - 1) / 2)) <= max(1.0, 0.01 * n) + 1


def test_news_json_records_round_trip(spark, small_root):
    view = {r["new_url"]: r.asDict() for r in jobs.news_view(spark, small_root).collect()}
    recs = jobs.news_json_records(spark, small_root).collect()
    assert len(recs) == len(view)
    for r in recs:
        obj = json.loads(r["record"])
        want = view[r["url"]]
        assert set(obj) == set(want)
        for k, v in want.items():
            if isinstance(v, float):
                assert math.isclose(obj[k], v, rel_tol=1e-12)
            else:
                assert obj[k] == v, k


PLAN_JOBS = [
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == "marketlake.jobs" and not n.startswith("_")
    and n not in {"build_master_data", "build_warehouse", "full_refresh", "export_dashboard_csv", "land_news_by_batch",
                  "publish_daily_bars", "snapshot_clean_entities", "ingest_new_bar_files", "stream_candles",
                  "stream_news", "read_exported_csv"}
]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_in_the_plan(spark, small_root, name, capsys):
    getattr(jobs, name)(spark, small_root).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan, marker
