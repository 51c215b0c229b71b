from __future__ import annotations

import datetime as dt
import json

from marketlake.plans.candles import daily_bars
from marketlake.plans.quality import bar_corrections
from marketlake.sources.bars import bar_elements, bar_rejects, parse_bar_responses

T0 = 1741035600000  # 2025-03-03 21:00 UTC


def responses(spark, rows):
    return spark.createDataFrame(
        rows, "response_id long, request_date date, page int, fetched_at timestamp, status_code int, body string"
    )


def _r(rid, body, status=200, fetched=dt.datetime(2025, 3, 4, 1, 0), day=dt.date(2025, 3, 3)):
    return (rid, day, 0, fetched, status, body if body is None or isinstance(body, str) else json.dumps(body))


def test_parse_typed_bars_and_rejects(spark):
    # Made-up responses covering each odd case of the feed.
    bar = {"T": "ABC", "t": T0, "v": "3e9", "vw": 1.5, "o": 1, "c": 2, "h": 2.5, "l": 0.5, "n": 10}
    rows = [
        _r(1, {"results": [bar, dict(bar, T="DEF", v=2.7, otc=True), dict(bar, T="NOVW", vw=None),
                           dict(bar, T="GHI", o="x")]}),
        _r(2, {"status": "OK"}),
        _r(3, {"results": []}),
        _r(4, '{"results": [{"T": "A"'),
        _r(5, None, status=503),
        _r(6, None),
    ]
    df = responses(spark, rows)
    got = {r["ticker"]: r for r in parse_bar_responses(df).collect()}
    assert set(got) == {"ABC", "DEF"}
    assert got["ABC"]["volume"] == 3000000000 and got["ABC"]["is_otc"] is None
    assert got["DEF"]["volume"] == 3 and got["DEF"]["is_otc"] is True
    assert got["ABC"]["trade_date"] == dt.date(2025, 3, 3) and got["ABC"]["epoch_ms"] == T0
    rej = sorted((r["response_id"], r["ticker"], r["reason"]) for r in bar_rejects(df).collect())
    assert rej == [(1, "GHI", "bad_number"), (1, "NOVW", "missing_field"), (4, None, "invalid_json"),
                   (5, None, "http_error"), (6, None, "invalid_json")]


def test_first_landed_copy_wins(spark):
    bar = {"T": "ABC", "t": T0, "v": 100, "vw": 1.5, "o": 1, "c": 2, "h": 2.5, "l": 0.5, "n": 10}
    rows = [
        _r(7, {"results": [dict(bar, c=2.2)]}, fetched=dt.datetime(2025, 3, 6, 1, 0)),
        _r(5, {"results": [bar]}, fetched=dt.datetime(2025, 3, 4, 1, 0)),
        _r(6, {"results": [dict(bar, c=9.9)]}, fetched=dt.datetime(2025, 3, 4, 1, 0)),
    ]
    parsed = parse_bar_responses(responses(spark, rows))
    [kept] = daily_bars(parsed).collect()
    assert (kept["response_id"], kept["close"]) == (5, 2.0)
    [corr] = bar_corrections(parsed).collect()
    assert (corr["copies"], corr["kept_close"], corr["last_close"]) == (3, 2.0, 2.2)


def test_only_strict_json_loads_and_every_element_counts(spark):
    # Made-up bodies, some deliberately corrupted.
    bar = '{"T": "A", "t": 1741000000000, "v": 1, "vw": 1, "o": 1, "c": 2, "h": 3, "l": 1, "n": 1}'
    bodies = {
        1: '{"results": [%s]}' % bar,
        2: '{"results": [%s]}' % bar.replace('"', "'"),
        3: '{"results": [%s]} x' % bar,
        4: '{"results": [%s]}{"a": 1}' % bar,
        5: '{"results": [%s]}, {"a": 1}' % bar,
        6: '{"a": 1, "a": 2, "results": [%s]}' % bar,
        7: '{"results": [5, %s, null, "x"]}' % bar,
        8: '{"results": [%s' % bar,
        9: '{"results": 5}',
        10: "[1, 2]",
        11: "null",
        12: " ",
        13: '{"results": [%s]}\n ' % bar,
        14: '{"results": [{"v": NaN}]}',
    }
    rows = [(i, "2025-03-03", 200, b) for i, b in bodies.items()]
    table = spark.createDataFrame(rows, "response_id long, day string, status_code int, body string").selectExpr(
        "response_id", "cast(day AS date) AS request_date", "timestamp_seconds(0) AS fetched_at", "status_code", "body"
    )
    assert sorted(r["response_id"] for r in parse_bar_responses(table).collect()) == [1, 6, 7, 13]
    rejects = sorted((r["response_id"], r["reason"]) for r in bar_rejects(table).collect())
    assert rejects == [(i, "invalid_json") for i in (2, 3, 4, 5)] + [(7, "missing_field")] * 3 + [(i, "invalid_json") for i in (8, 12, 14)]


def test_responses_of_one_row_group_are_parsed_by_many_tasks(spark, tmp_path):
    # Made-up responses in one file that Spark reads in many splits, of which only one holds the rows.
    body = {"results": [{"T": "ABC", "t": T0, "v": 1, "vw": 1.5, "o": 1, "c": 2, "h": 2.5, "l": 0.5, "n": 10}]}
    path = str(tmp_path / "responses")
    responses(spark, [_r(i, body) for i in range(200)]).coalesce(1).write.parquet(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500b")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        sizes = bar_elements(spark.read.parquet(path)).rdd.glom().map(len).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sum(sizes) == 200 and max(sizes) < 100


def test_filters_use_the_parsed_values(spark):
    plan = parse_bar_responses(responses(spark, [_r(1, {"results": []})]))._jdf.queryExecution().executedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("from_json" in line or "RLIKE" in line for line in filters)
