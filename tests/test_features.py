"""Features by what was known when, against a plain scan.  All bars and mentions are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from marketlake.plans.features import known_mentions, point_in_time_features


def test_only_what_was_known_counts(spark):
    r = random.Random(4)
    day = lambda n: dt.date(2025, 3, 1) + dt.timedelta(days=n)
    noon = lambda d: dt.datetime(d.year, d.month, d.day, 12, tzinfo=dt.timezone.utc)
    hours = [-13, 0, 12, 13, 24, 36, 60, 200]  # some exactly at a cutoff, some corrected much later
    tickers = ["A", "B", "C"]
    bars = [
        (t, day(n), noon(day(n)) + dt.timedelta(hours=r.choice(hours)), r.randrange(5), i, float(r.choice([0, 1, 2, 5, 7])))
        for i, (t, n) in enumerate((r.choice(tickers[:2]), r.randrange(20)) for _ in range(90))
    ]
    news = [(r.choice(tickers), day(n), noon(day(n)) + dt.timedelta(hours=r.choice(hours)), r.random()) for n in range(20) for _ in range(3)]
    candles = [(t, day(n), float(n)) for t in tickers for n in range(25) if n % 6]
    got = point_in_time_features(
        spark.createDataFrame(candles, "ticker string, trade_date date, day_return double").repartition(3),
        spark.createDataFrame(bars, "ticker string, trade_date date, fetched_at timestamp, response_id long, pos int, close double"),
        known_mentions(
            spark.createDataFrame(
                news, "ticker string, publish_date date, fetched_at timestamp, new_company_ticker_sentiment_score double"
            )
        ),
    )
    want = {}
    for t, d, change in candles:
        known = {b[1]: b[5] for b in sorted(bars, key=lambda b: b[2:5]) if b[0] == t and b[1] < d and b[2] < noon(d)}
        last, before = [*sorted(known, reverse=True), None, None][:2]
        scores = [s for k, p, f, s in news if k == t and 1 <= (d - p).days <= 7 and f < noon(d)]
        want[t, d] = (
            last, known.get(last), known[last] / known[before] - 1 if before and known[before] else None,
            len(scores), round(sum(scores) / len(scores), 9) if scores else None, change,
        )
    rows = {(x[0], x[1]): (*x[2:6], None if x[6] is None else round(x[6], 9), x[7]) for x in got.collect()}
    assert rows == want
