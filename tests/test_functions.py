from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlake.functions import (
    blank_to_null,
    calendar_attributes,
    is_digits,
    numeric_text,
    publish_date,
    publish_seconds,
    round_half_even_long,
    utc_date_of_epoch_ms,
)


def test_blank_to_null_keeps_other_text_untrimmed(spark):
    vals = ["", " ", "\t", " ", "   ", " ", "\x1c", None, " x ", "x"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(blank_to_null("v")).collect()]
    assert got == [None] * 8 + [" x ", "x"]


def test_is_digits(spark):
    df = spark.createDataFrame([("3571",), ("3571.0",), (" 12",), ("",), ("-1",)], "v string")
    assert [r[0] for r in df.select(is_digits("v")).collect()] == [True, False, False, False, False]


def test_numeric_text_and_half_even_rounding(spark):
    df = spark.createDataFrame([("2.7",), ("3e9",), ("3.1e6",), ("2.5",), ("3.5",), ("abc",), ("true",), (None,)], "v string")
    got = df.select(numeric_text("v").alias("d")).select("d", round_half_even_long(F.col("d")).alias("r")).collect()
    assert [r["r"] for r in got] == [3, 3000000000, 3100000, 2, 4, None, None, None]


def test_epoch_date_is_utc_whatever_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 2025-03-03 21:00 UTC is 16:00 in New York; 00:30 UTC is still the previous evening there.
        df = spark.createDataFrame([(1741035600000,), (1741048200000,)], "t long")
        got = [r[0] for r in df.select(utc_date_of_epoch_ms("t")).collect()]
        assert got == [dt.date(2025, 3, 3), dt.date(2025, 3, 4)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_publish_times(spark):
    df = spark.createDataFrame(
        [("20250312T120030",), ("20250312T1201",), ("20250230T100000",), ("2025031212",), (None,)], "v string"
    )
    rows = df.select(publish_date("v").alias("d"), publish_seconds("v").alias("s")).collect()
    base = int(dt.datetime(2025, 3, 12, tzinfo=dt.timezone.utc).timestamp())
    assert rows[0]["s"] == base + 12 * 3600 + 30
    assert rows[1]["s"] == base + 12 * 3600 + 60
    assert rows[2]["d"] is None and rows[2]["s"] is None
    assert rows[3]["s"] is None and rows[4]["s"] is None


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(dt.date(2025, 3, 12),), (dt.date(2024, 12, 31),)], "date date")
    rows = calendar_attributes(df).collect()
    assert (rows[0]["day_of_week"], rows[0]["month"], rows[0]["quarter"], rows[0]["year"]) == ("Wednesday", "March", "1", 2025)
    assert (rows[1]["day_of_week"], rows[1]["month"], rows[1]["quarter"]) == ("Tuesday", "December", "4")
