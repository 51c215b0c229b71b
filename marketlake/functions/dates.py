"""Date and time helpers that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MS_PER_DAY = 86_400_000
_S_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date_of_epoch_ms(c: Column | str) -> Column:
    """UTC calendar date of an epoch in milliseconds."""
    return F.date_from_unix_date(F.floor(_col(c) / _MS_PER_DAY).cast("int"))


def utc_date_of_instant(c: Column | str) -> Column:
    """UTC calendar date of a timestamp (an instant), whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / _S_PER_DAY).cast("int"))


def utc_midnight(c: Column | str) -> Column:
    """The instant 00:00 UTC of a date."""
    return F.timestamp_seconds(F.unix_date(_col(c)).cast("bigint") * _S_PER_DAY)


def publish_date(c: Column | str) -> Column:
    """Date of a yyyyMMdd'T'HHmm[ss] publication stamp: its first eight characters."""
    return F.try_to_date(F.substring(_col(c), 1, 8), "yyyyMMdd")


def publish_seconds(c: Column | str) -> Column:
    """Seconds since the epoch (UTC) of yyyyMMdd'T'HHmmss, or yyyyMMdd'T'HHmm.

    Null when the text has another shape or the fields are out of range.
    """
    c = _col(c)
    hh = F.substring(c, 10, 2).try_cast("int")
    mi = F.substring(c, 12, 2).try_cast("int")
    ss = F.when(F.length(c) == 15, F.substring(c, 14, 2).try_cast("int")).otherwise(F.lit(0))
    shaped = (F.length(c).isin(13, 15)) & (F.substring(c, 9, 1) == "T") & c.rlike(r"^[0-9]{8}T[0-9]{4}([0-9]{2})?$")
    valid = shaped & hh.between(0, 23) & mi.between(0, 59) & ss.between(0, 59)
    day = F.unix_date(publish_date(c)).cast("bigint")
    return F.when(valid, day * _S_PER_DAY + hh * 3600 + mi * 60 + ss)


def calendar_attributes(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Full English weekday and month names, quarter as text '1'..'4' and year."""
    d = F.col(date_col)
    return df.withColumns(
        {
            "day_of_week": F.date_format(d, "EEEE"),
            "month": F.date_format(d, "MMMM"),
            "quarter": F.quarter(d).cast("string"),
            "year": F.year(d).cast("int"),
        }
    )


def batch_dates(run_date: Column | str) -> dict[str, Column]:
    """The day before ``run_date`` (a date text or column) in the formats the daily fetches use.

    ``day`` (date), ``dashed`` (yyyy-MM-dd), ``underscored`` (yyyy_MM_dd) and the
    whole-day bounds ``from_stamp`` / ``to_stamp`` as yyyyMMdd'T'HHmm.
    """
    start = F.lit(run_date) if isinstance(run_date, str) else run_date
    d = F.date_sub(F.to_date(start), 1)
    return {
        "day": d,
        "dashed": F.date_format(d, "yyyy-MM-dd"),
        "underscored": F.date_format(d, "yyyy_MM_dd"),
        "from_stamp": F.concat(F.date_format(d, "yyyyMMdd"), F.lit("T0000")),
        "to_stamp": F.concat(F.date_format(d, "yyyyMMdd"), F.lit("T2359")),
    }


def truncate_time(c: Column | str, unit: str) -> Column:
    """Truncate a timestamp to ``day``, ``month`` or ``year``."""
    if unit not in ("day", "month", "year"):
        raise ValueError(f"unit must be day, month or year, got {unit!r}")
    return F.date_trunc(unit, _col(c))
