"""Every job with reference SQL returns exactly the rows the SQL returns.

The SQL runs in DuckDB over the same Parquet files, written the plain
sequential way; the jobs run on Spark.  Rows are compared as multisets, with
floating-point values to nine significant digits.
"""

from __future__ import annotations

import pytest

from marketlake import jobs
from marketlake.plans import reference_sql as R
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

NAMES = sorted(k for k in dir(R) if k.isupper() and not k.startswith("_"))
# Jobs that write tables take longer; they are compared on the smallest scale only.
STORING = {"BUILD_MASTER_DATA", "BUILD_WAREHOUSE", "FULL_REFRESH", "EXPORT_DASHBOARD_CSV", "SNAPSHOT_CLEAN_ENTITIES",
           "LAND_NEWS_BY_BATCH", "PUBLISH_DAILY_BARS", "INGEST_NEW_BAR_FILES", "STREAM_CANDLES", "STREAM_NEWS",
           "STREAM_BAR_GAPS", "COMPANY_DAY_MART"}


@pytest.fixture(scope="module")
def duck_small(small_root):
    return duck(small_root)


@pytest.fixture(scope="module")
def duck_odd(odd_root):
    return duck(odd_root)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_small(spark, small_root, duck_small, name):
    df = getattr(jobs, name.lower())(spark, small_root)
    a = rows_of_spark(df)
    b = rows_of_duck(duck_small, getattr(R, name), df.columns)
    assert not diff(a, b), diff(a, b)


@pytest.mark.parametrize("name", [n for n in NAMES if n not in STORING])
def test_matches_reference_odd(spark, odd_root, duck_odd, name):
    df = getattr(jobs, name.lower())(spark, odd_root)
    a = rows_of_spark(df)
    b = rows_of_duck(duck_odd, getattr(R, name), df.columns)
    assert not diff(a, b), diff(a, b)
