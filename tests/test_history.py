"""The company history grows snapshot by snapshot and comes out the same however its snapshots arrive."""

from __future__ import annotations

import pytest

from marketlake import jobs
from marketlake.plans import history as H
from marketlake.plans.store import Store
from marketlake.sources.tables import Feeds


def rows(store):
    return sorted(map(str, H.with_periods(store.read_or_empty("company_history")).collect()))


@pytest.fixture(scope="module")
def listings(spark, small_root):
    return Feeds(spark, small_root).listings


@pytest.fixture(scope="module")
def whole(spark, small_root, tmp_path_factory):
    return sorted(map(str, jobs.company_history(spark, small_root, str(tmp_path_factory.mktemp("h"))).collect()))


def dates(listings):
    return sorted(r[0] for r in listings.select("snapshot_date").distinct().collect())


def test_one_snapshot_at_a_time_and_again(spark, listings, whole, tmp_path):
    store = Store(spark, str(tmp_path))
    for d in dates(listings):
        H.load_company_history(store, listings.where(listings.snapshot_date <= d))
    assert rows(store) == whole
    H.load_company_history(store, listings)
    assert rows(store) == whole


def test_a_late_snapshot_changes_what_follows(spark, listings, whole, tmp_path):
    store, days = Store(spark, str(tmp_path)), dates(listings)
    H.load_company_history(store, listings.where(listings.snapshot_date != days[1]))
    H.load_company_history(store, listings)
    assert rows(store) == whole


def test_a_load_that_failed_before_it_was_noted(spark, listings, whole, tmp_path, monkeypatch):
    store, append = Store(spark, str(tmp_path)), Store.append

    def fail(self, name, df):
        if name == "company_history_snapshots":
            raise OSError("lost connection")
        append(self, name, df)

    H.load_company_history(store, listings.where(listings.snapshot_date == dates(listings)[0]))
    monkeypatch.setattr(Store, "append", fail)
    with pytest.raises(OSError):
        H.load_company_history(store, listings)
    monkeypatch.setattr(Store, "append", append)
    H.load_company_history(store, listings)
    assert rows(store) == whole


def test_a_state_that_returns_is_a_new_version(spark, tmp_path):
    # Made-up listings.
    row = lambda day, name, id="a": (id, name, "T", "NYSE", False, "c", "s", "i", "1", "x", "y", "USD", "l", day)
    table = [row("2025-01-01", "A"), row("2025-01-08", "A", "b"), row("2025-01-15", "B"), row("2025-01-15", "C", "b"), row("2025-01-29", "A")]
    columns = "id string, name string, ticker string, exchange string, isDelisted boolean, category string, sector string, industry string, sic string, sicSector string, sicIndustry string, currency string, location string, day string"
    df = spark.createDataFrame(table, columns).selectExpr("*", "cast(day AS date) AS snapshot_date").drop("day")
    store = Store(spark, str(tmp_path))
    H.load_company_history(store, df)
    got = [(r["version"], str(r["valid_from"]), str(r["valid_to"]), r["name"]) for r in H.with_periods(store.read("company_history")).orderBy("version").collect()]
    assert got == [(1, "2025-01-01", "2025-01-15", "A"), (2, "2025-01-15", "2025-01-29", "B"), (3, "2025-01-29", "None", "A")]
