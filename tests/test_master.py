from __future__ import annotations

import datetime as dt
import random

from marketlake.plans import master as M
from marketlake.plans.store import Store
from marketlake.plans.warehouse import load_master_batch
from marketlake.session import new_work_dir

LISTING = (
    "id string, name string, ticker string, exchange string, isDelisted boolean, category string, sector string, "
    "industry string, sic string, sicSector string, sicIndustry string, currency string, location string, "
    "snapshot_date date"
)
MARKET = (
    "market_type string, region string, primary_exchanges string, local_open string, local_close string, "
    "current_status string, notes string, snapshot_date date"
)
D1, D2 = dt.date(2025, 3, 3), dt.date(2025, 3, 10)


def listing(i, ticker, delisted=False, name=None, sic="1000", day=D1, exchange="NYSE", names=("Mfg", "Widgets")):
    # Made-up listing rows.
    return (i, name or f"CO {ticker}", ticker, exchange, delisted, "Domestic Common Stock", "Tech", "Software", sic,
            names[0], names[1], "USD", "USA; Ohio", day)


def markets(spark, day=D1):
    return spark.createDataFrame(
        [("Equity", "United States", "NASDAQ, NYSE", "09:30", "16:00", "open", "", day)], MARKET
    )


def sequential_sic(rows):
    """The SIC rule as a plain sequential scan (the specification)."""
    codes, pairs, out = set(), set(), []
    for day, code, ind, sec in sorted(rows):
        if code not in codes and (ind, sec) not in pairs:
            codes.add(code)
            pairs.add((ind, sec))
            out.append((code, ind, sec))
    return sorted(out)


def test_sic_rounds_equal_the_sequential_scan(spark):
    rnd = random.Random(7)
    for _ in range(4):
        rows = {(rnd.choice([D1, D2]), rnd.randint(1000, 1012), f"I{rnd.randint(0, 5)}", f"S{rnd.randint(0, 1)}")
                for _ in range(40)}
        df = spark.createDataFrame(
            [listing(f"id{i}", f"T{i}", sic=str(c), day=d, names=(s, ind)) for i, (d, c, ind, s) in enumerate(rows)],
            LISTING,
        )
        got = sorted(tuple(r) for r in M.load_sic_industries(df).select("sic_id", "sic_industry", "sic_sector").collect())
        # first-seen day per (code, names) decides the order
        first = {}
        for d, c, ind, s in rows:
            first[(c, ind, s)] = min(first.get((c, ind, s), d), d)
        assert got == sequential_sic([(d, c, ind, s) for (c, ind, s), d in first.items()])


def test_renames_are_ignored_and_delisting_adds_a_version(spark):
    rows = [
        listing("a1", "ABC", name="ALPHA"),
        listing("a1", "ABC", name="ALPHA RENAMED", day=D2),
        listing("a2", "ABC", delisted=True, day=D2),
        listing("b1", "BBB", exchange="Nasdaq"),
        listing("c1", "CCC", sic="1000.0"),
    ]
    m = M.MasterData(spark.createDataFrame(rows, LISTING), markets(spark))
    comp = {(r["company_ticket"], r["company_is_delisted"]): r for r in m.companies.collect()}
    assert set(comp) == {("ABC", False), ("ABC", True)}
    assert comp[("ABC", False)]["company_name"] == "ALPHA" and comp[("ABC", True)]["update_date"] == D2
    reasons = {(r["id"], r["snapshot_date"]): r["reason"] for r in m.rejects.collect()}
    assert reasons == {("a1", D2): "duplicate_key", ("c1", D1): "bad_sic"}


def test_second_code_with_stored_names_is_skipped_and_its_company_rejected(spark):
    rows = [listing("a", "AAA", sic="2000"), listing("b", "BBB", sic="1000")]
    m = M.MasterData(spark.createDataFrame(rows, LISTING), markets(spark))
    assert [r["sic_id"] for r in m.sic_industries.collect()] == [1000]
    assert [(r["id"], r["reason"]) for r in m.rejects.collect()] == [("a", "unknown_sic")]


def test_master_load_is_rerun_safe(spark):
    rows = [listing("a1", "ABC"), listing("a2", "ABC", delisted=True, day=D2)]
    listings = spark.createDataFrame(rows, LISTING)
    mk = markets(spark).unionByName(markets(spark, D2))
    store = Store(spark, new_work_dir(spark, "test-master"))

    def snapshot():
        return {t: sorted(tuple(r) for r in store.read_or_empty(t).collect())
                for t in ("regions", "exchanges", "industries", "sic_industries", "companies", "company_rejects")}

    load_master_batch(store, listings.where("snapshot_date = DATE'2025-03-03'"), mk.where("snapshot_date = DATE'2025-03-03'"))
    load_master_batch(store, listings, mk)
    first = snapshot()
    load_master_batch(store, listings, mk)
    load_master_batch(store, listings.where("snapshot_date = DATE'2025-03-03'"), mk)
    assert snapshot() == first
    assert len(first["companies"]) == 2 and len(first["exchanges"]) == 2


def test_day_by_day_equals_one_batch(spark):
    from marketlake.plans.warehouse import build_master_data

    d3 = dt.date(2025, 3, 17)
    rows = [
        listing("a1", "ABC", sic="1000", names=("Mfg", "Widgets")),
        listing("b1", "BBB", sic="2000", day=D2, names=("Mfg", "Widgets")),  # second code, same names
        listing("b2", "BBB", sic="1999", day=D1, names=("Mfg", "Gadgets")),
        listing("a2", "ABC", delisted=True, day=D2),
        listing("a1", "ABC", name="RENAMED", day=d3),
        listing("c1", "CCC", exchange="NASDAQ", day=d3, sic="3000", names=("Svc", "Cloud")),
    ]
    listings = spark.createDataFrame(rows, LISTING)
    mk = spark.createDataFrame(
        [("Equity", "United States", "NYSE", "09:30", "16:00", "open", "", D1),
         ("Equity", "United States", "NASDAQ, NYSE", "09:30", "16:00", "open", "", D2),
         ("Equity", " Japan", "Tokyo, ", "09:00", "15:00", "open", "", D2),
         ("Equity", " Japan", "Tokyo, Nagoya", "", "15:00", "open", "", D1)],
        MARKET,
    )

    def tables(per_snapshot):
        store = Store(spark, new_work_dir(spark, "test-master-days"))
        build_master_data(store, listings, mk, per_snapshot=per_snapshot)
        return {t: sorted(tuple(r) for r in store.read_or_empty(t).collect())
                for t in ("regions", "exchanges", "industries", "sic_industries", "companies", "company_rejects")}

    daily, batch = tables(True), tables(False)
    assert daily == batch
    assert {r[1] for r in daily["exchanges"]} == {"NYSE", "NASDAQ", "Tokyo"}
    assert [r[0] for r in daily["sic_industries"]] == [1000, 1999, 3000]
