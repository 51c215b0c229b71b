"""Master data: listing and market snapshots -> regions, exchanges, industries,
SIC industries and companies.

Every load follows one rule: snapshots are applied in date order and a row is
added only when its conflict key is new, so stored rows never change.  Because
the key alone decides, the final tables are computed declaratively: the first
snapshot that carries a key wins, ties inside a snapshot go to the stated
order.  Reference checks are evaluated "as of" the snapshot, i.e. a parent
counts only if it was added on or before the child's snapshot, exactly as a
parents-first daily run would see it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import blank_to_null, is_digits, nullify_blanks, utc_midnight
from marketlake.operators.dedupe import first_per_key
from marketlake.operators.keys import assign_keys, max_key
from marketlake.plans.store import stored_copy
from marketlake.session import shared_dir

COMPANY_FIELDS = (
    "id", "name", "ticker", "exchange", "isDelisted", "category", "sector",
    "industry", "sic", "currency", "location",
)
# The company master keeps only these exchanges and this currency (exact text).
UNIVERSE_EXCHANGES = ("NYSE", "NASDAQ")
UNIVERSE_CURRENCY = "USD"


def clean(df: DataFrame, fields: tuple[str, ...] | list[str], keep: tuple[str, ...] = ("snapshot_date",)) -> DataFrame:
    """Project ``keep + fields``; blank text -> null; whole repeats removed; incomplete rows dropped."""
    out = nullify_blanks(df.select(*keep, *fields), [c for c in fields if dict(df.dtypes)[c] == "string"])
    return out.distinct().dropna("any", subset=list(fields))


def clean_listings(listings: DataFrame) -> DataFrame:
    """Cleaned company entity of every snapshot, before any exchange or currency filter."""
    return clean(listings, COMPANY_FIELDS)


def listing_universe(listings: DataFrame) -> DataFrame:
    """Listings on NYSE or NASDAQ priced in USD (case-sensitive, untrimmed); repeats kept."""
    return listings.where(F.col("exchange").isin(*UNIVERSE_EXCHANGES) & (F.col("currency") == UNIVERSE_CURRENCY))


def company_candidates(listings: DataFrame) -> DataFrame:
    """The rows the company load considers: universe, cleaned, distinct, complete."""
    return clean(listing_universe(listings), COMPANY_FIELDS)


# ---------------------------------------------------------------- regions
def region_rows(markets: DataFrame) -> DataFrame:
    out = markets.select(
        "snapshot_date",
        F.col("region").alias("region_name"),
        F.col("local_open").alias("region_local_open"),
        F.col("local_close").alias("region_local_close"),
    )
    return clean(out, ("region_name", "region_local_open", "region_local_close"))


def regions_added(markets: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Unkeyed new regions with ``added_on``: what reference checks need."""
    rows = region_rows(markets)
    if stored is not None:
        rows = rows.join(stored.select("region_name"), "region_name", "left_anti")
    return first_per_key(
        rows, ["region_name"], ["snapshot_date", "region_local_open", "region_local_close"]
    ).withColumnRenamed("snapshot_date", "added_on")


def load_regions(markets: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per region name, first snapshot wins, then smallest (open, close).

    With ``stored`` (the regions table so far) only regions it lacks are
    returned, keyed after its highest key.  Carries ``added_on``, the snapshot
    that added the region.
    """
    first = regions_added(markets, stored)
    return assign_keys(first, "region_id", ["added_on", "region_name"], max_key(stored, "region_id")).select(
        "region_id", "region_name", "region_local_open", "region_local_close", "added_on"
    )


# ---------------------------------------------------------------- exchanges
def exchange_rows(markets: DataFrame) -> DataFrame:
    """(snapshot, region, exchange) pairs from the ', '-separated lists; a null list gives none."""
    out = markets.select(
        "snapshot_date",
        F.col("region"),
        F.explode(F.split(F.col("primary_exchanges"), ", ")).alias("exchange_name"),
    )
    return clean(out, ("region", "exchange_name"))


def exchanges_added(markets: DataFrame, regions: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Unkeyed new exchanges with ``added_on`` (and ``region_id`` when ``regions`` has keys)."""
    rows = exchange_rows(markets)
    if stored is not None:
        rows = rows.join(stored.select("exchange_name"), "exchange_name", "left_anti")
    rcols = [F.col("region_name").alias("region"), F.col("added_on").alias("_r_on")]
    if "region_id" in regions.columns:
        rcols.append("region_id")
    rows = rows.join(regions.select(*rcols), "region").where(F.col("_r_on") <= F.col("snapshot_date"))
    return first_per_key(rows, ["exchange_name"], ["snapshot_date", "region"]).withColumnRenamed(
        "snapshot_date", "added_on"
    )


def load_exchanges(
    markets: DataFrame, regions: DataFrame | None = None, stored: DataFrame | None = None
) -> DataFrame:
    """One row per exchange name, linked to the region that first listed it.

    ``regions`` must hold every region stored so far (including this batch's).
    """
    regions = regions if regions is not None else load_regions(markets)
    first = exchanges_added(markets, regions, stored)
    return assign_keys(first, "exchange_id", ["added_on", "exchange_name"], max_key(stored, "exchange_id")).select(
        "exchange_id",
        "exchange_name",
        F.col("region_id").alias("exchange_region_id"),
        F.col("region").alias("region_name"),
        "added_on",
    )


# ---------------------------------------------------------------- industries
def industry_rows(listings: DataFrame) -> DataFrame:
    out = listings.select(
        "snapshot_date", F.col("industry").alias("industry_name"), F.col("sector").alias("industry_sector")
    )
    return clean(out, ("industry_name", "industry_sector"))


def industries_added(listings: DataFrame) -> DataFrame:
    """Unkeyed distinct (industry, sector) pairs with the first snapshot carrying them."""
    return (
        industry_rows(listings)
        .groupBy("industry_name", "industry_sector")
        .agg(F.min("snapshot_date").alias("added_on"))
    )


def load_industries(listings: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Every distinct (industry, sector) pair of any listing, keyed in order of first sight."""
    first = (
        industry_rows(listings)
        .groupBy("industry_name", "industry_sector")
        .agg(F.min("snapshot_date").alias("added_on"))
    )
    if stored is not None:
        first = first.join(stored.select("industry_name", "industry_sector"), ["industry_name", "industry_sector"], "left_anti")
    start = max_key(stored, "industry_id")
    return assign_keys(first, "industry_id", ["added_on", "industry_name", "industry_sector"], start).select(
        "industry_id", "industry_name", "industry_sector", "added_on"
    )


# ---------------------------------------------------------------- SIC industries
def sic_rows(listings: DataFrame) -> DataFrame:
    """Distinct (code, names) rows with the first snapshot carrying them; non-digit codes drop."""
    out = listings.select(
        "snapshot_date",
        F.col("sic"),
        F.col("sicIndustry").alias("sic_industry"),
        F.col("sicSector").alias("sic_sector"),
    )
    c = clean(out, ("sic", "sic_industry", "sic_sector"))
    c = c.where(is_digits("sic")).withColumn("sic_id", F.col("sic").try_cast("int")).where(F.col("sic_id").isNotNull())
    return c.groupBy("sic_id", "sic_industry", "sic_sector").agg(F.min("snapshot_date").alias("added_on"))


def load_sic_industries(listings: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """SIC master: rows in (snapshot, code, names) order; a row enters only if
    both its code and its name pair are still unused.

    This greedy rule is evaluated in parallel rounds: a candidate that comes
    first both among the remaining rows with its code and among those with its
    name pair is exactly a row the sequential scan accepts; accepted rows then
    knock out the remaining rows sharing their code or pair.  Each round
    accepts at least the overall first row, so the loop ends; real feeds need
    one or two rounds.  Lineage is cut each round with ``checkpoint()``.
    """
    spark = listings.sparkSession
    remaining = sic_rows(listings)
    if stored is not None:
        remaining = remaining.join(stored.select("sic_id"), "sic_id", "left_anti").join(
            stored.select("sic_industry", "sic_sector"), ["sic_industry", "sic_sector"], "left_anti"
        )
    order = [F.col("added_on"), F.col("sic_id"), F.col("sic_industry"), F.col("sic_sector")]
    ordkey = F.struct(*order)
    accepted: DataFrame | None = None
    shared_dir(spark)
    while True:
        r = remaining.withColumn("_o", ordkey)
        r = r.withColumn("_mc", F.min("_o").over(Window.partitionBy("sic_id"))).withColumn(
            "_mp", F.min("_o").over(Window.partitionBy("sic_industry", "sic_sector"))
        )
        win = r.where((F.col("_o") == F.col("_mc")) & (F.col("_o") == F.col("_mp"))).select(
            "sic_id", "sic_industry", "sic_sector", "added_on"
        )
        accepted = win if accepted is None else accepted.unionByName(win)
        rest = remaining.join(win.select("sic_id"), "sic_id", "left_anti").join(
            win.select("sic_industry", "sic_sector"), ["sic_industry", "sic_sector"], "left_anti"
        )
        rest = rest.checkpoint()
        if rest.isEmpty():
            break
        remaining = rest
    return accepted.select("sic_id", "sic_industry", "sic_sector", "added_on")


# ---------------------------------------------------------------- companies
def _company_checks(
    listings: DataFrame, exchanges: DataFrame, industries: DataFrame, sics: DataFrame
) -> DataFrame:
    """Candidates with ``reason`` for a failed format or reference check (null = passes)."""
    cand = company_candidates(listings)
    ex = exchanges.select(F.col("exchange_name").alias("exchange"), F.col("added_on").alias("_ex_on"))
    ind = industries.select(
        F.col("industry_name").alias("industry"), F.col("industry_sector").alias("sector"),
        F.col("added_on").alias("_ind_on"),
    )
    sic = sics.select(F.col("sic_id").alias("_sic_id"), F.col("added_on").alias("_sic_on"))
    code = F.when(is_digits("sic"), F.col("sic").try_cast("int"))
    j = (
        cand.withColumn("_sic_id", code)
        .join(ex, "exchange", "left")
        .join(ind, ["industry", "sector"], "left")
        .join(sic, "_sic_id", "left")
    )
    d = F.col("snapshot_date")
    reason = (
        F.when(F.col("_sic_id").isNull(), F.lit("bad_sic"))
        .when(F.col("_ex_on").isNull() | (F.col("_ex_on") > d), F.lit("unknown_exchange"))
        .when(F.col("_ind_on").isNull() | (F.col("_ind_on") > d), F.lit("unknown_industry"))
        .when(F.col("_sic_on").isNull() | (F.col("_sic_on") > d), F.lit("unknown_sic"))
    )
    return j.withColumn("reason", reason).drop("_ex_on", "_ind_on", "_sic_on")


def companies_and_rejects(listings, exchanges, industries, sics, stored=None) -> tuple[DataFrame, DataFrame]:
    checked = _company_checks(listings, exchanges, industries, sics)
    passing = checked.where(F.col("reason").isNull())
    known = None
    if stored is not None:
        keys = stored.select(F.col("company_ticket").alias("ticker"), F.col("company_is_delisted").alias("isDelisted"))
        known = passing.join(keys, ["ticker", "isDelisted"], "left_semi").withColumn("reason", F.lit("duplicate_key"))
        passing = passing.join(keys, ["ticker", "isDelisted"], "left_anti")
    w = Window.partitionBy("ticker", "isDelisted").orderBy("snapshot_date", "id")
    ranked = passing.withColumn("_rn", F.row_number().over(w))
    companies = ranked.where(F.col("_rn") == 1).select(
        F.col("id").alias("company_id"),
        F.col("ticker").alias("company_ticket"),
        F.col("isDelisted").alias("company_is_delisted"),
        F.col("name").alias("company_name"),
        F.col("exchange").alias("company_exchange_name"),
        F.col("industry").alias("company_industry_name"),
        F.col("sector").alias("company_industry_sector"),
        F.col("_sic_id").alias("company_sic_id"),
        F.col("category").alias("company_category"),
        F.col("currency").alias("company_currency"),
        F.col("location").alias("company_location"),
        F.col("snapshot_date").alias("update_date"),
    )
    dup = ranked.where(F.col("_rn") > 1).withColumn("reason", F.lit("duplicate_key"))
    rejects = checked.where(F.col("reason").isNotNull()).unionByName(dup.drop("_rn"))
    if known is not None:
        rejects = rejects.unionByName(known)
    rejects = rejects.select("snapshot_date", "id", "ticker", "isDelisted", "sic", "reason")
    return companies, rejects


class MasterData:
    """The five master tables (and company rejects) of a listing and a market feed.

    Tables are lazy DataFrames built once per instance.
    """

    def __init__(self, listings: DataFrame, markets: DataFrame):
        self.listings = listings
        self.markets = markets
        self._cache: dict[str, DataFrame] = {}

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        self._cache[name] = df
        return df

    def store_companies(self) -> None:
        """Store the company versions and the short lists they refer to, for a job that needs them several times."""
        for name in ("exchanges_added", "industries_added", "sic_industries", "companies"):
            self._keep(name, stored_copy(getattr(self, name)))

    @property
    def regions(self) -> DataFrame:
        return self._cache.get("regions") or self._keep("regions", load_regions(self.markets))

    @property
    def exchanges(self) -> DataFrame:
        return self._cache.get("exchanges") or self._keep("exchanges", load_exchanges(self.markets, self.regions))

    @property
    def industries(self) -> DataFrame:
        return self._cache.get("industries") or self._keep("industries", load_industries(self.listings))

    @property
    def sic_industries(self) -> DataFrame:
        return self._cache.get("sic_industries") or self._keep("sic_industries", load_sic_industries(self.listings))

    # Reference checks need only what was added when, not surrogate keys.
    @property
    def exchanges_added(self) -> DataFrame:
        return self._cache.get("exchanges_added") or self._keep(
            "exchanges_added", exchanges_added(self.markets, regions_added(self.markets))
        )

    @property
    def industries_added(self) -> DataFrame:
        return self._cache.get("industries_added") or self._keep("industries_added", industries_added(self.listings))

    def _companies(self) -> None:
        c, r = companies_and_rejects(self.listings, self.exchanges_added, self.industries_added, self.sic_industries)
        self._keep("companies", c)
        self._cache["rejects"] = r

    @property
    def companies(self) -> DataFrame:
        if "companies" not in self._cache:
            self._companies()
        return self._cache["companies"]

    @property
    def rejects(self) -> DataFrame:
        if "rejects" not in self._cache:
            self._companies()
        return self._cache["rejects"]

    @property
    def dim_companies(self) -> DataFrame:
        if "dim_companies" not in self._cache:
            self._cache["dim_companies"] = denormalize_companies(
                self.companies, self.exchanges_added, self.industries_added, self.sic_industries
            )
        return self._cache["dim_companies"]


def denormalize_companies(companies, exchanges, industries, sics, key_start: int = 0) -> DataFrame:
    """Company versions with exchange, region, industry and SIC names (left joins: misses give null).

    An exchange row names the region it is linked to, so no region lookup is needed.
    """
    region = "region_name" if "region_name" in exchanges.columns else "region"
    ex = exchanges.select(
        F.col("exchange_name").alias("company_exchange_name"), F.col(region).alias("company_region_name")
    )
    ind = industries.select(
        F.col("industry_name").alias("company_industry_name"),
        F.col("industry_sector").alias("company_industry_sector"),
    ).withColumn("_ind_ok", F.lit(True))
    sic = sics.select(
        F.col("sic_id").alias("company_sic_id"),
        F.col("sic_industry").alias("company_sic_industry"),
        F.col("sic_sector").alias("company_sic_sector"),
    )
    j = (
        companies.join(ex, "company_exchange_name", "left")
        .join(ind, ["company_industry_name", "company_industry_sector"], "left")
        .join(sic, "company_sic_id", "left")
    )
    out = j.select(
        F.col("company_id").alias("listing_id"),
        "company_name",
        "company_ticket",
        "company_is_delisted",
        "company_category",
        "company_currency",
        "company_location",
        "company_exchange_name",
        "company_region_name",
        F.when(F.col("_ind_ok"), F.col("company_industry_name")).alias("company_industry_name"),
        F.when(F.col("_ind_ok"), F.col("company_industry_sector")).alias("company_industry_sector"),
        "company_sic_industry",
        "company_sic_sector",
        utc_midnight("update_date").alias("company_time_stamp"),
        "update_date",
    )
    keyed = assign_keys(out, "company_key", ["update_date", "company_ticket", "company_is_delisted"], key_start)
    return keyed.select("company_key", *[c for c in out.columns if c != "update_date"], "update_date")


def company_renames(listings: DataFrame) -> DataFrame:
    """Listing ids whose (non-blank) name changed between snapshots.

    The master ignores renames on purpose; this report shows what it ignored.
    """
    named = listings.select("id", "snapshot_date", blank_to_null("name").alias("name")).where(
        F.col("name").isNotNull()
    )
    ticker = listings.groupBy("id").agg(F.min(F.struct("snapshot_date", "ticker")).getField("ticker").alias("ticker"))
    per_id = (
        named.groupBy("id")
        .agg(
            F.count_distinct("name").alias("names"),
            F.min(F.struct("snapshot_date", "name")).getField("name").alias("first_name"),
            F.min_by("name", F.struct(-F.unix_date("snapshot_date"), F.col("name"))).alias("last_name"),
        )
        .where(F.col("names") > 1)
    )
    changed = (
        named.join(per_id.select("id", F.col("first_name").alias("_first")), "id")
        .where(F.col("name") != F.col("_first"))
        .groupBy("id")
        .agg(F.min("snapshot_date").alias("changed_on"))
    )
    return per_id.join(changed, "id").join(ticker, "id").select(
        "id", "ticker", "first_name", "last_name", F.col("names").cast("bigint"), "changed_on"
    )
