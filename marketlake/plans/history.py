"""Change history of listed companies, extended snapshot by snapshot.

The stored table only grows: a snapshot appends a version for each ticker whose attributes differ from the last ones
known.  A version ends where the next one begins, so its end is worked out on reading and no stored row ever changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.dedupe import first_per_key
from marketlake.plans.master import clean_listings
from marketlake.plans.store import Store, materialize

ATTRIBUTES = ("name", "exchange", "isDelisted", "category", "sector", "industry", "sic", "currency", "location")


def observed_attributes(listings: DataFrame) -> DataFrame:
    """The attributes of each ticker in each snapshot that holds it; of several ids the lowest counts."""
    rows = first_per_key(clean_listings(listings), ["snapshot_date", "ticker"], ["id"])
    return rows.select("ticker", F.col("snapshot_date").alias("valid_from"), *ATTRIBUTES)


def new_versions(observed: DataFrame, known: DataFrame) -> DataFrame:
    """The versions that begin with an observation, numbered after the ``known`` version of their ticker.

    ``known`` holds at most one version per ticker, older than all observations.
    """
    rows = observed.withColumn("version", F.lit(None).cast("int")).unionByName(known)
    by_date = Window.partitionBy("ticker").orderBy("valid_from")
    state = F.struct(*ATTRIBUTES)
    begins = F.col("version").isNull() & ~state.eqNullSafe(F.lag(state).over(by_date))
    marked = rows.withColumn("_begins", begins)
    number = F.coalesce(F.max("version").over(by_date), F.lit(0)) + F.sum(F.col("_begins").cast("int")).over(by_date)
    return marked.withColumn("version", number.cast("int")).where("_begins").drop("_begins")


def load_company_history(store: Store, listings: DataFrame) -> None:
    """Add the snapshots that the history has not seen yet; those it has seen are not read again.

    A snapshot older than the newest one seen can change versions that follow it.  The history is then built anew
    from all of ``listings``, which must hold every snapshot.
    """
    seen = {r[0] for r in store.read_or_empty("company_history_snapshots").collect()}
    new = sorted({r[0] for r in listings.select("snapshot_date").distinct().collect()} - seen)
    if not new:
        return
    if seen and new[0] < max(seen):
        store.empty("company_history")
        store.empty("company_history_snapshots")
        new = sorted({*new, *seen})
    stored = store.read_or_empty("company_history")
    # A load that failed after storing versions left some of these dates in the table: they are worked out again and
    # found to be there.
    before = stored.where(F.col("valid_from") < F.lit(new[0]))
    known = first_per_key(before, ["ticker"], [F.col("valid_from").desc()])
    observed = observed_attributes(listings.where(F.col("snapshot_date") >= F.lit(new[0])))
    versions = new_versions(observed, known).join(stored.select("ticker", "valid_from"), ["ticker", "valid_from"], "left_anti")
    store.append("company_history", materialize(versions).repartition("valid_from"))
    store.append("company_history_snapshots", store.spark.createDataFrame([(d,) for d in new], "snapshot_date date"))


def with_periods(history: DataFrame) -> DataFrame:
    """Versions with ``valid_to``, the day on which the next version of the ticker begins (null for the last)."""
    valid_to = F.lead("valid_from").over(Window.partitionBy("ticker").orderBy("version"))
    return history.withColumn("valid_to", valid_to).select("ticker", "version", "valid_from", "valid_to", *ATTRIBUTES)
