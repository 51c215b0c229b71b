"""A folder of Parquet tables with declared schemas, and rerun-safe writes.

Parquet has no MERGE or DELETE, so loads are expressed as
* ``insert_missing``: anti join on the natural key, then append (stored rows
  never change; replaying a batch appends nothing), and
* ``upsert``: like insert_missing, but an incoming row that is *preferred*
  (e.g. fetched earlier) replaces the stored one by rewriting only the
  affected date partitions (dynamic partition overwrite).
Everything read from a table is checkpointed before that table is rewritten,
so no plan ever reads files it is replacing.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import new_work_dir, shared_dir
from pyspark.sql.utils import AnalysisException

from marketlake.operators.keys import assign_keys, in_key_order, max_key, number_rows
from marketlake.schemas import TABLES


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage: a reliable checkpoint in the session's shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_copy(df: DataFrame) -> DataFrame:
    """The rows as Parquet under the session's shared folder, for a result on which several others are built.

    Unlike with a checkpoint, each reader gets only the columns it needs, and Spark knows the real size when it chooses
    joins.
    """
    path = new_work_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def schema(self, name: str) -> str:
        return TABLES[name][0]

    def partition(self, name: str) -> str | None:
        return TABLES[name][1]

    def key(self, name: str) -> str | None:
        return TABLES[name][2]

    def read(self, name: str) -> DataFrame | None:
        """The stored table, or None if it was never written."""
        try:
            df = self.spark.read.schema(self.schema(name)).parquet(self.path(name))
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        cols = [c.split(" ")[0] for c in _split_ddl(self.schema(name))]
        return df.select(*cols)

    def read_or_empty(self, name: str) -> DataFrame:
        df = self.read(name)
        return df if df is not None else self.spark.createDataFrame([], self.schema(name))

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        cols = [c.strip() for c in _split_ddl(self.schema(name))]
        return df.select(*[F.col(c.split(" ", 1)[0]).cast(c.split(" ", 1)[1]) for c in cols])

    def _writer(self, name: str, df: DataFrame, mode: str):
        w = self._conform(name, df).write.mode(mode)
        p = self.partition(name)
        if p:
            w = w.partitionBy(p)
        return w

    def append(self, name: str, df: DataFrame) -> None:
        self._writer(name, df, "append").parquet(self.path(name))

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace the whole table (an empty frame empties it)."""
        self._writer(name, df, "overwrite").option("partitionOverwriteMode", "static").parquet(self.path(name))

    def overwrite_partitions(self, name: str, df: DataFrame) -> None:
        """Replace only the partitions present in ``df``."""
        self._writer(name, df, "overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path(name))

    def empty_partition(self, name: str, value: object) -> None:
        """Leave no rows in one partition; files of other partitions stay as they are."""
        part = self.partition(name)
        folder = f"{part}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
        none = self.spark.createDataFrame([], self.schema(name)).drop(part)
        none.write.mode("overwrite").parquet(os.path.join(self.path(name), folder))

    def empty(self, name: str) -> None:
        self.overwrite(name, self.spark.createDataFrame([], self.schema(name)))

    def count(self, name: str) -> int:
        df = self.read(name)
        return 0 if df is None else df.count()


def _split_ddl(ddl: str) -> list[str]:
    """Split a DDL column list on top-level commas."""
    out, depth, cur = [], 0, ""
    for ch in ddl:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(cur.strip())
            cur = ""
        else:
            cur += ch
    if cur.strip():
        out.append(cur.strip())
    return out


def insert_missing(
    store: Store, name: str, incoming: DataFrame, keys: Sequence[str], key_order: Sequence[str] | None = None
) -> DataFrame:
    """Append incoming rows whose natural key is not stored yet; return them.

    ``incoming`` must hold one row per key.  New surrogate keys continue after
    the stored maximum, in ``key_order``.
    """
    existing = store.read(name)
    new = incoming if existing is None else incoming.join(existing.select(*keys), list(keys), "left_anti")
    key_col = store.key(name)
    if key_col and key_col not in new.columns:
        new = assign_keys(new, key_col, key_order or list(keys), max_key(existing, key_col))
    # Appending never removes files, and ``existing`` keeps the file listing it
    # was planned with, so ``new`` stays valid (and cheap) after the append.
    store.append(name, new)
    return new


def upsert(
    store: Store,
    name: str,
    incoming: DataFrame,
    keys: Sequence[str],
    prefer: Sequence[str],
    key_order: Sequence[str],
    within: tuple[object, object] | None = None,
) -> DataFrame:
    """Insert new keys and replace stored rows that ``incoming`` beats on ``prefer``.

    ``prefer`` columns order the versions of a key, smallest wins (e.g. the
    earliest fetch).  A replaced row keeps its surrogate key.  Returns the keys
    that were inserted or replaced (with the partition column).

    Where the partition column is one of ``keys``, ``within`` may give its lowest and highest incoming value;
    stored partitions outside are then not read.
    """
    keys = list(keys)
    key_col = store.key(name)
    part = store.partition(name)
    existing = store.read(name)
    if existing is None:
        first = assign_keys(incoming, key_col, key_order)
        store.append(name, first)
        return first.select(*_cols(keys, part))
    start = max_key(existing, key_col)
    if within is not None and part in keys:
        existing = existing.where(F.col(part).between(*within))
    old = existing.select(
        *keys, F.struct(*prefer).alias("_old_pref"), F.col(key_col).alias("_old_key"), F.col(part).alias("_old_part")
    )
    # Stored once, new rows first and in key order: numbered together, the new ones continue the stored keys without gaps.
    j = incoming.withColumn("_pref", F.struct(*prefer)).join(old, keys, "left")
    j = in_key_order(j.withColumn("_known", F.col("_old_key").isNotNull()), ["_known", *key_order])
    new = number_rows(j, key_col, start).where(~F.col("_known"))
    better = j.where(F.col("_known") & (F.col("_pref") < F.col("_old_pref")))
    if not better.isEmpty():
        affected = better.select(F.col("_old_part").alias(part)).union(better.select(part)).distinct()
        better = better.drop("_old_part") if part in keys else better
        repl = better.withColumn(key_col, F.col("_old_key")).select(*existing.columns)
        rewrite_partitions(store, name, affected, existing.join(better.select(*keys), keys, "left_anti"), repl)
    store.append(name, new)
    return new.select(*_cols(keys, part)).unionByName(better.select(*_cols(keys, part)))


def rewrite_partitions(store: Store, name: str, affected: DataFrame, kept: DataFrame, added: DataFrame) -> None:
    """Rewrite the ``affected`` partitions as ``kept`` rows plus ``added`` rows.

    A dynamic overwrite cannot empty a partition that receives no rows, so those
    that end up empty are cleared one by one afterwards.  A load that fails in
    between leaves moved rows in both places, and its retry clears the old one.
    """
    part = store.partition(name)
    own = affected.select(F.col(part).alias("_part")).distinct()
    rows = materialize(kept.join(own, F.col(part).eqNullSafe(F.col("_part")), "left_semi").unionByName(added))
    filled = rows.select(F.col(part).alias("_filled")).distinct()
    emptied = own.join(filled, F.col("_part").eqNullSafe(F.col("_filled")), "left_anti").collect()
    store.overwrite_partitions(name, rows)
    for row in emptied:
        store.empty_partition(name, row["_part"])


def _cols(keys: Sequence[str], part: str) -> list[str]:
    return list(keys) + ([part] if part not in keys else [])


def partitions_of(store: Store, name: str, owners: DataFrame, owner_key: str) -> list[object]:
    """Values of the partitions that hold rows of ``owners``; only ``owner_key`` is read."""
    existing = store.read(name)
    if existing is None:
        return []
    held = existing.join(owners.select(owner_key), owner_key, "left_semi")
    return [r[0] for r in held.select(store.partition(name)).distinct().collect()]


def within_partitions(store: Store, name: str, values: Sequence[object]) -> DataFrame:
    """The stored rows of the partitions with these values; no others are read."""
    part = F.col(store.partition(name))
    listed = part.isin([v for v in values if v is not None])
    return store.read(name).where(listed | part.isNull() if None in values else listed)


def replace_rows_of(
    store: Store,
    name: str,
    owners: DataFrame,
    owner_key: str,
    rows: DataFrame,
    key_order: Sequence[str],
    stored_in: Sequence[object] | None = None,
) -> None:
    """Replace every stored row belonging to ``owners`` (e.g. an article's bridge rows) by ``rows``.

    Only the partitions holding stale rows or receiving new ones are
    rewritten, in one dynamic overwrite; untouched owners keep their keys.
    ``stored_in`` may give the ``partitions_of`` the owners, or of more rows; others are then not searched.
    """
    key_col = store.key(name)
    part = store.partition(name)
    existing = store.read(name)
    fresh = assign_keys(rows, key_col, key_order, max_key(existing, key_col))
    if existing is None:
        store.append(name, fresh)
        return
    ids = owners.select(owner_key).distinct()
    searched = existing if stored_in is None else within_partitions(store, name, stored_in)
    stale_parts = materialize(searched.join(ids, owner_key, "left_semi").select(part).distinct())
    if stale_parts.isEmpty():
        if not fresh.isEmpty():
            store.append(name, fresh)
        return
    affected = stale_parts.unionByName(fresh.select(part)).distinct()
    rewrite_partitions(store, name, affected, existing.join(ids, owner_key, "left_anti"), fresh.select(*existing.columns))
