"""Split a corpus into shards of near-equal bytes by histogram sort.

Documents are ordered by a 128-bit key: the hash of the text, then the hash of the id.  Copies of one text
are neighbours and stay together unless a shard boundary has to fall inside them.  The boundaries are found
without moving a text: exact bytes are counted per key range in all partitions, only the ranges that hold a
wanted boundary are counted again in finer steps, and this repeats until every boundary is within tolerance.
Then the rows are exchanged once.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.common import stored
from marketlake.sources.tables import read_table

STEP_BITS = 12  # each pass splits a key range into 4096
KEY_DIGITS = 10  # digits of 12 bits taken from the two hashes
TOLERANCE = 0.001  # how far a boundary may be from its ideal place, as a part of a shard
TOGETHER = 0.02  # the same where a closer boundary would part the copies of one text


def _digits(high: Column, low: Column) -> list[Column]:
    """The key as base-4096 digits, most significant first: five from each hash."""
    return [
        F.shiftrightunsigned(part, 64 - STEP_BITS * (i + 1)).bitwiseAND(2**STEP_BITS - 1).cast("int")
        for part in (high, low)
        for i in range(KEY_DIGITS // 2)
    ]


def split_keys(keys: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[tuple[int, ...]]:
    """``shards - 1`` ascending key prefixes; shard k starts at the k-th of them.

    ``keys`` has ``digits`` (array of int) and ``size``.  The driver sees one count per probed range, at most
    ``4096 * (shards - 1)`` of them in a pass, however large the corpus is.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    # For each open boundary: the key prefix of the range that holds it and the bytes below that range.
    open_at: dict[int, tuple[tuple[int, ...], int]] = {k: ((), 0) for k in range(1, shards)}
    found: dict[int, tuple[int, ...]] = {}
    for depth in range(KEY_DIGITS):
        probed = {at for at, _ in open_at.values()}
        if not probed:
            break
        slack = total / shards * (tolerance if depth < KEY_DIGITS // 2 - 1 else TOGETHER)
        ranges: dict[tuple[int, ...], list[tuple[int, int, int]]] = {p: [] for p in probed}
        for r in _count(keys, depth, probed).collect():
            ranges[tuple(r["prefix"])].append((r["digit"], r["bytes"], r["n"]))
        for k, (at, below) in list(open_at.items()):
            counts, want = sorted(ranges[at]), total * k / shards
            if not counts:
                found[k] = at
                del open_at[k]
                continue
            ends = [below + n for n in accumulate(n for _, n, _ in counts)]
            i = min(bisect_right(ends, want), len(counts) - 1)
            digit, size, n = counts[i]
            start, end = ends[i] - size, ends[i]
            if min(want - start, end - want) <= slack or n == 1 or depth == KEY_DIGITS - 1:
                found[k] = (*at, digit if want - start <= end - want else digit + 1)
                del open_at[k]
            else:
                open_at[k] = ((*at, digit), start)
    return [found[k] for k in sorted(found)]


def _count(keys: DataFrame, depth: int, probed: set[tuple[int, ...]]) -> DataFrame:
    """Bytes and rows by next digit in the ranges of the ``probed`` prefixes of length ``depth``."""
    prefix = F.slice("digits", 1, depth)
    if depth:
        keys = keys.where(F.array_join(prefix, ",").isin([",".join(map(str, p)) for p in probed]))
    return keys.groupBy(prefix.alias("prefix"), F.col("digits")[depth].alias("digit")).agg(
        F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")
    )


def assign_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus 8), ``shard`` (0 to shards - 1) and the key ``digits``.

    A null text counts as empty.  Repeated rows share a key and so a shard.
    """
    body = F.coalesce(docs[text], F.lit(""))
    keyed = docs.withColumn("size", F.octet_length(body).cast("long") + 8).withColumn(
        "digits", F.array(*_digits(F.xxhash64(body), F.xxhash64(docs[doc_id], F.lit("id"))))
    )
    splits = split_keys(stored(keyed.select("size", "digits")), shards)
    first = F.lit(0)
    for split in splits:
        first = first + (F.col("digits") >= F.array(*[F.lit(d) for d in split]).cast("array<int>")).cast("int")
    return keyed.withColumn("shard", first)


def number_slots(sharded: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... within each shard, in an order shuffled by id.

    A shard is numbered in 256 cells side by side, each starting where the cells before it end.  The table of
    starts has at most 256 rows a shard, so it is small enough to broadcast.
    """
    celled = sharded.withColumn("_mix", F.xxhash64(F.lit("slot"), F.col(doc_id))).withColumn(
        "_cell", F.shiftrightunsigned("_mix", 56).cast("int")
    )
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = celled.groupBy("shard", "_cell").agg(F.count(F.lit(1)).alias("_n")).select(
        "shard", "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    within = Window.partitionBy("shard", "_cell").orderBy("_mix", doc_id)
    return (
        celled.withColumn("_rank", F.row_number().over(within))
        .join(F.broadcast(starts), ["shard", "_cell"])
        .withColumn("slot", (F.col("_start") + F.col("_rank") - 1).cast("long"))
        .drop("_mix", "_cell", "_rank", "_start")
    )


def shard(docs: DataFrame, shards: int = 24) -> DataFrame:
    """The documents with ``shard`` and ``slot``; columns of these names in ``docs`` are replaced.

    An empty table stays empty.
    """
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    own = docs.select(F.struct(*kept).alias("_doc"), "doc_id", "text")
    numbered = number_slots(assign_shards(own, shards).drop("text", "digits", "size"))
    return numbered.select("_doc.*", "shard", "slot")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document of ``<root>/documents.parquet`` in 24 shards."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    light = stored(
        assign_shards(docs, 24).select(
            "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), "shard"
        )
    )
    return number_slots(light).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
