"""The trie of all conversations: which first turns they share, and what a cache of these prefixes would save.

Every turn has a digest, and the digests of all turns up to a place combine into the digest of that prefix.

1. Equal conversations become one row with their number, so thousands of copies cost one row afterwards.
2. Conversations are cut into blocks of ``BLOCK`` turns and grouped by the digest at each block's end.
3. Within a block, prefixes can only part where its parent has several blocks below it.  Only there are the blocks
   compared turn by turn; all other blocks give their turns as they are.

A node is named by its depth and its smallest conversation.  Going down a conversation, the smallest member can only
grow until it is the conversation itself.  So each conversation names the nodes of one last stretch of its own turns,
and what a whole subtree holds is a plain sum over the conversations that pass through its top.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.common import stored, word_count

BLOCK = 8  # turns compared at once
IDS = 1 << 16  # neighbouring conversation ids written down together
NODE = ["depth", "k1", "k2"]


def prefix_digests(turns: DataFrame) -> DataFrame:
    """Per turn its depth, the digest (k1, k2) of all turns up to it, and the words in it and before it."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    own = turns.select(
        "conv_id",
        "turn",
        F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary")).alias("_turn"),
        word_count(F.col("text")).alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "_turn")
    placed = own.withColumn("depth", F.row_number().over(order))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return placed.select(
        "conv_id",
        "depth",
        F.bit_xor(F.xxhash64("depth", "_turn")).over(so_far).alias("k1"),
        F.bit_xor(F.xxhash64("_turn", "depth")).over(so_far).alias("k2"),
        "words",
        (F.sum("words").over(so_far) - F.col("words")).alias("before"),
    )


def _nodes(blocks: DataFrame) -> DataFrame:
    """One row per node below the root from blocks (conv_id, block, copies, parts, shared), with sums over its members."""
    sums = [F.sum(c).alias(c) for c in ("copies", "parts", "leaves")]
    at_end = ["block", "end.depth", "end.k1", "end.k2"]
    groups = blocks.withColumn("end", F.element_at("turns", -1)).groupBy(*at_end).agg(
        F.min("conv_id").alias("conv_id"), F.any_value("above").alias("above"), F.any_value("turns").alias("turns"), *sums
    )
    alone = groups.groupBy("block", "above").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("_n"))
    alone = alone.where("_n = 1").select("block", "conv_id", F.lit(True).alias("_alone"))
    each = (
        groups.drop(*NODE)
        .join(alone, ["block", "conv_id"], "left")
        .select("conv_id", "copies", "parts", "leaves", "_alone", F.inline("turns"))
    )
    columns = [*NODE, "conv_id", "copies", "parts", "leaves", "words", "before", "p1", "p2"]
    parted = each.where("_alone IS NULL").groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), *sums, *[F.any_value(c).alias(c) for c in ("words", "before", "p1", "p2")]
    )
    return each.where("_alone").select(*columns).unionByName(parted.select(*columns))


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of all ids of each node, from rows (depth, k1, k2, ids) in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if key != node:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _digest_rows(done)
    yield _digest_rows([] if node is None else [(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.string()]
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], [*NODE, "ends_sha256"])


def _ends_digests(ends: DataFrame) -> DataFrame:
    """The digest of the sorted ids of the conversations that end at each node.

    Ids are joined in slices of ``IDS`` possible values first, so that a node where very many end is read as few rows.
    """
    slices = ends.groupBy(*NODE, F.floor(F.col("conv_id") / IDS).alias("slice")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")
    )
    dealt = slices.repartition(*NODE).sortWithinPartitions(*NODE, "slice").select(*NODE, "ids")
    return dealt.mapInArrow(_hash_ids, "depth int, k1 long, k2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has conv_id, turn, role and text; turns are ordered by ``turn``, null first, and equal ones by a digest
    of role and text, which count as empty where they are null.  ``conversations`` (conv_id) may name conversations
    without any turn.  Rows without conv_id are left out.

    Columns: conv_id (smallest member), depth, parent_conv_id (null for the root), n_convs (members), n_children,
    n_leaves (childless nodes in the subtree, its top included), saved_tokens (words of the subtree's turns that are
    repetitions) and ends_sha256 (of the ids, in order, of members that have no further turn).  No rows for no
    conversations.
    """
    keyed = stored(prefix_digests(turns.where("conv_id IS NOT NULL")))
    last = F.max_by(F.struct("depth", "k1", "k2", (F.col("before") + F.col("words")).alias("total")), "depth")
    ends = keyed.groupBy("conv_id").agg(last.alias("e")).select("conv_id", "e.*")
    if conversations is not None:
        zero = [F.lit(0).alias("depth"), *[F.lit(0).cast("long").alias(c) for c in ("k1", "k2", "total")]]
        silent = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(keyed, "conv_id", "left_anti")
        ends = ends.unionByName(silent.select("conv_id", *zero))
    ends = stored(ends)
    distinct = stored(
        ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"), F.max("total").alias("total"))
    )

    above = Window.partitionBy("conv_id").orderBy("depth")
    parents = [F.coalesce(F.lag(k).over(above), F.lit(0)).alias(p) for k, p in (("k1", "p1"), ("k2", "p2"))]
    turn = F.struct("depth", "k1", "k2", "words", "before", "p1", "p2")
    blocks = stored(
        keyed.join(distinct.select("conv_id", "copies"), "conv_id")
        .select("*", *parents)
        .groupBy("conv_id", F.floor((F.col("depth") - 1) / BLOCK).alias("block"))
        .agg(F.any_value("copies").alias("copies"), F.array_sort(F.collect_list(turn)).alias("turns"))
        .withColumn("above", F.struct(F.col("turns")[0]["p1"], F.col("turns")[0]["p2"]))
    )

    # First who names which nodes, then the sums that depend on it.
    zero = F.lit(0).cast("long")
    found = stored(_nodes(blocks.withColumns({"parts": zero, "leaves": zero})).drop("parts", "leaves"))
    named = found.groupBy("conv_id").agg(F.min("before").alias("named_from"))
    tips = found.select(*NODE, F.col("copies").alias("_members"), F.col("conv_id").alias("_name"))
    shares = stored(
        distinct.where("depth > 0").join(tips, NODE).join(named, "conv_id", "left").select(
            "conv_id",
            # Words of the copies' turns, less those of the nodes that this conversation names.
            (F.col("copies") * F.col("total") - F.when(F.col("_name") == F.col("conv_id"), F.col("total") - F.col("named_from")).otherwise(0)).alias("parts"),
            (F.col("_members") == F.col("copies")).cast("long").alias("leaves"),
        )
    )
    nodes = _nodes(blocks.join(shares, "conv_id")).join(named, "conv_id")
    saved = F.col("parts") - F.col("named_from") - (F.col("copies") - 1) * F.col("before")
    nodes = nodes.select(*NODE, "p1", "p2", "conv_id", "copies", "leaves", saved.alias("saved"))

    total = distinct.agg(F.min("conv_id").alias("conv_id"), F.sum("copies").alias("copies")).where("copies > 0")
    sums = shares.agg(F.coalesce(F.sum("parts"), zero).alias("saved"), F.coalesce(F.sum("leaves"), zero).alias("leaves"))
    root = total.join(F.broadcast(sums)).select(
        F.lit(0).alias("depth"), *[zero.alias(c) for c in ("k1", "k2", "p1", "p2")], "conv_id", "copies",
        F.greatest("leaves", F.lit(1)).alias("leaves"), "saved",
    )
    nodes = stored(nodes.unionByName(root))

    parent = [(F.col("depth") - 1).alias("depth"), F.col("p1").alias("k1"), F.col("p2").alias("k2")]
    below = nodes.where("depth > 0")
    children = below.select(*parent).groupBy(*NODE).agg(F.count(F.lit(1)).alias("n_children"))
    names = nodes.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    none = F.lit(hashlib.sha256().hexdigest())
    return (
        nodes.join(names, ["depth", "p1", "p2"], "left")
        .join(children, NODE, "left")
        .join(_ends_digests(ends), NODE, "left")
        .select(
            F.col("conv_id").cast("long").alias("conv_id"),
            F.col("depth").cast("long").alias("depth"),
            F.col("parent_conv_id").cast("long").alias("parent_conv_id"),
            F.col("copies").alias("n_convs"),
            F.coalesce("n_children", zero).alias("n_children"),
            F.col("leaves").alias("n_leaves"),
            F.col("saved").alias("saved_tokens"),
            F.coalesce("ends_sha256", none).alias("ends_sha256"),
        )
    )
