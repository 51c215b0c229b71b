"""Groups of near-duplicate documents by an LSH forest over MinHash signatures.

1. Every text becomes the set of its word shingles and a signature of minimum hashes.  Texts with equal sets
   collapse into one representative at once, so thousands of exact copies cost one row afterwards.
2. The forest has ``TREES`` sorted orders of the representatives, each by another sequence of minimum hashes.
   Similar texts share a long common prefix in most orders, so each text is compared with the few rows before
   it.  In a crowded region, such as texts that quote one passage, many rows agree in the first hashes and the
   later ones decide who is next to whom: the depth adapts to the region, and no group is ever paired in full.
   Pairs that cannot be similar enough go at once: each text carries the size of its set and ``PARITY_BITS`` bits,
   each telling whether an odd number of shingles falls on it.  Two texts differ in at least as many shingles as
   in bits, so this test never loses a link.
3. Candidates are confirmed on the full shingle sets.  The closest partners come first; then the forest is
   searched again for all pairs that would join two groups.
4. Where more rows agree than the forest compares in several orders, as with form letters, the texts are searched once
   more by their rarest shingles.  Two similar sets always share one of these, so this search loses no link.
5. Confirmed links become groups by repeated star contraction on tables; no texts or links are collected.

A pair at similarity 0.8 is missed by all twelve orders about once in ten million cases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.common import sent, stored
from marketlake.llm.text_hashes import shingle_sets
from marketlake.sources.tables import read_table

TREES = 12
DEPTH = 12  # minimum hashes in the sort key of a tree
STRIDE = 4  # between the first hashes of two trees; a key wraps around the signature
HASHES = TREES * STRIDE
NEIGHBOURS = 128  # rows of a sorted order within which partners are sought
PARTNERS = 2  # closest partners that every row gets in each tree, and confirmed pairs per text, before the last search
PARITY_BITS = 256
CROWDED_TREES = 4  # from so many crowded trees on, a text is searched again by its rarest shingles
RARE = 64  # sets that may hold a shingle before it counts as frequent
FREQUENT = 1 << 17  # frequent shingles at most; all tasks get them with their counts
CELL = 4096  # rows with one rare shingle that are compared in one go; more are split and compared part by part
AGREEING = 7  # minimum hashes of DEPTH that a candidate pair shares; at 0.8 they share 9.6 on average

_random = np.random.default_rng(11)
_FACTORS = _random.integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 2**63, HASHES, dtype=np.uint64)


def _signature(shingles: np.ndarray) -> bytes:
    """``HASHES`` minimum hashes of 32 bits, big-endian so that bytes sort like numbers."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for a in range(0, shingles.size, 4096):
        block = shingles[a : a + 4096]
        for k in range(HASHES):
            least[k] = min(least[k], (block * _FACTORS[k] + _SHIFTS[k]).min())
    return (least >> np.uint64(32)).astype(">u4").tobytes()


def _sketch(shingles: np.ndarray) -> bytes:
    """The number of shingles (32 bits), then the parity of their number on each of ``PARITY_BITS`` places."""
    places = (shingles * _FACTORS[1] ^ (shingles >> np.uint64(31))) % np.uint64(PARITY_BITS)
    odd = np.bincount(places.astype(np.int64), minlength=PARITY_BITS) & 1
    return np.uint32(shingles.size).tobytes() + np.packbits(odd.astype(np.uint8)).tobytes()


def _sign(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, prints, signatures, sketches = [], [], [], []
            for s in shingle_sets(batch.column(1), width):
                counts.append(s.size)
                twisted = s * _FACTORS[0] ^ (s >> np.uint64(29))
                prints.append(np.array([s.sum(), (twisted * twisted).sum()], np.uint64).tobytes())
                signatures.append(_signature(s) if s.size else b"")
                sketches.append(_sketch(s))
            binaries = [pa.array(x, pa.binary()) for x in (prints, signatures, sketches)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), *binaries],
                ["doc_id", "n_shingles", "same_set", "signature", "sketch"],
            )

    return sign


def _sets(width: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.view(np.int64) for s in shingle_sets(batch.column(1), width)]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            values = pa.array(np.concatenate(found) if found else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), values)], ["node", "shingles"])

    return sets


def _may_link(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether texts with these sketches, one in each row, can be ``percent`` similar."""
    sizes_a, sizes_b = a[:, 0].astype(np.int64), b[:, 0].astype(np.int64)
    odd = np.bitwise_count(a[:, 1:] ^ b[:, 1:]).sum(axis=1, dtype=np.int64)
    differing = np.maximum(odd, np.abs(sizes_a - sizes_b))
    return differing * (100 + percent) <= (sizes_a + sizes_b) * (100 - percent)


def _neighbours(partners: int | None, percent: int):
    """Pair each row of a sorted order with rows shortly before it that share enough of its key.

    Rows already known to be in one group are not paired.  The text's sketch follows its key and rules out pairs
    that cannot be ``percent`` similar.  With ``partners`` given, a pair is left out if both its rows have so many
    closer ones.
    """

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = DEPTH + 1 + PARITY_BITS // 32
        keys = np.empty((0, 1 + width), np.uint32)
        nodes, groups, found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            n, old = len(batch), len(nodes)
            if not n:
                continue
            raw = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(n, width)
            tree = np.asarray(batch.column(0)).astype(np.uint32)[:, None]
            keys = np.concatenate([keys, np.hstack([tree, raw])])
            nodes = np.concatenate([nodes, np.asarray(batch.column(2))])
            groups = np.concatenate([groups, np.asarray(batch.column(3))])
            found = np.concatenate([found, np.zeros(n, np.int64)])
            for step in range(1, min(NEIGHBOURS, len(nodes) - 1) + 1):
                near = (keys[step:, :2] == keys[:-step, :2]).all(axis=1)
                if not near.any():  # nor are rows farther apart, as they are sorted
                    break
                fits = near & (groups[step:] != groups[:-step])
                fits[: max(0, old - step)] = False  # both rows came with an earlier batch
                if partners is not None:
                    fits &= (found[step:] < partners) | (found[:-step] < partners)
                at = np.flatnonzero(fits)
                agree = (keys[at + step, 1 : DEPTH + 1] == keys[at, 1 : DEPTH + 1]).sum(axis=1)
                close = (agree >= AGREEING) & _may_link(keys[at + step, DEPTH + 1 :], keys[at, DEPTH + 1 :], percent)
                at, agree = at[close], agree[close]
                found[at] += 1
                found[at + step] += 1
                a, b = nodes[at], nodes[at + step]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b)), pa.array(agree.astype(np.int32))],
                    ["u", "v", "agree"],
                )
            keys, nodes, groups, found = (x[-NEIGHBOURS:] for x in (keys, nodes, groups, found))

    return pair


def _candidates(texts: DataFrame, percent: int, partners: int | None = None) -> DataFrame:
    """Candidate pairs (u > v, agree) of rows (node, signature, sketch, group) over all trees of the forest."""
    wrapped = F.concat("signature", "signature")
    keys = F.array(*[F.concat(F.substring(wrapped, 1 + 4 * STRIDE * t, 4 * DEPTH), "sketch") for t in range(TREES)])
    trees = texts.select("node", "group", F.posexplode(keys).alias("tree", "key")).select("tree", "key", "node", "group")
    forest = trees.repartitionByRange("tree", "key", "node").sortWithinPartitions("tree", "key", "node")
    found = forest.mapInArrow(_neighbours(partners, percent), "u long, v long, agree int")
    return found.groupBy("u", "v").agg(F.max("agree").alias("agree"))


def _crowded(texts: DataFrame) -> DataFrame:
    """The texts (doc_id) that ``CROWDED_TREES`` or more trees did not compare with all they should.

    In such a tree a text agrees in the first hash with more rows than are compared, not all of them in one group
    already.  With fewer such trees the others find its partners: a pair at similarity 0.8 is missed in all of them
    at most once in 17000 cases, even if four fifths of its shingles are crowded.
    """
    firsts = F.array(*[F.substring("signature", 1 + 4 * STRIDE * t, 4) for t in range(TREES)])
    runs = texts.select("node", "group", F.posexplode(firsts).alias("tree", "hash"))
    full = runs.groupBy("tree", "hash").agg(F.count(F.lit(1)).alias("_n"), F.min("group").alias("_low"), F.max("group").alias("_high"))
    full = full.where((F.col("_n") > NEIGHBOURS + 1) & (F.col("_low") < F.col("_high"))).select("tree", "hash")
    often = runs.join(sent(stored(full)), ["tree", "hash"]).groupBy("node").agg(F.count(F.lit(1)).alias("_trees"))
    return often.where(F.col("_trees") >= CROWDED_TREES).select(F.col("node").alias("doc_id"))


def _frequent(texts: DataFrame) -> np.ndarray:
    """The shingles that many sets hold, at most ``FREQUENT`` of them: columns shingle, count, sorted by shingle.

    The count is -1 if all these sets are in one group already.
    """
    total = texts.agg(F.sum(F.size("shingles"))).first()[0] or 0
    each = texts.select("group", F.explode("shingles").alias("shingle"))
    # Counted before the exchange, so that a shingle of very many texts stays spread.
    met = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("_n"), F.min("group").alias("_low"), F.max("group").alias("_high"))
    often = met.where(F.col("_n") > max(RARE, total // FREQUENT))
    found = often.select("shingle", F.when(F.col("_low") < F.col("_high"), F.col("_n")).otherwise(-1).alias("often")).toArrow()
    rows = np.stack([np.asarray(found.column(k)).astype(np.int64) for k in range(2)], axis=1)
    return rows[np.argsort(rows[:, 0])]


def _first_shingles(frequent: np.ndarray, percent: int):
    """For each set (node, group, sketch, shingles) its first shingles, of which similar sets share one.

    Shingles of one group only come first and are left out, as they cannot join two groups.  Then come the rare ones,
    and the frequent ones by their count.  ``parts`` tells in how many parts the sets with a shingle are compared.
    """

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(a, 512) for b in batches for a in range(0, len(b), 512)):
            lists = batch.column(3)
            shingles = np.asarray(lists.flatten())
            sizes = np.diff(np.asarray(lists.offsets)).astype(np.int64)
            row, often = np.repeat(np.arange(len(sizes)), sizes), np.zeros(len(shingles), np.int64)
            if len(frequent):
                at = np.minimum(np.searchsorted(frequent[:, 0], shingles), len(frequent) - 1)
                often = np.where(frequent[at, 0] == shingles, frequent[at, 1], 0)
            order = np.lexsort((shingles, often, row))
            place = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            taken = (place <= sizes[row] * (100 - percent) // 100) & (often[order] >= 0)
            order, row = order[taken], pa.array(row[taken])
            parts = np.maximum(1, -(-often[order] // CELL))
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingles[order]), pa.array(parts.astype(np.int32)), pa.array(place[taken].astype(np.int32)),
                 *[batch.column(k).take(row) for k in range(3)]],
                ["shingle", "parts", "place", "node", "group", "sketch"],
            )

    return first


def _cell_pairs(percent: int):
    """Pair rows of different groups in each cell (shingle, a, b); between parts a and b only rows of different parts."""

    def pairs(cell, group, part, place, node, sketch) -> Iterator[pa.RecordBatch]:
        n = len(node)
        new_cell = np.append((cell[1:] != cell[:-1]).any(axis=1), True)
        new_group = new_cell | np.append(group[1:] != group[:-1], True)
        ends = np.flatnonzero(new_cell) + 1
        end = ends[np.searchsorted(ends, np.arange(n), side="right")]
        ends = np.flatnonzero(new_group) + 1
        other = ends[np.searchsorted(ends, np.arange(n), side="right")]
        size = sketch[:, 0].astype(np.int64)
        left = size - place
        one = np.arange(n)
        while True:
            going = other < end[one]
            one, other = one[going], other[going]
            if not one.size:
                break
            fits = (cell[one, 1] == cell[one, 2]) | (part[one] != part[other])
            fits &= np.minimum(left[one], left[other]) * (100 + percent) >= (size[one] + size[other]) * percent
            i, j = one[fits], other[fits]
            close = _may_link(sketch[i], sketch[j], percent)
            a, b = node[i[close]], node[j[close]]
            if a.size:
                yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["u", "v"])
            other = other + 1

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not len(batch):
                continue
            numbers = [np.asarray(batch.column(k)).astype(np.int64) for k in range(7)]
            sketches = np.frombuffer(b"".join(batch.column(7).to_pylist()), np.uint32).reshape(len(batch), -1)
            rows = [np.stack(numbers[:3], axis=1), *numbers[3:], sketches]
            if held is not None:
                rows = [np.concatenate(x) for x in zip(held, rows)]
            last = int(np.argmax((rows[0] == rows[0][-1]).all(axis=1)))  # where the cell begins that may go on
            if last:
                yield from pairs(*[x[:last] for x in rows])
            held = [x[last:] for x in rows]
        if held is not None:
            yield from pairs(*held)

    return pair


def _rare_candidates(texts: DataFrame, percent: int) -> DataFrame:
    """All pairs (u > v) of rows (node, group, sketch, shingles) in different groups that may be similar.

    In one order of all shingles, the first that two similar sets share stands near the beginning of both.  With
    frequent ones at the end, few other sets meet there.  Any order gives the same links.
    """
    texts = stored(texts.select("node", "group", "sketch", "shingles"))
    columns = "shingle long, parts int, place int, node long, group long, sketch binary"
    rows = texts.mapInArrow(_first_shingles(_frequent(texts), percent), columns)
    cells = (
        rows.withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("shingle", F.least("part", "_other").alias("a"), F.greatest("part", "_other").alias("b"), "group", "part", "place", "node", "sketch")
    )
    dealt = cells.repartition("shingle", "a", "b").sortWithinPartitions("shingle", "a", "b", "group")
    return dealt.mapInArrow(_cell_pairs(percent), "u long, v long").distinct()


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (u, v) with u > v: rows (node, root), root the smallest node.

    Alternates two contractions until nothing changes: every node's larger neighbours, then its smaller ones,
    are hung on the smallest node it knows.  Roots themselves have no row.
    """
    edges, before = stored(links.select("u", "v").distinct()), None
    least = F.min("v").over(Window.partitionBy("u"))
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = edges.union(edges.select("v", "u")).withColumn("m", F.least(least, "u"))
        large = both.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).withColumn("m", least)
        hung = large.select(F.inline(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))))
        edges = stored(hung.where("u <> v").distinct())


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are at least ``percent`` similar."""
    first = sets.select(F.col("node").alias("u"), F.col("shingles").alias("_a"))
    second = sets.select(F.col("node").alias("v"), F.col("shingles").alias("_b"))
    both = pairs.join(first, "u").join(second, "v").withColumn("_both", F.size(F.array_intersect("_a", "_b")))
    return both.where(F.col("_both") * 100 >= (F.size("_a") + F.size("_b") - F.col("_both")) * percent).select("u", "v")


def _with_group(distinct: DataFrame, found: DataFrame) -> DataFrame:
    return distinct.join(sent(found), "node", "left").select("node", "signature", "sketch", F.coalesce("root", "node").alias("group"))


def _as_links(found: DataFrame) -> DataFrame:
    return found.select(F.col("node").alias("u"), F.col("root").alias("v"))


def _sets_of(texts: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """The shingle sets (node, shingles) of the texts with these ids (doc_id)."""
    own = texts.join(sent(ids), "doc_id", "left_semi").mapInArrow(_sets(width), "node long, shingles array<long>")
    return stored(own.groupBy("node").agg(F.max("shingles").alias("shingles")))


def duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row (doc_id, n_shingles, component_id) per document.

    Two documents are linked if their sets of ``width``-word shingles (A-Z in lower case) have a Jaccard
    similarity of at least ``percent``; component_id is the smallest doc_id reachable over links.  Texts
    without words, null or empty, are linked with nothing.  Repeated rows are copies of each other, and
    different texts under one doc_id count as one document.  Rows without doc_id are linked with nothing and have no
    component_id.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    columns = "doc_id long, n_shingles long, same_set binary, signature binary, sketch binary"
    signed = stored(texts.mapInArrow(_sign(width), columns))
    distinct = stored(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("same_set").agg(
            F.min("doc_id").alias("node"), F.max("signature").alias("signature"), F.max("sketch").alias("sketch")
        )
    )
    found = sets = None
    for partners in (PARTNERS, None):
        grouped = distinct.withColumn("group", F.col("node")) if found is None else stored(_with_group(distinct, found))
        pairs = stored(_candidates(grouped, percent, partners))
        if sets is None:  # every text with any candidate has one in the first search
            sets = _sets_of(texts, stored(pairs.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct()), width)
        if partners is not None:
            closest = Window.partitionBy("u").orderBy(F.col("agree").desc(), "v")
            pairs = pairs.withColumn("_rank", F.row_number().over(closest)).where(F.col("_rank") <= partners)
        links = _confirm(pairs.select("u", "v"), sets, percent)
        found = components(links if found is None else links.union(_as_links(found)))
    grouped = stored(_with_group(distinct, found))
    crowded = _sets_of(texts, stored(_crowded(grouped)), width)
    again = grouped.select("node", "group", "sketch").join(crowded, "node")
    links = stored(_confirm(_rare_candidates(again, percent), crowded, percent))
    if not links.isEmpty():
        found = components(links.union(_as_links(found)))
    groups = distinct.join(sent(found), "node", "left").select("same_set", F.coalesce("root", "node").alias("_group"))
    return signed.join(groups, "same_set", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("_group", "doc_id")).alias("component_id")
    )


def drop_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group, that with the smallest doc_id, and all documents without words or doc_id.

    Of repeated rows under one doc_id one stays.
    """
    groups = duplicate_groups(docs, width, percent)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    return named.unionByName(docs.where(F.col("doc_id").isNull()))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group of every document of ``<root>/documents.parquet`` by four-word shingles, and whether it stays."""
    groups = duplicate_groups(read_table(spark, root, "documents"), width=4)
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
