"""Find benchmark passages in a corpus with Wu-Manber multi-pattern search.

Texts are reduced to lower-case words joined by single spaces; the patterns are all windows of ``WINDOW``
consecutive benchmark words (a shorter item is one pattern).  A table over hashed byte blocks says how far the
search may jump when a block ends at the current place: far for blocks that no pattern contains.  Where a
block ends some pattern's search window, the patterns filed under that block are compared directly.  Many
places of a batch of texts advance together in numpy, each in a lane of its own.

Tasks compile the patterns in blocks of bounded size.  Neither the driver nor a worker holds more than one block at a
time.  Documents are read once for each block; only where there are several blocks, what they found is joined by text.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import stored
from marketlake.llm.text_hashes import text_bytes
from marketlake.sources.tables import read_table

WINDOW = 10
BLOCK_PATTERNS = 200_000  # patterns in one block, on average
TABLE_BITS = 18
LANE = 2048  # bytes that one place of the search covers
MAX_PIECE = 1 << 22  # bytes of text searched in one go; a longer text is a piece of its own
CLASSES = (0, 8, 16, 32)  # patterns of at least so many bytes are searched together

# A-Z become lower case; digits, letters and all bytes outside ASCII stay; the rest separates words.
_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_text(text: bytes) -> bytes:
    """The words of a text in lower case, each between single spaces; a text without words is two spaces."""
    return b" " + b" ".join(text.translate(_WORDS).split()) + b" "


def item_windows(text: str, window: int = WINDOW) -> set[bytes]:
    """The patterns of one benchmark item."""
    words = text.encode().translate(_WORDS).split()
    count = max(1, len(words) - window + 1) if words else 0
    return {b" " + b" ".join(words[i : i + window]) + b" " for i in range(count)}


class PatternSet:
    """Jump table and suffix buckets for patterns of similar length."""

    def __init__(self, patterns: dict[bytes, list[str]]):
        self.reach = min(map(len, patterns))
        self.block = min(8, self.reach)
        self.mask = np.uint64(2 ** (8 * self.block) - 1)
        self.jumps = np.full(2**TABLE_BITS, self.reach - self.block + 1, np.int32)
        self.buckets: dict[int, list[tuple[bytes, list[str]]]] = defaultdict(list)
        heads = np.frombuffer(b"".join(p[: self.reach] + b" " * 8 for p in patterns), np.uint8)
        heads = heads.reshape(len(patterns), self.reach + 8)
        for end in range(self.reach - self.block + 1):
            values = np.ascontiguousarray(heads[:, end : end + 8]).view(np.uint64)[:, 0] & self.mask
            np.minimum.at(self.jumps, self._slot(values), self.reach - self.block - end)
        for value, entry in zip(values.tolist(), patterns.items()):
            self.buckets[value].append(entry)
        self.ends = np.unique(values)

    def _slot(self, blocks: np.ndarray) -> np.ndarray:
        return (blocks * _FACTOR) >> np.uint64(64 - TABLE_BITS)

    def find(self, text: bytes) -> Iterator[tuple[int, bytes, list[str]]]:
        """Every occurrence in ``text``: start, pattern and the pattern's items."""
        padded = text + bytes(8)
        blocks = np.ndarray(len(text), "<u8", padded, strides=(1,))
        last = len(text) - self.reach + 1
        at = np.arange(0, max(0, last), LANE)
        stop = np.minimum(at + LANE, last)
        places = []
        offset = self.reach - self.block
        while at.size:
            jump = self.jumps[self._slot(blocks[at + offset] & self.mask)]
            places.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        found = np.sort(np.concatenate(places)) if places else np.empty(0, np.int64)
        ends = blocks[found + offset] & self.mask
        listed = np.isin(ends, self.ends)
        for start, end in zip(found[listed].tolist(), ends[listed].tolist()):
            for pattern, items in self.buckets[end]:
                if text.startswith(pattern, start):
                    yield start, pattern, items


def _add_span(spans: list[dict], start: int, end: int) -> None:
    """Add a word range to disjoint ones; it begins no earlier than the last of them."""
    if spans and start <= spans[-1]["end"]:
        spans[-1]["end"] = max(spans[-1]["end"], end)
    else:
        spans.append({"start": start, "end": end})


def compile_patterns(windows: Iterable[tuple[str, bytes]]) -> list[PatternSet]:
    """Pattern sets by length class for (item, pattern) pairs."""
    classes: dict[int, dict[bytes, list[str]]] = defaultdict(lambda: defaultdict(list))
    for item, pattern in windows:
        classes[max(c for c in CLASSES if len(pattern) >= c)][pattern].append(item)
    return [PatternSet(dict(patterns)) for patterns in classes.values()]


def _search(texts: list[bytes], sets: list[PatternSet]) -> Iterator[tuple[int, list[dict], list[str]]]:
    """For each text its number of words, the hit word ranges and the items that occur."""
    joined = b"".join(texts)
    at = np.cumsum([0, *map(len, texts)])
    hits = defaultdict(list)
    for s in sets:
        for start, pattern, items in s.find(joined):
            hits[int(np.searchsorted(at, start, side="right")) - 1].append((start, pattern, items))
    for row, text in enumerate(texts):
        n_words = text.count(b" ") - 1 if len(text) > 2 else 0
        spans, names = [], set()
        if row in hits:
            spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
            for start, pattern, items in sorted(hits[row], key=lambda h: h[0]):
                first = int(np.searchsorted(spaces, start - at[row]))
                names.update(items)
                _add_span(spans, first, first + pattern.count(b" ") - 1)
        yield n_words, spans, sorted(names)


SPANS = "array<struct<start: int, end: int>>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def pattern_blocks(benchmark: DataFrame, window: int = WINDOW, size: int = BLOCK_PATTERNS) -> DataFrame:
    """The benchmark's patterns as a stored table with one row of compiled, pickled tables per block.

    ``benchmark`` has item_id and text.  Null texts and ids are skipped; equal passages of several items count for
    each of them.
    """

    @F.arrow_udf("array<binary>")
    def windows(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(item_windows(t, window)) for t in texts.to_pylist()], pa.list_(pa.binary()))

    def compiled(block: pa.Table) -> pa.Table:
        pairs = zip(block["item"].to_pylist(), block["pattern"].to_pylist())
        return pa.table({"tables": pa.array([pickle.dumps(compile_patterns(pairs))], pa.binary())})

    items = benchmark.where("text IS NOT NULL AND item_id IS NOT NULL")
    items = items.select(F.col("item_id").cast("string").alias("item"), "text").distinct()
    patterns = stored(items.select("item", F.explode(windows("text")).alias("pattern")))
    blocks = patterns.count() // size + 1
    block = F.pmod(F.xxhash64("pattern"), F.lit(blocks))
    return stored(patterns.groupBy(block.alias("block")).applyInArrow(compiled, "tables binary"))


def _finder(spark: SparkSession, sets: list[PatternSet]):
    """A function of a text column that searches one block: struct of n_words, spans and items."""
    block = spark.sparkContext.broadcast(sets)
    kind = pa.struct([("n_words", pa.int64()), ("spans", _SPANS), ("items", pa.list_(pa.string()))])

    @F.arrow_udf(f"n_words long, spans {SPANS}, items array<string>")
    def find(texts: pa.Array) -> pa.Array:
        raw, at = text_bytes(texts)
        raw, rows, piece, size = raw.tobytes(), [], [], 0
        for a, b in zip(at[:-1], at[1:]):
            piece.append(word_text(raw[a:b]))
            size += len(piece[-1])
            if size >= MAX_PIECE:
                rows += _search(piece, block.value)
                piece, size = [], 0
        rows += _search(piece, block.value)
        return pa.array([{"n_words": n, "spans": s, "items": i} for n, s, i in rows], kind)

    return find


def _merged(rows: pa.Array) -> pa.Array:
    """Disjoint ranges that cover the same words as the given ones."""
    out = []
    for row in rows.to_pylist():
        out.append([])
        for span in sorted(row or [], key=lambda s: s["start"]):
            _add_span(out[-1], span["start"], span["end"])
    return pa.array(out, _SPANS)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, size: int = BLOCK_PATTERNS) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with ``n_words``, ``spans`` (start and end word) and ``items`` (sorted text ids).

    Blocks of about ``size`` patterns are searched one after the other.  What a text contains depends on the text alone,
    so the findings of several blocks meet by its digest, once for all its copies.
    """
    spark = docs.sparkSession
    blocks = pattern_blocks(benchmark, window, size)
    rows = docs.select(F.struct(*docs.columns).alias("doc"), docs["text"].alias("text"))
    several = blocks.count() > 1
    sets, found = [], []
    for row in blocks.toLocalIterator():
        sets = pickle.loads(row["tables"])
        if several:
            one = rows.select(F.sha2("text", 256).alias("digest"), _finder(spark, sets)("text").alias("f"))
            found.append(stored(one.where(F.size("f.items") > 0).groupBy("digest").agg(F.first("f").alias("f"))))
    if not several:
        return rows.select("doc", _finder(spark, sets)("text").alias("f")).select("doc", "f.*")
    hits = reduce(DataFrame.union, found).groupBy("digest").agg(
        F.flatten(F.collect_list("f.spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("f.items")))).alias("items"),
    )
    hits = stored(hits.select("digest", F.arrow_udf(_merged, SPANS)("spans").alias("spans"), "items"))
    counted = rows.select("doc", F.sha2("text", 256).alias("digest"), _finder(spark, [])("text")["n_words"].alias("n_words"))
    return counted.join(hits, "digest", "left").select(
        "doc",
        "n_words",
        F.coalesce("spans", F.array().cast(SPANS)).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def hit_words(spans: Column) -> Column:
    """Words covered by the (disjoint) spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark passage occurs, with their own columns.

    Null and empty texts contain nothing and stay; repeated rows are judged alike.
    """
    return find_passages(docs, benchmark).where(F.size("items") == 0).select("doc.*")


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark words and items found in every document of ``<root>/documents.parquet``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, root, "benchmark"))
    return found.select(
        "doc.doc_id",
        "n_words",
        hit_words(F.col("spans")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
    )
