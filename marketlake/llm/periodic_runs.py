"""Runs: stretches of a text that repeat the same words over and over, such as a caption or a menu said many times.

A run is a stretch of consecutive words with a smallest period q (words q apart are identical) that holds at least
two periods and ``LEAST`` words, and that no neighbouring word extends keeping that period.

Each text is read word by word into a suffix automaton, whose suffix links form a tree: the path from a prefix's
state to the root holds all its suffixes.  Every state remembers where its words last ended.  Appending a word walks
that path and recolours it with the new end.  States with one colour lie on a path of their own, kept as a splay tree
(a link-cut tree), so a walk meets few segments however deep the tree is.  A segment that last ended d words earlier
and holds a suffix of d words or more shows a square, two equal neighbours of d words; together with all the words
that its longest suffix reaches back, it is the run as far as it has been read.

A run of ``LEAST`` words repeats some group of LEAST / 2 words one period later.  Stretches without such a repetition
can hold no run and are never read into an automaton, which spares most prose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LEAST = 12  # words in the shortest run
_BASE = np.uint64(0x9E3779B97F4A7C15)


class EndsTree:
    """Suffix automaton of a growing sequence whose states know where they last ended.

    State 1 is the root; 0 stands for none.  ``left`` and ``right`` are the splay trees of the paths, ordered by
    length, and ``up`` is a parent in such a tree or, at its top, the state that the whole path hangs on.
    """

    def __init__(self) -> None:
        self.next: list[dict] = [{}, {}]
        self.link, self.length = [0, 0], [0, 0]
        self.left, self.right, self.up, self.end = [0, 0], [0, 0], [0, 0], [0, 0]
        self.last = 1

    def _add(self, after: dict, link: int, length: int, up: int) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        self.left.append(0)
        self.right.append(0)
        self.up.append(up)
        self.end.append(0)
        return len(self.link) - 1

    def _splay(self, x: int) -> None:
        """Bring a state to the top of its path's tree; the top carries the path's last end."""
        left, right, up = self.left, self.right, self.up
        while True:
            p = up[x]
            if not p or (left[p] != x and right[p] != x):
                return
            g = up[p]
            if g and (left[g] == p or right[g] == p):
                turns = (p, x) if (left[g] == p) == (left[p] == x) else (x, x)
            else:
                turns = (x,)
            for y in turns:
                p = up[y]
                g = up[p]
                if left[p] == y:
                    child = left[p] = right[y]
                    right[y] = p
                else:
                    child = right[p] = left[y]
                    left[y] = p
                if child:
                    up[child] = p
                up[p], up[y] = y, g
                if g and left[g] == p:
                    left[g] = y
                elif g and right[g] == p:
                    right[g] = y
                else:
                    self.end[y] = self.end[p]

    def append(self, word: object, end: int) -> Iterator[tuple[int, int]]:
        """Add a word that ends at ``end``; yield (previous end, longest suffix that ended there)."""
        after, link, length = self.next, self.link, self.length
        p = self.last
        new = self._add({}, 0, length[p] + 1, 0)
        while p and word not in after[p]:
            after[p][word] = new
            p = link[p]
        q = after[p][word] if p else 1
        if p and length[q] != length[p] + 1:
            # The shorter words of q part from it: a copy takes its place on the path, just above it.
            self._splay(q)
            copy = self._add(dict(after[q]), link[q], length[p] + 1, q)
            above = self.left[copy] = self.left[q]
            if above:
                self.up[above] = copy
            self.left[q], link[q] = copy, copy
            while p and after[p].get(word) == q:
                after[p][word] = copy
                p = link[p]
            q = copy
        link[new] = self.up[new] = q
        self.last = new
        right, up, ends = self.right, self.up, self.end
        below, x = new, q
        while x:
            self._splay(x)
            yield ends[x], length[x]
            if right[x]:
                ends[right[x]] = ends[x]
            right[x] = below
            below, x = x, up[x]
        ends[below] = end


def sequence_runs(words: list, least: int = LEAST) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a sequence, by start, then period."""
    tree, found = EndsTree(), {}
    for end, word in enumerate(words, 1):
        for before, suffix in tree.append(word, end):
            period = end - before
            if before and suffix >= period:
                found[end - suffix - period, period] = end
    return sorted((start, end - start, period) for (start, period), end in found.items() if end - start >= least)


def repeated_stretches(words: list, least: int = LEAST) -> list[tuple[int, int]]:
    """Stretches (start, end) of at least ``least`` words outside which no run can lie."""
    width = least // 2
    if len(words) < least:
        return []
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    groups = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        groups = groups * _BASE + (hashes[k : k + groups.size] ^ (hashes[k : k + groups.size] >> np.uint64(29)))
    at, of = np.arange(groups.size), np.zeros(groups.size, np.int64)
    while True:  # groups that are repeated within their stretch; they may form smaller stretches
        order = np.lexsort((groups[at], of)) if of.any() else np.argsort(groups[at], kind="stable")
        same = (groups[at[order[1:]]] == groups[at[order[:-1]]]) & (of[order[1:]] == of[order[:-1]])
        twice = np.zeros(at.size, bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        if twice.all() and at.size:
            break
        at = at[twice]
        if not at.size:
            return []
        of = np.cumsum(np.append(0, np.diff(at) > width))
    first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
    last = np.append(first[1:], at.size) - 1
    return [(int(a), int(b) + width) for a, b in zip(at[first], at[last]) if b + width - a >= least]


def word_runs(words: list, least: int = LEAST) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a text's words."""
    runs = []
    for a, b in repeated_stretches(words, least):
        runs += [(a + start, length, period) for start, length, period in sequence_runs(words[a:b], least)]
    return sorted(runs)


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, without those that any run holds after its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def find_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """The rows of ``docs`` with ``runs`` and ``collapsed`` in place of ``text``.

    ``runs`` is an array of start, length and period in words, by start, then period.  ``collapsed`` is the text
    without the repetitions, its words joined by single spaces.  Words are separated by space and the ASCII controls
    tab to carriage return.  Null and empty texts have no runs and collapse to an empty text.  Columns of ``docs``
    that are already called runs or collapsed are dropped.
    """
    kept = [c for c in docs.columns if c.lower() not in ("text", "runs", "collapsed")]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = [], []
            for text in batch.column(len(kept)):
                words = (text.as_py() or "").encode().split()  # on bytes, split() knows exactly these separators
                found = word_runs(words, least)
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                collapsed.append(collapse(words, found).decode())
            columns = [*batch.columns[:-1], pa.array(runs, _RUNS), pa.array(collapsed, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "runs", "collapsed"])

    added = StructType.fromDDL("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return docs.select(*kept, "text").mapInArrow(find, StructType(docs.select(*kept).schema.fields + added.fields))


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of (doc_id, text): its number of runs, the longest run, and digests of all runs and the collapsed text.

    Ties for the longest go to the smallest start, then period; without runs these columns are null.
    """
    longest = lambda r: F.struct(r["length"].alias("n"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))
    found = find_runs(docs.select("doc_id", "text")).withColumn("_top", F.array_max(F.transform("runs", longest)))
    line = lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_top.s")).alias("start"),
        F.col("_top.n").alias("length"),
        (-F.col("_top.p")).alias("period"),
        F.expr("1000 * _top.n div -_top.p").alias("exponent_milli"),
        digest(F.array_join(F.transform("runs", line), "")).alias("runs_sha256"),
        digest(F.col("collapsed")).alias("collapsed_sha256"),
    )
