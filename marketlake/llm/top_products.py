"""Exact top-k search by inner product, with vectors grouped by their length.

The largest product that a vector of length l can have with a query of length m is l * m.  So candidates are sorted by
length and read in buckets of similar length, longest first, while every query keeps the score it has to beat.  That
score divided by the greatest length in a bucket and the query's own is the least cosine that can still matter there:

* above 1 the bucket is skipped,
* from ``NARROW`` on, the angle is so small that the query's largest coordinate confines the same coordinate of a
  candidate to a narrow range, and only the bucket's rows in that range are compared,
* below it, only the rows that are long enough are compared.

What remains is multiplied in whole numbers.  Queries are sent to the tasks in blocks of ``BLOCK_BYTES``; all
candidates are read once per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.common import stored
from marketlake.sources.tables import read_table

BUCKET = 2048  # candidates in a bucket
NARROW = 0.97  # least cosine from which one coordinate rules out most candidates
BLOCK_BYTES = 1 << 25  # of queries sent to the tasks at once
SCALE = 1024
_EXACT = float(1 << 53)  # whole numbers up to here are exact as double


def whole_vector(vector: Column, scale: int = SCALE) -> Column:
    """Components times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lengths = np.asarray(column.value_lengths()).astype(np.int64)
    out = np.zeros((len(column), max(width, int(lengths.max(initial=0)))), np.int64)
    rows = np.repeat(np.arange(len(column)), lengths)
    places = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[rows, places] = np.asarray(column.flatten())
    return out[:, :width]  # a query has no further components, so these add nothing


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(float) ** 2).sum(axis=1))


class Queries:
    """A block of queries with their best k scores so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, least: np.ndarray | None = None) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.norms = _norms(vectors)
        self.least = np.full(len(ids), -np.inf) if least is None else least.copy()
        self.found = (np.empty(0, np.int64),) * 3  # query row, score, candidate id

    def _compare(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, ...]:
        """The products of some queries with all the vectors that reach the score to beat."""
        queries = self.vectors[rows]
        if self.norms[rows].max() * _norms(vectors).max() < _EXACT:
            scores = queries.astype(float) @ vectors.T.astype(float)
        else:
            scores = queries @ vectors.T
        q, c = np.nonzero((scores >= self.least[rows][:, None]) & (ids[None, :] != self.ids[rows][:, None]))
        return rows[q], scores[q, c].astype(np.int64), ids[c]

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Look through a bucket, given by descending length."""
        norms = _norms(vectors)
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.nan_to_num(self.least / (self.norms * norms[0]), nan=-1.0)
        cosine[self.least <= 0] = -1.0  # such a score can be reached at any length
        found = [self.found]
        long = np.flatnonzero(cosine < NARROW)
        if long.size:
            shortest = np.where(self.least[long] > 0, self.least[long] / np.maximum(self.norms[long], 1e-300), 0.0).min()
            reach = int(np.searchsorted(-norms, -shortest * (1 - 1e-9), side="right"))
            found.append(self._compare(long, ids[:reach], vectors[:reach]))
        columns: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for row in np.flatnonzero((cosine >= NARROW) & (cosine <= 1 + 1e-9)):
            top = int(np.abs(self.vectors[row]).argmax())
            if top not in columns:
                part = vectors[:, top] / np.maximum(norms, 1e-300)
                order = np.argsort(part, kind="stable")
                columns[top] = part[order], order
            part, order = columns[top]
            angle = np.arccos(np.clip(self.vectors[row, top] / self.norms[row], -1, 1))
            open_by = np.arccos(min(cosine[row], 1.0)) + 1e-6
            low, high = np.cos(min(np.pi, angle + open_by)), np.cos(max(0.0, angle - open_by))
            near = order[np.searchsorted(part, low - 1e-9) : np.searchsorted(part, high + 1e-9, side="right")]
            if near.size:
                found.append(self._compare(np.array([row]), ids[near], vectors[near]))
        self._keep_best([np.concatenate(x) for x in zip(*found)])

    def _keep_best(self, found: list[np.ndarray]) -> None:
        row, score, candidate = found
        order = np.lexsort((candidate, -score, row))
        row, score, candidate = row[order], score[order], candidate[order]
        begins = np.searchsorted(row, row)
        best = np.arange(len(row)) - begins < self.k
        self.found = row[best], score[best], candidate[best]
        last = np.flatnonzero(np.arange(len(row)) - begins == self.k - 1)
        self.least[row[last]] = np.maximum(self.least[row[last]], score[last])


def _searcher(block):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = Queries(*block.value)
        for batch in batches:
            for a in range(0, len(batch), BUCKET):
                bucket = batch.slice(a, BUCKET)
                queries.search(np.asarray(bucket.column(0)), _matrix(bucket.column(1), queries.vectors.shape[1]))
        row, score, candidate = queries.found
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (queries.ids[row], candidate, score)], ["query_id", "vec_id", "score"])

    return search


def top_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` other vectors with the largest inner product for each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and vector (array<long>); ``is_query`` picks the queries.  All other rows are candidates,
    ties go to the smaller vec_id.  Rows with a null in either column take no part, and vectors of different size are
    compared as if the shorter one went on with zeros.  Rows with a query's own vec_id are never its results; of
    several vectors under one queried vec_id the smallest is searched for.
    """
    spark = vectors.sparkSession
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    given = vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").select(F.col("vec_id").cast("long").alias("vec_id"), "vector")
    sized = given.withColumn("_length", length)
    order = [F.col("_length").desc(), F.col("vec_id")]
    candidates = stored(sized.repartitionByRange(*order).sortWithinPartitions(*order).select("vec_id", "vector"))
    queries = given.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    count, width = queries.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    blocks = max(1, -(-count * 8 * max(width or 1, 1) // BLOCK_BYTES))
    # Dealt out in turn, so that no block is larger than the others.
    dealt = stored(queries.repartition(blocks).withColumn("_block", F.spark_partition_id()))
    longest = sized.orderBy(*order).limit(BUCKET).select("vec_id", "vector")
    schema, results = "query_id long, vec_id long, score long", None
    for b in range(blocks):
        own = dealt.where(F.col("_block") == b).select("vec_id", "vector").toArrow().combine_chunks()
        if not own.num_rows:
            continue
        block = np.asarray(own["vec_id"]), _matrix(own["vector"].combine_chunks(), width)
        first = longest.coalesce(1).mapInArrow(_searcher(spark.sparkContext.broadcast((*block, k))), schema)
        reached = first.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("s")).where(F.col("n") == k)
        known = {r["query_id"]: float(r["s"]) for r in reached.collect()}
        least = np.array([known.get(int(i), -np.inf) for i in block[0]])
        found = candidates.mapInArrow(_searcher(spark.sparkContext.broadcast((*block, k, least))), schema)
        results = found if results is None else results.union(found)
    if results is None:
        results = spark.createDataFrame([], schema)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = results.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best partners of every hundredth vector of ``<root>/embeddings.parquet`` among all others."""
    table = read_table(spark, root, "embeddings")
    vectors = table.select("vec_id", whole_vector(F.col("embedding")).alias("vector"))
    return top_products(vectors, F.col("vec_id") % 100 == 0)
