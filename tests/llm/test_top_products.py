"""Exact top-k search against the sorted products of all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from marketlake.llm import top_products as T


def plain_search(rows, k):
    product = lambda a, b: sum(x * y for x, y in zip(a, b))
    queries = {}
    for i, v in rows:
        if i is not None and v is not None and i % 10 == 0:
            queries[i] = min(v, queries.get(i, v))
    out = []
    for q, vector in queries.items():
        best = sorted((-product(vector, v), i) for i, v in rows if i is not None and v is not None and i != q)[:k]
        out += [(q, n + 1, i, -score) for n, (score, i) in enumerate(best)]
    return sorted(out)


def vectors(kind):
    r = random.Random(kind)
    direction = [r.randint(-900, 900) for _ in range(6)]
    for i in range(300):
        if kind == "lengths":  # from very short to very long
            yield i, [r.randint(-9, 9) * 3 ** (i % 12) for _ in range(6)]
        elif kind == "narrow":  # nearly one direction, so that one coordinate decides
            yield i, [x + r.randint(-20, 20) for x in direction]
        elif kind == "equal":
            yield i, direction if i % 3 else [r.randint(-900, 900) for _ in range(6)]
        else:  # beyond what a double holds exactly
            yield i, [r.randint(-(2**29), 2**29) for _ in range(6)]


@pytest.mark.parametrize("kind", ["lengths", "narrow", "equal", "large"])
def test_the_best_products_are_found(spark, monkeypatch, kind):
    monkeypatch.setattr(T, "BUCKET", 32)
    monkeypatch.setattr(T, "BLOCK_BYTES", 500)  # several blocks of queries
    rows = [*vectors(kind), (300, [5]), (301, []), (310, None), (None, [1] * 6), (20, [7] * 6), (21, [0] * 6), (21, [0] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(3)
    got = sorted(map(tuple, T.top_products(table, F.col("vec_id") % 10 == 0, k=4).collect()))
    assert got == plain_search(rows, 4)


def test_few_rows_and_none(spark):
    table = spark.createDataFrame([(0, [1, 2]), (1, [3, 4])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in T.top_products(table, F.lit(True)).collect()] == [(0, 1, 1, 11), (1, 1, 0, 11)]
    assert T.top_products(table.limit(0), F.lit(True)).count() == 0


def test_unusable_vectors_are_null(spark):
    rows = [([0.5, -0.0001],), ([1.0, None],), ([float("nan")],), ([float("-inf")],), (None,), ([],)]
    table = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in table.select(T.whole_vector(F.col("v"))).collect()] == [[512, -1], None, None, None, None, []]
