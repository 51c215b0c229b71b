"""Runs of repeated words against a plain search of every period."""

from __future__ import annotations

import random

import pytest

from marketlake.llm.periodic_runs import collapse, find_runs, word_runs


def plain_runs(words, least):
    found = []
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(least, 2 * q):
                smaller = any(all(words[k] == words[k + p] for k in range(i, i + length - p)) for p in range(1, q))
                found += [] if smaller else [(i, length, q)]
            i = max(j, i + 1)
    return sorted(found)


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_all_runs_are_found(letters):
    r = random.Random(letters)
    for _ in range(400):
        words = [bytes([97 + r.randrange(letters)]) for _ in range(r.randint(0, 60))]
        if words and r.random() < 0.6:
            a = r.randrange(len(words))
            p = 1 + r.randrange(len(words) - a)
            words = [words[i] if i < a else words[a + (i - a) % p] for i in range(len(words))]
        least = r.choice([2, 4, 12])
        assert word_runs(words, least) == plain_runs(words, least)


def test_long_repetition_of_one_word():
    assert word_runs([b"x"] * 100_000) == [(0, 100_000, 1)]
    assert collapse([b"a"] + [b"x"] * 20, [(1, 20, 1)]) == b"a x"


def test_odd_texts_and_columns(spark, docs, rows, none):
    table = docs.withColumnRenamed("size", "runs")  # a column that clashes with a result
    out = find_runs(table)
    assert out.columns == ["doc_id", "lang", "source", "n_chars", "score", "shard", "runs", "collapsed"]
    got = sorted((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in out.collect())
    expected = []
    for row in rows:
        words = (row[1] or "").encode().split()
        runs = word_runs(words)
        expected.append((row[0], runs, collapse(words, runs).decode()))
    assert got == sorted(expected) and any(runs for _, runs, _ in got)
    assert find_runs(none).count() == 0
