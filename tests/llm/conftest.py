"""A small corpus with the cases that break naive code.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, score string, shard string"
SYLLABLES = "ka lo mi ne ru ta so vi du pe".split()


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def rows():
    base = prose(1, 120)
    changed = " ".join(w if i != 60 else "other" for i, w in enumerate(base.split()))
    texts = [
        None, "", " \n\t ", "one", "two words", base, base, base.upper(), changed, prose(2, 120), prose(3, 30_000),
        "x" * 200_000, "a\n\nb\na\n" * 30, "ÄÖÜ ñandú 日本語 🙂 " * 20, "| # | " * 60, *[prose(i, 80) for i in range(10, 30)],
    ]
    out = [(i, t, "en" if i % 2 else None, None if i % 7 == 3 else f"s{i % 3}", None, "x", "y", "z") for i, t in enumerate(texts)]
    return [*out, out[5], out[1]]  # and two repeated rows


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], SCHEMA)
